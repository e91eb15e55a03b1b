"""Every job of the library by name, each a function of (spark, data_dir)."""

from __future__ import annotations

from cohortkit.plans import location, participants, readings, survey_estimates, surveys
from cohortkit.streaming import incremental, stream_jobs

_MODULES = [surveys, survey_estimates, participants, readings, location, incremental, stream_jobs]

JOB_NAMES = [
    "prevalence_report", "prevalence_by_race", "prevalence_by_sex", "prevalence_by_age",
    "prevalence_by_race_corrected", "prevalence_by_stratum", "stratum_counts",
    "prevalence_single_key", "weighted_prevalence_by_race", "sampled_linkage",
    "harmonize_interviews", "survey_linkage", "recode_race", "recode_age", "case_indicator",
    "count_by_age", "interviews_ingest", "responses_ingest", "diabetes_risk_model",
    "drop_incomplete", "filter_sentinel", "sentinel_mean", "sentinel_mean_corrected",
    "sentinel_median", "value_range", "impute_mean", "impute_median", "impute_random",
    "imputed_stddev", "flag_intense", "histogram", "crosstab_margins", "chi_square",
    "chi_square_expected", "ttest_independent", "imputation_comparison",
    "imputation_comparison_corrected", "missingness_test", "missingness_test_corrected",
    "imputation_by_group", "chi_square_missing_by_system", "ttest_screen_time_by_gender",
    "screen_time_regression_impute", "participants_export",
    "readings_ingest", "low_battery_dropout", "gap_fill_comparison", "select_subject",
    "orphan_readings", "subject_summary", "missingness_by_subject", "dropout_by_day",
    "fill_forward", "fill_backward", "fill_forward_backward", "interpolate_linear",
    "gap_fill_all_subjects", "location_gap_runs", "histogram_by_subject", "activity_sessions",
    "approx_distinct_dropout_subjects", "approx_battery_quantiles", "null_profile",
    "completeness", "null_patterns", "readings_upsert",
    "interviews_incremental_load", "readings_stream_ingest", "readings_hourly_stream",
    "low_battery_alert_stream",
    "weighted_prevalence_report", "prevalence_by_year", "quarantine_summary", "dropout_by_system",
    "subject_day_coverage", "iterative_sensor_imputation", "imputation_comparison_by_group",
    "scan_subjects", "donor_matching", "raked_interview_weights", "location_missingness_model", "gap_fill_accuracy",
    "distinct_subjects_by_period",
]


def job(name: str):
    """The job function registered under ``name``."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def jobs() -> dict:
    """All jobs by name."""
    return {name: job(name) for name in JOB_NAMES}
