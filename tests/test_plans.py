"""Physical plans: no Python evaluation in the hot path, segmented windows,
pruned scans."""

from cohortkit.plans import participants, readings, surveys


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prevalence_report_is_native(spark, odd):
    p = plan(surveys.prevalence_report(spark, odd))
    assert "Python" not in p and "ArrowEval" not in p


def test_fills_window_by_subject_day(spark, odd):
    p = plan(readings.gap_fill_comparison(spark, odd))
    assert "Python" not in p
    assert "_seg" in p
    assert "Window [" in p


def test_scan_reads_only_needed_columns(spark, odd):
    df = readings.low_battery_dropout(spark, odd)
    text = df._jdf.queryExecution().executedPlan().toString()
    schema_part = text[text.index("ReadSchema"):].split("\n")[0]
    assert "acc_magnitude_mean" not in schema_part and "source_file" not in schema_part


def test_participant_jobs_have_no_python(spark, odd):
    for df in [participants.chi_square(spark, odd), participants.ttest_independent(spark, odd)]:
        assert "Python" not in plan(df)


def test_ordered_jobs_shuffle_readings_once(spark, odd):
    for job in [readings.gap_fill_comparison, readings.activity_sessions, readings.location_gap_runs,
                readings.gap_fill_all_subjects, readings.low_battery_alerts]:
        df = job(spark, odd)
        df.collect()
        final = plan(df).split("== Initial Plan ==")[0]
        assert "ReusedExchange" in final, job.__name__


def test_reading_jobs_never_use_a_single_partition(spark, odd):
    for job in [readings.gap_fill_comparison, readings.activity_sessions, readings.location_gap_runs,
                readings.low_battery_alerts, readings.histogram_by_subject, readings.subject_summary,
                readings.missingness_by_subject, readings.approx_battery_quantiles, readings.dropout_by_day]:
        df = job(spark, odd)
        df.collect()
        final = plan(df).split("== Initial Plan ==")[0]
        assert "SinglePartition" not in final, job.__name__
