"""Fill values, intensity flags and tests on a 60-participant table with
known results, plus the distribution tails at textbook critical values."""

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.distributions import chi2_upper_p, t_two_sided_p
from cohortkit.plans import participants as jobs
from tests.tables import reading, write_tables

# Perceived daily screen hours of 60 participants; -1 marks no answer.
PERCEIVED = [
    4.3, 4.2, 3.9, -1, 1.1, 3.5, 3.5, 4.1, 3.6, 4.5, 3.2, 4.3, 3.8, 3.9, 3.9, -1, 3.6, 4.3, 4.0, 3.9,
    4.6, 2.8, 2.6, 2.4, -1, 3.1, 2.7, 4.0, -1, 4.3, 3.8, 4.5, 6.0, 2.8, 2.0, 3.3, 3.0, 4.2, 4.2, 5.6,
    3.1, 3.8, -1, 3.4, -1, 3.2, -1, 4.4, 2.5, 4.2, 5.1, 2.6, 4.2, 4.2, 4.2, 3.4, 2.8, 3.0, 3.8, 4.3,
]


@pytest.fixture(scope="module")
def sixty(tmp_path_factory):
    # Made-up participants around the screen-time column above.
    folder = str(tmp_path_factory.mktemp("sixty"))
    rows = [
        dict(uuid=f"P{i:03d}", age=20 + i % 20, gender="male" if i % 3 else "female",
             system="iOS" if i % 2 else "Android", hours_in_study=50 + i,
             perceived_average_screen_time=v, actual_average_screen_time=2.0 + (i % 7) / 2)
        for i, v in enumerate(PERCEIVED)
    ]
    return write_tables(folder, study_participants=rows, sensor_readings=[reading("P001", 1_450_000_000)])


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_fill_values(spark, sixty):
    assert one(jobs.sentinel_mean(spark, sixty))["fill_mean"] == pytest.approx(3.560377, abs=1e-6)
    assert one(jobs.sentinel_mean_corrected(spark, sixty))["fill_mean"] == pytest.approx(3.692453, abs=1e-6)
    assert one(jobs.sentinel_median(spark, sixty))["fill_median"] == pytest.approx(3.8)
    r = one(jobs.value_range(spark, sixty))
    assert (r["min_value"], r["max_value"], r["observed_min"], r["observed_max"]) == (-1.0, 6.0, 1.1, 6.0)


def test_stddev_and_intense(spark, sixty):
    sd = one(jobs.imputed_stddev(spark, sixty))
    assert sd["sd"] == pytest.approx(0.812037, abs=1e-6)
    assert sd["sd_corrected"] == pytest.approx(0.810911, abs=1e-6)
    flagged = jobs.flag_intense(spark, sixty)
    assert flagged.where("intense").count() == 7


def test_crosstab_and_chi_square(spark, sixty):
    cells = {(r["missing_level"], r["intense_level"]): r["n"] for r in jobs.crosstab_margins(spark, sixty).collect()}
    assert cells[("false", "false")] == 49 and cells[("false", "true")] == 4
    assert cells[("true", "false")] == 7 and cells[("true", "true")] == 0
    assert cells[("All", "All")] == 60 and cells[("true", "All")] == 7 and cells[("All", "true")] == 4
    chi = one(jobs.chi_square(spark, sixty))
    assert (chi["chi2"], chi["p_value"], chi["dof"]) == (0.0, 1.0, 1)


def test_missingness_test_as_computed(spark, sixty):
    r = one(jobs.missingness_test(spark, sixty))
    assert (r["n_rows"], r["n_intense"], r["chi2"], r["p_value"], r["dof"]) == (60, 7, 0.0, 1.0, 2)


def test_imputations_replace_only_sentinels(spark, sixty):
    rows = {r["uuid"]: r for r in jobs.impute_random(spark, sixty).collect()}
    for i, v in enumerate(PERCEIVED):
        r = rows[f"P{i:03d}"]
        if v == -1:
            assert r["imputed"] == pytest.approx(2.5) and r["imputed_corrected"] == pytest.approx(3.55)
        else:
            assert r["imputed"] == v and r["imputed_corrected"] == v


def test_imputation_comparison_rows(spark, sixty):
    rows = {r["method"]: r for r in jobs.imputation_comparison(spark, sixty).collect()}
    assert set(rows) == {"mean", "median", "random"}
    assert rows["mean"]["fill_value"] == pytest.approx(3.560377, abs=1e-6)
    assert all(r["n2"] == 60 and 0 <= r["p_value"] <= 1 for r in rows.values())


def test_p_values_at_critical_values(spark):
    df = spark.range(1).select(
        t_two_sided_p(F.lit(2.228138851986274), F.lit(10.0)).alias("t"),
        chi2_upper_p(F.lit(3.841458820694124), F.lit(1.0)).alias("c"),
        t_two_sided_p(F.lit(0.0), F.lit(5.0)).alias("t0"),
        chi2_upper_p(F.lit(0.0), F.lit(2.0)).alias("c0"),
    )
    r = one(df)
    assert r["t"] == pytest.approx(0.05, abs=1e-12)
    assert r["c"] == pytest.approx(0.05, abs=1e-12)
    assert r["t0"] == pytest.approx(1.0) and r["c0"] == pytest.approx(1.0)


def test_nan_null_and_untidy_text(spark, tmp_path):
    # Made-up participants exercising NaN, NULL and untidy group labels.
    rows = [
        dict(uuid="A", age=30, gender=" Male", system="iOS ", hours_in_study=5,
             perceived_average_screen_time=float("nan"), actual_average_screen_time=3.0),
        dict(uuid="B", age=31, gender="male", system="IOS", hours_in_study=5,
             perceived_average_screen_time=-1.0, actual_average_screen_time=4.0),
        dict(uuid="C", age=32, gender="male", system="android", hours_in_study=5,
             perceived_average_screen_time=3.0, actual_average_screen_time=-1.0),
        dict(uuid="D", age=None, gender="female", system="Android", hours_in_study=5,
             perceived_average_screen_time=2.0, actual_average_screen_time=2.5),
        dict(uuid="E", age=33, gender="", system=None, hours_in_study=5,
             perceived_average_screen_time=-1.0, actual_average_screen_time=1.0),
    ]
    folder = write_tables(str(tmp_path), study_participants=rows)
    assert sorted(r["uuid"] for r in jobs.drop_incomplete(spark, folder).collect()) == ["B", "C"]
    assert sorted(r["uuid"] for r in jobs.filter_sentinel(spark, folder).collect()) == ["B", "E"]
    groups = {r["uuid"]: r for r in jobs.imputation_by_group(spark, folder).collect()}
    assert groups["B"]["gender_group"] == "male" and groups["B"]["imputed_mean"] == 3.0
    hist = jobs.histogram(spark, folder).collect()
    assert sum(r["n"] for r in hist) == 4 and len(hist) == 10


def test_comparison_side_tables(spark, sixty, tmp_path):
    result = jobs.compare_imputations(spark, sixty)
    jobs.write_comparison(result, str(tmp_path))
    raw = spark.read.parquet(str(tmp_path / "raw_histogram")).collect()
    assert len(raw) == 10 and sum(r["n"] for r in raw) == 60
    hists = spark.read.parquet(str(tmp_path / "imputed_histograms")).collect()
    per_series = {}
    for r in hists:
        per_series[r["series"]] = per_series.get(r["series"], 0) + r["n"]
    assert per_series == {"mean": 60, "median": 60, "random": 60, "normal": 60}
    profile = {(r["table_name"], r["column_name"]): r["has_missing"] for r in spark.read.parquet(str(tmp_path / "null_profile")).collect()}
    assert profile[("study_participants", "perceived_average_screen_time")] is False


def test_empty_sample_gives_null_test(spark, tmp_path):
    # Made-up participants: only women, so the male sample is empty.
    rows = [
        dict(uuid=f"F{i}", age=30, gender="female", system="iOS", hours_in_study=5,
             perceived_average_screen_time=2.0 + i, actual_average_screen_time=1.0 + i)
        for i in range(4)
    ]
    folder = write_tables(str(tmp_path), study_participants=rows)
    r = one(jobs.ttest_screen_time_by_gender(spark, folder))
    assert (r["n1"], r["n2"]) == (4, 0)
    assert r["t_statistic"] is None and r["p_value"] is None


def test_only_median_jobs_compute_a_median(spark, sixty):
    for job in (jobs.impute_mean, jobs.impute_random, jobs.imputed_stddev, jobs.flag_intense):
        assert "median" not in job(spark, sixty)._jdf.queryExecution().toString().lower()
