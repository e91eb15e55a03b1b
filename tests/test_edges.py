"""Edge cases: constant and empty histograms, a single group in a chi-square."""

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.histogram import histogram
from cohortkit.plans import participants as jobs
from tests.tables import write_tables


def test_constant_column_is_widened(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,), (float("nan"),)], "v DOUBLE")
    bins = sorted(histogram(df, "v", bins=10).collect(), key=lambda r: r["bin"])
    assert len(bins) == 10 and sum(r["n"] for r in bins) == 2
    assert bins[0]["bin_low"] == pytest.approx(1.5) and bins[-1]["bin_high"] == pytest.approx(2.5)
    assert [r["n"] for r in bins if r["n"]] == [2] and bins[5]["n"] == 2


def test_all_null_column_has_no_bins(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v DOUBLE")
    assert histogram(df, F.col("v"), bins=10).count() == 0


def test_single_system_group_gives_null_test(spark, tmp_path):
    # Made-up participants who all use the same phone system.
    rows = [
        dict(uuid=f"U{i}", age=30, gender="male", system=" iOS", hours_in_study=5,
             perceived_average_screen_time=-1.0 if i % 2 else 3.0, actual_average_screen_time=2.0)
        for i in range(6)
    ]
    folder = write_tables(str(tmp_path), study_participants=rows)
    r = jobs.chi_square_missing_by_system(spark, folder).first()
    assert (r["n_rows"], r["n_groups"], r["dof"]) == (6, 1, 0)
    assert r["chi2"] is None and r["p_value"] is None
