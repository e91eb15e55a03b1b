"""Exact medians with bounded memory equal the plain exact median."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.quantiles import exact_median


def _groups(seed):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", None, "single", "pair", "same"]:
        n = {"single": 1, "pair": 2, "same": 9}.get(g, rnd.randint(50, 400))
        for _ in range(n):
            v = 7.0 if g == "same" else rnd.choice([rnd.gauss(3, 2), round(rnd.uniform(0, 5), 1), 1e6])
            rows.append((g, v if rnd.random() > 0.05 else None))
    rows.append(("empty", None))
    return rows


@pytest.mark.parametrize("accuracy", [1, 3, 100, 100_000])
def test_matches_pandas_median(spark, accuracy):
    rows = _groups(accuracy)
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, F.col("v"), ["g"], accuracy).collect()}
    frame = pd.DataFrame(rows, columns=["g", "v"]).fillna({"g": "<null>"})
    want = frame.dropna(subset=["v"]).groupby("g")["v"].agg(["count", "median"])
    assert set(got) == {None if g == "<null>" else g for g in want.index}
    for g, row in want.iterrows():
        n, median = got[None if g == "<null>" else g]
        assert n == row["count"] and median == pytest.approx(row["median"], abs=0, rel=1e-12)


def test_global_median(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 4, 2, 3, 3]], "v DOUBLE")
    assert [tuple(r) for r in exact_median(df, F.col("v")).collect()] == [(6, 3.0)]


def test_bounded_median_option_gives_the_same_fills(spark, odd):
    from cohortkit.functions.missing import text_group
    from cohortkit.operators.impute import drop_incomplete, fill_statistics, impute_by_group
    from cohortkit.sources.tables import read_participants

    p = drop_incomplete(read_participants(spark, odd))
    v = "perceived_average_screen_time"
    a = fill_statistics(p, v).first().asDict()
    b = fill_statistics(p, v, median="bounded").first().asDict()
    assert a == b

    def rows(method):
        out = impute_by_group(p, v, text_group("gender"), keep=["uuid"], median=method)
        return sorted(tuple(r) for r in out.collect())

    assert rows("spark") == rows("bounded")
