"""Iterated regression imputation recovers exact linear relations."""

import random

import pytest

from cohortkit.operators.iterative import iterative_impute
from cohortkit.plans import readings as jobs


def test_recovers_linear_relations(spark):
    # Made-up rows where b = 2a + 1 and c = 3 - a + 0.5 b hold exactly.
    rnd = random.Random(3)
    rows, truth = [], {}
    for i in range(300):
        a = rnd.uniform(-5, 5)
        b = 2 * a + 1
        c = 3 - a + 0.5 * b
        truth[i] = (a, b, c)
        rows.append((i, a, None if i % 7 == 0 else b, float("nan") if i % 11 == 0 else c))
    df = spark.createDataFrame(rows, "id LONG, a DOUBLE, b DOUBLE, c DOUBLE")
    result = iterative_impute(df, ["a", "b", "c"], ["id"], max_rounds=30, tol=1e-9)
    got = {r["id"]: (r["a"], r["b"], r["c"]) for r in result.table.collect()}
    assert len(got) == 300 and result.rounds >= 1
    for i, (a, b, c) in truth.items():
        assert got[i][0] == a
        assert got[i][1] == pytest.approx(b, abs=1e-6)
        assert got[i][2] == pytest.approx(c, abs=1e-6)


def test_sensor_job_keeps_observed_values(spark, odd):
    out = jobs.iterative_sensor_imputation(spark, odd)
    clean = {(r["uuid"], r["eventid"]): r for r in jobs.readings(spark, odd).collect()}
    rows = out.collect()
    assert len(rows) == len(clean)
    for r in rows:
        before = clean[(r["uuid"], r["eventid"])]
        for f in jobs.READING_FEATURES:
            assert r[f] is not None
            if before[f] is not None:
                assert r[f] == before[f]
        for f in jobs.FRACTIONS:
            assert 0.0 <= r[f] <= 1.0
