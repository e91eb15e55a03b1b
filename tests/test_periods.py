"""Distinct counts over periods, from day summaries."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from cohortkit.operators.periods import count_periods, summarise_days

FIRST = date(2020, 1, 1)


def test_any_period_equals_a_recount(spark):
    rng = random.Random(2)
    rows = [(FIRST + timedelta(rng.choice([0, 1, 5, 6, 7, 40, 41, 300]) + rng.randrange(3)), f"u{rng.randrange(60)}", rng.random() < 0.2) for _ in range(900)]
    table = spark.createDataFrame(rows, "at date, who string, low boolean")
    counts = {"everyone": F.lit(True), "low": F.col("low")}
    # Summaries of two loads, which share days.
    summaries = summarise_days(table.where("who < 'u3'"), F.col("at"), "who", counts).union(summarise_days(table.where("who >= 'u3'"), F.col("at"), "who", counts))
    periods = [1, 2, 3, 7, 31, 365]
    got = sorted(tuple(r) for r in count_periods(summaries, periods).collect())
    expected = []
    for day in sorted({r[0] for r in rows}):
        for n in periods:
            inside = [r for r in rows if day - timedelta(n) < r[0] <= day]
            expected.append((day, n, len({r[1] for r in inside}), len({r[1] for r in inside if r[2]})))
    assert got == expected


def test_large_counts_are_close(spark):
    table = spark.range(120_000).select(F.date_add(F.lit(FIRST), (F.col("id") % 9).cast("int")).alias("at"), (F.col("id") % 90_000).cast("string").alias("who"))
    got = count_periods(summarise_days(table, F.col("at"), "who", {"n": F.lit(True)}), [9])
    assert abs(got.where(F.col("last_day") == FIRST + timedelta(8)).first()["n"] / 90_000 - 1) < 0.05
