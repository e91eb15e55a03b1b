"""Distinct counts over any period, from one stored summary per day.

A summary holds sketches of who was seen. Uniting two sketches gives the sketch of both
days together, and those seen on both count once. So any period is covered by just two
runs of days, one from its start and one to its end, which may overlap: runs of 1, 2, 4,
8, ... days are united from shorter ones, each from two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A sketch keeps 2 ** SKETCH_BITS hashes (128 kB at most). It is exact below that many
#: members; its standard error beyond is 0.8 %.
SKETCH_BITS = 14


def summarise_days(rows: DataFrame, day: Column, member: str, counts: dict[str, Column]) -> DataFrame:
    """One row per day, with a sketch for each of counts: the members with a row where its condition holds."""
    sketches = [F.theta_sketch_agg(F.when(cond, F.col(member)), F.lit(SKETCH_BITS)).alias(name) for name, cond in counts.items()]
    return rows.groupBy(day.alias("day")).agg(*sketches)


def _united(rows: DataFrame, by: list[str], names: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(*(F.theta_union_agg(c, F.lit(SKETCH_BITS)).alias(c) for c in names))


def count_periods(summaries: DataFrame, periods: list[int]) -> DataFrame:
    """Distinct members in the periods that end with each summarised day.

    ``summaries`` as from :func:`summarise_days`; a day may have several, for example
    from separate loads. ``periods`` are lengths in calendar days, 1 or more. One row
    per ``last_day`` and ``period_days``, with an estimate for each sketch column.
    """
    names = [c for c in summaries.columns if c != "day"]
    days = _united(summaries, ["day"], names)
    runs, length, found = days.withColumnRenamed("day", "start"), 1, None
    for period in sorted(periods):
        while 2 * length <= period:
            # A day's run counts in the doubled run of the same start, and in the one that starts a run earlier.
            starts = F.explode(F.array("start", F.date_sub("start", length)))
            runs = _united(runs.select(starts.alias("start"), *names), ["start"], names)
            length *= 2
        ends = F.explode(F.array_distinct(F.array(F.date_add("start", length - 1), F.date_add("start", period - 1))))
        part = _united(runs.select(ends.alias("last_day"), *names), ["last_day"], names)
        part = part.select("last_day", F.lit(period).alias("period_days"), *(F.theta_sketch_estimate(c).cast("double").alias(c) for c in names))
        found = part if found is None else found.union(part)
    return found.join(days.select(F.col("day").alias("last_day")), "last_day", "left_semi")
