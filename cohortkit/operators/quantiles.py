"""Exact medians with bounded memory per task.

Spark's exact ``median`` keeps one count per distinct value of a group and
merges them in one task, so a group with many distinct values is held whole
by one task. Here:

1. A quantile sketch (``percentile_approx``) gives, per group, a narrow value
   bracket around the middle ranks.
2. Exact counts place the bracket: how many values lie below it and inside it.
3. Only the bracket's values (as distinct values with counts) are ranked, so
   the ordered step holds a small fraction of the group.
4. The middle order statistics are read off the ranks; the median is their
   mean (the middle two averaged for an even count).

If a sketch bracket ever misses a middle rank, that group falls back to
Spark's exact median over its own rows, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, value: Column, by: list[str] | None = None, accuracy: int = 100_000) -> DataFrame:
    """Exact median of ``value`` (NULLs skipped) per group of ``by`` columns.

    Returns the ``by`` columns, ``n`` (non-NULL values) and ``median`` (NULL
    when ``n`` is 0; groups without values are absent). NULL group labels form
    their own group. ``accuracy`` sets the sketch: the bracket holds about
    ``8 / accuracy`` of a group's values.
    """
    by = by or []
    key = F.struct(*[F.col(c) for c in by]) if by else F.struct(F.lit(0).alias("_all"))
    x = df.select(key.alias("_key"), value.cast("double").alias("_x")).where(F.col("_x").isNotNull())
    width = 4.0 / accuracy
    bounds = (
        x.groupBy("_key")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx("_x", [max(0.0, 0.5 - width), min(1.0, 0.5 + width)], accuracy).alias("_q"),
        )
        .select(
            "_key",
            "_n",
            F.col("_q")[0].alias("_lo"),
            F.col("_q")[1].alias("_hi"),
            F.floor((F.col("_n") + 1) / 2).alias("_k1"),
            (F.floor(F.col("_n") / 2) + 1).alias("_k2"),
        )
    )
    located = x.join(bounds, "_key", "inner")
    inside = F.col("_x").between(F.col("_lo"), F.col("_hi"))
    below = located.groupBy("_key").agg(F.count_if(F.col("_x") < F.col("_lo")).alias("_below"))
    values = located.where(inside).groupBy("_key", "_x").agg(F.count(F.lit(1)).alias("_m"))
    running = Window.partitionBy("_key").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        values.join(below, "_key", "inner")
        .join(bounds.select("_key", "_k1", "_k2"), "_key", "inner")
        .withColumn("_to", F.col("_below") + F.sum("_m").over(running))
        .withColumn("_from", F.col("_to") - F.col("_m") + 1)
    )

    def covers(k: str) -> Column:
        return (F.col("_from") <= F.col(k)) & (F.col(k) <= F.col("_to"))

    picked = ranked.groupBy("_key").agg(
        F.max(F.when(covers("_k1"), F.col("_x"))).alias("_v1"),
        F.max(F.when(covers("_k2"), F.col("_x"))).alias("_v2"),
    )
    found = bounds.select("_key", "_n").join(picked, "_key", "left").withColumn(
        "_median", (F.col("_v1") + F.col("_v2")) / 2
    )
    missed = found.where(F.col("_median").isNull()).select("_key")
    fallback = x.join(missed, "_key", "left_semi").groupBy("_key").agg(F.median("_x").alias("_exact"))
    result = found.join(fallback, "_key", "left").select(
        "_key", F.col("_n").alias("n"), F.coalesce(F.col("_median"), F.col("_exact")).alias("median")
    )
    return result.select(*[F.col(f"_key.{c}").alias(c) for c in by], "n", "median")
