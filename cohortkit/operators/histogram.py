"""Equal-width histograms over each group's own range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.missing import nan_to_null
from cohortkit.operators.impute import as_scalar


def histogram(df: DataFrame, value: Column | str, bins: int = 10, by: list[str] | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from each group's minimum to maximum.

    Bins are left-closed; the last also holds the maximum. NULL and NaN are
    skipped; a constant group is widened by 0.5 each way. Every bin appears,
    empty ones with ``n = 0``; groups with no value have no rows.

    Without ``by`` the range is a scalar subquery; with ``by`` it is a grouped
    aggregate joined back on the group keys (a hot group is split by adaptive
    skew-join handling, and the counts use map-side partial aggregation).
    """
    by = by or []
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*by, nan_to_null(v).alias("_x")).where(F.col("_x").isNotNull())
    raw = base.groupBy(*by).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    same = F.col("_min") == F.col("_max")
    ranges = raw.select(
        *by,
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).where(F.col("_lo").isNotNull()).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def bin_of(x: Column, lo: Column, w: Column) -> Column:
        return F.least(F.lit(bins), (F.floor((x - lo) / w) + 1).cast("int"))

    if by:
        located = base.join(ranges, by, "inner")
        counts = located.select(*by, bin_of(F.col("_x"), F.col("_lo"), F.col("_w")).alias("bin"))
    else:
        r = as_scalar(ranges)
        counts = base.select(bin_of(F.col("_x"), r["_lo"], r["_w"]).alias("bin"))
    counts = counts.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
    )
    return grid.join(counts, [*by, "bin"], "left").select(
        *by, "bin", "bin_low", "bin_high", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
