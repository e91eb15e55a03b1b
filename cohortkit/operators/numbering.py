"""Numbers for the rows of groups of any size, without ordering a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each group is numbered in this many independent blocks.
BLOCKS = 1024


def number_within(rows: DataFrame, groups: list[str], by: list[str], name: str, size: str | None = None) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    With ``size``, a row takes that many numbers and ``name`` is its first. The
    numbers follow from the values of ``by`` alone, in an arbitrary order, so they
    are the same on every run if no two rows of a group are equal there. A hash of
    ``by`` deals each group into blocks; a block starts where those before it end.
    """
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*by), F.lit(BLOCKS)))
    taken = F.col(size) if size else F.lit(1).cast("long")
    sizes = rows.groupBy(*groups, "_block").agg(F.sum(taken).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    names = {c: f"_of_{i}" for i, c in enumerate([*groups, "_block"])}
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size").withColumnsRenamed(names)
    # Rows that a join has dealt out by group alone would else stay so, a whole group in one task.
    rows = rows.repartition(*groups, "_block")
    inside = Window.partitionBy(*groups, "_block").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum(taken).over(inside), F.lit(0)))
    same = [F.col(c).eqNullSafe(F.col(of)) for c, of in names.items()]
    return placed.join(starts, same).withColumn(name, F.col("_start") + F.col("_before")).drop("_start", "_before", "_block", *names.values())
