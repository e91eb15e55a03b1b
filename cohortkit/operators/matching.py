"""One-to-many assignment within groups, in place of forming all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.numbering import number_within

#: A donor with more takers than this is joined to them in several parts.
TAKERS_PER_PART = 1 << 18


def assign_donors(takers: DataFrame, donors: DataFrame, groups: list[str], taker: str, donor: str) -> DataFrame:
    """Give every row of takers a donor of its group, spreading the donors evenly.

    takers and donors have the columns of ``groups`` and an id each (``taker``,
    ``donor``), unique in its table. Adds to takers ``n_donors``, the donors in the
    group, and all columns of the donor's row; without a donor these are NULL. A NULL
    in ``groups`` matches nothing. How often two donors of a group are used differs
    by one at most. The choice depends on the ids alone.

    Takers and donors are numbered within their groups, and taker i gets donor i mod
    ``n_donors``. So rows meet by group and number, which spreads a group of any size,
    and no pairs are formed.
    """
    sizes = donors.dropna(subset=groups).groupBy(*groups).agg(F.count("*").alias("n_donors"))
    takers = takers.join(sizes, groups, "left").withColumn("n_donors", F.coalesce("n_donors", F.lit(0)))
    matched = number_within(takers.where("n_donors > 0"), groups, [taker], "_turn")
    matched = matched.withColumns({"_number": F.col("_turn") % F.col("n_donors"), "_part": F.floor(F.col("_turn") / F.col("n_donors") / TAKERS_PER_PART)})

    parts = matched.groupBy(*groups).agg(F.max("_part").alias("_parts"))
    given = number_within(donors.dropna(subset=groups), groups, [donor], "_number").join(parts, groups)
    given = given.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), "_parts"))).drop("_parts")
    found = matched.join(given, [*groups, "_number", "_part"]).drop("_turn", "_number", "_part")
    return found.unionByName(takers.where("n_donors = 0"), allowMissingColumns=True)
