"""Sharding by a hierarchical weighted hash tree.

Shards hang in racks and racks in regions, or in any other tree. A row descends from
the root: at each node every child draws a number from a hash of the row's key and the
child's name, scaled by the child's weight, and the least draw wins. A child of twice
the weight wins twice as often, and a node weighs as much as its shards together.

The draws of a child depend on nothing but the key, its name and its weight. So when
weights change, rows move only at nodes whose children changed, into those that became
heavier or out of those that became lighter; a shard added with a branch of its own
takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard are numbered in this many independent blocks.
NUMBERING_BLOCKS = 1024
#: Equal rows are spelled out in runs of at most this many.
COPY_RUN = 1 << 16


@dataclass(frozen=True)
class Node:
    """A part of the tree: a shard with a number and a weight, or a group of nodes.

    Names must differ among the children of a node.
    """

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight

    def shards(self) -> Iterator[Node]:
        if self.children:
            for child in self.children:
                yield from child.shards()
        else:
            yield self


def shard_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal shards: regions of racks of shards, numbered from 0 in that order."""
    return Node("", tuple(
        Node(f"region {r}", tuple(
            Node(f"rack {k}", tuple(Node(f"shard {s}", shard=(r * racks + k) * shards + s) for s in range(shards)))
            for k in range(racks)))
        for r in range(regions)))


def with_new_shard(tree: Node, weight: float = 1.0) -> Node:
    """The tree of shards with one more, which gets a region and a rack of its own.

    That is what keeps all rows in place that the new shard does not take. A shard
    put into an existing rack would also draw rows to its neighbours there.
    """
    number = 1 + max(s.shard for s in tree.shards())
    shard = Node("shard 0", shard=number, own_weight=weight)
    regions = tree.children or (tree,)
    return Node("", (*regions, Node(f"region of shard {number}", (Node("rack 0", (shard,)),))))


def shard_of(key: Column, tree: Node) -> Column:
    """The number of the shard that key falls into; a null key is a key like any other.

    Needs no shuffle. Children of weight 0 get no rows; a tree without weight is an error.
    """
    if not tree.weight > 0:
        raise ValueError("a tree needs a shard with a weight above 0")
    levels, nodes = [], [tree]
    while any(n.children for n in nodes):
        below, choices = [], []
        for node in nodes:
            options = []
            for child in node.children or (node,):
                if child.weight > 0:
                    options.append(f"named_struct('name', '{_quoted(child.name)}', 'weight', {float(child.weight)!r}D, 'at', {len(below)})")
                    below.append(child)
            choices.append(f"array({', '.join(options)})")
        levels.append(F.expr(f"array({', '.join(choices)})"))
        nodes = below
    at = F.lit(0)
    for depth, choices in enumerate(levels):
        def draw(child: Column, depth: int = depth) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(depth), child["name"], key), 11)
            return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / child["weight"]).alias("draw"), child["at"].alias("at"))

        at = F.array_min(F.transform(F.get(choices, at), draw))["at"]
    return F.get(F.expr(f"array({', '.join(str(n.shard) for n in nodes)})"), at)


def _quoted(name: str) -> str:
    return name.replace("\\", "\\\\").replace("'", "\\'")


def number_rows(rows: DataFrame, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in column name.

    All columns must be comparable, and the numbers follow from their values alone, so
    a task that runs again gives the same ones. Equal rows are counted before they are
    shuffled. A shard is numbered in many blocks, by a hash of the row, and each block
    starts where those before it end; no task orders a whole shard.
    """
    columns = rows.columns
    block = F.pmod(F.xxhash64(*columns), F.lit(NUMBERING_BLOCKS))
    counted = rows.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("_block", block)
    sizes = counted.groupBy(shard, "_block").agg(F.sum("_copies").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard).alias("_shard"), F.col("_block").alias("_of"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_block").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("_before", F.coalesce(F.sum("_copies").over(inside), F.lit(0)))
    placed = placed.join(starts, F.col(shard).eqNullSafe(F.col("_shard")) & (F.col("_block") == F.col("_of")))
    first = F.col("_start") + F.col("_before")
    runs = placed.withColumns({"_first": first, "_end": first + F.col("_copies")})
    runs = runs.withColumn("_run", F.explode(F.sequence("_first", F.col("_end") - 1, F.lit(COPY_RUN))))
    return runs.select(*columns, F.explode(F.sequence("_run", F.least(F.col("_run") + COPY_RUN, "_end") - 1)).alias(name))
