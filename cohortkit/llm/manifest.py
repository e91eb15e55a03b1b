"""Merkle manifest of a dataset: one digest stands for all rows, and a short proof for each.

Every row is a leaf. The leaves of a part (a language, say), in key order, hang in runs
of eight below their parents, those again, up to the part's root; the parts' roots, in
part order, hang likewise below the root of the dataset. A row's proof holds the digests
beside its path, so a row can be checked against the root without any other row.

The exchange is a butterfly. A block of 4096 aligned leaves is hashed by one task. Then,
round by round, aligned groups of eight blocks, of 64, of 512 and so on swap the roots of
their subtrees: each block sends its own to those blocks of the other groups that stand at
its own place, and all of them hash the common ancestor. After the last round every block
knows the digests beside its path up to the root of its part. Nothing is sent back down.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import run_folder

#: Children of a node.
FANOUT = 8
#: Levels that one task hashes: a block has 4096 leaves.
BLOCK_LEVELS = 4

PROOF = "array<struct<place: int, others: string>>"


def value_digest(*values: Column) -> Column:
    """SHA-256 over values in unambiguous form: `-` for null, else UTF-8 byte count, `:` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    def parent(digest: Column, level: Column) -> Column:
        before = level["place"] * 64
        return F.sha2(F.concat(F.substring(level["others"], F.lit(1), before), digest, F.substring(level["others"], before + 1, F.length(level["others"]))), 256)

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's level upward, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: level["others"]), ""), 256)


def add_proofs(leaves: DataFrame, part: str, key: str, leaf: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add subroot, root and proof to leaves; all rows and other columns stay.

    leaf holds digests of 64 hex digits; a null one becomes the digest of a null value.
    Parts and keys ascend, null first, parts by their bytes as text; rows with equal keys
    ascend by leaf. proof lists, from the leaf's level up to the root, the node's place in
    its run and the digests of the others. The only leaf of a part is also its subroot.
    An empty table gives an empty one.
    """
    folder = run_folder(leaves.sparkSession, "manifest")
    leaves = leaves.withColumn(leaf, F.coalesce(leaf, value_digest(F.lit(None))))
    rows, blocks = _climb(leaves, F.col(part), key, leaf, block_levels, f"{folder}/parts")
    subroots = blocks.where("block = 0").select("part", "top")
    part_rows, part_blocks = _climb(subroots, F.lit(None), "part", "top", block_levels, f"{folder}/root")
    roots = _with_proofs(part_rows, part_blocks.select("part", "block", "proof", F.lit("").alias("subroot"), F.col("top").alias("root")), block_levels)
    roots = roots.select(F.col("row.part").alias("part"), "root", F.col("proof").alias("upper"))
    blocks = blocks.join(roots, "part").select("part", "block", F.concat("proof", "upper").alias("proof"), F.col("top").alias("subroot"), "root")
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    return _with_proofs(rows, blocks, block_levels).select(*(F.col("row")[c].alias(c) for c in kept), "subroot", "root", "proof")


def _climb(leaves: DataFrame, part: Column, key: str, leaf: str, block_levels: int, path: str) -> tuple[DataFrame, DataFrame]:
    """The leaves in order, and for each block of them the part's root (top) and the proof of the block's own.

    Both are written below path first, since places in the order must not change when a
    task runs again.
    """
    spark = leaves.sparkSession
    # Null parts come first; among equal leaves the row's place in the input decides, which splits hot keys.
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), part.cast("string")), F.lit("")).alias("part"),
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("tie"),
    )
    order = ["part", f"row.`{key}`", f"row.`{leaf}`", "tie"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows.select("part", "row", F.monotonically_increasing_id().alias("id")).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows").withColumns({"leaf": F.col("row")[leaf], "slice": F.shiftright("id", 33)})

    slices = rows.groupBy("part", "slice").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    of_part = Window.partitionBy("part")
    before = of_part.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("part", "slice", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(of_part).alias("n"))
    rows = rows.join(slices, ["part", "slice"]).withColumn("at", F.col("id") + F.col("shift"))
    rows = rows.withColumn("block", F.floor(F.col("at") / FANOUT**block_levels)).drop("slice", "id", "shift")

    def block_root(rows: pa.Table) -> pa.Table:
        *_, top = _hash_block(rows, block_levels)
        blocks = -(-rows["n"][0].as_py() // FANOUT**block_levels)
        return pa.table({"part": rows["part"][:1], "block": rows["block"][:1], "top": [top], "n": [blocks]})

    blocks = rows.select("part", "block", "at", "leaf", "n").groupBy("part", "block").applyInArrow(block_root, "part string, block long, top string, n long")
    blocks = blocks.withColumn("proof", F.expr(f"cast(array() as {PROOF})"))
    most, span = slices.agg(F.max("n")).first()[0] or 0, 1
    while span * FANOUT**block_levels < most:
        blocks, span = _exchange(blocks, span), span * FANOUT
    blocks.write.parquet(f"{path}/blocks")
    return rows, spark.read.parquet(f"{path}/blocks")


def _exchange(blocks: DataFrame, span: int) -> DataFrame:
    """One round: nodes of span blocks swap digests in runs of FANOUT, and each block hashes the ancestor.

    A block at some seat of its node meets the blocks at the same seat of the others. The
    last node of a part may lack seats; its blocks then stand in for them.
    """
    last = F.floor((F.col("n") - 1) / span)
    blocks = blocks.withColumns({"node": F.floor(F.col("block") / span), "own": F.col("block") % span, "last": last})
    present = F.col("n") - F.col("last") * span
    seats = F.when((F.col("node") == F.col("last")) & (F.col("node") % FANOUT > 0), F.sequence("own", F.lit(span - 1).cast("bigint"), present))
    blocks = blocks.withColumn("seat", F.explode(F.coalesce(seats, F.array("own"))))
    run = Window.partitionBy("part", F.floor(F.col("node") / FANOUT), "seat")
    place = (F.col("node") % FANOUT).cast("int")
    met = blocks.withColumns({"place": place, "run": F.array_sort(F.collect_list(F.struct(place.alias("place"), "top")).over(run))}).where("seat = own")
    others = F.array_join(F.transform(F.filter("run", lambda x: x["place"] != F.col("place")), lambda x: x["top"]), "")
    level = F.array(F.struct("place", others.alias("others")))
    parent = F.sha2(F.array_join(F.transform("run", lambda x: x["top"]), ""), 256)
    # A part that has come down to one node is finished.
    return met.select(
        "part",
        "block",
        F.when(F.col("last") == 0, F.col("top")).otherwise(parent).alias("top"),
        "n",
        F.when(F.col("last") == 0, F.col("proof")).otherwise(F.concat("proof", level)).alias("proof"),
    )


def _hash_block(rows: pa.Table, block_levels: int) -> tuple[pa.Table, list[list[str]], str]:
    """The leaves of a block in order, for each level the digests beside each node, and the block's root.

    A block that is all of its part is finished once one node is left.
    """
    rows = rows.sort_by("at")
    digests, levels = rows["leaf"].to_pylist(), []
    whole = rows["n"][0].as_py() <= FANOUT**block_levels
    while len(digests) > 1 if whole else len(levels) < block_levels:
        runs = ["".join(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        levels.append([run[:at] + run[at + 64 :] for run in runs for at in range(0, len(run), 64)])
        digests = [hashlib.sha256(run.encode()).hexdigest() for run in runs]
    return rows, levels, digests[0]


def _with_proofs(rows: DataFrame, blocks: DataFrame, block_levels: int) -> DataFrame:
    """row, subroot, root and the whole proof of every leaf, from those of its block."""
    schema = rows.select("row").schema.add("subroot", "string").add("root", "string").add("proof", blocks.schema["proof"].dataType)

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows, levels, _ = _hash_block(rows, block_levels)
        upper = block["proof"][0].as_py()
        # All different steps of proofs once, and which of them each leaf takes.
        others = pa.array([x for level in levels for x in level] + [u["others"] for u in upper], pa.string())
        places = [np.arange(len(level)) % FANOUT for level in levels] + [np.array([u["place"] for u in upper], dtype=np.int64)]
        at, firsts = np.arange(len(rows)), np.cumsum([0, *map(len, levels)])
        steps = [firsts[k] + at // FANOUT**k for k in range(len(levels))] + [np.full(len(at), firsts[-1] + k) for k in range(len(upper))]
        taken = pa.array(np.stack(steps, axis=1).ravel() if steps else np.zeros(0, np.int64))
        proofs = pa.StructArray.from_arrays([pa.array(np.concatenate(places), pa.int32()).take(taken), others.take(taken)], ["place", "others"])
        proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(steps), pa.int32()), proofs)
        same = np.zeros(len(at), dtype=np.int64)
        return pa.table({"row": rows["row"], "subroot": block["subroot"].take(same), "root": block["root"].take(same), "proof": proofs})

    return rows.groupBy("part", "block").cogroup(blocks.groupBy("part", "block")).applyInArrow(prove, schema)
