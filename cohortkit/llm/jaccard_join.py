"""Link texts whose word shingles have a high Jaccard similarity, exactly.

If two sets are similar enough, they share a token within their first few,
whatever order the tokens are put in. So candidates must share such a prefix token.
The order puts shingles last that are common in the corpus, and breaks ties by a hash.

What is asked for are the groups that links form, not the links. Texts with equal
sets are one node. The texts that share a prefix token are first compared with one
of them, the most typical, which ties most groups of near copies together; then all
pairs are compared that share a token, are still in different groups and have enough
frequent or rare shingles in common. No link between groups is lost, and no group is
ever expanded into all of its pairs.

Most texts have no link at all, as too many of their shingles are in no other text.
They are told first, so only the rest is compared.

Only pairs that may still be links after a look at their sketches have their texts
compared. Every shingle falls on a bit of its set's sketch, which tells whether an odd number
of them did. Every bit in which two sketches differ stands for at
least one shingle that only one of the sets has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.words import Words, batch_words, mix, short_batches, window_hashes
from cohortkit.session import ensure_checkpoint_dir

#: Rounds of comparing the texts that share a token with one of them, before the remaining pairs. Each round
#: spreads the tokens over sixteen times as many such centres as the last.
STAR_ROUNDS = 2
#: Sets that share a token with more others than this are first looked at for shingles that few of them have.
CROWD = 64
#: Shingles that no more sets of a crowd have than this are rare; a rare one makes few pairs.
RARE = 8
#: Percentage of all shingles that are looked for in other texts, for each percent that linked texts may differ by.
COUNTED = 240
#: Shingles are counted in this many buckets.
BUCKETS = 1 << 20
#: Up to so many ids (16 MB) are sent to all tasks to pick texts; more are joined by a shuffle.
SENT_IDS = 2_000_000


def _shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each text's distinct shingles, sorted; a text of fewer words is one shingle."""
    size = np.diff(words.bounds)
    starts = np.flatnonzero(words.room() >= width)
    rows, hashes = [words.row[starts]], [window_hashes(words.hashes, width)[starts]]
    for n in range(1, width):
        short = np.flatnonzero(size == n)
        rows.append(short)
        hashes.append(window_hashes(words.hashes, n)[words.bounds[short]])
    row, token = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((token, row))
    row, token = row[order], token[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (token[1:] != token[:-1])
    return row[new], token[new]


def _fingerprints(row: np.ndarray, token: np.ndarray, n: np.ndarray, seed: int) -> pa.Array:
    """For each row, one number for the set of its n shingles."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(token, seed), dtype=np.uint64)])
    ends = np.cumsum(n)
    return pa.array((total[ends] - total[ends - n]).view(np.int64))


def _sketches(row: np.ndarray, token: np.ndarray, n: np.ndarray) -> pa.Array:
    """For each row, one or two bits for each of its n shingles: whether an odd number of them falls on the bit."""
    bits = np.int64(1) << np.maximum(6, np.ceil(np.log2(np.maximum(n, 1)))).astype(np.int64)
    ends = np.cumsum(bits)
    at = (ends - bits)[row] + (mix(token, 41) & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(at, minlength=int(bits.sum())) & 1).astype(np.uint8))
    offsets = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(odd)])


def _least_difference(a: bytes, b: bytes) -> int:
    """How many shingles only one of two sets has, at least. The longer sketch is folded to the length of the other."""
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short).sum())


def _count_common(docs: DataFrame, width: int) -> np.ndarray:
    """For each bucket of shingles, how common they are: 0, or the logarithm of their count if it stands out.

    Tasks only report buckets that stand out among their own, and the driver gets
    BUCKETS rows at most. A coarse count costs comparisons, never links.
    """

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in batch_words(batch.column(0), lower=True):
                total += np.bincount((_shingles(words, width)[1] >> np.uint64(44)).astype(np.int64), minlength=BUCKETS)
        usual = total.mean()
        high = np.flatnonzero(total > usual + 6 * np.sqrt(usual) + 6)
        yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(total[high])], ["bucket", "n"])

    common = np.zeros(BUCKETS, np.uint8)
    for bucket, n in docs.select("text").mapInArrow(counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        common[bucket] = int(n).bit_length()
    return common


def _linkable(docs: DataFrame, sized: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows of docs whose own shingles, which no other row has, are few enough to leave room for a link.

    Links need common shingles, so a text with too many of its own has none. To
    find enough of them in most texts, a share of all shingles will do, the same in
    every text. sized has the doc_id and n_shingles of every row.
    """
    counted = np.uint64(min(64, -(-COUNTED * 64 * (100 - percent) // 10000)))

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in batch_words(batch.column(1), lower=True):
                row, token = _shingles(words, width)
                chosen = (token & np.uint64(63)) < counted
                row, token = row[chosen], (token[chosen] >> np.uint64(24)).astype(np.int64)
                # Two holders tell as much as many, so no task gets all those of a common shingle.
                order = np.argsort(token, kind="stable")
                needed = np.ones(len(row), bool)
                needed[order[2:]] = token[order[2:]] != token[order[:-2]]
                yield pa.RecordBatch.from_arrays([pa.array(ids[row[needed] + words.first_row]), pa.array(token[needed])], ["node", "token"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
    holders = texts.mapInArrow(tokens, "node bigint, token bigint").repartition("token").groupBy("token").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    own = holders.where("n = 1").groupBy(F.col("node").alias("doc_id")).agg(F.count("*").alias("own"))
    sizes = sized.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("n_shingles").alias("size"), F.count("*").alias("n"))
    left = sizes.join(own, "doc_id", "left").where((F.col("n") > 1) | F.col("own").isNull() | (100 * F.col("own") <= (100 - percent) * F.col("size")))
    return _texts(docs, left.select(F.col("doc_id").alias("node")).checkpoint()).checkpoint()


#: Of the two halves of a set's fingerprint.
SEEDS = (21, 22)
_SET = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint"


def _sets(docs: DataFrame, width: int, percent: int = 0, common: np.ndarray | None = None) -> DataFrame:
    """Size and 128-bit fingerprint of each text's set; with common, also its sketch and its prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(common) if common is not None else None

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch_words(batch.column(1), lower=True):
                row, token = _shingles(words, width)
                n = np.bincount(row, minlength=len(words.bounds) - 1)
                first = np.cumsum(n) - n
                prints = [_fingerprints(row, token, n, seed) for seed in SEEDS]
                columns = [batch.column(0).slice(words.first_row, len(n)), pa.array(n, pa.int64()), *prints]
                if shared:
                    columns.append(_sketches(row, token, n))
                    length = np.where(n > 0, n + (-percent * n // 100) + 1, 0)
                    offsets = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
                    weight = shared.value[(token >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(58)
                    order = np.lexsort((weight | (mix(token, 31) >> np.uint64(6)), row))
                    chosen = token[order][np.arange(len(row)) - first[row] < length[row]]
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(chosen.view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = _SET
    if common is not None:
        schema += ", sketch binary, prefix array<bigint>"
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sets, schema)


def _only(rows: DataFrame, key: str, nodes: DataFrame) -> DataFrame:
    """The rows whose key is one of nodes, picked before anything is shuffled if those are few enough to send."""
    ids = nodes.select(F.col("node").alias(key))
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, key, "left_semi")


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    return _only(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", nodes)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _own_shingles(nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The rare shingles of each set (set_a) among the texts of nodes: how many (own), and those that others have too (rare)."""

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch_words(batch.column(1), lower=True):
                row, token = _shingles(words, width)
                of = _fingerprints(row, token, np.bincount(row, minlength=len(words.bounds) - 1), SEEDS[0])
                yield pa.RecordBatch.from_arrays([of.take(pa.array(row)), pa.array(token.view(np.int64))], ["set_a", "token"])

    # Few tokens repeat within a task, so rows are smaller as they are than as partial counts.
    found = _texts(docs, nodes).mapInArrow(tokens, "set_a bigint, token bigint").repartition("token")
    rare = found.groupBy("token").agg(F.count("*").alias("n")).where(F.col("n") <= RARE)
    # Rows that repeat a text repeat its shingles.
    return found.join(rare, "token").distinct().groupBy("set_a").agg(F.count("*").alias("own"), F.collect_list(F.when(F.col("n") > 1, F.col("token"))).alias("rare"))


def _crowd_pairs(open_: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """All pairs (a, b) of different components in open_ that may be links, where many sets share each token.

    Near copies of one text share most shingles, linked or not, and differ in rare
    ones. Two sets have no more common shingles than either has frequent ones, plus
    the rare ones that both have. So pairs are only made of sets with frequent
    shingles enough for a link, and of sets that share a rare one.
    """
    members = open_.select("node", "component").distinct().checkpoint()
    sets = members.join(nodes.select("node", "set_a", F.col("n_shingles").alias("size")), "node")
    sets = sets.join(_own_shingles(members.select("node"), docs, width), "set_a", "left")
    sets = sets.select("node", "component", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("frequent"), "rare").checkpoint()

    def pairs(rows: DataFrame) -> DataFrame:
        left, right = (rows.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "size", "frequent"))) for side in "ab")
        return left.join(right, "token").where("node_a < node_b AND component_a != component_b")

    def possible(shared: Column) -> Column:
        return (100 + percent) * (F.least("frequent_a", "frequent_b") + shared) >= percent * (F.col("size_a") + F.col("size_b"))

    enough = sets.where(100 * F.col("frequent") >= percent * F.col("size")).drop("component", "rare")
    by_frequent = pairs(open_.select("token", "node", "component").join(enough, "node")).where(possible(F.lit(0)))
    by_rare = pairs(sets.withColumn("token", F.explode("rare"))).groupBy("node_a", "node_b", "size_a", "size_b", "frequent_a", "frequent_b").count().where(possible(F.col("count")))
    return by_frequent.select("node_a", "node_b").union(by_rare.select("node_a", "node_b")).toDF("a", "b")


def _maybe_similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sizes and sketches do not rule out a link."""

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(2).to_numpy()
            apart = np.array([_least_difference(a, b) for a, b in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)], np.int64)
            yield batch.select([0, 1]).filter(pa.array((100 + percent) * apart <= (100 - percent) * size))

    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_shingles_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    sized = pairs.where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
    return sized.select("a", "b", F.col("n_shingles_a") + F.col("n_shingles_b"), "sketch_a", "sketch_b").mapInArrow(near, "a bigint, b bigint")


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of ids whose texts are similar enough."""
    texts = _texts(docs, _ends(pairs))

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sides = []
                for column in (part.column(2), part.column(3)):
                    found = [(row + words.first_row, token) for words in batch_words(column, lower=True) for row, token in [_shingles(words, width)]]
                    row, token = (np.concatenate(x) for x in zip(*found, strict=True))
                    sides.append(np.split(token, np.searchsorted(row, np.arange(1, part.num_rows))))
                both = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides, strict=True)])
                either = np.array([len(a) + len(b) for a, b in zip(*sides, strict=True)]) - both
                yield part.select([0, 1]).filter(pa.array(100 * both >= percent * either))

    joined = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    joined = joined.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a bigint, b bigint").distinct()


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of docs (which needs doc_id and text).

    Texts are lower-cased (A-Z) runs of anything but blanks and the controls 09 to
    0D; their shingles are width words, or all words of a shorter text. Two texts
    are linked if at least percent of their shingles are common. component_id is
    the least doc_id that links reach, the row's own included. A null, empty or
    blank text has no shingles and no links. A null doc_id links nothing either;
    its component_id is null. Rows with one doc_id are one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with short_batches(docs.sparkSession):
        return _similar_groups(docs, width, percent)


def _similar_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    found = _sets(docs, width).checkpoint()
    docs = _linkable(docs, found, width, percent)
    sized = _sets(docs, width, percent, _count_common(docs, width))
    nodes = sized.groupBy("set_a", "set_b", "n_shingles").agg(F.min(F.struct(F.col("doc_id").alias("node"), "sketch", "prefix")).alias("of"))
    nodes = nodes.select("of.*", "n_shingles", "set_a", "set_b").checkpoint()

    # Of several tokens in the prefixes of the very same nodes, one will do.
    # One shuffle serves the counts and the join back.
    tokens = nodes.select("node", F.explode("prefix").alias("token")).repartition("token")
    holders = tokens.groupBy("token").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("node").alias("least"))
    chosen = holders.where("n > 1").groupBy("n", "who", "least").agg(F.min("token").alias("token")).select("token", "n")
    tokens = tokens.join(chosen, "token").checkpoint()
    # The fewer shingles of its own a near copy has, the more common ones are in its prefix.
    typical = tokens.groupBy("node").agg(F.sum(F.log2("n")).alias("typical"))
    tokens = tokens.drop("n").join(typical, "node").checkpoint()

    links = tested = docs.sparkSession.createDataFrame([], "a bigint, b bigint")
    for step in range(STAR_ROUNDS + 1):
        if step:
            groups = connected_components(links).checkpoint()
            now = tokens.join(groups, "node", "left").select("token", "node", F.coalesce("component", "node").alias("component"))
            order = F.xxhash64("node", F.lit(step), F.col("token").bitwiseAND((1 << 4 * step) - 1))
        else:
            now = tokens.withColumn("component", F.col("node"))
            order = F.struct(-F.col("typical"), "node")
        spread = now.groupBy("token").agg(
            F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.min_by(F.struct("node", "component"), order).alias("centre")
        )
        open_ = now.join(spread.where("low < high").select("token", "n", "centre"), "token")
        if step < STAR_ROUNDS:
            pairs = open_.where("component != centre.component").select(F.col("centre.node").alias("a"), F.col("node").alias("b"))
        else:
            open_ = open_.select("token", "node", "component", "n").checkpoint()
            few = open_.where(F.col("n") <= CROWD)
            others = few.select("token", F.col("node").alias("b"), F.col("component").alias("component_b"))
            pairs = few.withColumnRenamed("node", "a").join(others, "token").where("a < b AND component != component_b").select("a", "b")
            pairs = pairs.union(_crowd_pairs(open_.where(F.col("n") > CROWD), nodes, docs, width, percent))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(tested, ["a", "b"], "left_anti").checkpoint()
        links = links.union(_verified(_maybe_similar(pairs, nodes, percent).checkpoint(), docs, width, percent)).checkpoint()
        tested = tested.union(pairs)

    groups = nodes.select("node", "set_a", "set_b", "n_shingles").join(connected_components(links), "node", "left")
    groups = groups.select("set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component"))
    found = found.join(groups, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """docs with only the least doc_id of each group of similar texts, once; rows without an id stay."""
    ids = similar_groups(docs, width, percent).where("doc_id IS NOT NULL").groupBy("doc_id")
    with short_batches(docs.sparkSession):
        ids = ids.agg(F.count("*").alias("n"), F.max(F.col("component_id") != F.col("doc_id")).alias("is_copy")).where("n > 1 OR is_copy").checkpoint()
    few = ids.count() <= SENT_IDS

    def sent(found: DataFrame) -> DataFrame:
        """Sent to all tasks if they are few enough, so that texts stay where they are."""
        return F.broadcast(found.select("doc_id")) if few else found.select("doc_id")

    single = docs.join(sent(ids), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.join(sent(ids.where("NOT is_copy")), "doc_id", "left_semi").select(*docs.columns)
    return single.union(repeated.dropDuplicates(["doc_id"]))
