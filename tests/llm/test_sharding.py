from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.sharding import Node, number_rows, shard_of, shard_tree, with_new_shard


def placed(spark, tree, n=20000):
    return {r["id"]: r["shard"] for r in spark.range(n).select("id", shard_of(F.col("id"), tree).alias("shard")).collect()}


def test_rows_follow_weights(spark):
    tree = Node("", (
        Node("it's far", (Node("a", shard=0, own_weight=1), Node("b", shard=1, own_weight=3))),
        Node("near", (Node("a", shard=2, own_weight=4), Node("off", shard=3, own_weight=0))),
        Node("lone", shard=4, own_weight=2),
    ))
    sizes = Counter(placed(spark, tree).values())
    assert set(sizes) == {0, 1, 2, 4}
    for shard, weight in {0: 1, 1: 3, 2: 4, 4: 2}.items():
        assert abs(sizes[shard] - 2000 * weight) < 250


def test_one_more_shard_takes_rows_only_into_itself(spark):
    tree = shard_tree(3, 2, 4)
    for number in (24, 25, 26):
        grown = with_new_shard(tree)
        before, after = placed(spark, tree), placed(spark, grown)
        moved = {after[k] for k in before if before[k] != after[k]}
        assert moved == {number}
        assert abs(sum(s == number for s in after.values()) - 20000 / (number + 1)) < 150
        tree = grown


def test_movement_stays_in_the_changed_branch(spark):
    def tree(weight):
        inner = (Node("a", shard=0), Node("b", shard=1, own_weight=weight))
        return Node("", (Node("x", (Node("k", inner), Node("l", (Node("a", shard=2),)))), Node("y", (Node("m", (Node("a", shard=3), Node("b", shard=4))),))))

    light, heavy = placed(spark, tree(1)), placed(spark, tree(2))
    moves = {(light[k], heavy[k]) for k in light if light[k] != heavy[k]}
    assert moves and all(source != 1 and target in (0, 1, 2) for source, target in moves)


def test_numbers_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr("cohortkit.llm.sharding.COPY_RUN", 7)
    monkeypatch.setattr("cohortkit.llm.sharding.NUMBERING_BLOCKS", 5)
    rows = [(k % 3 or None, k, "x") for k in range(100)] + [(1, None, None)] * 40 + [(None, None, "")] * 3 + [(4, 0, "")]
    table = spark.createDataFrame(rows, "shard int, doc_id long, text string")
    slots = defaultdict(list)
    got = number_rows(table).collect()
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert Counter(tuple(r)[:3] for r in got) == Counter(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert number_rows(table.limit(0)).count() == 0
    assert sorted(map(tuple, number_rows(table.repartition(3)).collect()), key=repr) == sorted(map(tuple, got), key=repr)


def test_odd_trees_and_keys(spark):
    assert set(placed(spark, with_new_shard(Node("", shard=0, own_weight=0)), 10).values()) == {1}
    with pytest.raises(ValueError, match="weight"):
        shard_of(F.lit(1), Node("", (Node("a", shard=0, own_weight=0),)))
    keys = spark.createDataFrame([(None,), (None,), ("",)], "k string")
    assert len({r[0] for r in keys.where("k IS NULL").select(shard_of(F.col("k"), shard_tree(3, 2, 4))).collect()}) == 1
