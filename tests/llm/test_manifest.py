import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests):
    """The root over digests, and for each of them the digests beside its path."""
    beside = [[] for _ in digests]
    below, nodes = [[i] for i in range(len(digests))], digests
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    beside[leaf] += [nodes[j] for j in run if j != k]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [h(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], beside


def expected(rows):
    parts = defaultdict(list)
    for part, key, leaf in rows:
        parts[part].append((key is not None, key or 0, leaf))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    done = {p: climb([leaf for *_, leaf in sorted(parts[p])]) for p in names}
    root, above = climb([done[p][0] for p in names])
    out = Counter()
    for p, upper in zip(names, above, strict=True):
        for (known, key, leaf), beside in zip(sorted(parts[p]), done[p][1], strict=True):
            out[p, key if known else None, leaf, done[p][0], root, h(*beside, *upper)] += 1
    return out


@pytest.mark.parametrize("block_levels", [1, 4])
def test_proofs_equal_brute_force(spark, block_levels):
    rng = random.Random(5)
    sizes = {None: 9, "": 1, "a": 600, "é": 8, "z": 513, "b": 65, "c": 3}
    rows = [(p, rng.choice([None, *range(n)]), h(str(rng.randrange(n)))) for p, n in sizes.items() for _ in range(n)]
    table = spark.createDataFrame(rows, "lang string, id long, leaf string").withColumns({"root": F.lit(1), "part": F.lit("x"), "row": F.lit(None).cast("int")})
    proved = manifest.add_proofs(table.repartition(5), "lang", "id", block_levels=block_levels)
    assert proved.columns == ["lang", "id", "leaf", "part", "row", "subroot", "root", "proof"]
    proof = F.col("proof")
    got = proved.select("lang", "id", "leaf", "subroot", "root", manifest.proof_digest(proof), manifest.fold_proof(F.col("leaf"), proof), manifest.fold_proof(F.lit(h("x")), proof)).collect()
    assert Counter(tuple(r)[:6] for r in got) == expected(rows)
    assert all(r[6] == r["root"] and r[7] != r["root"] for r in got)


def test_few_rows(spark):
    table = spark.createDataFrame([(None, None, None)], "lang string, id long, leaf string")
    assert manifest.add_proofs(table.limit(0), "lang", "id").count() == 0
    assert tuple(manifest.add_proofs(table, "lang", "id").first()) == (None, None, h("-"), h("-"), h("-"), [])


def test_values_are_kept_apart(spark):
    table = spark.createDataFrame([("é", None, 12), ("", "-", None)], "a string, b string, c long")
    got = {r[0] for r in table.select(manifest.value_digest(F.col("a"), F.col("b"), F.col("c"))).collect()}
    assert got == {h("2:é-2:12"), h("0:1:--")}
