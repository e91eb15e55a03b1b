import random

import numpy as np

from cohortkit.llm import jaccard_join
from cohortkit.llm.jaccard_join import keep_one_of_each, similar_groups


def brute_force(rows, width, percent):
    sets = {}
    for _, doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(11)
    common = [f"c{k}" for k in range(12)]
    texts = [None, "", " \n", "one", "One", "two words", "one two three", "ONE two\nthree", "x " * 40, "x " * 50]
    for base in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 80))] + common
        for _ in range(12):  # chains of edits, so that groups are wider than a link
            if rng.random() < 0.5:
                words = list(words)
                words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
            texts.append(" ".join(words))
    ids = rng.sample(range(1000), len(texts))
    rows = [(k, i, t) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    docs = spark.createDataFrame([*rows, rows[30]], "n_shingles long, doc_id long, text string").repartition(3)
    for width, percent, crowd in ((4, 85, 32), (5, 80, 2)):
        monkeypatch.setattr(jaccard_join, "CROWD", crowd)
        monkeypatch.setattr(jaccard_join, "RARE", crowd // 2 + 1)
        expected = brute_force(rows, width, percent)
        got = similar_groups(docs, width, percent).collect()
        assert len(got) == len(rows) + 1
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected


def test_texts_with_a_common_notice_are_not_compared(spark, monkeypatch):
    notice = " ".join(f"n{k}" for k in range(60))  # made up, as are the texts around it
    texts = [f"{notice} " + " ".join(f"t{i}w{k}" for k in range(600)) for i in range(24)]
    texts.append(texts[3] + " end")
    crowds, own_shingles = [], jaccard_join._own_shingles
    monkeypatch.setattr(jaccard_join, "CROWD", 2)
    monkeypatch.setattr(jaccard_join, "_own_shingles", lambda nodes, *rest: crowds.append(nodes.count()) or own_shingles(nodes, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r["doc_id"]: r["component_id"] for r in similar_groups(docs, 4, 85).collect()}
    assert got == {i: 3 if i == 24 else i for i in range(25)}
    assert crowds == [0]


def test_near_copies_below_the_threshold_make_few_pairs(spark, monkeypatch):
    # Made-up texts: copies of one text with changes in 1 to 4 places, some of which several copies share.
    rng = random.Random(5)
    base = [f"w{k}" for k in range(100)]
    rows = []
    for i in range(240):
        words = list(base)
        for at in rng.sample(range(4, 96), 1 + i % 4):
            words[at] = f"new{rng.randrange(6)}"
        rows.append((i, i, " ".join(words)))
    compared, maybe_similar = [], jaccard_join._maybe_similar
    monkeypatch.setattr(jaccard_join, "_maybe_similar", lambda pairs, *rest: compared.append(pairs.count()) or maybe_similar(pairs, *rest))
    got = similar_groups(spark.createDataFrame(rows, "n long, doc_id long, text string").repartition(4), 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows, 4, 85)
    assert sum(compared) < 20 * len(rows)


def test_keeps_one_and_rows_without_id(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(3, text), (2, text + " end"), (None, text), (5, None), (6, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0) for r in keep_one_of_each(docs).collect()) == [0, 2, 5, 6]
    assert sorted((r["doc_id"] or 0) for r in keep_one_of_each(docs.union(docs.where("doc_id > 0"))).collect()) == [0, 2, 5, 6]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 1 << 63, 900).astype(np.uint64)
    for own in (0, 5, 100, 5000):
        sets = [np.sort(shared), np.sort(np.concatenate([shared[own // 20 :], rng.integers(0, 1 << 63, own).astype(np.uint64)]))]
        sizes = np.array([len(s) for s in sets])
        a, b = jaccard_join._sketches(np.repeat([0, 1], sizes), np.concatenate(sets), sizes).to_pylist()
        difference = own + own // 20
        assert 0.5 * min(difference, 500) <= jaccard_join._least_difference(a, b) <= difference
