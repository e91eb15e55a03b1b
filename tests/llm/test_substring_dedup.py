import hashlib
import random

from cohortkit.llm.substring_dedup import remove_repeats


def brute_force(rows, window):
    """Expected (words, removed, digest) of rows in the order of their ids."""
    first, out = {}, {}
    split = {(k, i): (t or "").encode().split() for k, i, t in rows}
    for (_, doc_id), words in sorted((x for x in split.items() if x[0][1] is not None), key=lambda x: x[0][1]):
        for i in range(len(words) - window + 1):
            place = first.setdefault(tuple(words[i : i + window]), (doc_id, i))
            first[tuple(words[i : i + window])] = min(place, (doc_id, i))
    for (k, doc_id), words in split.items():
        gone = set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i : i + window])] < (doc_id, i):
                gone.update(range(i, i + window))
        kept = [w for i, w in enumerate(words) if i not in gone]
        out[k] = (len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest())
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)

    def text(n, words):
        return "".join(f"{rng.choice('abÉ')}{rng.randrange(words)}" + rng.choice([" ", "\n", "\t ", " x "]) for _ in range(n))

    shared = [text(n, 50) for n in (19, 20, 21, 45, 300)]
    texts = [None, "", " ", "word " * 70, "word " * 25, shared[4], shared[4], shared[4][37:]]
    for _ in range(60):
        parts = [text(rng.randrange(40), 50), rng.choice(shared), text(rng.randrange(3), 9), rng.choice(shared)[rng.randrange(60) :]]
        texts.append(" ".join(parts))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [(k, i, t) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    rows += [(900, None, shared[4]), (901, rows[20][1], rows[20][2])]  # no id; a repeated row
    docs = spark.createDataFrame(rows, "n_words long, doc_id long, text string").withColumnRenamed("n_words", "row").repartition(5)
    got = {r["row"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in remove_repeats(docs).collect()}
    assert got == brute_force(rows, 20)


def test_text_keeps_its_lines_and_empty_table(spark):
    passage = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(1, passage), (2, f"before\n{passage}\nafter  it")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()} == {1: passage, 2: "before\nafter it"}
    assert remove_repeats(docs.limit(0)).count() == 0
