import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from cohortkit.llm.filter_audit import count_failures, failed_filters, filter_interactions

TEXTS = [None, "", " \n ", "a # b", "Big TOWN", " ".join(f"w{k}" for k in range(200)), "x y " * 100, "é" * 5 + "\x0bÉ", " ".join(f"w{k}" for k in range(199)) + " $", "W" + "x" * 32, "W" + "x" * 33]


def letters(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return "".join(k for k, failed in tests.items() if failed)


def brute_force(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    ids = {}
    for i, text, _ in docs:
        ids.setdefault(text or "", []).append(float("inf") if i is None else i)
    out = Counter()
    parts = {lang or "" for *_, lang in docs}
    orders = ["".join(p) for p in permutations("ABCDE")]
    for i, text, lang in docs:
        fails = letters(text) + ("E" if min(ids[text or ""]) < (float("inf") if i is None else i) else "")
        good, toxic = marks.get(i, (False, False))
        for order in orders:
            gone = False
            for step, f in enumerate(order, 1):
                at = (lang or "", order, step)
                out[*at, "unique_fails"] += fails == f
                if f in fails:
                    out[*at, "redundant" if gone else "removed"] += 1
                    out[*at, "good_lost"] += good and not gone
                    out[*at, "toxic_lost"] += toxic and not gone
                    out[lang or "", f, "shapley"] += not gone
                    gone = True
                out[*at, "kept"] += not gone
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return sorted((p, o, s, *(out[p, o, s, n] for n in names), out[p, o[s - 1], "shapley"]) for p in parts for o in orders for s in range(1, 6))


def write_docs(spark, docs, folder):
    spark.createDataFrame(docs, "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(folder)


def test_letters(spark):
    table = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    assert [r[0] for r in table.select(failed_filters(F.col("text"))).collect()] == [letters(t) for t in TEXTS]


def test_later_files_retract_earlier_firsts(spark, scratch):
    rng = random.Random(3)
    # Ids fall from file to file, so texts often get a new first document.
    files = [[(rng.choice([None, rng.randrange(40 * k, 40 * k + 60)]), rng.choice(TEXTS), rng.choice(["en", "de", None])) for _ in range(50)] for k in (3, 2, 1, 0)]
    files[2] += [(1, "same", "en"), (1, "same", "en"), (2, "same", "de")]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 200, 2)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for docs in files[:3]:
        write_docs(spark, docs, f"{scratch}/docs")

    def rows():
        found = filter_interactions(count_failures(spark, f"{scratch}/docs", marks, f"{scratch}/audit", batches=3))
        return sorted(tuple(r)[:10] for r in found.collect())

    assert rows() == brute_force(sum(files[:3], []), labels)
    write_docs(spark, files[3], f"{scratch}/docs")
    assert rows() == brute_force(sum(files, []), labels)
    assert rows() == brute_force(sum(files, []), labels)


def test_no_documents(spark, scratch):
    write_docs(spark, [], f"{scratch}/docs")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(count_failures(spark, f"{scratch}/docs", marks, f"{scratch}/audit")).count() == 0
