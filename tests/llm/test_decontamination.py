import random
import re

from cohortkit.llm.decontamination import find_contamination, hit_words, is_contaminated


def brute_force(text, items):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, found = split(text), set(), set()
    for item, phrase in items:
        own = split(phrase)
        width = min(13, len(own))
        for i in range(len(own) - width + 1) if own else []:
            for k in range(len(words) - width + 1):
                if words[k : k + width] == own[i : i + width]:
                    hit.update(range(k, k + width))
                    found.add(item)
    return len(words), len(hit), found


def test_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "B", "c", "É", "7", "longer"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(1, text(14)), (2, text(30)), (3, "Only three words"), (4, ""), (5, None), (6, "…")]
    texts = [None, "", "…", "only THREE words", "only three", items[0][1] * 3, text(400) + items[1][1].upper() + text(5)]
    texts += [text(rng.randrange(60)) + rng.choice(items[:2])[1][rng.randrange(9) :] + text(5) for _ in range(30)]
    docs = spark.createDataFrame([(k % 20, t, k) for k, t in enumerate(texts)], "doc_id long, text string, spans long")
    rows = find_contamination(docs.withColumnRenamed("spans", "row"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r["row"]: (r["n_words"], r["hit"], set(r["items"])) for r in rows.withColumn("hit", hit_words()).collect()}
    assert got == {k: brute_force(t, [i for i in items if i[1]]) for k, t in enumerate(texts)}


def test_empty_benchmark_and_table(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    assert find_contamination(docs, none).where(is_contaminated()).count() == 0
    assert find_contamination(docs.limit(0), none).count() == 0
