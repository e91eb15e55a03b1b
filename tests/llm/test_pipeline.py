"""The pipeline from raw documents to packed sequences."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortkit.llm.queries import tokenizer_json

WORDS = {"en": "the house river stands near old green hill where people walk every morning before work".split(), "de": "das haus fluss steht nahe alten grünen hügel wo leute jeden morgen vor arbeit gehen".split()}


def write(spark, folder, documents, items):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_clean_documents_come_out_whole(spark, scratch):
    rng = random.Random(1)

    def prose(lang, n=80):
        return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "ed"]) for _ in range(n))

    clean = {k: (prose(lang), lang) for k, lang in enumerate(["en", "de"] * 20)}
    question = " ".join(f"question{k}" for k in range(15))
    rows = [(k, text, lang, "web", len(text)) for k, (text, lang) in clean.items()]
    rows += [rows[3]] * 3  # repeated rows
    rows += [(100 + k, clean[5][0], "de", None, None) for k in range(20)]  # exact copies
    rows += [(200, clean[6][0] + " end", "en", "web", 1)]  # a near copy
    rows += [(300, None, None, None, None), (301, "", "en", "web", 0), (302, " 12 \n", None, "web", 5), (303, question, "en", "web", 9)]
    folder = write(spark, scratch, rows, [("q", question), (None, None)])
    tokenizer, ids = Tokenizer.from_str(tokenizer_json()), {}
    for r in corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect():
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
    assert ids == {k: [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for k, (text, _) in clean.items()}


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 2])
def test_nothing_to_keep(spark, scratch, rows):
    assert corpus_pipeline.run(spark, write(spark, scratch, rows, [])).count() == 0
