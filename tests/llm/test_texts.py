import itertools
import math
import random
import zlib
from collections import Counter

import pytest

from cohortkit.llm.language_id import fit_languages, predict_languages
from cohortkit.llm.license_scan import TEMPLATES, scan_licenses
from cohortkit.llm.packing import WordEncoder, pack, piece_lengths
from cohortkit.llm.queries import tokenizer_json
from cohortkit.llm.toxicity import ToxicityModel, score_toxicity


def test_every_template_is_found(spark):
    notices = [(k, name, text) for k, (name, text) in enumerate((n, t) for n, ts in TEMPLATES.items() for t in ts)]
    rows = [(k, "some words ahead " * k + text.upper() + "\nand behind") for k, _, text in notices] + [(90, None), (91, ""), (92, "no notice under the license")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["license"], r["template"], r["start"]) for r in scan_licenses(docs).collect()}
    assert {(k, name, text, 3 * k) for k, name, text in notices} <= found
    assert {f[0] for f in found} == {k for k, _, _ in notices}


def test_close_licenses_are_told_apart(spark):
    gnu = "modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or later"
    notices = {
        ("GPL", "GPL-2.0"): gnu.format("General Public", "2"),
        ("GPL", "GPL-3.0"): gnu.format("General Public", "3"),
        ("LGPL", "LGPL-2.1"): gnu.format("Lesser General Public", "2.1"),
        ("LGPL", "LGPL-3.0"): gnu.format("Lesser General Public", "3"),
        ("AGPL", "AGPL-3.0"): gnu.format("Affero General Public", "3"),
        ("CC-BY-4.0",): "This text is licensed under a Creative Commons Attribution 4.0 International License.",
        ("CC-BY-SA-4.0",): "Licensed under CC BY-SA 4.0",
        ("CC-BY-NC-SA-3.0",): "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License",
    }
    docs = spark.createDataFrame(list(enumerate(notices.values())), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in scan_licenses(docs).collect()}
    assert found == {(k, name) for k, names in enumerate(notices) for name in names}


def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json())
    texts = ["It's a Test, isn't it?", None, "", "Ünïcode ſ İ ́x\x85y <|endoftext|> don't.\n" * 30, "a " * 70]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack(docs, tokenizer_json(), longest=64, with_ids=True).orderBy("doc_id", "start").collect()
    for k, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == k]
        assert [i for r in own for i in r["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 64 for r in own)
        assert all(r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"])) for r in own)
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert piece_lengths(4096 + 5, 4096) == [4096, 4, 1]


def test_packing_remembers_a_bounded_number_of_words():
    encoder, most = WordEncoder(tokenizer_json()), 0
    words = map("".join, itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4))
    while text := " ".join(itertools.islice(words, 40_000)):
        encoder.encode([text])
        most = max(most, len(encoder._ids))
    assert most <= 440_000


def test_languages(spark):
    english, german = "the weather is nice and the sun shines", "das wetter ist schön und die sonne scheint"
    known = spark.createDataFrame([(english, "en"), (german, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    docs = spark.createDataFrame([(1, "the sun"), (2, "die Sonne ist schön"), (3, None), (4, "12 — !")], "score long, text string")
    got = [(r["text"], r["lang_pred"]) for r in predict_languages(docs, fit_languages(known)).collect()]
    assert got == [("the sun", "en"), ("die Sonne ist schön", "de"), (None, "und"), ("12 — !", "und")]
    assert {r["lang_pred"] for r in predict_languages(docs, fit_languages(known.limit(0))).collect()} == {"und"}


def test_capitals_do_not_change_the_language(spark):
    ukrainian, russian = "погода сьогодні гарна і світить сонце", "погода сегодня хорошая и светит солнце"
    trees = fit_languages(spark.createDataFrame([(ukrainian, "uk"), (russian, "ru")], "text string, lang string"))
    docs = spark.createDataFrame([(t,) for t in (ukrainian, ukrainian.upper(), russian, russian.upper())], "text string")
    assert [r["lang_pred"] for r in predict_languages(docs, trees).collect()] == ["uk", "uk", "ru", "ru"]


def test_code_lengths_equal_a_plain_implementation(spark):
    texts = {"a": ["abra cadabra abra", "bar"], "b": ["barbar aba", "é"]}
    trees = fit_languages(spark.createDataFrame([(t, lang) for lang, ts in texts.items() for t in ts], "text string, lang string"))

    def code_length(word, lang):
        seen = Counter()
        for w in (" " + w for t in texts[lang] for w in t.split()):
            w = w.encode()
            seen.update((w[i - k : i], w[i]) for i in range(1, len(w)) for k in range(min(i, 4) + 1))
        total, raw = 0.0, (" " + word).encode()
        for i in range(1, len(raw)):
            for k in range(min(i, 4), -1, -1):
                after = {b: n for (context, b), n in seen.items() if context == raw[i - k : i]}
                if raw[i] in after:
                    total -= math.log2(after[raw[i]] / (sum(after.values()) + len(after)))
                    break
                if after:
                    total -= math.log2(len(after) / (sum(after.values()) + len(after)))
            else:
                total += 8
        return total

    for word in ("abra", "barb", "zebra", "é", "x"):
        assert trees.word_bits([word.encode()])[0].tolist() == pytest.approx([code_length(word, lang) for lang in ("a", "b")]), word


def test_rare_languages_are_learned(spark):
    rows = [(f"the weather is nice on day {'x' * k}", "en") for k in range(400)] + [("das wetter ist schön", "de"), ("die sonne scheint", "de")]
    trees = fit_languages(spark.createDataFrame(rows, "text string, lang string"), training_docs=5)
    assert trees.languages == ["de", "en"]


def test_toxicity(spark):
    # Made-up texts: the second kind repeats two invented insults.
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(3, 10))) for _ in range(150)]
    plain = [" ".join(rng.choices(words, k=60)) for _ in range(300)]
    model = ToxicityModel.fit([f"grumpflick {t} snortwadge" for t in plain[:80]], plain[80:])
    docs = spark.createDataFrame([(1, "you Grumpflick, you snortwadge"), (2, plain[3]), (3, None), (4, "")], "doc_id long, text string")
    assert [r["toxicity"] >= 0.5 for r in score_toxicity(docs, model).orderBy("doc_id").collect()] == [True, False, False, False]
    assert ToxicityModel.fit([], []).score("anything") == 0


def test_rare_insults_and_phrases_are_toxic():
    # Made-up texts: most of the toxic ones repeat one invented insult, few another one or a phrase of ordinary words.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(3, 10))) for _ in range(150)]
    plain = [" ".join(rng.choices(words, k=60)) for _ in range(1600)]
    phrase = " ".join(words[:3])
    insults = ["grumpflick"] * 760 + ["snortwadge"] * 20 + [phrase] * 20
    model = ToxicityModel.fit([f"{t} {i}" for t, i in zip(plain, insults, strict=False)], plain[800:])
    texts = [f"you {i} {plain[900]}" for i in ("grumpflick", "snortwadge", phrase)] + [plain[901], " ".join(words[2::-1])]
    assert [model.score(t) >= 0.5 for t in texts] == [True, True, True, False, False]
