import random
import re

from cohortkit.llm.quality_rules import add_traits, judge_quality
from cohortkit.llm.url_filter import judge_pages


def test_traits_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b", "a b c a b c", "x " * 9, "l\nl\n \n \nl #*", "é\x0bé é |<>"]
    texts += ["".join(rng.choice("abc&") + rng.choice([" ", "\n", "  "]) for _ in range(rng.randrange(90))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in add_traits(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, text


def test_votes_part_prose_from_junk(spark):
    rng = random.Random(4)
    prose = [" ".join(f"word{rng.randrange(5000)}" for _ in range(120)) for _ in range(40)]
    junk = [" ".join(f"word{rng.randrange(60)}###" for _ in range(120)) for _ in range(10)]
    docs = spark.createDataFrame([*enumerate(prose + junk), (99, None)], "doc_id long, text string")
    assert {r["doc_id"] for r in judge_quality(docs).where("kept").collect()} == set(range(40))
    assert judge_quality(docs.limit(0)).count() == 0


def test_rules_and_links(spark):
    link = '<a href="http://{}/x">'.format
    pages = [
        (1, "http://a.Bad.net/x?q", None), (2, "http://good.org/en/1", link("friend.com")), (3, "https://friend.com", ""), (4, None, ""), (5, "no host", ""),
        (6, "http://ring.com/", link("a.bad.net")), (7, "http://ok.bad.net/en/#f", ""), (8, "http://notbad.network/", link("friend.com")),
    ]
    rules = spark.createDataFrame([("bad.net/", "block"), ("ok.bad.net/en/", "allow"), ("good.org/", "allow")], "rule string, verdict string")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_pages(table, rules).collect()}
    assert got == {
        1: ("a.bad.net", "/x", "bad.net/", "block"),
        2: ("good.org", "/en/1", "good.org/", "allow"),
        3: ("friend.com", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("ring.com", "/", None, "block"),
        7: ("ok.bad.net", "/en/", "ok.bad.net/en/", "allow"),
        8: ("notbad.network", "/", None, "allow"),
    }
    assert judge_pages(table.limit(0), rules).count() == 0


def test_many_hosts_that_link_to_a_blocked_one(spark):
    link = '<a href="http://{}/x">'.format
    pages = [(0, "http://bad.net/", ""), *((k, f"http://ring{k}.com/", link("bad.net")) for k in range(1, 40))]
    pages.append((40, "http://list.com/", link("bad.net") + "".join(link(f"other{k}.com") for k in range(9))))
    rules = spark.createDataFrame([("bad.net/", "block")], "rule string, verdict string")
    got = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r["page_id"] for r in got.where("verdict = 'block'").collect()} == set(range(40))
