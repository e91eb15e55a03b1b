import itertools
import math

import pytest

from cohortkit.llm.html_extraction import FRAME, Page, extract_text, layout_model

LONG = "A long paragraph of the article, with plain words in it. " * 7
TEXT = LONG.strip()

# Made-up pages, each with its main text.
LAYOUTS = {
    "a column without a telling name": (f"<nav><a>Home</a></nav><div class='col-8'><h1>Head line</h1><p>{LONG}<p>{LONG}</div><footer>Imprint</footer>", ["Head line", TEXT, TEXT]),
    "a table cell": (f"<table><tr><td><a>Home</a><br><a>News</a><td><p>{LONG}<p>{LONG}</table>", [TEXT, TEXT]),
    "the page itself": (f"<div class=menu><a>Home</a></div><h1>Title here</h1><p>{LONG}<p>Short one.<p>{LONG}<div class=footer>c 2020</div>", ["Title here", TEXT, "Short one.", TEXT]),
    "text without a paragraph": (f"<div>{LONG}</div><div><a>x</a> <a>y</a></div>", [TEXT]),
    "a linked list item": (f"<article><p>{LONG}<ul><li><a>See this</a><li>b</ul></article>", [TEXT, "See this", "b"]),
    "a table of data": (f"<article><p>{LONG}<table><tr><th>Year<th>Count<tr><td>2001<td>12</table></article>", [TEXT, "Year", "Count", "2001", "12"]),
    "containers in containers": (f"<nav><a>x</a></nav><div><div><div><div><p>Short one.<p>{LONG}</div></div></div></div>", ["Short one.", TEXT]),
    "a name that only contains a telling one": (f"<article><p>{LONG}<section class='comment-analysis'><p>{LONG}</section></article>", [TEXT, TEXT]),
    "long replies of readers": (f"<article><p>{LONG}</article><div class=comments><div class=comment><p>{LONG}</div></div>", [TEXT]),
    "an article with a header and a form": (f"<article><header><h1>Head</h1></header><p>{LONG}<form><p>Your mail</form></article><div class=ad>Buy.</div>", ["Head", TEXT]),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    source, expected = LAYOUTS[layout]
    assert layout_model().main_text(f"<html><body>{source}</body></html>").split("\n") == expected


def test_marginals_equal_enumeration():
    model = layout_model()
    page = Page.parse(f"<div class=row><p>{LONG}<ul><li><a>x</a></ul></div><div class=menu><a>y</a></div>")
    n, total = len(page.blocks), 0.0
    expected = [[0.0] * 3 for _ in page.blocks]
    for kinds in itertools.product(range(3), repeat=n - 1):
        kinds = (FRAME, *kinds)
        weight = 1.0
        for block, kind in zip(page.blocks[1:], kinds[1:], strict=True):
            weight *= model.step[kinds[block.parent]][kind] * math.exp(sum(model.trait[t][kind] for t in block.traits() if t in model.trait))
        total += weight
        for k, kind in enumerate(kinds):
            expected[k][kind] += weight
    for got, sums in zip(model.marginals(page), expected, strict=True):
        assert got == pytest.approx([x / total for x in sums])


def test_extraction_of_odd_rows(spark):
    page = "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>First <b>bold</b>\n text<br>here, long enough.<p>Second &lt;one&gt;.</article><div class=ad>Buy</div><footer>x</footer>"
    rows = [(1, page), (1, page), (2, None), (3, ""), (4, "<nav>unclosed <a href='"), (5, "<script>var t='</p>'"), (6, f"<article>{'<div>' * 3000}<p>{LONG * 5000}")]
    found = extract_text(spark.createDataFrame(rows, "text long, html string").withColumnRenamed("text", "page_id"), layout_model())
    main = "A & B\nFirst bold text here, long enough.\nSecond <one>."
    got = sorted((r["page_id"], r["text"]) for r in found.collect())
    assert got == [(1, main), (1, main), (2, ""), (3, ""), (4, ""), (5, ""), (6, (LONG * 5000).strip())]
    assert extract_text(spark.createDataFrame([], "page_id long, html string"), layout_model()).count() == 0


def test_only_elements_without_text_are_left_out():
    def text(source):
        return "|".join(piece for _, piece in Page.parse(source).pieces)

    assert text("<p>An <svg viewBox='0 > 1'/>icon<p>and more <svg><title/><svg></svg>x</svg>text") == "An icon|and more text"
    assert text("<button-group>one</button-group><title-bar>two</title-bar><p>three") == "one|two|three"
    assert text("<p>where <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds") == "where x=1 holds"
    assert text("<iframe src=a /><p>one<svg><p>two<button>no</button><select><option>no</select> three<object><svg></object> four") == "one|two three four"
    assert text("<title>no</title ><p>one<SCRIPT>if (a</b) '</p>'</SCRIPT> two<style>no <p>no") == "one two"
