"""Extract the main text of web pages with a graphical model over the DOM tree.

Every block element is content, boilerplate, or part of the frame that holds both.
Its tag, its class and id names, and the length and links of its text speak for one
of them; so does its parent: boilerplate holds boilerplate, an article mostly holds
content, and the frame holds anything. Messages passed up the tree and down again
give each block's exact probabilities given the whole page.

The model is counted on labelled pages of many layouts, with and without telling names.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a block is.
OTHER, CONTENT, FRAME = range(3)
#: The most that a trait weighs, in log odds: looks little, so that what stands around a block can outvote them,
#: and whole names more than the parts of compound ones.
MOST_WEIGHT = {"size": 2.0, "links": 3.0, "part": 1.0, "tag": 6.0, "name": 6.0}
#: The least probability of any kind of block under any other.
LEAST_STEP = 0.01

# Elements whose text runs on in the text around them, formulas included; all others are blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr "
    "math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
    "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements of bare characters, which only their end tag or the end of the page ends.
RAW = {"script", "style", "title", "textarea"}
# Other elements whose content is no text of the page; without an end tag they have none.
HIDDEN = set("button iframe noscript object select svg template".split())

# Containers without a meaning of their own.
PLAIN = {"div", "section", "td"}

# Elements that hold the article in the labelled pages; those without a name can hold anything elsewhere.
ARTICLES = ["article", "main", "div class=content", "div id=content", "div class=post", "div class=entry-content", "div class=article-body", "section class=story"]
ARTICLES += ["div id=main", "div class=text", "div class=col-8", "div class=row", "div", "section", "td", ""]
# Elements beside or within the article that are none of it, by what they hold.
LINKS = ["nav", "header", "aside", "menu", "div class=menu", "div class=nav", "div class=navbar", "div id=navigation", "div class=site-header", "div class=header", "ul class=breadcrumb"]
LINKS += ["div class=sidebar", "div class=related", "div class=social-links", "div class=share", "div class=pagination", "div class=tags", "div", "td"]
NOTES = ["footer", "div class=footer", "div class=site-footer", "div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=banner", "div class=promo"]
NOTES += ["div class=sponsored", "div class=cookie-notice", "div class=cookies", "div class=notice", "div class=popup", "div class=newsletter", "dialog", "form", "div class=login", "div class=widget"]
REPLIES = ["div class=comments", "div id=comments", "section class=comment-list", "div class=comment", "div class=comment-body", "div class=respond", "div id=disqus_thread"]

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?=>)|[^>]*)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE) for tag in RAW}
_RAW_END_IN_SVG = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>|(?=</svg[\s/>])", re.IGNORECASE) for tag in RAW}
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_LABEL = re.compile(r"""\bdata-main\s*=\s*["']?([01])""")
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def _tags(source: str) -> list[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of all tags whose place in the page counts.

    Comments and elements without text are one nameless tag each.
    """
    out, unclosed, at = [], {tag: [] for tag in HIDDEN}, 0
    while token := _TOKEN.search(source, at):
        start, at = token.span()
        tag, closes, rest = (token["tag"] or "").lower(), bool(token["closes"]), token["rest"] or ""
        if tag in RAW:
            # Within a drawing, these can be empty or left open.
            drawn = bool(unclosed["svg"])
            if not closes and not (drawn and rest.endswith("/")):
                end = (_RAW_END_IN_SVG if drawn else _RAW_END)[tag].search(source, at)
                at = end.end() if end else len(source)
            tag = ""
        elif tag in HIDDEN:
            if closes and unclosed[tag]:
                first = unclosed[tag].pop()
                start = out[first][0]
                del out[first:]
                for places in unclosed.values():
                    while places and places[-1] >= first:
                        places.pop()
            elif not closes and not (tag == "svg" and rest.endswith("/")):
                unclosed[tag].append(len(out))
            tag = ""
        out.append((start, at, tag, closes, rest))
    return out


@dataclass
class Block:
    """A block element: its parent's place in the page, its text length and that of its links."""

    parent: int
    tag: str
    names: set[str]
    label: int | None = None
    chars: int = 0
    linked: int = 0

    def traits(self) -> list[str]:
        """What speaks for a kind of block; a plain container says nothing, however many lie in each other."""
        parts = {part for name in self.names if len(found := re.findall("[a-z]+", name)) > 1 for part in found}
        out = [*(f"name {n}" for n in self.names), *(f"part {p}" for p in parts)]
        if self.tag not in PLAIN:
            out.append(f"tag {self.tag}")
        if self.chars:
            out += [f"size {min(self.chars, 2000).bit_length() // 2}", f"links {round(3 * self.linked / self.chars)}"]
        return out


@dataclass
class Page:
    """Blocks in page order, parents first, and the pieces of text with their block."""

    blocks: list[Block] = field(default_factory=lambda: [Block(-1, "", set())])
    pieces: list[tuple[int, str]] = field(default_factory=list)

    @classmethod
    def parse(cls, source: str) -> Page:
        page, open_, run, links, at = cls(), [0], [], 0, 0

        def close_run() -> None:
            if text := " ".join("".join(run).split()):
                page.pieces.append((open_[-1], text))
            run.clear()

        def add(raw: str) -> None:
            text = html.unescape(raw)
            run.append(text)
            size = len(text.strip())
            page.blocks[open_[-1]].chars += size
            page.blocks[open_[-1]].linked += size if links else 0

        for start, end, tag, closes, rest in _tags(source):
            if start > at:
                add(source[at:start])
            at = end
            if not tag:
                continue
            if tag in INLINE:
                links = max(0, links + (-1 if closes else 1)) if tag == "a" else links
                if tag == "br":
                    run.append(" ")
                continue
            close_run()
            links = 0
            if closes:
                match = next((k for k in range(len(open_) - 1, 0, -1) if page.blocks[open_[k]].tag == tag), None)
                if match:
                    del open_[match:]
                continue
            while len(open_) > 1 and (old := page.blocks[open_[-1]].tag) in _CLOSED_BY_NEXT and (old == "p" or old == tag):
                open_.pop()
            names = {name for found in _NAMES.findall(rest) for name in found.strip("\"'").lower().split()}
            label = _LABEL.search(rest)
            page.blocks.append(Block(open_[-1], tag, names, int(label[1]) if label else None))
            if tag not in VOID and not rest.endswith("/"):
                open_.append(len(page.blocks) - 1)
        if at < len(source):
            add(source[at:])
        close_run()
        return page

    def labels(self) -> list[int]:
        """What each block is by its own mark or its nearest marked ancestor's; frame outside of all."""
        out = []
        for b in self.blocks:
            out.append(b.label if b.label is not None else out[b.parent] if b.parent >= 0 else FRAME)
        return out


def _element(kind: str, label: int, inner: str) -> str:
    """An element of this tag and name, marked with its label; a cell comes with its table."""
    html_ = f"<{kind} data-main={label}>{inner}</{kind.split()[0]}>"
    return f"<table><tr>{html_}</table>" if kind == "td" else html_


def labelled_pages() -> Iterator[str]:
    """Made-up pages in which every kind of article stands with every kind of other element, inside and beside it.

    A data-main attribute tells content (1) from boilerplate (0) and holds for all within.
    """
    says = "Some prose that goes on for a while, as articles do. "
    listed = "<ul>" + "<li><a>A page</a>" * 5 + "</ul>"
    others = [_element(kind, OTHER, inner) for kind in LINKS for inner in (listed, "<a>A page</a> <a>Another</a>")]
    others += [_element(kind, OTHER, inner) for kind in NOTES for inner in ("<p>A short note.", "A note. <a>More</a>")]
    others += [_element(kind, OTHER, f"<h3>Replies</h3><div><p>{says * n}</div><p>{says}") for kind in REPLIES for n in (1, 6)]
    for k, kind in enumerate(ARTICLES):
        for j, other in enumerate(others):
            beside, within = others[(j + 7 * k + 1) % len(others)], others[(j + 11 * k + 5) % len(others)]
            blocks = ["<h1>A title of some words</h1>", f"<p>{says * (1 + (j + k) % 9)}</p>", f"<p>{says * 5}</p>", "<h2>Part</h2>", f"<p>{says * 2}</p>"]
            blocks += ["<ul>" + "<li>a point<li>a longer point" * 3 + ("<li><a>a link</a>" if j % 3 == 1 else "") + "</ul>"]
            blocks += [[f"<blockquote><p>{says}</blockquote>", "<div><p>Short.</p></div>", "<table><tr><td>12<td>13</table>", f"<div>{says}</div>"][j % 4]]
            if not kind:  # the article stands in the page itself
                article = "".join(re.sub(r"^<(\w+)", r"<\1 data-main=1", block) for block in blocks)
            else:
                article = _element(kind, CONTENT, "".join(blocks) + (within if j % 2 and kind != "td" else ""))
            page = other + article + beside
            yield f"<html><head></head><body>{f'<div>{page}</div>' if j % 3 == 0 else page}</body></html>"


@dataclass
class TreeModel:
    """Log weights of each trait for the three kinds of blocks, and step[s][t], the probability of t under a parent s."""

    trait: dict[str, list[float]]
    step: list[list[float]]

    @classmethod
    def fit(cls, pages: Iterable[Page]) -> TreeModel:
        """Count the traits of blocks and of parents and children on labelled pages."""
        kinds = (OTHER, CONTENT, FRAME)
        seen, total, steps = [Counter() for _ in kinds], [0] * 3, [[1] * 3 for _ in kinds]
        for page in pages:
            labels = page.labels()
            for block, label in zip(page.blocks[1:], labels[1:], strict=True):
                seen[label].update(block.traits())
                total[label] += 1
                steps[labels[block.parent]][label] += 1
        weights = {}
        for trait in set().union(*seen):
            logs = [math.log((seen[t][trait] + 0.5) / (total[t] + 1)) for t in kinds]
            # Content and boilerplate are weighed against each other, whatever the frame is like.
            middle, most = (logs[OTHER] + logs[CONTENT]) / 2, MOST_WEIGHT[trait.split()[0]] / 2
            weights[trait] = [max(-most, min(most, x - middle)) for x in logs]
        return cls(weights, [[max(LEAST_STEP, n / sum(row)) for n in row] for row in steps])

    def marginals(self, page: Page) -> list[list[float]]:
        """Probabilities of each block's kinds: sum-product up the tree, then down."""
        kinds = (OTHER, CONTENT, FRAME)
        below = [[0.0, 0.0, 1.0]]
        for block in page.blocks[1:]:
            known = [self.trait[t] for t in block.traits() if t in self.trait]
            logs = [sum(w[t] for w in known) for t in kinds]
            below.append([math.exp(max(x - max(logs), -40)) for x in logs])
        up = [[1.0] * 3 for _ in page.blocks]
        for k in range(len(page.blocks) - 1, 0, -1):
            up[k] = [sum(self.step[s][t] * below[k][t] for t in kinds) for s in kinds]
            parent = page.blocks[k].parent
            both = [b * u for b, u in zip(below[parent], up[k], strict=True)]
            below[parent] = [max(x / max(both), 1e-100) if x else 0.0 for x in both]
        belief = [below[0]]
        for k in range(1, len(page.blocks)):
            above = [b / u for b, u in zip(belief[page.blocks[k].parent], up[k], strict=True)]
            both = [below[k][t] * sum(above[s] * self.step[s][t] for s in kinds) for t in kinds]
            belief.append([x / sum(both) for x in both])
        return belief

    def main_text(self, source: str | None) -> str:
        page = Page.parse(source or "")
        content = self.marginals(page)
        return "\n".join(text for block, text in page.pieces if content[block][CONTENT] >= 0.5)


@cache
def layout_model() -> TreeModel:
    """The model of the labelled pages."""
    return TreeModel.fit(map(Page.parse, labelled_pages()))


def extract_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add text to pages, which must have html: the blocks of the main text, one a line.

    Character references are decoded and white space within a block becomes one
    blank. Null or empty html, and pages without main text, give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c != "text"]
    place = kept.index("html")

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(source) for source in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, "text"])

    return pages.select(*kept).mapInArrow(extracted, pages.select(*kept, F.lit("").alias("text")).schema)
