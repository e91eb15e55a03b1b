"""Remove passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

Every text is cut into phrases whose limits depend only on the words around them,
so that a copied passage falls into the same phrases wherever it stands. The first
occurrence of every phrase is the reference. Phrases are dealt to reference blocks
by their anchor, the word run with the least hash, and factored there:

- a phrase that a block already holds in full is a factor as it stands;
- where phrases share an anchor but not all words, the copy begins or ends inside.
  Only these are taken up again, window by window.

Neighbouring factors join into the longest spans, which are removed. A span is at
least a window long, since every phrase is a run of whole windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import Words, batch_words, mix, window_hashes

#: Consecutive words that count as a repeated passage.
WINDOW = 20
#: Words of an anchor.
ANCHOR = 6

#: content and anchor identify a phrase; it covers words start to end of a document.
_PHRASE = "anchor bigint, content bigint, doc_id bigint, start bigint, end bigint, state tinyint"
#: What is known of a phrase: nothing yet; it occurs earlier; it is new, but its anchor isn't.
_NEW, _COPY, _PARTIAL = 0, 1, 2
_NAMES = ["anchor", "content", "doc_id", "start", "end", "state"]


def _phrases(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """(anchor, content, row, start, end) of maximal runs of windows with one anchor."""
    size = min(ANCHOR, window)
    starts = np.flatnonzero(words.room() >= window)
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    runs = window_hashes(words.hashes, size)
    least, at = runs[starts], starts.copy()
    for k in range(1, window - size + 1):
        other = runs[starts + k]
        less = other < least
        least = np.where(less, other, least)
        at[less] = starts[less] + k
    row = words.row[starts]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    begin, end = starts[first], starts[last] + window
    # Content: a sum over its words, each scrambled with its distance from the anchor.
    content = np.zeros(len(first), np.uint64)
    for k in range(int((end - begin).max())):
        inside = np.flatnonzero(begin + k < end)
        place = (begin[inside] + k - at[first[inside]]).astype(np.uint64)
        content[inside] += mix(words.hashes[begin[inside] + k] ^ (place * np.uint64(0x9E3779B97F4A7C15)))
    own = words.bounds[row[first]]
    return least[first], content, row[first] + words.first_row, begin - own, end - own


def _first_of_equals(anchor, content, doc_id, start) -> tuple[np.ndarray, np.ndarray]:
    """For each phrase, whether it occurs earlier among these; and whether its anchor has other phrases too."""
    order = np.lexsort((start, doc_id, content, anchor))
    a, c, d, s = (x[order] for x in (anchor, content, doc_id, start))
    head = np.ones(len(order), bool)
    head[1:] = (a[1:] != a[:-1]) | (c[1:] != c[:-1])
    first = np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))
    run = np.ones(len(order), bool)
    run[1:] = a[1:] != a[:-1]
    kinds = np.add.reduceat(head.astype(np.int64), np.flatnonzero(run))[np.cumsum(run) - 1] if len(order) else head
    copied, shared = np.zeros((2, len(order)), bool)
    copied[order] = (d != d[first]) | (s != s[first])
    shared[order] = kinds > 1
    return copied, shared


def _batch(*columns: np.ndarray) -> pa.RecordBatch:
    types = [pa.int64()] * 5 + [pa.int8()]
    signed = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(signed, types, strict=True)], _NAMES)


def _settle_here(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Phrases with those marked that occur earlier in the same batch, so that a common passage leaves it once."""
    anchor, content, doc_id, start, end = map(np.concatenate, zip(*parts, strict=True))
    copied, _ = _first_of_equals(anchor, content, doc_id, start)
    return _batch(anchor, content, doc_id, start, end, np.where(copied, _COPY, _NEW))


def _settle_blocks(phrases: DataFrame) -> DataFrame:
    """Factor all phrases of an anchor against each other; unrepeated ones go."""

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _closed(batches):
            if batch is not None:
                rows = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()
                if not rows:
                    continue
                rest = rows[0]
                anchors = rest.column(0).to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
            else:
                whole = rest.num_rows if rest is not None else 0
            if not whole:
                continue
            anchor, content, doc_id, start, end, state = (rest.column(k).to_numpy() for k in range(6))
            rest = rest.slice(whole)
            anchor, content, doc_id, start, end, state = (x[:whole] for x in (anchor, content, doc_id, start, end, state))
            new = state == _NEW
            copied, shared = _first_of_equals(anchor[new], content[new], doc_id[new], start[new])
            state = state.copy()
            state[new] = np.where(copied, _COPY, np.where(shared, _PARTIAL, _NEW))
            told = state != _NEW
            yield _batch(*(x[told] for x in (anchor, content, doc_id, start, end, state)))

    return phrases.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(settle, _PHRASE)


def _closed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, start and end of words that lie in passages which also start earlier.

    Earlier means at a smaller doc_id, or in the same document further ahead.
    Spans may touch or overlap. docs needs doc_id and text. Texts with a null id
    have no place in the order: they neither lose words nor count as earlier.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")

    def phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            parts = [_phrases(words, window) for words in batch_words(batch.column(1))]
            if parts:
                yield _settle_here([(a, c, ids[row], s, e) for a, c, row, s, e in parts])

    settled = _settle_blocks(texts.mapInArrow(phrases, _PHRASE)).select("doc_id", "start", "end", "anchor", "state").checkpoint()

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, partial = batch.column(0).to_numpy(), batch.column(2)
            parts = []
            for words in batch_words(batch.column(1)):
                n = len(words.bounds) - 1
                own = partial.slice(words.first_row, n)
                start, end = (own.flatten().field(k).to_numpy() for k in ("start", "end"))
                row = np.repeat(np.arange(n), np.diff(own.offsets.to_numpy()))
                times = end - start - window + 1
                row, at = np.repeat(row, times), np.repeat(start, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                hashes = window_hashes(words.hashes, window)[at + words.bounds[row]]
                parts.append((hashes, mix(hashes ^ words.hashes[at + words.bounds[row]], 5), ids[row + words.first_row], at, at + window))
            if parts:
                yield _settle_here(parts)

    partial = settled.where(F.col("state") == _PARTIAL).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("partial"))
    again = texts.join(partial, "doc_id").mapInArrow(windows, _PHRASE)
    copies = settled.union(_settle_blocks(again).select("doc_id", "start", "end", "anchor", "state"))
    return copies.where(F.col("state") == _COPY).select("doc_id", "start", "end")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut repeated passages from the texts of docs, which must have doc_id and text.

    All columns stay. Adds n_words (before), n_removed and kept_sha256 (of the kept
    words, joined by one blank). Words are runs of anything but blanks and the
    controls 09 to 0D. A text that loses no words stays as it is, white space
    included; others become their kept words, joined by one blank, with a line end
    where there was one in between. A null text has no words and stays null.
    Memory for a document is bounded by its own length.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_sha256")]
    place = kept.index("text")
    names = [*kept, "n_words", "n_removed", "kept_sha256"]
    schema = docs.select(*kept, F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"), F.lit("").alias("kept_sha256")).schema

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut(text, own) for text, own in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True)]
            texts, sizes, removed, digests = zip(*rows, strict=True) if rows else ((),) * 4
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())], names)

    joined = docs.select(*kept).join(spans, "doc_id", "left").select(*kept, "_spans")
    return joined.mapInArrow(cut, schema)


def _cut(text: str | None, spans: list[dict] | None) -> tuple[str | None, int, int, str]:
    words = (text or "").encode().split()
    if not spans:
        return text, len(words), 0, hashlib.sha256(b" ".join(words)).hexdigest()
    gone = np.zeros(len(words), bool)
    for span in spans:
        gone[span["start"] : span["end"]] = True
    kept = [w for w, out in zip(words, gone, strict=True) if not out]
    lines, at = [], 0
    for line in text.encode().split(b"\n"):
        own = line.split()
        if left := [w for w, out in zip(own, gone[at : at + len(own)], strict=True) if not out]:
            lines.append(b" ".join(left))
        at += len(own)
    return b"\n".join(lines).decode(), len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()
