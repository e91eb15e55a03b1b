"""Find benchmark passages in a corpus with an FM-index per shard.

A shard is what one task holds of the corpus at a time. Its words are numbered,
sorted by their following words into a Burrows-Wheeler transform, and ranked by a
wavelet matrix. Every test phrase is then searched backwards, all phrases at
once; sampled suffix positions locate the occurrences, which merge into spans.

A phrase can only occur where each word and its successor also follow each other
in some phrase, so stretches without such words are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import NOT_ALPHANUMERIC, batch_words

#: Words of a test phrase.
WINDOW = 13
#: Every so many suffixes' positions are kept; the others are reached from them.
SAMPLED = 8
#: Characters of benchmark text that are searched in one pass over the corpus.
BLOCK_CHARS = 8_000_000


class WaveletMatrix:
    """Symbols of a sequence, and their counts before any position."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(bits, dtype=np.int32)])
            self.levels.append((shift, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        first = np.zeros_like(at)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            at = np.where(one, zeros + ones[at], at - ones[at])
            first = np.where(one, zeros + ones[first], first - ones[first])
        return at - first

    def symbol(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros_like(at)
        for _, ones, zeros in self.levels:
            one = ones[at + 1] > ones[at]
            out = out * 2 + one
            at = np.where(one, zeros + ones[at], at - ones[at])
        return out


class FMIndex:
    """Finds phrases in a sequence of symbols above 0."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        text = np.concatenate([symbols, [0]]).astype(np.int64)
        rank, n = text, len(text)
        width = 1
        while width == 1 or rank.max() < n - 1:
            follower = np.zeros(n, dtype=np.int64)
            follower[: max(0, n - width)] = rank[width:]
            _, rank = np.unique(rank * (int(rank.max()) + 1) + follower, return_inverse=True)
            width *= 2
        suffixes = np.argsort(rank)
        self.before = np.searchsorted(np.sort(text), np.arange(n_symbols + 1))
        self.tree = WaveletMatrix(text[suffixes - 1], n_symbols)
        self.sampled = suffixes % SAMPLED == 0
        self.samples = suffixes[self.sampled]
        self.sample_row = np.cumsum(self.sampled) - 1
        self.n = n

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; phrases has one row for each, all of one length."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for symbol in phrases.T[::-1]:
            low = self.before[symbol] + self.tree.rank(symbol, low)
            high = self.before[symbol] + self.tree.rank(symbol, high)
            high = np.maximum(low, high)
        times = high - low
        phrase = np.repeat(np.arange(len(phrases)), times)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times) + low[phrase]
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        position, steps, open_ = np.zeros_like(row), 0, np.arange(len(row))
        while len(open_):
            known = self.sampled[row]
            position[open_[known]] = self.samples[self.sample_row[row[known]]] + steps
            open_, row = open_[~known], row[~known]
            symbol = self.tree.symbol(row)
            row = self.before[symbol] + self.tree.rank(symbol, row)
            steps += 1
        return position


@dataclass
class Phrases:
    """The windows of benchmark items, as numbers of words from 1 up.

    words: sorted hashes, which number them; pairs: words that follow each other;
    windows: for each length, distinct windows and the (window, item) they are in.
    """

    words: np.ndarray
    pairs: np.ndarray
    windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    items: list

    @classmethod
    def of(cls, rows: list[tuple[object, str]], window: int = WINDOW) -> Phrases:
        hashes, bounds = [], [0]
        for part in batch_words(pa.array([t for _, t in rows], pa.string()), NOT_ALPHANUMERIC, lower=True):
            hashes.append(part.hashes)
            bounds.extend(part.bounds[1:] + bounds[-1])
        words, ids = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), return_inverse=True)
        found: dict[int, list[tuple[tuple, int]]] = {}
        pairs = []
        for item, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own = ids[a:b] + 1
            pairs.append(own[:-1] * (len(words) + 1) + own[1:])
            width = min(window, b - a)
            if width:
                found.setdefault(width, []).extend((tuple(own[i : i + width]), item) for i in range(b - a - width + 1))
        windows = []
        for width, entries in sorted(found.items()):
            distinct, row = np.unique(np.array([w for w, _ in entries]).reshape(-1, width), axis=0, return_inverse=True)
            pair = np.unique(np.stack([row.ravel(), [i for _, i in entries]]), axis=1)
            windows.append((distinct, *pair))
        return cls(words, np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64), windows, [i for i, _ in rows])

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text, and (row, first word, end word, item) of every item's every occurrence."""
        counts, symbols, rows, places = [], [], [], []
        for part in batch_words(texts, NOT_ALPHANUMERIC, lower=True):
            size = np.diff(part.bounds)
            counts.append(size)
            if not len(part.hashes) or not self.windows:
                continue
            at = np.minimum(np.searchsorted(self.words, part.hashes), len(self.words) - 1)
            number = np.where(self.words[at] == part.hashes, at + 1, 0)
            row = part.row
            pair = number[:-1] * (len(self.words) + 1) + number[1:]
            joined = (row[:-1] == row[1:]) & np.isin(pair, self.pairs)
            starts = np.flatnonzero(np.concatenate([[True], ~joined]))
            length = np.diff([*starts, len(number)])
            kept = np.repeat(length >= self.windows[0][0].shape[1], length) & (number > 0)
            last = np.zeros(len(number), bool)
            last[[*starts[1:] - 1, len(number) - 1]] = True
            # A separator, numbered above all words, closes each stretch.
            symbol = np.stack([number, np.where(last, len(self.words) + 1, 0)], axis=1)[kept].ravel()
            place = np.repeat((np.arange(len(number)) - part.bounds[row])[kept], 2)
            own_row = np.repeat(row[kept] + part.first_row, 2)
            used = symbol > 0
            symbols.append(symbol[used])
            rows.append(own_row[used])
            places.append(place[used])
        out = [np.zeros((4, 0), np.int64)]
        if symbols and (text := np.concatenate(symbols)).size:
            row, place = np.concatenate(rows), np.concatenate(places)
            index = FMIndex(text, len(self.words) + 2)
            for phrases, window, item in self.windows:
                phrase, position = index.find(phrases)
                first = np.searchsorted(window, phrase)
                times = np.searchsorted(window, phrase, "right") - first
                at = np.repeat(position, times)
                entry = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
                out.append(np.stack([row[at], place[at], place[at] + phrases.shape[1], item[entry]]))
        return (np.concatenate(counts) if counts else np.zeros(0, np.int64), *np.concatenate(out, axis=1))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark the words of docs that lie in a phrase of a benchmark item.

    Words are runs of letters and digits, A-Z lower-cased, over whole texts; a
    phrase is window consecutive words of an item, or all words of a shorter
    one. docs needs text, benchmark item_id and text; other columns of docs stay.
    Adds n_words, spans (disjoint, first word and end), and items (the ids whose
    phrases occur, in no given order). A null text, an item without words and an
    empty benchmark match nothing. Benchmarks of any size are searched in blocks
    of about BLOCK_CHARS characters, one pass over docs for each.
    """
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    kept = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    out = docs.select(*kept, F.lit(0).cast("bigint").alias("n_words"), F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"), F.expr(f"cast(array() as array<{item_type}>)").alias("items"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = sorted(((r["item_id"], r["text"]) for r in own.collect()), key=str)
        out = _search(out, Phrases.of(rows, window), kept.index("text"))
    return out


def _search(docs: DataFrame, phrases: Phrases, place: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, row, start, end, item = shared.value.occurrences(batch.column(place))
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            names = shared.value.items
            for k, r in enumerate(row):
                spans[r].append({"start": int(start[k]), "end": int(end[k])})
            for r, i in set(zip(row.tolist(), item.tolist(), strict=True)):
                items[r].append(names[i])
            merged = [merge_spans((s["start"], s["end"]) for s in own) for own in spans]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-3],
                    pa.array(counts, pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in own] for own in merged], _SPANS),
                    pa.array([list(dict.fromkeys(own)) for own in items], batch.column("items").type),
                ],
                batch.schema.names,
            )

    return docs.mapInArrow(searched, docs.schema)


def hit_words() -> Column:
    """Words inside the spans that find_contamination adds."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(least_percent: int = 5) -> Column:
    """Whether at least this share of a document's words, and one at least, lies in benchmark phrases."""
    return (hit_words() > 0) & (100 * hit_words() >= least_percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without contaminated documents; clean ones stay as they are."""
    return find_contamination(docs, benchmark).where(~is_contaminated()).select(*docs.columns)
