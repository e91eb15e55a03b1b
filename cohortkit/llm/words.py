"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers with numpy.

A column of texts is one UTF-8 buffer with offsets, so all of its words are
found and hashed at once; no Python object is made for a word. Texts come in
slices of bounded size, which bounds the memory of a task whatever the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Texts are handled in slices of about this many bytes (one text at least).
SLICE_BYTES = 1 << 19

#: Texts that are sent to Python at once where short_batches holds.
BATCH_ROWS = 1000

#: Characters between words: space and the controls 09 to 0D.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started meanwhile send texts to Python in short batches, as both sides hold whole ones in memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values one-to-one; each seed gives another order."""
    x = values.astype(np.uint64) + np.uint64((seed + 1) * _ODD & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BASE = int(mix(np.array([7]))[0]) | 1
_UNIT = pow(_BASE, -1, 1 << 64)
_BYTE = mix(np.arange(256), 11)
_STEP = int(mix(np.array([8]))[0]) | 1
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << (max(n, SLICE_BYTES) - 1).bit_length()
    if size not in _tables:
        _tables.clear()
        _tables[size] = _powers(_BASE, size), _powers(_UNIT, size)
    return _tables[size]


@dataclass
class Words:
    """The words of some consecutive rows.

    row: of each word, counted from first_row; bounds: of each row, its first
    word and the next row's; begins, ends: byte positions in data.
    """

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return self.bounds[1:][self.row] - np.arange(len(self.hashes))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of slices of a text column; null is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def batch_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Iterator[Words]:
    """The words of every text, as runs of bytes that are not separators.

    lower folds A-Z; other letters stay. A text without words has none.
    """
    values = np.where(separators, np.uint64(0), _BYTE)
    if lower:
        values[65:91] = values[97:123]
    for first, data, offsets in text_slices(column):
        inside = ~separators[data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        before[cuts] = False
        begins = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1:] = False
        after[:-1] = inside[1:]
        after[cuts[cuts > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        up, down = _power_tables(len(data))
        terms = values[data]
        terms *= up[: len(data)]
        hashes = mix(np.add.reduceat(terms, begins) * down[begins]) if len(begins) else np.zeros(0, np.uint64)
        yield Words(first, hashes, np.searchsorted(begins, offsets), begins, ends, data)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the width words from each position; the last width - 1 positions are left out."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out *= np.uint64(_STEP)
        out += hashes[k : k + n]
    return mix(out, width)
