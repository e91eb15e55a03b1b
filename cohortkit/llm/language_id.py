"""Language identification by prediction with partial matching.

For each language a tree of byte contexts of up to four bytes is counted on
labelled texts. A byte's code length comes from the longest context in which it
was seen; every longer context that was seen without it charges its escape
probability (distinct successors against all successors). The counts are frozen
after learning, so a word always costs the same, and a text's code length is the
sum over its words. The language with the shortest code wins.

Contexts begin at the blank before a word. Letters are lower-cased and runs of
other ASCII characters count as one blank.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each language that a model is fitted on, about; the rest only get predictions.
TRAINING_DOCS = 500
#: Bytes of context.
ORDER = 4
#: Distinct words whose code lengths a Python worker remembers.
REMEMBERED_WORDS = 100_000
UNKNOWN = "und"

_LETTERS = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def letter_words(text: str) -> list[bytes]:
    return text.encode().translate(_LETTERS).split()


def _positions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of ' ' + word for all words in a row; each byte's place in its word; each word's start."""
    data = np.frombuffer(b" " + b" ".join(words), dtype=np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    return data, np.arange(len(data)) - np.repeat(starts, lengths), starts


@dataclass
class ContextTrees:
    """Frozen code lengths in bits, one column per language.

    grams[k]: sorted strings of k + 1 bytes seen in any language, as numbers;
    bits[k]: code length of each one's last byte after the others; escape[k]:
    the charge when each one is a context that never had the byte in question.
    """

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    escape: list[np.ndarray]

    @classmethod
    def fit(cls, counts: pa.Table) -> ContextTrees:
        """Freeze the trees on rows of lang, k, gram (k + 1 bytes as a number) and n, its occurrences."""
        names = counts["lang"].combine_chunks().dictionary_encode()
        languages = sorted(names.dictionary.to_pylist())
        language = np.array([languages.index(name) for name in names.dictionary.to_pylist()])[names.indices.to_numpy()]
        order, gram, times = (counts[c].to_numpy() for c in ("k", "gram", "n"))
        grams, bits, escape = [], [], []
        for k in range(int(order.max()) + 1):
            at = order == k
            own, row = np.unique(gram[at], return_inverse=True)
            n = np.zeros((len(own), len(languages)))
            np.add.at(n, (row, language[at]), times[at])
            context, parent = np.unique(own >> 8, return_inverse=True)
            total, distinct = np.zeros((2, len(context), len(languages)))
            np.add.at(total, parent, n)
            np.add.at(distinct, parent, n > 0)
            charge = np.where(total > 0, -np.log2(np.maximum(distinct, 1e-9) / np.maximum(total + distinct, 1e-9)), 0)
            shorter = bits[k - 1][np.searchsorted(grams[k - 1], own & ((1 << (8 * k)) - 1))] if k else 8.0
            seen = -np.log2(np.maximum(n, 1e-9) / np.maximum(total + distinct, 1e-9)[parent])
            grams.append(own)
            bits.append(np.where(n > 0, seen, charge[parent] + shorter))
            escape.append((context, charge))
        return cls(languages, grams, bits, escape)

    @cached_property
    def reader(self) -> _Reader:
        """Lives as long as the model does in a Python worker, over all of its tasks."""
        return _Reader(self)

    def word_bits(self, words: list[bytes]) -> np.ndarray:
        """Code length of every word in every language."""
        data, place, starts = _positions(words)
        out, value = np.zeros((len(data), len(self.languages))), np.zeros_like(data)
        for k, (grams, bits, (contexts, charge)) in enumerate(zip(self.grams, self.bits, self.escape, strict=True)):
            value = data if k == 0 else value + (np.roll(data, k) << (8 * k))
            at = np.flatnonzero((place >= k) & (place >= 1))
            own = value[at]
            row = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            known = grams[row] == own
            out[at[known]] = bits[row[known]]
            missed, context = at[~known], own[~known] >> 8
            row = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            met = contexts[row] == context
            out[missed] += 8.0 if k == 0 else 0.0
            out[missed[met]] += charge[row[met]]
        return np.add.reduceat(out, starts, axis=0)


def _count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of up to ORDER + 1 bytes in rows of lang, word and count."""
    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch.column(0).dictionary_encode()
        data, place, starts = _positions([w.encode() for w in batch.column(1).to_pylist()])
        lengths = np.diff([*starts, len(data)])
        language, times = (np.repeat(x.to_numpy(zero_copy_only=False).astype(np.int64), lengths) for x in (names.indices, batch.column(2)))
        value = np.zeros_like(data)
        for k in range(ORDER + 1):
            value = data if k == 0 else value + (np.roll(data, k) << (8 * k))
            # The blank before a word is a context, never a byte to predict.
            at = (place >= k) & (place >= 1)
            found, row = np.unique(language[at] << 40 | value[at], return_inverse=True)
            n = np.zeros(len(found), np.int64)
            np.add.at(n, row, times[at])
            columns = [names.dictionary.take(pa.array(found >> 40)), pa.array(np.full(len(found), k, np.int32)), pa.array(found & ((1 << 40) - 1)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "k", "gram", "n"])


class _Reader:
    """Sums code lengths over texts, remembering those of words."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        self._forget()

    def _forget(self) -> None:
        self._row: dict[bytes, int] = {}
        self._bits = np.zeros((1024, len(self.trees.languages)))

    def text_bits(self, words: list[bytes]) -> np.ndarray:
        if fresh := list(set(words).difference(self._row)):
            if len(self._row) + len(fresh) > REMEMBERED_WORDS and self._row:
                self._forget()
                return self.text_bits(words)
            first = len(self._row)
            while len(self._bits) < first + len(fresh):
                self._bits = np.concatenate([self._bits, np.zeros_like(self._bits)])
            self._bits[first : first + len(fresh)] = self.trees.word_bits(fresh)
            self._row.update(zip(fresh, range(first, first + len(fresh)), strict=True))
        return self._bits[np.fromiter(map(self._row.__getitem__, words), np.int64, len(words))].sum(axis=0)


def fit_languages(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> ContextTrees | None:
    """Context trees from rows of text and lang; None if no row has both and a letter.

    About training_docs rows of each language are taken, or all if it has fewer,
    spread over all by a hash of the text. The driver gets the counts of byte
    strings in that many texts. Rows that repeat count again.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string"))
    shares = rows.groupBy("lang").agg((F.lit(training_docs) / F.count("*")).alias("share"))
    words = F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("word")
    picked = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share") * (1 << 40))
    counts = picked.select("lang", words).where("word != ''").groupBy("lang", "word").count()
    contexts = counts.mapInArrow(_count_contexts, "lang string, k int, gram bigint, n bigint").groupBy("lang", "k", "gram").agg(F.sum("n").alias("n")).toArrow()
    return ContextTrees.fit(contexts) if contexts.num_rows else None


def predict_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add lang_pred and score to docs, which must have text; all other columns stay.

    lang_pred is the language of the shortest code, the first in name order
    among equals, and score its probability (0 to 1) if all languages are
    equally likely beforehand. A null text, one without letters, or any text
    when there is nothing to learn from, gives `und` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    place = kept.index("text")

    def predictions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = shared.value.reader if shared.value else None
        for batch in batches:
            names, scores = [], []
            for text in batch.column(place).to_pylist():
                words = letter_words(text.lower()) if reader and text and any(map(str.isalpha, text)) else []
                if not words:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                bits = reader.text_bits(words)
                best = int(bits.argmin())
                names.append(reader.trees.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    return docs.select(*kept).mapInArrow(predictions, schema)


def keep_identified(docs: DataFrame, trees: ContextTrees | None, least: float = 0.5) -> DataFrame:
    """docs without texts in no recognisable language: those without letters and those that score below least."""
    return predict_languages(docs, trees).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*docs.columns)
