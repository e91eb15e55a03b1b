"""Toxicity by compression distance under two zstandard dictionaries.

One dictionary is trained on ordinary text and one holds the words, and phrases of
up to three words, that stand in toxic texts more often than chance explains.
Every window of a text (one to three words) is compressed under both, but for
phrases with a word that no toxic phrase has. A window counts against the text if it all but vanishes under the toxic
dictionary and is clearly longer under the ordinary one; both thresholds are
calibrated on the training texts, as is the probability for a number of such
windows.

Insults are short, and a match costs a compressor about as much as a few
letters. So windows are spelt forwards and backwards, which doubles what a
whole match saves and lets unrelated words share less.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.language_id import letter_words
from cohortkit.llm.words import mix, window_hashes

#: Labelled texts of each class that a model is fitted on, about, and the most characters of one.
TRAINING_DOCS = 2500
TRAINING_CHARS = 20_000
#: Words of the longest phrase.
LONGEST = 3
#: Wording marks toxic texts if so many of them have it, so many times the share of ordinary ones, and if of all
#: wording that passes, at most this share can be expected to do so by chance.
LEAST_TEXTS, LEAST_RATIO, FALSE_SHARE = 3, 10, 0.05
#: Wording counts as two hits if at least this share of the training texts with it is toxic, one more ordinary text assumed.
SURE_SHARE = 0.95
#: Windows whose verdicts a Python worker remembers.
REMEMBERED_WINDOWS = 1_000_000
MOST_HITS = 4


def spell(window: bytes) -> bytes:
    """Forwards and backwards; the mark between tells the number of words, so that no part of a phrase passes for a window."""
    mark = b"|_~"[(n := window.count(b" ")) : n + 1]
    return window + mark + window[::-1] + mark


def _unlike(texts: Iterable[str]) -> list[list[bytes]]:
    """The words of each text, leaving out near copies of earlier ones, which would lend their wording weight."""
    seen, out = set(), []
    for words in map(letter_words, texts):
        runs = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
        if words and 2 * len(runs & seen) <= len(runs):
            out.append(words)
        seen |= runs
    return out


def _chance(toxic: int, ordinary: int, share: float) -> float:
    """Probability that so many texts or more of toxic + ordinary are toxic if each one is with probability share."""
    n = toxic + ordinary
    return sum(math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(toxic, n + 1))


def _toxic_wording(bad: list[list[bytes]], good: list[list[bytes]]) -> dict[bytes, tuple[int, int]]:
    """Words and phrases that mark toxic texts, with the numbers of toxic and ordinary ones; phrases only of words that don't."""
    number: dict[bytes, int] = {}
    coded = [[mix(np.array([number.setdefault(w, len(number)) for w in words], np.uint64)) for words in texts] for texts in (bad, good)]
    share, out = len(bad) / (len(bad) + len(good)), {}
    marked = [np.zeros(len(words), bool) for words in bad]
    for width in range(1, LONGEST + 1):
        runs = [window_hashes(codes, width) for codes in coded[0]]
        free = [~np.logical_or.reduce([m[k : k + len(r)] for k in range(width)]) for m, r in zip(marked, runs, strict=True)]
        found, n = np.unique(np.concatenate([np.unique(r[f]) for r, f in zip(runs, free, strict=True)]), return_counts=True)
        found, n = found[n >= LEAST_TEXTS], n[n >= LEAST_TEXTS]
        others = np.zeros(len(found), np.int64)
        for codes in coded[1]:
            others += np.isin(found, window_hashes(codes, width))
        able = np.flatnonzero(n / len(bad) >= LEAST_RATIO * (others + 1) / (len(good) + 1))
        chance = np.array([_chance(int(n[k]), int(others[k]), share) for k in able])
        order = np.argsort(chance, kind="stable")
        passed = np.flatnonzero(chance[order] * len(found) <= FALSE_SHARE * np.arange(1, len(order) + 1))
        chosen = {int(found[k]): (int(n[k]), int(others[k])) for k in able[order[: passed[-1] + 1 if len(passed) else 0]]}
        for words, run, f, m in zip(bad, runs, free, marked, strict=True):
            for at in np.flatnonzero(f & np.isin(run, np.array(list(chosen), np.uint64))):
                out[b" ".join(words[at : at + width])] = chosen[int(run[at])]
                m[at : at + width] = True
    return out


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they are the dictionary
        return b"".join(samples)[-size:]


@dataclass
class ToxicityModel:
    """Dictionaries, thresholds on compressed lengths, and the probability for 0, 1, ... hits."""

    ordinary: bytes
    toxic: bytes
    most_toxic_length: int = 0
    least_gain: int = 0
    probability: tuple[float, ...] = (0.0,) * (MOST_HITS + 1)
    phrase_words: frozenset[bytes] = frozenset()
    sure: frozenset[bytes] = frozenset()

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.toxic, self.ordinary):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=9)
            out.append(zstandard.ZstdCompressor(level=9, dict_data=data, write_content_size=False, write_dict_id=False))
        return out

    @cached_property
    def _verdicts(self) -> dict[bytes, int]:
        return {}

    def windows(self, words: list[bytes]) -> list[bytes]:
        """All words, and the phrases that consist of words of toxic phrases."""
        out, run = list(words), []
        if self.phrase_words and not self.phrase_words.isdisjoint(words):
            for word in words:
                run = [*run[1 - LONGEST :], word] if word in self.phrase_words else []
                out += [b" ".join(run[-width:]) for width in range(2, len(run) + 1)]
        return out

    def lengths(self, word: bytes) -> tuple[int, int]:
        """Compressed length of a window under the toxic and the ordinary dictionary."""
        toxic, ordinary = self._compressors
        return len(toxic.compress(spell(word))), len(ordinary.compress(spell(word)))

    def _hits_of(self, window: bytes) -> int:
        if window in self.sure:
            return 2
        toxic, ordinary = self._compressors
        spelt = spell(window)
        n = len(toxic.compress(spelt))
        return int(n <= self.most_toxic_length and len(ordinary.compress(spelt)) - n >= self.least_gain)

    def hits(self, text: str) -> int:
        words = self.windows(letter_words(text))
        known = self._verdicts
        if len(known) > REMEMBERED_WINDOWS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._hits_of(word)
        return sum(map(known.__getitem__, words))

    def score(self, text: str | None) -> float:
        return self.probability[min(self.hits(text or ""), MOST_HITS)] if self.toxic else self.probability[0]

    @classmethod
    def fit(cls, toxic: list[str], ordinary: list[str]) -> ToxicityModel:
        """Train both dictionaries and calibrate the thresholds; with an empty class, every score is the toxic share."""
        bad, good = _unlike(toxic), _unlike(ordinary)
        share = (len(toxic) + 1) / (len(toxic) + len(ordinary) + 2) if toxic or ordinary else 0.0
        marks = _toxic_wording(bad, good) if bad and good else {}
        if not marks:
            return cls(b"", b"", probability=(share,) * (MOST_HITS + 1))
        # The most frequent wording stands last, where references to it are shortest.
        toxic_content = b"".join(map(spell, sorted(marks, key=lambda w: (marks[w], w))))
        model = cls(_dictionary([b"".join(map(spell, words[:150])) for words in good], 4096), toxic_content)
        model.phrase_words = frozenset(w for phrase in marks if b" " in phrase for w in phrase.split())
        model.sure = frozenset(w for w, (n, others) in marks.items() if n >= SURE_SHARE * (n + others + 1))
        bad, good = ([model.windows(words) for words in texts] for texts in (bad, good))
        # Texts by class as counts of windows with each pair of lengths.
        length = {w: model.lengths(w) for w in {w for words in (*bad, *good) for w in words}}
        texts = [Counter((t, o - t) for t, o in map(length.__getitem__, words)) for words in (*bad, *good)]
        label = np.repeat([True, False], [len(bad), len(good)])
        best = (-1, 0, 0)
        shortest = min(length[w][0] for w in length)
        for most in range(shortest, shortest + 12):
            near = [[(g, n) for (t, g), n in c.items() if t <= most and g > 0] for c in texts]
            for gain in range(1, 9):
                right = int(((np.array([any(g >= gain for g, _ in c) for c in near])) == label).sum())
                best = max(best, (right, -most, gain))
        model.most_toxic_length, model.least_gain = -best[1], best[2]
        count = {w: 2 if w in model.sure else int(t <= -best[1] and o - t >= best[2]) for w, (t, o) in length.items()}
        hits = np.array([min(MOST_HITS, sum(map(count.__getitem__, words))) for words in (*bad, *good)])
        rates = [(label[hits == k].sum() + share) / ((hits == k).sum() + 1) for k in range(MOST_HITS + 1)]
        model.probability = tuple(float(x) for x in np.maximum.accumulate(rates))
        return replace(model)  # without its compressors, which cannot be sent


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on about training_docs texts of each class, picked from all labels by a hash of the id.

    docs needs doc_id and text, labels doc_id and toxic (0 or 1). Rows with a
    null in either and texts of over TRAINING_CHARS characters don't train.
    """
    classes = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in classes.groupBy("toxic").count().collect()}
    share = F.coalesce(*[F.when(F.col("toxic") == k, F.lit(training_docs / n)) for k, n in sizes.items()], F.lit(0.0))
    chosen = classes.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.where(F.length("text") <= TRAINING_CHARS).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sorted((r["toxic"], r["text"]) for r in texts.select("toxic", "text").collect())
    return ToxicityModel.fit([t for k, t in rows if k], [t for k, t in rows if not k])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) to docs, which must have text; all other columns stay.

    A null or empty text scores as a text without toxic windows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "toxicity"]
    place = kept.index("text")

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(map(shared.value.score, batch.column(place).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*kept, "toxicity"])

    return docs.select(*kept).mapInArrow(scores, docs.select(*kept, F.lit(0.0).alias("toxicity")).schema)
