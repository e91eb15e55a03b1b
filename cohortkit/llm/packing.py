"""Pack tokenised documents into training sequences without crossing documents.

Every document is cut into pieces whose lengths are powers of two: as many of
the longest length as fit, then the binary digits of the rest. Each piece is a
sequence of its own, and sequences of equal length form a bucket, from which
batches of a constant number of tokens are drawn. No sequence holds tokens of
two documents, and none needs padding.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose ids a Python worker remembers (about 60 MB, kept between jobs); further ones start a new memory.
REMEMBERED_WORDS = 400_000

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, bucket int"
)


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to n, none above longest, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


#: Plain Latin letters, perhaps closed by punctuation, which pre-tokenizers part in two.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?#$%&*|)\]\"]*)")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes.

    For tokenizers that fold case and never join characters across white space,
    so that a text's ids are those of its blank-separated words in a row. Each
    distinct word is encoded once, plain Latin words by the vocabulary's merges
    alone and all others by the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merges = self._tokenizer.model
        self._letters = _byte_letters()
        self._ids: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        ids, others = self._ids, []
        for word in words:
            if not (plain := _PLAIN.fullmatch(word)):
                others.append(word)
                continue
            out = b""
            for part in filter(None, plain.groups()):
                part = part.lower()
                if part not in ids:
                    spelt = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
                    ids[part] = array("I", [x.id for x in self._merges.tokenize(spelt)]).tobytes()
                out += ids[part]
            ids[word] = out
        for word, code in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            ids[word] = array("I", code.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids.clear()
        self._learn(set().union(*split).difference(self._ids))
        return [b"".join(map(self._ids.__getitem__, words)) for words in split]


_encoders: dict[int, WordEncoder] = {}


def pack(docs: DataFrame, tokenizer_json: str, longest: int = 4096, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """One row per piece of every document's tokens, closed by end_id.

    docs needs doc_id and text; other columns are ignored. A null or empty text
    is the end token alone; a repeated row is packed each time; an empty table
    gives no pieces. tokenizer_json is the content of a tokenizers file whose
    pre-tokenizer drops white space. longest must be a power of two.

    Returns doc_id, start (the document's tokens before the piece), length,
    ids_crc32 (of its little-endian 32-bit ids), doc_tokens, bucket (log2 of
    the length), sequence_id and offset (always 0: a piece fills its sequence);
    with_ids adds the ids themselves.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _encoders:
            _encoders[key] = WordEncoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc_id, ids in zip(
                    part.column(0).to_pylist(), _encoders[key].encode([t or "" for t in part.column(1).to_pylist()]), strict=True
                ):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for length in piece_lengths(total, longest):
                        own = ids[4 * start : 4 * (start + length)]
                        row = (doc_id, start, length, zlib.crc32(own), total, length.bit_length() - 1)
                        rows.append((*row, np.frombuffer(own, dtype="<u4")) if with_ids else row)
                        start += length
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "bucket"] + ["ids"] * with_ids
                types = [pa.int64()] * 5 + [pa.int32()] + [pa.list_(pa.int32())] * with_ids
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = PIECE_SCHEMA + ", ids array<int>" * with_ids
    return (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .mapInArrow(pieces, schema)
        .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store packed sequences (made with_ids) in one folder per length, to draw equal-length batches from."""
    pieces.write.partitionBy("bucket").mode("errorifexists").parquet(path)
