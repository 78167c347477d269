"""Packing documents into full token sequences along a space-filling curve.

Each document's tokens are hashed to a vector and projected to a few
dimensions; its place on a Hilbert curve through these is one number, and
documents with near numbers are alike.  Documents are laid end to end in that
order and cut every 2048 tokens, so sequences hold related texts and only the
very last one is not full.

Texts are tokenised once.  Only lengths and places are sorted; the token ids
move once, to meet their position.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmiles.llm.shared import numbered, staged
from greenmiles.llm.tokens import RANKS, vocabulary

__all__ = ["RANKS", "SEQUENCE_TOKENS", "pack"]

SEQUENCE_TOKENS = 2048
#: Id put after each document.
END_ID = 1
DIMENSIONS, BITS = 4, 10
_VOCABULARY = 1 << 16


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(11)).standard_normal((_VOCABULARY, DIMENSIONS)).astype(np.float32)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places of points with whole coordinates below 2**bits along the Hilbert curve."""
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    n = len(x)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(n):
            is_set = (x[i] >> b) & 1 == 1
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(is_set, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, n):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip = np.where((x[-1] >> b) & 1 == 1, flip ^ ((1 << b) - 1), flip)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | (((x[i] ^ flip) >> b) & 1)
    return key


def _tokenised(ranks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, directions = vocabulary(ranks).encode, _directions()
        for batch in batches:
            ids, lengths, places = [], [], []
            for text in batch.column("text").to_pylist():
                tokens = encode(text, END_ID)
                distinct = np.unique(tokens)
                places.append(directions[distinct].sum(axis=0) / np.sqrt(len(distinct)))
                ids.append(tokens.tobytes())
                lengths.append(len(tokens))
            grid = np.clip((np.array(places).reshape(-1, DIMENSIONS) + 4) * (2**BITS / 8), 0, 2**BITS - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(ids, pa.binary()), pa.array(lengths, pa.int64()),
                 pa.array(hilbert_keys(grid), pa.int64())], ["doc_id", "row", "ids", "doc_tokens", "place"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, first, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first", "ids")), strict=True):
            tokens, at = np.frombuffer(ids, dtype=np.uint16).astype("<u4"), 0
            while at < len(tokens):
                sequence, offset = divmod(first + at, SEQUENCE_TOKENS)
                piece = tokens[at:at + SEQUENCE_TOKENS - offset]
                rows.append((doc_id, at, len(piece), zlib.crc32(piece.tobytes()), len(tokens), sequence, offset, piece.astype(np.uint16).tobytes()))
                at += len(piece)
        columns = list(zip(*rows, strict=True)) or [[]] * 8
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(columns[7], pa.binary())],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and lay them into sequences of 2048 tokens.

    ``ranks`` is the path of the vocabulary's rank file, readable by every
    executor.  Returns one row for each piece of a document: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian
    16-bit numbers).  Each document ends with the id 1, so null and empty
    texts, which have no other, still take one place.  Repeated rows are packed
    as often as they occur.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    tokens = staged(rows.mapInArrow(_tokenised(ranks), "doc_id long, row long, ids binary, doc_tokens long, place long"))
    order = numbered(tokens.select("row", "place", "doc_tokens"), ["place", "row"], value="doc_tokens", out="first")
    return tokens.join(order.select("row", "first"), "row").select("doc_id", "first", "ids").mapInArrow(
        _cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
