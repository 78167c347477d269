"""Packing documents into as few token sequences as possible by minimum bin slack.

Sequences are filled one after the other.  Each takes the longest piece that is
left and the combination of other pieces that fills the rest best, found by a
subset-sum over the lengths still available: bit ``s`` of a whole number says
whether some combination adds up to ``s``, so adding a length is one shift.

Only lengths matter for this, and there are at most 2048 of them.  So the plan is
made from the number of pieces of each length.  A combination stays the best one
until one of its lengths runs short, hence it is planned once and repeated.  It
follows that the plan has fewer than 20,000 combinations however many documents
there are.  Spark then numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmiles.llm.shared import numbered, staged
from greenmiles.llm.tokens import vocabulary

SEQUENCE_TOKENS = 2048
#: Id put after each document.
END_ID = 0
#: Fields of the plan: pieces ``first`` and following of a ``length`` stand ``each`` to a
#: sequence, from sequence ``sequence`` and place ``offset`` on.
PLAN = ["length", "first", "each", "sequence", "offset"]
_RANKS = 1 << 48


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best: how many of each.

    ``available`` holds the number of pieces of each length, longest first; among
    equally full combinations those of longer pieces are preferred.
    """
    sums, steps, whole = 1, [], (1 << room + 1) - 1
    for length, pieces in available.items():
        if length > room:
            continue
        steps.append((length, sums))
        left, some = min(pieces, room // length), 1
        while left:  # shifts by 1, 2, 4 ... pieces reach every number of them
            some = min(some, left)
            sums |= sums << some * length & whole
            left, some = left - some, some * 2
        if sums >> room:
            break
    taken, total = {}, sums.bit_length() - 1
    for length, before in reversed(steps):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def plan_sequences(pieces: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the pieces of each length go, as rows of :data:`PLAN` sorted by length and first piece."""
    left = dict(sorted(((length, n) for length, n in pieces.items() if n), reverse=True))
    used, sequence, rows = dict.fromkeys(left, 0), 0, []
    while left:
        longest = next(iter(left))
        others = left | {longest: left[longest] - 1}
        chosen = fullest(others, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[length] // each for length, each in chosen.items()), 0
        for length, each in chosen.items():
            rows.append((length, used[length], each, sequence, offset))
            offset += length * each
            used[length] += times * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, len(PLAN))


def places(plan: np.ndarray, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the ``nth`` pieces of their lengths."""
    row = plan[np.searchsorted(plan[:, 0] * _RANKS + plan[:, 1], length * _RANKS + nth, side="right") - 1]
    further, place = np.divmod(nth - row[:, 1], row[:, 2])
    return row[:, 3] + further, row[:, 4] + place * length


def _tokenised(ranks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(ranks).encode
        for batch in batches:
            ids = [encode(text, END_ID) for text in batch.column("text").to_pylist()]
            full, rest = np.divmod([len(i) for i in ids] or np.empty(0, np.int64), SEQUENCE_TOKENS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array([i.tobytes() for i in ids], pa.binary()),
                 pa.array(full, pa.int64()), pa.array(rest, pa.int64())], ["doc_id", "row", "ids", "full", "rest"])

    return run


def _placed(plan: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids, short, whole in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "nth_short", "nth_whole")), strict=True):
                tokens = np.frombuffer(ids, dtype=np.uint16)
                full, rest = divmod(len(tokens), SEQUENCE_TOKENS)
                length = np.array([rest] * (rest > 0) + [SEQUENCE_TOKENS] * full, dtype=np.int64)
                nth = np.array([short] * (rest > 0) + [whole + i for i in range(full)], dtype=np.int64)
                start = np.cumsum(length) - length
                for n, (at, size, sequence, offset) in enumerate(zip(start.tolist(), length.tolist(), *(p.tolist() for p in places(plan, length, nth)), strict=True)):
                    piece = tokens[at:at + size]
                    rows.append((doc_id, n, at, size, zlib.crc32(piece.astype("<u4").tobytes()), sequence, offset, piece.tobytes()))
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])

    return run


def pack_tightly(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and lay them into as few sequences of at most 2048 tokens as possible.

    ``ranks`` is the path of the vocabulary's rank file, readable by every
    executor.  A document that fits into a sequence stays whole; a longer one is
    cut into pieces of 2048 tokens, of which only the first may be shorter.

    Returns one row for each piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` (in the sequence)
    and ``ids`` (little-endian 16-bit numbers).  Each document ends with the id 0,
    so null and empty texts, which have no other, take one place.  Repeated rows
    are packed as often as they occur.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    tokens = staged(rows.mapInArrow(_tokenised(ranks), "doc_id long, row long, ids binary, full long, rest long"))
    pieces = tokens.select("row", F.explode(F.array(
        F.struct(F.col("rest").alias("length"), F.lit(1).cast("long").alias("pieces")),
        F.struct(F.lit(SEQUENCE_TOKENS).cast("long").alias("length"), F.col("full").alias("pieces")))).alias("of"),
    ).select("row", "of.*").filter("length > 0 AND pieces > 0")
    # One row for each length, so 2048 at most.
    plan = plan_sequences({r.length: r.pieces for r in pieces.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()})
    nth = numbered(pieces, ["row"], ["length"], value="pieces", out="nth").groupBy("row").agg(
        F.max(F.when(F.col("length") < SEQUENCE_TOKENS, F.col("nth"))).alias("nth_short"),
        F.max(F.when(F.col("length") == SEQUENCE_TOKENS, F.col("nth"))).alias("nth_whole"))
    return tokens.join(nth, "row").select("doc_id", "ids", "nth_short", "nth_whole").mapInArrow(
        _placed(plan), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, ids binary")
