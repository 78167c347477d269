"""Shards of nearly equal size by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays together.  Each group
starts as a partition with its size in one shard and nothing in the others.
Again and again the two partitions with the largest spread are combined, the
fullest shard of one with the emptiest of the other, until one is left.

In a large corpus small groups are first bundled, so that the number of pieces
to combine has a fixed bound.  A bundle is so small a part of a shard that this
doesn't show in the balance, and a large group stays a piece of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmiles.llm.shared import numbered, staged

#: Pieces for each shard, about; twice as many is the most.
PIECES = 4096

Slots = list[tuple[int, object]]


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each piece, so that the shards' sums are nearly equal."""
    order = count()
    heap: list[tuple[int, int, Slots]] = [
        (-size, next(order), [(size, i), *[(0, None)] * (shards - 1)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heap[0]
        slots = [(x + y, t if s is None else s if t is None else (s, t))
                 for (x, s), (y, t) in zip(a, reversed(b), strict=True)]
        slots.sort(key=lambda s: -s[0])
        heapq.heapreplace(heap, (slots[-1][0] - slots[0][0], next(order), slots))
    placed = [0] * len(sizes)
    for shard, (_, held) in enumerate(heap[0][2] if heap else []):
        left = [] if held is None else [held]
        while left:
            piece = left.pop()
            if isinstance(piece, tuple):
                left += piece
            else:
                placed[piece] = shard
    return placed


def _bundled(groups: DataFrame, largest: int) -> DataFrame:
    """``groups`` with the number of the ``bundle`` that each one is in; bundles of
    several groups hold at most ``largest`` bytes."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one = last = TaskContext.get().partitionId() << 32
        held = 0
        for batch in batches:
            numbers = []
            for size in batch.column("size").to_pylist():
                if size > largest // 2:
                    last += 1
                    numbers.append(last)
                    continue
                if held + size > largest:
                    last += 1
                    open_one, held = last, 0
                held += size
                numbers.append(open_one)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], ["item", "size", "bundle"])

    return staged(groups.mapInArrow(bundle, "item long, size long, bundle long"))


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into shards of nearly equal bytes, equal texts together.

    Returns for each row of ``docs``: the id as ``doc_id``, ``size`` (UTF-8
    bytes of the text plus 1), ``text_crc32``, ``law`` (``bytes``: sizes are
    balanced), ``shard`` from 0, ``slot`` (gapless place in the shard, by id)
    and ``grown_shard`` (null: under this law adding a shard deals anew).

    A null text counts as an empty one.  A group larger than a fair share fills
    a shard of its own as far as possible.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.crc32(text), F.octet_length(text)).alias("item")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = _bundled(rows.groupBy("item").agg(F.sum("size").alias("size")), total // (shards * PIECES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.Table.from_batches(batches, pa.schema([("bundle", pa.int64()), ("size", pa.int64())]))
        placed = difference(pieces.column("size").to_pylist(), shards)
        yield pa.RecordBatch.from_arrays(
            [pieces.column("bundle").combine_chunks(), pa.array(placed, pa.int32())], ["bundle", "shard"])

    pieces = groups.groupBy("bundle").agg(F.sum("size").alias("size")).coalesce(1)
    placed = staged(pieces.mapInArrow(deal, "bundle long, shard int"))
    dealt = rows.join(groups.join(placed, "bundle").select("item", "shard"), "item").drop("item")
    return numbered(dealt, ["doc_id", "text_crc32"], ["shard"], out="slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
