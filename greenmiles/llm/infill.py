"""Turning documents into fill-in-the-middle training texts.

A document's lines are parted into a prefix, a middle and a suffix, and the
middle is moved to the end, so a model learns to write it from both sides.

All texts of a batch are handled at once with :mod:`pyarrow.compute`: they are
split into lists of lines, the lists are flattened, each line learns its number
from the list it came from, and for each role the lines that play it are filtered,
gathered into lists again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts are handled in groups of about so many bytes, or one by one if longer.
GROUP_BYTES = 16 << 20


def _remainder(number: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, by), by))


def _offsets(sizes: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(sizes.cast(pa.int32()))])


def rearranged(text: pa.Array, draws: list[pa.Array], percent: int, suffix_first: int) -> dict[str, pa.Array]:
    """The texts with their middle moved to the end; ``draws`` are four random numbers for each."""
    text = pc.fill_null(text, "")
    parts = pc.split_pattern(text, "\n")
    sizes = pc.list_value_length(parts)
    # A text that ends with a line end has no further line after it.
    n = pc.subtract(sizes, pc.or_(pc.equal(text, ""), pc.ends_with(text, "\n")).cast(pa.int32())).cast(pa.int64())
    line, parent = pc.list_flatten(parts), pc.list_parent_indices(parts)
    ordinal = pc.subtract(pa.array(np.arange(len(line))), _offsets(sizes).take(parent).cast(pa.int64()))
    ended = pc.less(ordinal, pc.subtract(sizes, 1).take(parent).cast(pa.int64()))
    line = pc.binary_join_element_wise(line, pc.if_else(ended, "\n", ""), "")
    one, other = (_remainder(draw, pc.add(n, 1)) for draw in draws[:2])
    cuts = [pa.array([0] * len(text), pa.int64()), pc.min_element_wise(one, other), pc.max_element_wise(one, other), n]
    pieces = []
    for start, end in zip(cuts, cuts[1:]):
        plays = pc.and_(pc.greater_equal(ordinal, start.take(parent)), pc.less(ordinal, end.take(parent)))
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(_offsets(pc.subtract(end, start)), line.filter(plays)), ""))
    prefix, middle, suffix = pieces
    plain = pc.or_(pc.equal(text, ""), pc.greater_equal(_remainder(draws[2], pa.scalar(100)), percent))
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(text, mark))
    turned = pc.less(_remainder(draws[3], pa.scalar(100)), suffix_first)
    join = pc.binary_join_element_wise
    output = pc.if_else(turned, join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""))
    length = lambda piece: pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(piece).cast(pa.int64()))
    return {"n": n, "form": pc.if_else(plain, "plain", pc.if_else(turned, "spm", "psm")), "prefix_chars": length(prefix),
            "middle_chars": length(middle), "output": pc.if_else(plain, text, output)}


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about GROUP_BYTES of text, so that long texts do not add up."""
    start = size = 0
    for row, length in enumerate(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()):
        if size and size + length > GROUP_BYTES:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    yield batch.slice(start)


def infilled(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Move the middle lines of documents to their end.

    Returns for each row ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  ``percent`` of the documents are rearranged; of
    these, ``suffix_first`` per cent start with the suffix (form ``spm``), the others with
    the prefix (``psm``).  Where the cuts fall and which form is taken depends on
    ``seed`` and the id alone, so reruns agree and repeated rows come out alike.

    Form ``plain`` is the text as it is: for empty and null texts (which give an
    empty output), for those that hold one of the marks, and for documents outside
    ``percent``.  A null id is drawn for like an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _groups(batch):
                made = rearranged(part.column("text"), [part.column(f"draw{i}") for i in range(4)], percent, suffix_first)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *made.values()], ["doc_id", *made])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *draws).mapInArrow(
        run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one."""
    piece = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(F.col(form) == "psm", F.concat(piece[1], piece[3], piece[2]))
        .when(F.col(form) == "spm", F.concat(piece[2], piece[3], piece[1]))
        .otherwise(F.col(output))
    )
