"""The next row of a table in id order, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 256
ROWS_PER_BUCKET = 2_000


def _bucket(id_col: str, bounds: list[float], parts: int) -> Column:
    """A number that never falls as the id grows: the quantile cell, cut into equal widths."""
    x, edges = F.col(id_col), F.array(*[F.lit(int(b)) for b in bounds])
    cell = F.size(F.filter(edges, lambda b: b <= x))
    low = F.when(cell > 0, F.get(edges, F.greatest(cell - 1, F.lit(0)))).otherwise(x)
    high = F.when(cell < len(bounds), F.get(edges, cell)).otherwise(low)
    share = F.when(high > low, (x - low).cast("double") / (high - low).cast("double")).otherwise(0.0)
    return F.coalesce(cell.cast("long") * parts + F.floor(share * parts), F.lit(-1).cast("long"))


def with_next(rows: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Add ``next_value``: ``value_col`` of the next row by ``id_col``; after the last row comes the first.

    Also adds ``bucket``, by which the result is partitioned, and ``copied``:
    rows with ``copied`` true stand for the start of the next bucket and are to
    be dropped at the end; they let a later step look at the next row once
    more.  Ids are longs; null ids come first, and rows with equal ids are
    ordered by a hash of the value.  The rows cross the network once.
    """
    n = rows.count()
    cells = max(1, min(CELLS, n // ROWS_PER_BUCKET))
    bounds = sorted(set(rows.approxQuantile(id_col, [i / cells for i in range(cells + 1)], 0.1 / cells))) if n else []
    bucket = _bucket(id_col, bounds, max(1, min(4096, n // (cells * ROWS_PER_BUCKET))))
    dealt = rows.withColumn("bucket", bucket)
    firsts = dealt.groupBy("bucket").agg(F.min(id_col).alias("first_id"))
    order = Window.orderBy("bucket")
    around = Window.partitionBy(F.lit(0)).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    # One row for each bucket, at most CELLS * 4096 of them.
    starts = firsts.select(
        "first_id", F.coalesce(F.lag("bucket").over(order), F.last("bucket").over(around)).alias("before"))
    copies = (
        rows.join(F.broadcast(starts), F.col(id_col).eqNullSafe(F.col("first_id")))
        .withColumn("bucket", F.col("before")).drop("first_id", "before")
    )
    together = dealt.withColumn("copied", F.lit(False)).unionByName(copies.withColumn("copied", F.lit(True)))
    return together.withColumn("next_value", F.lead(value_col).over(next_in_order(id_col, value_col)))


def next_in_order(id_col: str, value_col: str):
    """The window in which the row after this one is the next by id."""
    return Window.partitionBy("bucket").orderBy("copied", F.col(id_col).asc_nulls_first(), F.xxhash64(value_col))
