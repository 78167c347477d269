"""Order-dependent primitives that never put one key into one task.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task; with one member making a tenth of all trips, or one reward drawing a
third of all requests, that task would hold an unbounded share of the data.
The helpers here compute the same running totals as a distributed scan:

1. deal the rows into ranges of the order, balanced by Spark from a sample,
   however unevenly the order column is spread,
2. total each (key, range) with a partial aggregate (map-side combine),
3. take a prefix sum over the few range totals of each key,
4. finish with a window over (key, range), whose size the range bounds.

Counts over all rows need no window: each range is counted while it is written.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Ranges are counted in Python workers, which need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: So many keys fit into each executor beside its work.
FEW_KEYS = 3_000_000


def moment(when: datetime) -> Column:
    """A timestamp without zone that reads the same whatever the session's zone."""
    return F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column | None = None,
    out: str = "running",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same key up to and
    including this one, in ``order_cols`` order (which must be unique per key).

    With ``value`` left out it is the 1-based position of the row in its key.
    ``ranges`` fixes the number of ranges; by default Spark chooses it by size.
    """
    return running_totals(df, keys, order_cols, {out: F.lit(1).cast("long") if value is None else value}, ranges)


def running_totals(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], values: Mapping[str, Column], ranges: int | None = None,
) -> DataFrame:
    """:func:`running_total` of several values in one pass over the rows."""
    if not keys and all(df.select(value).schema[0].dataType == LongType() for value in values.values()):
        return _count_through(df, order_cols, values, ranges)
    return _scan(df, keys, order_cols, values, F.sum, lambda before, inside: F.coalesce(before, F.lit(0)) + inside, ranges)


def running_peak(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: Column, out: str = "peak", ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` of the same key up to and including this row."""
    return _scan(df, keys, order_cols, {out: value}, F.max, F.greatest, ranges)


def _dealt(df: DataFrame, order_cols: Sequence[str], ranges: int | None) -> DataFrame:
    """The rows in ranges of the order.  What is added up is computed from them afterwards, so that it is not shuffled."""
    return df.repartitionByRange(ranges, *order_cols) if ranges else df.repartitionByRange(*order_cols)


def _count_through(df: DataFrame, order_cols: Sequence[str], values: Mapping[str, Column], ranges: int | None) -> DataFrame:
    """Running totals of whole numbers over all rows, which are dealt and written once."""
    dealt = _dealt(df, order_cols, ranges).sortWithinPartitions(*order_cols).withColumns(
        {f"_run_{out}": F.coalesce(value, F.lit(0)) for out, value in values.items()} | {"_bkt": F.spark_partition_id()})
    runs = [f"_run_{out}" for out in values]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = dict.fromkeys(runs, 0)
        for batch in batches:
            if batch.num_rows:
                for run in runs:
                    total = pc.cumulative_sum(batch.column(run), start=so_far[run])
                    so_far[run] = total[-1].as_py()
                    batch = batch.set_column(batch.schema.get_field_index(run), run, total)
                yield batch

    d = materialize(dealt.mapInArrow(add_up, StructType([StructField(f.name, f.dataType) for f in dealt.schema])))
    # One row for each range.
    before = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    totals = d.groupBy("_bkt").agg(*[F.max_by(run, F.struct(*order_cols, run)).alias(run) for run in runs])
    offsets = materialize(totals.select("_bkt", *[F.coalesce(F.sum(f"_run_{out}").over(before), F.lit(0)).alias(f"_off_{out}") for out in values]))
    return d.join(F.broadcast(offsets), on="_bkt").withColumns(
        {out: F.col(f"_off_{out}") + F.col(f"_run_{out}") for out in values}).drop("_bkt", *runs, *[f"_off_{out}" for out in values])


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    combine: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
    ranges: int | None,
) -> DataFrame:
    """Running aggregates in ranges: ``combine`` inside each range, ``merge`` with all ranges before it."""
    keys = list(keys)
    d = materialize(_dealt(df, order_cols, ranges).withColumns(
        {f"_val_{out}": value for out, value in values.items()} | {"_bkt": F.spark_partition_id()}))
    totals = d.groupBy(*keys, "_bkt").agg(*[combine(f"_val_{out}").alias(f"_tot_{out}") for out in values])
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bkt", *[combine(f"_tot_{out}").over(before).alias(f"_off_{out}") for out in values])
    inside = (
        Window.partitionBy(*keys, "_bkt")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        d.withColumns({f"_run_{out}": combine(f"_val_{out}").over(inside) for out in values})
        .join(offsets, on=[*keys, "_bkt"], how="inner")
        .withColumns({out: merge(F.col(f"_off_{out}"), F.col(f"_run_{out}")) for out in values})
        .drop("_bkt", *[f"{part}_{out}" for part in ("_val", "_off", "_run") for out in values])
    )


def assign_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    after: int = 0,
    id_col: str = "new_id",
    keep: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Give rows increasing ids ``after + 1, after + 2, ...`` in ``order_cols``
    order, with no gaps and without one big partition.

    If ``keep`` names a column, rows where it is not NULL keep that id and do
    not use up a number.
    """
    if keep is None:
        ranked = running_total(df, [], order_cols, out="_pos", ranges=ranges)
        return ranked.withColumn(id_col, F.col("_pos") + F.lit(after)).drop("_pos")
    supplied = df.filter(F.col(keep).isNotNull()).withColumn(id_col, F.col(keep))
    fresh = assign_ids(df.filter(F.col(keep).isNull()), order_cols, after, id_col, None, ranges)
    return supplied.unionByName(fresh)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The one-row side is broadcast and matched on a constant key, so the plan
    is a broadcast hash join, not a nested loop over row pairs.
    """
    key = "_one_row_key"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(totals.withColumn(key, F.lit(0))), on=key, how="inner")
        .drop(key)
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate results.

    It is the one the cluster names in ``spark.checkpoint.dir``; where that is
    unset, a folder in the warehouse, which all executors reach as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_intermediate")
        current = sc.getCheckpointDir()
    return current


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder inside the shared one, which goes when the application ends."""
    path = f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet to the shared folder and read it back.

    Used where one result feeds several outputs or an iteration: the work is
    done once, survives the loss of an executor, and later steps read only the
    columns they need.  ``checkpoint()`` would keep size estimates that multiply
    with every join of a loop.
    """
    path = f"{new_folder(df.sparkSession, 'step')}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked(keys: DataFrame) -> DataFrame:
    """Materialize keys that single out some of many rows.

    Unless there are too many of them, each executor gets them all, so a join with
    them leaves the many rows where they are.
    """
    kept = materialize(keys)
    return F.broadcast(kept) if kept.count() <= FEW_KEYS else kept


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize frames that do not depend on each other side by side."""
    with ThreadPoolExecutor(len(frames)) as writers:
        return list(writers.map(materialize, frames))


class Rounds:
    """Rows that the rounds of a loop write, where later rounds replace the rows of some keys only."""

    def __init__(self, spark: SparkSession, schema: str):
        self.spark, self.schema = spark, schema
        self.folder, self.done = new_folder(spark, "rounds"), 0

    def add(self, rows: DataFrame) -> DataFrame:
        """Write the rows of the next round and return them as stored."""
        self.done += 1
        path = f"{self.folder}/round={self.done}"
        rows.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def all(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, round int").parquet(self.folder)

    def latest(self, replaced: Rounds, keys: list[str]) -> DataFrame:
        """Each key's rows of the last round that wrote it; ``replaced`` has the keys that round n + 1 was to write in its round n."""
        if self.done == 1:
            return self.all().drop("round")
        last = replaced.all().groupBy(*keys).agg((F.max("round") + 1).alias("_last"))
        return self.all().join(last, on=keys, how="left").filter(F.col("round") == F.coalesce("_last", F.lit(1))).drop("round", "_last")
