"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenmiles.operators.ordering import checkpoint_dir


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    The work behind it is done once, later steps read only the columns they
    need, and a lost executor costs no recomputation.  Loops use it rather than
    ``checkpoint()``, whose frames keep size estimates that multiply with every
    join.  The folder is new on each call and goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str], keys: list[str] = (), value: str | None = None,
             out: str = "position", rows_per_range: int = 500_000) -> DataFrame:
    """Add ``out``: what the rows before this one in its key hold, in total.

    ``order`` sorts the rows (nulls first) and ``value`` names the column to
    add up; without it rows count 1, so ``out`` is a gapless position from 0.
    No key meets in one task: rows are dealt into ranges of the order, each
    range is summed for itself, and only the sums (one row for each range and
    key) are added up across ranges.  ``df`` should be narrow.  Rows equal in
    all of ``order`` may come in any order among themselves.
    """
    keys = list(keys)
    parts = max(1, -(-df.count() // rows_per_range))
    amount = F.lit(1).cast("long") if value is None else F.col(value).cast("long")
    dealt = staged(
        df.repartitionByRange(parts, *order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_amount", amount)
    )
    sums = dealt.groupBy(*keys, "_range").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_range").alias("_of"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_range") == F.col("_of")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return (
        dealt.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(sums, same)
        .withColumn(out, F.col("_before") + F.col("_inside"))
        .drop("_range", "_of", "_amount", "_before", "_inside", *[f"_key{i}" for i in range(len(keys))])
    )
