"""Typed reading of the raw feeds.

Each feed is one Parquet dataset named after it inside a folder.  A feed is
read under its declared schema; a file whose own schema differs (a renamed,
missing, extra or retyped column) fails the job instead of being coerced,
because a silent cast or a column of NULLs would corrupt the ledger.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from greenmiles.schema import RAW_FEEDS, UPDATE_FEEDS


class FeedSchemaError(ValueError):
    """A raw feed does not carry the declared columns and types."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw feed under its declared schema, failing on a mismatch.

    Only the Parquet footers are read to compare schemas; the data is then
    scanned lazily, so filters and column pruning still reach the scan.
    """
    declared = (RAW_FEEDS | UPDATE_FEEDS)[name]
    path = feed_path(folder, name)
    found = spark.read.parquet(path).schema
    if _shape(found) != _shape(declared):
        raise FeedSchemaError(
            f"feed {name!r} at {path}: expected {_shape(declared)}, found {_shape(found)}"
        )
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Feeds:
    """The six raw feeds of one delivery."""

    members: DataFrame
    transport_modes: DataFrame
    reward_catalog: DataFrame
    trips: DataFrame
    redemption_requests: DataFrame
    credit_grants: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read all six raw feeds of a folder under their declared schemas."""
    return Feeds(**{name: scan_feed(spark, folder, name) for name in RAW_FEEDS})


def delivery_of(spark: SparkSession, folder: str, *names: str) -> str:
    """A short name for what the given feeds of a folder hold now.

    It follows from the names, sizes and times of the files, so the same delivery
    has the same name again and another one in the same folder has another.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(feed_path(folder, name))
        fs = path.getFileSystem(conf)
        status = fs.getFileStatus(path)
        # Some stores give folders no time of their own.
        found += [name, fs.getContentSummary(path).getLength(), 0 if status.isDirectory() else status.getModificationTime(),
                  *sorted(spark.read.parquet(feed_path(folder, name)).inputFiles())]
    return hashlib.sha256("\n".join(map(str, found)).encode()).hexdigest()[:16]
