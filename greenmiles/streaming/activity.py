"""Keep the ledger current from one stream of trips and reward requests.

Trips and requests arrive as one *activity* stream ordered by ``seq``, if wanted with
the rate changes and stock deliveries that come between them.  Each
micro-batch is a ledger run like any other: ``foreachBatch`` settles it with the
same engine as the batch job, on top of the members, rewards, trips and ids that
the runs before stored, checks it, and commits it under the number of the
micro-batch.  So a replayed micro-batch changes nothing, ids go on without gaps
across restarts, and readers never see half of one.

Keyed streaming state (``applyInPandasWithState``) holds one key per group,
but settlement needs two (member and reward), so the state is the ledger itself.
There is no watermark: the ledger accepts any trip time, so late trips are
never dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from greenmiles import schema as S
from greenmiles.operators.ordering import new_folder
from greenmiles.operators.settlement import UNLIMITED
from greenmiles.plans import accrual, redemption
from greenmiles.plans.ledger import INTERLEAVED, TRIPS_ONLY, Ledger
from greenmiles.plans.loads import add_catalogue
from greenmiles.sources.feeds import Feeds, read_feeds, scan_feed
from greenmiles.sources.store import LedgerStore

#: What the catalogues loaded before the stream are recorded as.
OPENING = "opening"
#: Feeds that a stream may carry, in the order of their columns.
TRIPS = ("trips",)
TRIPS_AND_REQUESTS = (*TRIPS, "redemption_requests")
ALL_ACTIVITY = (*TRIPS_AND_REQUESTS, "rate_changes", "stock_deliveries")
_SCHEMAS = {feed: (S.RAW_FEEDS | S.UPDATE_FEEDS)[feed] for feed in ALL_ACTIVITY}

# One activity row: a row of the feed that ``kind`` names, all with a shared seq.
ACTIVITY = StructType([StructField("kind", StringType(), False), *{f.name: f for schema in _SCHEMAS.values() for f in schema}.values()])


def activity_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of several feeds as one frame of activity rows."""
    rows = [df.select(F.lit(feed).alias("kind"), "*") for feed, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)


def stage_activity(activity: DataFrame, staging: str, parts: int) -> list[str]:
    """Write activity to about ``parts`` folders of Parquet files, one for each range of ``seq``, and return these in order.

    All rows of a ``seq`` are in one folder.  Each folder takes its rows from a scan
    of its own, so no row is shuffled.
    """
    cuts = activity.agg(F.percentile_approx("seq", [n / parts for n in range(1, parts)], 1000)).first()[0] or []
    ends = [*sorted(set(cuts)), UNLIMITED]
    seq, folders = F.col("seq"), [f"{staging}/{n:06d}" for n in range(len(ends))]

    def write(n: int) -> None:
        inside = (seq > ends[n - 1]) & (seq <= ends[n]) if n else seq.isNull() | (seq <= ends[0])
        activity.filter(inside).write.option("compression", "zstd").parquet(folders[n])

    with ThreadPoolExecutor(4) as writers:
        list(writers.map(write, range(len(ends))))
    return folders


@dataclass
class StreamState:
    """Where a stream keeps its tables and its progress."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"


class ActivityProcessor:
    """Runs the ledger over micro-batches of activity."""

    def __init__(self, store: LedgerStore, feeds: Feeds, streamed: Sequence[str]):
        self.store = store
        self.feeds = feeds
        self.streamed = streamed

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.store.state()
        if state.run_of("stream", position=batch_id):
            return

        def of(feed: str) -> DataFrame:
            return batch.filter(F.col("kind") == feed).select(*_SCHEMAS[feed].names)

        arrived = replace(self.feeds, trips=of("trips"), redemption_requests=of("redemption_requests"))
        updates = {name: of(feed) for name, feed in (("rate_changes", "rate_changes"), ("deliveries", "stock_deliveries")) if feed in self.streamed}
        with_requests = "redemption_requests" in self.streamed
        ledger = Ledger(self.store.spark, arrived, INTERLEAVED if with_requests else TRIPS_ONLY, opening=state, **updates)
        effects = {*accrual.EFFECTS, *(redemption.EFFECTS if with_requests else [])}
        if "rate_changes" in self.streamed:
            effects |= {"modes", "rejects_rate_changes"}
        if "stock_deliveries" in self.streamed:
            effects |= {"rejects_stock_deliveries"}
        ledger.publish(self.store, "stream", [*effects, *ledger.unheld()], position=batch_id)


def run_activity_stream(spark: SparkSession, feeds_folder: str, state: StreamState,
                        streamed: Sequence[str] = TRIPS_AND_REQUESTS) -> LedgerStore:
    """Consume what has come to the landing folder since the last call, and stop (``availableNow``);
    progress is kept in the stream checkpoint, so a further call resumes."""
    store = LedgerStore(spark, state.tables)
    for feed in ("members", "transport_modes", "reward_catalog"):
        add_catalogue(store, feed, scan_feed(spark, feeds_folder, feed), OPENING, append=False)
    source = spark.readStream.schema(ACTIVITY).parquet(state.landing)
    query = (
        source.writeStream.foreachBatch(ActivityProcessor(store, read_feeds(spark, feeds_folder), streamed))
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def stream_ledger(spark: SparkSession, folder: str, streamed: Sequence[str] = TRIPS_AND_REQUESTS, deliveries: int = 4) -> LedgerStore:
    """Deliver the activity of the feeds in ``streamed`` in about so many ``deliveries``, in ``seq`` order, and stream it.

    The stream stops after each delivery and is started again from its checkpoint for
    the next one, which it takes as one micro-batch.
    """
    activity = activity_rows({feed: scan_feed(spark, folder, feed) for feed in streamed})
    state = StreamState(new_folder(spark, "stream"))
    for staged in stage_activity(activity, f"{state.root}/staging", deliveries):
        _deliver(spark, staged, state.landing)
        store = run_activity_stream(spark, folder, state, streamed)
    return store


def _deliver(spark: SparkSession, staged: str, landing: str) -> None:
    """Move the files of a staged folder into the landing folder."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source = hadoop.Path(staged)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop.Path(landing))
    for file in fs.listStatus(source):
        if file.getPath().getName().startswith("part-"):
            fs.rename(file.getPath(), hadoop.Path(f"{landing}/{source.getName()}-{file.getPath().getName()}"))
