"""Load jobs: validated loads of each feed, load monitoring and value conforming.

Each job takes the Spark session and the folder that holds the raw feeds and
returns the rows that a validated load stores.  Stored and refused rows are
written to the ledger at ``store``, by default a new one.  In a ledger that holds
rows already, members, modes and rewards replace theirs, or with ``append`` are
checked against them and added; trips and hand-entered credits are always added.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles import schema as S
from greenmiles.operators import loading
from greenmiles.operators.accrual import STORED
from greenmiles.operators.ordering import materialize
from greenmiles.plans.ledger import TRIPS_ONLY, Ledger
from greenmiles.sources.feeds import Feeds, delivery_of, read_feeds, scan_feed
from greenmiles.sources.store import LedgerStore, Run


def _loaded(spark: SparkSession, folder: str, root: str | None, feed: str, append: bool) -> DataFrame:
    """Load a feed into its table of the ledger at ``root``; returns the rows stored."""
    return add_catalogue(LedgerStore.at(spark, root), feed, scan_feed(spark, folder, feed), delivery_of(spark, folder, feed), append).rows(
        CATALOGUES[feed][0])


#: Feeds that a load may replace, with their table and how it is loaded.
CATALOGUES = {
    "members": ("users", loading.load_members),
    "transport_modes": ("modes", loading.load_transport_modes),
    "reward_catalog": ("rewards", loading.load_reward_catalog),
}


def add_catalogue(store: LedgerStore, feed: str, rows: DataFrame, delivery: str, append: bool) -> Run:
    """Load members, modes or rewards in place of the stored ones, or beside them."""
    table, load = CATALOGUES[feed]
    state, job = store.state(), f"{'append' if append else 'load'} {feed}"
    done = state.run_of(job, delivery)
    if done:
        return done
    loaded = load(rows, state.read(table) if append and state.holds(table) else None)
    return store.write(job, {table: loaded.stored, f"rejects_{feed}": loaded.rejects}, [] if append else [table], delivery, anew=not append)


def load_members(spark: SparkSession, folder: str, store: str | None = None, append: bool = False) -> DataFrame:
    """Validate members and store them as the users table."""
    return _loaded(spark, folder, store, "members", append)


def load_transport_modes(spark: SparkSession, folder: str, store: str | None = None, append: bool = False) -> DataFrame:
    """Validate and store transport modes with their CO2 and credit rates."""
    return _loaded(spark, folder, store, "transport_modes", append)


def load_reward_catalog(spark: SparkSession, folder: str, store: str | None = None, append: bool = False) -> DataFrame:
    """Validate and store rewards with price and stock."""
    return _loaded(spark, folder, store, "reward_catalog", append)


def load_trips(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store trips as a plain load does: validated, first arrival per trip id, no accrual."""
    ledger = LedgerStore.at(spark, store)
    return add_trips(ledger, read_feeds(spark, folder), delivery_of(spark, folder, "trips")).rows("trips")


def add_trips(store: LedgerStore, feeds: Feeds, delivery: str) -> Run:
    """Add a delivery's trips, without any effects, to those stored."""
    state = store.state()
    done = state.run_of("load trips", delivery)
    if done:
        return done
    ledger = Ledger(store.spark, feeds, TRIPS_ONLY, opening=state)
    verdicts = materialize(ledger.plain_verdicts)
    rows = verdicts.filter(F.col("verdict") == STORED).select(
        "trip_id", "user_id", "mode_id", "origin", "destination", "distance_km", "trip_ts", "status"
    )
    return store.write("load trips", {"trips": rows, "rejects_trips": ledger.rejected_trips(verdicts)}, delivery=delivery)


def load_credit_grants(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Validate hand-entered credits and add them to the credits ledger (balances untouched)."""
    ledger = LedgerStore.at(spark, store)
    return add_grants(ledger, read_feeds(spark, folder), delivery_of(spark, folder, "credit_grants")).rows("credits")


def add_grants(store: LedgerStore, feeds: Feeds, delivery: str) -> Run:
    """Add a delivery's hand-entered credits to those stored.

    They may name the stored trips; a ledger without any takes the delivered ones as stored.
    """
    state = store.state()
    done = state.run_of("load credit_grants", delivery)
    if done:
        return done
    if state.holds("trips"):
        feeds = replace(feeds, trips=feeds.trips.limit(0))
    loaded = Ledger(store.spark, feeds, TRIPS_ONLY, opening=state).grants_load
    return store.write("load credit_grants", {"credits": loaded.stored, "rejects_credit_grants": loaded.rejects}, delivery=delivery)


def append_deliveries(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Members, trips and hand-entered credits added to one ledger year by year, each delivery
    checked against what the earlier ones stored.

    Members belong to the year they registered in, trips to the one they arrived in.
    Returns each stored row's table, key and year.
    """
    ledger, feeds = LedgerStore.at(spark, store), read_feeds(spark, folder)
    load_transport_modes(spark, folder, ledger.root)
    dated = {"members": "registered_ts", "trips": "received_ts", "credit_grants": "credit_ts"}
    years = reduce(DataFrame.unionByName, [feeds.get(feed).select(F.year(ts).alias("year")) for feed, ts in dated.items()]).distinct()
    source, stored = delivery_of(spark, folder, *dated), []
    for year in sorted(r.year for r in years.filter("year IS NOT NULL").collect()):  # one row for each year
        start, end = (F.lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
        of_year = replace(feeds, **{feed: feeds.get(feed).filter((F.col(ts) >= start) & (F.col(ts) < end)) for feed, ts in dated.items()})
        delivery = f"{source} {year}"
        for feed, key, rows in (
            ("members", "user_id", add_catalogue(ledger, "members", of_year.members, delivery, append=True).rows("users")),
            ("trips", "trip_id", add_trips(ledger, of_year, delivery).rows("trips")),
            ("credit_grants", "credit_id", add_grants(ledger, of_year, delivery).rows("credits")),
        ):
            stored.append(rows.select(F.lit(feed).alias("table_name"), F.col(key).alias("row_key"), F.lit(year).alias("delivery")))
    empty = spark.createDataFrame([], "table_name string, row_key long, delivery int")
    return reduce(DataFrame.unionByName, stored, empty)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received, stored and rejected per feed, so nothing is lost silently."""
    ledger = Ledger.from_folder(spark, folder, TRIPS_ONLY)
    stored = {
        "members": ledger.members_load.stored,
        "transport_modes": ledger.modes_load.stored,
        "reward_catalog": ledger.rewards_load.stored,
        "trips": ledger.plain_trips,
        "credit_grants": ledger.grants,
    }
    received = reduce(DataFrame.unionByName, [
        ledger.feeds.get(name).agg(F.count(F.lit(1)).alias("rows_in")).withColumn("table_name", F.lit(name))
        for name in stored
    ])
    kept = reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("rows_stored")).withColumn("table_name", F.lit(name))
        for name, rows in stored.items()
    ])
    return received.join(kept, on="table_name", how="inner").select(
        "table_name", "rows_in", "rows_stored", (F.col("rows_in") - F.col("rows_stored")).alias("rows_rejected")
    )


def typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and column: rows read and NULL values, reading every feed under
    its declared schema (a file with another schema fails the job)."""
    parts = []
    for name, schema in S.RAW_FEEDS.items():
        df = scan_feed(spark, folder, name)
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.sum(F.col(f.name).isNull().cast("long")).alias(f.name) for f in schema.fields
        ]
        counts = df.agg(*aggs)
        pairs = ", ".join(f"'{f.name}', CAST(COALESCE(`{f.name}`, 0) AS BIGINT)" for f in schema.fields)
        parts.append(
            counts.selectExpr(
                f"'{name}' AS table_name", "_rows AS row_count",
                f"stack({len(schema.fields)}, {pairs}) AS (column_name, null_count)",
            ).select("table_name", "column_name", "row_count", "null_count")
        )
    return reduce(DataFrame.unionByName, parts)


def conform_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip values in their stored form, rows that cannot fit left out."""
    return loading.conform_trip_values(scan_feed(spark, folder, "trips")).stored


#: The timestamp column of each feed that defaults to the processing time.
EVENT_TIMES = {"members": "registered_ts", "trips": "trip_ts", "credit_grants": "credit_ts"}


def apply_defaults(messages: dict[str, list[DataFrame]], now: datetime | None = None) -> DataFrame:
    """Fill in what senders left out of their messages, and report the filled columns.

    ``messages`` has frames by feed name; frames of one feed may omit different
    columns.  An absent column gets the ledger default, one that is present
    keeps its values, NULLs included.  One row for each message: ``table_name``,
    ``row_key`` (its first column) and the columns that have defaults, NULL
    where a feed has no such column; ``event_ts`` is the feed's own timestamp.
    """
    now = now or datetime.now().replace(microsecond=0)
    columns = {"balance": "decimal(10,2)", "credits_per_km": "decimal(6,2)", "stock": "int", "active": "string",
               "status": "string", "source": "string"}
    parts = []
    for feed, frames in messages.items():
        own = [f.name for f in S.RAW_FEEDS[feed].fields]
        for frame in frames:
            rows = loading.apply_defaults(frame, feed, now)
            value = {c: F.col(c) if c in own and c in S.DEFAULTS[feed] else F.lit(None) for c in columns}
            time = F.col(EVENT_TIMES[feed]) if feed in EVENT_TIMES else F.lit(None)
            parts.append(rows.select(
                F.lit(feed).alias("table_name"), F.col(own[0]).cast("long").alias("row_key"),
                *[value[c].cast(kind).alias(c) for c, kind in columns.items()], time.cast("timestamp_ntz").alias("event_ts")))
    return reduce(DataFrame.unionByName, parts)
