"""Data-quality checks of the raw feeds, before any load.

Each check returns the breaches of one kind of constraint, keyed by the
offending row's first column.  They are table-wide Spark jobs (aggregates
and anti joins), not per-row lookups, so they run over a full delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles import schema as S
from greenmiles.functions import byte_length
from greenmiles.operators.ordering import marked
from greenmiles.sources.feeds import Feeds, read_feeds

KEYED = ["members", "transport_modes", "reward_catalog", "trips", "credit_grants"]
UNIQUE_COLUMNS = [
    ("members", "email"), ("members", "tax_id"), ("transport_modes", "name"), ("reward_catalog", "name"),
]
FOREIGN_KEYS = [
    ("trips", "user_id", "members", "member_id"),
    ("trips", "mode_id", "transport_modes", "mode_id"),
    ("credit_grants", "user_id", "members", "member_id"),
    ("credit_grants", "trip_id", "trips", "trip_id"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _row_checks(table: str, types: dict[str, str]) -> list[tuple[str, str, Column]]:
    """Rule, column and failing condition of everything a single row of the feed can break."""
    km = F.round(F.col("distance_km"), 2)
    ranges = {
        "members": [("balance", F.col("balance") < 0)],
        "transport_modes": [("co2_kg_per_km", F.col("co2_kg_per_km") < 0), ("credits_per_km", F.col("credits_per_km") < 0)],
        "reward_catalog": [("cost", F.col("cost") <= 0), ("stock", (F.col("stock") < 0) | (F.col("stock") > S.MAX_STOCK))],
        "trips": [("distance_km", (km <= 0) | (km > F.lit(S.MAX_DISTANCE)))],
        "credit_grants": [("amount", F.col("amount") <= 0)],
    }
    checks = [("NOT_NULL", c, F.col(c).isNull() | (F.col(c) == "") if types[c] == "string" else F.col(c).isNull())
              for c in S.REQUIRED[table]]
    checks += [("RANGE", c, outside) for c, outside in ranges[table]]
    checks += [("ENUM", c, ~F.col(c).isin(allowed)) for c, allowed in S.ENUM_RULES.get(table, {}).items()]
    checks += [("LENGTH", c, byte_length(c) > limit) for c, limit in S.TEXT_LIMITS.get(table, {}).items()]
    if table == "members":
        checks.append(("EMAIL", "email", (F.col("email") != "") & ~F.col("email").like("%@%.%")))
    return checks


def row_findings(feeds: Feeds, *rules: str) -> DataFrame:
    """Breaches that show in a single row, by rule (all of them by default), in one pass over each feed.

    Columns ``table_name``, ``row_key``, ``rule``, ``column_name`` and ``value`` (as text).
    """
    parts = []
    for table in KEYED:
        df = feeds.get(table)
        found = [F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
                 for rule, c, broken in _row_checks(table, dict(df.dtypes)) if not rules or rule in rules]
        if found:
            parts.append(
                df.select(F.col(S.FEED_KEYS[table]).alias("row_key"), F.explode(F.array_compact(F.array(*found))).alias("found"))
                .select(F.lit(table).alias("table_name"), "row_key", "found.*"))
    return _union(parts)


def primary_key_findings(feeds: Feeds) -> DataFrame:
    """Ids with several rows.  Only the rows of such ids are compared whole."""
    parts = []
    for table in KEYED:
        key = S.FEED_KEYS[table]
        df = feeds.get(table).filter(F.col(key).isNotNull())
        several = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select(key)
        versions = df.join(marked(several), on=key, how="left_semi").groupBy(df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            versions.groupBy(F.lit(table).alias("table_name"), F.col(key).alias("row_key"))
            .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
            .filter(F.col("row_count") > 1)
        )
    return _union(parts)


def unique_findings(feeds: Feeds, with_ids: bool = False) -> DataFrame:
    parts = []
    for table, col in UNIQUE_COLUMNS:
        key = S.FEED_KEYS[table]
        df = feeds.get(table).filter(F.col(col).isNotNull() & (F.col(col) != F.lit("")) & F.col(key).isNotNull())
        held = df.groupBy(F.col(col).alias("value")).agg(
            F.countDistinct(key).alias("key_count"), F.min(key).alias("first_key")
        ).filter(F.col("key_count") >= 2)
        found = held.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value",
                            "key_count", "first_key")
        if with_ids:
            ids = df.select(F.col(col).alias("value"), F.col(key).alias("row_key")).distinct()
            found = found.join(ids, on="value", how="inner")
        parts.append(found)
    return _union(parts)


def orphan_findings(feeds: Feeds) -> DataFrame:
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        ckey = S.FEED_KEYS[child]
        parents = feeds.get(parent).select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull())
        refs = feeds.get(child).filter(F.col(col).isNotNull()).select(ckey, col)
        missing = marked(refs.select(col).distinct().join(parents, on=col, how="left_anti"))
        parts.append(
            refs.join(missing, on=col, how="left_semi").select(
                F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                F.col(ckey).alias("row_key"), F.col(col).alias("missing_value"),
            )
        )
    return _union(parts).distinct()


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Required ledger columns that a raw row leaves missing (NULL or empty)."""
    return row_findings(read_feeds(spark, folder), "NOT_NULL").select("table_name", "row_key", "column_name").distinct()


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once, with how many rows and how many versions."""
    return primary_key_findings(read_feeds(spark, folder))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Alternate-key values (e-mail, tax id, mode name, reward name) claimed by several ids."""
    return unique_findings(read_feeds(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows pointing at a member, mode or trip that no parent row carries."""
    return orphan_findings(read_feeds(spark, folder))


def enum_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Coded values outside their allowed lists (exact match)."""
    return row_findings(read_feeds(spark, folder), "ENUM").drop("rule").distinct()


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers outside their allowed range or stored size."""
    return row_findings(read_feeds(spark, folder), "RANGE").select("table_name", "row_key", "column_name").distinct()


def email_format_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Member e-mails without an @ followed somewhere later by a dot."""
    return row_findings(read_feeds(spark, folder), "EMAIL").select(
        F.col("row_key").alias("member_id"), F.col("value").alias("email")).distinct()


def text_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer in UTF-8 bytes than the ledger column that stores them."""
    return row_findings(read_feeds(spark, folder), "LENGTH").groupBy("table_name", "row_key", "column_name").agg(
        F.max(byte_length("value")).cast("int").alias("byte_length"))


def integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """All constraint breaches of the raw feeds in one table, by rule."""
    feeds = read_feeds(spark, folder)
    cols = ["table_name", "row_key", "rule", "column_name"]
    parts = [
        row_findings(feeds).select(*cols),
        orphan_findings(feeds).select(
            F.col("child_table").alias("table_name"), "row_key", F.lit("FOREIGN_KEY").alias("rule"),
            F.col("child_column").alias("column_name"),
        ),
        primary_key_findings(feeds).filter(F.col("version_count") > 1).select(
            "table_name", "row_key", F.lit("PRIMARY_KEY").alias("rule"),
            F.create_map(*[x for t, k in S.FEED_KEYS.items() for x in (F.lit(t), F.lit(k))])[
                F.col("table_name")].alias("column_name"),
        ),
        unique_findings(feeds, with_ids=True).filter(F.col("row_key") != F.col("first_key")).select(
            "table_name", "row_key", F.lit("UNIQUE").alias("rule"), "column_name"
        ),
    ]
    return _union(parts).distinct()
