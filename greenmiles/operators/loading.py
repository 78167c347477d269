"""Validated loading of the raw feeds into the ledger tables.

Every load follows the same shape:

* byte-identical rows count once (a ``distinct`` with map-side combine, so a
  group of copies never lands whole in one task);
* an id delivered with differing rows is rejected whole;
* row rules are checked as column expressions, and the first failing rule is
  the reason a row goes to quarantine;
* alternate unique keys are settled in id order by :func:`first_claims`.

A load returns the stored rows and the rejected rows, each rejected row with
its rule and the number of raw copies it stands for.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenmiles import schema as S
from greenmiles.operators.ordering import marked, materialize, moment
from greenmiles.functions import blank_to_null, byte_length, padded_tax_id


@dataclass(frozen=True)
class Loaded:
    """Result of a validated load."""

    stored: DataFrame
    rejects: DataFrame


def first_failing(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose failure condition holds, else NULL.

    A NULL condition counts as passing; NOT NULL rules are listed first.
    """
    expr = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def with_copies(raw: DataFrame) -> DataFrame:
    """Byte-identical rows once, with ``copies``: how many raw rows each stands for."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def with_versions(rows: DataFrame, key: str) -> DataFrame:
    """Add ``versions``: the number of distinct rows delivered for the key."""
    versions = rows.groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return rows.join(versions, on=key, how="left")


def distinct_rows(raw: DataFrame, key: str) -> DataFrame:
    """Byte-identical rows once, with ``copies`` and ``versions``, where few keys come twice.

    These are looked for in the key column alone, and whole rows are only moved where a key came twice.
    """
    again = marked(raw.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select(key, F.lit(True).alias("_again")))
    rows = raw.join(again, on=key, how="left").withColumn("_again", F.coalesce("_again", F.col(key).isNull()))
    one = F.lit(1).cast("long")
    return rows.filter("NOT _again").drop("_again").withColumns({"copies": one, "versions": one}).unionByName(
        with_versions(with_copies(rows.filter("_again").drop("_again")), key))


def first_claims(cands: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """Ids accepted when candidates are taken in id order and a candidate is
    refused if an already accepted one holds any of its key values.

    Each round accepts every candidate that is the smallest remaining id for
    all of its keys (nothing before it can still block it) and drops the
    candidates that clash with those.  The smallest remaining id always
    qualifies, so every round makes progress; in practice two or three rounds
    settle all keys.  All steps are aggregates and joins on the key columns.
    """
    remaining = cands.select(id_col, *key_cols)
    if len(key_cols) == 1:
        # One key: the smallest id holding each value wins, in one aggregate.
        return remaining.groupBy(key_cols[0]).agg(F.min(id_col).alias(id_col)).select(id_col)
    remaining, rounds = materialize(remaining), []
    while not remaining.isEmpty():
        firsts = remaining
        for k in key_cols:
            mins = remaining.groupBy(k).agg(F.min(id_col).alias(f"_min_{k}"))
            firsts = firsts.join(mins, on=k, how="inner")
        cond = reduce(lambda a, b: a & b, [F.col(id_col) == F.col(f"_min_{k}") for k in key_cols])
        winners = materialize(firsts.filter(cond).select(id_col, *key_cols))
        rounds.append(winners.select(id_col))
        left = remaining.join(winners.select(id_col), on=id_col, how="left_anti")
        for k in key_cols:
            left = left.join(winners.select(k), on=k, how="left_anti")
        remaining = materialize(left)
    return reduce(DataFrame.unionByName, rounds) if rounds else remaining.select(id_col)


def _finish(table: str, rows: DataFrame, key: str, stored_ids: DataFrame, out_cols: list[Column]) -> Loaded:
    """Split distinct rows into stored rows and quarantined rows."""
    flagged = rows.join(stored_ids.withColumn("_stored", F.lit(True)), on=key, how="left")
    flagged = flagged.withColumn(
        "rule",
        F.when(F.col("_stored"), F.lit(None)).otherwise(F.coalesce(F.col("rule"), F.lit("UNIQUE"))),
    )
    stored = flagged.filter(F.col("_stored")).select(*out_cols)
    feed_cols = [f.name for f in S.RAW_FEEDS[table].fields]
    rejected = flagged.filter(~F.coalesce(F.col("_stored"), F.lit(False))).select(
        F.lit(table).alias("table_name"), *[F.col(f"_raw_{c}").alias(c) for c in feed_cols],
        "rule", "copies",
    )
    repeats = flagged.filter(F.col("_stored") & (F.col("copies") > 1)).select(
        F.lit(table).alias("table_name"), *[F.col(f"_raw_{c}").alias(c) for c in feed_cols],
        F.lit("DUPLICATE_ROW").alias("rule"), (F.col("copies") - 1).alias("copies"),
    )
    return Loaded(stored=stored, rejects=rejected.unionByName(repeats))


def _prepare(rows: DataFrame, text_cols: list[str]) -> DataFrame:
    """Distinct rows with copies and versions, raw values kept aside, text conformed."""
    raw = [c for c in rows.columns if c not in ("copies", "versions")]
    for c in raw:
        rows = rows.withColumn(f"_raw_{c}", F.col(c))
    for c in text_cols:
        rows = rows.withColumn(c, blank_to_null(c))
    return rows


def _claimed(rows: DataFrame, stored: DataFrame | None, key: str, stored_key: str, unique: list[str]) -> DataFrame:
    """Give valid rows whose id, or whose value of a ``unique`` column, is stored already the rule they break."""
    if stored is None:
        return rows
    for rule, column, held in [("PRIMARY_KEY", key, stored_key), *[("UNIQUE", c, c) for c in unique]]:
        taken = stored.select(F.col(held).alias(column)).distinct().withColumn("_taken", F.lit(True))
        rows = rows.join(taken, on=column, how="left").withColumn(
            "rule", F.when(F.col("rule").isNull() & F.col("_taken"), F.lit(rule)).otherwise(F.col("rule"))).drop("_taken")
    return rows


def load_members(raw: DataFrame, stored: DataFrame | None = None) -> Loaded:
    """Validate member rows; accepted members become the users table.

    Valid: every column present; name, email, password hash and tax id within
    120, 150, 255 and 11 bytes; an e-mail with a dot somewhere after an @; a
    balance >= 0; flag S or N; one version per id.  Then, in id order, a row is
    refused if an accepted row already holds its e-mail or its (blank-padded)
    tax id.  Values are compared exactly: no trimming, no case folding.  With the
    ``stored`` users given, rows that claim an id, e-mail or tax id of theirs are
    refused first.
    """
    text = ["name", "email", "tax_id", "password_hash", "active"]
    rows = _prepare(distinct_rows(raw, "member_id"), text)
    limits = S.TEXT_LIMITS["members"]
    rows = rows.withColumn(
        "rule",
        first_failing([
            ("NOT_NULL", any_null(S.REQUIRED["members"])),
            ("PRIMARY_KEY", F.col("versions") > 1),
            ("LENGTH", reduce(lambda a, b: a | b, [byte_length(c) > n for c, n in limits.items()])),
            ("EMAIL", ~F.col("email").like("%@%.%")),
            ("RANGE", F.col("balance") < 0),
            ("ENUM", ~F.col("active").isin(S.ACTIVE_FLAGS)),
        ]),
    ).withColumn("tax_id", padded_tax_id("tax_id"))
    rows = _claimed(rows, stored, "member_id", "user_id", ["email", "tax_id"])
    valid = rows.filter(F.col("rule").isNull())
    accepted = first_claims(valid, "member_id", ["email", "tax_id"])
    out = [
        F.col("member_id").alias("user_id"), "name", "email", "tax_id", "password_hash",
        "birth_date", "balance", "registered_ts", "active",
    ]
    return _finish("members", rows, "member_id", accepted, out)


def load_transport_modes(raw: DataFrame, stored: DataFrame | None = None) -> Loaded:
    """Validate the transport-mode catalogue.

    Valid: every column present; name within 60 bytes; a known mode type
    (exact); both rates >= 0 (a zero credit rate is allowed); flag S or N; one
    version per id.  In id order, a repeated name is refused; with the ``stored``
    modes given, so is an id or a name of theirs.
    """
    text = ["name", "mode_type", "active"]
    rows = _prepare(with_versions(with_copies(raw), "mode_id"), text)
    rows = rows.withColumn(
        "rule",
        first_failing([
            ("NOT_NULL", any_null(S.REQUIRED["transport_modes"])),
            ("PRIMARY_KEY", F.col("versions") > 1),
            ("LENGTH", byte_length("name") > 60),
            ("ENUM", ~F.col("mode_type").isin(S.MODE_TYPES) | ~F.col("active").isin(S.ACTIVE_FLAGS)),
            ("RANGE", (F.col("co2_kg_per_km") < 0) | (F.col("credits_per_km") < 0)),
        ]),
    )
    rows = _claimed(rows, stored, "mode_id", "mode_id", ["name"])
    valid = rows.filter(F.col("rule").isNull())
    accepted = first_claims(valid, "mode_id", ["name"])
    out = ["mode_id", "name", "mode_type", "co2_kg_per_km", "credits_per_km", "active"]
    return _finish("transport_modes", rows, "mode_id", accepted, out)


def load_reward_catalog(raw: DataFrame, stored: DataFrame | None = None) -> Loaded:
    """Validate the reward catalogue.

    Valid: id, name, cost, stock and flag present; name and partner within 120
    bytes and description within 400; cost > 0; stock from 0 to 999999; flag S
    or N; one version per id.  In id order, a repeated name is refused (a
    trailing blank makes a different name); with the ``stored`` rewards given, so
    is an id or a name of theirs.
    """
    text = ["name", "description", "partner", "active"]
    rows = _prepare(with_versions(with_copies(raw), "reward_id"), text)
    rows = rows.withColumn(
        "rule",
        first_failing([
            ("NOT_NULL", any_null(S.REQUIRED["reward_catalog"])),
            ("PRIMARY_KEY", F.col("versions") > 1),
            ("LENGTH", (byte_length("name") > 120) | (byte_length("partner") > 120)
             | (byte_length("description") > 400)),
            ("RANGE", (F.col("cost") <= 0) | (F.col("stock") < 0) | (F.col("stock") > S.MAX_STOCK)),
            ("ENUM", ~F.col("active").isin(S.ACTIVE_FLAGS)),
        ]),
    )
    rows = _claimed(rows, stored, "reward_id", "reward_id", ["name"])
    valid = rows.filter(F.col("rule").isNull())
    accepted = first_claims(valid, "reward_id", ["name"])
    out = ["reward_id", "name", "description", "cost", "stock", "partner", "active"]
    return _finish("reward_catalog", rows, "reward_id", accepted, out)


def load_credit_grants(raw: DataFrame, users: DataFrame, stored_trips: DataFrame, stored: DataFrame | None = None) -> Loaded:
    """Validate hand-entered credits against stored members and trips.

    Valid: id, member, amount, source and time present; amount > 0; a known
    source (exact); a stored member; no trip or a stored trip; one version per
    id, which no ``stored`` credit has.  Grants enter the credits ledger and raise lifetime earnings only; the
    stored balance is never touched by a grant.
    """
    rows = _prepare(distinct_rows(raw, "credit_id"), ["source"])
    member_ids = users.select(F.col("user_id").alias("_member"))
    named = marked(raw.select("trip_id").dropna().distinct())
    trip_ids = stored_trips.join(named, on="trip_id", how="left_semi").select(F.col("trip_id").alias("_trip")).distinct()
    rows = (
        rows.join(member_ids, rows["user_id"] == member_ids["_member"], "left")
        .join(trip_ids, rows["trip_id"] == trip_ids["_trip"], "left")
    )
    rows = rows.withColumn(
        "rule",
        first_failing([
            ("NOT_NULL", any_null(S.REQUIRED["credit_grants"])),
            ("PRIMARY_KEY", F.col("versions") > 1),
            ("RANGE", F.col("amount") <= 0),
            ("ENUM", ~F.col("source").isin(S.CREDIT_SOURCES)),
            ("FOREIGN_KEY", F.col("_member").isNull()
             | (F.col("trip_id").isNotNull() & F.col("_trip").isNull())),
        ]),
    )
    rows = _claimed(rows, stored, "credit_id", "credit_id", [])
    accepted = rows.filter(F.col("rule").isNull()).select("credit_id")
    out = ["credit_id", "user_id", "trip_id", "amount", "source", "credit_ts"]
    return _finish("credit_grants", rows, "credit_id", accepted, out)


def conform_trip_values(raw_trips: DataFrame) -> Loaded:
    """Bring raw trip values to their stored form.

    Empty strings become NULL, other text stays byte for byte; the distance is
    rounded half away from zero to 2 places.  Rows whose distance rounds beyond
    999999.99 in absolute value, or whose origin, destination or status is
    longer than 120, 120 or 15 bytes, are rejected.  Byte-identical rows once.
    """
    rows = with_copies(raw_trips)
    conformed = (
        rows.withColumn("origin", blank_to_null("origin"))
        .withColumn("destination", blank_to_null("destination"))
        .withColumn("status", blank_to_null("status"))
        .withColumn("_dist", F.round(F.col("distance_km"), 2))
    )
    conformed = conformed.withColumn(
        "rule",
        first_failing([
            ("RANGE", F.abs(F.col("_dist")) > F.lit(S.MAX_DISTANCE)),
            ("LENGTH", (byte_length("origin") > 120) | (byte_length("destination") > 120)
             | (byte_length("status") > 15)),
        ]),
    )
    stored = conformed.filter(F.col("rule").isNull()).select(
        "seq", "trip_id", "user_id", "mode_id", "origin", "destination",
        F.col("_dist").try_cast("decimal(8,2)").alias("distance_km"), "trip_ts", "status",
    )
    rejects = conformed.filter(F.col("rule").isNotNull()).select(
        *raw_trips.columns, "rule", "copies"
    )
    return Loaded(stored=stored, rejects=rejects)


def apply_defaults(rows: DataFrame, table: str, now: datetime) -> DataFrame:
    """Fill columns that a feed omits with the ledger defaults.

    Only absent columns are added; a column that is present keeps its values,
    explicit NULLs included.
    """
    out = rows
    for col, value in S.DEFAULTS.get(table, {}).items():
        if col in rows.columns:
            continue
        lit = moment(now) if value == "now" else F.lit(value)
        out = out.withColumn(col, lit)
    return out
