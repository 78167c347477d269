"""Trip accrual: validation, rating and the ledger entries a confirmed trip yields.

A confirmed trip earns ``distance x credits_per_km`` credits (2 places) and
avoids ``distance x co2_kg_per_km`` kg of CO2 (4 places), both rounded half
away from zero at the mode's rates at processing time.  The CO2 rate is
already the saving against a car, so it is only multiplied.

Trip rows are judged in arrival (``seq``) order.  The first applying reason
wins: MISSING_VALUE, TOO_LONG, BAD_STATUS, BAD_DISTANCE, UNKNOWN_USER,
UNKNOWN_MODE, DUPLICATE_ID, ZERO_CREDIT, OVERFLOW.  All but DUPLICATE_ID and
the balance part of OVERFLOW depend on the row alone and are computed here as
column expressions; the order-dependent part is settled in
:mod:`greenmiles.operators.settlement`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenmiles import schema as S
from greenmiles.functions import blank_to_null, byte_length
from greenmiles.operators.loading import first_failing, with_copies
from greenmiles.operators.ordering import FEW_KEYS, marked, materialize

# Rejection reasons of a trip row, in the order they are tested.
TRIP_REASONS = [
    "MISSING_VALUE", "TOO_LONG", "BAD_STATUS", "BAD_DISTANCE", "UNKNOWN_USER",
    "UNKNOWN_MODE", "DUPLICATE_ID", "ZERO_CREDIT", "OVERFLOW",
]
STORED = "STORED"


def trip_co2(distance: Column, co2_rate: Column) -> Column:
    """Avoided CO2 of a trip: distance x rate, 4 places, a NULL input counting 0."""
    return F.round(F.coalesce(distance, F.lit(0)) * F.coalesce(co2_rate, F.lit(0)), 4)


def trip_credits(distance: Column, credit_rate: Column) -> Column:
    """Credits of a trip: distance x rate, 2 places, half away from zero."""
    return F.round(distance * credit_rate, 2)


def rate_trips(trips: DataFrame, modes: DataFrame) -> DataFrame:
    """Attach the mode's current rates and compute CO2 and credits.

    ``trips`` must carry ``mode_id`` and a 2-place ``distance_km``.  The mode
    catalogue is a small dimension; Spark broadcasts it by its size.  Where it
    holds several ``version`` of a mode, a trip gets the one in force at its
    ``seq`` (``from_seq`` included, ``until_seq`` not).
    """
    versions = [c for c in ("version", "from_seq", "until_seq") if c in modes.columns]
    rates = (
        modes.select(
            F.col("mode_id").alias("_mode"), "co2_kg_per_km", "credits_per_km",
            F.col("mode_type").alias("_mode_type"), *versions,
        )
    )
    same = trips["mode_id"] == rates["_mode"]
    if versions:
        same &= (trips["seq"] >= rates["from_seq"]) & (trips["seq"] < rates["until_seq"])
    rated = trips.join(rates, same, "left").drop("from_seq", "until_seq")
    return rated.withColumn(
        "co2_avoided_kg", trip_co2(F.col("distance_km"), F.col("co2_kg_per_km"))
    ).withColumn("credits", trip_credits(F.col("distance_km"), F.col("credits_per_km")))


def repeated_trips(raw_trips: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Delivered trip ids that more than one row has (``resent``) or that an ``earlier`` run stored."""
    ids = raw_trips.select("trip_id", F.lit(1).alias("_rows"), F.lit(False).alias("earlier"))
    if stored is not None:
        ids = ids.unionByName(stored.select("trip_id", F.lit(0).alias("_rows"), F.lit(True).alias("earlier")))
    return (
        ids.filter(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(F.sum("_rows").alias("_rows"), F.max("earlier").alias("earlier"))
        .filter("_rows > 1 OR (_rows = 1 AND earlier)").select("trip_id", (F.col("_rows") > 1).alias("resent"), "earlier")
    )


def classify_trips(raw_trips: DataFrame, users: DataFrame, modes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per distinct raw trip row with its row-level verdict.

    Columns added: ``copies`` (raw rows it stands for), ``basic_reason`` (the
    first of the six row checks that fails), ``late_reason`` (ZERO_CREDIT or a
    CO2/credit value too large to store, for confirmed rows), ``candidate``
    (may be stored: passes both), ``confirmed``, the 2-place ``distance_km``,
    ``co2_avoided_kg``, ``credits``, the mode's rates and ``resent`` (other raw
    rows may have the same trip id).  Byte-identical rows share a ``seq`` and are
    judged once.  Ids among the ``stored`` trips of earlier runs are refused as duplicates.

    Few trip ids come twice and few members are unknown.  So these are looked for in
    the id columns alone, and whole rows are only moved where an id came twice.  All
    others are judged anew by each reader and not stored a second time.
    """
    known = users.select("user_id")
    strangers = marked(raw_trips.select("user_id").distinct().join(known, on="user_id", how="left_anti"))
    repeated = marked(repeated_trips(raw_trips, stored))
    few = all(keys.count() <= FEW_KEYS for keys in (strangers, repeated))
    strangers = strangers.withColumn("_stranger", F.lit(True))
    rows = raw_trips.join(repeated, on="trip_id", how="left").withColumns({
        "resent": F.coalesce("resent", F.col("trip_id").isNull()), "earlier": F.coalesce("earlier", F.lit(False))})
    rows = rows.filter(~F.col("resent")).withColumn("copies", F.lit(1).cast("long")).unionByName(materialize(with_copies(rows.filter("resent"))))
    rows = (
        rows.withColumn("origin", blank_to_null("origin"))
        .withColumn("destination", blank_to_null("destination"))
        .withColumn("status", blank_to_null("status"))
        .withColumn("raw_distance_km", F.col("distance_km"))
        .withColumn("distance_km", F.round(F.col("distance_km"), 2))
    )
    rated = rate_trips(rows.join(strangers, on="user_id", how="left"), modes)
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in S.REQUIRED["trips"]])
    basic = first_failing([
        ("MISSING_VALUE", missing),
        ("TOO_LONG", (byte_length("origin") > 120) | (byte_length("destination") > 120)),
        ("BAD_STATUS", ~F.col("status").isin(S.TRIP_STATUSES)),
        ("BAD_DISTANCE", (F.col("distance_km") <= 0) | (F.col("distance_km") > F.lit(S.MAX_DISTANCE))),
        ("UNKNOWN_USER", F.col("_stranger")),
        ("UNKNOWN_MODE", F.col("_mode").isNull()),
    ])
    confirmed = F.col("status") == F.lit(S.CONFIRMED)
    late = first_failing([
        ("ZERO_CREDIT", confirmed & (F.col("credits") <= 0)),
        ("OVERFLOW", confirmed & ((F.col("co2_avoided_kg") > F.lit(S.MAX_CO2))
                                  | (F.col("credits") > F.lit(S.MAX_BALANCE)))),
    ])
    again = F.col("basic_reason").isNull() & F.col("earlier")
    judged = (
        rated.withColumn("basic_reason", basic)
        .withColumn("late_reason", F.when(F.col("basic_reason").isNull(), late))
        .withColumn("confirmed", F.coalesce(confirmed, F.lit(False)))
        .withColumn("candidate", F.col("basic_reason").isNull() & F.col("late_reason").isNull() & ~F.col("earlier"))
        .withColumn("distance_km", F.col("distance_km").try_cast("decimal(8,2)"))
        .withColumn(
            "co2_avoided_kg",
            F.when(F.col("basic_reason").isNull(), F.col("co2_avoided_kg").cast("decimal(20,4)")),
        )
        .withColumn(
            "credits", F.when(F.col("basic_reason").isNull(), F.col("credits").cast("decimal(20,2)"))
        )
        .withColumn("basic_reason", F.when(again, F.lit("DUPLICATE_ID")).otherwise(F.col("basic_reason")))
        .withColumnRenamed("_mode_type", "mode_type")
        .drop("_stranger", "_mode", "earlier")
    )
    return judged if few else materialize(judged)


def stored_first(classified: DataFrame) -> DataFrame:
    """Trips a plain load stores: per trip id, the earliest row that passes the
    row checks.  No accrual, so zero-credit confirmed trips are stored too.

    A ``min(seq)`` per trip id is a partial aggregate, so a heavily re-sent id
    does not gather its rows into one task.
    """
    valid = classified.filter(F.col("basic_reason").isNull())
    again = valid.filter("resent")
    firsts = again.groupBy("trip_id").agg(F.min("seq").alias("seq"))
    return valid.filter("NOT resent AND seq IS NOT NULL").unionByName(again.join(firsts, on=["trip_id", "seq"], how="left_semi"))


def trip_verdicts_plain(classified: DataFrame) -> DataFrame:
    """Per distinct row: STORED or the first reason, for a load without accrual."""
    again = classified.filter("resent")
    firsts = again.filter(F.col("basic_reason").isNull()).groupBy("trip_id").agg(F.min("seq").alias("_stored_seq"))
    j = classified.filter("NOT resent").withColumn("_stored_seq", F.col("seq")).unionByName(again.join(firsts, on="trip_id", how="left"))
    verdict = (
        F.when(F.col("basic_reason").isNotNull(), F.col("basic_reason"))
        .when(F.col("seq") == F.col("_stored_seq"), F.lit(STORED))
        .otherwise(F.lit("DUPLICATE_ID"))
    )
    return j.withColumn("verdict", verdict).drop("_stored_seq")


def rejections(verdicts: DataFrame) -> DataFrame:
    """Rejected trip rows with their ``reason``; byte-identical copies are one row and counted in ``rejected``.

    A stored row's extra copies are duplicates of it.
    """
    stored = F.col("verdict") == F.lit(STORED)
    return (
        verdicts.withColumn("rejected", F.when(stored, F.col("copies") - 1).otherwise(F.col("copies")))
        .filter(F.col("rejected") > 0)
        .withColumn("reason", F.when(stored, F.lit("DUPLICATE_ID")).otherwise(F.col("verdict")))
    )


def rejected_rows(verdicts: DataFrame) -> DataFrame:
    """One row per rejected raw row: ``occurrence`` numbers the rejected rows
    sharing a seq (only byte-identical copies share one)."""
    return rejections(verdicts).withColumn(
        "occurrence", F.explode(F.sequence(F.lit(1), F.col("rejected").cast("int")))).drop("rejected")
