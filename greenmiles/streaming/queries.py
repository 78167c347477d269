"""Streaming jobs: the ledger kept current from the activity stream, and the
reports read from the tables the stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles.operators.ordering import running_total
from greenmiles.plans.accrual import with_effects
from greenmiles.plans.ledger import TRIPS_ONLY, Ledger
from greenmiles.plans.reports import co2_by_mode_type_of, ledger_summary
from greenmiles.streaming.activity import ALL_ACTIVITY, OPENING, TRIPS, stream_ledger


def stream_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trips and requests through the ledger (stopping and resuming after each delivery)
    and publish each member's final balance, lifetime credits, spend and trips."""
    state = stream_ledger(spark, folder).state()
    # Hand-entered credits are no activity; they count towards lifetime credits.
    grants = Ledger.from_folder(spark, folder, TRIPS_ONLY).grants.groupBy("user_id").agg(F.sum("amount").alias("_grants"))
    earned = (F.col("total_earned") + F.coalesce("_grants", F.lit(0))).cast("decimal(20,2)")
    return ledger_summary(state).join(grants, on="user_id", how="left").select(
        "user_id", "balance", earned.alias("total_earned"), "spent", "trips_stored")


def stream_trip_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """Accrue the trip feed read as a stream; every stored trip with its CO2 and credits."""
    state = stream_ledger(spark, folder, TRIPS).state()
    return with_effects(state.read).select("trip_id", "user_id", "status", "co2_avoided_kg", "credits")


def stream_co2_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The per-member CO2 ranking as the trip stream leaves it."""
    state = stream_ledger(spark, folder, TRIPS).state()
    trips = state.read("trips").select("trip_id", "user_id").join(state.read("emissions").select("trip_id", "co2_avoided_kg"), on="trip_id", how="left")
    per = trips.groupBy("user_id").agg(F.sum("co2_avoided_kg").alias("_co2"), F.count(F.lit(1)).alias("trip_count"))
    return (
        state.read("users").select("user_id", "name").join(per, on="user_id", how="left")
        .select("user_id", "name",
                F.round(F.coalesce(F.col("_co2"), F.lit(0)), 3).cast("decimal(20,3)").alias("co2_total_kg"),
                F.coalesce(F.col("trip_count"), F.lit(0)).cast("long").alias("trip_count"))
        .orderBy(F.desc("co2_total_kg"), "user_id")
    )


def stream_platform_co2(spark: SparkSession, folder: str) -> DataFrame:
    """The running platform-wide CO2 total once the trip stream is consumed."""
    state = stream_ledger(spark, folder, TRIPS).state()
    return state.read("emissions").agg(F.round(F.sum("co2_avoided_kg"), 3).cast("decimal(20,3)").alias("co2_total_kg"))


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's outcome, decided once as the activity stream reaches it."""
    state = stream_ledger(spark, folder).state()
    accepted = state.read("redemptions").select("seq", "user_id", "reward_id", F.lit("ACCEPTED").alias("outcome"))
    return accepted.unionByName(state.read("rejects_redemption_requests").select("seq", "user_id", "reward_id", "outcome"))


def stream_trip_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid or duplicate trip messages routed to quarantine as the stream runs."""
    state = stream_ledger(spark, folder, TRIPS).state()
    return state.read("rejects_trips").select("seq", "occurrence", "trip_id", "reason")


def stream_monthly_co2_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly CO2 per mode type; late trips update the month they were made in."""
    state = stream_ledger(spark, folder, TRIPS).state()
    modes = state.read("modes").select("mode_id", "mode_type")
    return co2_by_mode_type_of(with_effects(state.read).filter("credits IS NOT NULL").join(modes, on="mode_id"))


def stream_full_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trips, requests, rate changes and stock deliveries through the ledger, and return its
    numbered log: what each accrued trip earned and each accepted request cost, with the balance after it.

    ``history_id`` numbers all entries, ``entry_id`` emissions and redemptions each for themselves.
    """
    state = stream_ledger(spark, folder, ALL_ACTIVITY).state()
    earned = state.read("emissions").select("seq", F.col("emission_id").alias("entry_id")).join(
        state.read("credits").select("seq", "amount"), on="seq")
    spent = state.read("redemptions").select("seq", F.col("redemption_id").alias("entry_id"), (-F.col("credits_spent")).alias("amount"))
    entries = state.read("history").join(earned.unionByName(spent), on="seq").select(
        "seq", "user_id", "action", "history_id", "entry_id", F.col("amount").cast("decimal(10,2)").alias("amount"))
    opening = state.run_of("load members", OPENING).rows("users").select("user_id", "balance")
    return running_total(entries, ["user_id"], ["seq"], F.col("amount"), "change").join(opening, on="user_id").select(
        "seq", "user_id", "action", "history_id", "entry_id", "amount", (F.col("balance") + F.col("change")).cast("decimal(10,2)").alias("balance_after"))
