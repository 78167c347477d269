"""Accrual jobs: what trips earn, what they are refused for, and the ledger
entries accrual writes.  All run the trip feed through one ``TRIPS_ONLY``
ledger run (accrual alone, from the stored opening balances)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles import schema as S
from greenmiles.functions import cents, month_start
from greenmiles.operators.accrual import STORED, rejections
from greenmiles.operators.ordering import assign_ids
from greenmiles.plans.ledger import TRIPS_ONLY, Ledger, run_job
from greenmiles.sources.store import Run


#: What an accrued trip changes; these land together.
EFFECTS = ["trips", "emissions", "trip_credits", "history", "users", "rejects_trips"]


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger.from_folder(spark, folder, TRIPS_ONLY)


def accrued(spark: SparkSession, folder: str, store: str | None, *own: str) -> Run:
    """The run that accrued the delivered trips in the ledger at ``store``, done now unless it was before.

    Without ``store`` only the tables in ``own`` are written, to a ledger of the job's own.
    """
    return run_job(spark, folder, store, "accrual", TRIPS_ONLY, own, EFFECTS, ["trips"])


def accrue_trips(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every trip accrual stores; CO2 and credits for the confirmed ones."""
    return with_effects(accrued(spark, folder, store, *EFFECTS).rows).select("trip_id", "user_id", "status", "co2_avoided_kg", "credits")


def with_effects(rows: Callable[[str], DataFrame]) -> DataFrame:
    """Stored trips with the CO2 and the credits that their entries hold; ``rows`` reads a ledger table."""
    credits = rows("credits").filter(F.col("seq").isNotNull()).select("trip_id", F.col("amount").alias("credits"))
    return rows("trips").join(rows("emissions").select("trip_id", "co2_avoided_kg"), on="trip_id", how="left").join(credits, on="trip_id", how="left")


def rated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stored confirmed trips with their mode's rates, CO2 and credits (zero included)."""
    t = _ledger(spark, folder).plain_trips.filter(F.col("status") == F.lit("CONFIRMADA"))
    return t.select(
        "trip_id", "user_id", "mode_id", "distance_km", "co2_kg_per_km", "credits_per_km",
        F.col("co2_avoided_kg").try_cast("decimal(10,4)").alias("co2_avoided_kg"),
        F.col("credits").try_cast("decimal(10,2)").alias("credits"),
    )


def emission_entries(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The avoided-CO2 ledger accrual writes, one entry per accrued trip."""
    return accrued(spark, folder, store, "emissions").rows("emissions").drop("seq")


def trip_credit_entries(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The VIAGEM credits accrual writes, one per accrued trip."""
    return accrued(spark, folder, store, "trip_credits").rows("credits").drop("seq")


def trip_audit_messages(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The history messages accrual writes, one per accrued trip."""
    run = accrued(spark, folder, store, "emissions", "history")
    trips = run.rows("emissions").select("seq", "trip_id")
    return run.rows("history").join(trips, on="seq").select("trip_id", "user_id", "action", "description")


def balances_after_accrual(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each member's balance after all trips accrue, with the credits added."""
    run = accrued(spark, folder, store, "users", "trip_credits")
    added = run.rows("credits").groupBy("user_id").agg(F.sum("amount").alias("credits_added"))
    credits = F.coalesce("credits_added", F.lit(0)).cast("decimal(20,2)")
    return run.rows("users").join(added, on="user_id", how="left").select(
        "user_id", (F.col("balance") - credits).cast("decimal(10,2)").alias("opening_balance"), credits.alias("credits_added"), "balance")


def trip_rejections(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every trip row accrual does not store, with the first reason that applies."""
    return accrued(spark, folder, store, "rejects_trips").rows("rejects_trips").select("seq", "occurrence", "trip_id", "reason")


def trip_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected trip rows by arrival month and reason, each copy counted."""
    rows = rejections(_ledger(spark, folder).trip_verdicts)
    return rows.groupBy(month_start("received_ts").alias("month"), "reason").agg(
        F.sum("rejected").alias("rows"), F.countDistinct("trip_id").alias("trip_ids")
    )


def resent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids delivered in several distinct rows: which arrival was stored and
    whether a later confirmation came too late to earn anything."""
    v = _ledger(spark, folder).trip_verdicts.filter(F.col("trip_id").isNotNull())
    stored = v.filter(F.col("verdict") == F.lit(STORED)).select(
        "trip_id", F.col("seq").alias("stored_seq"), F.col("status").alias("stored_status")
    )
    multi = v.groupBy("trip_id").agg(F.count(F.lit(1)).alias("arrivals")).filter(F.col("arrivals") >= 2)
    j = v.join(multi, on="trip_id", how="left_semi").join(stored, on="trip_id", how="left")
    later = (
        (F.col("seq") > F.col("stored_seq")) & (F.col("status") == F.lit("CONFIRMADA"))
        & (F.col("stored_status") != F.lit("CONFIRMADA"))
    )
    flags = j.groupBy("trip_id").agg(F.max(F.coalesce(later, F.lit(False))).alias("later_confirmed"))
    return (
        multi.join(stored, on="trip_id", how="left").join(flags, on="trip_id", how="left")
        .select("trip_id", "arrivals", "stored_seq", "stored_status", "later_confirmed")
    )


def zero_credit_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed trips refused whole because their credits round to zero."""
    v = _ledger(spark, folder).trip_verdicts.filter(F.col("verdict") == F.lit("ZERO_CREDIT"))
    return v.select(
        "seq", "trip_id", "mode_id", "distance_km",
        F.col("co2_avoided_kg").try_cast("decimal(10,4)").alias("co2_avoided_kg"),
    )


def balance_overflow_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed trips refused because the balance would pass its ceiling,
    with the member's balance just before them."""
    ledger = _ledger(spark, folder)
    over = ledger.trip_verdicts.filter(F.col("verdict") == F.lit("OVERFLOW"))
    # A trip may also be refused for its CO2 alone; that is no matter of the balance.
    too_much = cents("credits") + F.coalesce(F.col("_before"), F.lit(0)) > S.MAX_BALANCE_CENTS
    folded = ledger.settlement.folded.select("seq", F.col("balance_after").alias("_before"))
    return over.join(folded, on="seq", how="left").filter(too_much).select(
        "seq", "trip_id", "user_id", F.col("credits").cast("decimal(20,2)").alias("credits"),
        (F.col("_before").cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("balance_before"),
    )


def assign_ledger_ids(spark: SparkSession, folder: str, after: int = 0) -> DataFrame:
    """Stored trips numbered after ``after`` in (seq, trip_id) order, no gaps."""
    rows = _ledger(spark, folder).plain_trips.select("trip_id", "seq")
    return assign_ids(rows, ["seq", "trip_id"], after, "new_id").select("trip_id", "seq", "new_id")
