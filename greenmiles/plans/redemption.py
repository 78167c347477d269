"""Redemption jobs: reward requests settled in arrival order after all trips
have accrued (``TRIPS_FIRST``), plus the interleaved settlement and a quick
one-request-at-a-time preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles import schema as S
from greenmiles.functions import cents
from greenmiles.operators.settlement import ACCEPTED, NOT_FOUND, request_outcome, screen_static
from greenmiles.plans.accrual import accrued
from greenmiles.plans.ledger import INTERLEAVED, TRIPS_FIRST, TRIPS_ONLY, Ledger, run_job
from greenmiles.sources.store import Run

#: What a settled request changes; these land together.
EFFECTS = ["redemptions", "history", "users", "rewards", "rejects_redemption_requests"]


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger.from_folder(spark, folder, TRIPS_FIRST)


def redeemed(spark: SparkSession, folder: str, store: str | None, *own: str) -> Run:
    """The run that settled the delivered requests in the ledger at ``store``, done now unless it was before.

    The delivered trips accrue first, as a run of their own.  Without ``store`` both
    are one run, and only the tables in ``own`` are written, to a ledger of the job's own.
    """
    if store:
        accrued(spark, folder, store)
    return run_job(spark, folder, store, "redemption", TRIPS_FIRST, own, EFFECTS, ["redemption_requests"], with_trips=False)


def _charged() -> F.Column:
    return F.when(F.col("outcome") == F.lit(ACCEPTED), F.col("cost")).otherwise(F.lit(0))


def redeem_rewards(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every request's outcome; credits_spent is the cost charged (0.00 if refused)."""
    run = redeemed(spark, folder, store, *EFFECTS)
    accepted = run.rows("redemptions").select("seq", "user_id", "reward_id", F.lit(ACCEPTED).alias("outcome"), "credits_spent")
    return accepted.unionByName(run.rows("rejects_redemption_requests").select(
        "seq", "user_id", "reward_id", "outcome", F.lit(0).cast("decimal(10,2)").alias("credits_spent")))


def screen_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request judged alone against the post-accrual snapshot."""
    ledger = Ledger.from_folder(spark, folder, TRIPS_ONLY)
    return screen_static(ledger.feeds.redemption_requests, ledger.final_users(), ledger.rewards).select(
        "seq", "user_id", "reward_id", request_outcome(F.col("opening_stock") <= 0, F.col("opening") >= cents("cost")).alias("outcome"),
        F.when(~F.col("refused").eqNullSafe(NOT_FOUND), F.col("cost")).cast("decimal(10,2)").alias("cost"),
    )


def settle_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests settled with trips interleaved in seq order, with the balance
    and stock right after each."""
    ledger = Ledger.from_folder(spark, folder, INTERLEAVED)
    return ledger.outcomes_with_stock().select(
        "seq", "user_id", "reward_id", "outcome", "balance_after", "stock_after"
    )


def balances_after_redemption(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each member's balance before and after the accepted requests' debits."""
    run = redeemed(spark, folder, store, "users", "redemptions")
    spent = run.rows("redemptions").groupBy("user_id").agg(F.sum("credits_spent").alias("debited"), F.count(F.lit(1)).alias("accepted"))
    debited = F.coalesce("debited", F.lit(0)).cast("decimal(20,2)")
    return run.rows("users").join(spent, on="user_id", how="left").select(
        "user_id", (F.col("balance") + debited).cast("decimal(10,2)").alias("balance_before"), debited.alias("debited"), "balance",
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"))


def stock_after_redemption(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each reward's stock after one unit per accepted request."""
    run = redeemed(spark, folder, store, "rewards", "redemptions")
    taken = run.rows("redemptions").groupBy("reward_id").agg(F.count(F.lit(1)).alias("taken"))
    units = F.coalesce("taken", F.lit(0)).cast("long")
    return run.rows("rewards").join(taken, on="reward_id", how="left").select(
        "reward_id", (F.col("stock") + units).cast("int").alias("opening_stock"), units.alias("taken"), "stock")


def redemption_entries(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The redemption ledger: one completed entry per accepted request."""
    return redeemed(spark, folder, store, "redemptions").rows("redemptions")


def redemption_audit_messages(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The history messages written for accepted requests."""
    return redeemed(spark, folder, store, "history").rows("history").filter(
        F.col("action") == S.ACTION_REDEMPTION).select("seq", "user_id", "action", "description")


def reward_sellout_points(spark: SparkSession, folder: str) -> DataFrame:
    """For each reward that runs out: the request that took its last unit and
    the first request then refused for lack of stock."""
    ledger = _ledger(spark, folder)
    rewards = ledger.final_rewards().filter(F.col("stock") == 0).select("reward_id", "opening_stock")
    last = ledger.accepted.groupBy("reward_id").agg(F.max("seq").alias("last_unit_seq"))
    refused = (
        ledger.outcomes.filter(F.col("outcome") == F.lit("OUT_OF_STOCK"))
        .groupBy("reward_id").agg(F.min("seq").alias("first_refused_seq"))
    )
    return (
        rewards.join(last, on="reward_id", how="left").join(refused, on="reward_id", how="left")
        .select(
            "reward_id", "opening_stock",
            F.when(F.col("opening_stock") > 0, F.col("last_unit_seq")).alias("last_unit_seq"),
            "first_refused_seq",
        )
    )


def request_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and credits charged per outcome."""
    return _ledger(spark, folder).outcomes.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(_charged()).cast("decimal(20,2)").alias("credits")
    )


def reward_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored reward: requests drawn and how they ended."""
    ledger = _ledger(spark, folder)
    o = ledger.outcomes
    per = o.groupBy("reward_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum((F.col("outcome") == ACCEPTED).cast("long")).alias("accepted"),
        F.sum((F.col("outcome") == "OUT_OF_STOCK").cast("long")).alias("out_of_stock"),
        F.sum((F.col("outcome") == "INSUFFICIENT_BALANCE").cast("long")).alias("insufficient"),
        F.countDistinct(F.when(F.col("outcome") == ACCEPTED, F.col("user_id"))).alias("distinct_members"),
        F.sum(_charged()).alias("credits"),
    )
    return ledger.rewards.select("reward_id").join(per, on="reward_id", how="left").select(
        "reward_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["requests", "accepted", "out_of_stock", "insufficient", "distinct_members"]],
        F.coalesce(F.col("credits"), F.lit(0)).cast("decimal(20,2)").alias("credits"),
    )


def member_redemption_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per member with requests: rewards bought, refusals met, credits spent."""
    ledger = _ledger(spark, folder)
    o = ledger.outcomes.join(ledger.users.select("user_id"), on="user_id", how="left_semi")
    acc = F.col("outcome") == F.lit(ACCEPTED)
    return o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(acc.cast("long")).alias("accepted"),
        F.max(F.when(acc, F.col("request_ts"))).alias("last_accepted_ts"),
        F.sum(_charged()).cast("decimal(20,2)").alias("spent"),
    ).select(
        "user_id", "requests", "accepted", (F.col("requests") - F.col("accepted")).alias("refused"),
        "last_accepted_ts", "spent",
    )
