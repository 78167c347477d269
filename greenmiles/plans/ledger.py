"""One ledger run: load the catalogues and members, settle the activity, and
derive every ledger table from one materialised settlement.

Three orders of activity are supported:

* ``TRIPS_ONLY``: accrual alone (the trips of a delivery, no requests);
* ``TRIPS_FIRST``: every trip accrues, then requests settle in seq order;
* ``INTERLEAVED``: trips and requests as one stream in seq order, so a
  request can only spend credits of trips with a smaller seq.

The activity is settled once and every table -- emissions, credits, redemptions,
history, user and reward snapshots -- is a projection or aggregate of what that
decided, so all outputs agree and none settles again.

A run starts from the delivered members, modes and rewards, or from what the
ledger it is written to already holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles import schema as S
from greenmiles.functions import redemption_audit_text, trip_audit_text
from greenmiles.operators.accrual import STORED, classify_trips, rejected_rows, stored_first, trip_verdicts_plain
from greenmiles.operators.loading import (
    Loaded,
    load_credit_grants,
    load_members,
    load_reward_catalog,
    load_transport_modes,
)
from greenmiles.operators.ordering import marked, materialize, moment, running_totals
from greenmiles.operators.settlement import (
    INTERLEAVED,
    TRIPS_FIRST,
    TRIPS_ONLY,
    UNLIMITED,
    Settlement,
    settle,
    stock_after,
)
from greenmiles.operators.updates import mode_versions, stock_deliveries
from greenmiles.sources.feeds import Feeds, delivery_of, read_feeds
from greenmiles.sources.store import LedgerState, LedgerStore, Run

__all__ = ["Ledger", "INTERLEAVED", "TRIPS_FIRST", "TRIPS_ONLY", "run_job"]


def processing_time() -> datetime:
    """The run's processing time, to the second; one value for every row of a run."""
    return datetime.now().replace(microsecond=0)


#: Tables that each run writes whole.
SNAPSHOTS = ["users", "modes", "rewards"]


class Ledger:
    """A ledger run over one delivery of raw feeds.

    It starts from the delivered members, modes and rewards, or from those that
    ``opening`` holds.  On the way, ``rate_changes`` replace the rates of modes and
    ``deliveries`` raise the stock of rewards.  Where the ``seq`` of the feeds only
    says in which order to take the rows, ``arrival`` turns it into the one to store.
    """

    def __init__(self, spark: SparkSession, feeds: Feeds, order: str = INTERLEAVED,
                 now: datetime | None = None, opening: LedgerState | None = None,
                 rate_changes: DataFrame | None = None, deliveries: DataFrame | None = None, arrival: Column | None = None):
        self.opening = opening
        self.rate_changes = rate_changes
        self.deliveries = deliveries
        self.arrival = arrival
        self.spark = spark
        self.feeds = feeds
        self.order = order
        self.now = now or processing_time()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, order: str = INTERLEAVED,
                    now: datetime | None = None) -> "Ledger":
        return cls(spark, read_feeds(spark, folder), order, now)

    def _now(self):
        return moment(self.now)

    def _held(self, table: str) -> DataFrame | None:
        """A table as earlier runs left it, if any wrote it."""
        return self.opening.read(table) if self.opening and self.opening.holds(table) else None

    # ---- loads -------------------------------------------------------------
    @cached_property
    def members_load(self) -> Loaded:
        return load_members(self.feeds.members)

    @cached_property
    def modes_load(self) -> Loaded:
        return load_transport_modes(self.feeds.transport_modes)

    @cached_property
    def rewards_load(self) -> Loaded:
        return load_reward_catalog(self.feeds.reward_catalog)

    @cached_property
    def users(self) -> DataFrame:
        """Opening users snapshot: members as the validated load stores them."""
        held = self._held("users")
        return materialize(self.members_load.stored) if held is None else held

    @cached_property
    def modes(self) -> DataFrame:
        held = self._held("modes")
        return materialize(self.modes_load.stored) if held is None else held

    @cached_property
    def rewards(self) -> DataFrame:
        held = self._held("rewards")
        return materialize(self.rewards_load.stored) if held is None else held

    @cached_property
    def mode_rates(self) -> DataFrame:
        """The modes, one row per version of their rates if these change."""
        return self.modes if self.rate_changes is None else materialize(mode_versions(self.rate_changes, self.modes).stored)

    @cached_property
    def deliveries_load(self) -> Loaded | None:
        return None if self.deliveries is None else stock_deliveries(self.deliveries, self.rewards)

    @cached_property
    def classified(self) -> DataFrame:
        with ThreadPoolExecutor(2) as loads:  # they do not depend on each other
            list(loads.map(lambda name: getattr(self, name), ["users", "mode_rates"]))
        return classify_trips(self.feeds.trips, self.users, self.mode_rates, self._held("trips"))

    @cached_property
    def plain_trips(self) -> DataFrame:
        """Trips as a plain load stores them (no accrual, zero-credit trips kept)."""
        return stored_first(self.classified)

    @cached_property
    def plain_verdicts(self) -> DataFrame:
        return trip_verdicts_plain(self.classified)

    @cached_property
    def grants_load(self) -> Loaded:
        trips, stored = self.plain_trips.select("trip_id"), self._held("trips")
        if stored is not None:
            trips = trips.unionByName(stored.select("trip_id"))
        return load_credit_grants(self.feeds.credit_grants, self.users, trips, self._held("credits"))

    @cached_property
    def grants(self) -> DataFrame:
        return materialize(self.grants_load.stored)

    # ---- settlement --------------------------------------------------------
    @cached_property
    def settlement(self) -> Settlement:
        requests = None if self.order == TRIPS_ONLY else self.feeds.redemption_requests
        result = settle(self.classified, self.users, self.rewards, requests, self.order,
                        self.deliveries_load and materialize(self.deliveries_load.stored))
        return result if result.requests is None else replace(result, requests=materialize(result.requests))

    @property
    def trip_verdicts(self) -> DataFrame:
        """Every distinct trip row with its verdict: STORED or the reason."""
        return self.settlement.trips

    @cached_property
    def stored_trips(self) -> DataFrame:
        """Stored trips of any status, with CO2 and credits for accrued ones."""
        t = self.trip_verdicts.filter(F.col("verdict") == F.lit(STORED))
        return t.select(
            "seq", "trip_id", "user_id", "mode_id", "mode_type", "origin", "destination",
            "distance_km", "trip_ts", "status", "received_ts", "accrued",
            F.when(F.col("accrued"), F.col("co2_avoided_kg").cast("decimal(10,4)")).alias("co2_avoided_kg"),
            F.when(F.col("accrued"), F.col("credits").cast("decimal(10,2)")).alias("credits"),
        )

    @property
    def accrued_trips(self) -> DataFrame:
        return self.stored_trips.filter(F.col("accrued"))

    @property
    def outcomes(self) -> DataFrame:
        """Every request with its outcome, cost and the member's balance after it."""
        if self.settlement.requests is None:
            raise ValueError("this run settles no requests")
        return self.settlement.requests

    @property
    def accepted(self) -> DataFrame:
        return self.outcomes.filter(F.col("outcome") == F.lit("ACCEPTED"))

    def outcomes_with_stock(self) -> DataFrame:
        return stock_after(self.outcomes, self.settlement.deliveries)

    # ---- ledger tables -----------------------------------------------------
    def last_id(self, table: str) -> int:
        """The last id that earlier runs gave to a row of the table."""
        return self.opening.last_id(table) if self.opening else 0

    @cached_property
    def entries(self) -> DataFrame:
        """What accrued trips and accepted requests are worth, in arrival order.

        ``nth`` counts all of them and ``nth_trip`` the trips among them, so one pass
        gives every table its ids.
        """
        rows = self.accrued_trips.select(
            "seq", "user_id", "trip_id", F.lit(None).cast("long").alias("reward_id"), F.col("credits").alias("amount"), "co2_avoided_kg")
        if self.order != TRIPS_ONLY:
            rows = rows.unionByName(self.accepted.select("seq", "user_id", "reward_id", F.col("cost").alias("amount")), allowMissingColumns=True)
        return running_totals(rows, [], ["seq"], {"nth": F.lit(1).cast("long"), "nth_trip": F.col("trip_id").isNotNull().cast("long")})

    def emissions(self) -> DataFrame:
        """One emission entry per accrued trip, ids in seq order after the last stored one."""
        return self.entries.filter("trip_id IS NOT NULL").select(
            (F.col("nth_trip") + self.last_id("emissions")).alias("emission_id"), "trip_id", "co2_avoided_kg",
            self._now().alias("computed_ts"), "seq")

    def trip_credits(self, after: int | None = None) -> DataFrame:
        """One VIAGEM credit per accrued trip, ids in seq order after ``after`` (by default the last stored one)."""
        return self.entries.filter("trip_id IS NOT NULL").select(
            (F.col("nth_trip") + (self.last_id("credits") if after is None else after)).alias("credit_id"), "user_id", "trip_id", "amount",
            F.lit(S.TRIP_SOURCE).alias("source"), self._now().alias("credit_ts"), "seq")

    def redemptions(self) -> DataFrame:
        """One completed redemption per accepted request, at the cost charged."""
        return self.entries.filter("trip_id IS NULL").select(
            (F.col("nth") - F.col("nth_trip") + self.last_id("redemptions")).alias("redemption_id"), "seq", "user_id", "reward_id",
            F.col("amount").alias("credits_spent"), F.lit(S.REDEMPTION_DONE).alias("status"), self._now().alias("redeemed_ts"))

    def history(self) -> DataFrame:
        """The usage-history log: accrued trips and accepted requests, ids in seq order."""
        trip = F.col("trip_id").isNotNull()
        return self.entries.select(
            (F.col("nth") + self.last_id("history")).alias("history_id"), "seq", "user_id",
            F.when(trip, F.lit(S.ACTION_TRIP)).otherwise(F.lit(S.ACTION_REDEMPTION)).alias("action"),
            F.when(trip, trip_audit_text("trip_id", "amount", "co2_avoided_kg")).otherwise(
                redemption_audit_text("reward_id", "amount")).alias("description"),
            self._now().alias("action_ts"))

    def credits_ledger(self) -> DataFrame:
        """Trip credits and accepted hand-entered grants, as a full run stores them.

        Grants keep their own ids; trip credits are numbered after them.
        """
        grants = self.grants.withColumn("seq", F.lit(None).cast("long"))
        top = grants.agg(F.max("credit_id")).first()[0] or 0
        return grants.unionByName(self.trip_credits(after=max(top, self.last_id("credits"))))

    def credits_earned(self) -> DataFrame:
        """``user_id``, ``source`` and ``amount`` of every credit, for totals that need no ids."""
        return self.grants.select("user_id", "source", "amount").unionByName(
            self.accrued_trips.select("user_id", F.lit(S.TRIP_SOURCE).alias("source"), F.col("credits").alias("amount")))

    def changes(self) -> DataFrame:
        """Per member whose balance moved: credits of accrued trips, accepted request count and their total cost."""
        rows = self.accrued_trips.select("user_id", "credits", F.lit(None).cast("decimal(10,2)").alias("cost"))
        if self.order != TRIPS_ONLY:
            rows = rows.unionByName(self.accepted.select("user_id", "cost"), allowMissingColumns=True)
        return rows.groupBy("user_id").agg(
            F.sum("credits").alias("credits_added"), F.sum("cost").alias("debited"), F.count("cost").alias("accepted"))

    def debits(self) -> DataFrame:
        """Per member: accepted request count and their total cost."""
        return self.accepted.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("accepted"), F.sum("cost").alias("debited")
        )

    def final_users(self) -> DataFrame:
        """Users snapshot after the run: opening + trip credits - accepted costs.

        Refuses to produce a negative balance: settlement never allows one,
        and a negative value here would mean a broken ledger.  Only the changes are
        moved, not the members with all their columns.
        """
        u = self.users.join(marked(self.changes()), on="user_id", how="left")
        bal = (
            F.col("balance") + F.coalesce(F.col("credits_added"), F.lit(0))
            - F.coalesce(F.col("debited"), F.lit(0))
        )
        guarded = F.when(bal < 0, F.raise_error(F.lit("negative balance refused"))).otherwise(bal)
        return u.select(
            "user_id", "name", "email", "tax_id", "password_hash", "birth_date",
            guarded.cast("decimal(10,2)").alias("balance"), "registered_ts", "active",
            F.col("balance").alias("opening_balance"),
            F.coalesce(F.col("credits_added"), F.lit(0)).cast("decimal(20,2)").alias("credits_added"),
            F.coalesce(F.col("debited"), F.lit(0)).cast("decimal(20,2)").alias("debited"),
            F.coalesce(F.col("accepted"), F.lit(0)).cast("long").alias("accepted_requests"),
        )

    def final_rewards(self) -> DataFrame:
        """Rewards snapshot after the run: opening stock and deliveries minus accepted requests."""
        taken = self.accepted.groupBy("reward_id").agg(F.count(F.lit(1)).alias("taken"))
        r = self.rewards.join(taken, on="reward_id", how="left")
        stock = F.col("stock") - F.coalesce(F.col("taken"), F.lit(0))
        if self.settlement.deliveries is not None:
            came = self.settlement.deliveries.filter("taken").groupBy("reward_id").agg(F.sum("units").alias("came"))
            r = r.join(came, on="reward_id", how="left")
            stock += F.coalesce(F.col("came"), F.lit(0))
        guarded = F.when(stock < 0, F.raise_error(F.lit("negative stock refused"))).otherwise(stock)
        return r.select(
            "reward_id", "name", "description", "cost", guarded.cast("int").alias("stock"),
            "partner", "active", F.col("stock").alias("opening_stock"),
            F.coalesce(F.col("taken"), F.lit(0)).cast("long").alias("taken"),
        )

    def makers(self) -> dict:
        """How to make each table that this run can write, refused rows as ``rejects_<feed>``."""
        settled = self.order != TRIPS_ONLY
        makers = {
            "users": lambda: self.final_users().select(*[f.name for f in S.USERS.fields]),
            "modes": lambda: self.modes if self.rate_changes is None else self.mode_rates.filter(
                F.col("until_seq") == UNLIMITED).select(self.modes.columns),
            "rewards": lambda: self.final_rewards().drop("opening_stock", "taken") if settled else self.rewards,
            "trips": lambda: self.stored_trips.select(
                "trip_id", "user_id", "mode_id", "origin", "destination", "distance_km", "trip_ts", "status"),
            "credits": self.credits_ledger,
            "trip_credits": self.trip_credits,
            "emissions": self.emissions,
            "history": self.history,
            "rejects_trips": self.rejected_trips,
            "rejects_members": lambda: self.members_load.rejects,
            "rejects_transport_modes": lambda: self.modes_load.rejects,
            "rejects_reward_catalog": lambda: self.rewards_load.rejects,
            "rejects_credit_grants": lambda: self.grants_load.rejects,
        }
        if settled:
            makers["redemptions"] = self.redemptions
            makers["rejects_redemption_requests"] = lambda: self.outcomes.filter(F.col("outcome") != F.lit("ACCEPTED"))
        if self.rate_changes is not None:
            makers["rejects_rate_changes"] = lambda: mode_versions(self.rate_changes, self.modes).rejects
        if self.deliveries is not None:
            makers["rejects_stock_deliveries"] = lambda: self.deliveries_load.rejects.unionByName(
                self.settlement.deliveries.filter(~F.col("taken")).drop("taken").withColumn("reason", F.lit("STOCK_LIMIT")))
        return makers

    def rejected_trips(self, verdicts: DataFrame | None = None) -> DataFrame:
        """Quarantined trip rows; copies of rows that earlier runs refused are numbered on."""
        rows = rejected_rows(self.trip_verdicts if verdicts is None else verdicts).select(
            "seq", "occurrence", "trip_id", "user_id", "mode_id", "origin", "destination",
            F.col("raw_distance_km").alias("distance_km"), "trip_ts", "status", "received_ts", "reason")
        earlier = self._held("rejects_trips")
        if earlier is None:
            return rows
        numbered = earlier.groupBy("seq").agg(F.max("occurrence").alias("_last"))
        return rows.join(numbered, on="seq", how="left").withColumn(
            "occurrence", F.col("occurrence") + F.coalesce("_last", F.lit(0))).drop("_last")

    def tables(self, only: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """The tables this run leaves, in their stored shape, or those named in ``only``.

        ``trip_credits`` stands for a credits table without hand-entered grants.
        """
        makers = self.makers()
        chosen = [name for name in makers if (name != "trip_credits" if only is None else name in only)]
        if self.order != TRIPS_ONLY or {"trips", "emissions", "trip_credits", "credits", "history", "rejects_trips", "users"} & set(chosen):
            self.settlement
        if {"emissions", "trip_credits", "credits", "history", "redemptions"} & set(chosen):
            self.entries
        # Once what they share is there, they are made side by side.
        with ThreadPoolExecutor(4) as pool:
            made = dict(zip(chosen, pool.map(lambda name: makers[name](), chosen)))
        if self.arrival is not None:
            made = {name: rows.withColumn("seq", self.arrival) if "seq" in rows.columns else rows for name, rows in made.items()}
        return {"credits" if name == "trip_credits" else name: rows for name, rows in made.items()}

    def publish(self, store: LedgerStore, job: str, only: Sequence[str] | None = None, delivery: str = "", position: int = 0) -> Run:
        """Write the run's tables (those in ``only``, by default all) as one commit of ``job``.

        Readers see the run once all of it is written, and doing the job with the
        same delivery again changes nothing.
        """
        done = store.state().run_of(job, delivery, position)
        return done or store.write(job, self.tables(only), SNAPSHOTS, delivery, position)

    def unheld(self) -> list[str]:
        """Tables that the ledger lacks and that this run loads from its delivery, with their rejects."""
        loads = {"users": "members", "modes": "transport_modes"} | ({} if self.order == TRIPS_ONLY else {"rewards": "reward_catalog"})
        return [name for table, feed in loads.items() if self._held(table) is None for name in (table, f"rejects_{feed}")]


def run_job(spark: SparkSession, folder: str, root: str | None, job: str, order: str, own: Sequence[str], shared: Sequence[str],
            names: Sequence[str], with_trips: bool = True) -> Run:
    """Run the ledger over a delivery and store what the run did.

    Without ``root`` the tables in ``own`` go to a new ledger that nobody else sees.
    With it the run continues the ledger there and writes all of ``shared``, unless this
    delivery (of the feeds in ``names``) was run before.
    """
    if root is None:
        return Ledger.from_folder(spark, folder, order).publish(LedgerStore.at(spark, None), job, own)
    store = LedgerStore.at(spark, root)
    state, delivery = store.state(), delivery_of(spark, folder, *names)
    done = state.run_of(job, delivery)
    if done:
        return done
    feeds = read_feeds(spark, folder)
    ledger = Ledger(spark, feeds if with_trips else replace(feeds, trips=feeds.trips.limit(0)), order, opening=state)
    return ledger.publish(store, job, [*shared, *ledger.unheld()], delivery)
