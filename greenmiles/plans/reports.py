"""Reports over the ledger: balances, CO2 ranking, trip listings and monthly
activity.  Each report aggregates by its key first and joins the member or
mode names afterwards, and sorts last.

Reports that describe "the ledger" use the full run (trips and requests
interleaved in seq order); reports about travel alone use the accrual run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greenmiles import schema as S
from greenmiles.functions import month_start
from greenmiles.operators.ordering import running_total, with_totals
from greenmiles.operators.settlement import NEVER
from greenmiles.plans.ledger import INTERLEAVED, TRIPS_ONLY, Ledger
from greenmiles.sources.feeds import delivery_of, read_feeds
from greenmiles.sources.store import LedgerState, LedgerStore, Run


def _full(spark: SparkSession, folder: str) -> Ledger:
    return Ledger.from_folder(spark, folder, INTERLEAVED)


def _travel(spark: SparkSession, folder: str) -> Ledger:
    return Ledger.from_folder(spark, folder, TRIPS_ONLY)


def _zero(c: str, dtype: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)


def full_run(spark: SparkSession, folder: str, store: LedgerStore) -> tuple[Ledger, Run]:
    """The run that took a whole delivery into the ledger at ``store``, done now unless it was before.

    The ledger object starts from what was stored before that run.
    """
    delivery = delivery_of(spark, folder, *S.RAW_FEEDS)
    done = store.state().run_of("ledger", delivery)
    ledger = Ledger(spark, read_feeds(spark, folder), INTERLEAVED, opening=store.state(done.number - 1) if done else store.state())
    return ledger, done or ledger.publish(store, "ledger", delivery=delivery)


def ledger_summary(state: LedgerState) -> DataFrame:
    """Per stored member: balance, lifetime credits, credits spent, trips stored."""
    earned = state.read("credits").groupBy("user_id").agg(F.sum("amount").alias("total_earned"))
    spent = state.read("redemptions").groupBy("user_id").agg(F.sum("credits_spent").alias("spent"))
    trips = state.read("trips").groupBy("user_id").agg(F.count(F.lit(1)).alias("trips_stored"))
    return (
        state.read("users").select("user_id", "balance")
        .join(earned, on="user_id", how="left").join(spent, on="user_id", how="left").join(trips, on="user_id", how="left")
        .select("user_id", "balance", _zero("total_earned", "decimal(20,2)"), _zero("spent", "decimal(20,2)"), _zero("trips_stored", "long"))
    )


def ledger_batch_run(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run the whole ledger from raw feeds, write its eight tables and all rejects to
    the ledger at ``store``, and return each member's final state."""
    return ledger_summary(full_run(spark, folder, LedgerStore.at(spark, store))[1].state)


def member_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly account statement per member: opening balance, credits earned by trips
    that arrived in the month, costs of accepted requests, closing balance."""
    ledger = _full(spark, folder)
    earned = ledger.accrued_trips.select(
        "user_id", month_start("received_ts").alias("month"), "credits", F.lit(0).cast("decimal(10,2)").alias("cost"))
    spent = ledger.accepted.select(
        "user_id", month_start("request_ts").alias("month"), F.lit(0).cast("decimal(10,2)").alias("credits"), "cost")
    months = earned.unionByName(spent).groupBy("user_id", "month").agg(
        F.sum("credits").cast("decimal(20,2)").alias("credits_earned"), F.sum("cost").cast("decimal(20,2)").alias("credits_spent"))
    # One row per member and month, so the window stays short for the busiest member too.
    so_far = Window.partitionBy("user_id").orderBy(F.col("month").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    closing = F.col("balance") + F.sum(F.col("credits_earned") - F.col("credits_spent")).over(so_far)
    return (
        months.join(ledger.users.select("user_id", "balance"), "user_id").withColumn("closing", closing)
        .select("user_id", "month",
                (F.col("closing") - F.col("credits_earned") + F.col("credits_spent")).cast("decimal(20,2)").alias("opening_balance"),
                "credits_earned", "credits_spent", F.col("closing").cast("decimal(20,2)").alias("closing_balance"))
    )


def credit_liability_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """How old the credits are that members still hold: earned, spent and unspent by month of earning.

    Requests use up the oldest credits first: the opening balance, then trips as they
    arrived.  So a credit is spent as far as the member's total spending reaches past
    all credits before it, and a running total per member replaces a replay.
    """
    ledger = _full(spark, folder)
    opening = ledger.users.select("user_id", F.lit(NEVER).cast("long").alias("seq"),
                                  month_start("registered_ts").alias("month"), F.col("balance").alias("amount"))
    trips = ledger.accrued_trips.select("user_id", "seq", month_start("received_ts").alias("month"), F.col("credits").alias("amount"))
    credits = running_total(opening.unionByName(trips).filter("amount > 0"), ["user_id"], ["seq"], F.col("amount"), out="so_far")
    reach = F.coalesce(F.col("debited"), F.lit(0)) - (F.col("so_far") - F.col("amount"))
    return (
        credits.join(ledger.debits(), on="user_id", how="left")
        .withColumn("used", F.greatest(F.lit(0), F.least(F.col("amount"), reach)))
        .groupBy("month", "user_id").agg(F.sum("amount").alias("earned"), F.sum("used").alias("spent"))
        .groupBy("month").agg(
            F.sum("earned").cast("decimal(20,2)").alias("earned"), F.sum("spent").cast("decimal(20,2)").alias("spent"),
            F.sum(F.col("earned") - F.col("spent")).cast("decimal(20,2)").alias("unspent"),
            F.count_if(F.col("earned") > F.col("spent")).alias("holders"))
    )


def member_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many members of each sign-up month travelled in each month since, to see whether rewards keep them.

    ``months_since`` counts calendar months from the sign-up month, which is 0.  Months
    in which none of them travelled have no row; trips dated before the sign-up month don't count.
    """
    ledger = _travel(spark, folder)
    members = ledger.users.select("user_id", month_start("registered_ts").alias("cohort"))
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = ledger.stored_trips.select("user_id", month_start("trip_ts").alias("month")).distinct()
    since = F.months_between("month", "cohort").cast("int")
    travelled = (
        months.join(members, on="user_id").filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("travelled"))
    )
    return travelled.join(sizes, on="cohort").select("cohort", "months_since", "cohort_size", "travelled")


def user_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's stored balance and lifetime credits, highest balance first."""
    ledger = _full(spark, folder)
    granted = ledger.grants.groupBy("user_id").agg(F.sum("amount").alias("granted"))
    earned = F.col("credits_added") + F.coalesce("granted", F.lit(0))
    return (
        ledger.final_users().join(granted, on="user_id", how="left")
        .select("user_id", "name", "email", "balance", earned.cast("decimal(20,2)").alias("total_earned"))
        .orderBy(F.desc("balance"), "user_id")
    )


def co2_ranking_of(ledger: Ledger) -> DataFrame:
    trips = ledger.stored_trips.groupBy("user_id").agg(
        F.sum("co2_avoided_kg").alias("_co2"), F.count(F.lit(1)).alias("trip_count")
    )
    return (
        ledger.users.select("user_id", "name").join(trips, on="user_id", how="left")
        .select(
            "user_id", "name",
            F.round(F.coalesce(F.col("_co2"), F.lit(0)), 3).cast("decimal(20,3)").alias("co2_total_kg"),
            _zero("trip_count", "long"),
        )
        .orderBy(F.desc("co2_total_kg"), "user_id")
    )


def co2_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Members ranked by CO2 avoided, with every member's stored trip count."""
    return co2_ranking_of(_full(spark, folder))


def trip_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored trip with member and mode names and the CO2 it avoided."""
    ledger = _full(spark, folder)
    modes = ledger.modes.select("mode_id", F.col("name").alias("mode_name"), "mode_type")
    return (
        ledger.stored_trips.drop("mode_type")
        .join(ledger.users.select("user_id", F.col("name").alias("user_name")), on="user_id", how="inner")
        .join(modes, on="mode_id", how="inner")
        .select("trip_id", "user_name", "mode_name", "mode_type", "origin", "destination",
                "distance_km", "trip_ts", "co2_avoided_kg")
    )


def list_users(spark: SparkSession, folder: str) -> DataFrame:
    """All stored members with all their columns, sorted by name."""
    users = _full(spark, folder).final_users()
    return users.select(*[f.name for f in S.USERS.fields]).orderBy("name", "user_id")


def recent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All stored trips with member and mode names, newest first."""
    ledger = _travel(spark, folder)
    modes = ledger.modes.select("mode_id", F.col("name").alias("mode_name"))
    return (
        ledger.stored_trips
        .join(ledger.users.select("user_id", F.col("name").alias("user_name")), on="user_id", how="inner")
        .join(modes, on="mode_id", how="inner")
        .orderBy(F.desc("trip_ts"), "trip_id")
        .select("trip_id", "user_name", "mode_name", "origin", "destination", "distance_km")
    )


def frequent_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Names with more than one stored trip, longest total distance first.

    Trips are first summed per member (partial aggregation), then per name,
    so namesakes merge without shipping every trip row to the name's task.
    """
    ledger = _travel(spark, folder)
    per_member = ledger.stored_trips.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("distance_km").alias("_km")
    )
    return (
        per_member.join(ledger.users.select("user_id", "name"), on="user_id", how="inner")
        .groupBy("name").agg(F.sum("_n").alias("trip_count"), F.sum("_km").alias("total_km"))
        .filter(F.col("trip_count") > 1)
        .select("name", F.col("trip_count").cast("long"), F.col("total_km").cast("decimal(18,2)"))
        .orderBy(F.desc("total_km"), "name")
    )


def above_average_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose balance is strictly above the unrounded mean balance.

    ``balance > total / n`` is tested as ``balance * n > total`` in exact
    decimals, so no rounding of the mean can flip a comparison.
    """
    users = _full(spark, folder).final_users().select("user_id", "name", "balance")
    stats = users.agg(F.sum("balance").alias("_total"), F.count(F.lit(1)).alias("_n"))
    return (
        with_totals(users, stats)
        .filter(F.col("balance") * F.col("_n") > F.col("_total"))
        .select("user_id", "name", "balance")
        .orderBy(F.desc("balance"), "user_id")
    )


def last_trip_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's latest stored trip time, NULL for members who never travelled."""
    ledger = _travel(spark, folder)
    last = ledger.stored_trips.groupBy("user_id").agg(F.max("trip_ts").alias("last_trip_ts"))
    return ledger.users.select("user_id", "name").join(last, on="user_id", how="left")


def platform_co2_of(ledger: Ledger) -> DataFrame:
    return ledger.accrued_trips.agg(
        F.round(F.sum("co2_avoided_kg"), 3).cast("decimal(20,3)").alias("co2_total_kg")
    )


def platform_co2(spark: SparkSession, folder: str) -> DataFrame:
    """Total CO2 avoided across the platform, to three places."""
    return platform_co2_of(_travel(spark, folder))


def usage_history(spark: SparkSession, folder: str) -> DataFrame:
    """The usage-history log of a full run, in arrival order."""
    return _full(spark, folder).history()


def ledger_invariants(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Cross-checks of the ledger that a full run wrote: balances, stock, emissions and
    audit rows against the entries that caused them.  A correct ledger shows 0 violations."""
    ledger, run = full_run(spark, folder, LedgerStore.at(spark, store))
    return invariants_of(ledger, {name: run.rows(name) for name in (
        "users", "rewards", "credits", "emissions", "redemptions", "history")})


def invariants_of(ledger: Ledger, stored: dict[str, DataFrame]) -> DataFrame:
    """Compare stored tables with each other, with the opening snapshots and with what was accrued and accepted."""

    def tally(name: str, rows: DataFrame, violated: Column) -> DataFrame:
        return rows.agg(F.lit(name).alias("invariant"), F.count(F.lit(1)).alias("checked"),
                        F.coalesce(F.sum(F.coalesce(violated, F.lit(True)).cast("long")), F.lit(0)).alias("violations"))

    def known(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0))

    trip_credits = stored["credits"].join(ledger.grants.select("credit_id"), "credit_id", "left_anti").filter(
        F.col("source") == S.TRIP_SOURCE)
    earned = trip_credits.groupBy("user_id").agg(F.sum("amount").alias("earned"))
    spent = stored["redemptions"].groupBy("user_id").agg(F.sum("credits_spent").alias("spent"))
    members = (
        ledger.users.select("user_id", F.col("balance").alias("opening"))
        .join(stored["users"].select("user_id", "balance"), "user_id", "left")
        .join(earned, "user_id", "left").join(spent, "user_id", "left")
    )
    taken = stored["redemptions"].groupBy("reward_id").agg(F.count(F.lit(1)).alias("taken"))
    rewards = (
        ledger.rewards.select("reward_id", F.col("stock").alias("opening"))
        .join(stored["rewards"].select("reward_id", "stock"), "reward_id", "left").join(taken, "reward_id", "left")
    )
    per_trip = [rows.groupBy("trip_id").agg(F.count(F.lit(1)).alias(name))
                for name, rows in (("emissions", stored["emissions"]), ("credits", trip_credits))]
    trips = reduce(lambda t, n: t.join(n, "trip_id", "left"), per_trip, ledger.accrued_trips.select("trip_id"))
    messages = stored["history"].groupBy("seq").agg(F.count(F.lit(1)).alias("messages"))
    causes = ledger.accrued_trips.select("seq").unionByName(ledger.accepted.select("seq")).join(messages, "seq", "left")
    return reduce(DataFrame.unionByName, [
        tally("BALANCE", members, F.col("balance") != F.col("opening") + known("earned") - known("spent")),
        tally("STOCK", rewards, F.col("stock") != F.col("opening") - known("taken")),
        tally("EMISSION", trips, (known("emissions") != 1) | (known("credits") != 1)),
        tally("AUDIT", causes, known("messages") != 1),
    ])


def co2_by_mode_type_of(accrued: DataFrame) -> DataFrame:
    return accrued.groupBy("mode_type", month_start("trip_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance_km").cast("decimal(18,2)").alias("total_km"),
        F.sum("co2_avoided_kg").cast("decimal(20,4)").alias("co2_kg"),
        F.sum("credits").cast("decimal(20,2)").alias("credits"),
    )


def co2_by_mode_type(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly avoided CO2, distance, trips and credits per mode type."""
    return co2_by_mode_type_of(_travel(spark, folder).accrued_trips)


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: trips stored and accrued, requests made and accepted,
    credits earned and spent."""
    ledger = _full(spark, folder)
    trips = ledger.stored_trips.groupBy(month_start("trip_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("trips_stored"),
        F.sum(F.col("accrued").cast("long")).alias("trips_accrued"),
        F.sum("credits").alias("credits_earned"),
    )
    acc = F.col("outcome") == F.lit("ACCEPTED")
    reqs = ledger.outcomes.groupBy(month_start("request_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(acc.cast("long")).alias("accepted"),
        F.sum(F.when(acc, F.col("cost"))).alias("credits_spent"),
    )
    return trips.join(reqs, on="month", how="full").select(
        "month", _zero("trips_stored", "long"), _zero("trips_accrued", "long"),
        _zero("credits_earned", "decimal(20,2)"), _zero("requests", "long"), _zero("accepted", "long"),
        _zero("credits_spent", "decimal(20,2)"),
    )


def member_travel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: trips by status, distance, CO2, credits, modes used, first and last trip."""
    ledger = _travel(spark, folder)
    per = ledger.stored_trips.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("accrued").cast("long")).alias("confirmed"),
        F.sum("distance_km").alias("total_km"),
        F.sum("co2_avoided_kg").alias("co2_kg"),
        F.sum("credits").alias("credits"),
        F.countDistinct("mode_id").alias("modes_used"),
        F.min("trip_ts").alias("first_trip_ts"),
        F.max("trip_ts").alias("last_trip_ts"),
    )
    return ledger.users.select("user_id").join(per, on="user_id", how="left").select(
        "user_id", _zero("trips", "long"), _zero("confirmed", "long"), _zero("total_km", "decimal(18,2)"),
        _zero("co2_kg", "decimal(20,4)"), _zero("credits", "decimal(20,2)"), _zero("modes_used", "long"),
        "first_trip_ts", "last_trip_ts",
    )


def top_routes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most travelled (origin, destination) pairs among stored trips.

    The route counts are a partial aggregate; the top-k is a take-ordered
    that keeps ``k`` rows per partition before the final merge.
    """
    routes = _travel(spark, folder).stored_trips.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("distance_km").cast("decimal(18,2)").alias("total_km")
    )
    top = routes.orderBy(F.desc("trips"), "origin", "destination").limit(k)
    order = Window.orderBy(F.desc("trips"), "origin", "destination")
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "origin", "destination", "trips", "total_km"
    )


def inactive_member_activity(spark: SparkSession, folder: str) -> DataFrame:
    """What members flagged inactive still earn and spend."""
    ledger = _full(spark, folder)
    inactive = ledger.users.filter(F.col("active") == F.lit("N")).select("user_id")
    earned = ledger.accrued_trips.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trips_accrued"), F.sum("credits").alias("credits_earned")
    )
    spent = ledger.accepted.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("accepted_requests"), F.sum("cost").alias("credits_spent")
    )
    return (
        inactive.join(earned, on="user_id", how="left").join(spent, on="user_id", how="left")
        .filter(F.col("trips_accrued").isNotNull() | F.col("accepted_requests").isNotNull())
        .select("user_id", _zero("trips_accrued", "long"), _zero("credits_earned", "decimal(20,2)"),
                _zero("accepted_requests", "long"), _zero("credits_spent", "decimal(20,2)"))
    )


def late_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late trip messages arrive, per arrival month."""
    trips = _travel(spark, folder).stored_trips
    lag_us = F.expr("timestampdiff(MICROSECOND, trip_ts, received_ts)")
    day = 86_400 * 1_000_000
    return trips.groupBy(month_start("received_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("stored"),
        F.sum((lag_us > F.lit(day)).cast("long")).alias("late"),
        F.sum((lag_us > F.lit(30 * day)).cast("long")).alias("very_late"),
        F.sum((F.col("trip_ts") > F.col("received_ts")).cast("long")).alias("ahead"),
        F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def credit_source_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Credits ledger totals by source after a full run."""
    return _full(spark, folder).credits_earned().groupBy("source").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("user_id").alias("members"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )


def monthly_co2_leaders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` members who avoided most CO2 in each calendar month of travel.

    The ``row_number() <= k`` filter lets Spark keep only k rows per month in
    each partition before the shuffle (window group limit).
    """
    per = _travel(spark, folder).accrued_trips.groupBy(
        month_start("trip_ts").alias("month"), "user_id"
    ).agg(F.sum("co2_avoided_kg").cast("decimal(20,4)").alias("co2_kg"))
    w = Window.partitionBy("month").orderBy(F.desc("co2_kg"), "user_id")
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "user_id", "co2_kg")
    )
