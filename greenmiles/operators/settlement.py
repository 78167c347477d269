"""Ordered settlement of trips and reward requests.

The source ledger handles one event at a time: a confirmed trip raises its
member's balance unless that would overflow, and a reward request is
accepted only if the reward still has stock and the member's current balance
covers the cost.  A refused request spends nothing, so a running sum is
wrong, and members compete for stock, so a per-member fold alone is wrong.

Members only affect each other through **the moment each reward sells out**
(its cut-off: the seq of the request that takes the last unit) and, for a
re-sent trip id, through which of its rows is stored.  The engine therefore
iterates:

1. fold every member's events in seq order, all members in parallel (events
   hash-partitioned and sorted inside each partition, then streamed through
   ``mapInArrow``), given the current cut-offs;
2. mark each request *affordable* when the balance covers it, whatever the
   cut-off, and debit it only when it is also within the cut-off;
3. reset each cut-off to the seq of the reward's k-th affordable request (k =
   opening stock), found with a distributed running count;
4. fold again only what these changes touch: members with an affordable request
   between a reward's old and new cut-off.  Stop when nobody is left.

Every round extends the prefix of events whose outcome is final, so the loop
ends, and its fixed point is the one-at-a-time answer.

A busy member's events are cut into **blocks** that are folded in parallel, each
from a guess of the balance it opens with.  Where the block before it closes with
another balance, the block is folded again in the next round.  The guess is right
for a member who can afford all they ask for.  So no task holds a member's whole
history, and the result is the same.

Only requests, and the trips of members who might reach the balance ceiling,
are folded.  All other trips accrue whatever happens; Spark sums their credits
between two requests of the member, and the fold sees one gain for each.  That
keeps the trip traffic out of Python, the busiest member's included.

With deliveries a reward can sell out, come back and sell out again, so each
request has a cut-off of its own instead of one for its reward: whether stock is
left just before it.  That needs no loop over deliveries, see
:func:`_restocked_cutoffs`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenmiles import schema as S
from greenmiles.functions import cents, from_cents
from greenmiles.operators.accrual import STORED
from greenmiles.operators.ordering import FEW_KEYS, Rounds, marked, materialize, materialize_all, running_peak, running_total

# Outcomes of a request.
REQUEST_OUTCOMES = ["ACCEPTED", "REWARD_NOT_FOUND", "REWARD_INACTIVE", "OUT_OF_STOCK", "USER_NOT_FOUND", "INSUFFICIENT_BALANCE"]
ACCEPTED, NOT_FOUND, INACTIVE, OUT_OF_STOCK, NO_USER, INSUFFICIENT = REQUEST_OUTCOMES
NEVER = -(2**63)          # cut-off of a reward that opened with no stock
UNLIMITED = 2**63 - 1     # cut-off of a reward that does not sell out

# Event kinds in the fold: a trip, a trip that is only tried, a request, and a
# request that is refused whatever the balance.
TRIP, PROBE, REQUEST, NOTE = 0, 1, 2, 3
CEILING_CENTS = S.MAX_BALANCE_CENTS
#: Events of one member that one task folds in a row.
BLOCK_EVENTS = 200_000

# The fold runs in Python workers; ship it by value so that workers need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How the two event streams are ordered.
TRIPS_ONLY = "trips_only"          # accrual alone
TRIPS_FIRST = "trips_first"        # every trip, then every request
INTERLEAVED = "interleaved"        # one stream in seq order

EVENT = ["user_id", "block", "phase", "seq", "kind", "reward_id"]
FOLDED = "user_id long, block int, phase int, seq long, kind int, reward_id long, fits boolean, balance_after long"


def fold_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay members' events in order, in whole cents.

    Input batches come from a partition sorted by (member, block, phase, seq,
    kind), so the events of a block are contiguous and in order; it may span
    batches, and the running balance is carried across them.  Memory is bounded
    by one Arrow batch.

    Trips add their credits if these ``fit``, that is, unless the balance would
    pass the ceiling; probes only report it.  A request fits if the balance covers
    it, and is debited if it is also within its cut-off.
    """
    ceiling = CEILING_CENTS
    current, balance = None, 0
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("user_id", "block", "opening", "seq", "kind", "amount", "cutoff")]
        fits, after = [], []
        for user, block, opening, seq, kind, amount, cutoff in zip(*columns):
            if current != (user, block):
                current, balance = (user, block), opening
            if kind < REQUEST:
                fit = balance + amount <= ceiling
                if fit and kind == TRIP:
                    balance += amount
            else:
                fit = kind == REQUEST and balance >= amount
                if fit and seq <= cutoff:
                    balance -= amount
            fits.append(fit)
            after.append(balance)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in EVENT), pa.array(fits, pa.bool_()), pa.array(after, pa.int64())], [*EVENT, "fits", "balance_after"])


def run_fold(events: DataFrame) -> DataFrame:
    """Fold all blocks in parallel: hash-partition events by member and block, sort each
    partition in Spark, then stream it through :func:`fold_events`.

    ``events`` has the columns in ``EVENT`` and ``opening``, ``amount`` (cents) and ``cutoff``.
    """
    return (
        events.repartition("user_id", "block")
        .sortWithinPartitions("user_id", "block", "phase", "seq", "kind")
        .mapInArrow(fold_events, FOLDED)
    )


@dataclass(frozen=True)
class Settlement:
    """Outcome of one settlement run.

    ``trips``: every distinct trip row with ``verdict`` (STORED or a reason)
    and ``accrued`` (stored and confirmed).  ``requests``: every request with
    ``outcome``, ``cost`` and ``balance_after`` (NULL for unknown members).
    ``rounds``: fold rounds used.  ``folded``: the events that were replayed.
    ``deliveries``: the deliveries given, with ``taken``: whether the units
    fitted into the stock.
    """

    trips: DataFrame
    requests: DataFrame | None
    rounds: int
    folded: DataFrame
    deliveries: DataFrame | None = None


def screen_static(requests: DataFrame, users: DataFrame, rewards: DataFrame) -> DataFrame:
    """Attach reward and member facts to requests; the reasons that need no state.

    ``refused``: REWARD_NOT_FOUND, REWARD_INACTIVE or NULL (to be judged).
    ``known_user``: the member is stored.
    """
    cat = rewards.select(
        F.col("reward_id").alias("_reward"), F.col("cost"), F.col("stock").alias("opening_stock"), F.col("active").alias("_reward_active"))
    members = users.select(F.col("user_id").alias("_member"), cents("balance").alias("opening"))
    r = requests.join(cat, requests["reward_id"] == cat["_reward"], "left").join(
        members, requests["user_id"] == members["_member"], "left"
    )
    return (
        r.withColumn("refused", F.when(F.col("_reward").isNull(), F.lit(NOT_FOUND)).when(F.col("_reward_active") == F.lit("N"), F.lit(INACTIVE)))
        .withColumn("known_user", F.col("_member").isNotNull())
        .drop("_reward", "_reward_active", "_member")
    )


def request_outcome(out_of_stock: Column, affordable: Column) -> Column:
    """The first reason that applies to a screened request, or ACCEPTED."""
    return (
        F.when(F.col("refused").isNotNull(), F.col("refused"))
        .when(out_of_stock, F.lit(OUT_OF_STOCK))
        .when(~F.col("known_user"), F.lit(NO_USER))
        .when(affordable, F.lit(ACCEPTED))
        .otherwise(F.lit(INSUFFICIENT))
    )


def settle(
    classified: DataFrame,
    users: DataFrame,
    rewards: DataFrame | None = None,
    requests: DataFrame | None = None,
    order: str = TRIPS_ONLY,
    deliveries: DataFrame | None = None,
) -> Settlement:
    """Judge trips (and requests) as if handled one at a time in seq order.

    ``classified`` comes from :func:`greenmiles.operators.accrual.classify_trips`;
    ``users`` and ``rewards`` are the opening snapshots; ``deliveries`` (``seq``, ``reward_id``, ``units`` above 0,
    stored rewards only) raise stock in between.
    """
    asked = order != TRIPS_ONLY and requests is not None
    credits = cents("credits").alias("amount")
    # What may change a balance or give way to another row of its trip id.  Confirmed rows whose
    # credits alone pass the ceiling are never stored, but replayed as probes so that their
    # member's balance at that point is known.
    too_big = (F.col("late_reason") == F.lit("OVERFLOW")) & F.col("credits").isNotNull()
    moving = materialize(classified.filter((F.col("candidate") & (F.col("confirmed") | F.col("resent"))) | too_big).select(
        "seq", F.when(F.col("resent"), F.col("trip_id")).alias("trip_id"), "user_id", "confirmed", "resent", "candidate", credits))
    cands, too_big = moving.filter("candidate").drop("candidate"), moving.filter("NOT candidate").select("seq", "user_id", "amount")
    # The earliest row of each trip id is stored, unless it is refused for its member's balance.
    firsts = marked(cands.filter("resent").groupBy("trip_id").agg(F.min("seq").alias("_first")))
    earliest = cands.filter("confirmed").join(firsts, on="trip_id", how="left").filter(F.col("seq") == F.coalesce("_first", "seq")).drop("_first")
    openings = users.select("user_id", cents("balance").alias("opening"))
    # Members whose balance might reach the ceiling if all is stored, and those with very many trips.
    noted = (
        cands.filter("confirmed").groupBy("user_id").agg(F.sum("amount").alias("_all"), F.count(F.lit(1)).alias("_trips"))
        .join(openings, on="user_id")
        .select("user_id", (F.col("opening") + F.col("_all") > F.lit(CEILING_CENTS)).alias("risky"), (F.col("_trips") > BLOCK_EVENTS).alias("busy"))
        .filter("risky OR busy").unionByName(too_big.select("user_id", F.lit(True).alias("risky"), F.lit(False).alias("busy")))
        .groupBy("user_id").agg(F.max("risky").alias("risky"), F.max("busy").alias("busy"))
    )
    if asked:
        screened, noted = materialize_all(screen_static(requests, users, rewards), noted)
    else:
        noted = materialize(noted)
    at_risk, busy = noted.filter("risky").select("user_id"), noted.filter("busy").select("user_id")
    risky = not at_risk.isEmpty()
    if not (asked or risky):
        # Accrual alone and nobody can reach the ceiling: every stored row accrues and there is nothing to replay.
        return Settlement(_trip_verdicts(classified, firsts), None, 0, classified.sparkSession.createDataFrame([], FOLDED))

    contested, replayed, parts = None, at_risk, []
    if risky:
        contested = _contested(cands, at_risk)
        if contested is not None:
            # Which of their rows is stored depends on balances, so all who share such a trip id are replayed.
            replayed = materialize(at_risk.unionByName(contested.filter("confirmed").select("user_id")).distinct())
        trips = cands.filter("confirmed").join(replayed, on="user_id", how="left_semi")
        single = earliest.join(replayed, on="user_id", how="left_semi")
        if contested is not None:
            ids = contested.select("trip_id").distinct()
            single = single.join(ids, on="trip_id", how="left_anti").unionByName(trips.join(ids, on="trip_id", how="left_semi"))
        parts = [_events(single, 0, TRIP, "amount"), _events(too_big.join(openings, on="user_id", how="left_semi"), 0, PROBE, "amount")]
    cutoffs = None
    if asked:
        known = screened.filter("known_user")
        calm = known.select("user_id", "seq").join(replayed, on="user_id", how="left_anti")
        stored = earliest.join(marked(calm.select("user_id").distinct()), on="user_id", how="left_semi")
        judged = F.when(F.col("refused").isNull(), F.lit(REQUEST)).otherwise(F.lit(NOTE))
        parts += [_events(_gains(stored, calm, order, busy), 0, TRIP, "amount"),
                  _events(known, int(order == TRIPS_FIRST), judged, F.coalesce(cents("cost"), F.lit(0)), "reward_id")]
        key = "reward_id" if deliveries is None else "seq"
        cutoffs = (_initial_cutoffs(rewards) if deliveries is None else
                   requests.select("seq").unionByName(deliveries.select("seq")).withColumn("cutoff", F.lit(UNLIMITED).cast("long")))
    events, blocks = _in_blocks(materialize(reduce(DataFrame.unionByName, parts).join(openings, on="user_id")), cutoffs if deliveries is None else None)

    folded, refolded = Rounds(events.sparkSession, FOLDED), Rounds(events.sparkSession, "user_id long, block int")
    roles = None if contested is None else _roles(contested, None)
    work = events
    for rounds in count(1):  # each round fixes at least the next outcome for good
        if roles is not None:
            work = work.join(roles.withColumnRenamed("kind", "_role"), on="seq", how="left").withColumn(
                "kind", F.coalesce("_role", "kind")).filter("kind >= 0").drop("_role")
        if blocks is not None:
            work = work.join(blocks, on=["user_id", "block"], how="left").withColumn("opening", F.coalesce("guess", "opening"))
        if asked:
            work = work.join(cutoffs.withColumnRenamed(key, "_key"), F.col(key) == F.col("_key"), "left")
        else:
            work = work.withColumn("cutoff", F.lit(None).cast("long"))
        folded.add(run_fold(work.select(*EVENT, "opening", "amount", F.coalesce("cutoff", F.lit(UNLIMITED)).alias("cutoff"))))
        latest = folded.latest(refolded, ["user_id", "block"])

        stale, settled = [], True
        if asked:
            new = materialize(_next_cutoffs(latest, rewards) if deliveries is None
                              else _restocked_cutoffs(latest, screened, rewards, deliveries, cutoffs))
            moved = new.join(cutoffs.withColumnRenamed("cutoff", "_old"), on=key).filter("cutoff <> _old").select(
                key, F.least("cutoff", "_old").alias("_low"), F.greatest("cutoff", "_old").alias("_high"))
            stale.append(latest.filter((F.col("kind") == REQUEST) & F.col("fits")).join(moved, on=key).filter("seq > _low AND seq <= _high"))
            settled = deliveries is None or moved.isEmpty()
            cutoffs = new
        if roles is not None:
            new = materialize(_roles(contested, latest.filter((F.col("kind") < REQUEST) & ~F.col("fits")).select("seq")))
            # A trip that did not fit and is a probe from now on has changed no balance.
            turned = new.join(roles.withColumnRenamed("kind", "_old"), on="seq").filter(
                ((F.col("kind") == TRIP) != (F.col("_old") == TRIP)) & ~((F.col("_old") == TRIP) & (F.col("kind") == PROBE)))
            stale.append(events.join(turned, on="seq", how="left_semi"))
            roles = new
        if blocks is not None:
            new = materialize(_closing(latest, blocks))
            stale.append(new.join(blocks, on=["user_id", "block", "guess"], how="left_anti"))
            blocks = new
        if not stale:
            break
        again = refolded.add(reduce(DataFrame.unionByName, [s.select("user_id", "block") for s in stale]).distinct())
        if settled and again.isEmpty():
            break
        work = events.join(again, on=["user_id", "block"], how="left_semi")

    over = marked(latest.filter((F.col("kind") < REQUEST) & ~F.col("fits")).select("seq")) if risky else None
    trips = _trip_verdicts(classified, firsts, over, contested)
    req_out = _request_outcomes(screened, latest, cutoffs, key) if asked else None
    if deliveries is not None:
        deliveries = deliveries.join(cutoffs, on="seq").withColumn("taken", F.col("cutoff") == UNLIMITED).drop("cutoff")
    return Settlement(trips=trips, requests=req_out, rounds=rounds, folded=latest, deliveries=deliveries)


def replay(events: DataFrame) -> DataFrame:
    """Fold events that depend on nothing but their member's balance: trips and requests without a cut-off.

    ``events`` has ``user_id``, ``phase``, ``seq``, ``kind``, ``reward_id``, ``amount`` (cents) and ``opening``.
    """
    events, blocks = _in_blocks(materialize(events), None)
    folded, refolded = Rounds(events.sparkSession, FOLDED), Rounds(events.sparkSession, "user_id long, block int")
    work = events.withColumn("cutoff", F.lit(UNLIMITED).cast("long"))
    again = None
    while True:
        now = work if again is None else work.join(again, on=["user_id", "block"], how="left_semi")
        if blocks is not None:
            now = now.join(blocks, on=["user_id", "block"], how="left").withColumn("opening", F.coalesce("guess", "opening"))
        folded.add(run_fold(now.select(*EVENT, "opening", "amount", "cutoff")))
        latest = folded.latest(refolded, ["user_id", "block"])
        if blocks is None:
            return latest
        new = materialize(_closing(latest, blocks))
        again = refolded.add(new.join(blocks, on=["user_id", "block", "guess"], how="left_anti").select("user_id", "block"))
        if again.isEmpty():
            return latest
        blocks = new


def _events(rows: DataFrame, phase: int, kind: int | Column, amount: str | Column, reward: str | None = None) -> DataFrame:
    return rows.select(
        "user_id", F.lit(phase).alias("phase"), "seq", (F.lit(kind) if isinstance(kind, int) else kind).alias("kind"),
        (F.col(amount) if isinstance(amount, str) else amount).cast("long").alias("amount"),
        (F.col(reward) if reward else F.lit(None).cast("long")).alias("reward_id"))


def _contested(cands: DataFrame, at_risk: DataFrame) -> DataFrame | None:
    """All rows of trip ids that came more than once and of which a member near the ceiling has one."""
    resent = cands.filter("resent")
    ids = resent.filter("confirmed").join(at_risk, on="user_id", how="left_semi").select("trip_id").distinct()
    rows = resent.join(ids, on="trip_id", how="left_semi")
    several = rows.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    contested = materialize(rows.join(several, on="trip_id", how="left_semi"))
    return None if contested.isEmpty() else contested


def _roles(contested: DataFrame, over: DataFrame | None) -> DataFrame:
    """How each row of a contested trip id is replayed: the first one not refused as a trip, those
    before it as probes, and those after it (kind -1) not at all."""
    usable = contested if over is None else contested.join(over, on="seq", how="left_anti")
    stored = usable.groupBy("trip_id").agg(F.min("seq").alias("_stored"))
    return contested.join(stored, on="trip_id", how="left").select("seq", F.when(F.col("seq") == F.col("_stored"), F.lit(TRIP)).when(
        F.col("seq") > F.col("_stored"), F.lit(-1)).otherwise(F.lit(PROBE)).alias("kind"))


def _in_blocks(events: DataFrame, cutoffs: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """Events with their ``block``, and a guess of the balance that each further block of a busy member opens with."""
    busy = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("_events")).filter(F.col("_events") > BLOCK_EVENTS).select("user_id")
    whole = events.withColumn("block", F.lit(0))
    if busy.isEmpty():
        return whole, None
    busy = materialize(busy)
    numbered = running_total(events.join(busy, on="user_id", how="left_semi"), ["user_id"], ["phase", "seq", "kind"], out="_nth")
    cut = materialize(numbered.withColumn("block", F.floor((F.col("_nth") - 1) / BLOCK_EVENTS).cast("int")).drop("_nth"))
    # As if the member could afford whatever is in stock.
    priced = cut if cutoffs is None else cut.join(cutoffs, on="reward_id", how="left")
    in_stock = F.lit(True) if cutoffs is None else F.coalesce("cutoff", F.lit(UNLIMITED)) > NEVER
    change = F.when(F.col("kind") == TRIP, F.col("amount")).when((F.col("kind") == REQUEST) & in_stock, -F.col("amount")).otherwise(0)
    before = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    guesses = (
        priced.groupBy("user_id", "opening", "block").agg(F.sum(change).alias("_change"))
        .withColumn("_before", F.sum("_change").over(before)).filter("block > 0")
        .select("user_id", "block", F.greatest(F.lit(0), F.least(F.lit(CEILING_CENTS), F.col("opening") + F.col("_before"))).alias("guess")))
    return whole.join(busy, on="user_id", how="left_anti").unionByName(cut), materialize(guesses)


def _closing(folded: DataFrame, blocks: DataFrame) -> DataFrame:
    """The balance that each further block of a busy member opens with, now that the one before it is folded."""
    ends = folded.join(blocks.select("user_id").distinct(), on="user_id", how="left_semi").groupBy("user_id", "block").agg(
        F.max_by("balance_after", F.struct("phase", "seq", "kind")).alias("guess"))
    return ends.withColumn("block", F.col("block") + 1).join(blocks.select("user_id", "block"), on=["user_id", "block"])


def _initial_cutoffs(rewards: DataFrame) -> DataFrame:
    return rewards.select(
        "reward_id",
        F.when(F.col("stock") <= 0, F.lit(NEVER)).otherwise(F.lit(UNLIMITED)).cast("long").alias("cutoff"),
    )


def _gains(trips: DataFrame, requests: DataFrame, order: str, busy: DataFrame) -> DataFrame:
    """Credits that members gained before each of their requests and after the one before it.

    One row ``user_id``, ``seq``, ``amount`` for each request, or for each member
    if all trips come first.  The trips of ``busy`` members are summed in many tasks each.
    """
    if order == TRIPS_FIRST:
        return trips.groupBy("user_id").agg(F.sum("amount").alias("amount")).select(
            "user_id", F.lit(0).cast("long").alias("seq"), "amount")
    rows = trips.select("user_id", "seq", "amount", F.lit(False).alias("asks")).unionByName(
        requests.select("user_id", "seq", F.lit(0).cast("long").alias("amount"), F.lit(True).alias("asks")))
    in_order = Window.partitionBy("user_id").orderBy("seq", "asks")

    def since_last(totals: DataFrame) -> DataFrame:
        return totals.filter("asks").select("user_id", "seq", (F.col("total") - F.lag("total", 1, 0).over(in_order)).alias("amount"))

    so_far = F.sum("amount").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if busy.isEmpty():
        return since_last(rows.withColumn("total", so_far))
    few, many = (rows.join(busy, on="user_id", how=how) for how in ("left_anti", "left_semi"))
    return since_last(few.withColumn("total", so_far)).unionByName(
        since_last(running_total(many, ["user_id"], ["seq", "asks"], F.col("amount"), out="total")))


def _next_cutoffs(folded: DataFrame, rewards: DataFrame) -> DataFrame:
    """Each reward's cut-off: the seq of its k-th affordable request (k = stock)."""
    affordable = folded.filter((F.col("kind") == REQUEST) & F.col("fits")).select("reward_id", "seq")
    ranked = running_total(affordable, ["reward_id"], ["seq"], out="_pos")
    stock = rewards.select("reward_id", F.col("stock").cast("long").alias("_k"))
    kth = ranked.join(stock, on="reward_id").filter(F.col("_pos") == F.col("_k")).select(
        "reward_id", F.col("seq").alias("_kth")
    )
    return stock.join(kth, on="reward_id", how="left").select(
        "reward_id",
        F.when(F.col("_k") <= 0, F.lit(NEVER))
        .when(F.col("_kth").isNull(), F.lit(UNLIMITED))
        .otherwise(F.col("_kth")).cast("long").alias("cutoff"),
    )


def _restocked_cutoffs(
    folded: DataFrame, screened: DataFrame, rewards: DataFrame, deliveries: DataFrame, cutoffs: DataFrame,
) -> DataFrame:
    """Whether each request finds stock and each delivery fits: ``seq`` and a cut-off of all or nothing.

    Let every affordable request take a unit, in stock or not.  Where that puts the
    stock below zero, the deepest point so far counts the requests that went away
    empty-handed; adding it back gives the true stock.  So two running aggregates
    per reward replace a replay.
    """
    stock = rewards.select("reward_id", F.col("stock").cast("long").alias("_stock"))
    wanted = folded.filter((F.col("kind") == REQUEST) & F.col("fits")).select("seq", F.lit(-1).cast("long").alias("_change"))
    asked = screened.select("seq", "reward_id").join(wanted, on="seq", how="left").withColumn("units", F.lit(0))
    brought = deliveries.select("seq", "reward_id", "units").join(cutoffs, on="seq").withColumn(
        "_change", F.when(F.col("cutoff") == UNLIMITED, F.col("units").cast("long"))).drop("cutoff")
    events = asked.unionByName(brought).join(stock, on="reward_id").withColumn("_change", F.coalesce("_change", F.lit(0)))
    free = running_total(events, ["reward_id"], ["seq"], F.col("_change"), out="_total").withColumn(
        "_free", F.col("_stock") + F.col("_total") - F.col("_change"))
    short = running_peak(free, ["reward_id"], ["seq"], -F.col("_free"), out="_short")
    left = F.col("_free") + F.greatest(F.col("_short"), F.lit(0))
    closed = F.when(F.col("units") > 0, left + F.col("units") > S.MAX_STOCK).otherwise(left <= 0)
    return short.select("seq", F.when(closed, F.lit(NEVER)).otherwise(F.lit(UNLIMITED)).cast("long").alias("cutoff"))


def _trip_verdicts(classified: DataFrame, firsts: DataFrame, over: DataFrame | None = None, contested: DataFrame | None = None) -> DataFrame:
    """Final verdict per distinct trip row: ``firsts`` has the earliest row of each trip id that came
    more than once, and ``over`` the rows that did not fit into a balance.

    While these are few, each reader looks them up beside the ``classified`` rows, which are not stored again.
    """
    stored = firsts.withColumnRenamed("_first", "seq")
    if over is not None:
        stored = stored.join(over, on="seq", how="left_anti")
    if contested is not None:
        left = contested.join(over, on="seq", how="left_anti").groupBy("trip_id").agg(F.min("seq").alias("seq"))
        stored = stored.join(contested.select("trip_id").distinct(), on="trip_id", how="left_anti").unionByName(left)
    stored = firsts if over is None else marked(stored.withColumnRenamed("seq", "_first"))
    j, overflowed = classified.join(stored, on="trip_id", how="left"), F.lit(False)
    if over is not None:
        j = j.join(over.withColumn("_overflowed", F.lit(True)), on="seq", how="left")
        overflowed = F.coalesce("_overflowed", F.lit(False))
    # A trip id that came once has no other row to give way to.
    j = j.withColumn("_stored_seq", F.when(F.col("resent"), F.col("_first")).when(F.col("candidate") & ~overflowed, F.col("seq")))
    verdict = (
        F.when(F.col("basic_reason").isNotNull(), F.col("basic_reason"))
        .when(F.col("seq") == F.col("_stored_seq"), F.lit(STORED))
        .when(F.col("seq") > F.col("_stored_seq"), F.lit("DUPLICATE_ID"))
        .when(overflowed, F.lit("OVERFLOW"))
        .otherwise(F.col("late_reason"))
    )
    judged = (
        j.withColumn("verdict", verdict)
        .withColumn("accrued", (F.col("verdict") == F.lit(STORED)) & F.col("confirmed"))
        .drop("_stored_seq", "_first", "_overflowed")
    )
    few = all(keys.count() <= FEW_KEYS for keys in (stored, over) if keys is not None)
    return judged if few else materialize(judged)


def _request_outcomes(screened: DataFrame, folded: DataFrame, cutoffs: DataFrame, key: str) -> DataFrame:
    """Outcome of every request, joining the fold (known members) with the
    stock test alone (unknown members, who can afford nothing)."""
    fold_req = folded.filter(F.col("kind") >= REQUEST).select("seq", "fits", F.col("balance_after").alias("_after"))
    cut = cutoffs.withColumnRenamed(key, "_cut")
    j = screened.join(fold_req, on="seq", how="left").join(cut, F.col(key) == F.col("_cut"), "left")
    return j.select(
        "seq", "request_ts", "user_id", "reward_id",
        request_outcome(F.col("seq") > F.col("cutoff"), F.col("fits")).alias("outcome"),
        "cost", "opening_stock", from_cents("_after").alias("balance_after"),
    )


def stock_after(outcomes: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Add ``stock_after``: the reward's stock right after each request.

    A distributed running count of accepted requests per reward, so the
    reward that draws a third of all requests is not one task.  ``deliveries``
    are those of a :class:`Settlement`.
    """
    found = outcomes.filter(F.col("opening_stock").isNotNull()).withColumn(
        "_change", F.when(F.col("outcome") == F.lit("ACCEPTED"), F.lit(-1)).otherwise(F.lit(0)).cast("long"))
    if deliveries is not None:
        found = found.unionByName(deliveries.filter("taken").select(
            "seq", "reward_id", F.col("units").cast("long").alias("_change")), allowMissingColumns=True)
    counted = running_total(found, ["reward_id"], ["seq"], F.col("_change"), out="_total").filter(F.col("opening_stock").isNotNull())
    counted = counted.withColumn("stock_after", (F.col("opening_stock") + F.col("_total")).cast("int")).drop("_total", "_change")
    missing = outcomes.filter(F.col("opening_stock").isNull()).withColumn("stock_after", F.lit(None).cast("int"))
    return counted.unionByName(missing)
