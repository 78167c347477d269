"""Whole trip rows stay where they are unless their id came twice."""

from __future__ import annotations

from conftest import grant, member, mode, request, reward, trip
from pyspark.sql import functions as F

from greenmiles.operators import ordering
from greenmiles.operators.accrual import classify_trips
from greenmiles.operators.loading import distinct_rows
from greenmiles.operators.settlement import INTERLEAVED, _gains
from greenmiles.plans.integrity import orphan_findings, primary_key_findings
from greenmiles.plans.ledger import TRIPS_ONLY, Ledger
from greenmiles.sources.feeds import read_feeds
from greenmiles.streaming.activity import stage_activity


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def feeds_with_copies(write_feeds):
    return write_feeds(
        members=[member(1, "Ana"), member(2, "Rui")], transport_modes=[mode(1, "ONIBUS", "0.1", "2.00")],
        trips=[trip(1, 10, 1, 1, "5"), trip(2, 11, 2, 1, "5"), trip(2, 11, 2, 1, "5"), trip(3, 11, 2, 1, "7"), trip(4, 12, 9, 1, "5")],
        credit_grants=[grant(1, 1, "5.00", tid=10), grant(2, 1, "5.00", tid=99)])


def test_only_rows_of_repeated_ids_are_grouped_whole(spark, write_feeds):
    ledger = Ledger.from_folder(spark, feeds_with_copies(write_feeds), TRIPS_ONLY)
    rows = classify_trips(ledger.feeds.trips, ledger.users, ledger.modes)
    assert {(r.seq, r.copies, r.resent, r.basic_reason) for r in rows.collect()} == {
        (1, 1, False, None), (2, 2, True, None), (3, 1, True, None), (4, 1, False, "UNKNOWN_USER")}
    assert plan_of(rows).count("strategy=broadcast") >= 2
    assert {(r.seq, r.verdict) for r in ledger.trip_verdicts.collect()} == {
        (1, "STORED"), (2, "STORED"), (3, "DUPLICATE_ID"), (4, "UNKNOWN_USER")}


def test_verdicts_are_read_beside_the_classified_rows(spark, write_feeds):
    ledger = Ledger.from_folder(spark, feeds_with_copies(write_feeds), TRIPS_ONLY)
    assert set(ledger.classified.inputFiles()) <= set(ledger.trip_verdicts.inputFiles())


def test_trips_are_not_stored_a_second_time(spark, write_feeds):
    ledger = Ledger.from_folder(spark, feeds_with_copies(write_feeds), TRIPS_ONLY)
    assert set(ledger.feeds.trips.inputFiles()) <= set(ledger.stored_trips.inputFiles())


def test_only_members_delivered_twice_are_grouped_whole(spark):
    # Made-up rows: one sent once, one sent twice, one in two versions, and two equal ones without an id.
    raw = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (None, "e"), (None, "e")], "member_id long, name string")
    rows = distinct_rows(raw, "member_id")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(
        [(1, "a", 1, 1), (2, "b", 2, 1), (3, "c", 1, 2), (3, "d", 1, 2), (None, "e", 2, None)], key=repr)
    assert "strategy=broadcast" in plan_of(rows)


def test_gains_of_busy_members_equal_those_of_others(spark):
    trips = spark.createDataFrame([(u, seq, seq) for u in (1, 2) for seq in (1, 3, 4, 8, 9)], "user_id long, seq long, amount long")
    requests = spark.createDataFrame([(u, seq) for u in (1, 2) for seq in (2, 5, 6)], "user_id long, seq long")
    gains = _gains(trips, requests, INTERLEAVED, spark.createDataFrame([(2,)], "user_id long"))
    assert sorted(map(tuple, gains.collect())) == [(u, *gain) for u in (1, 2) for gain in ((2, 1), (5, 7), (6, 0))]


def test_streamed_activity_is_staged_in_order_without_a_shuffle(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") * 7 % 500).alias("seq"))
    folders = stage_activity(rows, str(tmp_path / "staged"), 4)
    spans = [tuple(spark.read.parquet(f).agg(F.min("seq"), F.max("seq"), F.count("seq")).first()) for f in folders]
    assert len(spans) == 4 and sum(n for *_, n in spans) == 1000
    assert all(before[1] < after[0] for before, after in zip(spans, spans[1:]))


def test_trips_of_earlier_runs_are_refused(spark, write_feeds):
    ledger = Ledger.from_folder(spark, feeds_with_copies(write_feeds), TRIPS_ONLY)
    stored = spark.createDataFrame([(10,), (12,), (77,)], "trip_id long")
    rows = classify_trips(ledger.feeds.trips, ledger.users, ledger.modes, stored)
    assert {(r.seq, r.basic_reason, r.candidate) for r in rows.collect()} == {
        (1, "DUPLICATE_ID", False), (2, None, True), (3, None, True), (4, "UNKNOWN_USER", False)}


def test_counts_over_all_rows_need_no_window_over_them(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("seq"))
    counted = ordering.running_totals(rows, [], ["seq"], {"nth": F.lit(1).cast("long"), "even": (F.col("seq") % 2 == 0).cast("long")}, ranges=5)
    assert "Window" not in plan_of(counted)
    assert all(r.nth == r.seq + 1 and r.even == r.seq // 2 + 1 for r in counted.collect())


def test_integrity_checks_compare_only_repeated_ids_whole(spark, write_feeds):
    feeds = read_feeds(spark, feeds_with_copies(write_feeds))
    found = primary_key_findings(feeds)
    assert [(r.table_name, r.row_key, r.row_count, r.version_count) for r in found.collect()] == [("trips", 11, 3, 2)]
    assert plan_of(found).count("strategy=broadcast") == 5
    assert {(r.child_table, r.child_column, r.row_key, r.missing_value) for r in orphan_findings(feeds).collect()} == {
        ("trips", "user_id", 12, 9), ("credit_grants", "trip_id", 2, 99)}


def test_what_is_added_up_is_not_shuffled(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(ordering, "materialize", lambda rows: plans.append(plan_of(rows)) or rows)
    rows = spark.range(10).select(F.col("id").alias("seq"), (F.col("id") % 2).alias("user_id"))
    for keys in ([], ["user_id"]):
        plans.clear()
        ordering.running_totals(rows, keys, ["seq"], {"total": F.col("seq") + 1}, ranges=2)
        above, shuffled = plans[0].split("RepartitionByExpression", 1)
        assert "_total" in above and "_total" not in shuffled


def test_members_stay_where_they_are_when_balances_change(spark, write_feeds):
    folder = write_feeds(
        members=[member(1, "Ana"), member(2, "Rui", balance="50.00"), member(3, "Eva", balance="1.00")],
        transport_modes=[mode(1, "ONIBUS", "0.1", "2.00")], reward_catalog=[reward(1, "20", 5)],
        trips=[trip(1, 10, 1, 1, "5"), trip(2, 11, 2, 1, "1")], redemption_requests=[request(3, 1, 1), request(4, 2, 1), request(5, 2, 1)])
    final = Ledger.from_folder(spark, folder).final_users()
    assert "strategy=broadcast" in plan_of(final)
    assert {(r.user_id, str(r.balance), str(r.credits_added), str(r.debited), r.accepted_requests) for r in final.collect()} == {
        (1, "10.00", "10.00", "0.00", 0), (2, "12.00", "2.00", "40.00", 2), (3, "1.00", "0.00", "0.00", 0)}
