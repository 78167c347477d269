"""What runs leave in the ledger store, and input that needs many rounds."""

from datetime import datetime
from decimal import Decimal

import pytest
from conftest import grant, member, mode, request, reward, save_feeds, trip
from pyspark.sql import functions as F

from greenmiles.operators.loading import first_claims
from greenmiles.operators.ordering import assign_ids, moment, running_total
from greenmiles.plans import accrual, loads, redemption, reports
from greenmiles.plans.ledger import INTERLEAVED, Ledger
from greenmiles.schema import USERS
from greenmiles.sources.store import BrokenRule, LedgerStore


@pytest.fixture
def small(write_feeds):
    return write_feeds(
        members=[member(1, "Ana Um"), member(2, "Bia Dois", balance="5.00")],
        transport_modes=[mode(1, "ONIBUS", "0.1000", "2.00")],
        reward_catalog=[reward(1, "15.00", 1), reward(2, "1.00", 9)],
        trips=[trip(1, 10, 1, 1, "10.000"), trip(3, 11, 2, 1, "3.000"), trip(5, 12, 1, 99, "3.000")],
        redemption_requests=[request(2, 1, 1), request(4, 2, 1), request(6, 2, 2)],
        credit_grants=[grant(7, 1, "3.00")],
    )


def test_full_run_writes_every_table_once(spark, small, tmp_path):
    root = str(tmp_path / "ledger")
    got = {r.user_id: tuple(r)[1:] for r in reports.ledger_batch_run(spark, small, root).collect()}
    assert got == {1: (Decimal("5.00"), Decimal("23.00"), Decimal("15.00"), 1), 2: (Decimal("10.00"), Decimal("6.00"), Decimal("1.00"), 1)}
    store = LedgerStore(spark, root)
    sizes = {t: store.read(t).count() for t in
             ("users", "modes", "rewards", "trips", "credits", "emissions", "redemptions", "history", "rejects_trips", "rejects_redemption_requests")}
    assert sizes == {"users": 2, "modes": 1, "rewards": 2, "trips": 2, "credits": 3, "emissions": 2, "redemptions": 2,
                     "history": 4, "rejects_trips": 1, "rejects_redemption_requests": 1}
    before = sorted(map(str, store.read("credits").collect()))
    reports.ledger_batch_run(spark, small, root)
    assert sorted(map(str, store.read("credits").collect())) == before


def test_unfinished_run_is_invisible(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    store.write("first", {"t": spark.range(3)})
    spark.range(5).write.parquet(str(tmp_path / "t" / "run=2"))
    assert store.read("t").count() == 3 and store.state().run_of("second") is None
    assert store.read("trips").count() == 0
    assert store.write("second", {"t": spark.range(4)}).rows("t").count() == 4
    assert store.read("t").count() == 7 and store.state(1).read("t").count() == 3


def test_rows_that_break_a_rule_are_never_visible(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    users = lambda *balances: spark.createDataFrame([(i, Decimal(b)) for i, b in enumerate(balances)], "user_id long, balance decimal(10,2)")
    store.write("load", {"users": users("1.00", "0.00")}, ["users"])
    with pytest.raises(BrokenRule, match="users"):
        store.write("spend", {"users": users("1.00", "-0.01"), "history": spark.range(1).withColumnRenamed("id", "history_id")}, ["users"])
    assert {r.balance for r in store.read("users").collect()} == {Decimal("1.00"), Decimal("0.00")}
    assert not store.state().holds("history") and not (tmp_path / "users" / "run=2").exists()


def test_jobs_share_one_ledger(spark, small, tmp_path):
    root = str(tmp_path / "ledger")
    store = LedgerStore(spark, root)
    ids = lambda rows, key: sorted(r[key] for r in rows.collect())
    for load in (loads.load_members, loads.load_transport_modes, loads.load_reward_catalog):
        load(spark, small, root)
    earned = accrual.trip_credit_entries(spark, small, root).collect()
    assert sorted(map(tuple, earned)) == sorted(map(tuple, store.read("credits").drop("seq").collect())) and len(earned) == 2
    outcomes = {r.seq: r.outcome for r in redemption.redeem_rewards(spark, small, root).collect()}
    assert outcomes == {2: "ACCEPTED", 4: "OUT_OF_STOCK", 6: "ACCEPTED"}
    assert {r.user_id: r.balance for r in store.read("users").collect()} == {1: Decimal("5.00"), 2: Decimal("10.00")}
    assert ids(store.read("history"), "history_id") == [1, 2, 3, 4]
    assert store.read("rejects_trips").first().reason == "UNKNOWN_MODE"
    # The same deliveries again change nothing.
    runs = store.state().number
    assert accrual.emission_entries(spark, small, root).count() == 2 and redemption.redemption_entries(spark, small, root).count() == 2
    loads.load_members(spark, small, root)
    assert store.state().number == runs

    second = save_feeds(
        spark, tmp_path / "second", members=[member(3, "Caio Três"), member(4, "Dora", email="m1@mail.example.org"), member(2, "Bia Outra")],
        trips=[trip(11, 10, 1, 1, "9.000"), trip(12, 20, 3, 1, "4.000")], redemption_requests=[request(13, 3, 2)], credit_grants=[grant(1, 3, "2.00"), grant(9, 3, "2.00")])
    assert ids(loads.load_members(spark, second, root, append=True), "user_id") == [3]
    assert {r.member_id: r.rule for r in store.read("rejects_members").collect()} == {4: "UNIQUE", 2: "PRIMARY_KEY"}
    assert {r.seq: r.outcome for r in redemption.redeem_rewards(spark, second, root).collect()} == {13: "ACCEPTED"}
    assert ids(accrual.trip_credit_entries(spark, second, root), "credit_id") == [3]
    assert ids(redemption.redemption_entries(spark, second, root), "redemption_id") == [3]
    assert ids(loads.load_credit_grants(spark, second, root), "credit_id") == [9]
    assert {r.user_id: r.balance for r in store.read("users").collect()} == {1: Decimal("5.00"), 2: Decimal("10.00"), 3: Decimal("7.00")}
    # A new delivery of members replaces the stored ones.
    assert ids(loads.load_members(spark, second, root), "user_id") == [2, 3, 4] == ids(store.read("users"), "user_id")


def test_invariants_find_damage(spark, small):
    ledger = Ledger.from_folder(spark, small, INTERLEAVED)
    good = ledger.tables()
    assert all(r.violations == 0 for r in reports.invariants_of(ledger, good).collect())
    damaged = good | {
        "users": good["users"].withColumn("balance", F.when(F.col("user_id") == 1, F.lit(0)).otherwise(F.col("balance"))),
        "rewards": good["rewards"].filter("reward_id <> 2"),
        "emissions": good["emissions"].filter("trip_id <> 10"),
        "history": good["history"].unionByName(good["history"].filter("seq = 1")),
    }
    assert {r.invariant: r.violations for r in reports.invariants_of(ledger, damaged).collect()} == {
        "BALANCE": 1, "STOCK": 1, "EMISSION": 1, "AUDIT": 1}


def test_statement_carries_balances_over_months(spark, write_feeds):
    late = trip(9, 13, 2, 1, "4.000") | {"received_ts": datetime(2025, 6, 2)}
    folder = write_feeds(
        members=[member(2, "Bia Dois", balance="5.00")], transport_modes=[mode(1, "ONIBUS", "0.1000", "2.00")],
        reward_catalog=[reward(2, "1.00", 9)], trips=[trip(3, 11, 2, 1, "3.000"), late], redemption_requests=[request(6, 2, 2)])
    rows = sorted(reports.member_statement(spark, folder).collect(), key=lambda r: r.month)
    assert [(r.month.month, *map(float, r[2:])) for r in rows] == [(3, 5, 6, 0, 11), (4, 11, 0, 1, 10), (6, 10, 8, 0, 18)]


def test_long_chain_of_shared_keys_is_settled(spark):
    # Each candidate shares its first key with the one before and its second with the one after.
    rows = [(i, f"a{i // 2}", f"b{(i + 1) // 2}") for i in range(140)]
    got = {r[0] for r in first_claims(spark.createDataFrame(rows, "id long, a string, b string"), "id", ["a", "b"]).collect()}
    want, seen = set(), set()
    for i, a, b in rows:
        if a not in seen and b not in seen:
            want.add(i)
            seen |= {a, b}
    assert got == want


def test_long_chain_of_sellouts_is_settled(spark, write_feeds):
    # 44 rewards with one unit each: whoever is refused one asks for the next.
    n = 44
    asks = [(m, r) for r in range(1, n + 1) for m in (r, r + 1)]
    folder = write_feeds(
        members=[member(i, f"Membro {i}", balance="1.00") for i in range(1, n + 2)],
        reward_catalog=[reward(i, "1.00", 1) for i in range(1, n + 1)],
        redemption_requests=[request(i, m, r) for i, (m, r) in enumerate(asks, 1)])
    balance, stock, want = dict.fromkeys(range(1, n + 2), 1), dict.fromkeys(range(1, n + 1), 1), {}
    for i, (m, r) in enumerate(asks, 1):
        want[i] = "OUT_OF_STOCK" if not stock[r] else "ACCEPTED" if balance[m] else "INSUFFICIENT_BALANCE"
        if want[i] == "ACCEPTED":
            stock[r], balance[m] = 0, 0
    got = {r.seq: r.outcome for r in Ledger.from_folder(spark, folder, INTERLEAVED).outcomes.collect()}
    assert got == want


def test_running_totals_ignore_how_the_order_is_spread(spark):
    rows = spark.createDataFrame([(i if i else 10**15, i % 3) for i in range(101)], "seq long, k long")
    got = sorted(running_total(rows, ["k"], ["seq"], ranges=7).collect())
    for k in range(3):
        mine = [r.running for r in got if r.k == k]
        assert mine == list(range(1, len(mine) + 1))
    assert [r.new_id for r in sorted(assign_ids(rows, ["seq"], after=5, ranges=4).collect())] == list(range(6, 107))


def test_moments_do_not_shift_with_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(moment(datetime(2025, 1, 2, 3, 4)).cast("string")).first()[0] == "2025-01-02 03:04:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
