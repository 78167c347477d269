"""Entries of another system, checked against the members, rewards, trips and emissions of a ledger."""

from datetime import datetime
from decimal import Decimal

from conftest import member, mode, reward, trip

from greenmiles.plans import accrual, loads
from greenmiles.plans.imports import import_entries, imported_entries
from greenmiles.sources.store import LedgerStore

WHEN = datetime(2019, 1, 1)


def test_entries_need_stored_parents(spark, write_feeds, tmp_path):
    folder = write_feeds(
        members=[member(1, "Ana Um"), member(2, "Bia Dois", balance="-1.00")], transport_modes=[mode(1, "ONIBUS", "0.1000", "2.00")],
        reward_catalog=[reward(1, "15.00", 3)],
        trips=[trip(1, 10, 1, 1, "10.000"), *[trip(i, 9 + i, 1, 1, "3.000", status="PENDENTE") for i in (2, 3)]])
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    accrual.accrue_trips(spark, folder, store.root)
    loads.load_reward_catalog(spark, folder, store.root)
    users, rewards = (sorted(map(tuple, store.read(t).collect())) for t in ("users", "rewards"))

    def entries(redemptions=(), emissions=(), history=()):
        one = Decimal(1)
        return {
            "redemptions": spark.createDataFrame(
                [(i, u, r, spent, status, WHEN) for i, u, r, spent, status in redemptions],
                "redemption_id long, user_id long, reward_id long, credits_spent decimal(10,2), status string, redeemed_ts timestamp_ntz"),
            "emissions": spark.createDataFrame(
                [(i, t, one, WHEN) for i, t in emissions], "emission_id long, trip_id long, co2_avoided_kg decimal(10,4), computed_ts timestamp_ntz"),
            "history": spark.createDataFrame(
                [(i, u, a, None, WHEN) for i, u, a in history],
                "history_id long, user_id long, action string, description string, action_ts timestamp_ntz"),
        }

    one, done = Decimal(1), "CONCLUIDO"
    first = entries(
        redemptions=[(1, 1, 1, one, done), (1, 1, 1, one, done), (2, 2, 1, one, done), (3, 1, 9, one, done), (4, None, 1, one, done),
                     (5, 1, 1, one, "ABERTO"), (6, 1, 1, Decimal(0), done), (7, 1, 1, one, done), (7, 1, 1, one, "CANCELADO"), (None, 1, 1, one, done)],
        emissions=[(5, 10), (9, 11), (8, 11), (6, 12), (7, 99), (4, None)],
        history=[(1, 1, "LOGIN"), (2, 2, "LOGIN"), (3, 1, ""), (4, 1, "x" * 61)])
    run = import_entries(store, first, "first")
    assert sorted(map(tuple, imported_entries(run, list(first)).collect()), key=str) == sorted([
        ("redemptions", 1, 1, 1, None), ("emissions", 8, None, None, 11), ("emissions", 6, None, None, 12), ("history", 1, 1, None, None)], key=str)
    refused = {t: {(r[0], r.rule) for r in run.rows(f"rejects_{t}").collect()} for t in first}
    assert refused == {
        "redemptions": {(2, "FOREIGN_KEY"), (3, "FOREIGN_KEY"), (4, "NOT_NULL"), (5, "ENUM"), (6, "RANGE"), (7, "PRIMARY_KEY"), (None, "NOT_NULL")},
        "emissions": {(5, "UNIQUE"), (9, "UNIQUE"), (7, "FOREIGN_KEY"), (4, "NOT_NULL")},
        "history": {(2, "FOREIGN_KEY"), (3, "NOT_NULL"), (4, "LENGTH")}}
    # Ids continue those of the ledger; balances and stock stay.
    assert {r.emission_id: (r.trip_id, r.imported_id) for r in store.read("emissions").collect()} == {1: (10, None), 2: (12, 6), 3: (11, 8)}
    assert (users, rewards) == tuple(sorted(map(tuple, store.read(t).collect())) for t in ("users", "rewards"))

    # The same delivery changes nothing; another one is checked against what the first brought.
    assert import_entries(store, first, "first").number == run.number == store.state().number
    again = import_entries(store, entries(redemptions=[(1, 1, 1, one, done), (8, 1, 1, one, done)], emissions=[(1, 12)]), "second")
    assert {(r[0], r.rule) for r in again.rows("rejects_redemptions").collect()} == {(1, "PRIMARY_KEY")}
    assert {r.rule for r in again.rows("rejects_emissions").collect()} == {"UNIQUE"}
    assert sorted((r.redemption_id, r.imported_id) for r in store.read("redemptions").collect()) == [(1, 1), (2, 8)]
