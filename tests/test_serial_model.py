"""The Spark settlement against the one-row-at-a-time model, on whole tables."""

from collections import Counter

import pandas as pd
import pytest

import serial_model as M
from conftest import DATA_DIR
from greenmiles.operators import settlement
from greenmiles.plans.ledger import INTERLEAVED, TRIPS_FIRST, Ledger


def _feeds(folder):
    return {n: pd.read_parquet(folder / f"{n}.parquet") for n in
            ["members", "transport_modes", "reward_catalog", "trips", "redemption_requests"]}


@pytest.mark.parametrize("order, block", [(TRIPS_FIRST, 200_000), (INTERLEAVED, 9)])
def test_settlement_equals_serial_model(spark, order, block, monkeypatch):
    monkeypatch.setattr(settlement, "BLOCK_EVENTS", block)  # with short blocks many members have several
    folder = DATA_DIR / "sf0.001"
    f = _feeds(folder)
    users = M.load_members(f["members"])
    modes = M.load_modes(f["transport_modes"])
    rewards = M.load_rewards(f["reward_catalog"])
    trips, reqs, balances, _ = M.run(f["trips"], f["redemption_requests"], users, modes, rewards, order)

    ledger = Ledger.from_folder(spark, str(folder), order)
    assert {r.user_id for r in ledger.users.collect()} == set(users)
    verdicts = {r.seq: r.verdict for r in ledger.trip_verdicts.select("seq", "verdict").collect()}
    assert verdicts == {s: v[0] for s, v in trips.items()}
    got = {r.seq: (r.outcome, r.balance_after, r.stock_after) for r in ledger.outcomes_with_stock().collect()}
    assert got == {s: (v[0], v[1], v[2]) for s, v in reqs.items()}
    final = {r.user_id: r.balance for r in ledger.final_users().collect()}
    assert final == balances
    # every outcome kind is exercised by the given tables
    assert set(Counter(v[0] for v in reqs.values())) >= {"ACCEPTED", "INSUFFICIENT_BALANCE", "REWARD_NOT_FOUND"}
