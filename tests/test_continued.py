"""Runs that continue stored ones or whose catalogues change, against the one-row-at-a-time model."""
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest
import serial_model as M
from conftest import DATA_DIR, member, mode, request, reward, trip

from greenmiles.plans import reports
from greenmiles.plans.ledger import INTERLEAVED, Ledger
from greenmiles.schema import RAW_FEEDS, UPDATE_FEEDS
from greenmiles.sources.feeds import read_feeds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = DATA_DIR / request.param
    if not path.exists():
        pytest.skip(f"{path} is absent")
    return path


def _replay(folder, **changes):
    feeds = {n: pd.read_parquet(folder / f"{n}.parquet") for n in
             ("members", "transport_modes", "reward_catalog", "trips", "redemption_requests", *changes.values())}
    users, modes, rewards = (M.load_members(feeds["members"]), M.load_modes(feeds["transport_modes"]),
                             M.load_rewards(feeds["reward_catalog"]))
    asked = None if "rate_changes" in changes else feeds["redemption_requests"]
    return users, modes, M.run(feeds["trips"], asked, users, modes, rewards, **{k: feeds[v] for k, v in changes.items()})


def test_full_stock_refuses_a_delivery(spark, write_feeds):
    folder = write_feeds(members=[member(1, "Ana Um", balance="9.00")], reward_catalog=[reward(1, "1.00", 999_998), reward(2, "1.00", 0)],
                         redemption_requests=[request(2, 1, 1), request(4, 1, 2), request(6, 1, 2), request(8, 1, 2), request(10, 1, 1)])
    when = datetime(2025, 4, 1)
    rows = [(1, when, 1, 2), (3, when, 1, 2), (5, when, 2, 1), (5, when, 2, 1), (9, when, 7, 1)]
    ledger = Ledger(spark, read_feeds(spark, folder), INTERLEAVED,
                    deliveries=spark.createDataFrame(rows, UPDATE_FEEDS["stock_deliveries"]))
    got = {r.seq: (r.outcome, r.stock_after) for r in ledger.outcomes_with_stock().collect()}
    assert got == {2: ("ACCEPTED", 999_997), 4: ("OUT_OF_STOCK", 0), 6: ("ACCEPTED", 0), 8: ("OUT_OF_STOCK", 0),
                   10: ("ACCEPTED", 999_998)}
    assert {(r.seq, r.reason) for r in ledger.tables(["rejects_stock_deliveries"])["rejects_stock_deliveries"].collect()} == {
        (1, "STOCK_LIMIT"), (9, "UNKNOWN_REWARD")}


@pytest.fixture
def two_months(write_feeds):
    late = {"received_ts": datetime(2025, 5, 2)}
    return write_feeds(
        members=[member(1, "Ana Um"), member(2, "Bia Dois", balance="5.00")],
        transport_modes=[mode(1, "ONIBUS", "0.1000", "2.00")], reward_catalog=[reward(1, "15.00", 2)],
        trips=[trip(1, 10, 1, 1, "10.000"), trip(3, 11, 2, 1, "3.000"), trip(5, 10, 1, 1, "3.000") | late,
               trip(7, 12, 1, 1, "8.000", status="PENDENTE") | late, trip(8, 13, 1, 1, "1.000") | late],
        redemption_requests=[request(4, 1, 1), request(9, 2, 1) | {"request_ts": datetime(2025, 5, 3)}])


def test_oldest_credits_are_spent_first(spark, write_feeds):
    later = {"received_ts": datetime(2025, 6, 2)}
    folder = write_feeds(
        members=[member(1, "Ana Um", balance="5.00"), member(2, "Bia Dois")], transport_modes=[mode(1, "ONIBUS", "0.1000", "2.00")],
        reward_catalog=[reward(1, "8.00", 9)], trips=[trip(1, 10, 1, 1, "3.000"), trip(2, 11, 2, 1, "1.000"), trip(5, 12, 1, 1, "4.000") | later],
        redemption_requests=[request(3, 1, 1)])
    got = {r.month: tuple(map(float, r[1:])) for r in reports.credit_liability_ageing(spark, folder).collect()}
    assert got == {date(2024, 1, 1): (5, 5, 0, 0), date(2025, 3, 1): (8, 3, 5, 2), date(2025, 6, 1): (8, 0, 8, 1)}
