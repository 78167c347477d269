"""The activity stream ends in the same state as the batch run, across a restart."""

import pandas as pd
import pytest
import serial_model as M
from conftest import DATA_DIR, member, mode, request, reward, trip

from greenmiles.plans import accrual, redemption, reports
from greenmiles.plans.ledger import TRIPS_ONLY, Ledger
from greenmiles.streaming import queries as streams


def _feeds(write_feeds):
    return write_feeds(
        members=[member(1, "Ana"), member(2, "Bruno", balance="99999990.00"), member(3, "Carla")],
        transport_modes=[mode(1, "BIKE", "0.1900", "5"), mode(2, "CARONA", "0.1000", "0")],
        reward_catalog=[reward(1, "20", 1), reward(2, "10", 5, active="N")],
        trips=[trip(1, 1, 1, 1, "5.0"), trip(3, 2, 2, 1, "5.0"), trip(5, 3, 3, 2, "2.0"),
               trip(7, 1, 1, 1, "5.0"), trip(9, 4, 3, 1, "4.0", status="PENDENTE"), trip(11, 5, 1, 1, "1.0")],
        redemption_requests=[request(2, 1, 1), request(4, 3, 1), request(6, 1, 2), request(8, 2, 1),
                             request(10, 1, 1)],
    )


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_stream_matches_batch(spark, write_feeds):
    folder = _feeds(write_feeds)
    _same(streams.stream_activity(spark, folder), reports.ledger_batch_run(spark, folder))
    _same(streams.stream_request_outcomes(spark, folder),
          redemption.settle_requests(spark, folder).select("seq", "user_id", "reward_id", "outcome"))
    _same(streams.stream_trip_quarantine(spark, folder), accrual.trip_rejections(spark, folder))


def test_trip_stream_matches_accrual(spark, write_feeds):
    folder = _feeds(write_feeds)
    _same(streams.stream_trip_accrual(spark, folder), accrual.accrue_trips(spark, folder))
    _same(streams.stream_co2_ranking(spark, folder), reports.co2_ranking_of(Ledger.from_folder(spark, folder, TRIPS_ONLY)))
    _same(streams.stream_platform_co2(spark, folder), reports.platform_co2(spark, folder))


def test_stream_without_activity_keeps_opening_balances(spark, write_feeds):
    folder = write_feeds(members=[member(1, "Ana", balance="7.00")])
    rows = streams.stream_activity(spark, folder).collect()
    assert [(r.user_id, float(r.balance), r.trips_stored) for r in rows] == [(1, 7.0, 0)]
    assert streams.stream_monthly_co2_by_mode(spark, folder).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_numbered_log_equals_the_model(spark, name):
    folder = DATA_DIR / name
    if not folder.exists():
        pytest.skip(f"{folder} is absent")
    raw = {feed: pd.read_parquet(folder / f"{feed}.parquet") for feed in (
        "members", "transport_modes", "reward_catalog", "trips", "redemption_requests", "rate_changes", "stock_deliveries")}
    users = M.load_members(raw["members"])
    balance = {i: u["balance"] for i, u in users.items()}
    trips, asked, _, _ = M.run(raw["trips"], raw["redemption_requests"], users, M.load_modes(raw["transport_modes"]), M.load_rewards(
        raw["reward_catalog"]), rate_changes=raw["rate_changes"], deliveries=raw["stock_deliveries"])
    asker = {r.seq: r.user_id for r in raw["redemption_requests"].itertuples()}
    entries = [(seq, row["user_id"], "VIAGEM", earned) for seq, (verdict, _, row, _, earned, _) in trips.items() if verdict == "STORED" and earned is not None]
    entries += [(seq, int(asker[seq]), "RESGATE", -cost) for seq, (outcome, _, _, cost) in asked.items() if outcome == "ACCEPTED"]
    want, last = [], {"VIAGEM": 0, "RESGATE": 0}
    for n, (seq, user, action, amount) in enumerate(sorted(entries), 1):
        last[action] += 1
        balance[user] += amount
        want.append((seq, user, action, n, last[action], amount, balance[user]))
    assert {action for _, _, action, *_ in want} == set(last)
    assert sorted(map(tuple, streams.stream_full_ledger(spark, str(folder)).collect())) == want


def test_co2_ranking_reads_no_credits(spark, write_feeds):
    ranking = streams.stream_co2_ranking(spark, _feeds(write_feeds))
    tables = {file.split("/")[-3] for file in ranking.inputFiles()}
    assert {"users", "trips", "emissions"} <= tables and "credits" not in tables
