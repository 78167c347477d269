"""The five-member seed in three states: loaded, accrued, and after requests.

Expected values are worked out by hand from the accrual and redemption rules
(distance x rate, rounded half away from zero; requests in arrival order)."""

from decimal import Decimal

import pytest

from conftest import member, mode, request, reward, trip
from greenmiles.plans import accrual, loads, redemption, reports

D = Decimal

SEED = dict(
    members=[member(1, "Ana"), member(2, "Bruno"), member(3, "Carla"), member(4, "Diego"), member(5, "Eduarda")],
    transport_modes=[
        mode(1, "ONIBUS", "0.0890", "2"), mode(2, "METRO", "0.1700", "3"), mode(3, "TREM", "0.1500", "3"),
        mode(4, "BIKE", "0.1920", "5"), mode(5, "PATINETE", "0.1500", "4"), mode(6, "VLT", "0.1600", "3"),
    ],
    reward_catalog=[reward(1, "50", 100), reward(2, "80", 200), reward(3, "150", 50), reward(4, "300", 30),
                    reward(5, "200", 500)],
    trips=[
        trip(1, 1, 1, 1, "6.5"), trip(2, 2, 1, 2, "9.0"), trip(3, 3, 2, 4, "3.2"), trip(4, 4, 2, 3, "14.5"),
        trip(5, 5, 3, 5, "2.0"), trip(6, 6, 3, 2, "11.0"), trip(7, 7, 4, 6, "4.4"), trip(8, 8, 4, 1, "3.6"),
        trip(9, 9, 5, 4, "5.5"), trip(10, 10, 5, 2, "7.8"),
    ],
    redemption_requests=[
        request(101, 1, 1), request(102, 2, 1), request(103, 2, 1), request(104, 5, 2),
        request(105, 5, 1), request(106, 1, 99), request(107, 99, 1),
    ],
)


@pytest.fixture
def seed(write_feeds):
    return write_feeds(**SEED)


def test_state_a_plain_load_stores_everything_without_effects(spark, seed):
    assert loads.load_trips(spark, seed).count() == 10
    assert loads.load_members(spark, seed).count() == 5
    rows = redemption.screen_requests(spark, seed)  # judged alone, after accrual
    assert rows.count() == 7


def test_state_b_accrual(spark, seed):
    acc = {r.trip_id: r for r in accrual.accrue_trips(spark, seed).collect()}
    assert acc[1].co2_avoided_kg == D("0.5785") and acc[1].credits == D("13.00")
    assert acc[4].co2_avoided_kg == D("2.1750") and acc[4].credits == D("43.50")
    assert acc[7].credits == D("13.20")
    bal = {r.user_id: r.balance for r in accrual.balances_after_accrual(spark, seed).collect()}
    assert bal == {1: D("40.00"), 2: D("59.50"), 3: D("41.00"), 4: D("20.40"), 5: D("50.90")}
    assert reports.platform_co2(spark, seed).first().co2_total_kg == D("10.474")
    msgs = {r.trip_id: r.description for r in accrual.trip_audit_messages(spark, seed).collect()}
    assert msgs[1] == "Viagem 1 gerou 13 créditos e evitou .5785 kg de CO2."
    assert msgs[4] == "Viagem 4 gerou 43.5 créditos e evitou 2.175 kg de CO2."
    ids = sorted(r.emission_id for r in accrual.emission_entries(spark, seed).collect())
    assert ids == list(range(1, 11))
    names = [r.name for r in reports.frequent_travellers(spark, seed).collect()]
    assert names == ["Bruno", "Ana", "Eduarda", "Carla", "Diego"]


def test_state_c_requests(spark, seed):
    out = {r.seq: r.outcome for r in redemption.redeem_rewards(spark, seed).collect()}
    assert out == {
        101: "INSUFFICIENT_BALANCE", 102: "ACCEPTED", 103: "INSUFFICIENT_BALANCE",
        104: "INSUFFICIENT_BALANCE", 105: "ACCEPTED", 106: "REWARD_NOT_FOUND", 107: "USER_NOT_FOUND",
    }
    bal = {r.user_id: r.balance for r in redemption.balances_after_redemption(spark, seed).collect()}
    assert bal[2] == D("9.50") and bal[5] == D("0.90")
    stock = {r.reward_id: r.stock for r in redemption.stock_after_redemption(spark, seed).collect()}
    assert stock[1] == 98
    msgs = [r.description for r in redemption.redemption_audit_messages(spark, seed).collect()]
    assert msgs == ["Resgatou recompensa 1 por 50 créditos."] * 2


def test_full_run_reports(spark, seed):
    ranking = [(r.user_id, r.co2_total_kg) for r in reports.co2_ranking(spark, seed).collect()]
    assert ranking == [(2, D("2.789")), (5, D("2.382")), (3, D("2.170")), (1, D("2.109")), (4, D("1.024"))]
    above = [r.name for r in reports.above_average_balances(spark, seed).collect()]
    assert above == ["Carla", "Ana"]
    history = reports.usage_history(spark, seed).collect()
    assert len(history) == 12
    assert [r.history_id for r in sorted(history, key=lambda r: r.seq)] == list(range(1, 13))
    inv = {r.invariant: (r.checked, r.violations) for r in reports.ledger_invariants(spark, seed).collect()}
    assert inv == {"BALANCE": (5, 0), "STOCK": (5, 0), "EMISSION": (10, 0), "AUDIT": (12, 0)}
    run = {r.user_id: r for r in reports.ledger_batch_run(spark, seed).collect()}
    assert run[2].balance == D("9.50") and run[2].spent == D("50.00") and run[2].total_earned == D("59.50")
    assert run[1].trips_stored == 2
