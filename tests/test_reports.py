"""Reports and entry listings on one small ledger, against values worked out by hand."""

from datetime import date, datetime
from decimal import Decimal
from functools import cache

import pytest
from conftest import grant, member, mode, request, reward, save_feeds, trip

from greenmiles.plans import accrual, integrity, loads, redemption, reports, sketches
from greenmiles.plans.ledger import Ledger

MARCH, APRIL, MAY = (date(2025, m, 1) for m in (3, 4, 5))
FIRST, LAST, ASKED = datetime(2025, 3, 1, 8), datetime(2025, 4, 2, 8), datetime(2025, 4, 1, 10)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two members who travel and one who doesn't; all jobs on the folder share one run per order of activity."""
    late = trip(7, 13, 1, 2, "4.000", ts=LAST) | {"received_ts": datetime(2025, 5, 10, 8), "destination": "Praia"}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Ledger, "from_folder", cache(Ledger.from_folder))
        yield save_feeds(
            spark, tmp_path_factory.mktemp("reports"),
            members=[member(1, "Ana"), member(2, "Bia", balance="5.00"), member(3, "Caio")],
            transport_modes=[mode(1, "ONIBUS", "0.1000", "2.00"), mode(2, "BIKE", "0.2000", "5.00")],
            reward_catalog=[reward(1, "15.00", 1), reward(2, "1.00", 9)],
            trips=[trip(1, 10, 1, 1, "10.000"), trip(3, 11, 2, 1, "3.000"), *[trip(5, 12, 1, 99, "3.000")] * 2, late,
                   trip(8, 14, 2, 2, "1.000", status="PENDENTE")],
            redemption_requests=[request(2, 1, 1), request(4, 2, 1), request(6, 2, 2), request(9, 3, 2), request(10, 1, 77)],
            credit_grants=[grant(7, 1, "3.00"), grant(8, 1, "-1.00")])


#: Rows that each job returns, without the columns in ``LEFT_OUT``.
EXPECTED = {
    accrual.rated_trips: [(10, 1, 1, 10, 0.1, 2, 1, 20), (11, 2, 1, 3, 0.1, 2, 0.3, 6), (13, 1, 2, 4, 0.2, 5, 0.8, 20)],
    accrual.trip_credit_entries: [(1, 1, 10, 20, "VIAGEM"), (2, 2, 11, 6, "VIAGEM"), (3, 1, 13, 20, "VIAGEM")],
    accrual.trip_rejection_summary: [(MARCH, "UNKNOWN_MODE", 2, 1)],
    accrual.assign_ledger_ids: [(10, 1, 1), (11, 3, 2), (13, 7, 3), (14, 8, 4)],
    redemption.redemption_entries: [(1, 2, 1, 1, 15), (2, 6, 2, 2, 1)],
    redemption.request_outcome_summary: [
        ("ACCEPTED", 2, 16), ("INSUFFICIENT_BALANCE", 1, 0), ("OUT_OF_STOCK", 1, 0), ("REWARD_NOT_FOUND", 1, 0)],
    redemption.reward_demand: [(1, 2, 1, 1, 0, 1, 15), (2, 2, 1, 0, 1, 1, 1)],
    redemption.member_redemption_history: [(1, 2, 1, 1, ASKED, 15), (2, 2, 1, 1, ASKED, 1), (3, 1, 0, 1, None, 0)],
    reports.last_trip_per_user: [(1, "Ana", LAST), (2, "Bia", FIRST), (3, "Caio", None)],
    reports.co2_by_mode_type: [("BIKE", APRIL, 1, 4, 0.8, 20), ("ONIBUS", MARCH, 2, 13, 1.3, 26)],
    reports.monthly_activity: [(MARCH, 3, 2, 26, 0, 0, 0), (APRIL, 1, 1, 20, 5, 2, 16)],
    reports.member_travel_summary: [
        (1, 2, 2, 14, 1.8, 40, 2, FIRST, LAST), (2, 2, 1, 4, 0.3, 6, 2, FIRST, FIRST), (3, 0, 0, 0, 0, 0, 0, None, None)],
    reports.top_routes: [(1, "Centro", "Porto", 3, 14), (2, "Centro", "Praia", 1, 4)],
    reports.late_trip_report: [(MARCH, 3, 0, 0, 0, 3600), (MAY, 1, 1, 1, 0, 38 * 86_400)],
    reports.credit_source_breakdown: [("BONUS", 1, 1, 3), ("VIAGEM", 3, 2, 46)],
    reports.monthly_co2_leaders: [(MARCH, 1, 1, 1), (MARCH, 2, 2, 0.3), (APRIL, 1, 1, 0.8)],
    loads.load_reconciliation: [
        ("credit_grants", 2, 1, 1), ("members", 3, 3, 0), ("reward_catalog", 2, 2, 0), ("transport_modes", 2, 2, 0), ("trips", 6, 4, 2)],
    integrity.integrity_violations: [("credit_grants", 8, "RANGE", "amount"), ("trips", 12, "FOREIGN_KEY", "mode_id")],
    sketches.approx_distance_quantiles: [("BIKE", 1, 4, 4, 4), ("ONIBUS", 2, 3, 10, 10)],
}
#: Processing times, and a status that is always the same.
LEFT_OUT = ("credit_ts", "redeemed_ts", "status")


def plain(rows):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows]


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_the_expected_rows(spark, folder, job):
    assert sorted(plain(job(spark, folder).drop(*LEFT_OUT).collect()), key=repr) == sorted(EXPECTED[job], key=repr)


def test_listings_are_sorted(spark, folder):
    users = reports.list_users(spark, folder).select("user_id", "name", "balance").collect()
    assert plain(users) == [(1, "Ana", 25), (2, "Bia", 10), (3, "Caio", 0)]
    trips = reports.recent_trips(spark, folder).collect()
    assert [r.trip_id for r in trips] == [13, 10, 11, 14]
    assert plain(trips[:1]) == [(13, "Ana", "Mode 2", "Centro", "Praia", 4)]


def test_accepted_grants_keep_their_ids(spark, folder):
    assert plain(loads.load_credit_grants(spark, folder).select("credit_id", "user_id", "amount").collect()) == [(7, 1, 3)]


def test_estimated_travellers_are_close(spark, folder):
    got = {r.mode_type: r.members_estimate for r in sketches.approx_distinct_travellers(spark, folder).collect()}
    assert got == pytest.approx({"BIKE": 1, "ONIBUS": 2}, rel=0.02)


def test_retention_counts_members_by_month_since_they_joined(spark, write_feeds):
    joined = lambda i, when: member(i, f"Member {i}") | {"registered_ts": when}
    folder = write_feeds(
        members=[joined(1, datetime(2024, 1, 31, 23)), joined(2, datetime(2024, 1, 1)), joined(3, datetime(2024, 1, 9)), joined(4, datetime(2024, 2, 1))],
        transport_modes=[mode(1, "ONIBUS", "0.1000", "2.00")],
        trips=[trip(i, i, user, 1, "3.000", status, ts) for i, (user, status, ts) in enumerate([
            (1, "CONFIRMADA", datetime(2024, 2, 1)), (1, "CANCELADA", datetime(2024, 2, 29)), (2, "PENDENTE", datetime(2024, 2, 3)),
            (2, "CONFIRMADA", datetime(2025, 1, 1)), (1, "CONFIRMADA", datetime(2023, 12, 31)), (4, "CONFIRMADA", datetime(2024, 2, 1))])])
    jan, feb = date(2024, 1, 1), date(2024, 2, 1)
    assert sorted(map(tuple, reports.member_retention(spark, folder).collect())) == [(jan, 1, 3, 2), (jan, 12, 3, 1), (feb, 0, 1, 1)]
