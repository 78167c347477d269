"""Rules the seed does not exercise, each on a few hand-built rows."""

from decimal import Decimal

from conftest import grant, member, mode, request, reward, trip
from greenmiles.plans import accrual, integrity, loads, redemption, reports

D = Decimal


def test_refused_request_spends_nothing(spark, write_feeds):
    # balance 60; requests costing 80, 50, 10 -> refused, accepted, accepted
    folder = write_feeds(
        members=[member(1, "Ana", balance="60.00")],
        reward_catalog=[reward(1, "80", 10), reward(2, "50", 10), reward(3, "10", 10)],
        redemption_requests=[request(1, 1, 1), request(2, 1, 2), request(3, 1, 3)],
    )
    rows = {r.seq: (r.outcome, r.balance_after) for r in redemption.settle_requests(spark, folder).collect()}
    assert rows == {1: ("INSUFFICIENT_BALANCE", D("60.00")), 2: ("ACCEPTED", D("10.00")),
                    3: ("ACCEPTED", D("0.00"))}


def test_members_compete_for_the_last_unit(spark, write_feeds):
    # X, Y, Z hold 50 each; P and Q cost 50 with stock 1; requests X-P, Y-P, Y-Q, Z-Q
    folder = write_feeds(
        members=[member(1, "X", balance="50"), member(2, "Y", balance="50"), member(3, "Z", balance="50")],
        reward_catalog=[reward(1, "50", 1), reward(2, "50", 1)],
        redemption_requests=[request(1, 1, 1), request(2, 2, 1), request(3, 2, 2), request(4, 3, 2)],
    )
    rows = {r.seq: r.outcome for r in redemption.settle_requests(spark, folder).collect()}
    assert rows == {1: "ACCEPTED", 2: "OUT_OF_STOCK", 3: "ACCEPTED", 4: "OUT_OF_STOCK"}
    points = {r.reward_id: (r.last_unit_seq, r.first_refused_seq)
              for r in redemption.reward_sellout_points(spark, folder).collect()}
    assert points == {1: (1, 2), 2: (3, 4)}


def test_credit_earlier_in_arrival_order_can_be_spent(spark, write_feeds):
    # balance 0; request for 50, trip worth 50, request for 50 -> refused, accepted
    folder = write_feeds(
        members=[member(1, "Ana")],
        transport_modes=[mode(1, "BIKE", "0.1000", "5")],
        reward_catalog=[reward(1, "50", 10)],
        trips=[trip(2, 10, 1, 1, "10.0")],
        redemption_requests=[request(1, 1, 1), request(3, 1, 1)],
    )
    rows = {r.seq: r.outcome for r in redemption.settle_requests(spark, folder).collect()}
    assert rows == {1: "INSUFFICIENT_BALANCE", 3: "ACCEPTED"}


def test_balance_ceiling_rejects_only_the_overflowing_trip(spark, write_feeds):
    # balance 99999990.00, then trips worth 20 and 5 -> rejected, accepted
    folder = write_feeds(
        members=[member(1, "Rich", balance="99999990.00")],
        transport_modes=[mode(1, "BIKE", "0.1000", "1")],
        trips=[trip(1, 1, 1, 1, "20.00"), trip(2, 2, 1, 1, "5.00")],
    )
    over = [(r.seq, r.balance_before) for r in accrual.balance_overflow_rejections(spark, folder).collect()]
    assert over == [(1, D("99999990.00"))]
    bal = accrual.balances_after_accrual(spark, folder).first()
    assert bal.balance == D("99999995.00")


def test_zero_credit_trip_is_refused_whole_and_resend_may_store(spark, write_feeds):
    # 0.01 km at 0.40 credits/km rounds to 0.00 (refused); at 0.50 it gives 0.01
    folder = write_feeds(
        members=[member(1, "Ana")],
        transport_modes=[mode(1, "BIKE", "0.1000", "0.40"), mode(2, "BIKE", "0.1000", "0.50", name="Other")],
        trips=[trip(1, 7, 1, 1, "0.01"), trip(2, 7, 1, 2, "0.01"), trip(3, 8, 1, 1, "0.004")],
    )
    rej = {r.seq: r.reason for r in accrual.trip_rejections(spark, folder).collect()}
    assert rej == {1: "ZERO_CREDIT", 3: "BAD_DISTANCE"}
    acc = {r.trip_id: r.credits for r in accrual.accrue_trips(spark, folder).collect()}
    assert acc == {7: D("0.01")}
    zero = [r.seq for r in accrual.zero_credit_trips(spark, folder).collect()]
    assert zero == [1]


def test_pending_trip_resent_as_confirmed_earns_nothing(spark, write_feeds):
    folder = write_feeds(
        members=[member(1, "Ana")],
        transport_modes=[mode(1, "BIKE", "0.1000", "2")],
        trips=[trip(1, 5, 1, 1, "3.0", status="PENDENTE"), trip(2, 5, 1, 1, "3.0")],
    )
    rej = {r.seq: r.reason for r in accrual.trip_rejections(spark, folder).collect()}
    assert rej == {2: "DUPLICATE_ID"}
    resent = accrual.resent_trips(spark, folder).first()
    assert (resent.arrivals, resent.stored_seq, resent.stored_status, resent.later_confirmed) == \
        (2, 1, "PENDENTE", True)


def test_copies_count_once_and_extra_copies_are_duplicates(spark, write_feeds):
    row = trip(1, 5, 1, 1, "3.0")
    folder = write_feeds(
        members=[member(1, "Ana")], transport_modes=[mode(1, "BIKE", "0.1000", "2")], trips=[row, row, row],
    )
    rej = sorted((r.seq, r.occurrence, r.reason) for r in accrual.trip_rejections(spark, folder).collect())
    assert rej == [(1, 1, "DUPLICATE_ID"), (1, 2, "DUPLICATE_ID")]
    assert accrual.accrue_trips(spark, folder).count() == 1


def test_unique_keys_settle_in_id_order(spark, write_feeds):
    # (email, tax id) rows (a, 1), (a, 2), (b, 2): accepted, rejected, accepted
    folder = write_feeds(members=[
        member(1, "A", email="a@x.io", tax="1"), member(2, "B", email="a@x.io", tax="2"),
        member(3, "C", email="b@x.io", tax="2"),
    ])
    assert sorted(r.user_id for r in loads.load_members(spark, folder).collect()) == [1, 3]


def test_email_pattern(spark, write_feeds):
    # '@.' is valid, 'a.b@c' is not
    folder = write_feeds(members=[member(1, "A", email="@."), member(2, "B", email="a.b@c")])
    assert [r.member_id for r in integrity.email_format_violations(spark, folder).collect()] == [2]
    assert [r.user_id for r in loads.load_members(spark, folder).collect()] == [1]


def test_grant_raises_lifetime_credits_not_balance(spark, write_feeds):
    folder = write_feeds(members=[member(1, "Ana")], credit_grants=[grant(1, 1, "10.00")])
    row = reports.user_balances(spark, folder).first()
    assert (row.balance, row.total_earned) == (D("0.00"), D("10.00"))


def test_mean_balance_is_not_rounded(spark, write_feeds):
    people = [member(i, f"P{i}", balance="1.00") for i in range(1, 300)] + [member(300, "Low", balance="0.99")]
    folder = write_feeds(members=people)
    assert reports.above_average_balances(spark, folder).count() == 299


def test_inactive_members_and_modes_still_earn(spark, write_feeds):
    folder = write_feeds(
        members=[member(1, "Ana", active="N")],
        transport_modes=[mode(1, "BIKE", "0.1000", "2", active="N")],
        trips=[trip(1, 1, 1, 1, "3.0")],
    )
    row = reports.inactive_member_activity(spark, folder).first()
    assert (row.trips_accrued, row.credits_earned) == (1, D("6.00"))
