"""Accounts are grouped by shared e-mails and tax ids, over chains of any length."""

import random

from conftest import member

from greenmiles.operators.links import linked_groups
from greenmiles.plans.accounts import linked_accounts


def test_accounts_of_one_person(spark, write_feeds):
    # Names, e-mails and tax ids are made up for the test.
    rows = [
        member(9, "Ana", email="Ana@Mail.org "), member(4, "Ana", email=" ana@mail.org", tax="012.345-6"),
        member(7, "A.", tax="123456"), member(7, "A.", tax="123456"), member(7, "A.", email="other@mail.org", tax="5"),
        member(12, "Bia", email="OTHER@mail.org"), member(1, "Caio"), member(2, "Dora", tax="000"), member(3, "Eva", tax="-"),
        member(5, "No mail", email=" ", tax="0"), member(6, "No mail", email="  ", tax="x"),
        member(20, "Equal digits", email="77", tax="88"), member(21, "Other kind", email="88", tax="99"),
    ]
    folder = write_feeds(members=rows)
    assert sorted(map(tuple, linked_accounts(spark, folder).collect())) == [(i, 4, 4) for i in (4, 7, 9, 12)]


def test_no_members_no_groups(spark, write_feeds):
    assert linked_accounts(spark, write_feeds()).count() == 0


def test_groups_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = [(i, f"chain{i + d}") for i in range(300) for d in (0, 1)] + [(i, "hot") for i in range(1000, 1400)]
    rows += [(rng.randrange(2000, 2300), f"v{rng.randrange(260)}") for _ in range(320)] + [(5000, None), (5001, None), (5002, "alone")]
    group = {i: i for i, _ in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    first = {}
    for i, value in rows:
        if value is not None:
            a, b = sorted((top(i), top(first.setdefault(value, i))))
            group[b] = a
    sizes = {}
    for i in group:
        sizes[top(i)] = sizes.get(top(i), 0) + 1
    want = sorted((i, top(i), sizes[top(i)]) for i in group if sizes[top(i)] > 1)
    assert sorted(map(tuple, linked_groups(spark.createDataFrame(rows, "id long, value string"), "id", "value").collect())) == want
