"""Each query with reference SQL returns the same rows in Spark and in DuckDB."""

from decimal import Decimal

import duckdb
import pytest

from conftest import DATA_DIR
from greenmiles.plans import accounts, integrity, loads
from greenmiles.plans.reference import reference_sql

FEEDS = ["members", "transport_modes", "reward_catalog", "trips", "redemption_requests", "credit_grants"]
JOBS = {
    "linked_accounts": accounts.linked_accounts,
    "typed_scan": loads.typed_scan,
    "conform_values": loads.conform_values,
    "load_transport_modes": loads.load_transport_modes,
    "load_reward_catalog": loads.load_reward_catalog,
    "not_null_violations": integrity.not_null_violations,
    "primary_key_violations": integrity.primary_key_violations,
    "unique_violations": integrity.unique_violations,
    "orphan_references": integrity.orphan_references,
    "enum_violations": integrity.enum_violations,
    "range_violations": integrity.range_violations,
    "email_format_violations": integrity.email_format_violations,
    "text_length_violations": integrity.text_length_violations,
}


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_reference_sql(spark, name, folder):
    path = DATA_DIR / folder
    if not path.exists():
        pytest.skip(f"{path} is absent")
    sql = reference_sql()[name]
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{path / (feed + '.parquet')}')")
    expected = con.execute(sql).fetchall()
    got = JOBS[name](spark, str(path))
    assert _rows(r for r in got.collect()) == _rows(expected)
