"""Shared fixtures: one local Spark session and helpers to write small feeds."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from greenmiles.schema import RAW_FEEDS

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("greenmiles-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def member(mid, name, email=None, tax=None, balance="0.00", active="S"):
    # Names, e-mails, tax ids and password hashes are made up for the tests.
    return {
        "member_id": mid, "name": name, "email": email or f"m{mid}@mail.example.org",
        "tax_id": tax or f"{mid:011d}", "password_hash": "a" * 64, "birth_date": date(1990, 1, 1),
        "balance": Decimal(balance), "registered_ts": datetime(2024, 1, 1), "active": active,
    }


def mode(mid, mode_type, co2, credits, name=None, active="S"):
    return {
        "mode_id": mid, "name": name or f"Mode {mid}", "mode_type": mode_type,
        "co2_kg_per_km": Decimal(co2), "credits_per_km": Decimal(credits), "active": active,
    }


def reward(rid, cost, stock, active="S", name=None):
    return {
        "reward_id": rid, "name": name or f"Reward {rid}", "description": None, "cost": Decimal(cost),
        "stock": stock, "partner": None, "active": active,
    }


def trip(seq, tid, uid, mid, km, status="CONFIRMADA", ts=datetime(2025, 3, 1, 8, 0)):
    return {
        "trip_id": tid, "user_id": uid, "mode_id": mid, "origin": "Centro", "destination": "Porto",
        "distance_km": Decimal(km), "trip_ts": ts, "status": status,
        "received_ts": datetime(2025, 3, 1, 9, 0), "seq": seq,
    }


def request(seq, uid, rid):
    return {"seq": seq, "request_ts": datetime(2025, 4, 1, 10, 0), "user_id": uid, "reward_id": rid}


def grant(cid, uid, amount, source="BONUS", tid=None):
    return {"credit_id": cid, "user_id": uid, "trip_id": tid, "amount": Decimal(amount), "source": source,
            "credit_ts": datetime(2025, 5, 1)}


def save_feeds(spark, folder, **tables):
    """Write small feeds (lists of dicts; those not given are empty) as a raw-feed folder and return its path."""
    for name, schema in RAW_FEEDS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
        df.coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture
def write_feeds(spark, tmp_path):
    """:func:`save_feeds` into a folder of the test."""
    return partial(save_feeds, spark, tmp_path / "feeds")
