"""Declared schemas of the raw feeds and the storage rules of the ledger tables.

The raw feeds arrive as delivered by the mobile app and the back office; the
ledger stores only rows that satisfy the rules below.  Everything that must
match the business rules exactly (value lists, byte limits, numeric bounds)
is stated here once and imported by the operators.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# Raw feeds, exactly as delivered (column names and types of the feed documentation).
RAW_FEEDS: dict[str, StructType] = {
    "members": _struct(
        ("member_id", LongType()),
        ("name", StringType()),
        ("email", StringType()),
        ("tax_id", StringType()),
        ("password_hash", StringType()),
        ("birth_date", DateType()),
        ("balance", DecimalType(10, 2)),
        ("registered_ts", TimestampNTZType()),
        ("active", StringType()),
    ),
    "transport_modes": _struct(
        ("mode_id", LongType()),
        ("name", StringType()),
        ("mode_type", StringType()),
        ("co2_kg_per_km", DecimalType(8, 4)),
        ("credits_per_km", DecimalType(6, 2)),
        ("active", StringType()),
    ),
    "reward_catalog": _struct(
        ("reward_id", LongType()),
        ("name", StringType()),
        ("description", StringType()),
        ("cost", DecimalType(10, 2)),
        ("stock", IntegerType()),
        ("partner", StringType()),
        ("active", StringType()),
    ),
    "trips": _struct(
        ("trip_id", LongType()),
        ("user_id", LongType()),
        ("mode_id", LongType()),
        ("origin", StringType()),
        ("destination", StringType()),
        ("distance_km", DecimalType(10, 3)),
        ("trip_ts", TimestampNTZType()),
        ("status", StringType()),
        ("received_ts", TimestampNTZType()),
        ("seq", LongType()),
    ),
    "redemption_requests": _struct(
        ("seq", LongType()),
        ("request_ts", TimestampNTZType()),
        ("user_id", LongType()),
        ("reward_id", LongType()),
    ),
    "credit_grants": _struct(
        ("credit_id", LongType()),
        ("user_id", LongType()),
        ("trip_id", LongType()),
        ("amount", DecimalType(10, 2)),
        ("source", StringType()),
        ("credit_ts", TimestampNTZType()),
    ),
}

# Feeds that change stored catalogues while the ledger runs.
UPDATE_FEEDS: dict[str, StructType] = {
    "rate_changes": _struct(
        ("seq", LongType()),
        ("changed_ts", TimestampNTZType()),
        ("mode_id", LongType()),
        ("co2_kg_per_km", DecimalType(8, 4)),
        ("credits_per_km", DecimalType(6, 2)),
    ),
    "stock_deliveries": _struct(
        ("seq", LongType()),
        ("delivered_ts", TimestampNTZType()),
        ("reward_id", LongType()),
        ("units", IntegerType()),
    ),
}

# First column of each keyed feed: the id that identifies a row in reports.
FEED_KEYS: dict[str, str] = {
    "members": "member_id",
    "transport_modes": "mode_id",
    "reward_catalog": "reward_id",
    "trips": "trip_id",
    "credit_grants": "credit_id",
}

# Active flags: S is yes, N is no.
ACTIVE_FLAGS = ["S", "N"]
# Transport mode types: bus, metro, train, bicycle, scooter, light rail, car-pool.
MODE_TYPES = ["ONIBUS", "METRO", "TREM", "BIKE", "PATINETE", "VLT", "CARONA"]
# Trip status: confirmed, pending, cancelled.
TRIP_STATUSES = ["CONFIRMADA", "PENDENTE", "CANCELADA"]
CONFIRMED = "CONFIRMADA"
# Credit sources: trip, bonus, adjustment.
CREDIT_SOURCES = ["VIAGEM", "BONUS", "AJUSTE"]
TRIP_SOURCE = "VIAGEM"
# Redemption statuses: completed, pending, cancelled (only completed is ever written).
REDEMPTION_STATUSES = ["CONCLUIDO", "PENDENTE", "CANCELADO"]
REDEMPTION_DONE = "CONCLUIDO"
# Usage-history actions written by accrual and by redemption.
ACTION_TRIP = "VIAGEM"
ACTION_REDEMPTION = "RESGATE"

# Which coded columns take which value list, per raw feed.
ENUM_RULES: dict[str, dict[str, list[str]]] = {
    "members": {"active": ACTIVE_FLAGS},
    "transport_modes": {"mode_type": MODE_TYPES, "active": ACTIVE_FLAGS},
    "reward_catalog": {"active": ACTIVE_FLAGS},
    "trips": {"status": TRIP_STATUSES},
    "credit_grants": {"source": CREDIT_SOURCES},
}

# Storage limits of text columns, in UTF-8 bytes.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "members": {"name": 120, "email": 150, "tax_id": 11, "password_hash": 255, "active": 1},
    "transport_modes": {"name": 60, "mode_type": 30, "active": 1},
    "reward_catalog": {"name": 120, "description": 400, "partner": 120, "active": 1},
    "trips": {"origin": 120, "destination": 120, "status": 15},
}

# Columns the ledger requires (NOT NULL), per raw feed.
REQUIRED: dict[str, list[str]] = {
    "members": [f.name for f in RAW_FEEDS["members"].fields],
    "transport_modes": [f.name for f in RAW_FEEDS["transport_modes"].fields],
    "reward_catalog": ["reward_id", "name", "cost", "stock", "active"],
    "trips": [
        "trip_id", "user_id", "mode_id", "origin", "destination",
        "distance_km", "trip_ts", "status",
    ],
    "credit_grants": ["credit_id", "user_id", "amount", "source", "credit_ts"],
}

# Largest values the ledger's decimal columns hold.
MAX_BALANCE = Decimal("99999999.99")      # decimal(10,2)
MAX_CO2 = Decimal("999999.9999")          # decimal(10,4)
MAX_DISTANCE = Decimal("999999.99")       # decimal(8,2)
MAX_STOCK = 999999                        # number(6)
MAX_BALANCE_CENTS = 9_999_999_999

# Ledger column defaults, applied to columns a feed omits (never to explicit NULLs).
# The value "now" stands for the batch's processing time.
DEFAULTS: dict[str, dict[str, object]] = {
    "members": {"balance": Decimal("0.00"), "registered_ts": "now", "active": "S"},
    "transport_modes": {"credits_per_km": Decimal("1.00"), "active": "S"},
    "trips": {"trip_ts": "now", "status": CONFIRMED},
    "credit_grants": {"source": TRIP_SOURCE, "credit_ts": "now"},
    "reward_catalog": {"stock": 0, "active": "S"},
    "redemptions": {"redeemed_ts": "now", "status": REDEMPTION_DONE},
    "emissions": {"computed_ts": "now"},
    "history": {"action_ts": "now"},
}

# Tables whose rows are numbered, and what every stored row must satisfy.
LEDGER_IDS = {"emissions": "emission_id", "credits": "credit_id", "redemptions": "redemption_id", "history": "history_id"}
LEDGER_RULES = {
    "users": f"balance BETWEEN 0 AND {MAX_BALANCE}",
    "rewards": f"stock BETWEEN 0 AND {MAX_STOCK}",
    "credits": "amount > 0",
    "redemptions": "credits_spent > 0",
    "emissions": "co2_avoided_kg >= 0",
}

# Columns of ledger tables that a run may find without any row.
LEDGER_COLUMNS = {
    "users": "user_id long, name string, email string, tax_id string, password_hash string, birth_date date, balance decimal(10,2), "
             "registered_ts timestamp_ntz, active string",
    "rewards": "reward_id long, name string, description string, cost decimal(10,2), stock int, partner string, active string",
    "trips": "trip_id long, user_id long, mode_id long, origin string, destination string, distance_km decimal(8,2), "
             "trip_ts timestamp_ntz, status string",
    "emissions": "emission_id long, trip_id long, co2_avoided_kg decimal(10,4), computed_ts timestamp_ntz, seq long",
    "credits": "credit_id long, user_id long, trip_id long, amount decimal(10,2), source string, credit_ts timestamp_ntz, seq long",
    "redemptions": "redemption_id long, seq long, user_id long, reward_id long, credits_spent decimal(10,2), status string, "
                   "redeemed_ts timestamp_ntz",
    "history": "history_id long, seq long, user_id long, action string, description string, action_ts timestamp_ntz",
    "rejects_trips": "seq long, occurrence int, trip_id long, reason string",
    "rejects_redemption_requests": "seq long, user_id long, reward_id long, outcome string",
}

# Stored ledger tables.
USERS = StructType([
    StructField("user_id", LongType(), False),
    StructField("name", StringType(), False),
    StructField("email", StringType(), False),
    StructField("tax_id", StringType(), False),
    StructField("password_hash", StringType(), False),
    StructField("birth_date", DateType(), False),
    StructField("balance", DecimalType(10, 2), False),
    StructField("registered_ts", TimestampNTZType(), False),
    StructField("active", StringType(), False),
])
