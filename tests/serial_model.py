"""A plain-Python model of the ledger that handles one row at a time.

It is deliberately naive -- dictionaries, sets and a single loop in arrival
order -- so that it can serve as the brute-force reference for the Spark
operators, whose answers must be identical.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

MAX_BAL = Decimal("99999999.99")
MAX_CO2 = Decimal("999999.9999")
MAX_DIST = Decimal("999999.99")
STATUSES = ("CONFIRMADA", "PENDENTE", "CANCELADA")
MODE_TYPES = ("ONIBUS", "METRO", "TREM", "BIKE", "PATINETE", "VLT", "CARONA")


def _r(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _text(v):
    v = _none(v)
    return None if v == "" else v


def _blen(v) -> int:
    return len(v.encode("utf-8"))


def _rows(df: pd.DataFrame) -> list[dict]:
    return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]


def _distinct(rows: list[dict]) -> tuple[list[dict], dict]:
    seen: dict[tuple, int] = {}
    out = []
    for r in rows:
        key = tuple((k, r[k]) for k in sorted(r))
        if key not in seen:
            seen[key] = 0
            out.append(r)
        seen[key] += 1
    return out, seen


def _like_email(e: str) -> bool:
    at = e.find("@")
    return at >= 0 and "." in e[at + 1:]


def load_members(df: pd.DataFrame) -> dict[int, dict]:
    rows, _ = _distinct(_rows(df))
    versions: dict = {}
    for r in rows:
        versions[r["member_id"]] = versions.get(r["member_id"], 0) + 1
    valid = []
    for r in rows:
        r = dict(r)
        for c in ("name", "email", "tax_id", "password_hash", "active"):
            r[c] = _text(r[c])
        if any(r[c] is None for c in r):
            continue
        if versions[r["member_id"]] > 1:
            continue
        if _blen(r["name"]) > 120 or _blen(r["email"]) > 150 or _blen(r["password_hash"]) > 255:
            continue
        if _blen(r["tax_id"]) > 11 or _blen(r["active"]) > 1:
            continue
        if not _like_email(r["email"]) or r["balance"] < 0 or r["active"] not in ("S", "N"):
            continue
        r["tax_id"] = r["tax_id"] + " " * (11 - _blen(r["tax_id"]))
        valid.append(r)
    users, emails, taxes = {}, set(), set()
    for r in sorted(valid, key=lambda x: x["member_id"]):
        if r["email"] in emails or r["tax_id"] in taxes:
            continue
        emails.add(r["email"])
        taxes.add(r["tax_id"])
        users[r["member_id"]] = r
    return users


def _load_named(df: pd.DataFrame, key: str, check) -> dict[int, dict]:
    rows, _ = _distinct(_rows(df))
    versions: dict = {}
    for r in rows:
        versions[r[key]] = versions.get(r[key], 0) + 1
    valid = []
    for r in rows:
        r = {k: (_text(v) if isinstance(v, str) else v) for k, v in r.items()}
        if r[key] is None or versions[r[key]] > 1 or not check(r):
            continue
        valid.append(r)
    out, names = {}, set()
    for r in sorted(valid, key=lambda x: x[key]):
        if r["name"] in names:
            continue
        names.add(r["name"])
        out[r[key]] = r
    return out


def load_modes(df: pd.DataFrame) -> dict[int, dict]:
    def ok(r):
        return (
            all(r[c] is not None for c in r)
            and _blen(r["name"]) <= 60
            and r["mode_type"] in MODE_TYPES
            and r["active"] in ("S", "N")
            and r["co2_kg_per_km"] >= 0
            and r["credits_per_km"] >= 0
        )
    return _load_named(df, "mode_id", ok)


def load_rewards(df: pd.DataFrame) -> dict[int, dict]:
    def ok(r):
        if any(r[c] is None for c in ("reward_id", "name", "cost", "stock", "active")):
            return False
        if _blen(r["name"]) > 120 or (r["partner"] is not None and _blen(r["partner"]) > 120):
            return False
        if r["description"] is not None and _blen(r["description"]) > 400:
            return False
        return r["cost"] > 0 and 0 <= r["stock"] <= 999999 and r["active"] in ("S", "N")
    return _load_named(df, "reward_id", ok)


def run(trips: pd.DataFrame, requests: pd.DataFrame | None, users: dict, modes: dict, rewards: dict,
        order: str = "interleaved", accrue: bool = True, deliveries: pd.DataFrame | None = None,
        rate_changes: pd.DataFrame | None = None):
    """Replay trips (and requests, deliveries and rate changes) one at a time.

    Returns (trip_results, request_results, balances, stock): trip_results maps
    seq to (verdict, copies, row, co2, credits, version of the rates); request_results maps seq to
    (outcome, balance_after, stock_after, cost).
    """
    rows, counts = _distinct(_rows(trips))
    events = []
    for r in rows:
        key = tuple((k, r[k]) for k in sorted(r))
        events.append((0, r["seq"], 0, "trip", r, counts[key]))
    if requests is not None:
        phase = 1 if order == "trips_first" else 0
        for r in _rows(requests):
            events.append((phase, r["seq"], 1, "request", r, 1))
    for kind, feed in (("delivery", deliveries), ("rates", rate_changes)):
        if feed is not None:
            events += [(0, r["seq"], 0, kind, r, 1) for r in _distinct(_rows(feed))[0]]
    modes = {mid: m | {"version": 0} for mid, m in modes.items()}
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    balance = {uid: u["balance"] for uid, u in users.items()}
    stock = {rid: r["stock"] for rid, r in rewards.items()}
    stored: set = set()
    trip_out, req_out = {}, {}
    for _, seq, _, kind, r, copies in events:
        if kind == "trip":
            t = dict(r)
            for c in ("origin", "destination", "status"):
                t[c] = _text(t[c])
            dist = None if t["distance_km"] is None else _r(t["distance_km"], 2)
            co2 = credits = None
            if any(t[c] is None for c in ("trip_id", "user_id", "mode_id", "origin", "destination",
                                          "distance_km", "trip_ts", "status")):
                v = "MISSING_VALUE"
            elif _blen(t["origin"]) > 120 or _blen(t["destination"]) > 120:
                v = "TOO_LONG"
            elif t["status"] not in STATUSES:
                v = "BAD_STATUS"
            elif dist <= 0 or dist > MAX_DIST:
                v = "BAD_DISTANCE"
            elif t["user_id"] not in users:
                v = "UNKNOWN_USER"
            elif t["mode_id"] not in modes:
                v = "UNKNOWN_MODE"
            elif t["trip_id"] in stored:
                v = "DUPLICATE_ID"
            elif t["status"] != "CONFIRMADA" or not accrue:
                v = "STORED"
            else:
                m = modes[t["mode_id"]]
                co2 = _r(dist * (m["co2_kg_per_km"] or Decimal(0)), 4)
                credits = _r(dist * m["credits_per_km"], 2)
                if credits <= 0:
                    v = "ZERO_CREDIT"
                elif co2 > MAX_CO2 or credits > MAX_BAL or balance[t["user_id"]] + credits > MAX_BAL:
                    v = "OVERFLOW"
                else:
                    v = "STORED"
                    balance[t["user_id"]] += credits
            if v == "STORED":
                stored.add(t["trip_id"])
            version = modes[t["mode_id"]]["version"] if t["mode_id"] in modes else None
            trip_out[seq] = (v, copies, t, co2, credits, version)
        elif kind == "delivery":
            units = r["units"] or 0
            if r["reward_id"] in stock and units > 0 and stock[r["reward_id"]] + units <= 999999:
                stock[r["reward_id"]] += int(units)
        elif kind == "rates":
            m, rates = modes.get(r["mode_id"]), (r["co2_kg_per_km"], r["credits_per_km"])
            if m and None not in rates and min(rates) >= 0:
                modes[r["mode_id"]] = m | {"co2_kg_per_km": rates[0], "credits_per_km": rates[1], "version": m["version"] + 1}
        else:
            rid, uid = r["reward_id"], r["user_id"]
            rw = rewards.get(rid)
            cost = rw["cost"] if rw else None
            if rw is None:
                o = "REWARD_NOT_FOUND"
            elif rw["active"] == "N":
                o = "REWARD_INACTIVE"
            elif stock[rid] <= 0:
                o = "OUT_OF_STOCK"
            elif uid not in users:
                o = "USER_NOT_FOUND"
            elif balance[uid] < cost:
                o = "INSUFFICIENT_BALANCE"
            else:
                o = "ACCEPTED"
                balance[uid] -= cost
                stock[rid] -= 1
            req_out[seq] = (o, balance.get(uid) if uid in users else None,
                            stock.get(rid) if rw else None, cost)
    return trip_out, req_out, balance, stock
