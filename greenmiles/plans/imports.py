"""Entries that another system wrote, brought into a ledger.

Redemptions, CO2 emissions and usage history name members, rewards and trips.
An imported entry must name stored ones, so its keys are looked up in the
ledger.  A look-up reads one column of the stored table and keeps the values
that the delivery asks for; a small delivery is broadcast to the scan, and a large
table is then neither shuffled nor sorted for it.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenmiles import schema as S
from greenmiles.functions import blank_to_null, byte_length
from greenmiles.operators.loading import Loaded, any_null, first_claims, first_failing, with_copies, with_versions
from greenmiles.operators.ordering import assign_ids, materialize
from greenmiles.sources.store import LedgerState, LedgerStore, Run

#: Stored tables that the columns of an entry refer to.
PARENTS = {
    "redemptions": {"user_id": "users", "reward_id": "rewards"},
    "emissions": {"trip_id": "trips"},
    "history": {"user_id": "users"},
}

#: Columns that an entry must fill, besides its id and those above, and the text columns among all.
VALUES = {
    "redemptions": ["credits_spent", "status", "redeemed_ts"],
    "emissions": ["co2_avoided_kg", "computed_ts"],
    "history": ["action", "action_ts"],
}
TEXTS = {"redemptions": ["status"], "emissions": [], "history": ["action", "description"]}


def _value_rules(table: str) -> list[tuple[str, Column]]:
    """The rules on the values of an entry, each with the condition that breaks it."""
    return {
        "redemptions": [("RANGE", F.col("credits_spent") <= 0), ("ENUM", ~F.col("status").isin(S.REDEMPTION_STATUSES))],
        "emissions": [("RANGE", F.col("co2_avoided_kg") < 0)],
        "history": [("LENGTH", (byte_length("action") > 60) | (F.coalesce(byte_length("description"), F.lit(0)) > 400))],
    }[table]


def stored_keys(rows: DataFrame, column: str, stored: DataFrame) -> DataFrame:
    """The values of ``column`` in ``rows`` that the same column of ``stored`` holds, each once."""
    wanted = rows.filter(F.col(column).isNotNull()).select(column).distinct()
    return stored.select(column).join(wanted, on=column, how="left_semi").distinct()


def check_entries(state: LedgerState, table: str, entries: DataFrame) -> Loaded:
    """Check entries for ``table`` against the ledger.

    ``entries`` has the table's columns, but for ``seq``, with the ids of the
    system it comes from.  Valid: every column present but the description of a
    history entry; one version per id, which no earlier import brought; values that
    the table allows; members, rewards and trips that are stored.  A trip has one
    emission: an entry is refused if its trip has one, stored or with a smaller id.
    Identical rows count once.

    Stored rows are numbered after the last entry of the table, in the order of
    their old ids, which they keep as ``imported_id``.
    """
    key, parents = S.LEDGER_IDS[table], PARENTS[table]
    columns = [c for c in (f.split()[0] for f in S.LEDGER_COLUMNS[table].split(", ")) if c != "seq"]
    stored = state.read(table)
    rows = entries.select(*[blank_to_null(c).alias(c) if c in TEXTS[table] else c for c in columns])
    rows = checked = materialize(with_versions(with_copies(rows), key))
    for column, parent in parents.items():
        known = stored_keys(rows, column, state.read(parent)).withColumn(f"_known_{column}", F.lit(True))
        checked = checked.join(known, on=column, how="left")
    rules = [
        ("NOT_NULL", any_null([key, *parents, *VALUES[table]])),
        ("PRIMARY_KEY", F.col("versions") > 1),
        *_value_rules(table),
        ("FOREIGN_KEY", any_null([f"_known_{column}" for column in parents])),
    ]
    if "imported_id" in stored.columns:
        imported = stored_keys(rows.select(F.col(key).alias("imported_id")), "imported_id", stored)
        checked = checked.join(imported.select(F.col("imported_id").alias(key), F.lit(True).alias("_imported")), on=key, how="left")
        rules.insert(2, ("PRIMARY_KEY", F.col("_imported")))
    if table == "emissions":
        rated = stored_keys(rows, "trip_id", stored).withColumn("_rated", F.lit(True))
        checked = checked.join(rated, on="trip_id", how="left")
        rules.append(("UNIQUE", F.col("_rated")))
    checked = materialize(checked.select(*columns, "copies", first_failing(rules).alias("rule")))
    if table == "emissions":
        first = first_claims(checked.filter("rule IS NULL"), key, ["trip_id"]).withColumn("_first", F.lit(True))
        later = F.col("rule").isNull() & F.col("_first").isNull()
        checked = checked.join(first, on=key, how="left").withColumn("rule", F.when(later, F.lit("UNIQUE")).otherwise(F.col("rule"))).drop("_first")
    valid = checked.filter("rule IS NULL").select(*columns).withColumnRenamed(key, "imported_id")
    return Loaded(stored=assign_ids(valid, ["imported_id"], state.last_id(table), key), rejects=checked.filter("rule IS NOT NULL"))


def import_entries(store: LedgerStore, entries: Mapping[str, DataFrame], delivery: str) -> Run:
    """Add the valid ones of ``entries``, frames by table name, to the ledger; the others go to quarantine with their rule.

    All tables change in one commit.  Balances, stock and stored entries stay as they
    are, and a ``delivery`` that was imported before changes nothing.
    """
    state = store.state()
    done = state.run_of("import", delivery)
    if done:
        return done
    with ThreadPoolExecutor(len(PARENTS)) as checks:  # they do not depend on each other
        loaded = dict(zip(entries, checks.map(lambda table: check_entries(state, table, entries[table]), entries)))
    return store.write("import", {table: found.stored for table, found in loaded.items()}
                       | {f"rejects_{table}": found.rejects for table, found in loaded.items()}, delivery=delivery)


def imported_entries(run: Run, tables: list[str]) -> DataFrame:
    """What an import added: table, old id, and the member, reward or trip that each entry names."""
    def named(table: str) -> list[Column]:
        return [(F.col(c) if c in PARENTS[table] else F.lit(None)).cast("long").alias(c) for c in ("user_id", "reward_id", "trip_id")]

    return reduce(DataFrame.unionByName, [
        run.rows(table).select(F.lit(table).alias("table_name"), F.col("imported_id").alias("row_key"), *named(table)) for table in tables])
