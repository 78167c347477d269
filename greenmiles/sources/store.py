"""A folder of ledger tables that runs add to, each run as one commit.

Parquet has no multi-table commit.  So each run writes its tables to folders of
its own, ``<table>/run=N``; these are checked, and only then is the run recorded
in the commit log.  A record is one small JSON file, ``_log/N.json``, with all a
reader needs: which runs each table is made of, the last id of each numbered
table, and which jobs are done.  Readers take the newest record, so they never
see a half-written run, nor one that breaks a rule.

A run belongs to a job, which names what it did with which delivery.  A job
that is done is not done again.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greenmiles.operators.ordering import new_folder
from greenmiles.schema import LEDGER_COLUMNS, LEDGER_IDS, LEDGER_RULES


class BrokenRule(ValueError):
    """A run would store rows that the ledger does not allow."""


@dataclass(frozen=True)
class LedgerState:
    """The ledger as one commit left it; later runs do not change it."""

    spark: SparkSession
    root: str
    record: dict

    @property
    def number(self) -> int:
        """The number of the last run, 0 for an empty ledger."""
        return self.record["number"]

    def holds(self, table: str) -> bool:
        return table in self.record["tables"]

    def last_id(self, table: str) -> int:
        return self.record["last_ids"].get(table, 0)

    def run_of(self, job: str, delivery: str = "", position: int = 0) -> Run | None:
        """The run that did ``job`` with a delivery, up to ``position`` for a job that advances."""
        for done in self.record["done"]:
            if (done["job"], done["delivery"]) == (job, delivery) and done["position"] >= position:
                return Run(self, done["run"])
        return None

    def position(self, job: str) -> int | None:
        """How far a job that advances has come."""
        return max((done["position"] for done in self.record["done"] if done["job"] == job), default=None)

    def read(self, table: str, run: int | None = None) -> DataFrame:
        """All rows of a table, or those that one run wrote."""
        if not self.holds(table):
            return self.spark.createDataFrame([], LEDGER_COLUMNS[table])
        entry = self.record["tables"][table]
        runs = entry["runs"] if run is None else [run]
        return self.spark.read.schema(StructType.fromJson(json.loads(entry["schema"]))).parquet(
            *[f"{self.root}/{table}/run={n}" for n in runs])


@dataclass(frozen=True)
class Run:
    """A committed run, with the ledger it left."""

    state: LedgerState
    number: int

    def rows(self, table: str) -> DataFrame:
        """The rows that the run wrote to a table."""
        return self.state.read(table, run=self.number)


def _joined(entry: dict | None, schema: StructType) -> str:
    """The columns that a table has had so far and those of a new run."""
    fields = {f["name"]: f for f in json.loads(entry["schema"])["fields"]} if entry else {}
    return json.dumps({"type": "struct", "fields": list((fields | {f["name"]: f for f in schema.jsonValue()["fields"]}).values())})


class LedgerStore:
    """Ledger tables and their commit log under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> LedgerStore:
        """The ledger under ``root``, or a new one that goes when the application ends."""
        return cls(spark, root or new_folder(spark, "ledger"))

    def _files(self, path: str):
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def state(self, number: int | None = None) -> LedgerState:
        """The ledger as the newest commit left it, or as run ``number`` did (0: before the first)."""
        fs, log = self._files(f"{self.root}/_log")
        names = [f.getPath().getName() for f in fs.listStatus(log)] if fs.exists(log) else []
        newest = max((n for n in names if n.endswith(".json")), default=None) if number is None else f"{number:010d}.json" if number else None
        if newest is None:
            return LedgerState(self.spark, self.root, {"number": 0, "tables": {}, "last_ids": {}, "done": []})
        stream = fs.open(self._files(f"{self.root}/_log/{newest}")[1])
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return LedgerState(self.spark, self.root, json.loads(text))

    def read(self, table: str) -> DataFrame:
        """All rows of a table as of now."""
        return self.state().read(table)

    def write(self, job: str, tables: dict[str, DataFrame], replace: Iterable[str] = (), delivery: str = "",
              position: int = 0, anew: bool = False) -> Run:
        """Write the tables of one run, check them, and commit.

        Rows are added to what a table holds, except for tables in ``replace``, which
        then consist of this run alone.  A job that is done with this delivery is left as
        it is; with ``anew`` only the job's last delivery counts as done from now on.
        Raises :class:`BrokenRule`, and leaves the ledger unchanged, if a row breaks one
        of the rules in ``LEDGER_RULES``.
        """
        before = self.state()
        done = before.run_of(job, delivery, position)
        if done:
            return done
        number = before.number + 1
        written = {name: f"{self.root}/{name}/run={number}" for name in tables}
        with ThreadPoolExecutor(4) as writers:
            list(writers.map(lambda name: tables[name].write.mode("overwrite").option("compression", "zstd").parquet(written[name]), tables))
        found = self._inspected({name: self.spark.read.schema(tables[name].schema).parquet(path) for name, path in written.items()})
        broken = {name: rows for name, (_, rows) in found.items() if rows}
        if broken:
            for path in written.values():
                fs, folder = self._files(path)
                fs.delete(folder, True)
            raise BrokenRule(f"{job}: rows that break a rule: {broken}")
        held = {name: {"runs": [*([] if name in replace else before.record["tables"].get(name, {"runs": []})["runs"]), number],
                       "schema": _joined(before.record["tables"].get(name), rows.schema)} for name, rows in tables.items()}
        last = {name: max(top or 0, before.last_id(name)) for name, (top, _) in found.items() if name in LEDGER_IDS}
        record = {
            "number": number, "tables": before.record["tables"] | held, "last_ids": before.record["last_ids"] | last,
            "done": [d for d in before.record["done"] if d["job"] != job or not anew and d["delivery"] != delivery]
            + [{"job": job, "delivery": delivery, "position": position, "run": number}],
        }
        self._commit(record)
        return Run(LedgerState(self.spark, self.root, record), number)

    def _inspected(self, tables: dict[str, DataFrame]) -> dict[str, tuple[int | None, int]]:
        """The largest id and the number of rows that break a rule, for each table that has either."""
        checks = [
            rows.agg(F.lit(name).alias("name"), F.max(LEDGER_IDS.get(name, F.lit(None))).cast("long").alias("top"),
                     F.count_if(~F.coalesce(F.expr(LEDGER_RULES.get(name, "true")), F.lit(False))).alias("broken"))
            for name, rows in tables.items() if name in LEDGER_IDS or name in LEDGER_RULES]
        return {r.name: (r.top, r.broken) for r in reduce(DataFrame.unionByName, checks).collect()} if checks else {}

    def _commit(self, record: dict) -> None:
        """Put the record in place in one step, under a number that no other run has taken."""
        name = f"{self.root}/_log/{record['number']:010d}"
        fs, draft = self._files(f"{name}.draft")
        _, final = self._files(f"{name}.json")
        stream = fs.create(draft, True)
        try:
            stream.write(bytearray(json.dumps(record).encode()))
        finally:
            stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"run {record['number']} of {self.root} was committed by another writer")
