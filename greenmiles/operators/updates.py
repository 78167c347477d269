"""Feeds that change the stored catalogues between trips and requests: new
rates of transport modes, and deliveries of reward stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenmiles.operators.loading import Loaded, first_failing
from greenmiles.operators.settlement import NEVER, UNLIMITED


def mode_versions(raw: DataFrame, modes: DataFrame) -> Loaded:
    """Every version of each mode's rates, with the ``seq`` range it is in force.

    Version 0 holds the stored rates; each valid change, in ``seq`` order, starts
    the next one and replaces both rates.  A change is refused for an unknown mode
    or a rate that is missing or negative.  Identical rows count once.
    """
    known = modes.select(F.col("mode_id").alias("_mode"), "name", "mode_type", "active")
    changes = raw.distinct()
    rates = ["co2_kg_per_km", "credits_per_km"]
    judged = changes.join(known, changes["mode_id"] == known["_mode"], "left").withColumn("reason", first_failing([
        ("UNKNOWN_MODE", F.col("_mode").isNull()),
        ("BAD_RATE", F.least(*[F.coalesce(F.col(r), F.lit(-1)) for r in rates]) < 0),
    ]))
    columns = [*modes.columns, "from_seq"]
    starts = modes.withColumn("from_seq", F.lit(NEVER).cast("long")).select(columns).unionByName(
        judged.filter(F.col("reason").isNull()).withColumnRenamed("seq", "from_seq").select(columns))
    in_order = Window.partitionBy("mode_id").orderBy("from_seq")
    versions = starts.withColumn("version", F.row_number().over(in_order) - 1).withColumn(
        "until_seq", F.coalesce(F.lead("from_seq").over(in_order), F.lit(UNLIMITED)).cast("long"))
    return Loaded(stored=versions, rejects=judged.filter(F.col("reason").isNotNull()).select(*raw.columns, "reason"))


def stock_deliveries(raw: DataFrame, rewards: DataFrame) -> Loaded:
    """Deliveries that name a stored reward and bring at least one unit; identical rows count once.

    Whether the units still fit into the stock shows only in the settlement.
    """
    known = rewards.select(F.col("reward_id").alias("_reward"))
    rows = raw.distinct()
    judged = rows.join(known, rows["reward_id"] == known["_reward"], "left").withColumn("reason", first_failing([
        ("UNKNOWN_REWARD", F.col("_reward").isNull()),
        ("BAD_UNITS", F.coalesce(F.col("units"), F.lit(0)) <= 0),
    ])).select(*raw.columns, "reason")
    return Loaded(stored=judged.filter(F.col("reason").isNull()).drop("reason"), rejects=judged.filter(F.col("reason").isNotNull()))
