"""Groups of rows that shared values connect, directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmiles.operators.ordering import materialize


def linked_groups(holders: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """``id_col``, ``group_id`` (the smallest id of its group) and ``members`` of the group,
    for each id that shares a value with another one.

    Each round every id joins the one among its neighbours that comes first in a new
    random order, and hands its values over to it.  This removes a constant share of
    the ids on average, so the rounds grow with the logarithm of the longest chain.
    Holders of one value are never listed in pairs: a value that a third of all rows
    hold passes through a partial minimum.
    """
    held = materialize(holders.select(F.col(id_col).alias("id"), F.col(value_col).alias("value")).dropna().distinct())
    joins: list[DataFrame] = []
    while True:
        order = F.struct(F.xxhash64("id", F.lit(len(joins))), "id")
        shared = held.groupBy("value").agg(F.min(order).alias("first"), F.min("id").alias("low"), F.max("id").alias("high"))
        held = held.join(shared.filter("low < high").select("value", "first"), on="value")
        joined = materialize(held.groupBy("id").agg(F.min("first").getField("id").alias("into")))
        if joined.isEmpty():
            break
        joins.append(joined)
        held = materialize(held.join(joined, on="id").select(F.col("into").alias("id"), "value").distinct())
    groups = joined.select("id", F.col("into").alias("top"))
    for joined in reversed(joins):
        above = groups.select(F.col("id").alias("into"), "top")
        groups = joined.join(above, on="into", how="left").select("id", F.coalesce("top", "into").alias("top"))
    groups = materialize(groups)
    sizes = groups.groupBy("top").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, on="top").select(F.col("id").alias(id_col), "group_id", "members")
