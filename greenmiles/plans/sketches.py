"""Approximate travel analytics, cheap enough for the full trip history.

* distinct travellers use mergeable HyperLogLog sketches (``hll_sketch_agg``),
  so monthly sketches could be stored and combined later;
* distance quantiles use Spark's Greenwald-Khanna ``percentile_approx``, which
  returns values that occur in the data;
* heavy routes are counted exactly with a partial aggregate, and those at or above
  the share threshold survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles.functions import month_start
from greenmiles.operators.ordering import with_totals
from greenmiles.plans.ledger import TRIPS_ONLY, Ledger

# log2 of the HLL sketch size: 2^14 registers, about 0.8% relative error.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most trips / 10000.
QUANTILE_ACCURACY = 10_000


def _travel(spark: SparkSession, folder: str) -> Ledger:
    return Ledger.from_folder(spark, folder, TRIPS_ONLY)


def approx_distinct_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct travelling members per mode type and month."""
    accrued = _travel(spark, folder).accrued_trips
    return accrued.groupBy("mode_type", month_start("trip_ts").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("double").alias("members_estimate")
    )


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile trip distance per mode type (accrued trips)."""
    accrued = _travel(spark, folder).accrued_trips
    q = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return accrued.groupBy("mode_type").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "mode_type", "trips",
        F.col("_q")[0].cast("double").alias("p50_km"),
        F.col("_q")[1].cast("double").alias("p90_km"),
        F.col("_q")[2].cast("double").alias("p99_km"),
    )


def approx_top_routes(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Routes holding at least ``share`` of all stored trips, with their counts."""
    trips = _travel(spark, folder).stored_trips.select("origin", "destination")
    total = trips.agg(F.count(F.lit(1)).alias("_n"))
    routes = trips.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("_c"))
    return (
        with_totals(routes, total)
        .filter(F.col("_c") >= F.lit(share) * F.col("_n"))
        .select("origin", "destination", F.col("_c").cast("double").alias("trips_estimate"))
    )
