"""Approximate answers and samples for quick looks at large tables.

Each keeps memory per task bounded: quantiles use Spark's mergeable
Greenwald-Khanna summaries (``percentile_approx``), distinct counts use
HyperLogLog++ (``approx_count_distinct``), top sellers a Misra-Gries summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.sketches import bernoulli_sample, heavy_hitters
from emporium.plans.analytics import delivered_orders, distinct_orders
from emporium.sources.tables import RawTables

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_delivery_quantiles(t: RawTables) -> DataFrame:
    """Median and 90th percentile of delivery days per customer state (rank error <= n/10,000)."""
    o = delivered_orders(t).join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    q = F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = o.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("customer_state", "orders",
                      F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def approx_distinct_buyers_by_state(t: RawTables) -> DataFrame:
    """Exact orders and approximately distinct buyers (about 1% standard error) per state."""
    people = t.customers.select("customer_id", "customer_unique_id", "customer_state")
    o = distinct_orders(t).select("order_id", "customer_id").join(people, "customer_id", "inner")
    return o.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("buyers"),
    )


def approx_top_sellers(items: DataFrame, k: int = 20, share: float = 0.01, capacity: int = 1000) -> DataFrame:
    """The ``k`` sellers with most item rows, plus every seller that may hold ``share`` of them.

    Estimates are under-estimates within N/(capacity+1) of the true count, so
    a seller whose estimate reaches ``share * N - N/(capacity+1)`` is kept:
    no seller with at least ``share`` of the rows can be missed, even when
    more than ``k`` sellers reach it.
    """
    est = heavy_hitters(items, "seller_id", capacity)
    # N is a single number (one summary row).
    n = items.filter(F.col("seller_id").isNotNull()).agg(F.count(F.lit(1))).collect()[0][0]
    floor = (share - 1.0 / (capacity + 1)) * n
    top = est.orderBy(F.col("estimate").desc(), F.col("seller_id").asc()).limit(k)
    heavy = est.filter(F.col("estimate") >= F.lit(floor)).select("seller_id", "estimate")
    return top.unionByName(heavy).distinct().select("seller_id", F.col("estimate").alias("items_estimate"))


def stratified_geo_sample(geo: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the points of every state, each stored row drawn on its own."""
    cols = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
            "geolocation_city", "geolocation_state"]
    return bernoulli_sample(geo.select(*cols), fraction, "geolocation_state", seed=seed)


def approx_delivery_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_delivery_quantiles(RawTables(spark, folder))


def approx_distinct_buyers_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_buyers_by_state(RawTables(spark, folder))


def approx_top_sellers_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_sellers(RawTables(spark, folder).order_items)


def stratified_geo_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_geo_sample(RawTables(spark, folder).geolocation)
