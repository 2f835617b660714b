"""Reports over the raw tables and over the order master table.

Raw reports count values exactly as stored, before cleaning. Master reports
take the master table (built from raw tables, or read back from its
published Parquet copy). Top-k reports sort by the measure descending with
ties broken by the key ascending, NULL last, and plan as a per-task top-k
followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import exact, features
from emporium.operators.relational import top_k, value_counts
from emporium.plans.orders import (
    clean_orders,
    latest_order_review,
    master_from_tables,
    order_item_totals,
    order_payment_summary,
)
from emporium.sources.tables import RawTables


def _ranked_counts(df: DataFrame, key: str, k: int | None, name: str = "count") -> DataFrame:
    return top_k(value_counts(df, [key], name), name, key, k)


# Raw reports.

def raw_order_status(orders: DataFrame) -> DataFrame:
    """Order rows per status text as stored (case and spaces matter)."""
    return _ranked_counts(orders, "order_status", None)


def raw_payment_types(payments: DataFrame) -> DataFrame:
    return _ranked_counts(payments, "payment_type", None)


def raw_review_scores(reviews: DataFrame) -> DataFrame:
    """Review rows per stored score, invalid and missing scores included."""
    return _ranked_counts(reviews, "review_score", None)


def top_customer_states(customers: DataFrame, k: int = 5) -> DataFrame:
    return _ranked_counts(customers, "customer_state", k)


def geo_state_coverage(geo: DataFrame, k: int = 10) -> DataFrame:
    """States with the most geolocation points, every stored point counting."""
    return _ranked_counts(geo, "geolocation_state", k, name="total")


def top_categories(products: DataFrame, k: int = 5) -> DataFrame:
    """Raw (untranslated) categories with the most products; NULL is a group."""
    return _ranked_counts(products, "product_category_name", k)


def top_seller_states(sellers: DataFrame, k: int = 5) -> DataFrame:
    return _ranked_counts(sellers, "seller_state", k)


# Master reports.

def orders_by_status(master: DataFrame) -> DataFrame:
    return _ranked_counts(master, "order_status", None)


def orders_by_payment_type(master: DataFrame) -> DataFrame:
    """Orders per main payment type; unpaid orders fall in the NULL group."""
    return _ranked_counts(master, "main_payment_type", None)


def review_score_by_status(master: DataFrame) -> DataFrame:
    """Mean review score per status, beside all orders of that status."""
    agg = master.groupBy("order_status").agg(
        exact.ratio(F.sum("review_score"), F.count("review_score"), 2).alias("avg_score"),
        F.count(F.lit(1)).alias("orders"),
    )
    return top_k(agg, "avg_score", "order_status", None)


def top_order_states(master: DataFrame, k: int = 10) -> DataFrame:
    return _ranked_counts(master, "customer_state", k)


def late_delivery_rate(master: DataFrame) -> DataFrame:
    """Late orders as a share of all orders; pct is NULL for an empty table."""
    return master.agg(
        F.count_if(F.col("is_late")).alias("late"),
        F.count(F.lit(1)).alias("total"),
    ).select("late", "total", exact.pct("late", "total", 1).alias("pct"))


def state_centroids(master: DataFrame, k: int = 10) -> DataFrame:
    """Order-weighted mean customer coordinates per state, top states by orders."""
    agg = master.groupBy("customer_state").agg(
        exact.money_mean(F.sum(exact.money("geo_lat")), F.count("geo_lat"), 4).alias("avg_lat"),
        exact.money_mean(F.sum(exact.money("geo_lng")), F.count("geo_lng"), 4).alias("avg_lng"),
        F.count(F.lit(1)).alias("orders"),
    )
    return top_k(agg, "orders", "customer_state", k)


def payment_mismatch_orders(master: DataFrame) -> DataFrame:
    """Orders whose payments differ from their item totals by more than 1.00."""
    return (
        master.filter(F.col("payment_match") == F.lit(False))
        .select(
            "order_id", "order_total", "total_paid",
            features.payment_gap("total_paid", "order_total").cast("double").alias("gap"),
        )
        .dropDuplicates(["order_id"])
    )


def revenue_tier_summary(master: DataFrame) -> DataFrame:
    return master.groupBy("revenue_tier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(exact.money_sum("order_total"), F.lit(0.0)).alias("revenue"),
    )


MASTER_REPORTS = {
    "orders_by_status": orders_by_status,
    "orders_by_payment_type": orders_by_payment_type,
    "review_score_by_status": review_score_by_status,
    "top_order_states": top_order_states,
    "late_delivery_rate": late_delivery_rate,
    "state_centroids": state_centroids,
}


# Jobs over a folder of raw tables.

def raw_order_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_order_status(RawTables(spark, folder).shop_orders)


def raw_payment_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_payment_types(RawTables(spark, folder).order_payments)


def raw_review_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_review_scores(RawTables(spark, folder).order_reviews)


def top_customer_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_customer_states(RawTables(spark, folder).customers)


def geo_state_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return geo_state_coverage(RawTables(spark, folder).geolocation)


def top_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories(RawTables(spark, folder).products)


def top_seller_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_seller_states(RawTables(spark, folder).sellers)


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return master_from_tables(RawTables(spark, folder))


def _clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders: the master table's rows one for one (every table joined to
    them is unique on its key), so a report joins only the tables whose columns it uses."""
    return clean_orders(RawTables(spark, folder).shop_orders)


def orders_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_status(_clean_orders(spark, folder))


def orders_by_payment_type_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = order_payment_summary(RawTables(spark, folder).order_payments)
    return orders_by_payment_type(_clean_orders(spark, folder).join(payments, "order_id", "left"))


def review_score_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    reviews = latest_order_review(RawTables(spark, folder).order_reviews)
    return review_score_by_status(_clean_orders(spark, folder).join(reviews, "order_id", "left"))


def top_order_states_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_order_states(_master(spark, folder))


def late_delivery_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery_rate(_clean_orders(spark, folder))


def state_centroids_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_centroids(_master(spark, folder))


def payment_mismatch_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_mismatch_orders(_master(spark, folder))


def revenue_tier_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    totals = order_item_totals(RawTables(spark, folder).order_items)
    priced = _clean_orders(spark, folder).join(totals, "order_id", "left")
    return revenue_tier_summary(priced.withColumn("revenue_tier", features.revenue_tier("order_total")))
