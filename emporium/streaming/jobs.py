"""The streaming order jobs.

Each ``*_stream(spark, folder, paths)`` starts (or resumes) a stream over the
raw tables of ``folder``, runs it over everything available, and returns the
result table as it stands. The ``*_job(spark, folder)`` variants run in a new
folder under the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import session
from emporium.session import materialize
from emporium.functions import exact, features, parsing
from emporium.plans import orders as op
from emporium.sources.tables import RawTables
from emporium.streaming.runtime import (
    StreamPaths,
    append_changes,
    latest_per_key,
    run_to_end,
    table_stream,
    use_disk_state,
)


def _paths(spark: SparkSession, job: str) -> StreamPaths:
    return StreamPaths(session.job_folder(spark, job))


def order_status_counts_stream(
    spark: SparkSession, folder: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Running orders per cleaned status; a resent order_id is ignored whenever it arrives.

    State: the set of order ids seen (deduplication) and one count per status.
    """
    use_disk_state(spark)
    cleaned = op.clean_orders(table_stream(spark, folder, "shop_orders", max_files))
    counts = cleaned.dropDuplicates(["order_id"]).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"))
    run_to_end(counts, paths, "update", append_changes(paths.output))
    return latest_per_key(spark, paths.output, ["order_status"], ["order_status", "orders"])


def hourly_orders_stream(
    spark: SparkSession, folder: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Distinct orders per purchase hour. No watermark: late rows, however
    late, update their old window (state holds one counter per hour)."""
    use_disk_state(spark)
    cleaned = op.clean_orders(table_stream(spark, folder, "shop_orders", max_files))
    timed = cleaned.filter(F.col("order_purchase_timestamp").isNotNull()).dropDuplicates(["order_id"])
    counts = timed.groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"))

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("w.start").alias("window_start"), "orders")

    run_to_end(counts, paths, "update", append_changes(paths.output, prepare))
    return latest_per_key(spark, paths.output, ["window_start"], ["window_start", "orders"])


def daily_item_revenue_stream(
    spark: SparkSession, folder: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Item rows and sales per purchase date, items matched to cleaned orders.

    The orders side is a static lookup joined to every micro-batch; it is
    cleaned, de-duplicated and checkpointed once per run, so batches read the
    lookup instead of recomputing it.
    """
    use_disk_state(spark)
    dates = materialize(
        op.clean_orders(RawTables(spark, folder).shop_orders)
        .filter(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
        .dropDuplicates(["order_id"])
    )
    items = op.clean_items(table_stream(spark, folder, "order_items", max_files))
    sales = items.join(dates, "order_id", "inner").groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("items"), F.sum(exact.money("price")).alias("_sales"))

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select("purchase_date", "items",
                            F.coalesce(exact.round_money("_sales"), F.lit(0.0)).alias("revenue"))

    run_to_end(sales, paths, "update", append_changes(paths.output, prepare))
    return latest_per_key(spark, paths.output, ["purchase_date"], ["purchase_date", "items", "revenue"])


def late_delivery_alerts_stream(
    spark: SparkSession, folder: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """One alert per late order, however often it arrives, written by the
    exactly-once file sink (its log makes a replayed batch a no-op)."""
    use_disk_state(spark)
    cleaned = op.clean_orders(table_stream(spark, folder, "shop_orders", max_files))
    late = cleaned.filter(F.col("is_late")).dropDuplicates(["order_id"])
    states = RawTables(spark, folder).customers.select("customer_id", "customer_state")
    alerts = late.join(states, "customer_id", "left").select(
        "order_id", "customer_state",
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.datediff(F.to_date("order_delivered_customer_date"),
                   F.to_date("order_estimated_delivery_date")).alias("days_late"),
    )
    run_to_end(alerts, paths, "append")
    return spark.read.parquet(paths.output).select("order_id", "customer_state", "delivered_at", "days_late")


def order_upsert_stream(
    spark: SparkSession, folder: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Merge streamed orders into a cleaned-orders table keyed by order_id.

    Each batch keeps one row per order id and appends it; the table is each
    order's row from its latest batch (merge on read), so new ids are
    inserted, known ids replaced, and a replayed batch changes nothing.
    """
    cleaned = op.clean_orders(table_stream(spark, folder, "shop_orders", max_files))

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.dropDuplicates(["order_id"])

    run_to_end(cleaned, paths, "append", append_changes(paths.output, prepare))
    return latest_per_key(spark, paths.output, ["order_id"], list(op.CLEAN_ORDER_COLUMNS))


def review_sentiment_daily_stream(
    spark: SparkSession, folder: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Review rows per creation date and sentiment, every row counting."""
    use_disk_state(spark)
    reviews = table_stream(spark, folder, "order_reviews", max_files)
    dated = reviews.select(
        F.to_date(parsing.parse_time("review_creation_date")).alias("review_date"),
        features.sentiment(parsing.valid_score("review_score")).alias("sentiment"),
    ).filter(F.col("review_date").isNotNull())
    counts = dated.groupBy("review_date", "sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    run_to_end(counts, paths, "update", append_changes(paths.output))
    return latest_per_key(spark, paths.output, ["review_date", "sentiment"], ["review_date", "sentiment", "reviews"])


def order_payment_totals_stream(
    spark: SparkSession, folder: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Per-order payment totals, rows and maximum installments, updated as payments arrive."""
    use_disk_state(spark)
    pays = op.clean_payments(table_stream(spark, folder, "order_payments", max_files))
    totals = pays.groupBy("order_id").agg(
        F.sum(exact.money("payment_value")).alias("_paid"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
    )

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select("order_id", exact.round_money("_paid").alias("total_paid"),
                            "payment_count", "max_installments")

    run_to_end(totals, paths, "update", append_changes(paths.output, prepare))
    return latest_per_key(spark, paths.output, ["order_id"],
                          ["order_id", "total_paid", "payment_count", "max_installments"])


def streaming_order_status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_counts_stream(spark, folder, _paths(spark, "streaming_order_status_counts"))


def streaming_hourly_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_orders_stream(spark, folder, _paths(spark, "streaming_hourly_orders"))


def streaming_daily_item_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_item_revenue_stream(spark, folder, _paths(spark, "streaming_daily_item_revenue"))


def streaming_late_delivery_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery_alerts_stream(spark, folder, _paths(spark, "streaming_late_delivery_alerts"))


def streaming_order_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_upsert_stream(spark, folder, _paths(spark, "streaming_order_upsert"))


def streaming_review_sentiment_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_sentiment_daily_stream(spark, folder, _paths(spark, "streaming_review_sentiment_daily"))


def streaming_order_payment_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_payment_totals_stream(spark, folder, _paths(spark, "streaming_order_payment_totals"))
