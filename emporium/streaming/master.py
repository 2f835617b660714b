"""The order master table kept current by streams that arrive in any order.

Orders, items, payments and reviews are four streams. Each row is turned into a
*fact* about one order, the four are united, and a single streaming aggregation
per ``order_id`` folds them. Every fold (exact sums, counts, sets, the largest
row) gives the same result in any order and in any split into batches, so there
is no watermark, nothing waits and nothing is dropped for lateness. An order's
state is about the size of its row in the result.

Each batch yields the whole current row of every order that it touched. Those
rows are appended to a change log, and at the end of a run folded into a new
version of the target table, which holds one row per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import session
from emporium.functions import exact, features
from emporium.operators.relational import sorted_set
from emporium.plans import orders as op
from emporium.sources.tables import RawTables
from emporium.streaming.runtime import StreamPaths, VersionedTable, run_to_end, table_stream, use_disk_state

_ORDER_FIELDS = [c for c in op.CLEAN_ORDER_COLUMNS if c != "order_id"]
_NO_TYPE = "1"


def _facts(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per source row: the order's id and a struct that is filled for its own kind only."""
    score, date = F.col("review_score"), F.col("review_creation_date")
    kinds = {
        "placed": (op.clean_orders(orders), F.struct(*_ORDER_FIELDS)),
        "item": (op.clean_items(items), F.struct(
            "order_item_id", "product_id", "seller_id", exact.money("price").alias("price"),
            exact.money("freight_value").alias("freight"), F.col("item_total").alias("total"))),
        # A missing payment type counts as a type that sorts last.
        "payment": (op.clean_payments(payments), F.struct(
            F.coalesce(F.concat(F.lit("0"), "payment_type"), F.lit(_NO_TYPE)).alias("kind"), "payment_type",
            "payment_installments", exact.money("payment_value").alias("paid"))),
        # Field order is the order of preference: the newest, then the better score, then one with a comment.
        "review": (op.validated_reviews(reviews), F.struct(
            date.isNotNull().alias("dated"), date.alias("date"), score.isNotNull().alias("scored"),
            score.alias("score"), "has_comment")),
    }
    frames = [df.select("order_id", fact.alias(kind)) for kind, (df, fact) in kinds.items()]
    united = frames[0]
    for frame in frames[1:]:
        united = united.unionByName(frame, allowMissingColumns=True)
    return united


def _when(kind: str, value: str | Column) -> Column:
    return F.when(F.col(kind).isNotNull(), value)


def fold_facts(facts: DataFrame) -> DataFrame:
    """Each order's master columns, apart from its customer, as far as its facts have arrived."""
    folded = facts.groupBy("order_id").agg(
        F.max("placed").alias("placed"),
        F.count("item").alias("items"),
        F.count("item.order_item_id").alias("item_count"),
        F.sum("item.price").alias("products_value"),
        F.sum("item.freight").alias("freight_total"),
        F.sum("item.total").alias("order_total"),
        sorted_set("item.product_id").alias("product_ids"),
        sorted_set("item.seller_id").alias("seller_ids"),
        F.sum("payment.paid").alias("total_paid"),
        sorted_set("payment.payment_type").alias("payment_types"),
        F.max("payment.payment_installments").alias("max_installments"),
        F.count("payment").alias("payments"),
        F.mode("payment.kind", True).alias("main_kind"),
        F.max("review").alias("review"),
    )
    has_items, has_payments = F.col("items") > 0, F.col("payments") > 0
    return folded.select(
        "order_id",
        "placed",
        F.when(has_items, F.col("item_count")).alias("item_count"),
        *[exact.round_money(c).alias(c) for c in ("products_value", "freight_total", "order_total")],
        *[F.when(has_items, F.col(c)).alias(c) for c in ("product_ids", "seller_ids")],
        exact.round_money("total_paid").alias("total_paid"),
        F.when(has_payments, F.col("payment_types")).alias("payment_types"),
        "max_installments",
        F.when(has_payments, F.col("payments")).alias("payment_count"),
        F.when(F.col("main_kind") != _NO_TYPE, F.substring("main_kind", 2, 2**31 - 1)).alias("main_payment_type"),
        F.col("review.score").alias("review_score"),
        F.col("review.has_comment").alias("has_comment"),
        _when("review", features.sentiment("review.score")).alias("sentiment"),
        F.col("review.date").alias("review_creation_date"),
    )


def order_master_stream(
    spark: SparkSession, folder: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Fold everything that has arrived in ``folder`` into the master table; return the table.

    Facts of an order that hasn't arrived wait in the state and give no row. An
    order sent twice stays one row; repeated item and payment rows count each
    time. Customers and their location are looked up as they stand when an order
    is touched.
    """
    use_disk_state(spark)
    streams = [table_stream(spark, folder, name, max_files)
               for name in ("shop_orders", "order_items", "order_payments", "order_reviews")]
    t = RawTables(spark, folder)
    customers = session.materialize(
        op.customer_geolocation(t.customers, t.geolocation).select("customer_id", *op.CUSTOMER_COLUMNS))
    table = VersionedTable(spark, paths.root, ["order_id"], op.MASTER_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        placed = batch.filter(F.col("placed").isNotNull()).select("placed.*", *[c for c in batch.columns if c != "placed"])
        rows = placed.join(customers, "customer_id", "left").withColumns({
            "revenue_tier": features.revenue_tier("order_total"),
            "payment_match": features.payment_match("total_paid", "order_total"),
        })
        table.append(rows.select(*op.MASTER_COLUMNS), batch_id)

    run_to_end(fold_facts(_facts(*streams)), paths, "update", write)
    return table.fold()


def streaming_order_master_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_master_stream(spark, folder, StreamPaths(session.job_folder(spark, "streaming_order_master")))
