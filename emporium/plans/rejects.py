"""Raw rows that the order batch leaves out, kept with the reason so that they can be repaired.

Cleaning drops orders without a required field and points outside the country,
and the master table has no place for items, payments and reviews of an order it
doesn't know. :func:`set_aside_rejected` writes exactly these rows, one table per
raw table, with every raw column as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import session
from emporium.operators.profiling import union_all
from emporium.plans import orders as op
from emporium.sources.tables import RawTables

ORDER_PARTS = ("order_items", "order_payments", "order_reviews")
#: What names a rejected row to the person who repairs it.
ROW_KEYS = {"shop_orders": "order_id", **dict.fromkeys(ORDER_PARTS, "order_id"), "geolocation": "geolocation_zip_code_prefix"}
REASON = "reject_reason"


def lacks_required() -> Column:
    """Whether a raw order has a NULL where cleaning asks for a value."""
    return F.greatest(*[F.col(c).isNull() for c in op.REQUIRED_ORDER_FIELDS])


def without_clean_order(part: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of ``part`` whose order is rejected or unknown; a NULL order_id is unknown.

    Orders are looked up by distinct id, so whole rows, review texts included,
    only meet the few ids that turned out to be missing.
    """
    known = orders.filter("order_id IS NOT NULL").groupBy("order_id").agg(F.min(lacks_required()).alias("rejected"))
    looked_up = part.select("order_id").distinct().join(known, "order_id", "left")
    reason = F.when(F.col("rejected").isNull(), "order_unknown").when(F.col("rejected"), "order_rejected")
    missing = looked_up.select(F.col("order_id").alias("missing_id"), reason.alias(REASON)).filter(F.col(REASON).isNotNull())
    return part.join(missing, part["order_id"].eqNullSafe(missing["missing_id"])).drop("missing_id")


def rejected_rows(t: RawTables) -> dict[str, DataFrame]:
    """Per raw table, the rows that the order batch leaves out, whole, with the reason in ``reject_reason``.

    Repeated rows stay repeated. Rows that cleaning only alters are not among them.
    """
    in_box = op.inside_box("geolocation_lat", "geolocation_lng")
    return {
        "shop_orders": t.shop_orders.filter(lacks_required()).withColumn(REASON, F.lit("missing_required")),
        **{name: without_clean_order(t[name], t.shop_orders) for name in ORDER_PARTS},
        "geolocation": t.geolocation.filter(~in_box).withColumn(REASON, F.lit("outside_box")),
    }


def set_aside_rejected(t: RawTables, path: str) -> DataFrame:
    """Add the rejected rows to ``path/<table>`` and count them per table, row key and reason.

    Only rows that aren't there yet are added, copies counted, so running again,
    after a failure too, writes nothing twice. Nothing is taken away: a row that
    was repaired in the raw table since stays on record.
    """
    counts = []
    for name, rows in rejected_rows(t).items():
        target = f"{path}/{name}"
        new = rows
        if session.exists(t.spark, target):
            new = rows.exceptAll(t.spark.read.schema(rows.schema).parquet(target))
        new.write.mode("append").parquet(target)
        written = t.spark.read.schema(rows.schema).parquet(target)
        key, reason = F.col(ROW_KEYS[name]).alias("row_key"), F.col(REASON).alias("reason")
        per_key = written.groupBy(key, reason).agg(F.count(F.lit(1)).alias("rows"))
        counts.append(per_key.select(F.lit(name).alias("table_name"), "row_key", "reason", "rows"))
    return union_all(counts)


def rejected_raw_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return set_aside_rejected(RawTables(spark, folder, extra_columns=True), session.job_folder(spark, "rejected"))
