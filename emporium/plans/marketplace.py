"""Jobs that steer the marketplace: recommendations, seller coverage, open orders and complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions import parsing
from emporium.operators.companions import top_companions
from emporium.operators.nearest import nearest_site
from emporium.plans import orders as op
from emporium.sources.tables import RawTables


def bought_together_products(t: RawTables) -> DataFrame:
    """The five products most often bought in the same order with each product."""
    best = top_companions(t.order_items, "order_id", "product_id", 5)
    return best.select("product_id", "rank", F.col("companion").alias("companion_id"), F.col("shared").alias("orders"))


def nearest_seller_per_zip(t: RawTables) -> DataFrame:
    """Per customer zip prefix its customers and the nearest zip prefix with a seller.

    A prefix without a known location keeps its row, without a seller.
    """
    places = op.location_per_zip(op.zip_geolocation(t.geolocation)).select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geo_lat").alias("lat"), F.col("geo_lng").alias("lng"))
    customers = t.customers.groupBy("customer_zip_code_prefix").agg(F.count(F.lit(1)).alias("customers"))
    sellers = t.sellers.select(F.col("seller_zip_code_prefix").alias("zip")).distinct()
    found = nearest_site(
        places.join(customers, places["zip"] == customers["customer_zip_code_prefix"], "left_semi")
        .withColumnRenamed("zip", "place"),
        places.join(sellers, "zip", "left_semi").withColumnRenamed("zip", "site"),
    )
    return customers.join(found, F.col("customer_zip_code_prefix") == F.col("place"), "left").select(
        "customer_zip_code_prefix", "customers", F.col("site").alias("seller_zip"), F.round("km", 1).alias("distance_km"))


def daily_order_backlog(t: RawTables) -> DataFrame:
    """Orders purchased, delivered and still open at the end of each day, without gaps.

    Each order is an arrival on its purchase date and a departure on its delivery
    date, so a day needs its two counts only. The running total goes over one row
    per calendar day.
    """
    delivered = F.col("order_delivered_customer_date")
    counted = op.clean_orders(t.shop_orders).filter(
        F.col("order_purchase_timestamp").isNotNull()
        & ~F.col("order_status").isin("canceled", "unavailable")
        & ((F.col("order_status") != "delivered") | delivered.isNotNull())
    ).dropDuplicates(["order_id"])
    start = F.to_date("order_purchase_timestamp")
    end = F.when(delivered.isNotNull(), F.greatest(F.to_date(delivered), start))
    moves = counted.select(F.explode(F.array(
        F.struct(start.alias("date"), F.lit(1).alias("came"), F.lit(0).alias("left")),
        F.struct(end.alias("date"), F.lit(0).alias("came"), F.lit(1).alias("left")),
    )).alias("move")).select("move.*").filter(F.col("date").isNotNull())
    days = moves.groupBy("date").agg(F.sum("came").alias("purchased"), F.sum("left").alias("delivered"))
    calendar = days.agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    filled = calendar.join(days, "date", "left").fillna(0)
    open_orders = F.sum(F.col("purchased") - F.col("delivered")).over(Window.orderBy("date"))
    return filled.select("date", "purchased", "delivered", open_orders.alias("open_orders"))


def complaint_words(t: RawTables) -> DataFrame:
    """How much more often than average the reviews that hold a word are negative.

    A word is a run of letters of any script, in lower case. Each review counts
    once per word, so only one row per review and word is aggregated.
    """
    reviews = t.order_reviews.select(
        (parsing.valid_score("review_score") <= 2).alias("negative"), F.col("review_comment_message").alias("message"),
    ).dropna()
    letters = F.regexp_extract_all("message", F.lit(r"(\p{L}+)"))
    words = reviews.select("negative", F.explode(F.array_distinct(F.transform(letters, F.lower))).alias("word"))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("negative").alias("negative_reviews"))
    share = reviews.agg(F.count_if("negative") / F.count(F.lit(1))).scalar()
    return counted.withColumn("lift", F.try_divide(F.col("negative_reviews") / F.col("reviews"), share))


def bought_together_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return bought_together_products(RawTables(spark, folder))


def nearest_seller_per_zip_job(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_seller_per_zip(RawTables(spark, folder))


def daily_order_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_order_backlog(RawTables(spark, folder))


def complaint_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return complaint_words(RawTables(spark, folder))
