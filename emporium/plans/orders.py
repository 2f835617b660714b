"""The order pipeline: clean six raw tables and join the order master table.

Shuffle plan of the master table: items, payments and reviews are each
aggregated to one row per ``order_id`` with map-side partial aggregation, so
all three arrive hash-partitioned on ``order_id`` and the three left joins
with cleaned orders run as one co-partitioned stage. One more shuffle, on
``customer_id``, attaches customers and their location. The location side is
one row per zip prefix; adaptive execution broadcasts it when its measured
size is small and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import exact, features, parsing
from emporium.operators.relational import fill_defaults, pick_per_key, sorted_set
from emporium.sources.tables import RawTables

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REQUIRED_ORDER_FIELDS = ("order_id", "customer_id", "order_status")

# Bounding box of the country's territory, in degrees (bounds included).
LAT_MIN, LAT_MAX = -33.75, 5.27
LNG_MIN, LNG_MAX = -73.99, -34.79

# Values given to missing product fields: untranslated categories become
# 'unknown', missing figures 0 (so a missing weight is 'light').
PRODUCT_DEFAULTS = {
    "product_category_name_english": "unknown",
    "product_weight_g": 0,
    "product_length_cm": 0,
    "product_height_cm": 0,
    "product_width_cm": 0,
    "product_photos_qty": 0,
}

CLEAN_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", *ORDER_TIMES,
    "delivery_days", "is_late", "purchase_year", "purchase_month", "purchase_dow",
)
ITEM_COLUMNS = ("item_count", "products_value", "freight_total", "order_total", "product_ids", "seller_ids")
PAYMENT_COLUMNS = ("total_paid", "payment_types", "max_installments", "payment_count", "main_payment_type")
REVIEW_COLUMNS = ("review_score", "has_comment", "sentiment", "review_creation_date")
CUSTOMER_COLUMNS = (
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "geo_lat", "geo_lng", "geo_city",
)
MASTER_COLUMNS = (
    *CLEAN_ORDER_COLUMNS, *ITEM_COLUMNS, *PAYMENT_COLUMNS, *REVIEW_COLUMNS,
    *CUSTOMER_COLUMNS, "revenue_tier", "payment_match",
)
#: The master table's columns with their types, for reading it back.
MASTER_SCHEMA = """
    order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz,
    order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz,
    order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz,
    delivery_days int, is_late boolean, purchase_year int, purchase_month int, purchase_dow int,
    item_count bigint, products_value double, freight_total double, order_total double,
    product_ids array<string>, seller_ids array<string>,
    total_paid double, payment_types array<string>, max_installments int, payment_count bigint,
    main_payment_type string,
    review_score int, has_comment boolean, sentiment string, review_creation_date timestamp_ntz,
    customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string,
    geo_lat double, geo_lng double, geo_city string, revenue_tier string, payment_match boolean
"""


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop orders missing a required field, parse times, derive delivery facts.

    The NULL test runs before trimming, so an all-space status survives as ''.
    Repeated rows stay repeated; no shuffle is involved.
    """
    kept = orders.dropna(subset=list(REQUIRED_ORDER_FIELDS))
    parsed = kept.select(
        "order_id",
        "customer_id",
        parsing.clean_code("order_status").alias("order_status"),
        *[parsing.parse_time(c).alias(c) for c in ORDER_TIMES],
    )
    purchased = F.col("order_purchase_timestamp")
    return parsed.withColumns({
        "delivery_days": features.delivery_days(
            "order_status", "order_delivered_customer_date", "order_purchase_timestamp"),
        "is_late": features.is_late(
            "order_status", "order_delivered_customer_date", "order_estimated_delivery_date"),
        "purchase_year": F.year(purchased),
        "purchase_month": F.month(purchased),
        "purchase_dow": F.dayofweek(purchased),
    })


def clean_items(items: DataFrame, *also: Column) -> DataFrame:
    """Item rows with validated price, cleaned freight and the rounded item total, and the columns in ``also``."""
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        parsing.valid_price("price").alias("price"),
        parsing.clamp_negative("freight_value").alias("freight_value"),
        *also,
    ).withColumn(
        "item_total", F.round(exact.money("price") + exact.money("freight_value"), 2)
    )


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: item count, exact money totals and the sets of products and sellers.

    An invalid price leaves its freight in ``freight_total`` but not in
    ``order_total``, so the parts need not add up.
    """
    cleaned = clean_items(items)
    return cleaned.groupBy("order_id").agg(
        F.count("order_item_id").alias("item_count"),
        exact.money_sum("price").alias("products_value"),
        exact.money_sum("freight_value").alias("freight_total"),
        exact.round_money(F.sum("item_total")).alias("order_total"),
        sorted_set("product_id").alias("product_ids"),
        sorted_set("seller_id").alias("seller_ids"),
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    return payments.select(
        "order_id",
        parsing.clean_code("payment_type").alias("payment_type"),
        "payment_installments",
        parsing.clamp_negative("payment_value").alias("payment_value"),
    )


def order_payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: amount paid, payment types, installments, rows and main type.

    Two aggregations: first per (order, type), which also yields each type's
    row count, then per order, where the main type is the one with most rows
    (ties to the smallest type, NULL last). Both are combined map-side.
    """
    per_type = clean_payments(payments).groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(exact.money("payment_value")).alias("paid"),
        F.max("payment_installments").alias("installments"),
    )
    main = F.min(F.struct(
        (-F.col("rows")).alias("r"), F.col("payment_type").isNull().alias("n"),
        F.col("payment_type").alias("t"),
    ))
    return per_type.groupBy("order_id").agg(
        exact.round_money(F.sum("paid")).alias("total_paid"),
        F.array_sort(F.collect_list("payment_type")).alias("payment_types"),
        F.max("installments").alias("max_installments"),
        F.sum("rows").cast("bigint").alias("payment_count"),
        main["t"].alias("main_payment_type"),
    )


def validated_reviews(reviews: DataFrame) -> DataFrame:
    """Every review row with its validated score, comment flag and parsed date."""
    return reviews.select(
        "review_id", "order_id",
        parsing.valid_score("review_score").alias("review_score"),
        features.has_comment("review_comment_message").alias("has_comment"),
        parsing.parse_time("review_creation_date").alias("review_creation_date"),
        "review_comment_message",
    )


def latest_order_review(reviews: DataFrame) -> DataFrame:
    """Each order's newest review (NULL dates last), even with an invalid score.

    Ties go to the higher score (NULL last), then to a review with a comment.
    """
    v = validated_reviews(reviews)
    date, score = F.col("review_creation_date"), F.col("review_score")
    best = pick_per_key(
        v, ["order_id"],
        order=[date.isNotNull(), date, score.isNotNull(), score, F.col("has_comment")],
        payload=["review_score", "has_comment", "review_creation_date"],
        largest=True,
    )
    return best.select(
        "order_id", "review_score", "has_comment",
        features.sentiment("review_score").alias("sentiment"),
        "review_creation_date",
    )


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """English category, zero-filled figures, volume and weight tier per product."""
    english = translation.select("product_category_name", "product_category_name_english")
    joined = products.join(english, "product_category_name", "left").select(
        "product_id", "product_category_name_english", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm", "product_photos_qty")
    filled = fill_defaults(joined, PRODUCT_DEFAULTS)
    volume = (F.col("product_length_cm").cast("bigint") * F.col("product_height_cm").cast("bigint")
              * F.col("product_width_cm").cast("bigint"))
    return filled.select(
        "product_id", "product_category_name_english", "product_weight_g",
        volume.alias("volume_cm3"),
        features.weight_tier("product_weight_g").alias("weight_tier"),
        "product_photos_qty",
    )


def inside_box(lat: str, lng: str):
    """Coordinates finite, non-NULL and inside the country's box."""
    la, lo = parsing.finite_double(lat), parsing.finite_double(lng)
    return F.coalesce(la.between(LAT_MIN, LAT_MAX) & lo.between(LNG_MIN, LNG_MAX), F.lit(False))


def zip_geolocation(geo: DataFrame) -> DataFrame:
    """Mean coordinates, one city and point count per (zip prefix, state).

    Points outside the box are dropped first. The aggregate is combined
    map-side, so the hot zip prefix costs one partial row per task.
    """
    kept = geo.filter(inside_box("geolocation_lat", "geolocation_lng")).select(
        "geolocation_zip_code_prefix", "geolocation_state",
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
        parsing.title_city("geolocation_city").alias("city"),
    )
    return kept.groupBy("geolocation_zip_code_prefix", "geolocation_state").agg(
        F.round(F.avg("lat"), 6).alias("geo_lat"),
        F.round(F.avg("lng"), 6).alias("geo_lng"),
        F.min("city").alias("geo_city"),
        F.count(F.lit(1)).alias("n_points"),
    )


def location_per_zip(zip_geo: DataFrame) -> DataFrame:
    """One location per zip prefix: most points, then the smallest state."""
    state = F.col("geolocation_state")
    return pick_per_key(
        zip_geo, ["geolocation_zip_code_prefix"],
        order=[-F.col("n_points"), state.isNull(), state],
        payload=["geolocation_state", "geo_lat", "geo_lng", "geo_city"],
    )


def attach_location(df: DataFrame, zip_col: str, zip_geo: DataFrame, prefix: str = "") -> DataFrame:
    """Left-join the chosen location of ``df[zip_col]`` (exact text match)."""
    loc = location_per_zip(zip_geo).select(
        F.col("geolocation_zip_code_prefix").alias("_zip"),
        F.col("geo_lat").alias(f"{prefix}geo_lat"),
        F.col("geo_lng").alias(f"{prefix}geo_lng"),
        F.col("geo_city").alias(f"{prefix}geo_city"),
    )
    return df.join(loc, df[zip_col] == loc["_zip"], "left").drop("_zip")


def customer_geolocation(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Every customer row with the centroid and city of its zip prefix."""
    base = customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    )
    return attach_location(base, "customer_zip_code_prefix", zip_geolocation(geo))


def order_master_table(
    orders_clean: DataFrame,
    item_totals: DataFrame,
    payment_summary: DataFrame,
    latest_review: DataFrame,
    customers_geo: DataFrame,
) -> DataFrame:
    """One row per cleaned order with items, payments, review, customer and place."""
    joined = (
        orders_clean
        .join(item_totals, "order_id", "left")
        .join(payment_summary, "order_id", "left")
        .join(latest_review, "order_id", "left")
        .join(customers_geo.select("customer_id", *CUSTOMER_COLUMNS), "customer_id", "left")
    )
    return joined.select(
        *[c for c in MASTER_COLUMNS if c not in ("revenue_tier", "payment_match")],
        features.revenue_tier("order_total").alias("revenue_tier"),
        features.payment_match("total_paid", "order_total").alias("payment_match"),
    )


def master_from_tables(t: RawTables) -> DataFrame:
    """The master table built from the raw tables."""
    return order_master_table(
        clean_orders(t.shop_orders),
        order_item_totals(t.order_items),
        order_payment_summary(t.order_payments),
        latest_order_review(t.order_reviews),
        customer_geolocation(t.customers, t.geolocation),
    )


# Jobs over a folder of raw tables.

def clean_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_orders(RawTables(spark, folder).shop_orders)


def order_item_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_item_totals(RawTables(spark, folder).order_items)


def order_payment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_payment_summary(RawTables(spark, folder).order_payments)


def latest_order_review_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_order_review(RawTables(spark, folder).order_reviews)


def clean_products_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return clean_products(t.products, t.category_translation)


def zip_geolocation_job(spark: SparkSession, folder: str) -> DataFrame:
    return zip_geolocation(RawTables(spark, folder).geolocation)


def customer_geolocation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return customer_geolocation(t.customers, t.geolocation)


def order_master_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return master_from_tables(RawTables(spark, folder))
