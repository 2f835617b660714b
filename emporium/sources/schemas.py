"""Declared schemas of the nine raw order-system extracts.

Times stay text until cleaning parses them; zip prefixes stay text so their
leading zeros survive. Columns are bound by name when a table is read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D = StringType(), IntegerType(), DoubleType()

RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

# The nine raw tables a run expects, in load order.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
