"""Input checks, load counts, quality profiles and data audits of the raw tables.

These make bad input visible before cleaning silently fixes or drops it:
missing files, NULLs, broken cleaning rules, repeated rows, orphan keys,
untranslated categories and out-of-country points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import session
from emporium.functions import exact, parsing
from emporium.operators.profiling import null_profile, orphan_count, repeat_stats, row_count, union_all
from emporium.operators.relational import sorted_set
from emporium.plans.orders import ORDER_TIMES, clean_orders, clean_products, inside_box, validated_reviews
from emporium.sources.schemas import RAW_TABLES
from emporium.sources.tables import RawTables


class MissingInputsError(RuntimeError):
    """Raised when expected raw tables are absent; lists every missing one."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"missing input tables: {', '.join(missing)}")
        self.missing = list(missing)


def input_file_check(spark: SparkSession, folder: str, expected: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Per expected table: whether it has a non-empty data file, and its size in MB.

    Files are listed with Spark's file index (``binaryFile`` without reading
    contents), which skips names starting with '_' or '.'. A table is the
    file or folder ``<name>``, ``<name>.parquet`` or ``<name>.csv`` directly
    inside ``folder``. Size is bytes / 1,000,000 rounded to 1 decimal.
    """
    wanted = spark.createDataFrame([(n,) for n in expected], "table_name string")
    if session.exists(spark, folder):
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        root = fs.makeQualified(hpath).toString().rstrip("/")
        files = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "length")
        )
        rel = F.expr(f"substring(path, {len(root) + 2})")
        top = F.split(rel, "/").getItem(0)
        found = (
            files.filter(F.col("length") > 0)
            .select(F.regexp_replace(top, r"\.(parquet|csv)$", "").alias("table_name"), "length")
            .groupBy("table_name")
            .agg(F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"))
        )
    else:
        found = spark.createDataFrame([], "table_name string, bytes bigint, files bigint")
    joined = wanted.join(found, "table_name", "left")
    present = F.coalesce(F.col("files") > 0, F.lit(False))
    return joined.select(
        "table_name",
        present.alias("present"),
        F.when(present, exact.ratio(F.col("bytes"), F.lit(1_000_000), 1)).alias("size_mb"),
    )


def require_inputs(report: DataFrame) -> DataFrame:
    """Collect the (small) file report and fail if any table is missing."""
    rows = report.collect()
    missing = [r["table_name"] for r in rows if not r["present"]]
    if missing:
        raise MissingInputsError(missing)
    return report.sparkSession.createDataFrame(rows, report.schema)


def raw_table_load(tables: RawTables, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Rows per raw table, read under its declared schema (one job, nine scans)."""
    return union_all([row_count(tables[n], n) for n in names])


def raw_quality_profile(tables: RawTables, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """NULL count and percentage for every column holding NULLs, per table."""
    return union_all([null_profile(tables[n], n) for n in names])


def raw_rule_violations(t: RawTables) -> DataFrame:
    """Rows breaking each cleaning rule, per table, with the table's row count."""

    def block(df: DataFrame, table: str, rules: dict[str, object]) -> DataFrame:
        names = list(rules)
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(rules[r]).alias(f"_v{i}") for i, r in enumerate(names)])
        pairs = ", ".join(f"'{r}', _v{i}" for i, r in enumerate(names))
        return agg.selectExpr(f"'{table}' AS table_name", f"stack({len(names)}, {pairs}) AS (rule, violations)", "rows")

    o = t.shop_orders
    unparsed = F.lit(False)
    for c in ORDER_TIMES:
        unparsed = unparsed | parsing.is_unparsed_time(c)
    frames = [
        block(o, "shop_orders", {
            "missing_required": F.col("order_id").isNull() | F.col("customer_id").isNull()
            | F.col("order_status").isNull(),
            "unparsed_time": unparsed,
        }),
        block(t.order_items, "order_items", {
            "invalid_price": parsing.valid_price("price").isNull(),
            "negative_freight": F.coalesce(F.col("freight_value") < 0, F.lit(False)),
        }),
        block(t.order_payments, "order_payments", {
            "negative_value": F.coalesce(F.col("payment_value") < 0, F.lit(False)),
        }),
        block(t.order_reviews, "order_reviews", {
            "invalid_score": parsing.valid_score("review_score").isNull(),
        }),
        block(t.products, "products", {
            "missing_category": F.col("product_category_name").isNull(),
        }),
        block(t.geolocation, "geolocation", {
            "outside_box": ~inside_box("geolocation_lat", "geolocation_lng"),
        }),
    ]
    return union_all(frames).select("table_name", "rule", "violations", "rows")


def repeated_row_audit(tables: RawTables, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    return union_all([repeat_stats(tables[n], n) for n in names])


# References between raw tables: (child, column, parent, column).
REFERENCES = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
)


def orphan_key_audit(t: RawTables) -> DataFrame:
    return union_all([
        orphan_count(t[c], ck, t[p], pk, f"{c}.{ck}->{p}.{pk}") for c, ck, p, pk in REFERENCES
    ])


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    counts = products.filter(F.col("product_category_name").isNotNull()).groupBy(
        "product_category_name").agg(F.count(F.lit(1)).alias("products"))
    return counts.join(translation.select("product_category_name"), "product_category_name", "left_anti")


def geo_outlier_points(geo: DataFrame) -> DataFrame:
    agg = geo.groupBy("geolocation_state").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(~inside_box("geolocation_lat", "geolocation_lng")).alias("outside"),
    )
    return agg.withColumn("outside_pct", exact.pct("outside", "points", 2))


def zip_multi_state(geo: DataFrame) -> DataFrame:
    """Zip prefixes whose valid points lie under two or more states."""
    kept = geo.filter(inside_box("geolocation_lat", "geolocation_lng"))
    agg = kept.groupBy("geolocation_zip_code_prefix").agg(
        sorted_set("geolocation_state").alias("states"),
        F.count(F.lit(1)).alias("points"),
    )
    return agg.filter(F.size("states") >= 2)


ANOMALIES = (
    "approved_before_purchase", "carrier_before_approval", "delivered_before_carrier",
    "delivered_before_purchase", "delivered_date_not_delivered", "delivered_without_date",
)


def order_timeline_anomalies(orders_clean: DataFrame) -> DataFrame:
    """Orders whose times or status contradict the order of fulfilment (each order once)."""
    o = orders_clean.dropDuplicates(["order_id"])
    pur, app = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    car, dlv = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    delivered = F.col("order_status") == "delivered"
    checks = [
        app < pur, car < app, dlv < car, dlv < pur,
        dlv.isNotNull() & ~delivered, delivered & dlv.isNull(),
    ]
    agg = o.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_a{i}") for i, c in enumerate(checks)])
    pairs = ", ".join(f"'{a}', _a{i}" for i, a in enumerate(ANOMALIES))
    return agg.selectExpr(f"stack({len(ANOMALIES)}, {pairs}) AS (anomaly, orders)")


def review_comment_stats(reviews: DataFrame) -> DataFrame:
    v = validated_reviews(reviews)
    chars = F.when(F.col("has_comment"), F.length(F.trim("review_comment_message")))
    agg = v.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("has_comment").alias("with_comment"),
        F.sum(chars).alias("_chars"),
    )
    return agg.select(
        "review_score", "reviews", "with_comment",
        exact.pct("with_comment", "reviews", 1).alias("comment_pct"),
        exact.ratio("_chars", "with_comment", 1).alias("avg_comment_chars"),
    )


def category_catalog_summary(products_clean: DataFrame) -> DataFrame:
    agg = products_clean.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("product_weight_g").alias("_w"),
        F.sum("volume_cm3").alias("_v"),
        *[F.count_if(F.col("weight_tier") == t).alias(t) for t in ("light", "medium", "heavy")],
    )
    return agg.select(
        "product_category_name_english", "products",
        exact.ratio("_w", "products", 1).alias("avg_weight_g"),
        exact.ratio("_v", "products", 1).alias("avg_volume_cm3"),
        "light", "medium", "heavy",
    )


# Jobs over a folder of raw tables.

def input_file_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """The file report; fails, naming every missing table, if any is absent."""
    return require_inputs(input_file_check(spark, folder))


def raw_table_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_table_load(RawTables(spark, folder, extra_columns=True))


def raw_quality_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_quality_profile(RawTables(spark, folder, extra_columns=True))


def raw_rule_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_rule_violations(RawTables(spark, folder))


def repeated_row_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_row_audit(RawTables(spark, folder, extra_columns=True))


def orphan_key_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_key_audit(RawTables(spark, folder))


def untranslated_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return untranslated_categories(t.products, t.category_translation)


def geo_outlier_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return geo_outlier_points(RawTables(spark, folder).geolocation)


def zip_multi_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return zip_multi_state(RawTables(spark, folder).geolocation)


def order_timeline_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_timeline_anomalies(clean_orders(RawTables(spark, folder).shop_orders))


def review_comment_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_comment_stats(RawTables(spark, folder).order_reviews)


def category_catalog_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return category_catalog_summary(clean_products(t.products, t.category_translation))
