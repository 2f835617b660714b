"""Jobs on the sellers' part in each order: settlement, accountability, track record and the item-level sales table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions import exact, parsing
from emporium.plans import orders as op
from emporium.plans.publishing import write_partitioned
from emporium.session import job_folder, stored
from emporium.sources.tables import RawTables

#: Rows of the sales report that a task splits into all totals and subtotals.
CUBE_ROWS = 50_000

ITEM_MASTER_SCHEMA = """
    order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz,
    price double, freight_value double, item_total double,
    customer_id string, order_status string, order_purchase_timestamp timestamp_ntz,
    delivery_days int, is_late boolean, purchase_year int, purchase_month int,
    customer_unique_id string, customer_state string,
    product_category_name_english string, volume_cm3 bigint, weight_tier string, seller_city string, seller_state string
"""
ITEM_MASTER_COLUMNS = [field.split()[0] for field in ITEM_MASTER_SCHEMA.split(",")]


def late_delivery_causes(t: RawTables) -> DataFrame:
    """Late deliveries per customer state, by who lost the time.

    The seller did if the carrier got the parcel after the latest hand-over
    deadline of the order's items; the carrier did if it got it in time.
    """
    late = op.clean_orders(t.shop_orders).filter("is_late").dropDuplicates(["order_id"])
    deadlines = t.order_items.groupBy("order_id").agg(F.max(parsing.parse_time("shipping_limit_date")).alias("deadline"))
    states = t.customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    handed_over, deadline = F.col("order_delivered_carrier_date"), F.col("deadline")
    return late.join(deadlines, "order_id", "left").join(states, "customer_id", "left").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("late_orders"),
        F.count_if(handed_over > deadline).alias("seller_late"),
        F.count_if(handed_over <= deadline).alias("transit_late"),
        F.count_if(handed_over.isNull() | deadline.isNull()).alias("unknown"),
    )


def seller_payment_split(t: RawTables) -> DataFrame:
    """What was paid for each order, split among its sellers by the value of their items.

    All arithmetic is on whole cents. Shares are cut down to the cent; the cents
    left over go to the shares that lost most, so the amounts add up to what was
    paid. An order without a seller to pay keeps its amount in a row without seller.
    """
    paid = op.order_payment_summary(t.order_payments).filter("total_paid IS NOT NULL")
    sold = op.clean_items(t.order_items).filter("seller_id IS NOT NULL").groupBy("order_id", "seller_id")
    sold = sold.agg(F.sum("item_total").alias("items_total")).filter("items_total > 0")

    def cents(c: str) -> Column:
        return (exact.money(c) * 100).cast("decimal(19,0)")

    order = Window.partitionBy("order_id")
    parts = paid.select("order_id", cents("total_paid").alias("total")).join(sold, "order_id", "left")
    parts = parts.withColumn("weight", cents("items_total")).withColumn("weights", F.sum("weight").over(order).cast("decimal(19,0)"))
    product = F.col("total") * F.col("weight")
    parts = parts.withColumns({"whole": F.call_function("div", product, F.col("weights")), "lost": product % F.col("weights")})
    left_over = F.col("total") - F.sum("whole").over(order)
    place = F.row_number().over(order.orderBy(F.desc("lost"), "seller_id"))
    share = F.col("whole") + F.when(place <= left_over, 1).otherwise(0)
    return parts.select(
        "order_id", "seller_id", F.col("items_total").cast("double").alias("items_total"),
        (F.coalesce(share, "total").cast("double") / 100).alias("amount"),
    )


def seller_record_at_purchase(t: RawTables) -> DataFrame:
    """Per order and seller, the seller's orders, deliveries and review scores known before the purchase.

    Each fact becomes an event at the moment from which it counts, and a purchase
    reads the running totals of all earlier moments. Totals run over days first and
    then within a day, so the history of a very large seller is spread over its days.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    orders = op.clean_orders(t.shop_orders).filter(bought.isNotNull()).dropDuplicates(["order_id"])
    sellers = t.order_items.select("order_id", "seller_id").dropna().distinct()
    sold = orders.select("order_id", bought.alias("bought"), F.when(F.col("order_status") == "delivered", delivered).alias("delivered"), "is_late")
    sold = sold.join(sellers, "order_id")
    reviews = t.order_reviews.select(
        "order_id", parsing.valid_score("review_score").alias("score"), parsing.parse_time("review_answer_timestamp").alias("answered")).dropna()

    facts = ("orders", "delivered", "late", "reviews", "score")

    def event(at: Column, order_id: Column, **counts: Column) -> Column:
        known = [counts.get(f, F.lit(0)).cast("bigint").alias(f) for f in facts]
        return F.struct(at.alias("at"), order_id.alias("order_id"), *known)

    one, none = F.lit(1), F.lit(None).cast("string")
    arrived = F.when(F.col("delivered").isNotNull(), F.greatest("bought", "delivered"))
    events = sold.select("seller_id", F.explode(F.array(
        event(F.col("bought"), F.col("order_id"), orders=one),
        event(arrived, none, delivered=one, late=F.col("is_late").cast("int")),
    )).alias("e"))
    answers = sold.join(reviews, "order_id").select(
        "seller_id", event(F.greatest("bought", "answered"), none, reviews=one, score=F.col("score")).alias("e"))
    moments = events.unionByName(answers).select("seller_id", "e.*").filter("at IS NOT NULL").groupBy("seller_id", "at").agg(
        F.collect_list("order_id").alias("order_ids"), *[F.sum(f).alias(f) for f in facts]).withColumn("day", F.to_date("at"))

    def before(rows: DataFrame, keys: list[str], by: str, prefix: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns({prefix + f: F.coalesce(F.sum(f).over(earlier), F.lit(0)) for f in facts})

    days = before(moments.groupBy("seller_id", "day").agg(*[F.sum(f).alias(f) for f in facts]), ["seller_id"], "day", "days_").drop(*facts)
    known = before(moments, ["seller_id", "day"], "at", "day_").filter(F.size("order_ids") > 0).join(days, ["seller_id", "day"])
    past = {f: F.col("days_" + f) + F.col("day_" + f) for f in facts}
    return known.select(
        F.explode("order_ids").alias("order_id"), "seller_id",
        *[past[f].alias("past_" + f) for f in facts[:4]],
        F.try_divide(past["score"], past["reviews"]).alias("past_avg_score"),
    )


def item_master_table(t: RawTables) -> DataFrame:
    """Every item of a cleaned order with its order, buyer, product and seller facts; repeated item rows stay."""
    items = op.clean_items(t.order_items, parsing.parse_time("shipping_limit_date").alias("shipping_limit_date"))
    orders = op.clean_orders(t.shop_orders).dropDuplicates(["order_id"])
    joined = items.join(orders, "order_id")
    for facts, key in (
        (t.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"),
        (op.clean_products(t.products, t.category_translation), "product_id"),
        (t.sellers.select("seller_id", "seller_city", "seller_state"), "seller_id"),
    ):
        joined = joined.join(facts.dropDuplicates([key]), key, "left")
    return joined.withColumn("item_total", F.col("item_total").cast("double")).select(*ITEM_MASTER_COLUMNS)


def publish_item_master(t: RawTables, path: str) -> DataFrame:
    """Write the item master table to ``path`` by purchase month, replacing what an earlier run left, and read it back."""
    table = item_master_table(t)
    write_partitioned(table, path)
    return table.sparkSession.read.schema(ITEM_MASTER_SCHEMA).parquet(path).select(*ITEM_MASTER_COLUMNS)


def sales_report_cube(t: RawTables) -> DataFrame:
    """Totals and subtotals of item sales for all 16 subsets of month, customer state, seller state and category.

    Distinct orders and buyers are exact. Rows are dealt by order, and once more by
    buyer, before they are split into the 16 subsets, so that a task can tell its own
    orders or buyers apart. Only its sums per combination are then shuffled.
    """
    dims = ["purchase_month", "customer_state", "seller_state", "product_category_name_english"]
    items = item_master_table(t).withColumn("purchase_month", F.date_format("order_purchase_timestamp", "yyyy-MM"))
    buyer = F.col("customer_unique_id").alias("buyer")
    sold = stored(items.groupBy(*dims, buyer, "order_id", "is_late").agg(
        F.count(F.lit(1)).alias("items"), F.sum(exact.money("item_total")).alias("revenue")))
    tasks = max(int(sold.sparkSession.conf.get("spark.sql.shuffle.partitions")), sold.count() // CUBE_ROWS)
    subsets = [chosen for size in range(len(dims) + 1) for chosen in combinations(dims, size)]
    none = F.lit(None).cast("string")
    splits = F.explode(F.array(*[
        F.struct(F.lit(",".join(chosen)).alias("split_by"), *[(F.col(d) if d in chosen else none).alias(d) for d in dims])
        for chosen in subsets])).alias("split")

    by_order = sold.drop("buyer").repartition(tasks, "order_id").select(splits, "order_id", "is_late", "items", "revenue")
    per_order = by_order.groupBy("split", "order_id", "is_late").agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    # A buyer of very many orders has no more rows here than there are combinations.
    by_buyer = sold.filter("buyer IS NOT NULL").select(*dims, "buyer").distinct().repartition(tasks, "buyer").select(splits, "buyer")
    per_buyer = by_buyer.distinct()

    counted = per_order.unionByName(per_buyer, allowMissingColumns=True).groupBy("split").agg(
        F.count("order_id").alias("orders"), F.count_if("is_late").alias("late_orders"), F.count("buyer").alias("buyers"),
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    revenue = F.coalesce(exact.round_money("revenue"), F.lit(0.0)).alias("revenue")
    return counted.select("split.*", "orders", "late_orders", "buyers", "items", revenue)


def late_delivery_causes_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery_causes(RawTables(spark, folder))


def seller_payment_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_payment_split(RawTables(spark, folder))


def seller_record_at_purchase_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_record_at_purchase(RawTables(spark, folder))


def item_master_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_item_master(RawTables(spark, folder), job_folder(spark, "item_master"))


def sales_report_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_report_cube(RawTables(spark, folder))
