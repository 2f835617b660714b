"""Order, seller, product and customer analytics over the cleaned tables.

Where a report counts each order once, repeated order rows (identical
copies) are collapsed before joining, so the later joins on ``order_id``
reuse that shuffle. Item-level reports aggregate items per join key before
joining a dimension, so a hot product or seller costs one row per key and
month rather than one per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from emporium.functions import exact, features, parsing
from emporium.operators.ranking import exact_quantiles, value_positions
from emporium.plans import orders as op
from emporium.session import materialize
from emporium.sources.tables import RawTables

def distinct_orders(t: RawTables) -> DataFrame:
    """Cleaned orders, each ``order_id`` once (repeats are identical copies)."""
    return op.clean_orders(t.shop_orders).dropDuplicates(["order_id"])


def _avg(total, count, digits: int = 2):
    return exact.ratio(total, count, digits)


def monthly_order_kpis(m: DataFrame) -> DataFrame:
    """Per purchase month, over distinct orders with their item totals and latest review."""
    agg = m.groupBy("purchase_year", "purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered"),
        F.count_if("is_late").alias("late"),
        F.coalesce(exact.money_sum("order_total"), F.lit(0.0)).alias("revenue"),
        _avg(F.sum("review_score"), F.count("review_score")).alias("avg_review"),
    )
    return agg.select(
        "purchase_year", "purchase_month", "orders", "delivered", "late",
        exact.pct("late", "delivered", 1).alias("late_pct"), "revenue", "avg_review",
    )


def seller_scorecard(t: RawTables) -> DataFrame:
    """Per seller, over items of cleaned orders: orders, items, sales, review, lateness."""
    facts = distinct_orders(t).join(op.latest_order_review(t.order_reviews), "order_id", "left").select(
        "order_id", "is_late", "review_score")
    items = op.clean_items(t.order_items).filter(F.col("seller_id").isNotNull())
    per_order = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(exact.money("price")).alias("sales"))
    joined = per_order.join(facts, "order_id", "inner")
    agg = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        F.coalesce(exact.round_money(F.sum("sales")), F.lit(0.0)).alias("revenue"),
        _avg(F.sum("review_score"), F.count("review_score")).alias("avg_review"),
        F.count_if("is_late").alias("late_orders"),
    )
    sellers = t.sellers.select("seller_id", "seller_state")
    return agg.join(sellers, "seller_id", "left").select(
        "seller_id", "seller_state", "orders", "items", "revenue", "avg_review", "late_orders")


def category_monthly_revenue(t: RawTables) -> DataFrame:
    months = distinct_orders(t).select("order_id", "purchase_year", "purchase_month")
    items = op.clean_items(t.order_items).join(months, "order_id", "inner")
    per_product = items.groupBy("product_id", "purchase_year", "purchase_month").agg(
        F.count(F.lit(1)).alias("items"), F.sum(exact.money("price")).alias("sales"))
    cats = op.clean_products(t.products, t.category_translation).select(
        "product_id", "product_category_name_english")
    joined = per_product.join(cats, "product_id", "left")
    return joined.groupBy("product_category_name_english", "purchase_year", "purchase_month").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.coalesce(exact.round_money(F.sum("sales")), F.lit(0.0)).alias("revenue"),
    )


def delivered_orders(t: RawTables) -> DataFrame:
    """Distinct cleaned orders with status 'delivered' and known delivery days."""
    return distinct_orders(t).filter(
        (F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull())


def delivery_time_by_state(t: RawTables) -> DataFrame:
    o = delivered_orders(t).join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    agg = o.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("delivery_days").alias("_days"),
        F.count_if("is_late").alias("_late"),
    )
    return agg.select(
        "customer_state", "delivered_orders",
        _avg("_days", "delivered_orders", 2).alias("avg_delivery_days"),
        exact.pct("_late", "delivered_orders", 1).alias("late_pct"),
    )


def _order_sellers(t: RawTables) -> DataFrame:
    """Distinct (order_id, seller_id) pairs with a seller, combined map-side."""
    return t.order_items.filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()


def seller_customer_state_flows(t: RawTables) -> DataFrame:
    sellers = t.sellers.select("seller_id", "seller_state")
    states = _order_sellers(t).join(sellers, "seller_id", "left").select("order_id", "seller_state").distinct()
    o = delivered_orders(t).join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    joined = states.join(o.select("order_id", "customer_state", "delivery_days"), "order_id", "inner")
    agg = joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("delivery_days").alias("_days"))
    return agg.select("seller_state", "customer_state", "orders",
                      _avg("_days", "orders", 2).alias("avg_delivery_days"))


def lateness_review_impact(t: RawTables) -> DataFrame:
    o = distinct_orders(t).filter(F.col("order_status") == "delivered")
    r = o.join(op.latest_order_review(t.order_reviews), "order_id", "left")
    agg = r.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("review_score").alias("reviewed"),
        F.sum("review_score").alias("_s"),
        F.count_if(F.col("review_score") <= 2).alias("_neg"),
    )
    return agg.select("is_late", "orders", "reviewed", _avg("_s", "reviewed", 2).alias("avg_score"),
                      exact.pct("_neg", "reviewed", 1).alias("negative_pct"))


def installment_profile(payments: DataFrame) -> DataFrame:
    p = op.clean_payments(payments)
    per_order = p.groupBy("payment_installments", "order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(exact.money("payment_value")).alias("_value"),
        F.count_if(F.col("payment_type") == "credit_card").alias("_card"),
    )
    agg = per_order.groupBy("payment_installments").agg(
        F.sum("_rows").cast("bigint").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(exact.round_money(F.sum("_value")), F.lit(0.0)).alias("total_value"),
        F.sum("_card").alias("_card"),
    )
    return agg.select("payment_installments", "payments", "orders", "total_value",
                      exact.pct("_card", "payments", 1).alias("card_share_pct"))


def freight_share_by_weight_tier(t: RawTables) -> DataFrame:
    items = op.clean_items(t.order_items)
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(exact.money("freight_value")).alias("_freight"),
        F.count("freight_value").alias("_nfreight"),
        F.sum(F.when(both, exact.money("freight_value"))).alias("_f_both"),
        F.sum(F.when(both, exact.money("price"))).alias("_p_both"),
    )
    tiers = op.clean_products(t.products, t.category_translation).select("product_id", "weight_tier")
    joined = per_product.join(tiers, "product_id", "left")
    agg = joined.groupBy("weight_tier").agg(
        F.sum("_items").cast("bigint").alias("items"),
        F.sum("_freight").alias("_freight"), F.sum("_nfreight").alias("_nfreight"),
        F.sum("_f_both").alias("_f_both"), F.sum("_p_both").alias("_p_both"),
    )
    def micros(c: str):
        return (F.col(c) * 1_000_000).cast("decimal(38,0)")

    return agg.select(
        "weight_tier", "items",
        exact.money_mean("_freight", "_nfreight", 2).alias("avg_freight"),
        F.when(F.col("_p_both").isNotNull(), exact.ratio(micros("_f_both") * 100, micros("_p_both"), 1)).alias("freight_pct"),
    )


def _buyer_orders(t: RawTables) -> DataFrame:
    """Distinct cleaned orders of known buyers, with their order totals."""
    people = t.customers.select("customer_id", "customer_unique_id")
    totals = op.order_item_totals(t.order_items).select("order_id", "order_total")
    return distinct_orders(t).join(people, "customer_id", "inner").join(totals, "order_id", "left")


def repeat_customers(t: RawTables) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    agg = _buyer_orders(t).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(ts).alias("first_purchase"),
        F.max(ts).alias("last_purchase"),
        F.coalesce(exact.money_sum("order_total"), F.lit(0.0)).alias("total_spent"),
    )
    return agg.filter(F.col("orders") >= 2)


def monthly_cohort_retention(t: RawTables) -> DataFrame:
    people = t.customers.select("customer_id", "customer_unique_id")
    ts = F.col("order_purchase_timestamp")
    months = (
        op.clean_orders(t.shop_orders).filter(ts.isNotNull())
        .join(people, "customer_id", "inner")
        .select("customer_unique_id", (F.year(ts) * 12 + F.month(ts) - 1).alias("m"))
        .distinct()
    )
    cohorts = months.groupBy("customer_unique_id").agg(F.min("m").alias("c"))
    joined = months.join(cohorts, "customer_unique_id")
    agg = joined.groupBy("c", (F.col("m") - F.col("c")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("persons"))
    year, month = F.floor(F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int")
    cohort = F.format_string("%04d-%02d", year, month)
    return agg.select(cohort.alias("cohort_month"), F.col("month_offset").cast("int").alias("month_offset"),
                      "persons")


def customer_rfm_segments(t: RawTables) -> DataFrame:
    """Recency, frequency and money per buyer, scored 1-5 by position among all buyers.

    Positions come from range-partitioned running counts of distinct values,
    never from a window over all buyers in one task.
    """
    ts = F.col("order_purchase_timestamp")
    o = _buyer_orders(t).filter(ts.isNotNull())
    per = o.groupBy("customer_unique_id").agg(
        F.max(F.to_date(ts)).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(exact.money("order_total")), F.lit(0).cast(exact.MONEY)).alias("_money"),
    )
    per = materialize(per)
    # A global aggregate: exactly one summary row reaches the Spark driver.
    ref_day, n = per.agg(F.max("_last"), F.count(F.lit(1))).collect()[0]
    per = per.select(
        "customer_unique_id",
        F.datediff(F.lit(ref_day), "_last").alias("recency_days"),
        "frequency",
        F.round("_money", 2).alias("_m2"),
    )
    # All three metrics are ranked in one pass: stacked as (metric, value)
    # rows, with the metric as the group. Doubles hold every value exactly
    # (whole days, order counts, 2-decimal money), so equal values stay equal.
    stacked = per.select(F.explode(F.array(
        F.struct(F.lit("r").alias("metric"), F.col("recency_days").cast("double").alias("value")),
        F.struct(F.lit("f").alias("metric"), F.col("frequency").cast("double").alias("value")),
        F.struct(F.lit("m").alias("metric"), F.col("_m2").cast("double").alias("value")),
    )).alias("s")).select("s.metric", "s.value")
    pos = value_positions(stacked, ["metric"], "value")
    # The score only steps up at four values of a metric: the first with a fifth, two fifths ... of all buyers behind it.
    worse = F.when(F.col("metric") == "r", F.lit(n) - F.col("_before") - F.col("_n")).otherwise(F.col("_before"))
    steps = [F.when(worse * 5 >= F.lit(n) * k, F.col("value")) for k in range(1, 5)]
    cuts = pos.groupBy("metric").agg(F.array(*map(F.min, steps)).alias("least"), F.array(*map(F.max, steps)).alias("most"))
    found = {r["metric"]: r for r in cuts.collect()}  # three rows, whatever the number of buyers

    def score(metric: str, column: str) -> Column:
        value, reached = F.col(column).cast("double"), F.lit(1)
        for cut in found[metric]["most" if metric == "r" else "least"] if found else []:
            if cut is not None:
                reached += (value <= cut if metric == "r" else value >= cut).cast("int")
        return reached

    scored = per.withColumns({
        "r_score": score("r", "recency_days"), "f_score": score("f", "frequency"), "m_score": score("m", "_m2")})
    return scored.select(
        "customer_unique_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency",
        F.col("_m2").cast("double").alias("monetary"), "r_score", "f_score", "m_score")


def seller_customer_distance(t: RawTables) -> DataFrame:
    zip_geo = op.zip_geolocation(t.geolocation)
    sellers = op.attach_location(
        t.sellers.select("seller_id", "seller_zip_code_prefix"), "seller_zip_code_prefix", zip_geo, "s_")
    customers = op.attach_location(
        t.customers.select("customer_id", "customer_zip_code_prefix"), "customer_zip_code_prefix", zip_geo, "c_")
    o = distinct_orders(t).select("order_id", "customer_id", "delivery_days")
    pairs = (
        _order_sellers(t)
        .join(o, "order_id", "inner")
        .join(sellers.filter(F.col("s_geo_lat").isNotNull()), "seller_id", "inner")
        .join(customers.filter(F.col("c_geo_lat").isNotNull()), "customer_id", "inner")
    )
    dist = features.great_circle_km("s_geo_lat", "s_geo_lng", "c_geo_lat", "c_geo_lng")
    return pairs.select("order_id", "seller_id", F.round(dist, 1).alias("distance_km"), "delivery_days")


def purchase_weekday_hour(t: RawTables) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    o = distinct_orders(t).filter(ts.isNotNull())
    return o.groupBy("purchase_dow", F.hour(ts).alias("purchase_hour")).agg(F.count(F.lit(1)).alias("orders"))


def status_by_month(t: RawTables) -> DataFrame:
    return distinct_orders(t).groupBy("purchase_year", "purchase_month", "order_status").agg(
        F.count(F.lit(1)).alias("orders"))


def _item_sales(items: DataFrame, key: str) -> DataFrame:
    return op.clean_items(items).filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(exact.money_sum("price"), F.lit(0.0)).alias("revenue"),
    )


def top_products_by_revenue(t: RawTables, k: int = 10) -> DataFrame:
    sales = _item_sales(t.order_items, "product_id")
    top = sales.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    cats = op.clean_products(t.products, t.category_translation).select(
        "product_id", "product_category_name_english")
    ranked = top.join(cats, "product_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())))
    return ranked.select("rank", "product_id", "product_category_name_english", "items", "revenue")


def top_sellers_per_state(t: RawTables, k: int = 3) -> DataFrame:
    sales = _item_sales(t.order_items, "seller_id").join(
        t.sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    w = Window.partitionBy("seller_state").orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    ranked = sales.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("seller_state", "rank", "seller_id", "items", "revenue")


def cumulative_monthly_revenue(t: RawTables) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    totals = op.order_item_totals(t.order_items).select("order_id", "order_total")
    o = distinct_orders(t).filter(ts.isNotNull()).join(totals, "order_id", "left")
    monthly = o.groupBy("purchase_year", "purchase_month").agg(
        F.coalesce(F.sum(exact.money("order_total")), F.lit(0).cast(exact.MONEY)).alias("_rev"))
    # One row per calendar month: a small table, so a single running window is fine.
    w = Window.orderBy("purchase_year", "purchase_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "purchase_year", "purchase_month",
        exact.round_money("_rev").alias("revenue"),
        exact.round_money(F.sum("_rev").over(w)).alias("cumulative_revenue"),
    )


def fulfilment_stage_hours(t: RawTables) -> DataFrame:
    o = distinct_orders(t).filter(
        (F.col("order_status") == "delivered") & F.col("purchase_month").isNotNull())
    spans = {
        "approval_hours": ("order_purchase_timestamp", "order_approved_at"),
        "carrier_hours": ("order_approved_at", "order_delivered_carrier_date"),
        "transit_hours": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    }
    aggs = [F.count(F.lit(1)).alias("orders")]
    for name, (a, b) in spans.items():
        secs = F.timestamp_diff("SECOND", F.col(a), F.col(b))
        aggs += [F.sum(secs).alias(f"_{name}_s"), F.count(secs).alias(f"_{name}_n")]
    agg = o.groupBy("purchase_year", "purchase_month").agg(*aggs)
    return agg.select(
        "purchase_year", "purchase_month", "orders",
        *[exact.ratio(f"_{n}_s", F.col(f"_{n}_n") * 3600, 1).alias(n) for n in spans],
    )


def order_value_quartiles_by_state(t: RawTables) -> DataFrame:
    totals = op.order_item_totals(t.order_items).select("order_id", "order_total")
    o = (
        distinct_orders(t).join(totals, "order_id", "inner").filter(F.col("order_total").isNotNull())
        .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
    )
    return exact_quantiles(o, ["customer_state"], "order_total", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def payment_type_mix_by_month(t: RawTables) -> DataFrame:
    main = op.order_payment_summary(t.order_payments).select("order_id", "main_payment_type")
    o = distinct_orders(t).filter(F.col("purchase_month").isNotNull()).join(main, "order_id", "left")
    agg = o.groupBy("purchase_year", "purchase_month", "main_payment_type").agg(
        F.count(F.lit(1)).alias("orders"))
    month = Window.partitionBy("purchase_year", "purchase_month")
    return agg.withColumn("pct", exact.pct("orders", F.sum("orders").over(month), 1))


def review_response_hours(reviews: DataFrame) -> DataFrame:
    """How quickly reviews are answered, per validated score.

    Every review row counts. ``answered`` rows have both a parsed creation
    date and a parsed answer time; ``avg_answer_hours`` is their mean gap in
    hours (1 decimal, half away from zero) and ``answered_within_day_pct``
    the share answered within 24 hours of creation.
    """
    v = reviews.select(
        parsing.valid_score("review_score").alias("review_score"),
        parsing.parse_time("review_creation_date").alias("_created"),
        parsing.parse_time("review_answer_timestamp").alias("_answered"),
    )
    secs = F.timestamp_diff("SECOND", F.col("_created"), F.col("_answered"))
    agg = v.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(secs).alias("answered"),
        F.sum(secs).alias("_s"),
        F.count_if(secs <= 86_400).alias("_day"),
    )
    return agg.select(
        "review_score", "reviews", "answered",
        exact.ratio("_s", F.col("answered") * 3600, 1).alias("avg_answer_hours"),
        exact.pct("_day", "answered", 1).alias("answered_within_day_pct"),
    )


def seller_delivery_performance(t: RawTables) -> DataFrame:
    """Per seller: delivered orders, mean delivery days, late share and mean days late.

    Orders are delivered cleaned orders with known delivery days, each once;
    a seller counts an order if it sold at least one of its items.
    ``avg_days_late`` is the mean of calendar days past the estimate over the
    seller's late orders.
    """
    o = delivered_orders(t).select(
        "order_id", "delivery_days", "is_late",
        F.datediff(F.to_date("order_delivered_customer_date"),
                   F.to_date("order_estimated_delivery_date")).alias("_late_days"))
    pairs = _order_sellers(t).join(o, "order_id", "inner")
    agg = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("delivery_days").alias("_days"),
        F.count_if("is_late").alias("late_orders"),
        F.sum(F.when(F.col("is_late"), F.col("_late_days"))).alias("_late"),
    )
    return agg.select(
        "seller_id", "delivered_orders",
        exact.ratio("_days", "delivered_orders", 2).alias("avg_delivery_days"),
        "late_orders",
        exact.pct("late_orders", "delivered_orders", 1).alias("late_pct"),
        exact.ratio("_late", "late_orders", 2).alias("avg_days_late"),
    )


def category_review_scores(t: RawTables) -> DataFrame:
    """Review scores per English product category.

    Orders are distinct cleaned orders whose latest review has a valid
    score; an order counts once for every category among its items
    (categories from clean_products, NULL for items without a known product).
    Per category: orders, mean score (2 decimals) and the share of orders
    scored 1 or 2 (1 decimal). Items are reduced to distinct (order, product)
    pairs before the product join, so a hot product costs one row per order.
    """
    scores = op.latest_order_review(t.order_reviews).filter(F.col("review_score").isNotNull()).select(
        "order_id", "review_score")
    orders_scored = distinct_orders(t).select("order_id").join(scores, "order_id", "inner")
    pairs = t.order_items.select("order_id", "product_id").distinct()
    cats = op.clean_products(t.products, t.category_translation).select(
        "product_id", "product_category_name_english")
    order_cats = pairs.join(cats, "product_id", "left").select(
        "order_id", "product_category_name_english").distinct()
    joined = order_cats.join(orders_scored, "order_id", "inner")
    agg = joined.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("review_score").alias("_s"),
        F.count_if(F.col("review_score") <= 2).alias("_neg"),
    )
    return agg.select(
        "product_category_name_english", "orders",
        exact.ratio("_s", "orders", 2).alias("avg_score"),
        exact.pct("_neg", "orders", 1).alias("negative_pct"),
    )


# Jobs over a folder of raw tables.

def monthly_order_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    totals, reviews = op.order_item_totals(t.order_items), op.latest_order_review(t.order_reviews)
    return monthly_order_kpis(distinct_orders(t).join(totals, "order_id", "left").join(reviews, "order_id", "left"))


def seller_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_scorecard(RawTables(spark, folder))


def category_monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_monthly_revenue(RawTables(spark, folder))


def delivery_time_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_time_by_state(RawTables(spark, folder))


def seller_customer_state_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_customer_state_flows(RawTables(spark, folder))


def lateness_review_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return lateness_review_impact(RawTables(spark, folder))


def installment_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return installment_profile(RawTables(spark, folder).order_payments)


def freight_share_by_weight_tier_job(spark: SparkSession, folder: str) -> DataFrame:
    return freight_share_by_weight_tier(RawTables(spark, folder))


def repeat_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_customers(RawTables(spark, folder))


def monthly_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_cohort_retention(RawTables(spark, folder))


def customer_rfm_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rfm_segments(RawTables(spark, folder))


def seller_customer_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_customer_distance(RawTables(spark, folder))


def purchase_weekday_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_weekday_hour(RawTables(spark, folder))


def status_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_by_month(RawTables(spark, folder))


def top_products_by_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_revenue(RawTables(spark, folder))


def top_sellers_per_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_sellers_per_state(RawTables(spark, folder))


def cumulative_monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_monthly_revenue(RawTables(spark, folder))


def fulfilment_stage_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment_stage_hours(RawTables(spark, folder))


def order_value_quartiles_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_value_quartiles_by_state(RawTables(spark, folder))


def payment_type_mix_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_type_mix_by_month(RawTables(spark, folder))


def review_response_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_response_hours(RawTables(spark, folder).order_reviews)


def seller_delivery_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_delivery_performance(RawTables(spark, folder))


def category_review_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_review_scores(RawTables(spark, folder))
