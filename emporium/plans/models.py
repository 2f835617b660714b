"""Predictive models of delivery, reviews, demand and repeat buying.

Training and scoring are Spark ML pipelines: features are assembled from the
cleaned tables with joins and aggregations, models are fitted with
distributed optimisers, and only coefficients reach the Spark driver.
Every model trains on orders before a cutoff and scores orders after it, so
its quality can be measured on data it has not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import session
from emporium.session import materialize
from emporium.operators.ranking import exact_quantiles
from emporium.plans import orders as op
from emporium.plans.analytics import distinct_orders
from emporium.sources.tables import RawTables

SPLIT = dt.datetime(2023, 7, 1)
REPURCHASE_TRAIN_END = dt.datetime(2023, 1, 1)
REPURCHASE_WINDOW_DAYS = 180
FORECAST_START = dt.date(2023, 10, 2)
FORECAST_WEEKS = 13
LEVEL_WEEKS = 26
SHAPE_BASE_WEEKS = 8

# Accented letters folded to plain ones for review text (lower case only).
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def _ts(d: dt.datetime):
    return F.lit(d).cast("timestamp_ntz")


def order_features(t: RawTables) -> DataFrame:
    """Per distinct cleaned order: its buyer, items and times, plus outcomes.

    Reads orders, items and customers. Items are reduced to one row per order
    before they meet the orders. Outcome columns (delivery, lateness) are kept
    for labels and for models that may use them.
    """
    per_order = op.clean_items(t.order_items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.count_distinct("seller_id").alias("n_sellers"),
    )
    buyers = t.customers.select("customer_id", "customer_unique_id", "customer_state")
    o = distinct_orders(t).join(buyers, "customer_id", "left").join(per_order, "order_id", "left")
    pur, est = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    return o.select(
        "order_id", "customer_id", "customer_unique_id", "order_status", "delivery_days", "is_late",
        pur.alias("purchased_at"), "order_delivered_customer_date", est.alias("estimated_at"),
        F.coalesce("customer_state", F.lit("none")).alias("state"),
        F.coalesce("n_items", F.lit(0)).cast("double").alias("n_items"),
        F.log1p(F.coalesce("price_sum", F.lit(0.0))).alias("log_price"),
        F.log1p(F.coalesce("freight_sum", F.lit(0.0))).alias("log_freight"),
        F.coalesce("n_sellers", F.lit(0)).cast("double").alias("n_sellers"),
        F.coalesce(F.datediff(F.to_date(est), F.to_date(pur)), F.lit(0)).cast("double").alias("promised_days"),
        F.month(pur).cast("string").alias("month"),
        F.dayofweek(pur).cast("double").alias("dow"),
        F.hour(pur).cast("double").alias("hour"),
        (F.month(pur).isin(11, 12)).cast("double").alias("peak"),
    )


def parcel_features(t: RawTables) -> DataFrame:
    """Per order what is shipped and from where: weight, volume and the sellers' states."""
    size = [F.coalesce(F.col(f"product_{side}_cm"), F.lit(0)).cast("double") for side in ("length", "height", "width")]
    products = t.products.select(
        "product_id", F.col("product_weight_g").cast("double").alias("weight"), (size[0] * size[1] * size[2]).alias("volume"))
    items = t.order_items.select("order_id", "product_id", "seller_id")
    parcels = items.join(products, "product_id", "left").join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    return parcels.groupBy("order_id").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight_sum"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume_sum"),
        F.collect_set("seller_state").alias("seller_states"),
    )


def purchase_features(t: RawTables) -> DataFrame:
    """:func:`order_features` with what is shipped and from where."""
    both = order_features(t).join(parcel_features(t), "order_id", "left")
    return both.withColumns({
        "log_weight": F.log1p(F.coalesce("weight_sum", F.lit(0.0))),
        "log_volume": F.log1p(F.coalesce("volume_sum", F.lit(0.0))),
        "same_state": F.coalesce(F.array_contains("seller_states", F.col("state")), F.lit(False)).cast("double"),
    })


PURCHASE_NUMERIC = [
    "n_items", "log_price", "log_freight", "log_weight", "log_volume", "n_sellers", "same_state",
    "promised_days", "dow", "hour", "peak",
]
PURCHASE_CATEGORICAL = ["state", "month"]


def _stages(categorical: list[str], numeric: list[str]):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in categorical]
    hot = OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical],
                        handleInvalid="keep")
    num = VectorAssembler(inputCols=numeric, outputCol="num", handleInvalid="keep")
    scale = StandardScaler(inputCol="num", outputCol="num_s", withMean=True, withStd=True)
    allv = VectorAssembler(inputCols=["num_s", *[f"{c}_v" for c in categorical]], outputCol="features")
    return [*idx, hot, num, scale, allv]


def _categories(df: DataFrame, categorical) -> DataFrame:
    """Give NULL and blank category values names of their own for one-hot encoding."""
    return df.withColumns({
        c: F.when(F.col(c).isNull(), "(none)").when(F.trim(F.col(c)) == "", "(blank)").otherwise(F.col(c))
        for c in categorical
    })


def fit_saved(pipeline: Pipeline, train: DataFrame, name: str) -> PipelineModel:
    """Fit, save the model under the shared folder, and return the saved copy.

    Scoring with the reloaded model keeps training summaries (which hold the
    session) out of the tasks, and leaves the fitted model on shared storage.
    """
    path = session.job_folder(train.sparkSession, f"models/{name}")
    pipeline.fit(train).write().save(path)
    return PipelineModel.load(path)


def _classify(train: DataFrame, score: DataFrame, categorical, numeric, label: str, reg: float,
              name: str) -> DataFrame:
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                            maxIter=200)
    model = fit_saved(Pipeline(stages=[*_stages(categorical, numeric), lr]), _categories(train, categorical), name)
    return model.transform(_categories(score, categorical)).withColumn("p", vector_to_array("probability")[1])


def _delivered(f: DataFrame) -> DataFrame:
    return f.filter(
        (F.col("order_status") == "delivered") & F.col("purchased_at").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull())


def late_delivery_model(t: RawTables) -> DataFrame:
    """Probability of late delivery from facts known at purchase; scores orders from the cutoff on."""
    ex = materialize(_delivered(purchase_features(t)).withColumn("label", F.col("is_late").cast("double")))
    train = ex.filter(F.col("purchased_at") < _ts(SPLIT))
    score = ex.filter(F.col("purchased_at") >= _ts(SPLIT))
    out = _classify(train, score, PURCHASE_CATEGORICAL, PURCHASE_NUMERIC, "label", 0.01, "late_delivery")
    return out.select("order_id", F.col("p").alias("p_late"))


def delivery_days_model(t: RawTables) -> DataFrame:
    """Delivery days predicted at purchase by additive medians.

    prediction = median delivery days of the customer's state
               + median remaining difference in the purchase season
                 (the November-December peak or the rest of the year).
    Medians are least-absolute-error fits, matching the error the model is
    measured by; they are computed with range-partitioned positions, so a
    state holding most orders is never gathered in one task. States unseen
    in training fall back to the overall median.
    """
    ex = materialize(_delivered(order_features(t)).filter(F.col("delivery_days").isNotNull()).select(
        "order_id", "state", "peak", "purchased_at", F.col("delivery_days").cast("double").alias("y")))
    train = ex.filter(F.col("purchased_at") < _ts(SPLIT))
    score = ex.filter(F.col("purchased_at") >= _ts(SPLIT))
    by_state = exact_quantiles(train, ["state"], "y", {"state_med": 0.5}).drop("orders")
    # One number: the overall median, for states unseen in training.
    overall = exact_quantiles(train, [], "y", {"all_med": 0.5}).collect()
    all_med = overall[0]["all_med"] if overall else None
    resid = train.join(by_state, "state").select("peak", (F.col("y") - F.col("state_med")).alias("r"))
    by_season = exact_quantiles(resid, ["peak"], "r", {"season_med": 0.5}).drop("orders")
    scored = score.join(by_state, "state", "left").join(by_season, "peak", "left")
    pred = F.coalesce("state_med", F.lit(all_med).cast("double")) + F.coalesce("season_med", F.lit(0.0))
    return scored.select("order_id", pred.alias("predicted_days"))


def freight_cost_model(t: RawTables) -> DataFrame:
    """An order's freight quoted at checkout, from its parcels and the places they go between.

    A carrier charges per item by weight and distance, so the mean freight per
    item is fitted by a linear model and multiplied by the number of items. The
    fit minimises Huber's loss: close to absolute error, which quotes are judged
    by, and hardly moved by a few odd charges.
    """
    freight = op.order_item_totals(t.order_items).select("order_id", F.col("freight_total").alias("paid"))
    f = order_features(t).drop("log_freight").join(parcel_features(t), "order_id").join(freight, "order_id")
    ex = materialize(f.filter(F.col("purchased_at").isNotNull() & F.col("paid").isNotNull()).select(
        "order_id", "purchased_at", "state", "n_items", (F.col("paid") / F.col("n_items")).alias("y"),
        F.coalesce(F.array_min("seller_states"), F.lit("none")).alias("seller_state"),
        F.coalesce(F.array_contains("seller_states", F.col("state")), F.lit(False)).cast("double").alias("same_state"),
        (F.col("weight_sum") / F.col("n_items")).alias("weight"),
        (F.col("volume_sum") / F.col("n_items")).alias("volume"),
        (F.exp("log_price") / F.col("n_items")).alias("price"),
    ))
    places, numeric = ["state", "seller_state"], ["same_state", "weight", "volume", "price", "n_items"]
    regression = LinearRegression(featuresCol="features", labelCol="y", loss="huber", regParam=0.001, maxIter=200)
    train = ex.filter(F.col("purchased_at") < _ts(SPLIT))
    model = fit_saved(Pipeline(stages=[*_stages(places, numeric), regression]), _categories(train, places), "freight_cost")
    out = model.transform(_categories(ex.filter(F.col("purchased_at") >= _ts(SPLIT)), places))
    quote = F.greatest(F.col("prediction") * F.col("n_items"), F.lit(0.0))
    return out.select("order_id", quote.alias("predicted_freight"))


def _review_examples(t: RawTables) -> DataFrame:
    review = op.latest_order_review(t.order_reviews).select("order_id", "review_score")
    ex = order_features(t).join(review, "order_id", "inner").filter(F.col("review_score").isNotNull())
    late_days = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("estimated_at"))
    return ex.select(
        "*",
        F.coalesce(F.col("delivery_days").cast("double"), F.lit(-1.0)).alias("days"),
        F.col("delivery_days").isNull().cast("double").alias("undelivered"),
        F.col("is_late").cast("double").alias("late"),
        F.coalesce(late_days.cast("double"), F.lit(0.0)).alias("late_days"),
        F.greatest(F.coalesce(late_days.cast("double"), F.lit(0.0)), F.lit(0.0)).alias("late_days_pos"),
        (F.col("review_score") <= 2).cast("double").alias("label"),
    )


def negative_review_model(t: RawTables) -> DataFrame:
    """Probability that an order's review is negative, from its delivery experience (no review data)."""
    ex = materialize(_review_examples(t))
    train = ex.filter(F.col("purchased_at") < _ts(SPLIT))
    score = ex.filter(F.col("purchased_at") >= _ts(SPLIT))
    numeric = ["days", "undelivered", "late", "late_days", "late_days_pos", "n_items",
               "log_price", "log_freight", "n_sellers", "promised_days"]
    # Customer state adds many sparse columns and little signal here; leaving it
    # out and regularising more keeps small samples from overfitting.
    out = _classify(train, score, ["order_status"], numeric, "label", 0.05, "negative_review")
    return out.select("order_id", F.col("p").alias("p_negative"))


def review_text_sentiment_model(reviews: DataFrame) -> DataFrame:
    """Probability that a review is negative from its message text alone.

    Text is lower-cased and accent-folded, split into words, hashed into
    term frequencies, weighted by IDF and fed to a regularised logistic
    regression trained on reviews before the cutoff.
    """
    v = op.validated_reviews(reviews).filter(
        F.col("has_comment") & F.col("review_score").isNotNull() & (F.col("review_score") != 3))
    text = F.translate(F.lower("review_comment_message"), ACCENTED, PLAIN)
    ex = materialize(v.select("review_id", "order_id", "review_creation_date", text.alias("text"),
                              (F.col("review_score") <= 2).cast("double").alias("label")))
    train = ex.filter(F.col("review_creation_date") < _ts(SPLIT))
    score = ex.filter(F.col("review_creation_date") >= _ts(SPLIT))
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=100),
    ]
    model = fit_saved(Pipeline(stages=stages), train, "review_text")
    out = model.transform(score)
    return out.select("review_id", "order_id", vector_to_array("probability")[1].alias("p_negative"))


def customer_repurchase_model(t: RawTables) -> DataFrame:
    """Probability that a first-time buyer orders again within 180 days.

    Features come from the person's first order only. A strongly
    regularised logistic regression keeps predictions near the base rate
    when repeat buying carries little signal.
    """
    f = order_features(t).filter(F.col("purchased_at").isNotNull() & F.col("customer_unique_id").isNotNull())
    first = f.groupBy("customer_unique_id").agg(
        F.min(F.struct("purchased_at", "order_id")).alias("_first"))
    first = first.select("customer_unique_id", F.col("_first.purchased_at").alias("first_at"),
                         F.col("_first.order_id").alias("first_order"))
    window_end = F.col("first_at") + F.expr(f"INTERVAL {REPURCHASE_WINDOW_DAYS} DAYS")
    again = f.select("customer_unique_id", "order_id", "purchased_at").join(first, "customer_unique_id").filter(
        (F.col("order_id") != F.col("first_order")) & (F.col("purchased_at") >= F.col("first_at"))
        & (F.col("purchased_at") <= window_end)).select("customer_unique_id").distinct().withColumn("label", F.lit(1.0))
    review = op.latest_order_review(t.order_reviews).select("order_id", "review_score")
    pay = op.order_payment_summary(t.order_payments).select("order_id", "max_installments", "main_payment_type")
    ex = (
        first.join(f.withColumnRenamed("order_id", "first_order"), ["customer_unique_id", "first_order"])
        .join(review.withColumnRenamed("order_id", "first_order"), "first_order", "left")
        .join(pay.withColumnRenamed("order_id", "first_order"), "first_order", "left")
        .join(again, "customer_unique_id", "left")
        .filter(F.col("first_at") < _ts(SPLIT))
        .select(
            "*",
            F.coalesce("label", F.lit(0.0)).alias("y"),
            F.coalesce(F.col("review_score").cast("double"), F.lit(0.0)).alias("score"),
            F.col("review_score").isNull().cast("double").alias("no_review"),
            F.coalesce(F.col("delivery_days").cast("double"), F.lit(-1.0)).alias("days"),
            F.col("is_late").cast("double").alias("late"),
            F.coalesce("main_payment_type", F.lit("none")).alias("pay_type"),
            F.coalesce(F.col("max_installments").cast("double"), F.lit(0.0)).alias("installments"),
        )
    )
    ex = materialize(ex)
    train = ex.filter(F.col("first_at") < _ts(REPURCHASE_TRAIN_END))
    score = ex.filter(F.col("first_at") >= _ts(REPURCHASE_TRAIN_END))
    numeric = ["score", "no_review", "days", "late", "installments", "n_items", "log_price", "log_freight"]
    out = _classify(train, score, ["state", "pay_type"], numeric, "y", 0.5, "repurchase")
    return out.select("customer_unique_id", F.col("p").alias("p_repeat"))


def category_demand_forecast(t: RawTables) -> DataFrame:
    """Weekly items per English category for the 13 weeks after the cutoff.

    forecast = category level × week shape. The level is the category's median
    weekly items over the last 26 training weeks (weeks without sales count
    as 0); a median suits the absolute error forecasts are judged by, and
    sparse categories. The shape is the ratio, over all categories together,
    of items in the same week one year earlier to the mean of the 8 weeks
    before that year's cutoff, so the late-November peak carries over.
    """
    items = op.clean_items(t.order_items).select("order_id", "product_id")
    weeks = distinct_orders(t).filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week_start"))
    cats = op.clean_products(t.products, t.category_translation).select(
        "product_id", "product_category_name_english")
    per_product = items.join(weeks, "order_id").groupBy("product_id", "week_start").agg(
        F.count(F.lit(1)).alias("items"))
    sold = per_product.join(cats, "product_id", "left").groupBy(
        "product_category_name_english", "week_start").agg(F.sum("items").alias("items"))
    start = F.lit(FORECAST_START)
    train = sold.filter(F.col("week_start") < start)
    seen = train.select("product_category_name_english").distinct()
    # Level: median weekly items over the last LEVEL_WEEKS training weeks, a
    # week without sales counting as 0. Each median covers exactly
    # LEVEL_WEEKS values, so gathering them per category is bounded.
    recent = F.array(*[F.lit(FORECAST_START - dt.timedelta(weeks=k)) for k in range(1, LEVEL_WEEKS + 1)])
    grid = seen.select("product_category_name_english", F.explode(recent).alias("week_start"))
    # Products without a category have a history too, so NULL matches NULL.
    same = grid["product_category_name_english"].eqNullSafe(train["product_category_name_english"])
    filled = grid.join(train, same & (grid["week_start"] == train["week_start"]), "left").select(
        grid["product_category_name_english"], F.coalesce("items", F.lit(0)).alias("items"))
    levels = filled.groupBy("product_category_name_english").agg(
        F.median(F.col("items").cast("double")).alias("level"))
    last_year = FORECAST_START - dt.timedelta(weeks=52)
    totals = sold.groupBy("week_start").agg(F.sum("items").alias("total"))
    base_from = last_year - dt.timedelta(weeks=SHAPE_BASE_WEEKS)
    horizon = [FORECAST_START + dt.timedelta(weeks=i) for i in range(FORECAST_WEEKS)]
    previous = [w - dt.timedelta(weeks=52) for w in horizon]
    # The shape needs weekly totals of the horizon's weeks one year back and of
    # the SHAPE_BASE_WEEKS before that: a number of rows bounded by the parameters.
    wanted = totals.filter(
        ((F.col("week_start") >= F.lit(base_from)) & (F.col("week_start") < F.lit(last_year)))
        | F.col("week_start").isin(previous)).collect()
    by_week = {r["week_start"]: r["total"] for r in wanted}
    base = sum(v for w, v in by_week.items() if base_from <= w < last_year) / SHAPE_BASE_WEEKS
    shape = [(by_week[p] / base) if base > 0 and p in by_week else 1.0 for p in previous]
    weeks = F.array(*[F.struct(F.lit(w).alias("week_start"), F.lit(float(x)).alias("shape"))
                      for w, x in zip(horizon, shape)])
    grid = levels.select("product_category_name_english", "level", F.explode(weeks).alias("w"))
    return grid.select(
        "product_category_name_english", F.col("w.week_start").alias("week_start"),
        F.greatest(F.col("level") * F.col("w.shape"), F.lit(0.0)).alias("forecast_items"))


def late_delivery_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery_model(RawTables(spark, folder))


def negative_review_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return negative_review_model(RawTables(spark, folder))


def review_text_sentiment_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_text_sentiment_model(RawTables(spark, folder).order_reviews)


def delivery_days_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_days_model(RawTables(spark, folder))


def freight_cost_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return freight_cost_model(RawTables(spark, folder))


def category_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_demand_forecast(RawTables(spark, folder))


def customer_repurchase_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_repurchase_model(RawTables(spark, folder))

