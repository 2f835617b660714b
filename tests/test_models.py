"""Held-out quality of the models against simple baselines, at sf0.01 and sf0.1."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emporium.plans import models
from emporium.plans import orders as op
from emporium.plans.analytics import distinct_orders
from emporium.sources.tables import RawTables

SPLIT = pd.Timestamp(2023, 7, 1)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sf01(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _logloss(y, p):
    p = np.clip(np.asarray(p, dtype=float), 1e-12, 1 - 1e-12)
    y = np.asarray(y, dtype=float)
    return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def _orders(spark, folder):
    t = RawTables(spark, folder)
    o = distinct_orders(t).join(t.customers.select("customer_id", "customer_state", "customer_unique_id"),
                                "customer_id", "left")
    return t, o


def _rate_baseline(train, test, key, label):
    overall = train[label].mean()
    rates = train.groupby(key, dropna=False)[label].mean()
    return test[key].map(rates).fillna(overall)


def test_late_delivery_model_beats_state_rates(spark, sf01):
    t, o = _orders(spark, sf01)
    ex = o.filter((F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
                  & F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "customer_state", F.col("is_late").cast("double").alias("y"),
        F.col("order_purchase_timestamp").alias("ts")).toPandas()
    ex["customer_state"] = ex["customer_state"].fillna("none")
    train, test = ex[ex.ts < SPLIT], ex[ex.ts >= SPLIT]
    pred = models.late_delivery_model_job(spark, sf01).toPandas()
    assert len(pred) == len(test) and pred.p_late.between(0, 1).all()
    test = test.merge(pred, on="order_id")
    base = _rate_baseline(train, test, "customer_state", "y")
    assert _logloss(test.y, test.p_late) < _logloss(test.y, base)


def test_negative_review_model_beats_status_rates(spark, sf01):
    t, o = _orders(spark, sf01)
    rev = op.latest_order_review(t.order_reviews).filter(F.col("review_score").isNotNull())
    ex = o.join(rev, "order_id").select(
        "order_id", "order_status", (F.col("review_score") <= 2).cast("double").alias("y"),
        F.col("order_purchase_timestamp").alias("ts")).filter(F.col("ts").isNotNull()).toPandas()
    train, test = ex[ex.ts < SPLIT], ex[ex.ts >= SPLIT]
    pred = models.negative_review_model_job(spark, sf01).toPandas()
    assert len(pred) == len(test) and pred.p_negative.between(0, 1).all()
    test = test.merge(pred, on="order_id")
    base = _rate_baseline(train, test, "order_status", "y")
    assert _logloss(test.y, test.p_negative) < _logloss(test.y, base)


def _auc(y, p):
    y, p = np.asarray(y), np.asarray(p)
    ranks = pd.Series(p).rank().to_numpy()
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_review_text_model_auc(spark, sf01):
    t = RawTables(spark, sf01)
    v = op.validated_reviews(t.order_reviews).filter(
        F.col("has_comment") & F.col("review_score").isNotNull() & (F.col("review_score") != 3)
        & (F.col("review_creation_date") >= F.lit(dt.datetime(2023, 7, 1))))
    truth = v.select("review_id", "order_id", (F.col("review_score") <= 2).cast("double").alias("y")).toPandas()
    pred = models.review_text_sentiment_model_job(spark, sf01).toPandas()
    assert len(pred) == len(truth)
    m = truth.merge(pred, on=["review_id", "order_id"])
    assert len(m) < 500 or _auc(m.y, m.p_negative) >= 0.75


def test_delivery_days_model_beats_state_medians(spark, sf01):
    t, o = _orders(spark, sf01)
    ex = o.filter((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull()
                  & F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_state", F.col("delivery_days").cast("double").alias("y"),
        F.col("order_purchase_timestamp").alias("ts")).toPandas()
    ex["customer_state"] = ex["customer_state"].fillna("none")
    train, test = ex[ex.ts < SPLIT], ex[ex.ts >= SPLIT]
    pred = models.delivery_days_model_job(spark, sf01).toPandas()
    test = test.merge(pred, on="order_id")
    med = train.groupby("customer_state").y.median()
    base = test.customer_state.map(med).fillna(train.y.median())
    assert np.mean(np.abs(test.y - test.predicted_days)) < np.mean(np.abs(test.y - base))


def test_demand_forecast_beats_last_week(spark, sf01):
    t = RawTables(spark, sf01)
    items = op.clean_items(t.order_items).select("order_id", "product_id")
    weeks = distinct_orders(t).filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week_start"))
    cats = op.clean_products(t.products, t.category_translation).select("product_id", "product_category_name_english")
    sold = items.join(weeks, "order_id").join(cats, "product_id", "left").groupBy(
        "product_category_name_english", "week_start").count().toPandas()
    start = dt.date(2023, 10, 2)
    horizon = [start + dt.timedelta(weeks=i) for i in range(13)]
    train = sold[sold.week_start < start]
    last = train[train.week_start == train.week_start.max()].set_index("product_category_name_english")["count"]
    actual = sold.set_index(["product_category_name_english", "week_start"])["count"]
    fc = models.category_demand_forecast_job(spark, sf01).toPandas()
    seen = set(train.product_category_name_english.dropna()) | ({None} if train.product_category_name_english.isna().any() else set())
    assert len(fc) == len(seen) * 13 and (fc.forecast_items >= 0).all()
    err = base = 0.0
    for r in fc.itertuples():
        a = actual.get((r.product_category_name_english, r.week_start), 0)
        err += abs(a - r.forecast_items)
        base += abs(a - last.get(r.product_category_name_english, 0))
    assert set(fc.week_start) == set(horizon)
    assert err < base


def test_repurchase_model_close_to_base_rate(spark, sf01):
    pred = models.customer_repurchase_model_job(spark, sf01).toPandas()
    assert pred.p_repeat.between(0, 1).all()
    t, o = _orders(spark, sf01)
    ts = F.col("order_purchase_timestamp")
    p = o.filter(ts.isNotNull() & F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", "order_id", ts.alias("ts")).toPandas()
    first = p.sort_values(["ts", "order_id"]).groupby("customer_unique_id").first()
    lab = {}
    for person, g in p.groupby("customer_unique_id"):
        f = first.loc[person]
        within = g[(g.order_id != f.order_id) & (g.ts >= f.ts) & (g.ts <= f.ts + pd.Timedelta(days=180))]
        lab[person] = float(len(within) > 0)
    first["y"] = pd.Series(lab)
    train = first[first.ts < pd.Timestamp(2023, 1, 1)]
    test = first[(first.ts >= pd.Timestamp(2023, 1, 1)) & (first.ts < SPLIT)]
    assert len(pred) == len(test)
    m = test.join(pred.set_index("customer_unique_id"))
    rate = train.y.mean()
    assert _logloss(m.y, m.p_repeat) <= 1.01 * _logloss(m.y, np.full(len(m), rate))


def test_scoring_after_observed_write(spark, sf0001, scratch):
    from emporium.plans import publishing
    publishing.order_etl_run(spark, sf0001, os.path.join(scratch, "master"))
    rows = models.late_delivery_model_job(spark, sf0001).collect()
    assert rows and all(0 <= r.p_late <= 1 for r in rows)
    assert models.review_text_sentiment_model_job(spark, sf0001).collect()


def test_freight_quotes_beat_medians_per_item_count(spark, sf01):
    t, o = _orders(spark, sf01)
    ex = o.join(op.order_item_totals(t.order_items), "order_id").filter(
        F.col("freight_total").isNotNull() & F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "item_count", F.col("freight_total").alias("y"), F.col("order_purchase_timestamp").alias("ts")).toPandas()
    train, test = ex[ex.ts < SPLIT], ex[ex.ts >= SPLIT]
    pred = models.freight_cost_model_job(spark, sf01).toPandas()
    assert len(pred) == len(test) and np.isfinite(pred.predicted_freight).all() and (pred.predicted_freight >= 0).all()
    test = test.merge(pred, on="order_id")
    base = test.item_count.map(train.groupby("item_count").y.median()).fillna(train.y.median())
    # Every set of orders is quoted better than by medians, a large one clearly so.
    margin = 0.8 if len(test) >= 500 else 1.0
    assert (test.y - test.predicted_freight).abs().mean() < margin * (test.y - base).abs().mean()


@pytest.mark.parametrize("model, tables", [
    ("late_delivery_model", "shop_orders order_items customers sellers products"),
    ("delivery_days_model", "shop_orders order_items customers"),
    ("negative_review_model", "shop_orders order_items order_reviews customers"),
    ("customer_repurchase_model", "shop_orders customers order_items order_payments order_reviews"),
    ("freight_cost_model", "order_items shop_orders customers sellers products"),
])
def test_models_need_only_their_own_tables(spark, sf0001, scratch, model, tables):
    for name in tables.split():
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    assert getattr(models, f"{model}_job")(spark, scratch).count() > 0
