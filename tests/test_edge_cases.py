"""Hand-written rows at the boundaries of each cleaning and derivation rule."""

import datetime as dt

from pyspark.sql import functions as F

from emporium.functions import features, parsing
from emporium.plans import orders as op
from emporium.sources.schemas import RAW_SCHEMAS


def _df(spark, table, rows):
    names = [f.name for f in RAW_SCHEMAS[table].fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS[table])


def _order(oid, status="delivered", bought="2023-01-10 23:59:00", delivered=None, estimate="2023-01-20 00:00:00",
           customer="c"):
    return {"order_id": oid, "customer_id": customer, "order_status": status, "order_purchase_timestamp": bought,
            "order_delivered_customer_date": delivered, "order_estimated_delivery_date": estimate}


def test_clean_orders_rules(spark):
    rows = [
        _order("null-status", status=None),
        _order("blank", status="  "),
        _order("spaced", status=" Delivered ", delivered="2023-01-11 00:01:00"),
        _order("bad-time", bought="n/a"),
        _order("on-estimate", delivered="2023-01-20 00:00:00"),
        _order("second-late", delivered="2023-01-20 00:00:01"),
        _order("no-date", delivered=None),
        _order("late-canceled", status="canceled", delivered="2023-02-01 00:00:00"),
        _order("sunday", bought="2024-01-07 10:00:00"),
        _order("no-customer", customer=None),
    ]
    got = {r.order_id: r for r in op.clean_orders(_df(spark, "shop_orders", rows)).collect()}
    assert "null-status" not in got and "no-customer" not in got
    assert got["blank"].order_status == ""
    assert got["spaced"].order_status == "delivered" and got["spaced"].delivery_days == 1
    assert got["bad-time"].order_purchase_timestamp is None and got["bad-time"].purchase_year is None
    assert [got[k].is_late for k in ("on-estimate", "second-late", "no-date", "late-canceled")] == [False, True, False, False]
    assert got["late-canceled"].delivery_days is None
    s = got["sunday"]
    assert (s.purchase_year, s.purchase_month, s.purchase_dow) == (2024, 1, 1)


def test_item_totals_rules(spark):
    rows = [
        {"order_id": "a", "order_item_id": 1, "product_id": "p1", "seller_id": "s", "price": 10.0, "freight_value": 2.0},
        {"order_id": "a", "order_item_id": 2, "product_id": "p2", "seller_id": "s", "price": 0.0, "freight_value": 3.0},
        {"order_id": "a", "order_item_id": 3, "product_id": "p1", "seller_id": "t", "price": 5.0, "freight_value": -1.0},
        {"order_id": "b", "order_item_id": 1, "product_id": "p1", "seller_id": "s", "price": 0.0, "freight_value": 3.0},
        {"order_id": "c", "order_item_id": None, "product_id": None, "seller_id": "s", "price": float("nan"), "freight_value": float("nan")},
    ]
    got = {r.order_id: r for r in op.order_item_totals(_df(spark, "order_items", rows)).collect()}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a.item_count, a.products_value, a.freight_total, a.order_total) == (3, 15.0, 5.0, 17.0)
    assert a.product_ids == ["p1", "p2"] and a.seller_ids == ["s", "t"]
    assert (b.item_count, b.products_value, b.freight_total, b.order_total) == (1, None, 3.0, None)
    assert (c.item_count, c.products_value, c.freight_total, c.order_total, c.product_ids) == (0, None, None, None, [])


def test_payment_summary_rules(spark):
    def pay(oid, seq, kind, value, inst=1):
        return {"order_id": oid, "payment_sequential": seq, "payment_type": kind, "payment_installments": inst,
                "payment_value": value}
    rows = [
        pay("v", 1, "voucher", 1.0), pay("v", 2, " Voucher", 1.0), pay("v", 3, "credit_card", 98.0, 6),
        pay("n", 1, None, 5.0), pay("n", 2, None, 5.0), pay("n", 3, "credit_card", 5.0),
        pay("tie", 1, "voucher", 10.0), pay("tie", 2, "credit_card", 10.0),
        pay("neg", 1, "boleto", -5.0), pay("neg", 2, "boleto", None),
    ]
    got = {r.order_id: r for r in op.order_payment_summary(_df(spark, "order_payments", rows)).collect()}
    v = got["v"]
    assert (v.total_paid, v.payment_count, v.main_payment_type, v.max_installments) == (100.0, 3, "voucher", 6)
    assert got["n"].main_payment_type is None and got["n"].payment_types == ["credit_card"]
    assert got["tie"].main_payment_type == "credit_card"
    assert got["neg"].total_paid == 0.0 and got["neg"].payment_count == 2


def test_latest_review_rules(spark):
    def rev(rid, oid, score, date, msg=None):
        return {"review_id": rid, "order_id": oid, "review_score": score, "review_creation_date": date,
                "review_comment_message": msg}
    rows = [
        rev("r1", "o1", 5, "2023-01-01 00:00:00"), rev("r2", "o1", 9, "2023-02-01 00:00:00"),
        rev("r3", "o2", 4, "2023-01-01 00:00:00"), rev("r4", "o2", 2, "2023-01-01 00:00:00", "bad"),
        rev("r5", "o3", 3, None, "\t"), rev("r6", "o3", 1, "2023-01-01 00:00:00", "   "),
        rev("r7", "o4", 5, "2023-01-01 00:00:00", "ok"), rev("r8", "o4", 5, "2023-01-01 00:00:00", None),
    ]
    got = {r.order_id: r for r in op.latest_order_review(_df(spark, "order_reviews", rows)).collect()}
    assert (got["o1"].review_score, got["o1"].sentiment) == (None, "unknown")
    assert got["o2"].review_score == 4
    assert (got["o3"].review_score, got["o3"].has_comment) == (1, False)
    assert got["o4"].has_comment is True
    scores = spark.createDataFrame([(s,) for s in range(7)], "s int")
    labels = [r[0] for r in scores.select(features.sentiment(parsing.valid_score("s"))).collect()]
    assert labels == ["unknown", "negative", "negative", "neutral", "positive", "positive", "unknown"]
    tab = spark.createDataFrame([("\t",)], "m string").select(features.has_comment("m")).collect()[0][0]
    assert tab is True


def test_products_rules(spark):
    rows = [
        {"product_id": "u", "product_category_name": "brinquedos", "product_weight_g": None, "product_length_cm": 10,
         "product_height_cm": 10, "product_width_cm": None},
        {"product_id": "big", "product_category_name": None, "product_weight_g": 5001, "product_length_cm": 2000,
         "product_height_cm": 2000, "product_width_cm": 2000},
    ]
    tr = spark.createDataFrame([("casa", "home")], RAW_SCHEMAS["category_translation"])
    got = {r.product_id: r for r in op.clean_products(_df(spark, "products", rows), tr).collect()}
    u = got["u"]
    assert (u.product_category_name_english, u.product_weight_g, u.weight_tier, u.volume_cm3) == ("unknown", 0, "light", 0)
    assert got["big"].volume_cm3 == 8_000_000_000 and got["big"].weight_tier == "heavy"
    w = spark.createDataFrame([(g,) for g in (500, 501, 5000, 5001)], "g int")
    assert [r[0] for r in w.select(features.weight_tier("g")).collect()] == ["light", "medium", "medium", "heavy"]


def test_geolocation_rules(spark):
    rows = [
        ("00001", -33.75, -73.99, " são joão d'el-rei ", "MG"),
        ("00001", 5.27, -34.79, "SÃO JOÃO D'EL-REI", "MG"),
        ("00001", 5.28, -50.0, "x", "MG"),
        ("00001", None, -50.0, "x", "MG"),
        ("00001", float("nan"), -50.0, "x", "MG"),
        ("00001", -20.0, -50.0, "Outra", "SP"),
    ]
    geo = spark.createDataFrame(rows, RAW_SCHEMAS["geolocation"])
    got = {(r.geolocation_zip_code_prefix, r.geolocation_state): r for r in op.zip_geolocation(geo).collect()}
    mg = got[("00001", "MG")]
    assert mg.n_points == 2 and mg.geo_city == "São João D'el-rei"
    customers = spark.createDataFrame([("c1", "u1", "00001", "x", "MG"), ("c2", "u2", "1", "x", "MG")],
                                      RAW_SCHEMAS["customers"])
    joined = {r.customer_id: r for r in op.customer_geolocation(customers, geo).collect()}
    assert len(joined) == 2 and joined["c1"].geo_city == mg.geo_city and joined["c2"].geo_lat is None
    city = spark.createDataFrame([(" são joão d'el-rei ",)], "c string").select(parsing.title_city("c")).collect()[0][0]
    assert city == "São João D'el-rei"


def test_tiers_and_payment_match(spark):
    t = spark.createDataFrame([(x,) for x in (99.99, 100.0, 499.99, 500.0, None)], "t double")
    assert [r[0] for r in t.select(features.revenue_tier("t")).collect()] == ["low", "medium", "medium", "high", "low"]
    p = spark.createDataFrame([(101.0, 100.0), (101.004, 100.0), (101.01, 100.0), (None, 100.0)], "paid double, total double")
    assert [r[0] for r in p.select(features.payment_match("paid", "total")).collect()] == [True, True, False, None]


def test_strict_time_parsing(spark):
    texts = ["2023-01-01 10:00:00", "2022-02-30 12:00:00", "2023-01-01T10:00:00", "2023-01-01 10:00:00.000",
             "n/a", "", "29/04/2023 13:40:04", " 2023-01-01 10:00:00", "2023-01-01 10:00:60", None]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    got = [r[0] for r in df.select(parsing.parse_time("s")).collect()]
    assert got[0] == dt.datetime(2023, 1, 1, 10) and all(v is None for v in got[1:])
    assert df.select(F.count_if(parsing.is_unparsed_time("s"))).collect()[0][0] == 8
