import math
from collections import Counter

import duckdb
import pytest

from emporium.operators.sketches import heavy_hitters
from emporium.plans import estimates
from emporium.plans.expected_sql import expected_sql
from tests.oracle import duck


def test_delivery_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.customer_state: r for r in estimates.approx_delivery_quantiles_job(spark, sf001).collect()}
    con = duck(sf001)
    sql = "WITH clean_orders AS (" + expected_sql("clean_orders") + """)
        SELECT c.customer_state, o.delivery_days
        FROM (SELECT DISTINCT * FROM clean_orders) o LEFT JOIN customers c ON o.customer_id = c.customer_id
        WHERE o.order_status = 'delivered' AND o.delivery_days IS NOT NULL"""
    rows = con.execute(sql).fetchall()
    by = {}
    for state, days in rows:
        by.setdefault(state, []).append(days)
    assert set(got) == set(by)
    for state, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[state].orders == n
        for q, v in ((0.5, got[state].p50), (0.9, got[state].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            tol = max(1, int(0.01 * n))
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_distinct_buyers_within_five_percent(spark, sf001):
    got = {r.customer_state: r for r in estimates.approx_distinct_buyers_by_state_job(spark, sf001).collect()}
    con = duck(sf001)
    sql = "WITH clean_orders AS (" + expected_sql("clean_orders") + """)
        SELECT c.customer_state, count(DISTINCT o.order_id), count(DISTINCT c.customer_unique_id)
        FROM clean_orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1"""
    for state, orders, buyers in con.execute(sql).fetchall():
        assert got[state].orders == orders
        assert abs(got[state].buyers - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("capacity", [5, 50, 1000])
def test_heavy_hitters_error_bound(spark, capacity):
    # Made-up keys: one hot key with a third of the rows, a long tail of rare ones.
    keys = ["hot"] * 3000 + [f"k{i % 40}" for i in range(4000)] + [f"rare{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "seller_id string").repartition(7)
    exact = Counter(keys)
    n = len(keys)
    got = {r.seller_id: r.estimate for r in heavy_hitters(df, "seller_id", capacity).collect()}
    for k, est in got.items():
        assert exact[k] - n / (capacity + 1) <= est <= exact[k]
    for k, c in exact.items():
        if c > n / (capacity + 1):
            assert k in got


def test_top_sellers_bounds(spark, sf001):
    got = estimates.approx_top_sellers_job(spark, sf001).collect()
    con = duck(sf001)
    exact = dict(con.execute("SELECT seller_id, count(*) FROM order_items WHERE seller_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    ids = [r.seller_id for r in got]
    heavy = sum(1 for c in exact.values() if c >= 0.01 * n)
    assert len(ids) == len(set(ids)) <= max(20, heavy + 5)
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in ids
    for r in got:
        assert abs(r.items_estimate - exact[r.seller_id]) <= 0.005 * n


def test_stratified_sample_bounds(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    sample = estimates.stratified_geo_sample_job(spark, folder)
    assert sample.columns == ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                              "geolocation_city", "geolocation_state"]
    got = dict((r[0], r[1]) for r in sample.groupBy("geolocation_state").count().collect())
    totals = dict(duckdb.sql(f"SELECT geolocation_state, count(*) FROM read_parquet('{folder}/geolocation.parquet') GROUP BY 1").fetchall())
    f = 0.01
    for state, n in totals.items():
        k = got.get(state, 0)
        spread = 3 * math.sqrt(f * n * (1 - f)) + 1
        assert f * n - spread <= k <= f * n + spread


def test_a_key_that_starts_late_is_found(spark):
    early = [str(i % 5) for i in range(300)]
    others = [str(i) for i in range(100, 400)]
    keys = early + [k for o in others for k in (o, "late", "late", "late")]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").coalesce(1)
    found = {r.k: r.estimate for r in heavy_hitters(rows, "k", capacity=5).collect()}
    assert 900 - len(keys) / 6 <= found["late"] <= 900
