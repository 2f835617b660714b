import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.operators.ranking import exact_quantiles, value_positions


def _rows(seed, n=2500):
    rnd = random.Random(seed)
    groups = ["a", "b", None, "hot", "hot", "hot", "hot"]
    return [(rnd.choice(groups), rnd.choice([None, 5.0, round(rnd.uniform(-50, 100), 2)])) for _ in range(n)]


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_quantiles_match_brute_force(spark, slices):
    rows = _rows(slices)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p90": 0.9}, slices).collect()}
    by = {}
    for g, v in rows:
        if v is not None:
            by.setdefault(g, []).append(v)
    assert set(got) == set(by)
    for g, vs in by.items():
        assert got[g].orders == len(vs)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p90", 0.9)):
            assert got[g][name] == pytest.approx(float(np.quantile(sorted(vs), q)), abs=1e-9)


def test_positions_count_strictly_smaller(spark):
    rows = [(v,) for v in [3, 1, 2, 2, 5, 5, 5, None, 1]]
    df = spark.createDataFrame(rows, "v int")
    got = {r.v: (r._n, r._before) for r in value_positions(df, [], "v", 4).collect()}
    assert got == {1: (2, 0), 2: (2, 2), 3: (1, 4), 5: (3, 5)}


def test_single_value_group(spark):
    df = spark.createDataFrame([("x", 7.0)], "g string, v double")
    r = exact_quantiles(df, ["g"], "v", {"p50": 0.5}).collect()[0]
    assert (r.orders, r.p50) == (1, 7.0)


def test_running_counts_carry_across_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        rows = _rows(99, n=800)
        df = spark.createDataFrame(rows, "g string, v double")
        got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p75": 0.75}, 2).collect()}
        flat = {r.v: (r._n, r._before) for r in value_positions(df.select("v"), [], "v", 2).collect()}
    finally:
        spark.conf.set(key, old)
    by = {}
    for g, v in rows:
        if v is not None:
            by.setdefault(g, []).append(v)
    for g, vs in by.items():
        assert got[g].p50 == pytest.approx(float(np.quantile(sorted(vs), 0.5)), abs=1e-9)
        assert got[g].p75 == pytest.approx(float(np.quantile(sorted(vs), 0.75)), abs=1e-9)
    values = sorted(v for _, v in rows if v is not None)
    for v, (n, before) in flat.items():
        assert before == sum(1 for x in values if x < v) and n == values.count(v)


def test_positions_are_exact_when_range_bounds_are_sampled(spark):
    n = 1_000_000
    rows = spark.range(n).select(F.lit(1).alias("g"), F.pmod(F.col("id") * 7919, F.lit(n)).alias("v"))
    reuse = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        placed = value_positions(rows, ["g"], "v", 16)
        assert placed.agg(F.count("*"), F.sum((F.col("_before") != F.col("v")).cast("int"))).first()[:] == (n, 0)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
