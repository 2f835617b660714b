"""Property tests: rounding and parsing against Python, and order-independence of the master table."""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emporium.functions import exact, parsing
from emporium.plans import orders
from emporium.sources.schemas import RAW_TABLES

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6), st.integers(0, 4)),
                min_size=1, max_size=200))
def test_ratio_rounds_half_away_from_zero(spark, cases):
    df = spark.createDataFrame(cases, "s long, n long, d int")
    rows = df.select(*[exact.ratio("s", "n", d).alias(f"r{d}") for d in range(5)]).collect()
    for (s, n, _), row in zip(cases, rows):
        for d in range(5):
            q = (Decimal(s) / Decimal(n)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP)
            assert row[d] == float(q)


_SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _python_parse(text):
    if text is None or not _SHAPE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
noise = st.text(alphabet="0123456789-: T/.na", max_size=22)
shaped = st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
                   st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
                   st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))


@SLOW
@given(st.lists(st.one_of(shaped, noise, st.none()), min_size=1, max_size=300))
def test_time_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parsing.parse_time("s")).collect()]
    assert got == [_python_parse(t) for t in texts]


def test_master_ignores_row_order_and_file_split(spark, odd, scratch):
    for name in RAW_TABLES:
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        n = table.num_rows
        order = sorted(range(n), key=lambda i: (i * 104729) % max(n, 1))
        shuffled = table.take(order)
        folder = os.path.join(scratch, f"{name}.parquet")
        os.makedirs(folder)
        for k in range(3):
            pq.write_table(shuffled.slice(k * n // 3, (k + 1) * n // 3 - k * n // 3),
                           os.path.join(folder, f"part-{k}.parquet"))
    a = orders.order_master_table_job(spark, odd).collect()
    b = orders.order_master_table_job(spark, scratch).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_near_ties_of_large_groups_round_correctly(spark):
    row = spark.createDataFrame([(1_000_000, 2_000_001)], "part bigint, whole bigint")
    assert row.select(exact.ratio("part", "whole", 0)).first()[0] == 0.0


def test_a_time_followed_by_a_line_break_does_not_parse(spark):
    row = spark.createDataFrame([("2023-01-01 10:00:00\n",)], "t string")
    assert row.select(parsing.parse_time("t")).first()[0] is None
