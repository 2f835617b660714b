import os
import shutil

import pyarrow.parquet as pq
import pytest

from emporium.plans.expected_sql import expected_sql
from emporium.streaming import jobs
from emporium.streaming.runtime import StreamPaths
from tests.oracle import compare

STREAMS = {
    "streaming_order_status_counts": (jobs.order_status_counts_stream, "shop_orders"),
    "streaming_hourly_orders": (jobs.hourly_orders_stream, "shop_orders"),
    "streaming_daily_item_revenue": (jobs.daily_item_revenue_stream, "order_items"),
    "streaming_late_delivery_alerts": (jobs.late_delivery_alerts_stream, "shop_orders"),
    "streaming_order_upsert": (jobs.order_upsert_stream, "shop_orders"),
    "streaming_review_sentiment_daily": (jobs.review_sentiment_daily_stream, "order_reviews"),
    "streaming_order_payment_totals": (jobs.order_payment_totals_stream, "order_payments"),
}
TABLES = ["shop_orders", "order_items", "order_payments", "order_reviews", "customers", "products",
          "sellers", "geolocation", "category_translation"]


def _split_copy(src, dst, table, parts):
    """Copy the tables, storing ``table`` as a folder of ``parts`` files in shuffled row order."""
    os.makedirs(dst, exist_ok=True)
    for t in TABLES:
        if t != table:
            shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    n = data.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    data = data.take(order)
    files = []
    for k in range(parts):
        files.append(data.slice(k * n // parts, (k + 1) * n // parts - k * n // parts))
    return files


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_expected_sql(spark, sf001, scratch, name):
    fn, _ = STREAMS[name]
    compare(fn(spark, sf001, StreamPaths(os.path.join(scratch, "job"))), sf001, expected_sql(name))


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_batches_and_restart_give_the_same_result(spark, odd, scratch, name):
    fn, table = STREAMS[name]
    data = os.path.join(scratch, "data")
    files = _split_copy(odd, data, table, 4)
    folder = os.path.join(data, f"{table}.parquet")
    os.makedirs(folder)
    paths = StreamPaths(os.path.join(scratch, "job"))
    for k in range(2):
        pq.write_table(files[k], os.path.join(folder, f"part-{k}.parquet"))
    fn(spark, data, paths, max_files=1)
    for k in range(2, 4):
        pq.write_table(files[k], os.path.join(folder, f"part-{k}.parquet"))
    fn(spark, data, paths, max_files=1)
    result = fn(spark, data, paths, max_files=1)
    compare(result, odd, expected_sql(name))
