import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from emporium.plans.expected_sql import expected_sql
from emporium.streaming.master import order_master_stream
from emporium.streaming.runtime import StreamPaths
from tests.oracle import compare

STREAMED = ("order_payments", "order_reviews", "order_items", "shop_orders")
EXPECTED = f"SELECT DISTINCT * FROM ({expected_sql('order_master_table')})"


def test_any_order_of_arrival_and_a_replayed_batch_give_the_master_table(spark, odd, scratch):
    data, waiting = os.path.join(scratch, "data"), {}
    os.makedirs(data)
    for name in ("customers", "geolocation"):
        shutil.copyfile(os.path.join(odd, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    for name in STREAMED:
        os.makedirs(os.path.join(data, f"{name}.parquet"))
        rows = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        mixed = rows.take(pa.array(sorted(range(rows.num_rows), key=lambda i: i * 7919 % rows.num_rows)))
        half = rows.num_rows // 2
        waiting[name] = [mixed.slice(0, half), mixed.slice(half)]

    def arrive(name, part):
        pq.write_table(waiting[name][part], os.path.join(data, f"{name}.parquet", f"part-{part}.parquet"))

    paths = StreamPaths(os.path.join(scratch, "job"))
    # Payments, reviews and half of the items come before any order.
    for name, part in (("order_payments", 0), ("order_payments", 1), ("order_reviews", 0), ("order_items", 0)):
        arrive(name, part)
    for name in ("shop_orders", "order_items", "order_reviews"):
        if not os.listdir(os.path.join(data, f"{name}.parquet")):
            pq.write_table(waiting[name][0].slice(0, 0), os.path.join(data, f"{name}.parquet", "part-none.parquet"))
    assert order_master_stream(spark, data, paths, max_files=1).count() == 0
    arrive("shop_orders", 0)
    early = order_master_stream(spark, data, paths, max_files=1)
    assert early.count() == early.select("order_id").distinct().count() > 0
    for name in ("shop_orders", "order_items", "order_reviews"):
        arrive(name, 1)
    compare(order_master_stream(spark, data, paths), odd, EXPECTED)

    # The last batch was written, but the run died before it was recorded as done.
    commits = os.path.join(paths.checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.rename(os.path.join(commits, name), os.path.join(scratch, f"moved-{name}"))
    os.rename(os.path.join(paths.root, "versions"), os.path.join(scratch, "versions"))
    compare(order_master_stream(spark, data, paths), odd, EXPECTED)
