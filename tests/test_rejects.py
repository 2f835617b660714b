from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporium.plans import orders, rejects
from emporium.plans.expected_sql import expected_sql
from emporium.sources.tables import RawTables
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    compare(rejects.rejected_raw_rows_job(spark, data), data, expected_sql("rejected_raw_rows"))


def as_counter(df):
    """Rows as JSON text, since NaN never equals itself in Python; NULL fields are left out by to_json."""
    return Counter(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())


def test_rejected_and_remaining_rows_are_the_raw_rows(spark, odd, scratch):
    tables = RawTables(spark, odd, extra_columns=True)
    rejects.set_aside_rejected(tables, scratch)
    clean = orders.clean_orders(tables.shop_orders).select("order_id").distinct()
    for name in rejects.ORDER_PARTS:
        written = spark.read.parquet(f"{scratch}/{name}").drop(rejects.REASON)
        assert written.columns == tables[name].columns
        remaining = tables[name].join(clean, "order_id", "left_semi").select(written.columns)
        assert as_counter(written) + as_counter(remaining) == as_counter(tables[name])


def test_running_again_adds_only_new_rows(spark, sf0001, scratch):
    schema = "order_id string, customer_id string, order_status string"
    times = [F.lit("2022-01-01 00:00:00").alias(c) for c in orders.ORDER_TIMES]
    geo = "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string"

    def tables(rows):
        found = RawTables(spark, sf0001)
        found._cache = {name: found[name].limit(0) for name in rejects.ROW_KEYS}
        found._cache["shop_orders"] = spark.createDataFrame(rows, schema).select("*", *times)
        found._cache["geolocation"] = spark.createDataFrame([("1", float("nan"), -50.0, "a", "SP"), ("1", -10.0, -50.0, "a", "SP")], geo)
        return found

    bad, copy, late = ("a", None, "created"), ("a", None, "created"), ("b", "c", None)
    for rows, expected in (([bad, copy], {"a": 2}), ([bad, copy], {"a": 2}), ([bad, copy, late], {"a": 2, "b": 1})):
        counts = rejects.set_aside_rejected(tables([*rows, ("ok", "c", "created")]), scratch).collect()
        assert {r.row_key: r.rows for r in counts if r.table_name == "shop_orders"} == expected
        assert [(r.row_key, r.rows) for r in counts if r.table_name == "geolocation"] == [("1", 1)]
