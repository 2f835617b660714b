import os
from decimal import Decimal

import pytest

from emporium.plans import sellers
from emporium.plans.expected_sql import expected_sql
from emporium.sources.tables import RawTables
from tests.oracle import compare

JOBS = ("late_delivery_causes", "seller_payment_split", "seller_record_at_purchase", "item_master_table", "sales_report_cube")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_expected_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    compare(getattr(sellers, f"{name}_job")(spark, data), data, expected_sql(name))


def test_split_amounts_add_up_and_odd_cents_go_to_the_largest_loss(spark, scratch):
    items = [("o", 1, "p", s, None, price, 0.0) for s, price in (("a", 1.0), ("b", 1.0), ("c", 1.0))]
    items += [("alone", 1, "p", "a", None, 5.0, 1.0), ("free", 1, "p", "a", None, None, 2.0)]
    paid = [("o", 1, "card", 1, 0.05), ("alone", 1, "card", 1, 7.01), ("free", 1, "card", 1, 3.0), ("unsold", 1, "card", 1, 4.0)]
    tables = {
        "order_items": (items, "order_id string, order_item_id int, product_id string, seller_id string, "
                               "shipping_limit_date string, price double, freight_value double"),
        "order_payments": (paid, "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    found = {(r.order_id, r.seller_id): r.amount for r in sellers.seller_payment_split(RawTables(spark, scratch)).collect()}
    assert found == {
        ("o", "a"): 0.02, ("o", "b"): 0.02, ("o", "c"): 0.01, ("alone", "a"): 7.01, ("free", None): 3.0, ("unsold", None): 4.0}
    assert sum(Decimal(str(v)) for (order, _), v in found.items() if order == "o") == Decimal("0.05")


def test_publishing_items_again_replaces_the_table(spark, sf0001, scratch):
    tables = RawTables(spark, sf0001)
    first = sellers.publish_item_master(tables, f"{scratch}/items").count()
    again = sellers.publish_item_master(tables, f"{scratch}/items")
    assert again.count() == first == sellers.item_master_table(tables).count() > 0


def test_report_rows_are_split_where_their_orders_and_buyers_are(spark, sf0001):
    """Rows of all 16 subsets, with an order or a buyer each, are many times the input; only sums are shuffled."""
    report = sellers.sales_report_cube(RawTables(spark, sf0001))
    plan = report._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "split#" in line]
    assert dealt and not any(key in line for line in dealt for key in ("order_id#", "buyer#"))
