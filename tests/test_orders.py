import pytest

from emporium.plans import orders
from emporium.plans.expected_sql import expected_sql
from tests.oracle import compare

JOBS = {
    "clean_orders": orders.clean_orders_job,
    "order_item_totals": orders.order_item_totals_job,
    "order_payment_summary": orders.order_payment_summary_job,
    "latest_order_review": orders.latest_order_review_job,
    "clean_products": orders.clean_products_job,
    "zip_geolocation": orders.zip_geolocation_job,
    "customer_geolocation": orders.customer_geolocation_job,
    "order_master_table": orders.order_master_table_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    compare(JOBS[name](spark, folder), folder, expected_sql(name))
