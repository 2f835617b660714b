import pytest

from emporium.plans import reports
from emporium.plans.expected_sql import expected_sql
from tests.oracle import compare

UNORDERED = {
    "payment_mismatch_orders": reports.payment_mismatch_orders_job,
    "revenue_tier_summary": reports.revenue_tier_summary_job,
}
ORDERED = {
    "raw_order_status": reports.raw_order_status_job,
    "raw_payment_types": reports.raw_payment_types_job,
    "raw_review_scores": reports.raw_review_scores_job,
    "top_customer_states": reports.top_customer_states_job,
    "geo_state_coverage": reports.geo_state_coverage_job,
    "top_categories": reports.top_categories_job,
    "top_seller_states": reports.top_seller_states_job,
    "orders_by_status": reports.orders_by_status_job,
    "orders_by_payment_type": reports.orders_by_payment_type_job,
    "review_score_by_status": reports.review_score_by_status_job,
    "top_order_states": reports.top_order_states_job,
    "late_delivery_rate": reports.late_delivery_rate_job,
    "state_centroids": reports.state_centroids_job,
}


@pytest.mark.parametrize("name", sorted(ORDERED))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ordered_reports(spark, request, name, which):
    folder = request.getfixturevalue(which)
    compare(ORDERED[name](spark, folder), folder, expected_sql(name), ordered=True)


@pytest.mark.parametrize("name", sorted(UNORDERED))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unordered_reports(spark, request, name, which):
    folder = request.getfixturevalue(which)
    compare(UNORDERED[name](spark, folder), folder, expected_sql(name))


def test_late_rate_of_empty_table(spark):
    empty = spark.createDataFrame([], "is_late boolean")
    assert reports.late_delivery_rate(empty).collect()[0].asDict() == {"late": 0, "total": 0, "pct": None}


def test_late_rate_one_in_four(spark):
    rows = spark.createDataFrame([(True,), (False,), (False,), (False,)], "is_late boolean")
    assert reports.late_delivery_rate(rows).collect()[0].asDict() == {"late": 1, "total": 4, "pct": 25.0}
