import pytest

from emporium.plans import analytics
from emporium.plans.expected_sql import expected_sql
from tests.oracle import compare

JOBS = {
    "monthly_order_kpis": analytics.monthly_order_kpis_job,
    "seller_scorecard": analytics.seller_scorecard_job,
    "category_monthly_revenue": analytics.category_monthly_revenue_job,
    "delivery_time_by_state": analytics.delivery_time_by_state_job,
    "seller_customer_state_flows": analytics.seller_customer_state_flows_job,
    "lateness_review_impact": analytics.lateness_review_impact_job,
    "installment_profile": analytics.installment_profile_job,
    "freight_share_by_weight_tier": analytics.freight_share_by_weight_tier_job,
    "repeat_customers": analytics.repeat_customers_job,
    "monthly_cohort_retention": analytics.monthly_cohort_retention_job,
    "customer_rfm_segments": analytics.customer_rfm_segments_job,
    "seller_customer_distance": analytics.seller_customer_distance_job,
    "purchase_weekday_hour": analytics.purchase_weekday_hour_job,
    "status_by_month": analytics.status_by_month_job,
    "top_products_by_revenue": analytics.top_products_by_revenue_job,
    "top_sellers_per_state": analytics.top_sellers_per_state_job,
    "cumulative_monthly_revenue": analytics.cumulative_monthly_revenue_job,
    "fulfilment_stage_hours": analytics.fulfilment_stage_hours_job,
    "order_value_quartiles_by_state": analytics.order_value_quartiles_by_state_job,
    "payment_type_mix_by_month": analytics.payment_type_mix_by_month_job,
    "review_response_hours": analytics.review_response_hours_job,
    "seller_delivery_performance": analytics.seller_delivery_performance_job,
    "category_review_scores": analytics.category_review_scores_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    compare(JOBS[name](spark, folder), folder, expected_sql(name))
