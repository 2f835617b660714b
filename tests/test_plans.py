"""Physical plans: no pair-producing joins, no row-at-a-time Python, pruned scans."""

import datetime as dt
import os

import pytest

from emporium.plans import analytics, audits, estimates, orders, publishing, reports


def _lazy_jobs():
    jobs = {}
    for module in (orders, reports, audits, analytics, estimates):
        for name in dir(module):
            if name.endswith("_job") and name != "input_file_check_job":
                jobs[f"{module.__name__.split('.')[-1]}.{name}"] = getattr(module, name)
    return jobs


JOBS = _lazy_jobs()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_pairs_and_no_row_python(spark, sf0001, no_broadcast, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(reports.late_delivery_rate_job(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "order_approved_at" not in scan and "order_delivered_carrier_date" not in scan
    plan = _plan(reports.raw_payment_types_job(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "payment_value" not in scan and "order_id" not in scan


@pytest.mark.parametrize("job", [
    reports.orders_by_payment_type_job, reports.review_score_by_status_job,
    reports.revenue_tier_summary_job, analytics.monthly_order_kpis_job,
])
def test_reports_without_customer_columns_read_no_customers(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "shop_orders.parquet" in plan and "customers.parquet" not in plan


def test_increment_prunes_months(spark, sf0001, scratch):
    out = os.path.join(scratch, "master")
    publishing.order_etl_run(spark, sf0001, out)
    master = publishing.read_published(spark, out)
    mark = dt.datetime(2023, 11, 15)
    candidates = master.filter(publishing._month_floor_filter(mark))
    changed = publishing.purchased_after(candidates, mark).select("purchase_year", "purchase_month").distinct()
    plan = _plan(changed)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [" in scan and "purchase_year" in scan.split("PartitionFilters: [")[1]
    assert changed.collect() and all((r.purchase_year, r.purchase_month) >= (2023, 11) for r in changed.collect())
