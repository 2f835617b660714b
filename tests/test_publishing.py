import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from emporium.plans import orders, publishing
from emporium.plans.expected_sql import expected_sql
from emporium.sources.tables import RawTables
from tests.oracle import compare, spark_rows

JOBS = {
    "order_etl_run": publishing.order_etl_run_job,
    "master_partition_counts": publishing.master_partition_counts_job,
    "incremental_master_publish": publishing.incremental_master_publish_job,
    "publish_result_check": publishing.publish_result_check_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql(spark, sf001, name):
    compare(JOBS[name](spark, sf001), sf001, expected_sql(name))


def _master(spark, folder):
    return orders.master_from_tables(RawTables(spark, folder))


def _multiset(df):
    return sorted(map(repr, spark_rows(df.select(*orders.MASTER_COLUMNS))))


def test_etl_writes_master_rows_and_reports(spark, odd, scratch):
    out = os.path.join(scratch, "master")
    stages = {r.stage: r.rows for r in publishing.order_etl_run(spark, odd, out, os.path.join(scratch, "rep")).collect()}
    assert list(stages) == list(publishing.STAGES)
    published = publishing.read_published(spark, out)
    assert published.count() == stages["master"] == stages["orders_clean"]
    assert dict(published.dtypes)["purchase_year"] == "int"
    assert _multiset(published) == _multiset(_master(spark, odd))
    assert spark.read.parquet(os.path.join(scratch, "rep", "late_delivery_rate")).count() == 1


def test_in_order_increments_equal_one_full_load(spark, sf0001, scratch):
    master = _master(spark, sf0001).cache()
    pub, ledger = os.path.join(scratch, "pub"), os.path.join(scratch, "ledger")
    cut1, cut2 = dt.datetime(2022, 3, 15, 12), dt.datetime(2023, 6, 1)
    ts = F.col("order_purchase_timestamp")
    first = master.filter(ts.isNull() | (ts <= F.lit(cut1)))
    publishing.incremental_master_publish(spark, first, pub, ledger)
    second = master.filter(ts.isNull() | (ts <= F.lit(cut2)))
    publishing.incremental_master_publish(spark, second, pub, ledger)
    after = publishing.incremental_master_publish(spark, master, pub, ledger)
    assert _multiset(after) == _multiset(master)
    again = publishing.incremental_master_publish(spark, master, pub, ledger)
    assert _multiset(again) == _multiset(master)
    runs = spark.read.parquet(ledger).orderBy("job_run_at").collect()
    assert [r.status for r in runs] == ["SUCCESS"] * 4
    assert runs[-1].output_records == 0 and runs[-1].high_water_mark == runs[-2].high_water_mark
    newest = master.agg(F.max(ts)).collect()[0][0]
    assert runs[-1].high_water_mark == newest
    check = publishing.publish_result_check(spark, master, pub, ledger)
    assert all(r.ok for r in check.collect())
    master.unpersist()


def test_new_order_in_published_month_keeps_old_rows(spark, sf0001, scratch):
    master = _master(spark, sf0001)
    ts = F.col("order_purchase_timestamp")
    pub, ledger = os.path.join(scratch, "pub"), os.path.join(scratch, "ledger")
    cut = dt.datetime(2023, 5, 15)
    publishing.incremental_master_publish(spark, master.filter(ts.isNull() | (ts <= F.lit(cut))), pub, ledger)
    after = publishing.incremental_master_publish(spark, master, pub, ledger)
    def may(df):
        return df.filter((F.col("purchase_year") == 2023) & (F.col("purchase_month") == 5)).count()

    assert may(after) == may(master)


def test_check_fails_without_ledger(spark, sf0001, scratch):
    master = _master(spark, sf0001)
    pub = os.path.join(scratch, "pub")
    publishing.write_partitioned(master, pub)
    with pytest.raises(publishing.PublishCheckError):
        publishing.publish_result_check(spark, master, pub, os.path.join(scratch, "none"))


def test_check_flags_a_missing_partition(spark, sf0001, scratch):
    master = _master(spark, sf0001)
    pub = os.path.join(scratch, "pub")
    publishing.write_partitioned(master.filter(F.col("purchase_month") != 1), pub)
    check = publishing.publish_result_check(spark, master, pub, None)
    bad = [r for r in check.collect() if not r.ok]
    assert bad and all(r.purchase_month == 1 and r.actual == 0 for r in bad)


def test_partition_counts_fail_when_missing(spark, scratch):
    with pytest.raises(FileNotFoundError):
        publishing.master_partition_counts(spark, os.path.join(scratch, "absent"))


def test_daily_refresh_returns_success_row(spark, sf0001, scratch):
    row = publishing.daily_order_refresh(spark, sf0001, os.path.join(scratch, "root")).collect()[0]
    master_rows = _master(spark, sf0001).count()
    assert row.status == "SUCCESS" and row.total_records == master_rows and row.output_records == master_rows


def test_second_run_cannot_overlap(spark, sf0001, scratch):
    root = os.path.join(scratch, "root")
    with publishing.RunLock(spark, os.path.join(root, "_locks")):
        with pytest.raises(publishing.RunInProgressError):
            publishing.daily_order_refresh(spark, sf0001, root)
    assert os.listdir(os.path.join(root, "_locks")) == []


def test_a_crashed_run_stops_blocking_once_stale(spark, scratch):
    locks = os.path.join(scratch, "locks")
    os.makedirs(locks)
    crashed = os.path.join(locks, "000000000000001-dead")
    open(crashed, "w").close()
    os.utime(crashed, (1, 1))
    with publishing.RunLock(spark, locks, stale_after=60):
        pass
    assert os.listdir(locks) == ["000000000000001-dead"]


def test_failed_refresh_records_nothing_and_restart_succeeds(spark, sf0001, scratch):
    import shutil
    data, root = os.path.join(scratch, "data"), os.path.join(scratch, "root")
    os.makedirs(data)
    for f in os.listdir(sf0001):
        if f != "order_reviews.parquet":
            shutil.copy(os.path.join(sf0001, f), os.path.join(data, f))
    from emporium.plans.audits import MissingInputsError
    with pytest.raises(MissingInputsError):
        publishing.daily_order_refresh(spark, data, root)
    assert publishing.read_ledger(spark, os.path.join(root, "ledger")) is None
    shutil.copy(os.path.join(sf0001, "order_reviews.parquet"), os.path.join(data, "order_reviews.parquet"))
    first = publishing.daily_order_refresh(spark, data, root).collect()[0]
    again = publishing.daily_order_refresh(spark, data, root).collect()[0]
    assert first.status == again.status == "SUCCESS" and again.output_records == 0
    published = publishing.read_published(spark, os.path.join(root, "published"))
    assert published.count() == first.total_records


def test_a_run_with_only_unparsed_times_does_not_hide_later_rows(spark, sf0001, scratch):
    master = _master(spark, sf0001)
    pub, ledger = os.path.join(scratch, "pub"), os.path.join(scratch, "ledger")
    untimed = master.limit(3).withColumns({
        "order_purchase_timestamp": F.lit(None).cast("timestamp_ntz"),
        "purchase_year": F.lit(None).cast("int"), "purchase_month": F.lit(None).cast("int")})
    timed = master.filter(F.col("order_purchase_timestamp").isNotNull())
    publishing.incremental_master_publish(spark, untimed, pub, ledger)
    after = publishing.incremental_master_publish(spark, timed.unionByName(untimed), pub, ledger)
    assert after.count() == timed.count() + 3


def test_a_late_order_fails_the_run_and_a_full_one_recovers(spark, sf0001, scratch):
    master = _master(spark, sf0001).cache()
    pub, ledger = os.path.join(scratch, "pub"), os.path.join(scratch, "ledger")
    late = master.filter("purchase_year = 2021").orderBy("order_id").select("order_id").first()[0]
    publishing.incremental_master_publish(spark, master.filter(F.col("order_id") != late), pub, ledger, check_all=True)
    with pytest.raises(publishing.PublishCheckError):
        publishing.incremental_master_publish(spark, master, pub, ledger, check_all=True)
    assert publishing.read_ledger(spark, ledger).count() == 1
    after = publishing.incremental_master_publish(spark, master, pub, ledger, full=True, check_all=True)
    assert _multiset(after) == _multiset(master)
    master.unpersist()


def test_a_lock_excludes_runs_named_before_and_after_it(spark, scratch):
    held, other = (publishing.RunLock(spark, os.path.join(scratch, "locks")) for _ in range(2))
    for mine, theirs in ((held, other), (other, held)):
        with mine:
            with pytest.raises(publishing.RunInProgressError):
                theirs.__enter__()


def _files(folder, month):
    return sorted(os.listdir(os.path.join(folder, *(f"{c}={v}" for c, v in zip(publishing.PARTITION_COLUMNS, month)))))


def test_republishing_rewrites_only_months_that_differ(spark, odd, scratch):
    path, pub, ledger = (os.path.join(scratch, name) for name in ("master", "pub", "ledger"))
    publishing.write_partitioned(_master(spark, odd), path)
    master = publishing.read_published(spark, path)
    late, changed, twice = [r.order_id for r in master.filter("purchase_year = 2022 and purchase_month in (3, 5, 7)")
                            .groupBy("purchase_month").agg(F.min("order_id").alias("order_id")).orderBy("purchase_month").collect()]
    # Made up for the test: the first state lacks an order and all untimed ones, has another
    # total for a second, repeats a third, and holds a month that later disappears.
    ghost = master.limit(1).withColumns({"purchase_year": F.lit(1999), "purchase_month": F.lit(12)})
    first = master.filter((F.col("order_id") != late) & F.col("purchase_year").isNotNull()).withColumn(
        "order_total", F.when(F.col("order_id") == changed, F.lit(-1.0)).otherwise(F.col("order_total")))
    first = first.unionByName(first.filter(F.col("order_id") == twice)).unionByName(ghost)
    publishing.write_partitioned(first, pub)
    untouched = _files(pub, (2022, 4))
    report = publishing.republish_changed_months(spark, master, pub, ledger).collect()
    assert {(r.purchase_year, r.purchase_month) for r in report if r.rewritten} == {
        (2022, 3), (2022, 5), (2022, 7), (None, None)}
    assert _multiset(publishing.read_published(spark, pub)) == _multiset(master)
    assert _files(pub, (2022, 4)) == untouched
    assert sum(r.rows_after for r in report) == master.count()
    again = publishing.republish_changed_months(spark, master, pub, ledger).collect()
    assert not any(r.rewritten for r in again) and all(r.rows_before == r.rows_after for r in again)
    assert [r.output_records for r in publishing.read_ledger(spark, ledger).orderBy("job_run_at").collect()][1] == 0


def test_days_without_orders_publish_an_empty_table(spark, sf0001, scratch):
    import shutil

    import pyarrow.parquet as pq
    data, root = os.path.join(scratch, "data"), os.path.join(scratch, "root")
    shutil.copytree(sf0001, data)
    orders_file = os.path.join(data, "shop_orders.parquet")
    os.chmod(data, 0o755), os.chmod(orders_file, 0o644)
    pq.write_table(pq.read_table(orders_file).slice(0, 0), orders_file)
    first = publishing.daily_order_refresh(spark, data, root).collect()[0]
    assert (first.status, first.total_records, first.output_records, first.high_water_mark) == ("SUCCESS", 0, 0, None)
    assert {r.stage: r.rows for r in publishing.order_etl_run_job(spark, data).collect()}["master"] == 0
    assert publishing.read_published(spark, os.path.join(root, "published")).dtypes == _master(spark, data).dtypes
    pq.write_table(pq.read_table(os.path.join(sf0001, "shop_orders.parquet")), orders_file)
    second = publishing.daily_order_refresh(spark, data, root).collect()[0]
    assert second.output_records == second.total_records == _master(spark, sf0001).count()


def test_daily_refresh_publishes_late_orders(spark, sf0001, scratch):
    import shutil

    import pyarrow.parquet as pq
    data, root = os.path.join(scratch, "data"), os.path.join(scratch, "root")
    shutil.copytree(sf0001, data)
    orders_file = os.path.join(data, "shop_orders.parquet")
    os.chmod(data, 0o755), os.chmod(orders_file, 0o644)
    pq.write_table(pq.read_table(orders_file).slice(1), orders_file)
    publishing.daily_order_refresh(spark, data, root)
    shutil.copyfile(os.path.join(sf0001, "shop_orders.parquet"), orders_file)
    row = publishing.daily_order_refresh(spark, data, root).collect()[0]
    assert row.status == "SUCCESS" and 0 < row.output_records < row.total_records
    assert _multiset(publishing.read_published(spark, os.path.join(root, "published"))) == _multiset(_master(spark, sf0001))
