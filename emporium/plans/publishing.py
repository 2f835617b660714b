"""Publishing the order master table: full loads, increments and checks.

* :func:`order_etl_run` cleans the raw tables, writes the master table as
  Parquet partitioned by purchase year and month (replacing the old output)
  and reports row counts per stage: the master's from the write itself, the
  others from one counting job over key columns only.
* :func:`incremental_master_publish` republishes since the last successful
  run. The mark is the newest purchase time published so far; every month
  holding a row purchased after it is rewritten whole with dynamic partition
  overwrite, other months stay as they are. A crash before the ledger row is
  appended only repeats the same write on restart.
* :func:`republish_changed_months` finds the months whose published rows differ
  from the master table, as after late or changed orders, and rewrites only them.
* :func:`publish_result_check` compares expected and published rows per month.
* :func:`daily_order_refresh` chains the steps, one run at a time.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from emporium import session
from emporium.operators.digests import compare_groups
from emporium.operators.profiling import row_count, union_all
from emporium.plans import audits, orders, reports
from emporium.sources.tables import RawTables

PARTITION_COLUMNS = ("purchase_year", "purchase_month")
SUCCESS = "SUCCESS"
Month = tuple[int | None, int | None]

LEDGER_SCHEMA = StructType([
    StructField("job_run_at", TimestampNTZType()),
    StructField("duration_seconds", DoubleType()),
    StructField("total_records", LongType()),
    StructField("output_records", LongType()),
    StructField("input_path", StringType()),
    StructField("output_path", StringType()),
    StructField("status", StringType()),
    StructField("high_water_mark", TimestampNTZType()),
])

STAGES = (
    "orders_raw", "orders_clean", "order_items_agg", "payments_agg",
    "reviews_clean", "products_clean", "geolocation_clean", "master",
)


class PublishCheckError(RuntimeError):
    """Raised when published rows or the run ledger do not check out."""


class RunInProgressError(RuntimeError):
    """Raised when another refresh holds the run lock."""


def write_partitioned(df: DataFrame, path: str, dynamic: bool = False) -> int:
    """Write Parquet partitioned by purchase year and month; return the rows written.

    ``rebalance`` on the partition columns lets adaptive execution split a
    large month over several tasks and merge small ones, so files stay near
    the advisory size whatever the skew between months. ``dynamic`` replaces
    only the months present in ``df``; otherwise the whole output is replaced.
    Rows are counted with ``observe`` after the rebalancing shuffle, i.e. in
    the writing tasks themselves, whose metrics count once per partition
    even when earlier stages are re-run after a lost executor.
    """
    obs = Observation("written")
    balanced = df.hint("rebalance", *PARTITION_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = balanced.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return int(obs.get["rows"])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a published dataset back under the master table's schema.

    The schema is declared, not taken from the files: a dataset published on a
    day without orders has none. Fails if the path does not exist.
    """
    if not session.exists(spark, path):
        raise FileNotFoundError(f"published dataset not found: {path}")
    return spark.read.schema(orders.MASTER_SCHEMA).parquet(path).select(*orders.MASTER_COLUMNS)


def stage_counts(t: RawTables) -> dict[str, int]:
    """Rows of every pipeline stage but the master, in one counting job.

    Each branch keeps only the key columns it counts; the aggregated stages
    count their distinct keys, which is exactly their row count.
    """
    keys = F.col("order_id")
    geo = t.geolocation.filter(orders.inside_box("geolocation_lat", "geolocation_lng"))
    frames = [
        row_count(t.shop_orders, "orders_raw"),
        row_count(orders.clean_orders(t.shop_orders).select("order_id"), "orders_clean"),
        row_count(t.order_items.select(keys).distinct(), "order_items_agg"),
        row_count(t.order_payments.select(keys).distinct(), "payments_agg"),
        row_count(t.order_reviews.select(keys).distinct(), "reviews_clean"),
        row_count(t.products.select("product_id"), "products_clean"),
        row_count(geo.select("geolocation_zip_code_prefix", "geolocation_state").distinct(), "geolocation_clean"),
    ]
    return {r["table_name"]: int(r["rows"]) for r in union_all(frames).collect()}


def order_etl_run(
    spark: SparkSession,
    folder: str,
    output_path: str,
    reports_path: str | None = None,
) -> DataFrame:
    """The daily batch: clean, build and write the master table, count stages.

    Returns one row per stage with its row count. With ``reports_path`` the
    six master reports are also written there, computed from the written
    table rather than by re-running the joins.
    """
    t = RawTables(spark, folder)
    values = {"master": write_partitioned(orders.master_from_tables(t), output_path)}
    values.update(stage_counts(t))
    if reports_path is not None:
        published = read_published(spark, output_path)
        for name, report in reports.MASTER_REPORTS.items():
            report(published).coalesce(1).write.mode("overwrite").parquet(f"{reports_path}/{name}")
    return spark.createDataFrame([(s, values[s]) for s in STAGES], "stage string, rows bigint")


def master_partition_counts(spark: SparkSession, published_path: str) -> DataFrame:
    """Rows per (purchase_year, purchase_month) partition of a published dataset."""
    df = read_published(spark, published_path)
    return df.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    if not session.exists(spark, ledger_path):
        return None
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def append_to_ledger(spark: SparkSession, ledger_path: str, row: tuple) -> None:
    """Record one run; the values come in the order of ``LEDGER_SCHEMA``."""
    spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)


def last_mark(ledger: DataFrame | None) -> tuple[bool, dt.datetime | None]:
    """(whether a successful run exists, its high-water mark)."""
    if ledger is None:
        return False, None
    last = (
        ledger.filter(F.col("status") == SUCCESS)
        .orderBy(F.col("job_run_at").desc(), F.col("high_water_mark").desc_nulls_last())
        .select("high_water_mark")
        .limit(1)
        .collect()
    )
    if not last:
        return False, None
    return True, last[0]["high_water_mark"]


def purchased_after(df: DataFrame, mark: dt.datetime | None, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Rows purchased strictly after ``mark``; with no mark, every row (NULL times included)."""
    if mark is None:
        return df
    return df.filter(F.col(ts) > F.lit(mark).cast("timestamp_ntz"))


def _month_floor_filter(mark: dt.datetime):
    """Months that can hold a purchase after ``mark``: prunes partitions on read."""
    y, m = F.col("purchase_year"), F.col("purchase_month")
    return (y > mark.year) | ((y == mark.year) & (m >= mark.month))


def incremental_master_publish(
    spark: SparkSession,
    master: DataFrame,
    published_path: str,
    ledger_path: str,
    input_path: str = "",
    full: bool = False,
    check_all: bool = False,
) -> DataFrame:
    """Republish since the last successful run and append one ledger row.

    ``full`` replaces the whole output, which also publishes late rows of old
    months and new rows without a purchase time. ``check_all`` compares every
    month with the master before the run counts as successful, not only the
    rewritten ones.

    Returns the published rows after the run.
    """
    started = time.time()
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    had_success, mark = last_mark(read_ledger(spark, ledger_path))
    ts = F.col("order_purchase_timestamp")

    summary = master.agg(F.count(F.lit(1)).alias("n"), F.max(ts).alias("newest")).collect()[0]
    if full or not had_success:
        written = write_partitioned(master, published_path)
        new_mark = summary["newest"]
        months: list[tuple[int, int]] | None = None
    else:
        # A success without a mark published no timed row: all of them are new.
        changed = (master.filter(ts.isNotNull()) if mark is None
                   else purchased_after(master.filter(_month_floor_filter(mark)), mark))
        # Months are bounded by the calendar, so the list may reach the Spark driver.
        months = [(r["purchase_year"], r["purchase_month"])
                  for r in changed.select(*PARTITION_COLUMNS).distinct().collect()]
        written = 0
        if months:
            wanted = spark.createDataFrame(months, "purchase_year int, purchase_month int")
            candidates = master.filter(_month_floor_filter(mark)) if mark is not None else master
            # The month list is bounded by the calendar, so it is broadcast.
            to_write = candidates.join(F.broadcast(wanted), list(PARTITION_COLUMNS), "left_semi")
            written = write_partitioned(to_write, published_path, dynamic=True)
        newest = summary["newest"]
        new_mark = max(x for x in (mark, newest) if x is not None) if (mark or newest) else None

    if months is None or months or check_all:
        compared = None if check_all else months
        check = publish_result_check(spark, master, published_path, None, months=compared)
        bad = check.filter(~F.col("ok")).limit(1).collect()
        if bad:
            raise PublishCheckError(f"published rows differ from the master table: {bad[0].asDict()}")

    row = (run_at, round(time.time() - started, 3), int(summary["n"]), written,
           input_path, published_path, SUCCESS, new_mark)
    append_to_ledger(spark, ledger_path, row)
    return read_published(spark, published_path)


def in_months(months: Iterable[Month]) -> Column:
    """Rows of the given months. Literal comparisons, so only their partitions are read."""
    year, month = (F.col(c) for c in PARTITION_COLUMNS)
    return reduce(or_, (year.eqNullSafe(F.lit(y)) & month.eqNullSafe(F.lit(m)) for y, m in months), F.lit(False))


def _empty_month(published: DataFrame, path: str, month: Month) -> None:
    """Leave a month without rows: dynamic overwrite replaces only months that it writes rows to."""
    names = ("__HIVE_DEFAULT_PARTITION__" if v is None else v for v in month)
    folder = "/".join(f"{c}={v}" for c, v in zip(PARTITION_COLUMNS, names))
    published.drop(*PARTITION_COLUMNS).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def republish_changed_months(
    spark: SparkSession, master: DataFrame, published_path: str, ledger_path: str, input_path: str = "",
) -> DataFrame:
    """Replace every published month whose rows differ from the master's; leave the others untouched.

    A month differs if its number of rows or any value differs; the order of rows
    is irrelevant and repeated rows count each time. Rows without a purchase time
    are the month (NULL, NULL). A published month that the master no longer has
    ends up without rows. One ledger row is appended once the rewritten months
    have been read back and agree. If a run dies before that, the next one finds
    the months that still differ, so the published rows end up the same.

    ``master`` is read twice and should be a stored table. Returns one row per
    month of the master: rows published before and after, and whether it was
    rewritten.
    """
    started = time.time()
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    keys = list(PARTITION_COLUMNS)
    published = read_published(spark, published_path).select(*master.columns)
    # One row per calendar month may reach the Spark driver.
    months = compare_groups(published, master, keys).collect()
    changed = [(r.purchase_year, r.purchase_month) for r in months if r.differs and r.new_rows]
    gone = [(r.purchase_year, r.purchase_month) for r in months if r.differs and not r.new_rows]

    written = 0
    if changed:
        written = write_partitioned(master.filter(in_months(changed)), published_path, dynamic=True)
    for month in gone:
        _empty_month(published, published_path, month)
    after = {(r.purchase_year, r.purchase_month): r.new_rows for r in months}
    if changed or gone:
        rewritten = in_months(changed + gone)
        now = read_published(spark, published_path).select(*master.columns).filter(rewritten)
        for r in compare_groups(now, master.filter(rewritten), keys).collect():
            if r.differs:
                raise PublishCheckError(f"published rows differ from the master table: {r.asDict()}")
            after[r.purchase_year, r.purchase_month] = r.old_rows

    newest = master.agg(F.max("order_purchase_timestamp")).first()[0]
    append_to_ledger(spark, ledger_path, (
        run_at, round(time.time() - started, 3), sum(r.new_rows for r in months), written,
        input_path, published_path, SUCCESS, newest))
    rows = [(r.purchase_year, r.purchase_month, r.old_rows, after[r.purchase_year, r.purchase_month], r.differs)
            for r in months if r.new_rows]
    return spark.createDataFrame(
        rows, "purchase_year int, purchase_month int, rows_before bigint, rows_after bigint, rewritten boolean")


def publish_result_check(
    spark: SparkSession,
    master: DataFrame,
    published_path: str,
    ledger_path: str | None,
    months: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Expected (master) and published rows per month partition, and whether they match.

    With ``ledger_path`` the check fails unless the ledger exists and its
    latest row says SUCCESS; with ``months`` only those partitions are
    compared (the ones a run rewrote).
    """
    if ledger_path is not None:
        ledger = read_ledger(spark, ledger_path)
        if ledger is None:
            raise PublishCheckError(f"run ledger not found: {ledger_path}")
        last = ledger.orderBy(F.col("job_run_at").desc()).select("status").limit(1).collect()
        if not last or last[0]["status"] != SUCCESS:
            raise PublishCheckError("the latest run in the ledger did not succeed")
    keys = list(PARTITION_COLUMNS)
    expected = master.groupBy(*keys).agg(F.count(F.lit(1)).alias("expected"))
    published = read_published(spark, published_path)
    if months is not None:
        wanted = spark.createDataFrame(list(months), "purchase_year int, purchase_month int")
        expected = expected.join(F.broadcast(wanted), keys, "left_semi")
        published = published.join(F.broadcast(wanted), keys, "left_semi")
    actual = published.groupBy(*keys).agg(F.count(F.lit(1)).alias("actual"))
    e, a = expected.alias("e"), actual.alias("a")
    cond = (F.col("e.purchase_year").eqNullSafe(F.col("a.purchase_year"))
            & F.col("e.purchase_month").eqNullSafe(F.col("a.purchase_month")))
    joined = e.join(a, cond, "full_outer")

    def both(c: str):
        return F.when(F.col("e.expected").isNotNull(), F.col(f"e.{c}")).otherwise(F.col(f"a.{c}"))

    return joined.select(
        both("purchase_year").cast("int").alias("purchase_year"),
        both("purchase_month").cast("int").alias("purchase_month"),
        F.coalesce("e.expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("a.actual", F.lit(0)).cast("bigint").alias("actual"),
    ).withColumn("ok", F.col("expected") == F.col("actual"))


def require_ok(check: DataFrame) -> DataFrame:
    """Fail unless every partition matches; returns the check rows."""
    rows = check.collect()
    bad = [r.asDict() for r in rows if not r["ok"]]
    if bad:
        raise PublishCheckError(f"{len(bad)} partition(s) differ, e.g. {bad[0]}")
    return check.sparkSession.createDataFrame(rows, check.schema)


class RunLock:
    """One run at a time over a folder, safe against crashed runs.

    Each run creates its own marker ``<folder>/<start-ms>-<id>`` and writes it
    anew every ``heartbeat`` seconds while it runs. Having created its marker, a
    run proceeds only if no other marker is fresh; otherwise it removes its own
    and fails. Of two runs that start together at most one enters. A run that
    died stops writing, so after ``stale_after`` seconds its marker no longer
    blocks anyone. Ages are read from the storage's clock alone. Runs only ever
    remove their own marker.
    """

    def __init__(self, spark: SparkSession, folder: str, heartbeat: float = 30.0, stale_after: float = 300.0):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._dir = jvm.org.apache.hadoop.fs.Path(folder)
        self._fs = self._dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.folder = folder
        self.heartbeat = heartbeat
        self.stale_after = stale_after
        self.name = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex}"
        self._path = jvm.org.apache.hadoop.fs.Path(self._dir, self.name)
        self._stop = threading.Event()
        self._beat: threading.Thread | None = None

    def _touch(self) -> None:
        out = self._fs.create(self._path, True)
        out.write(bytearray(str(time.time()).encode()))
        out.close()

    def _beating(self) -> None:
        while not self._stop.wait(self.heartbeat):
            self._touch()

    def __enter__(self) -> RunLock:
        self._fs.mkdirs(self._dir)
        self._touch()
        now = self._fs.getFileStatus(self._path).getModificationTime()
        live = [
            st.getPath().getName() for st in self._fs.listStatus(self._dir)
            if now - st.getModificationTime() < self.stale_after * 1000
        ]
        if any(other != self.name and not other.startswith(".") for other in live):
            self._fs.delete(self._path, False)
            raise RunInProgressError(f"another run holds a lock in {self.folder}")
        self._beat = threading.Thread(target=self._beating, daemon=True)
        self._beat.start()
        return self

    def __exit__(self, *exc) -> None:
        self._stop.set()
        if self._beat is not None:
            self._beat.join()
        self._fs.delete(self._path, False)


def daily_order_refresh(spark: SparkSession, folder: str, root: str, full: bool = False) -> DataFrame:
    """Check inputs, profile, run the batch, publish incrementally, check.

    Each step runs only if the previous one succeeded; the ledger row is
    appended only once every published month matches. Returns that ledger row.
    The first run, and one with ``full``, publishes every month; later runs
    replace the months whose rows differ, those with late orders included.
    Restarting after a failure repeats the failed steps: every write either
    replaces its whole output or rewrites whole months, so no output is
    duplicated.
    """
    jvm = spark.sparkContext._jvm
    root_path = jvm.org.apache.hadoop.fs.Path(root)
    root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(root_path)
    master_path, published_path = f"{root}/master", f"{root}/published"
    ledger_path = f"{root}/ledger"
    with RunLock(spark, f"{root}/_locks"):
        audits.require_inputs(audits.input_file_check(spark, folder))
        profile = audits.raw_quality_profile(RawTables(spark, folder, extra_columns=True))
        profile.coalesce(1).write.mode("overwrite").parquet(f"{root}/quality_profile")
        order_etl_run(spark, folder, master_path, reports_path=f"{root}/reports")
        master = read_published(spark, master_path)
        published_before, _ = last_mark(read_ledger(spark, ledger_path))
        if published_before and not full:
            republish_changed_months(spark, master, published_path, ledger_path, input_path=master_path)
        else:
            incremental_master_publish(spark, master, published_path, ledger_path, input_path=master_path,
                                       full=True, check_all=True)
        require_ok(publish_result_check(spark, master, published_path, ledger_path))
    ledger = read_ledger(spark, ledger_path)
    return ledger.orderBy(F.col("job_run_at").desc()).limit(1)


# Jobs over a folder of raw tables; each writes under a new folder of the shared root.

def order_etl_run_job(spark: SparkSession, folder: str) -> DataFrame:
    out = session.job_folder(spark, "order_etl_run")
    return order_etl_run(spark, folder, f"{out}/master", reports_path=f"{out}/reports")


def master_partition_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    out = session.job_folder(spark, "master_partition_counts")
    order_etl_run(spark, folder, f"{out}/master")
    return master_partition_counts(spark, f"{out}/master")


def _published_run(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, str, str]:
    out = session.job_folder(spark, job)
    order_etl_run(spark, folder, f"{out}/master")
    master = read_published(spark, f"{out}/master")
    incremental_master_publish(spark, master, f"{out}/published", f"{out}/ledger", input_path=f"{out}/master")
    return master, f"{out}/published", f"{out}/ledger"


def incremental_master_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    _, published, _ = _published_run(spark, folder, "incremental_master_publish")
    return read_published(spark, published).select(*orders.MASTER_COLUMNS)


def publish_result_check_job(spark: SparkSession, folder: str) -> DataFrame:
    master, published, ledger = _published_run(spark, folder, "publish_result_check")
    return require_ok(publish_result_check(spark, master, published, ledger))


def daily_order_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_order_refresh(spark, folder, session.job_folder(spark, "daily_order_refresh", uuid.uuid4().hex))
