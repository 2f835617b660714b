"""Command line: run the order jobs on a folder of raw tables.

    python -m emporium refresh --input RAW --output OUT
    python -m emporium etl     --input RAW --output MASTER [--reports DIR]
    python -m emporium publish --master MASTER --output PUBLISHED --ledger LEDGER
    python -m emporium republish --master MASTER --output PUBLISHED --ledger LEDGER
    python -m emporium check   --master MASTER --output PUBLISHED --ledger LEDGER
    python -m emporium profile --input RAW [--output DIR]
    python -m emporium query NAME --input RAW [--output DIR] [--show N]

The session comes from ``SparkSession.builder.getOrCreate()`` with the web UI
switched off, so other settings are given the usual way
(``spark-submit --conf ...``).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import analytics, audits, estimates, graphs, marketplace, models, orders, publishing, rejects, reports, sellers
from emporium.sources.tables import RawTables
from emporium.streaming import jobs as streaming_jobs
from emporium.streaming import master as streaming_master

_MODULES = (orders, reports, audits, publishing, analytics, marketplace, sellers, rejects, estimates, graphs, models,
            streaming_jobs, streaming_master)


def job_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, folder)`` of the library, by name."""
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="emporium", description="Order analytics jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="check inputs, profile, batch, publish, check")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--full", action="store_true", help="publish every month anew, not only those that differ")
    e = sub.add_parser("etl", help="write the master table partitioned by purchase month")
    e.add_argument("--input", required=True)
    e.add_argument("--output", required=True)
    e.add_argument("--reports")
    for name, text in (("publish", "publish months with newer purchases"), ("republish", "replace every month that differs"),
                       ("check", "compare published rows")):
        c = sub.add_parser(name, help=text)
        c.add_argument("--master", required=True)
        c.add_argument("--output", required=True)
        c.add_argument("--ledger", required=True)
    f = sub.add_parser("profile", help="NULL profile of the raw tables")
    f.add_argument("--input", required=True)
    f.add_argument("--output")
    q = sub.add_parser("query", help="run one named job")
    q.add_argument("name")
    q.add_argument("--input", required=True)
    q.add_argument("--output")
    q.add_argument("--show", type=int, default=0)
    return p


def _emit(df: DataFrame, output: str | None, show: int = 20) -> None:
    if output:
        df.write.mode("overwrite").parquet(output)
    if show or not output:
        df.show(show or 20, truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    # Batch runs keep Spark's web UI off; stage and task times are in the event log.
    spark = spark or (SparkSession.builder.appName(f"emporium-{args.command}")
                      .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "refresh":
        _emit(publishing.daily_order_refresh(spark, args.input, args.output, full=args.full), None)
    elif args.command == "etl":
        _emit(publishing.order_etl_run(spark, args.input, args.output, args.reports), None)
    elif args.command in ("publish", "republish", "check"):
        master = publishing.read_published(spark, args.master)
        if args.command == "publish":
            published = publishing.incremental_master_publish(
                spark, master, args.output, args.ledger, input_path=args.master)
            print(f"published rows: {published.count()}")
        elif args.command == "republish":
            _emit(publishing.republish_changed_months(
                spark, master, args.output, args.ledger, input_path=args.master), None, show=1000)
        else:
            _emit(publishing.require_ok(
                publishing.publish_result_check(spark, master, args.output, args.ledger)), None)
    elif args.command == "profile":
        _emit(audits.raw_quality_profile(RawTables(spark, args.input, extra_columns=True)), args.output)
    else:
        catalog = job_catalog()
        if args.name not in catalog:
            print(f"unknown job {args.name!r}; known: {', '.join(sorted(catalog))}", file=sys.stderr)
            return 2
        _emit(catalog[args.name](spark, args.input), args.output, args.show)
    return 0
