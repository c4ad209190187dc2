"""Command-line entry point for the jobs and analyses.

    spark-submit --py-files tillroll.zip tillroll/__main__.py curate INPUT OUTPUT
    python -m tillroll query monthly_revenue_yoy INPUT OUTPUT

The session comes from the submitting environment (master, memory,
spark.checkpoint.dir); nothing here pins a cluster setting.
"""

from __future__ import annotations

import argparse
import importlib
import os

from pyspark.sql import SparkSession

ANALYSIS_MODULES = [
    "tillroll.plans.sales", "tillroll.plans.mix", "tillroll.plans.customers", "tillroll.plans.operations",
    "tillroll.plans.dashboard", "tillroll.plans.quality", "tillroll.plans.cleaned", "tillroll.plans.approx",
    "tillroll.plans.models", "tillroll.streaming.status_feed", "tillroll.streaming.order_ingest",
]


def find_analysis(name: str):
    for m in ANALYSIS_MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if callable(fn) and fn.__module__ == m:
            return fn
    raise SystemExit(f"unknown analysis {name!r}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    sub = ap.add_subparsers(dest="cmd", required=True)
    for cmd in ("curate", "flat-review", "warehouse", "refresh"):
        p = sub.add_parser(cmd)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("status-merge", help="merge order_status_changes into the current-order table")
    p.add_argument("input")
    p.add_argument("target")
    p = sub.add_parser("status-stream", help="daily status counts from a folder of feed files")
    p.add_argument("source")
    p.add_argument("target")
    p = sub.add_parser("orders-ingest", help="ingest a folder of raw order files")
    p.add_argument("source")
    p.add_argument("target")
    p = sub.add_parser("query", help="run one analysis and write it as Parquet")
    p.add_argument("name")
    p.add_argument("input")
    p.add_argument("output")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll-{args.cmd}").getOrCreate()
    from tillroll.plans import jobs
    from tillroll.sources.star import read_star, read_status_changes
    from tillroll.streaming import order_ingest, status_feed

    if args.cmd == "curate":
        print(jobs.run_curation(spark, args.input, args.output))
    elif args.cmd == "flat-review":
        print(jobs.run_flat_review(spark, args.input, args.output))
    elif args.cmd == "warehouse":
        print(jobs.run_warehouse_load(spark, args.input, args.output))
    elif args.cmd == "refresh":
        print(jobs.run_dashboard_refresh(spark, args.input, args.output))
    elif args.cmd == "status-merge":
        star = read_star(spark, args.input)
        print(status_feed.merge_status_feed(spark, star.orders, read_status_changes(spark, args.input), args.target))
    elif args.cmd == "status-stream":
        print(status_feed.run_status_stream(spark, args.source, args.target))
    elif args.cmd == "orders-ingest":
        print(order_ingest.run_orders_ingest(spark, args.source, args.target))
    elif args.cmd == "query":
        out = os.path.join(args.output, args.name)
        find_analysis(args.name)(spark, args.input).write.parquet(out)
        print(out)


if __name__ == "__main__":
    main()
