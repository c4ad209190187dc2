"""Batch jobs: a rerun writes identical tables, and existing output is never
replaced unless asked."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.errors import AnalysisException

from conftest import assert_same_rows, spark_rows
from mini_star import day, line, order, write_star
from tillroll.operators import cleaning
from tillroll.plans import jobs
from tillroll.sources.star import read_star


def test_warehouse_rerun_is_identical(spark, sf001):
    a = jobs.run_warehouse_load(spark, sf001, tempfile.mkdtemp(prefix="run-wh-"))
    b = jobs.run_warehouse_load(spark, sf001, tempfile.mkdtemp(prefix="run-wh-"))
    assert_same_rows(spark_rows(spark.read.parquet(a)), spark_rows(spark.read.parquet(b)))
    for name in ("fact_orders", "fact_order_items"):
        ta = spark.read.parquet(os.path.join(os.path.dirname(a), "tables", name))
        tb = spark.read.parquet(os.path.join(os.path.dirname(b), "tables", name))
        assert ta.exceptAll(tb).count() == 0 and tb.exceptAll(ta).count() == 0


def test_existing_output_is_not_replaced(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-wh-")
    jobs.run_warehouse_load(spark, sf001, out)
    with pytest.raises(AnalysisException):
        jobs.run_warehouse_load(spark, sf001, out)


def test_curation_removes_copies_of_lines_once(spark, sf001, monkeypatch):
    removed, dedupe = [], cleaning.dedupe_by_key

    def watched(df, *keys):
        out = dedupe(df, *keys)
        removed.extend(keys if out is not df else ())
        return out

    monkeypatch.setattr(jobs, "validation_reports", lambda spark, folder: {})
    monkeypatch.setattr(cleaning, "dedupe_by_key", watched)
    jobs.run_curation(spark, sf001, tempfile.mkdtemp(prefix="run-cur-"))
    assert removed.count("order_item_id") == 1


def test_validation_reports_share_the_scans_of_a_table(spark, sf001, monkeypatch):
    """All row counts of a table take one scan, and all figures of its keys another."""
    asked = []
    monkeypatch.setattr(jobs, "settled", lambda df: asked.append(df) or df)
    reports = jobs.validation_reports(spark, sf001)
    del reports["orphan_keys"]  # joins tables, so it scans them itself
    jobs.computed_together(reports)
    plan = asked[0]._jdf.queryExecution().executedPlan().toString()
    # The plan repeats a shared scan wherever its figures are used.
    scans = set(re.findall(r"FileScan parquet (\[.*?\]).*/(\w+)\.parquet", plan))
    for table in ("fact_order_items", "fact_orders", "dim_products"):
        assert sum(name == table for _, name in scans) == 2, (table, scans)


def test_curation_of_missing_and_repeated_keys(spark):
    orders = [order(1, 1, "2025-01-01"), order(1, 1, "2025-01-01"), order(2, None, "2025-01-05"), order(3, 1, "2026-02-01")]
    lines = [line(10, 1), line(10, 1), line(11, 2, pid=None, qty=-2), line(None, None), line(13, 9)]
    folder = write_star(spark, fact_orders=orders, fact_order_items=lines)
    out = {k: spark_rows(spark.read.parquet(p)) for k, p in jobs.run_curation(spark, folder, tempfile.mkdtemp(prefix="run-cur-")).items()}
    assert sorted(r[:2] for r in out["validation/table_volumes"] if r[0] in ("fact_order_items", "total")) == [("fact_order_items", 5), ("total", 12)]
    assert {r[1:] for r in out["validation/duplicate_keys"]} >= {("order_id", 1, 3), ("order_item_id", 1, 4)}
    assert {r[1:3] for r in out["validation/negative_values"]} == {("quantity", 1), ("discount_amount", 0)}
    assert [r[1:] for r in out["validation/future_dates"]] == [(1, 1, day("2026-02-01"))]
    missing = {r[1:] for r in out["validation/missing_profile"] if r[0] == "fact_order_items"}
    assert missing == {("order_item_id", 1, 25.0), ("order_id", 1, 25.0), ("product_id", 1, 25.0)}
    assert len(out["cleaned_transactions"]) == 4
    # The latest order has no lines, so the day after 2025-01-05 counts.
    assert [r[:3] for r in out["customer_rfm_features"]] == [(1, 5, 1)]


def test_datasets_of_the_dashboard_leave_distinct_lines_alone(spark, sf001):
    star = jobs.distinct_star(spark, read_star(spark, sf001), tempfile.mkdtemp(prefix="run-bi-"))
    assert star.items.count() == star.items.select("order_item_id").distinct().count()
    for name, df in jobs.dashboard_datasets(spark, star).items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate(keys=[order_item_id" not in plan, name


def test_margin_ties_round_away_from_zero(spark):
    """A profit of 7.09 on 20.00 is 35.45 percent."""
    from tillroll.plans.jobs import review_flat

    row = [(1, "2024-01-01", "North", "Toys", "Kite", 1, 20.0, 12.91, 20.0)]
    schema = "order_id long, order_date string, region string, category string, product_name string, quantity long, unit_price double, line_cost double, line_total double"
    assert [r.profit_margin_pct for r in review_flat(spark.createDataFrame(row, schema)).collect()] == [35.5]
