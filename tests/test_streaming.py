"""Streams and merges give the same final tables however the input is split
into batches, and replays or restarts change nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, spark_rows
from tillroll.sources.star import read_star, read_status_changes
from tillroll.streaming import order_ingest, status_feed


def _split(src: str, parts: int, reverse: bool = False) -> str:
    """Copy a Parquet table into `parts` files in a fresh folder."""
    t = pq.read_table(src)
    out = tempfile.mkdtemp(prefix="run-split-")
    n = t.num_rows
    idx = list(range(parts))
    if reverse:
        idx = idx[::-1]
    for k, i in enumerate(idx):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(out, f"part-{k:03d}.parquet"))
    return out


def test_status_stream_is_batch_independent_and_restartable(spark, sf01):
    whole = status_feed.order_status_stream(spark, sf01)
    src = _split(os.path.join(sf01, "order_status_changes.parquet"), 5)
    target = tempfile.mkdtemp(prefix="run-stream-")
    # First run sees three files, then the rest arrive and the stream restarts.
    staged = tempfile.mkdtemp(prefix="run-stage-")
    files = sorted(os.listdir(src))
    for f in files[:3]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    status_feed.run_status_stream(spark, staged, target, files_per_batch=1)
    for f in files[3:]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    path = status_feed.run_status_stream(spark, staged, target, files_per_batch=1)
    status_feed.run_status_stream(spark, staged, target, files_per_batch=1)
    got = status_feed.read_status_counts(spark, path).select("change_date", "new_status", "events", "orders")
    assert_same_rows(spark_rows(got), spark_rows(whole))


def test_orders_ingest_in_any_order_and_replayed(spark, sf01):
    whole = order_ingest.orders_stream_ingest(spark, sf01)
    src = _split(os.path.join(sf01, "fact_orders.parquet"), 4, reverse=True)
    target = tempfile.mkdtemp(prefix="run-ingest-")
    path = order_ingest.run_orders_ingest(spark, src, target, files_per_batch=1)
    # Replaying every file into the same table (new checkpoint) adds nothing.
    handler = order_ingest.upsert_orders_batch(path, os.path.join(target, "quarantine"))
    from tillroll.sources import schemas

    handler(spark.read.schema(schemas.ORDERS).parquet(src), 99)
    got = order_ingest.read_orders_table(spark, path)
    assert got.count() == got.select("order_id").distinct().count()
    assert_same_rows(spark_rows(got), spark_rows(whole))


def test_status_merge_in_batches_and_twice(spark, sf01):
    star = read_star(spark, sf01)
    changes = read_status_changes(spark, sf01)
    expected = spark_rows(status_feed.current_orders_of(star.orders, changes))
    target = tempfile.mkdtemp(prefix="run-merge-")
    a, b = changes.randomSplit([0.5, 0.5], seed=11)
    a, b = a.checkpoint(), b.checkpoint()
    status_feed.merge_status_feed(spark, star.orders, b, target)
    status_feed.merge_status_feed(spark, star.orders, a, target)
    path = status_feed.merge_status_feed(spark, star.orders, changes, target)
    got = status_feed.read_current_orders(spark, path)
    assert_same_rows(spark_rows(got), expected)


def test_status_merge_picks_up_new_orders(spark, sf001):
    from pyspark.sql import functions as F

    star = read_star(spark, sf001)
    changes = read_status_changes(spark, sf001)
    target = tempfile.mkdtemp(prefix="run-merge-")
    early = star.orders.where(F.col("order_id") % 2 == 0).checkpoint()
    status_feed.merge_status_feed(spark, early, changes, target)
    # Later every order is known, and no new change arrives.
    path = status_feed.merge_status_feed(spark, star.orders, changes.limit(0), target)
    got = status_feed.read_current_orders(spark, path)
    expected = status_feed.current_orders_of(star.orders, changes)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_orders_ingest_quarantines_future_dates(spark, sf01):
    from conftest import duck

    src = _split(os.path.join(sf01, "fact_orders.parquet"), 3)
    target = tempfile.mkdtemp(prefix="run-ingest-")
    order_ingest.run_orders_ingest(spark, src, target, files_per_batch=1)
    quarantined = spark.read.parquet(os.path.join(target, "quarantine"))
    expected = duck(sf01, "SELECT count(DISTINCT order_id) AS n FROM fact_orders WHERE order_date > DATE '2025-12-31'")["n"][0]
    assert quarantined.count() == quarantined.select("order_id").distinct().count() == expected


def test_streams_read_local_uris_and_report_missing_tables(spark, sf001, tmp_path):
    plain = status_feed.order_status_stream(spark, sf001).count()
    assert plain > 0
    assert status_feed.order_status_stream(spark, f"file:{sf001}").count() == plain
    spark.read.parquet(f"{sf001}/order_status_changes.parquet").repartition(3).write.parquet(f"{tmp_path}/order_status_changes.parquet")
    assert status_feed.order_status_stream(spark, f"file:{tmp_path}").count() == plain
    with pytest.raises(FileNotFoundError):
        status_feed.order_status_stream(spark, f"{tmp_path}/nowhere")


def test_versions_follow_the_table_and_not_the_clock(spark):
    from tillroll.streaming.status_feed import next_version

    first = next_version(None)
    ahead = spark.createDataFrame([(first,), ("09999999999999999999",)], "version string")
    assert first < "09999999999999999999" < next_version(ahead)
