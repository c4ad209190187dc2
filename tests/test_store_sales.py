"""Daily store sales from two streams: any order of arrival, repeats, stops and restarts give the same table."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck_rows, spark_rows
from mini_star import line, order, write_star
from tillroll.sources.versions import VersionedTable
from tillroll.streaming import store_sales

SQL = (store_sales.__file__.rpartition("/")[0]) + "/live_store_sales.sql"


def _dealt(source: str, files: int, seed: int) -> list[pa.Table]:
    """The table in shuffled pieces, one of them delivered twice."""
    table = pq.read_table(source)
    rows = list(range(table.num_rows))
    random.Random(seed).shuffle(rows)
    pieces = [table.take(rows[k::files]) for k in range(files)]
    return [*pieces, pieces[0]]


def _arrive(folder: str, pieces: list[pa.Table], first: int) -> None:
    for k, piece in enumerate(pieces, first):
        pq.write_table(piece, os.path.join(folder, f"part-{k:03d}.parquet"))


@pytest.mark.parametrize("late", ["orders", "lines"])
def test_restarts_repeats_and_any_order_give_the_same_sales(spark, sf001, late):
    orders, lines, target = (tempfile.mkdtemp(prefix="run-sales-") for _ in range(3))
    order_files = _dealt(f"{sf001}/fact_orders.parquet", 3, 1)
    line_files = _dealt(f"{sf001}/fact_order_items.parquet", 3, 2)
    some = {"orders": (1, 3), "lines": (3, 1)}[late]
    _arrive(orders, order_files[: some[0]], 0)
    _arrive(lines, line_files[: some[1]], 0)
    store_sales.run_store_sales(spark, (orders, None), (lines, None), target, files_per_batch=1)
    _arrive(orders, order_files[some[0] :], some[0])
    _arrive(lines, line_files[some[1] :], some[1])
    store_sales.run_store_sales(spark, (orders, None), (lines, None), target, files_per_batch=2)
    sales = store_sales.run_store_sales(spark, (orders, None), (lines, None), target).read().drop("order_month")
    assert_same_rows(spark_rows(sales), duck_rows(sf001, open(SQL).read()))


def test_a_stop_between_ledger_and_sales_is_made_good(spark, monkeypatch):
    folder = write_star(
        spark, fact_orders=[order(1, 1, "2024-05-01"), order(2, 1, "2024-05-01"), order(3, 1, "2024-06-01", "Cancelled")],
        fact_order_items=[line(1, 1, qty=-2), line(1, 1, qty=-2), line(2, 1), line(3, 2), line(4, 3), line(5, 9)],
    )
    target = tempfile.mkdtemp(prefix="run-sales-")
    sources = [(f"{folder}/{t}.parquet", None) for t in ("fact_orders", "fact_order_items")]

    def stopped(*_):
        raise RuntimeError("stopped before the sales were written")

    with monkeypatch.context() as patched:
        patched.setattr(store_sales, "sales_table", stopped)
        with pytest.raises(Exception, match="stopped"):
            store_sales.run_store_sales(spark, *sources, target)
    found = store_sales.run_store_sales(spark, *sources, target).read().collect()
    assert [(str(r.order_date), r.store_id, r.orders, r.units, float(r.revenue)) for r in found] == [("2024-05-01", 1000, 2, 4, 40.0)]


def _table(spark):
    return VersionedTable(spark, tempfile.mkdtemp(prefix="run-versions-"), "month string, n int", "month")


def test_versions_replace_whole_parts_and_stay_readable(spark):
    table = _table(spark)
    rows = lambda *r: spark.createDataFrame(list(r), "month string, n int")
    assert table.read().collect() == []
    assert table.write(rows(("2024-01", 1), ("2024-02", 2), ("2024-02", 3)), "a") == ["2024-01", "2024-02"]
    table.write(rows(("2024-02", 9)), "b")
    table.write(rows(("2024-02", 0), ("2024-03", 0)), "b")  # already committed
    table.write(rows(), "c", ["2024-01"])  # a month without rows any more
    read = lambda until=None: sorted(map(tuple, table.read(until).collect()))
    assert read() == [("2024-02", 9)]
    assert read("b") == [("2024-01", 1), ("2024-02", 9)]
    assert read("a") == [("2024-01", 1), ("2024-02", 2), ("2024-02", 3)]
    assert table.read_all().count() == 4
    with pytest.raises(LookupError):
        table.read("never")


def test_an_interrupted_write_leaves_the_version_before_it(spark, monkeypatch):
    table = _table(spark)
    table.write(spark.createDataFrame([("2024-01", 1)], "month string, n int"), "a")
    again = spark.createDataFrame([("2024-01", 2)], "month string, n int")

    def stopped(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(table, "_commit", stopped)
        with pytest.raises(RuntimeError):
            table.write(again, "b")
    assert [r.n for r in table.read().collect()] == [1]
    table.write(again, "b")
    assert [r.n for r in table.read().collect()] == [2]


def test_several_tasks_write_a_large_part(spark):
    table = _table(spark)
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        table.write(spark.range(200_000).selectExpr("'2024-01' AS month", "cast(hash(id) AS int) AS n"), "a")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(table.read().inputFiles()) > 1
    assert table.read().count() == 200_000


def test_no_streaming_state_holds_the_rows(spark):
    folder = write_star(spark, fact_orders=[order(1, 1, "2024-05-01")], fact_order_items=[line(1, 1)])
    target = tempfile.mkdtemp(prefix="run-sales-")
    store_sales.run_store_sales(spark, *[(f"{folder}/{t}.parquet", None) for t in ("fact_orders", "fact_order_items")], target)
    assert os.path.exists(f"{target}/_checkpoint/commits")
    assert not os.path.exists(f"{target}/_checkpoint/state")
