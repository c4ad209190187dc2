"""Daily sales per store, kept current from two streams.

Orders and order lines arrive on their own, in any order and sometimes twice.
One streaming query reads both.  Each micro-batch adds its rows to a table of
arrivals, so a row finds its partner however late that is, and no streaming state
has to hold the rows in memory.

The orders that a batch touches are then summed anew from all their arrivals and
committed to a ledger, and the months of these orders are summed anew into the
sales table.  All three are versioned tables and the batch's number names the
version, so a batch that runs again after a stop neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import exprs as X
from tillroll.operators import cleaning as C
from tillroll.sources import schemas
from tillroll.sources.storage import fresh_dir
from tillroll.sources.versions import VersionedTable
from tillroll.streaming.status_feed import _source_of

ARRIVALS = "order_id bigint, order_date date, store_id bigint, order_item_id bigint, quantity int, line_total decimal(12,2), kind string"
LEDGER = "order_id bigint, order_date date, store_id bigint, units bigint, revenue decimal(22,2), batch bigint, order_month string"
SALES = "order_date date, store_id bigint, orders bigint, units bigint, revenue decimal(22,2), order_month string"
# Orders without a date share this part.
NO_MONTH = "none"


def sales_table(spark: SparkSession, target: str) -> VersionedTable:
    """The daily sales under `target`, in one part per order month."""
    return VersionedTable(spark, f"{target}/sales", SALES, "order_month")


def _arrivals(spark: SparkSession, target: str) -> VersionedTable:
    """Every completed order and every line that arrived, with repeats."""
    return VersionedTable(spark, f"{target}/arrivals", ARRIVALS, "kind")


def _ledger(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, f"{target}/ledger", LEDGER, "order_month")


def _stream(spark: SparkSession, source: tuple[str, str | None], schema: StructType, files_per_batch: int | None) -> DataFrame:
    path, name = source
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def arriving(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Completed orders and all lines as rows of one table."""
    orders = orders.where(F.col("order_status") == X.COMPLETED).select("order_id", "order_date", "store_id", F.lit("order").alias("kind"))
    items = C.fix_line_amounts(items).select("order_id", "order_item_id", "quantity", "line_total", F.lit("line").alias("kind"))
    return orders.unionByName(items, allowMissingColumns=True)


def order_totals(arrived: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Units and revenue of each order that has arrived with at least one line; of the `touched` ones only, if given."""
    if touched is not None:
        arrived = arrived.join(touched.select("order_id").distinct(), "order_id", "left_semi")
    lines = C.dedupe_by_key(arrived.where("kind = 'line'").select("order_item_id", "order_id", "quantity", "line_total"), "order_item_id")
    sums = lines.groupBy("order_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("line_total").cast("decimal(22,2)").alias("revenue")
    )
    orders = C.unique_orders(arrived.where("kind = 'order'").select("order_id", "order_date", "store_id"))
    return orders.join(sums, "order_id")


def add_arrivals(target: str):
    """foreachBatch handler that takes in arrived rows and brings the sales of their months up to date."""

    def handle(batch: DataFrame, number: int) -> None:
        spark, name = batch.sparkSession, str(number)
        arrivals, ledger = _arrivals(spark, target), _ledger(spark, target)
        arrivals.write(batch, name)
        before = arrivals.commits()[0].name != name
        totals = order_totals(arrivals.read_all(name), arrivals.read_version(name) if before else None)
        month = F.coalesce(X.month_label("order_date"), F.lit(NO_MONTH))
        months = ledger.write(totals.withColumns({"batch": F.lit(number).cast("bigint"), "order_month": month}), name)
        if not months:
            return
        # An order that several batches touched has several rows in the ledger; the last one holds all its lines.
        orders = ledger.read_all(name).where(F.col("order_month").isin(months)).groupBy("order_id", "order_date", "store_id", "order_month").agg(
            F.max_by(F.struct("units", "revenue"), "batch").alias("last")
        )
        sales = orders.groupBy("order_date", "store_id", "order_month").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("last.units").alias("units"), F.sum("last.revenue").cast("decimal(22,2)").alias("revenue")
        )
        sales_table(spark, target).write(sales, name, months)

    return handle


def run_store_sales(spark: SparkSession, orders: tuple[str, str | None], items: tuple[str, str | None], target: str,
                    files_per_batch: int | None = None) -> VersionedTable:
    """Take in every order and line file that has arrived since the last run; returns the sales table.

    A source is a folder and, when only one file of it belongs to the stream, that file's name.
    """
    rows = arriving(
        _stream(spark, orders, schemas.ORDERS, files_per_batch), _stream(spark, items, schemas.ORDER_ITEMS, files_per_batch)
    )
    query = (
        rows.writeStream.foreachBatch(add_arrivals(target)).option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return sales_table(spark, target)


def live_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per day and store after all orders and lines arrived as streams."""
    sources = [_source_of(spark, folder, name) for name in ("fact_orders", "fact_order_items")]
    return run_store_sales(spark, *sources, fresh_dir(spark, "store-sales")).read().drop("order_month")
