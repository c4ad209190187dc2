"""Incremental ingest of raw order rows into a keyed table partitioned by
order month.

Each micro-batch is de-duplicated on order_id, rows dated after the data's
end go to a quarantine table, and the rest are appended only when their
order_id is not already in the table.  The anti-join is on
(order_month, order_id), so dynamic partition pruning limits it to the
months the batch touches; a late row with an old date lands in, and is
checked against, its own month.  Replaying a batch after a restart appends
nothing, so the table holds every order exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions import exprs as X
from tillroll.sources import schemas
from tillroll.sources.storage import fresh_dir
from tillroll.streaming.status_feed import _read_or_none, _source_of

DATA_END = X.DATA_END
# The partition column is typed so month text is never read back as a date.
TABLE_SCHEMA = StructType([*schemas.ORDERS.fields, StructField("order_month", StringType())])


def orders_stream(spark: SparkSession, path: str, name: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schemas.ORDERS)
    if name:
        r = r.option("pathGlobFilter", name)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def upsert_orders_batch(table_path: str, quarantine_path: str, end: str = DATA_END):
    """foreachBatch handler appending unseen orders to the month-partitioned
    table and future-dated rows to the quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["order_id"]).withColumn("order_month", X.month_label("order_date")).persist()
        try:
            future = F.col("order_date") > F.lit(end).cast("date")
            bad = rows.where(future)
            old_q = _read_or_none(spark, quarantine_path)
            if old_q is not None:
                bad = bad.join(old_q.select("order_id"), "order_id", "left_anti")
            bad.write.mode("append").parquet(quarantine_path)

            good = rows.where(~future | F.col("order_date").isNull())
            old = _read_or_none(spark, table_path, TABLE_SCHEMA)
            if old is not None:
                # Only the months this batch touches can hold its orders; the
                # list is bounded by the calendar, and filtering on it prunes
                # the partitions the anti-join reads.
                months = [r[0] for r in good.select("order_month").distinct().collect()]
                old = old.where(F.col("order_month").isin(months))
                good = good.join(old.select("order_month", "order_id"), ["order_month", "order_id"], "left_anti")
            # A micro-batch is bounded, so one writer per month folder keeps
            # the file count at one file per month per batch.
            good.repartition("order_month").write.mode("append").partitionBy("order_month").parquet(table_path)
        finally:
            rows.unpersist()

    return handle


def run_orders_ingest(spark: SparkSession, source: str, target: str, name: str | None = None,
                      files_per_batch: int | None = None) -> str:
    """Ingest every available order file once; restartable from the
    checkpoint under `target`.  Returns the orders table path."""
    table_path = os.path.join(target, "orders")
    q = (
        orders_stream(spark, source, name, files_per_batch)
        .writeStream.foreachBatch(upsert_orders_batch(table_path, os.path.join(target, "quarantine")))
        .option("checkpointLocation", os.path.join(target, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table_path


def read_orders_table(spark: SparkSession, table_path: str) -> DataFrame:
    t = _read_or_none(spark, table_path, TABLE_SCHEMA)
    if t is None:
        t = spark.createDataFrame([], TABLE_SCHEMA)
    return t.select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.ORDERS.fields],
        F.col("order_month").cast("string").alias("order_month"),
    )


def orders_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed, month-partitioned orders table after ingesting every raw
    order row as a stream."""
    source, name = _source_of(spark, folder, "fact_orders")
    target = fresh_dir(spark, "orders-ingest")
    return read_orders_table(spark, run_orders_ingest(spark, source, target, name))
