"""Order status change feed: current status per order, as a merge job and as
a restartable stream of daily counts.

State lives in Parquet tables under a target folder:

* ``applied_changes``: every accepted change once, partitioned by a hash
  bucket of order_id.  New changes are appended after an anti-join on
  (bucket, change_id), so redelivered or replayed changes are ignored and the
  anti-join only reads the buckets the batch touches.
* ``current_orders``: one row per order with its latest status, partitioned
  by version and the same bucket.  A run appends a new version of every
  bucket it touches, each bucket written whole by one task; readers take
  the latest version of each bucket.  A rerun writes the same rows again
  under a newer version, so the job is idempotent and safe to restart, and
  nothing is ever deleted.
* ``quarantine``: a report of changes with an unknown status, or naming an
  order that is unknown when the batch is merged (they stay in the log and
  apply once the order arrives).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.functions import exprs as X
from tillroll.operators import cleaning as C
from tillroll.operators import facts
from tillroll.sources import schemas
from tillroll.sources.star import read_star, read_status_changes
from tillroll.sources.storage import fresh_dir

BUCKETS = 64
LATE_AFTER_DAYS = 3
LOG_SCHEMA = (
    "order_id bigint, change_id bigint, new_status string, changed_at timestamp, received_at timestamp, "
    "source string, status string, bucket int"
)


def canonical_status(col) -> Column:
    """Trimmed, case-insensitive match to Completed, Cancelled or Refunded;
    NULL for anything else."""
    s = F.lower(X.strip_space(col if isinstance(col, Column) else F.col(col)))
    out = F.lit(None).cast("string")
    for name in X.STATUSES:
        out = F.when(s == name.lower(), F.lit(name)).otherwise(out)
    return out


def order_bucket(col: str = "order_id", buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes with a recognised status, one row per change_id."""
    c = changes.withColumn("status", canonical_status("new_status")).where(F.col("status").isNotNull())
    return c.dropDuplicates(["change_id"])


def latest_status(valid: DataFrame) -> DataFrame:
    """Per order: the status of the latest change (ties to the larger
    change_id), when it happened, and the number of distinct changes."""
    key = F.struct("changed_at", "change_id")
    return valid.groupBy("order_id").agg(
        F.max_by("status", key).alias("current_status"),
        F.max(key).getField("changed_at").alias("status_changed_at"),
        F.count(F.lit(1)).alias("change_count"),
    )


def apply_status(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per order with its current status; unchanged orders keep the
    status they were written with."""
    j = orders.join(latest, "order_id", "left")
    return j.select(
        "order_id",
        "order_status",
        F.coalesce("current_status", "order_status").alias("current_status"),
        "status_changed_at",
        F.coalesce("change_count", F.lit(0)).cast("bigint").alias("change_count"),
    )


def current_orders_of(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Pure form of the merge: orders (one per id) with their latest status."""
    o = C.unique_orders(orders).select("order_id", "order_status")
    return apply_status(o, latest_status(valid_changes(changes)))


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        r = spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(path)
    except AnalysisException:
        return None


def merge_status_feed(spark: SparkSession, orders: DataFrame, changes: DataFrame, target: str,
                      buckets: int = BUCKETS) -> str:
    """Merge a batch of status changes into the current-order table.

    Returns the path of the current-order table.  Applying the feed in any
    batches, in any order, or twice gives the same table.
    """
    log_path = os.path.join(target, "applied_changes")
    current_path = os.path.join(target, "current_orders")
    quarantine_path = os.path.join(target, "quarantine")
    o = C.unique_orders(orders).select("order_id", "order_status").withColumn("bucket", order_bucket(buckets=buckets))

    c = changes.withColumn("status", canonical_status("new_status"))
    # Every change with a known status is logged, even when its order has not
    # arrived yet: the order picks it up when it does.  The quarantine reports
    # unknown statuses and changes whose order is unknown at this run.
    bad = c.where(F.col("status").isNull()).unionByName(
        c.where(F.col("status").isNotNull()).join(o.select("order_id"), "order_id", "left_anti")
    ).withColumn("rule", F.when(F.col("status").isNull(), "unknown_status").otherwise("unknown_order"))
    good = c.where(F.col("status").isNotNull()).dropDuplicates(["change_id"]).withColumn(
        "bucket", order_bucket(buckets=buckets)
    )

    old_log = _read_or_none(spark, log_path)
    if old_log is None:
        new = good
    else:
        # At most `buckets` values: prune the log to the buckets in this batch.
        touched_ids = [r[0] for r in good.select("bucket").distinct().collect()]
        old_log = old_log.where(F.col("bucket").isin(touched_ids))
        new = good.join(old_log.select("bucket", "change_id"), ["bucket", "change_id"], "left_anti")
    new.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(log_path)

    old_q = _read_or_none(spark, quarantine_path)
    bad = bad.dropDuplicates(["change_id"])
    if old_q is not None:
        bad = bad.join(old_q.select("change_id"), "change_id", "left_anti")
    bad.write.mode("append").parquet(quarantine_path)

    # Rebuild every bucket this batch touches from the orders and the whole
    # log of those buckets: buckets with new changes, and buckets holding
    # orders the table does not have yet (all buckets on the first load).
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    if _read_or_none(spark, current_path) is None:
        touched = o.select("bucket").distinct()
    else:
        known_ids = read_current_orders(spark, current_path).select("order_id")
        unseen = o.join(known_ids, "order_id", "left_anti").select("bucket")
        touched = good.select("bucket").unionByName(unseen).distinct()
    touched = F.broadcast(touched)  # at most `buckets` rows
    o_t = o.join(touched, "bucket", "left_semi")
    log_t = log.join(touched, "bucket", "left_semi")
    rebuilt = apply_status(o_t.drop("bucket"), latest_status(log_t)).withColumns(
        {"bucket": order_bucket(buckets=buckets), "version": F.lit(next_version(_read_or_none(spark, current_path)))}
    )
    rebuilt.repartition("bucket").write.mode("append").partitionBy("version", "bucket").parquet(current_path)
    return current_path


def next_version(table: DataFrame | None) -> str:
    """A version label that sorts after all those in the table, whatever the clock says."""
    last = None if table is None else table.agg(F.max("version")).first()[0]
    return f"{int(last or 0) + 1:020d}"


def latest_version(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of the newest version of each key of a versioned, append-only
    table.  Keys are hash buckets or calendar months, so the list of newest
    versions is small and broadcast."""
    newest = df.select(*keys, "version").distinct().groupBy(*keys).agg(F.max("version").alias("version"))
    return df.join(F.broadcast(newest), [*keys, "version"], "left_semi")


CURRENT_SCHEMA = "order_id bigint, order_status string, current_status string, status_changed_at timestamp, change_count bigint, version string, bucket int"


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The current-order table: the newest version of every bucket."""
    t = _read_or_none(spark, path, CURRENT_SCHEMA)
    if t is None:
        return spark.createDataFrame([], CURRENT_SCHEMA).drop("version", "bucket")
    return latest_version(t, "bucket").drop("version", "bucket")


def upsert_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current status per order after merging the change feed into orders.

    Runs the merge job into a fresh folder under the shared checkpoint
    location and reads the current-order table back.
    """
    star = read_star(spark, folder)
    target = fresh_dir(spark, "order-status")
    path = merge_status_feed(spark, star.orders, read_status_changes(spark, folder), target)
    return read_current_orders(spark, path)


def status_adjusted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly completed revenue as booked and after the latest status
    changes, and the revenue lost to later cancellations and refunds."""
    star = read_star(spark, folder)
    current = current_orders_of(star.orders, read_status_changes(spark, folder))
    orders = C.unique_orders(star.orders).select("order_id", "order_date").join(
        current.select("order_id", "order_status", "current_status"), "order_id"
    )
    per_order = facts.per_order_lines(C.clean_items(star.items))
    j = orders.join(per_order, "order_id")
    booked = F.col("order_status") == X.COMPLETED
    now = F.col("current_status") == X.COMPLETED
    j = j.where(booked | now)
    g = j.groupBy(X.month_label("order_date").alias("order_month")).agg(
        F.coalesce(F.sum(F.when(booked, F.col("revenue"))), F.lit(0)).alias("booked"),
        F.coalesce(F.sum(F.when(now, F.col("revenue"))), F.lit(0)).alias("current"),
    )
    return g.select(
        "order_month",
        F.col("booked").cast("decimal(22,2)").alias("booked_revenue"),
        F.col("current").cast("decimal(22,2)").alias("current_revenue"),
        (F.col("booked") - F.col("current")).cast("decimal(23,2)").alias("lost_revenue"),
    )


# --- streaming daily counts --------------------------------------------------


def feed_stream(spark: SparkSession, path: str, name: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Read a change feed as a stream with its explicit schema.

    `path` is a folder of feed files; with `name`, only files of that name
    inside the folder are read.
    """
    r = spark.readStream.schema(schemas.STATUS_CHANGES)
    if name:
        r = r.option("pathGlobFilter", name)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def counted_events(batch: DataFrame) -> DataFrame:
    """Events that count: known status, not too late, one per change_id."""
    late = F.col("received_at") > F.col("changed_at") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    c = batch.withColumn("new_status", canonical_status("new_status")).where(F.col("new_status").isNotNull() & ~late)
    day = X.utc_date("changed_at")
    return c.dropDuplicates(["change_id"]).select(
        "change_id", "order_id", "new_status", day.alias("change_date"), X.month_label(day).alias("change_month")
    )


def status_counts_batch(events_path: str, counts_path: str):
    """foreachBatch handler: add new events to the event table, then write
    a new version of the daily counts of every month the batch touches.

    Both tables are partitioned by month of the change, so the anti-join and
    the rebuild read only the touched months, and each write puts one file
    in each month folder.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ev = counted_events(batch).persist()
        try:
            # Months are calendar-bounded: a batch touches at most a few dozen.
            months = [r[0] for r in ev.select("change_month").distinct().collect()]
            if not months:
                return
            old = _read_or_none(spark, events_path)
            new = ev if old is None else ev.join(
                old.where(F.col("change_month").isin(months)).select("change_month", "change_id"),
                ["change_month", "change_id"], "left_anti",
            )
            new.repartition("change_month").write.mode("append").partitionBy("change_month").parquet(events_path)
            all_ev = spark.read.parquet(events_path).where(F.col("change_month").isin(months))
            counts = all_ev.groupBy("change_month", "change_date", "new_status").agg(
                F.count(F.lit(1)).alias("events"), F.count_distinct("order_id").alias("orders")
            ).withColumn("version", F.lit(next_version(_read_or_none(spark, counts_path))))
            # A new version of every touched month, each month written whole
            # by one task; readers take the newest version per month.
            counts.repartition("change_month").write.mode("append").partitionBy("version", "change_month").parquet(counts_path)
        finally:
            ev.unpersist()

    return handle


def run_status_stream(spark: SparkSession, source: str, target: str, name: str | None = None,
                      files_per_batch: int | None = None) -> str:
    """Process every available feed file once (restartable from the
    checkpoint under `target`); returns the counts table path."""
    events_path = os.path.join(target, "events")
    counts_path = os.path.join(target, "daily_status_counts")
    q = (
        feed_stream(spark, source, name, files_per_batch)
        .writeStream.foreachBatch(status_counts_batch(events_path, counts_path))
        .option("checkpointLocation", os.path.join(target, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return counts_path


COUNTS_SCHEMA = "change_date date, new_status string, events bigint, orders bigint, version string, change_month string"


def read_status_counts(spark: SparkSession, path: str) -> DataFrame:
    """Daily status counts: the newest version of every month (empty when
    the stream has not written any yet)."""
    t = _read_or_none(spark, path, COUNTS_SCHEMA)
    if t is None:
        return spark.createDataFrame([], COUNTS_SCHEMA).drop("version")
    return latest_version(t, "change_month").drop("version")


def _source_of(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """The folder to stream from, and the file's name in it if the table is a single file.

    The path's own file system answers, so remote folders work like local ones.
    """
    path = f"{folder}/{table}.parquet"
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        raise FileNotFoundError(path)
    return (path, None) if files.getFileStatus(where).isDirectory() else (folder, f"{table}.parquet")


def order_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of status changes per status from the feed read as a
    stream: redelivered and too-late events dropped, restartable."""
    source, name = _source_of(spark, folder, "order_status_changes")
    target = fresh_dir(spark, "status-stream")
    counts = run_status_stream(spark, source, target, name)
    return read_status_counts(spark, counts).select(
        F.col("change_date").cast("date").alias("change_date"), "new_status",
        F.col("events").cast("bigint").alias("events"), F.col("orders").cast("bigint").alias("orders"),
    )
