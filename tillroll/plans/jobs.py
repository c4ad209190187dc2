"""End-to-end jobs: curation of the star, review of the flat export, the
typed warehouse load, the delimited-text round trip and the BI refresh.

Each job takes an input folder and an output folder.  The registered query
of the same name runs the job into a fresh folder under the shared
checkpoint location and returns its main table read back.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exprs as X
from tillroll.operators import cleaning as C
from tillroll.operators import quality as Q
from tillroll.operators.outliers import flag_outliers, iqr_bounds
from tillroll.plans import cleaned, customers, dashboard, mix, operations, quality, sales
from tillroll.sources import schemas
from tillroll.sources.star import Star, read_flat_transactions, read_star, read_table, write_table
from tillroll.sources.storage import fresh_dir, settled

REFRESH_THREADS = 4

TRANSACTION_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "unit_price", "unit_cost", "line_total", "line_cost",
    "line_profit", "margin_pct", "customer_id", "store_id", "order_date", "order_status", "payment_method",
    "shipping_cost", "discount_amount", "store_type", "region", "acquisition_channel", "loyalty_member",
    "signup_date", "category", "brand", "order_year", "order_month", "order_weekday", "customer_tenure_days",
]


# --- curation ------------------------------------------------------------------


def build_transactions(raw: Star) -> DataFrame:
    """Every cleaned order line enriched with its order, store type, customer
    and product attributes and calendar features.

    Lines whose order is missing are kept with NULL order columns.  Customer
    attributes are joined at order grain, before the lines: the order table
    is smaller and narrower than the line table, so it is the one moved to
    meet the customers.  A large catalogue makes the lines move to meet their
    products, so they do that first, while they are narrow; amounts are
    computed after the last move.  Both dimensions are settled first, so that
    adaptive execution can split a hot product or customer.
    """
    prod = C.clean_products(raw.products).select("product_id", "category", "brand")
    lines = C.dedupe_by_key(raw.items, "order_item_id").join(settled(prod), "product_id", "left")
    cust = C.unique_customers(raw.customers).select(
        "customer_id", "region", "acquisition_channel", "loyalty_member", "signup_date"
    )
    orders = C.clean_orders(raw.orders, raw.stores).join(settled(cust), "customer_id", "left")
    t = C.fix_line_amounts(lines.join(orders, "order_id", "left"))
    profit = (F.col("line_total") - F.col("line_cost")).cast("decimal(13,2)")
    tenure = F.datediff("order_date", "signup_date")
    t = t.withColumns({
        "line_profit": profit,
        "margin_pct": X.round_ratio(X.cents(profit), X.cents("line_total"), 4),
        "order_year": F.year("order_date"),
        "order_month": X.month_label("order_date"),
        "order_weekday": X.weekday_name("order_date"),
        "customer_tenure_days": F.when(tenure < 0, F.lit(0)).otherwise(tenure).cast("int"),
    })
    return t.select(*TRANSACTION_COLUMNS)


def validation_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The curation job's validation report, one small table per check."""
    return {
        "table_volumes": quality.table_volumes(spark, folder),
        "duplicate_keys": quality.duplicate_keys(spark, folder),
        "orphan_keys": quality.orphan_keys(spark, folder),
        "negative_values": quality.negative_values(spark, folder),
        "future_dates": quality.future_dates(spark, folder),
        "missing_profile": quality.missing_profile(spark, folder),
    }


def computed_together(reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same small reports from one query, so that figures of different
    reports about the same table share its scan."""
    if not reports:
        return {}
    named = [df.withColumn("_report", F.lit(name)) for name, df in reports.items()]
    rows = settled(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named))
    return {name: rows.where(F.col("_report") == name).select(*df.columns) for name, df in reports.items()}


def run_curation(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Load, validate, clean, enrich and write the curated transactions, the
    outliers among them and the customer features.  Returns output name -> path.

    The written transactions hold every cleaned line, so the outliers and the
    features read the lines from there.
    """
    raw = read_star(spark, input_dir)
    out: dict[str, str] = {}
    reports = list(computed_together(validation_reports(spark, input_dir)).items())
    with ThreadPoolExecutor(max_workers=REFRESH_THREADS) as pool:
        paths = list(pool.map(lambda r: write_table(r[1], os.path.join(output_dir, "validation"), r[0], "parquet"), reports))
    for (name, _), path in zip(reports, paths):
        out[f"validation/{name}"] = path
    out["cleaned_transactions"] = write_table(build_transactions(raw), output_dir, "cleaned_transactions", "parquet")
    transactions = spark.read.parquet(out["cleaned_transactions"])
    lines = transactions.select(*schemas.ORDER_ITEMS.fieldNames())
    outliers = flag_outliers(lines, iqr_bounds(lines))
    out["line_outliers"] = write_table(outliers, output_dir, "line_outliers", "parquet")
    features = customers.customer_rfm_features_of(raw.with_(items=C.marked_distinct(lines, "order_item_id")), transactions)
    out["customer_rfm_features"] = write_table(features, output_dir, "customer_rfm_features", "parquet")
    return out


def curate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the curation job and return the cleaned transactions it wrote."""
    out = run_curation(spark, folder, fresh_dir(spark, "curation"))
    return spark.read.parquet(out["cleaned_transactions"])


# --- flat export review ---------------------------------------------------------


def review_flat(flat: DataFrame, recompute_cost: bool = False) -> DataFrame:
    """Fix signs, add profit, margin and month, and flag IQR outliers on
    every row of the flat export; no row is dropped or merged.

    The export negates quantity and total on mis-keyed returns but leaves
    the cost as given, so by default a negative cost stays and inflates the
    profit; `recompute_cost=True` takes the cost's absolute value too.
    """
    q = F.abs(F.col("quantity"))
    cols = {
        "quantity": q,
        "line_total": F.round(F.col("unit_price") * q, 2),
        "order_date": quality.parse_iso_date("order_date"),
    }
    if recompute_cost:
        cols["line_cost"] = F.abs(F.col("line_cost"))
    f = flat.withColumns(cols)
    f = f.withColumn("profit", F.round(F.col("line_total") - F.col("line_cost"), 2))
    f = f.withColumn(
        "profit_margin_pct",
        X.round_ratio(X.cents("profit") * 100, X.cents("line_total"), 1),
    )
    f = f.withColumn("order_month", X.month_label("order_date"))
    bounds = iqr_bounds(f, "line_total").select("upper_bound")
    f = X.with_scalars(f, bounds)
    f = f.withColumn("is_outlier", F.col("line_total") > F.col("upper_bound"))
    return f.select(
        "order_id", "order_date", "region", "category", "product_name", "quantity", "unit_price", "line_cost",
        "line_total", "profit", "profit_margin_pct", "order_month", "is_outlier",
    )


def run_flat_review(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Validate the flat export, write the reviewed rows, the outlier report
    and revenue summaries by category, month and region."""
    flat = read_flat_transactions(spark, input_dir)
    out: dict[str, str] = {}
    reports = {
        "missing_values": Q.null_counts(flat, "flat_transactions").where(F.col("null_rows") > 0),
        "negative_quantities": flat.agg(F.count_if(F.col("quantity") < 0).alias("negative_rows")),
        "duplicate_lines": quality.duplicate_flat_lines(spark, input_dir),
        "date_range": quality.flat_date_range(spark, input_dir),
    }
    for name, df in reports.items():
        out[f"validation/{name}"] = write_table(df, os.path.join(output_dir, "validation"), name, "parquet")
    reviewed_path = write_table(review_flat(flat), output_dir, "reviewed_lines", "parquet")
    out["reviewed_lines"] = reviewed_path
    reviewed = spark.read.parquet(reviewed_path)
    bounds = iqr_bounds(reviewed, "line_total")
    outl = reviewed.agg(F.count_if("is_outlier").alias("outliers"), F.count(F.lit(1)).alias("rows"))
    report = X.with_scalars(bounds.select("upper_bound"), outl)
    report = report.select("upper_bound", "outliers", X.round_ratio(F.col("outliers") * 100, F.col("rows"), 2).alias("outlier_pct"))
    out["outlier_report"] = write_table(report, output_dir, "outlier_report", "parquet")
    for by in ("category", "order_month", "region"):
        summary = reviewed.groupBy(by).agg(F.sum("line_total").alias("revenue"), F.sum("profit").alias("profit"))
        out[f"revenue_by_{by}"] = write_table(summary, output_dir, f"revenue_by_{by}", "parquet")
    return out


def flat_sample_review(spark: SparkSession, folder: str) -> DataFrame:
    """Run the flat-export review job and return the reviewed rows."""
    out = run_flat_review(spark, folder, fresh_dir(spark, "flat-review"))
    return spark.read.parquet(out["reviewed_lines"])


# --- typed warehouse load ---------------------------------------------------------


def _first_failure(df: DataFrame, not_null: list[str], fks: list[tuple[str, DataFrame]]) -> DataFrame:
    """Add `rule`: the first NOT NULL or foreign-key rule the row breaks."""
    rule = F.lit(None).cast("string")
    for name, parent in reversed(fks):
        flag = f"_has_{name}"
        df = df.join(parent.select(F.col(parent.columns[0]).alias(name)).withColumn(flag, F.lit(True)), name, "left")
        rule = F.when(F.col(name).isNotNull() & F.col(flag).isNull(), F.lit(f"foreign_key:{name}")).otherwise(rule)
    for c in reversed(not_null):
        rule = F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")).otherwise(rule)
    return df.withColumn("rule", rule).drop(*[f"_has_{n}" for n, _ in fks])


def load_warehouse(raw: Star) -> dict[str, DataFrame]:
    """Per table: distinct keys with a `rule` column, NULL for loaded rows.

    Parents are loaded before children, so a line of a rejected order is
    rejected too.  Each table is settled, so its children don't compute it again.
    """
    t = raw.tables()
    distinct = {name: C.dedupe_by_key(df, schemas.KEYS[name]) for name, df in t.items()}
    nn = schemas.NOT_NULL
    out: dict[str, DataFrame] = {}
    for name in ("dim_customers", "dim_products", "dim_stores"):
        out[name] = settled(_first_failure(distinct[name], nn[name], []))

    def loaded(name: str, key: str) -> DataFrame:
        return out[name].where(F.col("rule").isNull()).select(key)

    out["fact_orders"] = settled(_first_failure(
        distinct["fact_orders"], nn["fact_orders"],
        [("customer_id", loaded("dim_customers", "customer_id")), ("store_id", F.broadcast(loaded("dim_stores", "store_id")))],
    ))
    out["fact_order_items"] = _first_failure(
        distinct["fact_order_items"], nn["fact_order_items"],
        [("order_id", loaded("fact_orders", "order_id")), ("product_id", loaded("dim_products", "product_id"))],
    )
    return out


def run_warehouse_load(spark: SparkSession, input_dir: str, output_dir: str, mode: str = "errorifexists") -> str:
    """Write the five typed tables, the quarantine of rejected rows and a
    load summary.  The result depends only on the input, so a rerun (into a
    new folder, or with mode="overwrite" into the same one) writes identical
    tables."""
    raw = read_star(spark, input_dir)
    checked = load_warehouse(raw)
    summaries = []
    for name, df in checked.items():
        path = os.path.join(output_dir, "checked", name)
        df.write.mode(mode).parquet(path)
        df = spark.read.parquet(path)
        cols = [f.name for f in schemas.STAR_TABLES[name].fields]
        df.where(F.col("rule").isNull()).select(*cols).write.mode(mode).parquet(os.path.join(output_dir, "tables", name))
        rejected = df.where(F.col("rule").isNotNull()).select(
            F.lit(name).alias("table_name"), "rule", F.to_json(F.struct(*cols)).alias("row")
        )
        rejected.write.mode(mode).parquet(os.path.join(output_dir, "quarantine", name))
        counts = df.agg(F.count_if(F.col("rule").isNull()).alias("loaded"), F.count_if(F.col("rule").isNotNull()).alias("rejected"))
        summaries.append(counts.selectExpr(f"'{name}' AS table_name", "stack(2, 'loaded', loaded, 'rejected', rejected) AS (outcome, rows)"))
    summary_path = os.path.join(output_dir, "load_summary")
    Q.union_all(summaries).write.mode(mode).parquet(summary_path)
    return summary_path


def load_star_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded and rejected distinct keys per table after the typed load."""
    path = run_warehouse_load(spark, folder, fresh_dir(spark, "warehouse"))
    return spark.read.parquet(path).select("table_name", "outcome", F.col("rows").cast("bigint").alias("rows"))


# --- delimited text round trip --------------------------------------------------


def export_star_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five raw tables as headered CSV folders, read them back with
    their schemas, and count rows that did not survive unchanged."""
    raw = read_star(spark, folder)
    target = fresh_dir(spark, "export")
    parts = []
    for name, df in raw.tables().items():
        write_table(df, target, name, "csv")
        back = read_table(spark, target, name, "csv")
        # Equal rows of both sides meet in one group, so one scan of each side gives every count.
        sides = df.withColumns({"_written": F.lit(1), "_read": F.lit(0)}).unionByName(
            back.withColumns({"_written": F.lit(0), "_read": F.lit(1)})
        )
        rows = sides.groupBy(*df.columns).agg(F.sum("_written").alias("_written"), F.sum("_read").alias("_read"))
        counts = {
            "rows_written": F.col("_written"),
            "rows_read": F.col("_read"),
            "mismatched_rows": F.greatest(F.col("_written") - F.col("_read"), F.lit(0)),
        }
        one = Q.shared_scan(rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(c) for c, n in counts.items()]))
        parts.append(one.select(F.lit(name).alias("table_name"), *counts))
    return Q.union_all(parts)


# --- BI model refresh -------------------------------------------------------------


def distinct_star(spark: SparkSession, raw: Star, folder: str) -> Star:
    """The star with one row per key, written once for all who read it.

    Lines of an order lie together, so that sums per order shrink before they
    move.  Stores pass through.
    """
    tables = {"dim_stores": raw.stores}
    for name, df in raw.tables().items():
        if name in tables:
            continue
        key = schemas.KEYS[name]
        rows = C.dedupe_by_key(df, key)
        if name == "fact_order_items":
            rows = rows.repartitionByRange("order_id", key).sortWithinPartitions("order_id", key)
        write_table(rows, folder, name, "parquet")
        tables[name] = C.marked_distinct(read_table(spark, folder, name), key)
    return Star(*[tables[name] for name in raw.tables()])


def dashboard_datasets(spark: SparkSession, folder: str | Star) -> dict[str, DataFrame]:
    """The date table, the measures and the dataset behind each visual, from a folder or a loaded star."""
    return {
        "date_dimension": cleaned.date_dimension(spark, folder),
        "kpi_measures": dashboard.kpi_measures(spark, folder),
        "executive_measure_cube": dashboard.executive_measure_cube(spark, folder),
        "relationships": dashboard.model_relationships(spark, folder),
        "executive_kpis": customers.executive_kpis(spark, folder),
        "revenue_margin_trend": sales.monthly_revenue_yoy(spark, folder),
        "year_overlay": sales.year_overlay(spark, folder),
        "region_revenue": mix.region_pareto(spark, folder),
        "top_products_in_period": mix.top_products_in_period(spark, folder),
        "daily_sales_trend": sales.daily_moving_average(spark, folder),
        "weekly_sales_trend": sales.weekly_sales_trend(spark, folder),
        "product_matrix": mix.product_matrix(spark, folder),
        "category_mix_by_month": mix.category_mix_by_month(spark, folder),
        "discount_impact": mix.discount_tier_margin(spark, folder),
        "rfm_segment_summary": customers.rfm_segment_summary(spark, folder),
        "cohort_grid": customers.cohort_grid(spark, folder),
        "clv_by_channel": customers.clv_by_channel(spark, folder),
        "new_vs_returning": customers.new_vs_returning(spark, folder),
        "top_customers": customers.top_customers(spark, folder),
        "customer_order_history": customers.customer_order_history(spark, folder),
        "weekday_demand": sales.weekday_demand(spark, folder),
        "payment_problem_rate": operations.payment_problem_rate(spark, folder),
        "shipping_cost_trend": operations.shipping_cost_trend(spark, folder),
        "store_efficiency": operations.store_efficiency(spark, folder),
        "order_status_breakdown": operations.order_status_breakdown(spark, folder),
        "operations_kpis": operations.operations_kpis(spark, folder),
    }


def run_dashboard_refresh(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Write the cleaned star (the model's tables) and every dataset, then a
    manifest of dataset name, rows and path.  Copies are removed once, before
    all of them."""
    distinct = distinct_star(spark, read_star(spark, input_dir), os.path.join(output_dir, "distinct"))
    star = C.clean_star(distinct)
    jobs = [(f"model/{name}", df, os.path.join(output_dir, "model"), name) for name, df in star.tables().items()]
    jobs += [(name, df, os.path.join(output_dir, "datasets"), name) for name, df in dashboard_datasets(spark, distinct).items()]
    # The datasets are independent and mostly small: submitting their writes
    # from a few threads lets the scheduler run those jobs side by side.
    with ThreadPoolExecutor(max_workers=REFRESH_THREADS) as pool:
        paths = list(pool.map(lambda j: write_table(j[1], j[2], j[3], "parquet"), jobs))
    written = [(j[0], p) for j, p in zip(jobs, paths)]
    parts = [
        spark.read.parquet(path).agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"), F.lit(path).alias("path"))
        for name, path in written
    ]
    manifest = os.path.join(output_dir, "manifest")
    Q.union_all(parts).write.parquet(manifest)
    return manifest


def dashboard_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the BI model and return the manifest of what it wrote."""
    path = run_dashboard_refresh(spark, folder, fresh_dir(spark, "dashboard"))
    return spark.read.parquet(path).select("dataset", F.col("rows").cast("bigint").alias("rows"))
