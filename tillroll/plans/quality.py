"""Validation reports over the raw star and the flat line export.

These run before cleaning and describe the raw tables as delivered: copies,
orphans, negative values, impossible dates, NULLs and schema-rule breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exprs as X
from tillroll.operators import cleaning as C
from tillroll.operators import quality as Q
from tillroll.sources import schemas
from tillroll.sources.star import read_flat_transactions, read_star

DATA_END = X.DATA_END


def table_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each raw star table, plus a total row."""
    star = read_star(spark, folder)
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"))
        for name, df in star.tables().items()
    ]
    per_table = Q.union_all([Q.shared_scan(part) for part in parts])
    total = per_table.agg(F.lit("total").alias("table_name"), F.sum("rows").alias("rows"), F.lit(None).cast("int").alias("columns"))
    return per_table.unionByName(total).select(
        "table_name", F.col("rows").cast("bigint").alias("rows"), F.col("columns").cast("int").alias("columns")
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per key in customers, products, orders and order lines."""
    star = read_star(spark, folder)
    parts = []
    for name, df in star.tables().items():
        if name == "dim_stores":
            continue
        key = schemas.KEYS[name]
        s = Q.shared_scan(Q.surplus_keys(df, key))
        parts.append(s.select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "surplus_rows", "distinct_keys"))
    return Q.union_all(parts)


def _relationships(star):
    t = star.tables()
    return [
        (f"{c}.{ck} -> {p}.{pk}", t[c], ck, t[p], pk) for c, ck, p, pk in schemas.FOREIGN_KEYS
    ]


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw child rows whose foreign key has no parent, per relationship."""
    star = read_star(spark, folder)
    parts = [
        Q.orphans(child, ck, parent, pk).select(F.lit(name).alias("relationship"), "orphan_rows", "distinct_orphan_keys")
        for name, child, ck, parent, pk in _relationships(star)
    ]
    return Q.union_all(parts)


def negative_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a negative line quantity or order discount."""
    star = read_star(spark, folder)
    return Q.shared_scan(Q.negatives(star.items, "fact_order_items", "quantity")).unionByName(
        Q.shared_scan(Q.negatives(star.orders, "fact_orders", "discount_amount"))
    )


def future_dates(spark: SparkSession, folder: str, as_of: str = DATA_END) -> DataFrame:
    """Order rows dated after `as_of` (mistyped years) and the latest date."""
    o = read_star(spark, folder).orders
    late = F.col("order_date") > F.lit(as_of).cast("date")
    return Q.shared_scan(o.agg(
        F.lit(as_of).cast("date").alias("as_of"),
        F.count_if(late).cast("bigint").alias("future_rows"),
        F.count_distinct(F.when(late, F.col("order_id"))).cast("bigint").alias("future_orders"),
        F.max("order_date").alias("latest_date"),
    ))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of each star table after removing repeated rows."""
    star = read_star(spark, folder)
    tables = {}
    for name, df in star.tables().items():
        key = schemas.KEYS[name]
        # Only whether a value is there moves with the key, not the value.
        there = df.select(key, *[F.when(F.col(c).isNotNull(), True).alias(c) for c in df.columns if c != key])
        tables[name] = C.dedupe_by_key(there, key)
    return Q.missing_profile(tables)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows breaking each primary-key, NOT NULL and foreign-key rule."""
    star = read_star(spark, folder)
    t = star.tables()
    parts = []
    for name, df in t.items():
        key = schemas.KEYS[name]
        checks = [Q.rule_row("primary_key", name, key, F.count(F.lit(1)) - F.count_distinct(key))]
        parts.append(df.agg(*checks[0]))
        nn = schemas.NOT_NULL[name]
        a = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
        pairs = ", ".join(f"'{c}', `{c}`" for c in nn)
        long = a.selectExpr(f"stack({len(nn)}, {pairs}) as (column_name, violations)")
        parts.append(long.select(F.lit("not_null").alias("rule"), F.lit(name).alias("table_name"), "column_name",
                                 F.col("violations").cast("bigint").alias("violations")))
    for c, ck, p, pk in schemas.FOREIGN_KEYS:
        child = t[c].where(F.col(ck).isNotNull())
        o = Q.orphans(child, ck, t[p], pk)
        parts.append(o.select(F.lit("foreign_key").alias("rule"), F.lit(c).alias("table_name"), F.lit(ck).alias("column_name"),
                              F.col("orphan_rows").alias("violations")))
    return Q.union_all(parts)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning changes: rows removed, emails flagged, signs fixed,
    shipping costs imputed and genders filled."""
    star = read_star(spark, folder)
    cust = C.unique_customers(star.customers)
    ca = cust.agg(
        F.count(F.lit(1)).alias("_customers"),
        F.count_if(~X.email_is_valid("email")).alias("emails_invalid"),
        F.count_if(F.col("gender").isNull()).alias("genders_filled"),
    )
    craw = star.customers.agg(F.count(F.lit(1)).alias("_raw_customers"))
    oraw = star.orders.agg(F.count(F.lit(1)).alias("_raw_orders"))
    orders = C.attach_store_type(C.unique_orders(star.orders), star.stores)
    oa = orders.agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(F.col("discount_amount") < 0).alias("discounts_fixed"),
        F.count_if(F.col("shipping_cost").isNull() & F.col("store_type").isNotNull()).alias("shipping_imputed"),
        F.count_if(F.col("shipping_cost").isNull() & F.col("store_type").isNull()).alias("shipping_left_null"),
    )
    ia = C.dedupe_by_key(star.items, "order_item_id").agg(F.count_if(F.col("quantity") < 0).alias("quantities_fixed"))
    one = ca
    for df in (craw, oraw, oa, ia):
        one = X.with_scalars(one, df)
    metrics = {
        "orders_removed": F.col("_raw_orders") - F.col("_orders"),
        "customers_removed": F.col("_raw_customers") - F.col("_customers"),
        "emails_invalid": F.col("emails_invalid"),
        "emails_invalid_pct": X.round_ratio(F.col("emails_invalid") * 100, F.col("_customers"), 1),
        "genders_filled": F.col("genders_filled"),
        "discounts_fixed": F.col("discounts_fixed"),
        "shipping_imputed": F.col("shipping_imputed"),
        "shipping_left_null": F.col("shipping_left_null"),
        "quantities_fixed": F.col("quantities_fixed"),
    }
    wide = one.select(*[v.cast("double").alias(k) for k, v in metrics.items()])
    pairs = ", ".join(f"'{k}', `{k}`" for k in metrics)
    return wide.selectExpr(f"stack({len(metrics)}, {pairs}) as (metric, value)")


CLEANING_STEPS = ("uncleaned", "repeated_orders", "repeated_lines", "sign_errors", "recomputed_amounts")


def cleaning_revenue_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How far each cleaning step moves completed revenue and profit.

    Every step applies on top of the ones before, and the last one gives the
    headline figures.  Copies are counted rather than kept, so one scan and one
    join of per-order sums serve all steps.
    """
    star = read_star(spark, folder)
    stored = ("order_id", "quantity", "unit_price", "unit_cost", "line_total", "line_cost")
    lines = star.items.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in stored])
    lines = lines.withColumns({"wrong_sign": F.col("quantity") < 0, "stored_total": F.col("line_total"), "stored_cost": F.col("line_cost")})
    lines = C.fix_line_amounts(lines)

    def fixed_sign(amount: str):
        return F.when(F.col("wrong_sign"), F.col(f"line_{amount}")).otherwise(F.col(f"stored_{amount}"))

    one = F.lit(1)
    # Per step: the weight of a line, its revenue and its cost.
    amounts = [
        (F.col("copies"), F.col("stored_total"), F.col("stored_cost")),
        (one, F.col("stored_total"), F.col("stored_cost")),
        (one, fixed_sign("total"), fixed_sign("cost")),
        (one, F.col("line_total"), F.col("line_cost")),
    ]
    sums = []
    for k, (weight, total, cost) in enumerate(amounts):
        sums += [F.sum(weight).alias(f"lines_{k}"), F.sum(weight * total).cast("decimal(22,2)").alias(f"revenue_{k}")]
        sums += [F.sum(weight * (total - cost)).cast("decimal(23,2)").alias(f"profit_{k}")]
    per_order = lines.groupBy("order_id").agg(*sums)
    orders = star.orders.where(F.col("order_status") == X.COMPLETED).groupBy("order_id").agg(F.count(one).alias("order_copies"))

    figures = (("lines", "bigint"), ("revenue", "decimal(22,2)"), ("profit", "decimal(23,2)"))
    steps = [(F.col("order_copies"), 0), *[(one, k) for k in range(len(amounts))]]
    totals = per_order.join(orders, "order_id").agg(
        *[
            F.coalesce(F.sum(times * F.col(f"{name}_{k}")), F.lit(0)).cast(kind).alias(f"{name}{step}")
            for step, (times, k) in enumerate(steps)
            for name, kind in figures
        ]
    )

    def change(name: str, step: int):
        return (F.col(f"{name}{step}") - F.col(f"{name}{max(step - 1, 0)}")).cast("decimal(23,2)").alias(f"{name}_change")

    rows = [
        F.struct(
            F.lit(i + 1).alias("step_number"), F.lit(step).alias("step"), *[F.col(f"{name}{i}").alias(name) for name, _ in figures],
            change("revenue", i), change("profit", i),
        )
        for i, step in enumerate(CLEANING_STEPS)
    ]
    return totals.select(F.inline(F.array(*rows)))


def monthly_data_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month: orders, duplicate order rows, negative-quantity lines
    and orders missing a shipping cost."""
    star = read_star(spark, folder)
    month = X.month_label("order_date")
    raw = star.orders.groupBy(month.alias("order_month")).agg(F.count(F.lit(1)).alias("_raw"))
    orders = C.unique_orders(star.orders)
    per_month = orders.groupBy(month.alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("shipping_cost").isNull()).alias("missing_shipping_orders"),
    )
    neg = (
        star.items.where(F.col("quantity") < 0)
        .select("order_item_id", "order_id").distinct()
        .join(orders.select("order_id", "order_date"), "order_id")
        .groupBy(month.alias("order_month")).agg(F.count(F.lit(1)).alias("negative_quantity_lines"))
    )
    j = per_month.join(raw, "order_month").join(neg, "order_month", "left")
    return j.select(
        "order_month",
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("_raw") - F.col("orders")).cast("bigint").alias("duplicate_order_rows"),
        F.coalesce("negative_quantity_lines", F.lit(0)).cast("bigint").alias("negative_quantity_lines"),
        F.col("missing_shipping_orders").cast("bigint").alias("missing_shipping_orders"),
    )


def parse_iso_date(s) -> object:
    """A strict 'YYYY-MM-DD' text as a date; anything else is NULL."""
    c = F.col(s) if isinstance(s, str) else s
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def duplicate_flat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus flat-export lines repeating an (order, product name) pair."""
    f = read_flat_transactions(spark, folder)
    pairs = f.groupBy("order_id", "product_name").agg(F.count(F.lit(1)).alias("_n"))
    pa = pairs.agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_pairs"), F.count_if(F.col("_n") > 1).alias("pairs_repeated")
    )
    whole = f.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    j = X.with_scalars(pa, whole)
    return j.select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce("rows", F.lit(0)) - F.col("_pairs")).cast("bigint").alias("surplus_rows"),
        F.col("pairs_repeated").cast("bigint").alias("pairs_repeated"),
        (F.coalesce("rows", F.lit(0)) - F.col("_distinct_rows")).cast("bigint").alias("exact_copies"),
    )


def flat_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest readable date of the flat export, and how many
    rows have a missing or unreadable date."""
    f = read_flat_transactions(spark, folder).withColumn("_d", parse_iso_date("order_date"))
    return f.agg(
        F.min("_d").alias("min_date"),
        F.max("_d").alias("max_date"),
        F.count_if(F.col("_d").isNull()).cast("bigint").alias("missing_dates"),
        F.count_if(F.col("_d").isNotNull()).cast("bigint").alias("dated_rows"),
    )
