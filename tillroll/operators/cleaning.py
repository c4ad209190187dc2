"""Cleaning: deduplication, text normalization, sign fixes and imputation.

Every function is DataFrame -> DataFrame and lazy.  Rows that share a key in
the raw tables are exact copies, so keeping any one of them is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exprs as X
from tillroll.sources.star import Star


ONE_ROW = "one_row_per_value"


def marked_distinct(df: DataFrame, key: str) -> DataFrame:
    """A table with one row per `key`, marked so that `dedupe_by_key` leaves it as it is.

    The mark is metadata of the key column.  It speaks of this table and of
    selections from it, not of joins that repeat its rows.
    """
    return df.withMetadata(key, {ONE_ROW: True})


def dedupe_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key.  Copies of a key are identical, so any survivor is right.

    This is a grouped aggregate with a map-side partial step: every task
    collapses its own copies before the shuffle, so even a key copied into a
    third of all rows sends at most one row per task.
    """
    if any(df.schema[k].metadata.get(ONE_ROW) for k in keys):
        return df
    return df.dropDuplicates(list(keys))


def normalize_city(customers: DataFrame) -> DataFrame:
    """Strip white space, title-case, and turn the text 'nan' into NULL."""
    city = X.title_case(X.strip_space(F.col("city")))
    return customers.withColumn("city", F.when(city == "Nan", None).otherwise(city))


def normalize_state(customers: DataFrame) -> DataFrame:
    """Strip white space, upper-case, and turn 'NAN' into NULL."""
    state = F.upper(X.strip_space(F.col("state")))
    return customers.withColumn("state", F.when(state == "NAN", None).otherwise(state))


def flag_email(customers: DataFrame) -> DataFrame:
    """email_valid: an '@' and a dot after the last '@'.  Rows are kept."""
    return customers.withColumn("email_valid", X.email_is_valid("email"))


def fill_gender(customers: DataFrame) -> DataFrame:
    return customers.withColumn("gender", F.coalesce(F.col("gender"), F.lit("Not Specified")))


def unique_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id.  The result is hash-partitioned on
    customer_id, so joins to per-customer aggregates reuse it."""
    return dedupe_by_key(customers, "customer_id")


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per customer with normalized city and state, email flag and gender."""
    return (
        unique_customers(customers)
        .transform(normalize_city)
        .transform(normalize_state)
        .transform(flag_email)
        .transform(fill_gender)
    )


def fix_line_amounts(items: DataFrame) -> DataFrame:
    """Absolute quantity; total and cost recomputed from it, exact to the cent."""
    q = F.abs(F.col("quantity"))
    return items.withColumns(
        {
            "quantity": q,
            "line_total": (q * F.col("unit_price")).cast("decimal(12,2)"),
            "line_cost": (q * F.col("unit_cost")).cast("decimal(12,2)"),
        }
    )


def clean_items(items: DataFrame) -> DataFrame:
    """One row per order_item_id with fixed signs and recomputed amounts.

    Copies collapse map-side before the shuffle.  Callers then sum lines per
    order (or per product) before joining, so the join moves one partial row
    per order and task rather than every line.
    """
    return fix_line_amounts(dedupe_by_key(items, "order_item_id"))


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id.  The result is hash-partitioned on order_id, so
    joins to per-order line sums (also keyed by order_id) reuse it."""
    return dedupe_by_key(orders, "order_id")


def attach_store_type(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """store_type of the order's store, NULL when the store is unknown.

    The store dimension is fixed in size, so it is always broadcast.
    """
    types = F.broadcast(stores.select("store_id", "store_type").dropDuplicates(["store_id"]))
    return orders.join(types, "store_id", "left")


def impute_shipping(orders: DataFrame) -> DataFrame:
    """Fill NULL shipping with the exact median of its store type, unrounded.

    Expects one row per order and a store_type column.  The medians come from
    a grouped aggregate with one row per store type, broadcast back; orders
    of unknown stores keep NULL.
    """
    medians = (
        orders.where(F.col("store_type").isNotNull() & F.col("shipping_cost").isNotNull())
        .groupBy("store_type")
        .agg(F.percentile(X.cents("shipping_cost"), 0.5).alias("_median_cents"))
    )
    filled = F.coalesce(
        F.col("shipping_cost").cast("decimal(9,3)"),
        (F.col("_median_cents") / 100).cast("decimal(9,3)"),
    )
    return (
        orders.join(F.broadcast(medians), "store_type", "left")
        .withColumn("shipping_cost", filled)
        .drop("_median_cents")
    )


def clean_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per order, absolute discount, store type and imputed shipping."""
    o = unique_orders(orders).withColumn("discount_amount", F.abs(F.col("discount_amount")))
    o = impute_shipping(attach_store_type(o, stores))
    return o.select(
        "order_id", "customer_id", "store_id", "order_date", "order_status",
        "payment_method", "shipping_cost", "discount_amount", "store_type",
    )


def clean_products(products: DataFrame) -> DataFrame:
    return dedupe_by_key(products, "product_id")


def clean_star(raw: Star) -> Star:
    """Cleaning in the order the curation job applies it; stores pass through."""
    return raw.with_(
        customers=clean_customers(raw.customers),
        products=clean_products(raw.products),
        orders=clean_orders(raw.orders, raw.stores),
        items=clean_items(raw.items),
    )
