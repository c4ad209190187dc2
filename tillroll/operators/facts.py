"""Joined fact views over the cleaned star.

Order lines carry no date or status; both come from the order.  Shipping,
discount, status and payment belong to the order grain, so order-grain sums
are taken on one row per order, never after the join to lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exprs as X
from tillroll.operators import cleaning as C
from tillroll.sources.star import Star

ORDER_COLS = [
    "customer_id", "store_id", "order_date", "order_status",
    "payment_method", "shipping_cost", "discount_amount",
]


def order_lines(star: Star, how: str = "inner", orders: DataFrame | None = None) -> DataFrame:
    """Cleaned lines (one per id) with their order's columns.

    `how="inner"` keeps lines of existing orders; `"left"` keeps orphans with
    NULL order columns.  Prefer `per_order_lines` when order-level sums are
    enough: a line-level join moves every line once more on order_id (a hot
    order is split by adaptive skew-join handling).
    """
    o = C.unique_orders(star.orders) if orders is None else orders
    lines = C.clean_items(star.items)
    return lines.join(o, "order_id", how)


def completed(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_status") == X.COMPLETED)


def per_order_lines(lines: DataFrame) -> DataFrame:
    """Line totals summed per order (partitioned on order_id already)."""
    return lines.groupBy("order_id").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("line_cost").alias("cost"),
        F.count(F.lit(1)).alias("lines"),
    )



def with_product(rows: DataFrame, products: DataFrame, cols=("category",), how: str = "inner") -> DataFrame:
    """Attach product attributes by exact product_id (one product row per id).

    Callers sum lines per product (and period) first, so a hot product is one
    partial row per task before this join.  The product table grows with the
    catalogue, so the join strategy is left to the optimizer: adaptive
    execution broadcasts it when the measured size is under the threshold
    and otherwise splits skewed partitions of a sort-merge join.
    """
    p = C.clean_products(products).select("product_id", *cols)
    return rows.join(p, "product_id", how)
