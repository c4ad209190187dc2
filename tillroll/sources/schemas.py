"""Explicit schemas for every table the library reads.

Nothing is inferred: each table has one StructType, and readers apply it so
that a CSV and a Parquet copy of the same table load with identical types.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
}


def _schema(columns: str) -> StructType:
    """StructType from 'name type, ...' without needing a Spark session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, type_name = part.split()
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[type_name]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)

CUSTOMERS = _schema(
    "customer_id bigint, first_name string, last_name string, email string, "
    "gender string, birth_date date, signup_date date, city string, state string, "
    "region string, acquisition_channel string, loyalty_member boolean"
)

PRODUCTS = _schema(
    "product_id bigint, product_name string, category string, subcategory string, "
    "brand string, unit_cost decimal(10,2), unit_price decimal(10,2), launch_date date"
)

STORES = _schema(
    "store_id bigint, store_name string, store_type string, city string, state string, "
    "region string, open_date date, square_footage int"
)

ORDERS = _schema(
    "order_id bigint, customer_id bigint, store_id bigint, order_date date, "
    "order_status string, payment_method string, shipping_cost decimal(8,2), "
    "discount_amount decimal(8,2)"
)

ORDER_ITEMS = _schema(
    "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
    "unit_price decimal(10,2), unit_cost decimal(10,2), line_total decimal(12,2), "
    "line_cost decimal(12,2)"
)

STATUS_CHANGES = _schema(
    "change_id bigint, order_id bigint, new_status string, changed_at timestamp, "
    "received_at timestamp, source string"
)

FLAT_TRANSACTIONS = _schema(
    "order_id bigint, order_date string, region string, category string, "
    "product_name string, quantity bigint, unit_price double, line_cost double, "
    "line_total double"
)

# Table name on disk -> schema.  The five star tables come first, in load order.
STAR_TABLES: dict[str, StructType] = {
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "dim_stores": STORES,
    "fact_orders": ORDERS,
    "fact_order_items": ORDER_ITEMS,
}

ALL_TABLES: dict[str, StructType] = {
    **STAR_TABLES,
    "order_status_changes": STATUS_CHANGES,
    "flat_transactions": FLAT_TRANSACTIONS,
}

# Key column of each star table (its first column).
KEYS: dict[str, str] = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_stores": "store_id",
    "fact_orders": "order_id",
    "fact_order_items": "order_item_id",
}

# Schema rules of the star: NOT NULL columns besides the key, and foreign keys
# as (child table, child column, parent table, parent column).
NOT_NULL: dict[str, list[str]] = {
    "dim_customers": ["signup_date", "region"],
    "dim_products": ["product_name", "category", "unit_cost", "unit_price"],
    "dim_stores": ["store_name", "store_type", "region"],
    "fact_orders": ["customer_id", "store_id", "order_date", "order_status"],
    "fact_order_items": [
        "order_id", "product_id", "quantity", "unit_price", "unit_cost",
        "line_total", "line_cost",
    ],
}

FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("fact_orders", "customer_id", "dim_customers", "customer_id"),
    ("fact_orders", "store_id", "dim_stores", "store_id"),
    ("fact_order_items", "order_id", "fact_orders", "order_id"),
    ("fact_order_items", "product_id", "dim_products", "product_id"),
]
