"""Build a tiny star from hand-written rows and write it as Parquet.

Every name, email and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from tillroll.sources import schemas

D = decimal.Decimal


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def customer(cid, region="North", city="City", signup="2020-01-01", email="a@b.c", gender="F", channel="Direct"):
    return (cid, "First", "Last", email, gender, day("1980-01-01"), day(signup), city, "S1", region, channel, True)


def product(pid, category="Kitchen", name=None, price="10.00", cost="6.00"):
    return (pid, name or f"Product {pid}", category, "Sub", "Brand", D(cost), D(price), day("2020-01-01"))


def store(sid, kind="Online", sqft=None):
    return (sid, f"Store {sid}", kind, None, None, "North", day("2020-01-01"), sqft)


def order(oid, cid, date, status="Completed", store_id=1000, shipping="5.00", discount="0.00", payment="Card"):
    return (oid, cid, store_id, day(date), status, payment,
            None if shipping is None else D(shipping), None if discount is None else D(discount))


def line(lid, oid, pid=1, qty=1, price="10.00", cost="6.00"):
    p, c = D(price), D(cost)
    return (lid, oid, pid, qty, p, c, p * qty, c * qty)


def write_star(spark, **tables) -> str:
    """Write the given tables (missing ones empty) to a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-mini-")
    defaults = {
        "dim_customers": [customer(1)],
        "dim_products": [product(1)],
        "dim_stores": [store(1000)],
        "fact_orders": [],
        "fact_order_items": [],
    }
    defaults.update(tables)
    for name, rows in defaults.items():
        df = spark.createDataFrame(rows, schemas.ALL_TABLES[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
