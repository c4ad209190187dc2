"""Delimited text written by the library reads back unchanged."""

from __future__ import annotations

import datetime as dt
import decimal
import re
import tempfile

from mini_star import order, write_star
from tillroll.plans import jobs
from tillroll.sources import schemas
from tillroll.sources.star import read_table, write_table


def test_export_star_files_is_lossless(spark, odd):
    rows = jobs.export_star_files(spark, odd).collect()
    assert {r["table_name"] for r in rows} == set(schemas.STAR_TABLES)
    for r in rows:
        assert r["rows_read"] == r["rows_written"] and r["mismatched_rows"] == 0


def test_export_reads_each_file_once_to_compare(spark, sf001):
    df = jobs.export_star_files(spark, sf001)
    df.collect()
    scans = set(re.findall(r"FileScan csv (\[.*?\])", df._jdf.queryExecution().executedPlan().toString()))
    assert len(scans) == len(schemas.STAR_TABLES)


def test_export_counts_rows_that_differ(spark, monkeypatch):
    orders = [order(1, 1, "2025-01-01"), order(1, 1, "2025-01-01"), order(2, None, "2025-01-05", shipping=None), order(None, 3, "2025-01-06")]
    folder = write_star(spark, fact_orders=orders)

    def damaged(spark, folder, name, fmt):
        back = read_table(spark, folder, name, fmt)
        return back.distinct().union(back.where("order_id = 2")) if name == "fact_orders" else back

    monkeypatch.setattr(jobs, "read_table", damaged)
    rows = {r[0]: tuple(r[1:]) for r in jobs.export_star_files(spark, folder).collect()}
    assert rows["fact_orders"] == (4, 4, 1)
    assert rows["dim_customers"] == (1, 1, 0) and rows["fact_order_items"] == (0, 0, 0)


def test_csv_keeps_nulls_padding_unicode_and_scale(spark):
    # Made-up customer rows with awkward text for the round trip.
    rows = [
        (1, "Zoë", "  O'Brien ", None, "F", dt.date(1990, 2, 28), dt.date(2024, 1, 1), "\tcity 3  ", "", "North", None, True),
        (2, "", 'say "hi", ok', "a@b.c", None, None, dt.date(2024, 2, 29), "nan", " s1", "South", "Direct", None),
        (4, "\\N", "\\\\N", "\\", None, None, dt.date(2024, 3, 1), "a\\N", '\\"', "West", "\\\n", None),
        (3, "Ünïcødé", "line\nbreak", "x@y", "M", dt.date(2030, 1, 1), dt.date(2023, 5, 5), None, None, "East", "Referral", False),
    ]
    df = spark.createDataFrame(rows, schemas.CUSTOMERS)
    folder = tempfile.mkdtemp(prefix="run-csv-")
    write_table(df, folder, "dim_customers", "csv")
    back = read_table(spark, folder, "dim_customers", "csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))

    money = spark.createDataFrame([(1, decimal.Decimal("0.10")), (2, None)], "order_id long, shipping_cost decimal(8,2)")
    assert money.schema["shipping_cost"].dataType.scale == 2


def test_exported_csv_with_tool_conventions(spark):
    import os

    from tillroll.sources.star import read_star

    folder = tempfile.mkdtemp(prefix="run-export-")
    # Made-up rows in the style a spreadsheet or pandas export writes them.
    files = {
        "dim_stores.csv": "store_id,store_name,store_type,city,state,region,open_date,square_footage\n"
                          "1000,Store A,Physical,City 1,S1,North,2020-01-01,8000.0\n"
                          "1025,Online A,Online,,,North,2020-01-01,\n",
        "dim_customers.csv": "customer_id,first_name,last_name,email,gender,birth_date,signup_date,city,state,region,acquisition_channel,loyalty_member\n"
                             "1,Ann,Lee,a@b.c,F,1990-01-01,2023-01-01,nan ,NA,North,Direct,True\n"
                             "2,Bo,Kim,NaN,None,,2023-01-02,City,S1,South,Referral,False\n",
        "dim_products.csv": "product_id,product_name,category,subcategory,brand,unit_cost,unit_price,launch_date\n",
        "fact_orders.csv": "order_id,customer_id,store_id,order_date,order_status,payment_method,shipping_cost,discount_amount\n"
                           "5,1,1000,2024-01-01,Completed,Card,5.0,0.00\n",
        "fact_order_items.csv": "order_item_id,order_id,product_id,quantity,unit_price,unit_cost,line_total,line_cost\n"
                                "50,5,7,-2,10.00,6.00,-20.00,-12.00\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    star = read_star(spark, folder, "exported-csv")
    stores = {r["store_id"]: r["square_footage"] for r in star.stores.collect()}
    assert stores == {1000: 8000, 1025: None}
    cust = {r["customer_id"]: r for r in star.customers.collect()}
    assert cust[1]["loyalty_member"] is True and cust[2]["loyalty_member"] is False
    assert cust[1]["state"] is None and cust[1]["city"] == "nan "
    assert cust[2]["email"] is None and cust[2]["gender"] is None and cust[2]["birth_date"] is None
    o = star.orders.first()
    assert str(o["shipping_cost"]) == "5.00" and o["order_date"].isoformat() == "2024-01-01"
    line = star.items.first()
    assert line["quantity"] == -2 and str(line["line_total"]) == "-20.00"
