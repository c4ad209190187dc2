"""Hand-worked rows for the reports that show what cleaning changes, and for the period slicer of the top products."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from conftest import spark_rows
from mini_star import customer, line, order, product, write_star
from tillroll.plans import mix, quality


@pytest.fixture(scope="module")
def folder(spark):
    wrong_sign = (3, 2, 1, -2, D("10.00"), D("6.00"), D("-20.00"), D("-12.00"))
    wrong_total = (4, 2, 2, 1, D("10.00"), D("6.00"), D("11.00"), D("6.00"))
    return write_star(
        spark,
        dim_customers=[customer(1, city="Porto"), customer(2, city=" porto"), customer(3, city="nan"), customer(4, city=None), customer(5, city="Faro")],
        dim_products=[product(1), product(2)],
        fact_orders=[
            order(1, 1, "2024-01-05"), order(1, 1, "2024-01-05"), order(2, 2, "2024-02-05"),
            order(3, 3, "2024-02-06"), order(4, 4, "2024-02-07"), order(5, 5, "2024-02-08", status="Cancelled"),
        ],
        fact_order_items=[line(1, 1), line(2, 1, qty=3), line(2, 1, qty=3), wrong_sign, wrong_total, line(5, 3), line(6, 4, pid=2), line(7, 5)],
    )


def test_cleaning_impact_without_rows_is_zero(spark):
    rows = quality.cleaning_revenue_impact(spark, write_star(spark)).collect()
    assert [tuple(r)[2:] for r in rows] == [(0, 0, 0, 0, 0)] * 5


def test_spellings_of_a_city_add_up(spark, folder):
    assert set(spark_rows(mix.revenue_by_city(spark, folder))) == {(None, 2, 20, 2, 10), ("Porto", 2, 70, 2, 40)}


def test_every_period_ranks_its_own_products(spark, folder):
    got = [(r.period, r.product_rank, r.product_id, r.revenue) for r in mix.top_products_every_period(spark, folder).orderBy("period", "product_rank").collect()]
    assert got == [("2024-01", 1, 1, 40), ("2024-02", 1, 1, 30), ("2024-02", 2, 2, 20), ("All time", 1, 1, 70), ("All time", 2, 2, 20)]


def test_latest_month_equals_the_single_month_report(spark, sf001):
    latest = mix.top_products_in_period(spark, sf001).collect()
    every = mix.top_products_every_period(spark, sf001).where(f"period = '{latest[0].period}'")
    assert sorted(every.select(*latest[0].asDict()).collect()) == sorted(latest)
