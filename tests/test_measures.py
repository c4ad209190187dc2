"""Measures, store forecasts and pair mining on a few hand-worked orders."""

from __future__ import annotations

import pytest

from conftest import spark_rows
from mini_star import customer, line, order, product, store, write_star
from tillroll.plans import mix, stores
from tillroll.sources.star import read_star


@pytest.fixture(scope="module")
def star(spark):
    folder = write_star(
        spark,
        dim_customers=[customer(1, "North"), customer(2, "South")],
        dim_stores=[store(1000), store(1001, "Physical", 100)],
        fact_orders=[
            order(1, 1, "2023-02-28"), order(2, 1, "2024-02-28"), order(3, 2, "2024-02-29", store_id=1001),
            order(4, None, "2024-03-01"), order(5, 2, "2025-02-10", store_id=1001), order(6, 2, "2029-01-01"),
        ],
        fact_order_items=[line(1, 1, qty=2), line(2, 2, qty=3), line(3, 3), line(4, 4), line(5, 5, qty=4), line(6, 6)],
    )
    return read_star(spark, folder)


def test_pairs_of_products_in_an_order(spark):
    orders = [order(i, 1, "2024-01-01") for i in range(1, 7)] + [order(7, 1, "2024-01-01", "Refunded")]
    pairs = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 2), (3, 1), (3, 3), (4, 2), (5, 3), (6, 99), (7, 1), (7, 2)]
    folder = write_star(
        spark, dim_products=[product(i) for i in (1, 2, 3)], fact_orders=orders,
        fact_order_items=[line(k, o, p) for k, (o, p) in enumerate(pairs)],
    )
    # Five orders hold a known product; 1 and 2 are in three each and in two together.
    found = spark_rows(mix.products_bought_together(spark, folder, min_orders=2))
    assert found == [(1, 2, 2, pytest.approx(2 / 5), pytest.approx(2 / 3), pytest.approx(2 / 3), pytest.approx(2 * 5 / 9))]


def test_forecast_beats_a_flat_level_and_never_looks_ahead(spark, sf01):
    found = stores.store_staffing_forecast(spark, sf01).toPandas()
    assert len(found) == 40 * 92 and (found.forecast_orders >= 0).all()
    error = lambda column: ((found[column] - found.actual_orders) ** 2).sum()
    assert error("forecast_orders") <= 0.85 * error("flat_orders")
    star = read_star(spark, sf01)
    folder = write_star(spark)
    # The same orders without any after the cutoff.
    past = star.orders.where("order_date <= '2025-09-30'")
    past.write.mode("append").parquet(f"{folder}/fact_orders.parquet")
    star.stores.where("store_id <> 1000").write.mode("append").parquet(f"{folder}/dim_stores.parquet")
    blind = stores.store_staffing_forecast(spark, folder).toPandas()
    both = found.merge(blind, on=["store_id", "order_date"])
    assert len(both) == len(found)
    assert both.forecast_orders_x.to_numpy() == pytest.approx(both.forecast_orders_y.to_numpy())


def test_forecast_without_history_is_zero(spark):
    found = stores.store_staffing_forecast(spark, write_star(spark)).toPandas()
    assert len(found) == 92 and (found.forecast_orders == 0).all()
