"""Registered views answer SQL with the typed tables."""

from __future__ import annotations

from tillroll.sources.star import read_star, register_star


def test_register_star_views(spark, sf001):
    star = read_star(spark, sf001)
    names = register_star(spark, star, prefix="t_")
    assert names == ["t_dim_customers", "t_dim_products", "t_dim_stores", "t_fact_orders", "t_fact_order_items"]
    n = spark.sql("SELECT count(*) AS n FROM t_fact_orders WHERE order_status = 'Completed'").first()["n"]
    assert n == star.orders.where("order_status = 'Completed'").count()
    assert dict(spark.table("t_fact_order_items").dtypes)["line_total"] == "decimal(12,2)"
