"""The executive cards: one pass over the order lines, and odd keys."""

from __future__ import annotations

from mini_star import D, line, order, write_star
from tillroll.operators import facts
from tillroll.plans import customers


def test_lines_are_summed_per_order_once(spark, sf001, monkeypatch):
    calls, per_order = [], facts.per_order_lines
    monkeypatch.setattr(facts, "per_order_lines", lambda lines: calls.append(1) or per_order(lines))
    customers.executive_kpis(spark, sf001).collect()
    assert len(calls) == 1


def test_orders_without_lines_or_customer(spark):
    orders = [
        order(1, 1, "2024-03-01"), order(2, 1, "2025-03-01"), order(2, 1, "2025-03-01"), order(3, None, "2025-04-01"),
        order(4, 2, "2025-05-01"), order(5, 3, "2025-06-01", status="Cancelled"),
    ]
    lines = [line(10, 1), line(11, 2, qty=-2), line(11, 2, qty=-2), line(12, 3), line(13, 5), line(14, None), line(15, 99)]
    row = customers.executive_kpis(spark, write_star(spark, fact_orders=orders, fact_order_items=lines)).first()
    # Customer 2 is active without lines; the order of no customer counts as revenue only.
    assert tuple(row) == (D("40.00"), D("16.00"), 40.0, 2025, 200.0, 2, 30.0)


def test_no_orders(spark):
    assert tuple(customers.executive_kpis(spark, write_star(spark)).first()) == (None, None, None, None, None, 0, None)
