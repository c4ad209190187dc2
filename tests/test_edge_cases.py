"""Hand-worked answers on tiny stars that exercise the awkward rules."""

from __future__ import annotations

from mini_star import customer, day, line, order, product, write_star
from tillroll.plans import customers, mix, operations


def test_recency_tile_is_inverted(spark):
    orders, lines, n = [], [], 0
    for cid in range(1, 5):
        for j in range(cid):
            n += 1
            orders.append(order(n, cid, f"2025-01-{cid:02d}" if j == cid - 1 else "2024-06-01"))
            lines.append(line(n, n, price="100.00"))
    folder = write_star(spark, fact_orders=orders, fact_order_items=lines,
                        dim_customers=[customer(i) for i in range(1, 5)])
    got = {r["customer_id"]: r["customer_segment"] for r in customers.rfm_segments(spark, folder).collect()}
    assert got == {1: "New / Promising", 2: "New / Promising", 3: "At Risk (High Value)", 4: "At Risk (High Value)"}


def test_rank_ties_in_category(spark):
    prods = [product(i, name=f"P{i}") for i in range(1, 6)]
    lines = [line(i, 1, pid=i, qty=1, price=p) for i, p in enumerate(["50.00", "40.00", "30.00", "30.00", "10.00"], start=1)]
    folder = write_star(spark, dim_products=prods, fact_orders=[order(1, 1, "2024-01-01")], fact_order_items=lines)
    got = sorted(r["revenue_rank_in_category"] for r in mix.top_products_per_category(spark, folder).collect())
    assert got == [1, 2, 3, 3]


def test_region_ties_and_running_share(spark):
    custs = [customer(1, region="A"), customer(2, region="B"), customer(3, region="C")]
    orders = [order(1, 1, "2024-01-01"), order(2, 2, "2024-01-01"), order(3, 3, "2024-01-01")]
    lines = [line(1, 1, price="40.00"), line(2, 2, price="40.00"), line(3, 3, price="20.00")]
    folder = write_star(spark, dim_customers=custs, fact_orders=orders, fact_order_items=lines)
    got = {r["region"]: (r["region_rank"], r["cumulative_pct_of_total_revenue"]) for r in mix.region_pareto(spark, folder).collect()}
    assert got == {"A": (1, 40.0), "B": (1, 80.0), "C": (3, 100.0)}


def test_discount_tiers(spark):
    discounts = ["-5.00", None, "0.00", "9.99", "10.00", "19.99", "20.00"]
    orders = [order(i, 1, "2024-01-01", discount=d) for i, d in enumerate(discounts, start=1)]
    lines = [line(i, i) for i in range(1, 8)]
    folder = write_star(spark, fact_orders=orders, fact_order_items=lines)
    got = {r["discount_tier"]: r["orders"] for r in mix.discount_tier_margin(spark, folder).collect()}
    assert got == {"Low (< $10)": 2, "No Discount": 1, "Medium ($10-$20)": 2, "High (>$20)": 1}


def test_cohort_offsets_by_calendar_month(spark):
    orders = [order(1, 1, "2024-01-31"), order(2, 1, "2024-02-01"), order(3, 1, "2024-08-01")]
    folder = write_star(spark, fact_orders=orders)
    got = {(r["cohort_month"], r["months_since_first_purchase"]) for r in customers.cohort_retention(spark, folder).collect()}
    assert got == {("2024-01", 0), ("2024-01", 1)}


def test_new_then_returning(spark):
    orders = [order(1, 1, "2024-01-05"), order(2, 1, "2024-01-20"), order(3, 1, "2024-02-03")]
    lines = [line(i, i) for i in range(1, 4)]
    folder = write_star(spark, fact_orders=orders, fact_order_items=lines)
    got = {(r["order_month"], r["customer_type"]): float(r["revenue"]) for r in customers.new_vs_returning(spark, folder).collect()}
    assert got == {("2024-01", "New Customer"): 20.0, ("2024-02", "Returning Customer"): 10.0}


def test_top_decile_of_nineteen(spark):
    orders = [order(i, i, "2024-01-01") for i in range(1, 20)]
    lines = [line(i, i, price=f"{i}.00") for i in range(1, 20)]
    folder = write_star(spark, fact_orders=orders, fact_order_items=lines)
    r = customers.customer_value_skew(spark, folder).first()
    assert (r["median_value"], r["top_decile_customers"], r["top_decile_mean"]) == (10.0, 1, 19.0)


def test_shipping_counted_once_per_order(spark):
    folder = write_star(spark, fact_orders=[order(1, 1, "2024-01-01", shipping="5.00")],
                        fact_order_items=[line(i, 1) for i in range(1, 4)])
    r = operations.shipping_cost_trend(spark, folder).first()
    assert float(r["shipping_cost"]) == 5.0 and float(r["revenue"]) == 30.0


def test_recency_uses_latest_date_of_any_status(spark):
    orders = [order(1, 1, "2024-03-01"), order(2, 1, "2024-03-10", status="Cancelled")]
    folder = write_star(spark, fact_orders=orders, fact_order_items=[line(1, 1), line(2, 2)])
    r = customers.customer_rfm_features(spark, folder).first()
    assert r["recency_days"] == 10 and r["frequency"] == 1


def test_flat_review_cost_option(spark):
    from tillroll.plans import jobs
    from tillroll.sources import schemas

    # A made-up mis-keyed return: quantity and total negated, cost negated too.
    row = [(1, "2024-01-01", "North", "Kitchen", "Pan", -2, 10.0, -12.0, -20.0)]
    flat = spark.createDataFrame(row, schemas.FLAT_TRANSACTIONS)
    kept = jobs.review_flat(flat).first()
    fixed = jobs.review_flat(flat, recompute_cost=True).first()
    assert (kept["profit"], kept["profit_margin_pct"]) == (32.0, 160.0)
    assert (fixed["profit"], fixed["profit_margin_pct"]) == (8.0, 40.0)


def test_repeat_within_ninety_days_boundary(spark):
    orders = [
        order(1, 1, "2024-01-01"), order(2, 1, "2024-03-31"),   # day 90: repeat
        order(3, 2, "2024-01-01"), order(4, 2, "2024-04-01"),   # day 91: not
        order(5, 3, "2024-01-05"), order(6, 3, "2024-01-05"),   # two orders on the first day: repeat
    ]
    folder = write_star(spark, fact_orders=orders)
    r = customers.repeat_purchase_cohorts(spark, folder).first()
    assert (r["cohort_month"], r["customers"], r["repeat_customers"], r["repeat_pct"]) == ("2024-01", 3, 2, 66.7)


def test_cohorts_without_all_their_days_have_no_share(spark):
    folder = write_star(spark, fact_orders=[order(1, 1, "2025-09-30"), order(2, 2, "2025-10-01"), order(3, 2, "2025-10-02")])
    got = {r["cohort_month"]: (r["customers"], r["repeat_customers"], r["repeat_pct"]) for r in customers.repeat_purchase_cohorts(spark, folder).collect()}
    assert got == {"2025-09": (1, 0, 0.0), "2025-10": (1, None, None)}


def test_launch_ramp_divides_by_products_old_enough(spark):
    prods = [product(i)[:-1] + (day(launch),) for i, launch in ((1, "2025-10-05"), (2, "2025-12-01"))]
    orders = [order(1, 1, "2025-10-10"), order(2, 1, "2025-12-10")]
    lines = [line(1, 1, pid=1, price="10.00"), line(2, 2, pid=1, price="30.00"), line(3, 2, pid=2, price="20.00")]
    folder = write_star(spark, dim_products=prods, fact_orders=orders, fact_order_items=lines)
    got = {r["months_since_launch"]: (r["launched_products"], r["avg_revenue_per_launch"]) for r in mix.product_launch_ramp(spark, folder).collect()}
    assert got == {0: (2, 15.0), 2: (1, 30.0)}
