"""Operations: order problems, weekday peaks, shipping, stores and the
monthly business review.

Order-grain facts (status, payment, shipping) are counted on one row per
order; line revenue is summed per order first and joined on the order key,
so no order-grain value is repeated per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import exprs as X
from tillroll.operators import cleaning as C
from tillroll.operators import facts
from tillroll.plans.mix import discount_tier
from tillroll.sources.star import Star, read_star, read_status_changes
from tillroll.streaming.status_feed import valid_changes

REV = "decimal(22,2)"
SHIP = "decimal(22,3)"
DATA_END = X.DATA_END
PROBLEM = (X.CANCELLED, X.REFUNDED)


def _is(status: str):
    return F.col("order_status") == status


def payment_problem_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled and refunded orders and their combined rate per payment
    method, over every order; a NULL method is its own group."""
    o = C.unique_orders(read_star(spark, folder).orders)
    g = o.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(_is(X.CANCELLED)).alias("cancelled_orders"),
        F.count_if(_is(X.REFUNDED)).alias("refunded_orders"),
    )
    return g.withColumn(
        "problem_rate_pct",
        X.round_ratio((F.col("cancelled_orders") + F.col("refunded_orders")) * 100, F.col("total_orders"), 2),
    )


def order_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of orders per status."""
    o = C.unique_orders(read_star(spark, folder).orders)
    g = o.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return g.withColumn("pct_of_orders", X.round_ratio(F.col("orders") * 100, total, 1))


def weekday_totals(orders: DataFrame) -> DataFrame:
    """One row: completed order counts for each weekday (0 when none)."""
    c = facts.completed(orders)
    wd = X.weekday_number("order_date")
    return c.agg(*[F.count_if(wd == i).alias(f"_d{i}") for i in range(1, 8)])


def peak_day_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Friday/Saturday completed orders over the Monday-Thursday mean,
    minus one (unrounded)."""
    t = weekday_totals(C.unique_orders(read_star(spark, folder).orders))
    peak = (F.col("_d5") + F.col("_d6")) / 2.0
    weekday = (F.col("_d1") + F.col("_d2") + F.col("_d3") + F.col("_d4")) / 4.0
    return t.select(
        peak.cast("double").alias("peak_mean"),
        weekday.cast("double").alias("weekday_mean"),
        F.when(weekday == 0, None).otherwise(peak / weekday - 1).cast("double").alias("lift"),
    )


def operations_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Total orders, cancelled-or-refunded rate and the weekend peak lift."""
    o = C.unique_orders(read_star(spark, folder).orders)
    a = o.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status").isin(*PROBLEM)).alias("_problem"),
    )
    t = weekday_totals(o)
    j = X.with_scalars(a, t)
    peak_sum = F.col("_d5") + F.col("_d6")
    wk_sum = F.col("_d1") + F.col("_d2") + F.col("_d3") + F.col("_d4")
    # 100 * (mean(peak) / mean(weekday) - 1) = 100 * (2 * peak - weekday) / weekday
    return j.select(
        "total_orders",
        X.round_ratio(F.col("_problem") * 100, F.col("total_orders"), 1).alias("problem_rate_pct"),
        X.round_ratio((2 * peak_sum - wk_sum) * 100, wk_sum, 1).alias("peak_day_lift_pct"),
    )


def _clean_orders_with_revenue(star: Star) -> DataFrame:
    """Cleaned orders (store type, imputed shipping) with their line sums."""
    orders = C.clean_orders(star.orders, star.stores)
    per_order = facts.per_order_lines(C.clean_items(star.items))
    return orders.join(per_order, "order_id", "left")


def shipping_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping cost of completed orders per month and store type, each order
    counted once, and as a percentage of their revenue."""
    o = facts.completed(_clean_orders_with_revenue(read_star(spark, folder)))
    g = o.groupBy(X.month_label("order_date").alias("order_month"), "store_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("shipping_cost").cast(SHIP).alias("shipping_cost"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REV).alias("revenue"),
    )
    mills = (F.col("shipping_cost") * 1000).cast("decimal(38,0)")
    return g.withColumn(
        "shipping_pct_of_revenue", X.round_ratio(mills * 100, X.cents("revenue") * 10, 2)
    )


def store_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per square foot of each physical store, ranked."""
    star = read_star(spark, folder)
    o = facts.completed(C.unique_orders(star.orders))
    per_order = facts.per_order_lines(C.clean_items(star.items))
    per_store = o.join(per_order, "order_id").groupBy("store_id").agg(F.sum("revenue").alias("revenue"))
    stores = star.stores.where((F.col("store_type") == "Physical") & (F.col("square_footage") > 0))
    # Stores are a fixed, small dimension: the per-store sums (one row per
    # store) are joined to it directly.
    j = stores.join(per_store, "store_id", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(REV))
    rps = F.col("revenue") / F.col("square_footage")
    return j.select(
        "store_id", "store_name", "region", "square_footage", "revenue",
        X.round_ratio(X.cents("revenue"), F.col("square_footage") * 100, 2).alias("revenue_per_sqft"),
        F.rank().over(Window.orderBy(rps.desc())).alias("efficiency_rank"),
    )


def store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: orders, completed revenue and order value, problem rate,
    shipping of completed orders and sales per square foot."""
    star = read_star(spark, folder)
    o = _clean_orders_with_revenue(star)
    done = _is(X.COMPLETED)
    per_store = o.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(done).alias("completed_orders"),
        F.sum(F.when(done, F.col("revenue"))).alias("revenue"),
        F.count_if(F.col("order_status").isin(*PROBLEM)).alias("_problem"),
        F.sum(F.when(done, F.col("shipping_cost"))).alias("shipping_cost"),
    )
    j = star.stores.join(per_store, "store_id", "left")
    j = j.withColumns({
        "orders": F.coalesce("orders", F.lit(0)),
        "completed_orders": F.coalesce("completed_orders", F.lit(0)),
        "revenue": F.coalesce("revenue", F.lit(0)).cast(REV),
    })
    return j.select(
        "store_id", "store_type", "region", "orders", "completed_orders", "revenue",
        X.round_ratio(X.cents("revenue"), F.col("completed_orders") * 100, 2).alias("avg_order_value"),
        X.round_ratio(F.col("_problem") * 100, F.col("orders"), 1).alias("problem_rate_pct"),
        F.col("shipping_cost").cast(SHIP).alias("shipping_cost"),
        X.round_ratio(X.cents("revenue"), F.col("square_footage") * 100, 2).alias("revenue_per_sqft"),
    )


def monthly_business_review(spark: SparkSession, folder: str) -> DataFrame:
    """One row per month up to the data's end: completed revenue, profit,
    margin, orders, order value, active and new customers, shipping share and
    the cancelled-or-refunded rate."""
    star = read_star(spark, folder)
    o = _clean_orders_with_revenue(star).where(F.col("order_date") <= F.lit(DATA_END).cast("date"))
    o = o.withColumn("order_month", X.month_label("order_date"))
    done = _is(X.COMPLETED)
    g = o.groupBy("order_month").agg(
        F.sum(F.when(done, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(done, F.col("revenue") - F.col("cost"))).alias("profit"),
        F.count_if(done).alias("completed_orders"),
        F.sum(F.when(done, F.col("shipping_cost"))).alias("shipping"),
        F.count_if(F.col("order_status").isin(*PROBLEM)).alias("_problem"),
        F.count(F.lit(1)).alias("_orders"),
    )
    # Distinct customers per month: de-duplicate (month, customer) first, so a
    # customer who orders a lot is one row per month before the shuffle.
    cust = facts.completed(C.unique_orders(star.orders)).where(
        F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(DATA_END).cast("date"))
    )
    cm = cust.select("customer_id", X.month_label("order_date").alias("order_month")).distinct()
    first = C.unique_orders(star.orders).transform(facts.completed).where(F.col("customer_id").isNotNull())
    first = first.groupBy("customer_id").agg(X.month_label(F.min("order_date")).alias("_first"))
    cm = cm.join(first, "customer_id")
    cg = cm.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("order_month") == F.col("_first")).alias("new_customers"),
    )
    j = g.join(cg, "order_month", "left")
    j = j.withColumns({
        "revenue": F.coalesce("revenue", F.lit(0)).cast(REV),
        "profit": F.coalesce("profit", F.lit(0)).cast("decimal(23,2)"),
        "shipping": F.coalesce("shipping", F.lit(0)),
        "active_customers": F.coalesce("active_customers", F.lit(0)).cast("bigint"),
        "new_customers": F.coalesce("new_customers", F.lit(0)).cast("bigint"),
    })
    mills = (F.col("shipping") * 1000).cast("decimal(38,0)")
    return j.select(
        "order_month", "revenue", "profit",
        X.round_ratio(X.cents("profit") * 100, X.cents("revenue"), 1).alias("margin_pct"),
        "completed_orders",
        X.round_ratio(X.cents("revenue"), F.col("completed_orders") * 100, 2).alias("avg_order_value"),
        "active_customers", "new_customers",
        X.round_ratio(mills * 100, X.cents("revenue") * 10, 2).alias("shipping_pct_of_revenue"),
        X.round_ratio(F.col("_problem") * 100, F.col("_orders"), 1).alias("problem_rate_pct"),
    )


def store_type_monthly_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and orders per month for physical and online stores,
    with each store type's share of the month's revenue; orders of unknown
    stores form the NULL store type."""
    star = read_star(spark, folder)
    orders = C.attach_store_type(facts.completed(C.unique_orders(star.orders)), star.stores)
    per_order = facts.per_order_lines(C.clean_items(star.items))
    j = orders.join(per_order, "order_id")
    g = j.groupBy(X.month_label("order_date").alias("order_month"), "store_type").agg(
        F.sum("revenue").cast(REV).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("order_month"))
    return g.withColumn("pct_of_month", X.pct(F.col("revenue"), month_total, 1))


def store_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and orders by the store's region against the
    customer's region; unknown stores or customers form NULL regions.

    Both dimensions carry a region: the store's says where the sale was
    booked, the customer's where the buyer lives.
    """
    star = read_star(spark, folder)
    stores = F.broadcast(star.stores.select("store_id", F.col("region").alias("store_region")).dropDuplicates(["store_id"]))
    o = facts.completed(C.unique_orders(star.orders)).join(stores, "store_id", "left")
    per_order = facts.per_order_lines(C.clean_items(star.items))
    o = o.join(per_order, "order_id")
    per_customer = o.groupBy("store_region", "customer_id").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    customers = C.unique_customers(star.customers).select("customer_id", F.col("region").alias("customer_region"))
    j = per_customer.join(customers, "customer_id", "left")
    return j.groupBy("store_region", "customer_region").agg(
        F.sum("revenue").cast(REV).alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )


def store_opening_cohorts(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Completed revenue and orders of each store in its first twelve months
    after opening, for stores opened within the order history; months that
    have passed without sales are 0, months not reached yet are absent."""
    star = read_star(spark, folder)
    o = facts.completed(C.unique_orders(star.orders)).where(F.col("order_date") <= F.lit(DATA_END).cast("date"))
    per_order = facts.per_order_lines(C.clean_items(star.items))
    per = o.join(per_order, "order_id", "left").groupBy("store_id", X.month_index("order_date").alias("mi")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    span = C.unique_orders(star.orders).where(F.col("order_date") <= F.lit(DATA_END).cast("date")).agg(
        F.min(X.month_index("order_date")).alias("_first"), F.max(X.month_index("order_date")).alias("_last")
    )
    stores = X.with_scalars(
        star.stores.select("store_id", "store_type", X.month_index("open_date").alias("_open")), span
    ).where((F.col("_open") >= F.col("_first")) & (F.col("_open") <= F.col("_last")))
    cells = stores.withColumn("months_since_open", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    cells = cells.where(F.col("_open") + F.col("months_since_open") <= F.col("_last")).withColumn(
        "mi", F.col("_open") + F.col("months_since_open")
    )
    j = cells.join(per, ["store_id", "mi"], "left")
    return j.select(
        "store_id", "store_type", F.col("months_since_open").cast("int").alias("months_since_open"),
        X.month_label(X.month_of_index("mi")).alias("order_month"),
        F.coalesce("revenue", F.lit(0)).cast(REV).alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


def refund_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment method: orders that received a Refunded status change, and
    the mean and exact median days from the order date to the first such
    change (UTC date).  Changes are read as in the status merge: trimmed,
    any case, each change_id once."""
    star = read_star(spark, folder)
    refunds = valid_changes(read_status_changes(spark, folder)).where(F.col("status") == X.REFUNDED)
    first = refunds.groupBy("order_id").agg(F.min("changed_at").alias("_at"))
    o = C.unique_orders(star.orders).select("order_id", "order_date", "payment_method").join(first, "order_id")
    o = o.withColumn("lag_days", F.datediff(X.utc_date("_at"), "order_date"))
    g = o.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("refunded_orders"),
        F.sum("lag_days").alias("_sum"),
        # Lags are whole days, so each method's exact median holds few distinct values.
        F.percentile("lag_days", 0.5).alias("median_lag_days"),
    )
    return g.select(
        "payment_method",
        F.col("refunded_orders").cast("bigint").alias("refunded_orders"),
        X.round_ratio(F.col("_sum"), F.col("refunded_orders"), 2).alias("avg_lag_days"),
        F.col("median_lag_days").cast("double").alias("median_lag_days"),
    )


def status_change_sources(spark: SparkSession, folder: str, late_days: int = 3) -> DataFrame:
    """Per feed source: distinct status changes, their share of all changes,
    and how many arrived more than three days after they happened."""
    c = C.dedupe_by_key(read_status_changes(spark, folder), "change_id")
    late = F.col("received_at") > F.col("changed_at") + F.expr(f"INTERVAL {late_days} DAYS")
    g = c.groupBy("source").agg(F.count(F.lit(1)).alias("changes"), F.count_if(late).alias("late_changes"))
    total = F.sum("changes").over(Window.partitionBy())
    return g.select(
        "source",
        F.col("changes").cast("bigint").alias("changes"),
        X.round_ratio(F.col("changes") * 100, total, 1).alias("pct_of_changes"),
        F.col("late_changes").cast("bigint").alias("late_changes"),
        X.round_ratio(F.col("late_changes") * 100, F.col("changes"), 1).alias("late_pct"),
    )


def cancellation_after_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Per discount tier (absolute discount; NULL left out): orders of every
    status and the share cancelled or refunded, to see whether deeply
    discounted orders come back more often."""
    o = C.unique_orders(read_star(spark, folder).orders).where(F.col("discount_amount").isNotNull())
    g = o.groupBy(discount_tier(F.abs("discount_amount")).alias("discount_tier")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_status").isin(*PROBLEM)).alias("problem_orders")
    )
    return g.withColumn("problem_rate_pct", X.round_ratio(F.col("problem_orders") * 100, F.col("orders"), 1))


def weekend_basket_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order value and lines per order from Friday to Sunday against
    Monday to Thursday, per store type, over completed orders with lines.

    Orders of unknown stores form the NULL store type.  A part without orders
    has NULL means, and a gap needs both means.
    """
    star = read_star(spark, folder)
    orders = C.attach_store_type(facts.completed(C.unique_orders(star.orders)), star.stores)
    j = orders.join(facts.per_order_lines(C.clean_items(star.items)), "order_id")
    weekend = F.dayofweek("order_date").isin(1, 6, 7)
    sums = []
    for part, inside in (("weekend", weekend), ("weekday", ~weekend)):
        sums += [
            F.count_if(inside).alias(f"{part}_orders"),
            F.sum(F.when(inside, F.col("revenue"))).cast(REV).alias(f"_{part}_revenue"),
            F.sum(F.when(inside, F.col("lines"))).alias(f"_{part}_lines"),
        ]
    g = j.groupBy("store_type").agg(*sums)

    def gap(weekend_total, weekday_total):
        ours, theirs = weekend_total * F.col("weekday_orders"), weekday_total * F.col("weekend_orders")
        return X.round_ratio((ours - theirs) * 100, theirs, 1)

    value = {part: X.cents(f"_{part}_revenue") for part in ("weekend", "weekday")}
    return g.select(
        "store_type", "weekend_orders", "weekday_orders",
        *[X.round_ratio(value[p], F.col(f"{p}_orders") * 100, 2).alias(f"{p}_avg_order_value") for p in value],
        gap(value["weekend"], value["weekday"]).alias("order_value_gap_pct"),
        *[X.round_ratio(F.col(f"_{p}_lines"), F.col(f"{p}_orders"), 2).alias(f"{p}_lines_per_order") for p in value],
        gap(F.col("_weekend_lines"), F.col("_weekday_lines")).alias("lines_gap_pct"),
    )
