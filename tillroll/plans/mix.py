"""Revenue mix: categories, customer regions, discount tiers and products.

Line-level joins to products leave the strategy to the optimizer (the catalog
grows with the business); the hot product is either broadcast away or split by
adaptive skew handling.  Aggregates run with map-side partial sums, so a
product on a tenth of all lines costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import exprs as X
from tillroll.operators import cleaning as C
from tillroll.operators import facts
from tillroll.operators.ranking import RUN, TOTAL, with_positions, with_rank
from tillroll.sources.star import Star, read_star
from tillroll.sources.storage import settled

REV = "decimal(22,2)"
DATA_END = X.DATA_END
REGIONS = ("North", "South", "East", "West", "Central", "Islands")


def completed_lines(star: Star) -> DataFrame:
    return facts.completed(facts.order_lines(star))


def lines_with_status(star: Star, statuses: tuple[str, ...] | None) -> DataFrame:
    """Lines of existing orders whose status is listed; None keeps every status."""
    lines = facts.order_lines(star)
    return lines if statuses is None else lines.where(F.col("order_status").isin(*statuses))


def category_revenue_of(star: Star, statuses: tuple[str, ...] | None = (X.COMPLETED,)) -> DataFrame:
    per = lines_with_status(star, statuses).groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    per = facts.with_product(per, star.products, ("category",))
    c = per.groupBy("category").agg(F.sum("revenue").cast(REV).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return c.select("category", "revenue", X.pct(F.col("revenue"), total, 1).alias("pct_of_revenue"))


def category_revenue(spark: SparkSession, folder: str, statuses: tuple[str, ...] | None = (X.COMPLETED,)) -> DataFrame:
    """Completed revenue per product category with its share of the total;
    `statuses=None` counts every status, as the notebook's chart does."""
    return category_revenue_of(read_star(spark, folder), statuses)


def region_revenue(star: Star, statuses: tuple[str, ...] | None = (X.COMPLETED,)) -> DataFrame:
    """Revenue per customer region (completed by default); unknown customers
    dropped."""
    lines = lines_with_status(star, statuses)
    per_customer = lines.groupBy("customer_id").agg(F.sum("line_total").alias("revenue"))
    customers = C.unique_customers(star.customers).select("customer_id", "region")
    return (
        per_customer.join(customers, "customer_id")
        .where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.sum("revenue").cast(REV).alias("revenue"))
    )


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per standardized city, and what its best-selling
    single spelling would show alone in a report on uncleaned cities.

    Customers without a known city form one group.
    """
    star = read_star(spark, folder)
    per_customer = completed_lines(star).groupBy("customer_id").agg(F.sum("line_total").alias("revenue"))
    customers = C.unique_customers(star.customers).select("customer_id", "city", F.col("city").alias("stored_city"))
    per_spelling = (
        per_customer.join(C.normalize_city(customers), "customer_id")
        .groupBy("city", "stored_city")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    )
    return per_spelling.groupBy("city").agg(
        F.sum("customers").alias("customers"),
        F.sum("revenue").cast(REV).alias("revenue"),
        F.count(F.lit(1)).alias("spellings"),
        F.max("revenue").cast(REV).alias("top_spelling_revenue"),
    )


def _running_share(df: DataFrame, label: str) -> DataFrame:
    """Rank, share and running share over a handful of rows (regions)."""
    order = Window.orderBy(F.col("revenue").desc(), F.col(label).asc())
    running = F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("revenue").over(Window.partitionBy())
    return df.select(
        label,
        "revenue",
        F.rank().over(Window.orderBy(F.col("revenue").desc())).alias("rank"),
        X.pct(F.col("revenue"), total, 1).alias("pct"),
        X.pct(running, total, 1).alias("cumulative"),
    )


def region_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue by customer region with rank and running share."""
    r = _running_share(region_revenue(read_star(spark, folder)), "region")
    return r.select(
        "region", "revenue", F.col("rank").alias("region_rank"),
        F.col("cumulative").alias("cumulative_pct_of_total_revenue"),
    )


def region_share(spark: SparkSession, folder: str, statuses: tuple[str, ...] | None = (X.COMPLETED,)) -> DataFrame:
    """Completed revenue per customer region with share and running share;
    `statuses=None` counts every status."""
    r = _running_share(region_revenue(read_star(spark, folder), statuses), "region")
    return r.select("region", "revenue", F.col("pct").alias("pct_of_revenue"), F.col("cumulative").alias("cumulative_pct"))


def concentration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Top region and its share, share of the top two, and the top category."""
    star = read_star(spark, folder)
    r = region_revenue(star)
    w = Window.orderBy(F.col("revenue").desc(), F.col("region").asc())
    r = r.withColumn("_i", F.row_number().over(w)).withColumn("_t", F.sum("revenue").over(Window.partitionBy()))
    reg = r.agg(
        F.max(F.when(F.col("_i") == 1, F.col("region"))).alias("top_region"),
        F.max(F.when(F.col("_i") == 1, F.col("revenue"))).alias("_r1"),
        F.sum(F.when(F.col("_i") <= 2, F.col("revenue"))).alias("_r2"),
        F.max("_t").alias("_rt"),
    )
    c = category_revenue_of(star)
    wc = Window.orderBy(F.col("revenue").desc(), F.col("category").asc())
    c = c.withColumn("_i", F.row_number().over(wc)).withColumn("_t", F.sum("revenue").over(Window.partitionBy()))
    cat = c.agg(
        F.max(F.when(F.col("_i") == 1, F.col("category"))).alias("top_category"),
        F.max(F.when(F.col("_i") == 1, F.col("revenue"))).alias("top_category_revenue"),
        F.max("_t").alias("_ct"),
    )
    j = X.with_scalars(reg, cat)
    return j.select(
        "top_region",
        X.pct(F.col("_r1"), F.col("_rt"), 1).alias("top_region_pct"),
        X.pct(F.col("_r2"), F.col("_rt"), 1).alias("top_two_region_pct"),
        "top_category",
        F.col("top_category_revenue").cast(REV).alias("top_category_revenue"),
        X.pct(F.col("top_category_revenue"), F.col("_ct"), 1).alias("top_category_pct"),
    )


def category_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of the month's completed revenue."""
    star = read_star(spark, folder)
    per = completed_lines(star).groupBy(X.month_label("order_date").alias("order_month"), "product_id").agg(
        F.sum("line_total").alias("revenue")
    )
    per = facts.with_product(per, star.products, ("category",))
    m = per.groupBy("order_month", "category").agg(F.sum("revenue").cast(REV).alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("order_month"))
    return m.select("order_month", "category", "revenue", X.pct(F.col("revenue"), month_total, 1).alias("pct_of_month"))


def category_region_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue with categories in rows and customer regions in
    columns; unknown customers and other regions go to revenue_other."""
    star = read_star(spark, folder)
    # Sum per (product, customer), then per (product, region): both joins see
    # aggregated rows, and categories are attached to one row per product and
    # region at the end.
    per = completed_lines(star).groupBy("product_id", "customer_id").agg(F.sum("line_total").alias("revenue"))
    customers = C.unique_customers(star.customers).select("customer_id", "region")
    per = per.join(customers, "customer_id", "left")
    bucket = F.when(F.col("region").isin(*REGIONS), F.col("region")).otherwise(F.lit("Other"))
    per = per.groupBy("product_id", bucket.alias("_bucket")).agg(F.sum("revenue").alias("revenue"))
    per = facts.with_product(per, star.products, ("category",))
    values = [*REGIONS, "Other"]
    p = per.groupBy("category").pivot("_bucket", values).agg(F.sum("revenue").cast(REV))
    total = sum((F.coalesce(F.col(v), F.lit(0)) for v in values[1:]), F.coalesce(F.col(values[0]), F.lit(0)))
    cols = [F.col(v).alias(f"revenue_{v.lower()}") for v in values]
    return p.select("category", *cols, total.cast(REV).alias("revenue_total"))


DISCOUNT_TIERS = ("No Discount", "Low (< $10)", "Medium ($10-$20)", "High (>$20)")


def discount_tier(d) -> object:
    """Tier of an (absolute) discount amount in currency units."""
    return (
        F.when(d == 0, DISCOUNT_TIERS[0])
        .when(d < 10, DISCOUNT_TIERS[1])
        .when(d < 20, DISCOUNT_TIERS[2])
        .otherwise(DISCOUNT_TIERS[3])
    )


def discount_tier_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders by category and discount tier: orders, revenue and
    gross margin.  An order counts once in every category it touches."""
    star = read_star(spark, folder)
    orders = C.unique_orders(star.orders).withColumn("discount_amount", F.abs("discount_amount"))
    lines = facts.completed(facts.order_lines(star, orders=orders)).where(F.col("discount_amount").isNotNull())
    lines = lines.join(settled(C.clean_products(star.products).select("product_id", "category")), "product_id")
    per_order = lines.groupBy("order_id", "category", discount_tier(F.col("discount_amount")).alias("discount_tier")).agg(
        F.sum("line_total").alias("revenue"), F.sum("line_cost").alias("cost")
    )
    g = per_order.groupBy("category", "discount_tier").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost")
    )
    return g.select(
        "category",
        "discount_tier",
        "orders",
        F.col("revenue").cast(REV).alias("revenue"),
        X.round_ratio(X.cents(F.col("revenue") - F.col("cost")) * 100, X.cents("revenue"), 1).alias("gross_margin_pct"),
    )


def product_revenue(star: Star, statuses: tuple[str, ...] | None = None, extra=()) -> DataFrame:
    """Revenue per known product over lines of existing orders."""
    lines = facts.order_lines(star)
    if statuses:
        lines = lines.where(F.col("order_status").isin(*statuses))
    per = lines.groupBy("product_id", *extra).agg(F.sum("line_total").alias("revenue"))
    products = C.clean_products(star.products).select("product_id")
    return per.join(products, "product_id")


def top_products_per_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Top three product names by revenue within each category, every status,
    ties included; products sharing a name are merged."""
    star = read_star(spark, folder)
    per = facts.order_lines(star).groupBy("product_id").agg(
        F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units")
    )
    per = facts.with_product(per, star.products, ("category", "product_name"))
    g = per.groupBy("category", "product_name").agg(
        F.sum("revenue").cast(REV).alias("total_revenue"), F.sum("units").cast("bigint").alias("units_sold")
    )
    # rank() <= n is planned as a per-group limit before the shuffle, so each
    # task forwards at most a few rows per category.
    r = g.withColumn(
        "revenue_rank_in_category",
        F.rank().over(Window.partitionBy("category").orderBy(F.col("total_revenue").desc())),
    )
    return r.where(F.col("revenue_rank_in_category") <= n)


def product_pareto(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """The fifty products with most revenue (all statuses), with rank and
    running share of all product revenue."""
    star = read_star(spark, folder)
    per = product_revenue(star)
    total = per.agg(F.sum("revenue").alias("_total"))
    top = per.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(limit)
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    top = top.withColumn("product_rank", F.row_number().over(w)).withColumn(
        "_run", F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    top = X.with_scalars(top, total)
    names = C.clean_products(star.products).select("product_id", "product_name")
    top = top.join(names, "product_id", "left")
    return top.select(
        "product_id", "product_name", F.col("revenue").cast(REV).alias("revenue"),
        F.col("product_rank").cast("int").alias("product_rank"),
        X.pct(F.col("_run"), F.col("_total"), 1).alias("cumulative_pct"),
    )


def _core_flags(per: DataFrame, threshold: float, by=()) -> DataFrame:
    """Mark products whose preceding running share is below the threshold.

    Uses distributed positions and running sums, so the catalog never has to
    fit in one task.  The comparison is exact on integer cents.
    """
    per = per.withColumn("_cents", X.cents("revenue"))
    ranked = with_positions(per, [("_cents", True), ("product_id", False)], value="_cents", by=by)
    before = F.col(RUN) - F.col("_cents")
    num, den = int(round(threshold * 1_000_000)), 1_000_000
    core = (before.cast("decimal(38,0)") * den) < (F.col(TOTAL).cast("decimal(38,0)") * num)
    return ranked.withColumn("is_core", core)


def pareto_core(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """The smallest set of top products reaching 80% of revenue (the product
    crossing the line included), its size and its share of the catalog."""
    star = read_star(spark, folder)
    flagged = _core_flags(product_revenue(star), threshold)
    core = flagged.agg(
        F.count(F.when(F.col("is_core"), 1)).alias("core_products"),
        F.sum(F.when(F.col("is_core"), F.col("revenue"))).alias("_core_rev"),
        F.sum("revenue").alias("_rev"),
    )
    catalog = star.products.agg(F.count_distinct("product_id").alias("catalog_products"))
    j = X.with_scalars(core, catalog)
    return j.select(
        F.col("core_products").cast("bigint").alias("core_products"),
        F.col("catalog_products").cast("bigint").alias("catalog_products"),
        X.round_ratio(F.col("core_products") * 100, F.col("catalog_products"), 1).alias("core_pct_of_catalog"),
        X.pct(F.col("_core_rev"), F.col("_rev"), 1).alias("core_revenue_pct"),
        F.lit(float(threshold)).alias("threshold"),
    )


def pareto_drift(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Products that enter or leave the 80% revenue core from one calendar
    quarter to the next; a quarter without sales counts as tail."""
    star = read_star(spark, folder)
    lines = facts.order_lines(star).where(F.col("order_date") <= F.lit(DATA_END).cast("date"))
    qi = (F.year("order_date") * 4 + F.quarter("order_date") - 1).alias("qi")
    per = lines.groupBy(qi, "product_id").agg(F.sum("line_total").alias("revenue"))
    per = per.join(C.clean_products(star.products).select("product_id"), "product_id")
    bounds = per.agg(F.min("qi").alias("_q0"), F.max("qi").alias("_q1"))
    flagged = _core_flags(per, threshold, by=["qi"])
    cur = flagged.select("qi", "product_id", "revenue", "is_core")
    prev = cur.select((F.col("qi") + 1).alias("qi"), "product_id", F.col("revenue").alias("prev_rev"), F.col("is_core").alias("prev_core"))
    j = cur.join(prev, ["qi", "product_id"], "full")
    j = X.with_scalars(j, bounds)
    j = j.where((F.col("qi") > F.col("_q0")) & (F.col("qi") <= F.col("_q1")))
    now_core = F.coalesce(F.col("is_core"), F.lit(False))
    was_core = F.coalesce(F.col("prev_core"), F.lit(False))
    j = j.where(now_core != was_core)
    return j.select(
        F.concat((F.floor(F.col("qi") / 4)).cast("string"), F.lit("-Q"), (F.col("qi") % 4 + 1).cast("string")).alias("year_quarter"),
        "product_id",
        F.when(now_core, "entered core").otherwise("left core").alias("movement"),
        F.coalesce("revenue", F.lit(0)).cast(REV).alias("revenue"),
        F.coalesce("prev_rev", F.lit(0)).cast(REV).alias("previous_revenue"),
    )


def top_products_in_period(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top five products by completed revenue in the latest month (up to the
    data's end) that has completed sales."""
    star = read_star(spark, folder)
    lines = completed_lines(star).where(F.col("order_date") <= F.lit(DATA_END).cast("date"))
    per = lines.groupBy(X.month_label("order_date").alias("period"), "product_id").agg(
        F.sum("line_total").alias("revenue")
    )
    per = per.join(C.clean_products(star.products).select("product_id", "product_name"), "product_id")
    latest = per.agg(F.max("period").alias("period"))
    per = per.join(F.broadcast(latest), "period")
    top = per.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return top.select(
        "period", "product_id", "product_name", F.col("revenue").cast(REV).alias("revenue"),
        F.row_number().over(w).cast("int").alias("product_rank"),
    )


ALL_TIME = "All time"


def top_products_every_period(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top products by completed revenue in every month and over all time, so
    that the visual can switch its period without a new scan.

    The periods are added up from sums per month and product.  Each task keeps
    only the first `n` products of a period before the ranking shuffle.
    """
    star = read_star(spark, folder)
    lines = completed_lines(star).where(F.col("order_date") <= F.lit(DATA_END).cast("date"))
    monthly = lines.groupBy(X.month_label("order_date").alias("month"), "product_id").agg(F.sum("line_total").alias("revenue"))
    periods = monthly.select(F.explode(F.array(F.col("month"), F.lit(ALL_TIME))).alias("period"), "product_id", "revenue")
    per = facts.with_product(periods.groupBy("period", "product_id").agg(F.sum("revenue").cast(REV).alias("revenue")), star.products, ("product_name",))
    w = Window.partitionBy("period").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per.withColumn("product_rank", F.row_number().over(w)).where(F.col("product_rank") <= n)
    return ranked.select("period", "product_rank", "product_id", "product_name", "revenue")


def product_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Category to product drill-down of completed revenue, units and margin,
    each row ranked among its siblings.

    Product rows are ranked within their category with the distributed rank
    (a large category never sits in one task); categories and the total are
    a handful of rows and use ordinary windows.
    """
    star = read_star(spark, folder)
    per = completed_lines(star).groupBy("product_id").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("line_cost").alias("cost"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    products = facts.with_product(per, star.products, ("category", "product_name"))
    cats = products.groupBy("category").agg(
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"), F.sum("units").cast("bigint").alias("units")
    )
    total = cats.agg(
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"), F.sum("units").cast("bigint").alias("units")
    )
    prod_rows = with_rank(products.withColumn("_cents", X.cents("revenue")), "_cents", "product_id", by=["category"]).select(
        F.lit("product").alias("level"), "category", "product_id", "product_name", "revenue", "cost", "units",
        F.col("rank").cast("int").alias("rank_in_parent"),
    )
    cat_rows = cats.select(
        F.lit("category").alias("level"), "category", F.lit(None).cast("bigint").alias("product_id"),
        F.lit(None).cast("string").alias("product_name"), "revenue", "cost", "units",
        F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("rank_in_parent"),
    )
    total_row = total.select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("string").alias("product_name"),
        "revenue", "cost", "units", F.lit(1).alias("rank_in_parent"),
    )
    rows = prod_rows.unionByName(cat_rows).unionByName(total_row)
    return rows.select(
        "level", "category", "product_id", "product_name",
        F.col("revenue").cast(REV).alias("revenue"),
        "units",
        X.round_ratio(X.cents(F.col("revenue") - F.col("cost")) * 100, X.cents("revenue"), 1).alias("margin_pct"),
        "rank_in_parent",
    )


def product_launch_ramp(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Completed revenue of products in their first twelve months after
    launch, per category and month since launch, for products launched
    within the order history (so every ramp starts at month 0).

    launched_products counts the category's products that are old enough to
    have reached the month; avg_revenue_per_launch divides its revenue by them.
    """
    star = read_star(spark, folder)
    lines = completed_lines(star).where(F.col("order_date") <= F.lit(DATA_END).cast("date"))
    per = lines.groupBy("product_id", X.month_index("order_date").alias("mi")).agg(F.sum("line_total").alias("revenue"))
    first_mi = C.unique_orders(star.orders).agg(F.min(X.month_index("order_date")).alias("_first"))
    last_mi = X.month_index(F.lit(DATA_END).cast("date"))
    products = X.with_scalars(
        C.clean_products(star.products).where(F.col("launch_date").isNotNull()).select(
            "product_id", "category", X.month_index("launch_date").alias("_launch")
        ),
        first_mi,
    ).where((F.col("_launch") >= F.col("_first")) & (F.col("_launch") <= last_mi))
    reached = F.sequence(F.lit(0), F.least(F.lit(months - 1), (last_mi - F.col("_launch")).cast("int")))
    cohort = products.select("category", F.explode(reached).alias("months_since_launch"))
    cohort = cohort.groupBy("category", "months_since_launch").agg(F.count(F.lit(1)).alias("launched_products"))
    j = per.join(products, "product_id").withColumn("months_since_launch", (F.col("mi") - F.col("_launch")).cast("int"))
    j = j.where(F.col("months_since_launch").between(0, months - 1))
    g = j.groupBy("category", "months_since_launch").agg(
        F.count(F.lit(1)).alias("products_selling"), F.sum("revenue").alias("revenue")
    ).join(cohort, ["category", "months_since_launch"])
    return g.select(
        "category", "months_since_launch", F.col("launched_products").cast("bigint").alias("launched_products"),
        F.col("products_selling").cast("bigint").alias("products_selling"), F.col("revenue").cast(REV).alias("revenue"),
        X.round_ratio(X.cents("revenue"), F.col("launched_products") * 100, 2).alias("avg_revenue_per_launch"),
    )


def margin_leakage_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: completed revenue at the prices paid and at list price, the
    gap between them, and the gross margin at each (1 dp).  Lines are summed
    per product first; list revenue is units times the product's list price."""
    star = read_star(spark, folder)
    per = completed_lines(star).groupBy("product_id").agg(
        F.sum("line_total").alias("paid"), F.sum("line_cost").alias("cost"), F.sum("quantity").alias("units")
    )
    per = facts.with_product(per, star.products, ("brand", "unit_price"))
    per = per.withColumn("list", (F.col("units") * F.col("unit_price")).cast("decimal(22,2)"))
    g = per.groupBy("brand").agg(F.sum("paid").alias("paid"), F.sum("list").alias("list"), F.sum("cost").alias("cost"))
    return g.select(
        "brand",
        F.col("paid").cast(REV).alias("paid_revenue"),
        F.col("list").cast(REV).alias("list_revenue"),
        (F.col("list") - F.col("paid")).cast(REV).alias("price_leakage"),
        X.round_ratio(X.cents(F.col("paid") - F.col("cost")) * 100, X.cents("paid"), 1).alias("paid_margin_pct"),
        X.round_ratio(X.cents(F.col("list") - F.col("cost")) * 100, X.cents("list"), 1).alias("list_margin_pct"),
    )


def payment_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue by payment method within each customer region, with
    its share of the region; a missing payment method is a group of its own.

    Lines are summed per customer and method first, so an account with very
    many orders is a few rows when it meets its region.
    """
    star = read_star(spark, folder)
    per_customer = facts.completed(facts.order_lines(star)).groupBy("customer_id", "payment_method").agg(F.sum("line_total").alias("revenue"))
    customers = C.unique_customers(star.customers).select("customer_id", "region")
    mix = per_customer.join(customers, "customer_id").groupBy("region", "payment_method").agg(F.sum("revenue").cast(REV).alias("revenue"))
    whole = F.sum("revenue").over(Window.partitionBy("region"))
    return mix.select("region", "payment_method", "revenue", X.pct("revenue", whole, 1).alias("pct_of_region"))


def products_bought_together(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    """Pairs of products that share at least `min_orders` completed orders, with
    support, confidence both ways and lift, to choose bundles.

    An order is the set of known products on its lines.  A pair can't be in more
    orders than either of its products, so rare products leave before pairs are
    made.  Pairs are made within an order, where even the most popular product
    stands once, and each task adds up its own before they move.
    """
    star = read_star(spark, folder)
    orders = facts.completed(C.unique_orders(star.orders)).select("order_id")
    lines = C.dedupe_by_key(star.items, "order_item_id").select("order_id", "product_id").distinct()
    lines = lines.join(orders, "order_id", "left_semi").join(settled(C.clean_products(star.products).select("product_id")), "product_id", "left_semi")
    lines = settled(lines)
    n = lines.agg(F.count_distinct("order_id").alias("n"))
    held = settled(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= min_orders))
    often = lines.join(held, "product_id", "left_semi")
    a = often.select("order_id", F.col("product_id").alias("product_a"))
    b = often.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    pairs = pairs.where(F.col("orders_together") >= min_orders)
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product_id").alias(f"product_{side}"), F.col("held").alias(side)), f"product_{side}")
    together = F.col("orders_together")
    return X.with_scalars(pairs, n).select(
        "product_a", "product_b", "orders_together",
        (together / F.col("n")).alias("support"),
        (together / F.col("a")).alias("confidence_a_to_b"),
        (together / F.col("b")).alias("confidence_b_to_a"),
        (together.cast("double") * F.col("n") / (F.col("a").cast("double") * F.col("b"))).alias("lift"),
    )
