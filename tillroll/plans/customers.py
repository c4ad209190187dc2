"""Customer analytics: cohorts, RFM scoring, lifetime value and value spread.

Per-customer work is a grouped aggregate with map-side partial sums, so the
guest account that places a few percent of all orders is one partial row per
task.  Scores that need a global order over customers (quartile tiles, top
deciles, medians) use the distributed ranking helpers, never a single-task
window.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import exprs as X
from tillroll.operators import cleaning as C
from tillroll.operators import facts
from tillroll.operators.ranking import COUNT, POS, exact_quantiles, ntile, values_at, with_positions
from tillroll.sources.star import Star, read_star
from tillroll.sources.storage import settled

REV = "decimal(22,2)"
DATA_END = X.DATA_END
RFM_AS_OF = "2025-12-31"

SEGMENTS = ("Champions", "New / Promising", "At Risk (High Value)", "Lost / Dormant", "Needs Attention")


# --- cohorts ---------------------------------------------------------------


def _customer_months(star: Star, until: str | None = None) -> DataFrame:
    """Distinct (customer, month index) of completed orders with a customer."""
    o = facts.completed(C.unique_orders(star.orders)).where(F.col("customer_id").isNotNull())
    if until:
        o = o.where(F.col("order_date") <= F.lit(until).cast("date"))
    return o.select("customer_id", X.month_index("order_date").alias("mi")).distinct()


def _cohort_offsets(cm: DataFrame) -> DataFrame:
    """Cohort (first month) and offset for every (customer, month).

    The window partitions by customer over distinct months only, so a
    customer's partition holds at most one row per calendar month.
    """
    first = F.min("mi").over(Window.partitionBy("customer_id"))
    return cm.withColumn("cohort", first).withColumn("offset", F.col("mi") - F.col("cohort"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers active at calendar-month offsets 0-6 of their first completed
    order's month; empty cells are absent."""
    c = _cohort_offsets(_customer_months(read_star(spark, folder))).where(F.col("offset").between(0, 6))
    g = c.groupBy("cohort", "offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return g.select(
        X.month_label(X.month_of_index("cohort")).alias("cohort_month"),
        F.col("offset").cast("int").alias("months_since_first_purchase"),
        "active_customers",
    )


def _cohort_cells(star: Star) -> DataFrame:
    """Cohort x offset 0-6 cells with active counts, size and elapsed flag."""
    c = _cohort_offsets(_customer_months(star, DATA_END))
    counts = c.where(F.col("offset").between(0, 6)).groupBy("cohort", "offset").agg(F.count(F.lit(1)).alias("active"))
    last = c.agg(F.max("mi").alias("last_mi"))
    cohorts = counts.where(F.col("offset") == 0).select("cohort", F.col("active").alias("size"))
    cells = cohorts.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(6))))
    cells = cells.join(counts, ["cohort", "offset"], "left")
    cells = X.with_scalars(cells, last)
    return cells.withColumn("elapsed", F.col("cohort") + F.col("offset") <= F.col("last_mi"))


def cohort_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort by offset grid of retention as a share of cohort size; elapsed
    empty cells are 0 and cells beyond the data are NULL."""
    cells = _cohort_cells(read_star(spark, folder))
    active = F.when(F.col("elapsed"), F.coalesce("active", F.lit(0)))
    return cells.select(
        X.month_label(X.month_of_index("cohort")).alias("cohort_month"),
        F.col("offset").cast("int").alias("months_since_first_purchase"),
        active.cast("bigint").alias("active_customers"),
        F.col("size").cast("bigint").alias("cohort_size"),
        X.round_ratio(active * 100, F.col("size"), 1).alias("retention_pct"),
    )


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Retention per offset pooled over cohorts old enough to reach it."""
    cells = _cohort_cells(read_star(spark, folder)).where(F.col("elapsed"))
    g = cells.groupBy("offset").agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("size").alias("base_customers"),
        F.sum(F.coalesce("active", F.lit(0))).alias("active_customers"),
    )
    offsets = cells.sparkSession.range(0, 7).select(F.col("id").cast("int").alias("offset"))
    g = offsets.join(F.broadcast(g), "offset", "left")
    return g.select(
        F.col("offset").alias("months_since_first_purchase"),
        F.coalesce("cohorts", F.lit(0)).cast("bigint").alias("cohorts"),
        F.coalesce("base_customers", F.lit(0)).cast("bigint").alias("base_customers"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        X.round_ratio(F.col("active_customers") * 100, F.col("base_customers"), 2).alias("retention_pct"),
    )


def new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and customers per month, split into customers in
    their first completed month and returning ones."""
    star = read_star(spark, folder)
    orders = facts.completed(C.unique_orders(star.orders)).where(F.col("customer_id").isNotNull())
    first = orders.groupBy("customer_id").agg(F.min(X.month_index("order_date")).alias("_first"))
    per_order = facts.per_order_lines(C.clean_items(star.items))
    o = orders.join(per_order, "order_id").join(settled(first), "customer_id")
    o = o.withColumn("order_month", X.month_label("order_date")).withColumn(
        "customer_type",
        F.when(X.month_index("order_date") == F.col("_first"), "New Customer").otherwise("Returning Customer"),
    )
    per_customer = o.groupBy("order_month", "customer_type", "customer_id").agg(F.sum("revenue").alias("revenue"))
    return per_customer.groupBy("order_month", "customer_type").agg(
        F.sum("revenue").cast(REV).alias("revenue"), F.count(F.lit(1)).alias("customers")
    )


# --- per-customer values ----------------------------------------------------


def completed_sales(star: Star, how: str = "inner") -> DataFrame:
    """Completed orders with the sums of their lines; `how="left"` keeps orders without lines."""
    per_order = facts.per_order_lines(C.clean_items(star.items))
    return facts.completed(C.unique_orders(star.orders)).join(per_order, "order_id", how)


def customer_totals(star: Star, sales: DataFrame | None = None) -> DataFrame:
    """Per customer over completed orders with lines: last date, orders, value.

    `sales` are the star's `completed_sales`, for callers that have them already."""
    o = completed_sales(star) if sales is None else sales
    return o.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )


def customer_rfm_features_of(star: Star, dated_lines: DataFrame | None = None) -> DataFrame:
    """Customer features of a star.  `dated_lines` holds the `order_date` of
    every order line, for callers that have joined lines and orders already."""
    if dated_lines is None:
        per_order = facts.per_order_lines(C.clean_items(star.items))
        dated_lines = C.unique_orders(star.orders).join(per_order.select("order_id"), "order_id")
    snapshot = dated_lines.agg(F.date_add(F.max("order_date"), 1).alias("_snapshot"))
    t = customer_totals(star)
    t = X.with_scalars(t, snapshot)
    return t.select(
        "customer_id",
        F.datediff("_snapshot", "last_date").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast(REV).alias("monetary"),
        X.round_ratio(X.cents("monetary"), F.col("frequency") * 100, 2).cast(REV).alias("avg_order_value"),
    )


def customer_rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer recency (from the day after the latest transaction),
    frequency, monetary value and average order value over completed orders."""
    return customer_rfm_features_of(read_star(spark, folder))


def rfm_scores(star: Star, as_of: str = RFM_AS_OF, recent_is_high: bool = False) -> DataFrame:
    """Quartile scores and segment for every customer with completed orders.

    Scores are NTILE(4) over all customers with customer_id breaking ties.
    By default recency is tiled on the last order date descending, so the
    most recent customers get recency score 1; `recent_is_high=True` gives
    them 4 instead.
    """
    t = customer_totals(star).withColumn("monetary", F.col("monetary").cast(REV))
    t = t.withColumn("_last", F.datediff("last_date", F.lit("1970-01-01").cast("date")))
    r = with_positions(t, [("_last", not recent_is_high), ("customer_id", False)])
    r = r.withColumn("recency_score", ntile(POS, COUNT, 4)).drop(POS, COUNT)
    f = with_positions(r, [("frequency", False), ("customer_id", False)])
    f = f.withColumn("frequency_score", ntile(POS, COUNT, 4)).drop(POS, COUNT)
    m = with_positions(f, [("monetary", False), ("customer_id", False)])
    m = m.withColumn("monetary_score", ntile(POS, COUNT, 4)).drop(POS, COUNT)
    R, Fq, M = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    segment = (
        F.when((R >= 3) & (Fq >= 3) & (M >= 3), SEGMENTS[0])
        .when((R >= 3) & (Fq <= 2), SEGMENTS[1])
        .when((R <= 2) & (Fq >= 3) & (M >= 3), SEGMENTS[2])
        .when((R <= 2) & (Fq <= 2), SEGMENTS[3])
        .otherwise(SEGMENTS[4])
    )
    return m.select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), "last_date").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        "recency_score",
        "frequency_score",
        "monetary_score",
        segment.alias("customer_segment"),
    )


def rfm_segments(spark: SparkSession, folder: str, limit: int = 25) -> DataFrame:
    """RFM quartile scores and segments; the 25 customers who spent most."""
    s = rfm_scores(read_star(spark, folder))
    return s.orderBy(F.col("monetary").desc(), F.col("customer_id").asc()).limit(limit)


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, share and mean monetary value per RFM segment."""
    s = rfm_scores(read_star(spark, folder))
    g = s.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(X.cents("monetary")).alias("_cents")
    )
    total = F.sum("customers").over(Window.partitionBy())
    return g.select(
        "customer_segment",
        "customers",
        X.round_ratio(F.col("customers") * 100, total, 1).alias("pct_of_customers"),
        X.round_ratio(F.col("_cents"), F.col("customers") * 100, 2).alias("avg_monetary"),
    )


def clv_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Mean completed lifetime value and orders per customer by acquisition
    channel, ranked on the unrounded mean value."""
    star = read_star(spark, folder)
    t = customer_totals(star)
    customers = C.unique_customers(star.customers).select("customer_id", "acquisition_channel")
    j = t.join(customers, "customer_id")
    g = j.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(X.cents("monetary")).alias("_cents"),
        F.sum("frequency").alias("_orders"),
        F.avg("monetary").alias("_mean"),
    )
    return g.select(
        "acquisition_channel",
        "customers",
        X.round_ratio(F.col("_cents"), F.col("customers") * 100, 2).alias("avg_customer_lifetime_value"),
        X.round_ratio(F.col("_orders"), F.col("customers"), 2).alias("avg_orders_per_customer"),
        F.rank().over(Window.orderBy(F.col("_mean").desc())).alias("clv_rank"),
    )


def top_customers_of(star: Star, n: int = 20) -> DataFrame:
    t = customer_totals(star)
    top = t.orderBy(F.col("monetary").desc(), F.col("customer_id").asc()).limit(n)
    w = Window.orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
    top = top.withColumn("customer_rank", F.row_number().over(w).cast("int"))
    # The top list is at most n rows, so it is broadcast to pick the matching
    # customer rows out of the (large) customer table.
    ids = F.broadcast(top.select("customer_id"))
    names = C.dedupe_by_key(star.customers.join(ids, "customer_id", "left_semi"), "customer_id").select(
        "customer_id", "first_name", "last_name", "region", "acquisition_channel"
    )
    return top.join(names, "customer_id", "left").select(
        "customer_rank", "customer_id", "first_name", "last_name", "region", "acquisition_channel",
        F.col("monetary").cast(REV).alias("revenue"), F.col("frequency").cast("bigint").alias("orders"),
    )


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customers with most completed revenue, with name, region
    and channel (NULL when the customer is missing from the dimension)."""
    return top_customers_of(read_star(spark, folder))


def customer_order_history(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Every order (any status) of the five top customers with its total."""
    star = read_star(spark, folder)
    top = top_customers_of(star, n).select("customer_id")
    orders = C.unique_orders(star.orders).join(F.broadcast(top), "customer_id", "left_semi")
    per_order = facts.per_order_lines(C.clean_items(star.items))
    j = orders.join(per_order, "order_id", "left")
    return j.select(
        "customer_id", "order_id", "order_date", "order_status",
        F.col("revenue").cast(REV).alias("order_total"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


# --- value distribution -----------------------------------------------------


def _monetary(star: Star, sales: DataFrame | None = None) -> DataFrame:
    return customer_totals(star, sales).select("customer_id", F.col("monetary").cast(REV).alias("monetary"))


def customer_value_skew(spark: SparkSession, folder: str, top: float = 0.1) -> DataFrame:
    """Median customer value, mean of the top tenth of customers (`top`),
    and their ratio; the mean is NULL while the top group is empty.

    The top-group mean needs only the k-th largest value t: the k largest
    values are those above t plus enough copies of t, so one selection and
    one pass replace a sort over all customers.
    """
    star = read_star(spark, folder)
    m = _monetary(star).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        med = exact_quantiles(m, "monetary", [0.5]).first()
        n = med["n"]
        k = int(n * top + 1e-9)
        cut = None
        if k >= 1:
            _, at = values_at(m, "monetary", lambda total: [total - k + 1])
            cut = at[n - k + 1]
        if cut is None:
            top_mean = None
        else:
            above = m.where(F.col("monetary") > F.lit(cut)).agg(
                F.count(F.lit(1)).alias("c"), F.sum(X.cents("monetary")).alias("s")
            ).first()
            cents = int(above["s"] or 0) + (k - above["c"]) * int(cut * 100)
            top_mean = cents / k / 100.0
    finally:
        m.unpersist()
    median = med["quantile"]
    ratio = top_mean / median if (top_mean is not None and median not in (None, 0)) else None
    return spark.createDataFrame(
        [(n, median, k, top_mean, ratio)],
        "customers long, median_value double, top_decile_customers long, top_decile_mean double, ratio double",
    )


def customer_value_histogram(spark: SparkSession, folder: str, bins: int = 40, cap: float = 0.99) -> DataFrame:
    """Customer value capped at its 99th percentile in forty equal bins,
    empty bins included, with the uncapped median on every row."""
    star = read_star(spark, folder)
    # Read four times below (quantiles, minimum, bins); one row per customer,
    # written once to the shared checkpoint folder so the returned frame
    # does not hold a cache.
    m = _monetary(star).checkpoint(eager=True)
    q = exact_quantiles(m, "monetary", [0.5, cap])
    stats = q.agg(
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median_value"),
        F.max(F.when(F.col("p") == cap, F.col("quantile"))).alias("_cap"),
    )
    lo = m.agg(F.min(F.col("monetary").cast("double")).alias("_min"))
    stats = X.with_scalars(stats, lo)
    same = F.col("_cap") == F.col("_min")
    stats = stats.select(
        "median_value",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_min") + 0.5).otherwise(F.col("_cap")).alias("_hi"),
        "_cap",
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    v = X.with_scalars(m, stats)
    capped = F.least(F.col("monetary").cast("double"), F.col("_cap"))
    b = F.floor((capped - F.col("_lo")) / F.col("_w")).cast("int") + 1
    # Settle values that land on an edge by the edges themselves, as bins are
    # defined: lo + (b - 1) * width <= v < lo + b * width.
    low_edge = F.col("_lo") + (b - 1) * F.col("_w")
    high_edge = F.col("_lo") + b * F.col("_w")
    b = F.when(capped < low_edge, b - 1).when(capped >= high_edge, b + 1).otherwise(b)
    v = v.withColumn("bin", F.when(b > bins, bins).when(b < 1, 1).otherwise(b))
    counts = v.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    spine = m.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    spine = X.with_scalars(spine, stats)
    out = spine.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        "median_value",
    )


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, margin, latest-year growth, active customers and the
    median customer value, as one row.

    Every figure comes from the completed orders and their line sums, which are
    kept on disk meanwhile, so that lines and orders move only once.
    """
    star = read_star(spark, folder)
    done = completed_sales(star, "left").select("customer_id", "order_date", "revenue", "cost", "lines")
    done = done.persist(StorageLevel.DISK_ONLY)
    try:
        return settled(_kpis(star, done))
    finally:
        done.unpersist()


def _kpis(star: Star, done: DataFrame) -> DataFrame:
    o = done.where(F.col("lines").isNotNull())
    totals = o.agg(F.sum("revenue").alias("_rev"), F.sum(F.col("revenue") - F.col("cost")).alias("_profit"))
    years = o.groupBy(F.year("order_date").alias("y")).agg(F.sum("revenue").alias("r"))
    latest = years.where(F.col("y") <= 2025).agg(F.max("y").alias("latest_year"))
    ly = X.with_scalars(years, latest)
    growth = ly.agg(
        F.max(F.when(F.col("y") == F.col("latest_year"), F.col("r"))).alias("_cur"),
        F.max(F.when(F.col("y") == F.col("latest_year") - 1, F.col("r"))).alias("_prev"),
        F.max("latest_year").alias("latest_year"),
    )
    active = done.where(F.col("customer_id").isNotNull()).agg(F.count_distinct("customer_id").alias("active_customers"))
    med = exact_quantiles(_monetary(star, o), "monetary", [0.5]).select(F.col("quantile").alias("median_customer_value"))
    j = X.with_scalars(X.with_scalars(X.with_scalars(totals, growth), active), med)
    return j.select(
        F.col("_rev").cast(REV).alias("total_revenue"),
        F.col("_profit").cast("decimal(23,2)").alias("total_profit"),
        X.round_ratio(X.cents("_profit") * 100, X.cents("_rev"), 1).alias("margin_pct"),
        F.col("latest_year").cast("int").alias("latest_year"),
        X.round_ratio(X.cents(F.col("_cur") - F.col("_prev")) * 100, X.cents("_prev"), 1).alias("latest_year_growth_pct"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        "median_customer_value",
    )


def retention_uplift(spark: SparkSession, folder: str, lift: float = 0.05) -> DataFrame:
    """What-if: extra revenue and profit if five percent more new customers
    each month became repeat buyers, at the average order value and margin."""
    star = read_star(spark, folder)
    orders = facts.completed(C.unique_orders(star.orders)).where(
        F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(DATA_END).cast("date"))
    )
    per_order = facts.per_order_lines(C.clean_items(star.items))
    o = orders.join(per_order, "order_id", "left")
    a = o.agg(
        F.count_distinct("customer_id").alias("_customers"),
        F.count_distinct(X.month_index("order_date")).alias("_months"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("revenue").alias("_rev"),
        F.sum("cost").alias("_cost"),
    )
    ncpm = X.safe_div(F.col("_customers"), F.col("_months"))
    aov = X.safe_div(F.col("_rev"), F.col("_orders"))
    margin = X.safe_div(F.col("_rev") - F.col("_cost"), F.col("_rev"))
    a = a.select(ncpm.alias("n"), aov.alias("aov"), margin.alias("margin"))
    extra = F.col("n") * lift
    rev = extra * F.col("aov")
    profit = rev * F.col("margin")
    return a.select(
        F.round("n", 2).alias("new_customers_per_month"),
        F.round("aov", 2).alias("avg_order_value"),
        F.round("margin", 2).alias("margin"),
        F.round(extra, 2).alias("extra_repeat_customers"),
        F.round(rev, 2).alias("extra_monthly_revenue"),
        F.round(profit, 2).alias("extra_monthly_profit"),
        F.round(rev * 12, 2).alias("extra_annual_revenue"),
        F.round(profit * 12, 2).alias("extra_annual_profit"),
    )


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per customer: cleaned profile, order history totals,
    cohort month and RFM segment (NULL when the customer was not scored)."""
    star = read_star(spark, folder)
    per_order = facts.per_order_lines(C.clean_items(star.items))
    orders = C.unique_orders(star.orders).where(F.col("customer_id").isNotNull()).join(per_order, "order_id", "left")
    done = F.col("order_status") == X.COMPLETED
    history = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(done).alias("completed_orders"),
        F.sum(F.when(done, F.col("revenue"))).alias("completed_revenue"),
        F.min(F.when(done, F.col("order_date"))).alias("first_order_date"),
        F.max(F.when(done, F.col("order_date"))).alias("last_order_date"),
    )
    profile = C.clean_customers(star.customers)
    segments = rfm_scores(star).select("customer_id", "customer_segment")
    j = profile.join(history, "customer_id", "left").join(segments, "customer_id", "left")
    return j.select(
        "customer_id", "region", "city", "state", "acquisition_channel", "loyalty_member", "email_valid", "signup_date",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce("completed_revenue", F.lit(0)).cast(REV).alias("completed_revenue"),
        "first_order_date",
        "last_order_date",
        X.month_label("first_order_date").alias("cohort_month"),
        "customer_segment",
    )


def loyalty_value(spark: SparkSession, folder: str) -> DataFrame:
    """Completed customer value by loyalty membership: customers, mean value
    and orders per customer, and each group's share of completed revenue.

    Customers are those in the customer table with completed orders that
    have lines; an unknown membership is its own group.
    """
    star = read_star(spark, folder)
    t = customer_totals(star)
    members = C.unique_customers(star.customers).select("customer_id", "loyalty_member")
    g = t.join(members, "customer_id").groupBy("loyalty_member").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(X.cents("monetary")).alias("_cents"),
        F.sum("frequency").alias("_orders"),
    )
    total = F.sum("_cents").over(Window.partitionBy())
    return g.select(
        "loyalty_member",
        "customers",
        X.round_ratio(F.col("_cents"), F.col("customers") * 100, 2).alias("avg_customer_value"),
        X.round_ratio(F.col("_orders"), F.col("customers"), 2).alias("avg_orders_per_customer"),
        X.round_ratio(F.col("_cents") * 100, total, 1).alias("pct_of_revenue"),
    )


TENURE_BANDS = ("before signup", "0-90 days", "91-365 days", "366+ days", "unknown customer")


def tenure_band_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue by how long the customer had been signed up when
    ordering: orders placed before signup, the first quarter, the rest of
    the first year, later, and orders of customers missing from the table."""
    star = read_star(spark, folder)
    o = facts.completed(C.unique_orders(star.orders))
    per_order = facts.per_order_lines(C.clean_items(star.items))
    signup = C.unique_customers(star.customers).select("customer_id", "signup_date")
    j = o.join(per_order, "order_id").join(settled(signup), "customer_id", "left")
    d = F.datediff("order_date", "signup_date")
    band = (
        F.when(F.col("signup_date").isNull(), TENURE_BANDS[4])
        .when(d < 0, TENURE_BANDS[0])
        .when(d <= 90, TENURE_BANDS[1])
        .when(d <= 365, TENURE_BANDS[2])
        .otherwise(TENURE_BANDS[3])
    )
    g = j.groupBy(band.alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return g.select(
        "tenure_band", "orders", "lines", F.col("revenue").cast(REV).alias("revenue"),
        X.pct(F.col("revenue"), total, 1).alias("pct_of_revenue"),
    )


def repeat_purchase_cohorts(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Per first-purchase cohort month: customers, how many placed a second
    completed order within 90 days of their first (the first day included),
    and that share.  Both are NULL for a cohort whose last customers have not
    had all those days yet.

    Orders are first reduced to (customer, day) counts, so the busiest
    account is one row per day before the first-day lookup joins back.
    """
    star = read_star(spark, folder)
    o = facts.completed(C.unique_orders(star.orders)).where(
        F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(DATA_END).cast("date"))
    )
    per_day = o.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    first = per_day.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    j = per_day.join(first, "customer_id")
    within = F.datediff("order_date", "_first") <= days
    per_customer = j.groupBy("customer_id", "_first").agg(F.sum(F.when(within, F.col("_n"))).alias("_early"))
    complete = F.every(F.date_add(F.last_day("_first"), days) <= F.lit(DATA_END).cast("date"))
    g = per_customer.groupBy(X.month_label("_first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.when(complete, F.count_if(F.col("_early") >= 2)).alias("repeat_customers")
    )
    return g.withColumn("repeat_pct", X.round_ratio(F.col("repeat_customers") * 100, F.col("customers"), 1))


def discount_depth_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per acquisition channel: completed orders with a known discount, the
    share given a discount, and the mean discount of those (absolute
    amounts, 2 dp).  Orders of unknown customers form the NULL channel."""
    star = read_star(spark, folder)
    o = facts.completed(C.unique_orders(star.orders)).where(F.col("discount_amount").isNotNull())
    o = o.withColumn("discount_amount", F.abs("discount_amount"))
    per_customer = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(F.col("discount_amount") > 0).alias("_disc"),
        F.sum(X.cents("discount_amount")).alias("_cents"),
    )
    channels = C.unique_customers(star.customers).select("customer_id", "acquisition_channel")
    g = per_customer.join(channels, "customer_id", "left").groupBy("acquisition_channel").agg(
        F.sum("_orders").alias("orders"), F.sum("_disc").alias("discounted_orders"), F.sum("_cents").alias("_cents")
    )
    return g.select(
        "acquisition_channel",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("discounted_orders").cast("bigint").alias("discounted_orders"),
        X.round_ratio(F.col("discounted_orders") * 100, F.col("orders"), 1).alias("discounted_pct"),
        X.round_ratio(F.col("_cents"), F.col("discounted_orders") * 100, 2).alias("avg_discount"),
    )


def second_purchase_campaign(spark: SparkSession, folder: str, end: str = X.DATA_END) -> DataFrame:
    """Who gets an offer a week after the first completed order, and whether the
    customer comes back within the offer's week.

    Customers with a valid address who ordered exactly once before the offer.
    Orders are counted per customer and day first, so even the busiest account is
    one short list of days.
    """
    star = read_star(spark, folder)
    per_day = facts.completed(C.unique_orders(star.orders)).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders"))
    days = per_day.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.collect_list(F.struct("order_date", "orders")).alias("days")
    )
    last = F.lit(end).cast("date")
    offer, expiry = F.date_add("first_order_date", 7), F.date_add("first_order_date", 14)
    early = F.aggregate("days", F.lit(0).cast("bigint"), lambda n, d: n + F.when(d["order_date"] < F.col("offer_date"), d["orders"]).otherwise(0))
    back = F.exists("days", lambda d: d["order_date"].between(F.col("offer_date"), F.least("expiry_date", last)))
    asked = days.withColumns({"offer_date": offer, "expiry_date": expiry}).where((F.col("offer_date") <= last) & (early == 1))
    customers = C.flag_email(C.unique_customers(star.customers)).where("email_valid").select("customer_id", "email")
    outcome = F.when(back, "returned").when(F.col("expiry_date") <= last, "not returned").otherwise("open")
    return asked.join(customers, "customer_id").select("customer_id", "email", "first_order_date", "offer_date", "expiry_date", outcome.alias("outcome"))
