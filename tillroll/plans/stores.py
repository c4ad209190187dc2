"""Stores day by day: pace against a year earlier, and a staffing forecast.

Both put orders on a grid of every store and day, so that days without sales
count as such.  Stores are fixed in number and the calendar is short, so the grid
stays small however many orders there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import exprs as X
from tillroll.operators import cleaning as C
from tillroll.operators import facts
from tillroll.sources.star import read_star

REV = "decimal(22,2)"
DATA_START = "2022-01-01"


def _days(spark: SparkSession, first: str, last: str, name: str) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias(name))


def _grid(stores: DataFrame, days: DataFrame) -> DataFrame:
    """Every store on every day."""
    every = days.agg(F.sort_array(F.collect_list(days.columns[0])).alias("days"))
    return X.with_scalars(stores.select("store_id").distinct(), every).select("store_id", F.explode("days").alias(days.columns[0]))


def store_sales_pace(spark: SparkSession, folder: str, first: str = DATA_START, last: str = X.DATA_END) -> DataFrame:
    """Revenue per store and day, every status, beside the same weekday 52 weeks
    earlier; and the year to date beside the same date a year earlier.

    `first` is the first day of a year.  29 February compares with the 28th.
    """
    star = read_star(spark, folder)
    day = F.col("order_date")
    orders = C.unique_orders(star.orders).where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    sold = orders.join(facts.per_order_lines(C.clean_items(star.items)), "order_id").groupBy("store_id", day.alias("sale_date")).agg(F.sum("revenue").alias("revenue"))
    grid = _grid(star.stores, _days(spark, first, last, "sale_date")).join(sold, ["store_id", "sale_date"], "left")
    grid = grid.withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(REV)).withColumn("_day", F.unix_date("sale_date"))
    by_day = Window.partitionBy("store_id").orderBy("_day")
    this_year = Window.partitionBy("store_id", F.year("sale_date")).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumns({
        "revenue_364_days_earlier": F.first("revenue").over(by_day.rangeBetween(-364, -364)),
        "revenue_ytd": F.sum("revenue").over(this_year).cast(REV),
        # The grid has no gaps, so the same date a year earlier is 365 or 366 rows back.
        "_back": F.datediff("sale_date", F.add_months("sale_date", -12)),
    })
    by_row = Window.partitionBy("store_id").orderBy("_day")
    before = F.when(F.col("_back") == 365, F.lag("revenue_ytd", 365).over(by_row)).otherwise(F.lag("revenue_ytd", 366).over(by_row))
    grid = grid.withColumn("revenue_ytd_last_year", before)
    return grid.select(
        "store_id", "sale_date", "revenue", "revenue_364_days_earlier", "revenue_ytd", "revenue_ytd_last_year",
        X.safe_div(F.col("revenue_ytd") - F.col("revenue_ytd_last_year"), F.col("revenue_ytd_last_year")).alias("ytd_growth"),
    )


def _demand_factors(orders: DataFrame, cutoff: str, until: str) -> DataFrame:
    """How busy each day from the first order to `until` is by growth, season and weekday.

    Learnt from all stores together up to the cutoff.  Growth compares the last
    365 days with the 365 before them.  A month's factor is its orders over what
    growth alone gives for its days, and a weekday's factor is what is left over
    after both.
    """
    end = F.lit(cutoff).cast("date")
    per_day = orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
    age = F.datediff(end, F.col("order_date"))
    span = per_day.agg(
        F.coalesce(F.min("order_date"), end).alias("start"),
        F.sum(F.when(age < 365, F.col("orders"))).alias("recent"),
        F.sum(F.when(age.between(365, 729), F.col("orders"))).alias("earlier"),
        F.min(F.when(age >= 729, F.lit(1))).alias("two_years"),
    )
    growth = F.when(F.col("two_years").isNotNull(), X.safe_div("recent", "earlier"))
    span = span.select("start", F.coalesce(growth, F.lit(1.0)).alias("growth"))
    days = span.select("growth", F.explode(F.sequence(F.col("start"), F.lit(until).cast("date"))).alias("order_date"))
    days = days.join(per_day, "order_date", "left").withColumn("factor", F.pow("growth", -F.datediff(end, F.col("order_date")) / 365.25))
    known = F.col("order_date") <= end
    for season in (F.month("order_date"), X.weekday_number("order_date")):
        same = Window.partitionBy("_season")
        days = days.withColumn("_season", season)
        ratio = X.safe_div(F.sum(F.when(known, F.coalesce("orders", F.lit(0)))).over(same), F.sum(F.when(known, F.col("factor"))).over(same))
        days = days.withColumn("factor", F.col("factor") * F.coalesce(ratio, F.lit(1.0)))
    return days.select("order_date", "factor")


def store_staffing_forecast(spark: SparkSession, folder: str, cutoff: str = "2025-09-30", days: int = 92) -> DataFrame:
    """Expected completed orders per store and day after the cutoff, beside the
    flat daily level of the last 365 days and the orders that came.

    A store's level is its orders of the last 365 days, or since its first one,
    over the demand factors of those days.  Nothing after the cutoff is learnt from.
    """
    star = read_star(spark, folder)
    orders = facts.completed(C.unique_orders(star.orders)).select("store_id", "order_date")
    end = dt.date.fromisoformat(cutoff)
    first, last = (end + dt.timedelta(1)).isoformat(), (end + dt.timedelta(days)).isoformat()
    past = orders.where(F.col("order_date") <= F.lit(cutoff).cast("date"))
    factors = _demand_factors(past, cutoff, last)
    year_start = F.lit((end - dt.timedelta(364)).isoformat()).cast("date")
    level = past.groupBy("store_id").agg(
        F.greatest(F.min("order_date"), year_start).alias("since"),
        F.count_if(F.col("order_date") >= year_start).alias("last_year"),
    )
    known = factors.where(F.col("order_date").between(year_start, F.lit(cutoff).cast("date")))
    busy = _grid(star.stores, known.select("order_date")).join(F.broadcast(known), "order_date").join(level, "store_id")
    busy = busy.where(F.col("order_date") >= F.col("since")).groupBy("store_id", "last_year").agg(F.sum("factor").alias("busy"))
    came = orders.where(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    came = came.groupBy("store_id", "order_date").agg(F.count(F.lit(1)).alias("actual_orders"))
    grid = _grid(star.stores, _days(spark, first, last, "order_date"))
    grid = grid.join(F.broadcast(factors), "order_date", "left").join(busy, "store_id", "left").join(came, ["store_id", "order_date"], "left")
    return grid.select(
        "store_id", "order_date",
        F.coalesce(X.safe_div(F.col("last_year") * F.col("factor"), F.col("busy")), F.lit(0.0)).alias("forecast_orders"),
        (F.coalesce("last_year", F.lit(0)) / 365).alias("flat_orders"),
        F.coalesce("actual_orders", F.lit(0)).cast("bigint").alias("actual_orders"),
    )
