"""Interquartile-range bounds and outlier flags for line totals.

Quartiles are exact and linearly interpolated (position p * (n - 1)), taken
with the distributed ranking helper, so no task ever holds all line totals.
The bounds are one row and are broadcast to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import exact_quantiles

BULK = "Legitimate Bulk Order"
SUSPECT = "Investigate: Possible Data Error"


def iqr_bounds(df: DataFrame, col: str = "line_total", k: float = 1.5) -> DataFrame:
    """One row: lines, q1, q3, iqr, lower_bound (floored at 0), upper_bound."""
    q = exact_quantiles(df, col, [0.25, 0.75])
    b = q.agg(
        F.max("n").alias("lines"),
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lower = F.col("q1") - k * iqr
    return b.select(
        F.col("lines").cast("bigint").alias("lines"),
        "q1",
        "q3",
        iqr.alias("iqr"),
        F.when(lower < 0, F.lit(0.0)).otherwise(lower).alias("lower_bound"),
        (F.col("q3") + k * iqr).alias("upper_bound"),
    )


def flag_outliers(df: DataFrame, bounds: DataFrame, col: str = "line_total", bulk_qty: int = 20) -> DataFrame:
    """Rows strictly above the upper bound with an outlier_type label; the
    lower bound is not applied."""
    upper = bounds.select("upper_bound").scalar()
    out = df.where(F.col(col).cast("double") > upper)
    return out.withColumn(
        "outlier_type", F.when(F.abs(F.col("quantity")) >= bulk_qty, BULK).otherwise(SUSPECT)
    )
