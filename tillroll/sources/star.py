"""Reading and writing the retail star.

A `Star` holds the five raw tables as lazy DataFrames.  Readers apply the
explicit schemas from `schemas`, so column pruning and filters still reach the
Parquet scan, and CSV copies load with the same types as Parquet ones.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import schemas

# Token written for NULL in delimited files.  An empty string is written as a
# quoted "" and so stays distinct from NULL; odd text such as 'nan' is kept.
# Text that starts with a backslash is written with one more, so no text reads
# back as NULL.
CSV_NULL = "\\N"


@dataclass(frozen=True)
class Star:
    """The five star tables, raw or cleaned."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    orders: DataFrame
    items: DataFrame

    def with_(self, **tables: DataFrame) -> "Star":
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.customers,
            "dim_products": self.products,
            "dim_stores": self.stores,
            "fact_orders": self.orders,
            "fact_order_items": self.items,
        }


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}") if fmt == "parquet" else os.path.join(folder, name)


def _each_text(df: DataFrame, change) -> DataFrame:
    """The table with `change` applied to every text column."""
    return df.select(
        [(change(F.col(f.name)) if f.dataType.simpleString() == "string" else F.col(f.name)).alias(f.name) for f in df.schema.fields]
    )


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its explicit schema.

    Parquet tables are `<folder>/<name>.parquet` (a file or a folder of parts);
    delimited tables written by this library are `<folder>/<name>/` folders
    with a header line; "exported-csv" reads `<folder>/<name>.csv` files from
    other tools with `read_exported_csv`.
    """
    schema = schemas.ALL_TABLES[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(table_path(folder, name))
    elif fmt == "exported-csv":
        return read_exported_csv(spark, os.path.join(folder, f"{name}.csv"), name)
    elif fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("nullValue", CSV_NULL)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True)
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .csv(table_path(folder, name, fmt))
        )
        df = _each_text(df, lambda text: F.when(text.startswith("\\"), text.substr(F.lit(2), F.length(text))).otherwise(text))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Text that spreadsheet tools and pandas write for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "None", "null", "NULL", "<NA>")


def _from_text(col, dtype):
    """Cast exported text to `dtype`, NULL when it does not parse.

    Booleans accept True/False in any case and 1/0; integer columns accept a
    whole number written with a decimal point (8000.0), as exporters do for
    integer columns holding missing values.
    """
    name = dtype.simpleString()
    if name == "boolean":
        low = F.lower(col)
        return F.when(low.isin("true", "1", "1.0", "t", "yes"), F.lit(True)).when(
            low.isin("false", "0", "0.0", "f", "no"), F.lit(False)
        )
    if name in ("int", "bigint"):
        as_dec = col.try_cast("decimal(38,10)")
        return F.when(as_dec == F.floor(as_dec), as_dec.cast(name))
    return col.try_cast(dtype)


def read_exported_csv(spark: SparkSession, path: str, name: str, missing=MISSING_TOKENS) -> DataFrame:
    """Read a headered CSV written by another tool into the table's schema.

    Every field is read as text and converted column by column, so one odd
    value becomes NULL instead of failing the file or silently nulling a
    whole column type.  Text columns keep their values, except the missing
    tokens, which become NULL.
    """
    schema = schemas.ALL_TABLES[name]
    raw = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("inferSchema", False).csv(path)
    )
    cols = []
    for f in schema.fields:
        text = F.col(f"`{f.name}`")
        text = F.when(text.isin(*missing), F.lit(None)).otherwise(text)
        cols.append((text if f.dataType.simpleString() == "string" else _from_text(text, f.dataType)).alias(f.name))
    return raw.select(*cols)


def read_star(spark: SparkSession, folder: str | Star, fmt: str = "parquet") -> Star:
    """Load the five raw star tables from `folder`; a star that is already loaded is returned as it is."""
    if isinstance(folder, Star):
        return folder
    t = {n: read_table(spark, folder, n, fmt) for n in schemas.STAR_TABLES}
    return Star(
        customers=t["dim_customers"],
        products=t["dim_products"],
        stores=t["dim_stores"],
        orders=t["fact_orders"],
        items=t["fact_order_items"],
    )


def read_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_status_changes")


def read_flat_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flat_transactions")


def write_table(df: DataFrame, folder: str, name: str, fmt: str = "csv", mode: str = "errorifexists") -> str:
    """Write one table; delimited output has a header line and no index column.

    By default an existing table at the path is an error, never replaced.
    """
    path = table_path(folder, name, fmt)
    if fmt == "csv":
        df = _each_text(df, lambda text: F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text))
    writer = df.write.mode(mode)
    if fmt == "csv":
        (
            writer.option("header", True)
            .option("nullValue", CSV_NULL)
            .option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .option("quoteAll", False)
            .option("encoding", "UTF-8")
            .csv(path)
        )
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def write_star(star: Star, folder: str, fmt: str = "csv", mode: str = "errorifexists") -> dict[str, str]:
    """Write the five tables, one folder each; returns table name -> path."""
    return {name: write_table(df, folder, name, fmt, mode) for name, df in star.tables().items()}


def register_star(spark: SparkSession, star: Star, prefix: str = "") -> list[str]:
    """Make the five typed tables available to `spark.sql` as temporary views
    named after the tables (with an optional prefix); returns the names."""
    names = []
    for name, df in star.tables().items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
