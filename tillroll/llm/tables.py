"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.storage import shared_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from the files: they don't repeat the work, and a
    lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


USED = ("doc_id", "text")


def with_packed_columns(documents: DataFrame) -> DataFrame:
    """doc_id and text beside a struct of all other columns, whose names then can't clash with an operator's own."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in USED]
    return documents.select(*USED, F.struct(*others or [F.lit(None).alias("none")]).alias("others"))


def with_columns_of(packed: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of `documents` from rows that `with_packed_columns` made, without any others."""
    return packed.select([F.col(c) if c in USED else F.col("others").getField(c).alias(c) for c in documents.columns])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
