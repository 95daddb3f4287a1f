"""The analysts' verified-fraud sheet, aligned to the message columns with integer keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import read_table

VERIFIED_COLUMNS = ["id", "thread_uid_id", "creator", "body", "label"]


def whole_number(x: Column) -> Column:
    """A floating-point key as BIGINT: NULL when NULL, fractional, not finite or out of range."""
    return F.when((x == F.floor(x)) & (x >= -2.0 ** 63) & (x < 2.0 ** 63), x.try_cast("bigint"))


def align_verified(sheet: DataFrame) -> DataFrame:
    """Select the sheet's columns by name into message order; keys become whole integers."""
    return sheet.select(
        whole_number(F.col("id").cast("double")).alias("id"),
        whole_number(F.col("thread_uid_id").cast("double")).alias("thread_uid_id"),
        F.col("creator").cast("string").alias("creator"),
        F.col("body").cast("string").alias("body"),
        F.col("label").cast("string").alias("label"),
    )


def load_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_verified(read_table(spark, data_dir, "verified_frauds"))
