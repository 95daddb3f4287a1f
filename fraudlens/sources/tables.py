"""Explicit schemas of the raw tables and a reader that applies them.

Reading with a declared schema (never inference) keeps column types stable across files and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

SMS_THREADS = T.StructType([
    T.StructField("thread_uid", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("modified_at", T.TimestampType()),
])

SMS_MESSAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("thread_uid_id", T.LongType()),
    T.StructField("creator", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("synced_at", T.TimestampType()),
])

VERIFIED_FRAUDS = T.StructType([
    T.StructField("id", T.DoubleType()),
    T.StructField("label", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("creator", T.StringType()),
    T.StructField("thread_uid_id", T.DoubleType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("reviewed_on", T.TimestampType()),
])

SCAM_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

SPELLING_VARIANTS = T.StructType([
    T.StructField("variant", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("word", T.StringType()),
])

LANGUAGE_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
])

SCHEMAS = {
    "user_lines": USER_LINES,
    "sms_threads": SMS_THREADS,
    "sms_messages": SMS_MESSAGES,
    "verified_frauds": VERIFIED_FRAUDS,
    "scam_rules": SCAM_RULES,
    "spelling_variants": SPELLING_VARIANTS,
    "stop_words": STOP_WORDS,
    "language_samples": LANGUAGE_SAMPLES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
