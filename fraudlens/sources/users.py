"""The pipe-separated user export: parsing, quarantine of malformed lines, and the current users table.

The export has no quoting, so a line is split at every '|'. Header lines can recur anywhere and are
dropped; empty lines and lines with fewer than 16 fields go to a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.dates import utc_timestamp
from fraudlens.sources.tables import read_table
from fraudlens.sources.upsert import latest_per_key, upsert

# Field names of the user export, in export order.
USER_FIELDS = [
    "user_id", "device_id", "phone_number", "phone_number_user_entered", "phone_model", "phone_os",
    "device_api", "app_version", "date_created", "created_by", "date_modified", "modified_by",
    "last_sync_date", "last_ping_date", "label_counts", "user_email",
]


def _split(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "line", F.split(F.col("line"), r"\|", -1).alias("_f"))


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parsed users: one row per well-formed, non-header line; fields kept as exact text."""
    f = _split(lines)
    good = f.where((F.col("line") != "") & (F.size("_f") >= len(USER_FIELDS)) & (F.col("_f")[0] != "user_id"))
    return good.select("line_id", *[F.col("_f")[i].alias(name) for i, name in enumerate(USER_FIELDS)])


def rejected_user_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: malformed lines with ``line_id``, the raw line and a reason."""
    f = _split(lines)
    reason = (F.when(F.col("line").isNull() | (F.col("line") == ""), F.lit("empty line"))
              .when(F.size("_f") < len(USER_FIELDS), F.lit("fewer than 16 fields")))
    header = F.col("_f")[0] == "user_id"
    return f.where(reason.isNotNull() & ~header).select("line_id", "line", reason.alias("reason"))


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_user_lines(read_table(spark, data_dir, "user_lines"))


def write_users(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parse the export, write the users table and the quarantine, and return the written users."""
    lines = read_table(spark, data_dir, "user_lines")
    parse_user_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/users")
    rejected_user_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/users_rejected")
    return spark.read.parquet(f"{out_dir}/users")


def _user_order():
    # Winning export row of a user: latest parseable date_modified (unparseable ranks lowest), then line_id.
    return [utc_timestamp(F.col("date_modified")), F.col("line_id")]


def current_users(users: DataFrame) -> DataFrame:
    """One current profile per user_id (exact text), from its winning export row."""
    return latest_per_key(users, "user_id", _user_order(), ["line_id", *USER_FIELDS[1:]])


def upsert_users(current: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(current, batch, "user_id", _user_order())
