"""Ingestion jobs: parse and merge the raw exports into current tables, check their quality, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.text import WS
from fraudlens.plans.context import Study
from fraudlens.session import job_dir
from fraudlens.sources import export
from fraudlens.sources.messages import message_store, write_message_store
from fraudlens.sources.tables import read_table
from fraudlens.sources.threads import THREAD_COLUMNS, current_threads, parse_thread_lines, upsert_threads
from fraudlens.sources.users import current_users, parse_user_lines, rejected_user_lines, upsert_users
from fraudlens.sources.versioned import VersionedTable


def users_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user export; write the users table and a quarantine of malformed lines with reasons."""
    lines = read_table(spark, data_dir, "user_lines")
    out = job_dir(spark, "users")
    rejected_user_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    parse_user_lines(lines).write.mode("overwrite").parquet(f"{out}/users")
    return spark.read.parquet(f"{out}/users")


def _upsert_job(spark: SparkSession, table_dir: str, batch: DataFrame, merge, first) -> DataFrame:
    table = VersionedTable(spark, table_dir)
    current = table.current()
    merged = first(batch) if current is None else merge(current, batch)
    return table.commit(merged)


def user_profile_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the parsed export into the current users table (one profile per user_id)."""
    batch = parse_user_lines(read_table(spark, data_dir, "user_lines"))
    return _upsert_job(spark, table_dir or job_dir(spark, "current_users"), batch, upsert_users, current_users)


def thread_label_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the thread change log into the current threads table (latest save per thread)."""
    batch = read_table(spark, data_dir, "sms_threads")
    return _upsert_job(spark, table_dir or job_dir(spark, "current_threads"), batch, upsert_threads,
                       current_threads)


def message_store_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the sync log to one row per message id and write the message store, range-ordered by id."""
    out = table_dir or job_dir(spark, "message_store")
    write_message_store(message_store(read_table(spark, data_dir, "sms_messages")), out)
    return spark.read.parquet(out)


def verified_frauds_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Align the verified sheet to the message columns and write the verified table."""
    out = table_dir or job_dir(spark, "verified")
    Study(spark, data_dir).verified.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def verified_frauds_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write id|body review files with a header and return them as read back."""
    return export.export_verified(Study(spark, data_dir).verified, out_dir or job_dir(spark, "verified_export"))


def labeled_corpus_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labeled corpus partitioned by label and return it as read back."""
    return export.export_partitioned_by_label(Study(spark, data_dir).labeled,
                                              out_dir or job_dir(spark, "labeled_export"))


QUALITY_CHECKS = ["log_rows", "repeated_rows", "resent_ids", "null_body", "empty_body", "blank_body",
                  "null_thread_key", "orphan_thread_key", "late_rows", "threads_without_messages"]


def _stacked(one_row: DataFrame, names: list[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', cast({c} as bigint)" for c in names)
    return one_row.selectExpr(f"stack({len(names)}, {stack}) as (check, n)")


def quality_counts(log: DataFrame, store: DataFrame, thread_log: DataFrame) -> DataFrame:
    """``(check, n)`` for the ten data-quality checks of the sync log, message store and thread log.

    Each group of checks is one aggregate over one input; the one-row results are stacked, never joined.
    """
    log_rows = log.agg(F.count(F.lit(1)).alias("log_rows"))
    copies = (log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("k"))
              .agg(F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).alias("repeated_rows")))
    resent = (log.groupBy("id").agg(F.count_distinct("synced_at").alias("k"))
              .agg(F.count_if(F.col("k") > 1).alias("resent_ids")))
    store_stats = store.agg(
        F.count_if(F.col("body").isNull()).alias("null_body"),
        F.count_if(F.length("body") == 0).alias("empty_body"),
        F.count_if((F.length("body") > 0) & F.col("body").rlike(rf"^{WS}+\z")).alias("blank_body"),
        F.count_if(F.col("thread_uid_id").isNull()).alias("null_thread_key"),
        F.count_if(F.col("synced_at") > F.col("received_at") + F.expr("INTERVAL 24 HOURS")).alias("late_rows"))
    thread_keys = thread_log.select(F.col("thread_uid").alias("thread_uid_id")).distinct()
    keyed = store.where(F.col("thread_uid_id").isNotNull()).select("thread_uid_id")
    orphans = keyed.join(thread_keys, "thread_uid_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_thread_key"))
    idle = (thread_keys.join(keyed.distinct(), "thread_uid_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("threads_without_messages")))
    parts = [_stacked(log_rows, ["log_rows"]), _stacked(copies, ["repeated_rows"]),
             _stacked(resent, ["resent_ids"]),
             _stacked(store_stats, ["null_body", "empty_body", "blank_body", "null_thread_key", "late_rows"]),
             _stacked(orphans, ["orphan_thread_key"]), _stacked(idle, ["threads_without_messages"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def corpus_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quality report; fail when the sync log is empty."""
    log = read_table(spark, data_dir, "sms_messages")
    report = quality_counts(log, message_store(log), read_table(spark, data_dir, "sms_threads"))
    out = out_dir or job_dir(spark, "quality_report")
    report.coalesce(1).write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    if written.where("check = 'log_rows' AND n > 0").isEmpty():
        raise RuntimeError("the message sync log is empty")
    return written


def threads_csv_scan(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Threads of the raw export. Lines that can't be read are written to ``rejected_dir`` with the reason."""
    parsed = parse_thread_lines(spark.read.schema("line_id long, line string").parquet(f"{data_dir}/thread_lines.parquet"))
    rejected = parsed.filter("reason is not null").select("line_id", "line", "reason")
    rejected.write.parquet(rejected_dir or job_dir(spark, "rejected-threads"))
    return parsed.filter("reason is null").select("line_id", *THREAD_COLUMNS)
