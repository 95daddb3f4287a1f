"""The message store: the SMS sync log merged to one row per message id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.sources.tables import SMS_MESSAGES, read_table, table_path
from fraudlens.sources.upsert import latest_per_key, upsert

MESSAGE_COLUMNS = ["id", "thread_uid_id", "creator", "body", "received_at", "synced_at"]
# Winning sync of a message: latest synced_at, then body, creator, thread key, received_at.
MESSAGE_ORDER = ["synced_at", "body", "creator", "thread_uid_id", "received_at"]


def message_store(sync_log: DataFrame) -> DataFrame:
    """One row per id from its winning sync; text and keys are kept exactly as synced."""
    return latest_per_key(sync_log, "id", MESSAGE_ORDER, MESSAGE_COLUMNS)


def upsert_messages(current: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(current, batch.select(*MESSAGE_COLUMNS), "id", MESSAGE_ORDER)


def read_sync_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages")


def read_sync_log_jdbc(spark: SparkSession, url: str, table: str, lower: int, upper: int,
                       partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the sync log from a JDBC database in ``partitions`` parallel ranges of id."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", "id").option("lowerBound", lower)
              .option("upperBound", upper).option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().selectExpr(*[f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                                      for f in SMS_MESSAGES.fields])


def load_message_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_store(read_sync_log(spark, data_dir))


def write_message_store(store: DataFrame, path: str) -> None:
    """Write the store bucketed by id range order, so scans by id range skip files."""
    store.repartitionByRange("id").write.mode("overwrite").parquet(path)


__all__ = ["MESSAGE_COLUMNS", "MESSAGE_ORDER", "message_store", "upsert_messages", "read_sync_log",
           "read_sync_log_jdbc", "load_message_store", "write_message_store", "table_path"]
