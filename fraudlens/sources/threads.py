"""Current threads: the thread change log merged to one row per thread, holding its latest label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import SMS_THREADS, read_table
from fraudlens.sources.upsert import latest_per_key, upsert

THREAD_COLUMNS = ["thread_uid", "user_id", "address", "label", "created_at", "modified_at"]
# Winning save of a thread: latest modified_at, then created_at, label, user_id, address.
THREAD_ORDER = ["modified_at", "created_at", "label", "user_id", "address"]


def current_threads(threads_log: DataFrame) -> DataFrame:
    """One row per thread_uid from its winning save; labels are kept exactly (case, spaces, NULL)."""
    return latest_per_key(threads_log, "thread_uid", THREAD_ORDER, THREAD_COLUMNS)


def upsert_threads(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of thread saves into the current threads; reapplying a batch changes nothing."""
    return upsert(current, batch.select(*THREAD_COLUMNS), "thread_uid", THREAD_ORDER)


def load_current_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_threads(read_table(spark, data_dir, "sms_threads"))


def read_thread_export(spark: SparkSession, path: str, sep: str = "|",
                       timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") -> DataFrame:
    """Read a delimited thread export with a header line, using the declared thread schema (no inference)."""
    return (spark.read.schema(SMS_THREADS).option("header", "true").option("sep", sep)
            .option("timestampFormat", timestamp_format).option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").option("mode", "PERMISSIVE").csv(path))


# A field: quoted up to the next quote, or without a quote at its start, or empty.
_FIELD = r'("[^"]*"|[^"|][^|]*|)'
_SIX_FIELDS = "^" + r"\|".join([_FIELD] * len(THREAD_COLUMNS)) + r"(?:\||\z)"
_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\+00\z"


def parse_thread_lines(lines: DataFrame) -> DataFrame:
    """Threads from the ``line_id`` and ``line`` of a pipe-separated export, without its header lines.

    An empty field is NULL, and a quoted empty one is the empty string. ``reason`` tells why a line is of no
    use, and is NULL for all others: its fields, an id, the address or a time can't be read.
    """
    raw = [F.regexp_extract("line", _SIX_FIELDS, i + 1) for i in range(len(THREAD_COLUMNS))]
    text = [F.when(x.startswith('"'), F.substring(x, F.lit(2), F.length(x) - 2)).when(x != "", x) for x in raw]
    first = F.regexp_replace(F.regexp_extract("line", "^" + _FIELD + r"(?:\||\z)", 1), '^"|"\\z', "")
    fields = lines.filter(F.coalesce(first != "thread_uid", F.lit(True))).select(
        "line_id", "line", *[t.alias(c) for t, c in zip(text, THREAD_COLUMNS)])

    def number(c: str) -> Column:
        return F.when(F.col(c).rlike(r"^[0-9]+\z"), F.col(c).try_cast("bigint")).alias(c)

    def time(c: str) -> Column:
        return F.when(F.col(c).rlike(_UTC_TIME), F.concat(c, F.lit(":00")).try_cast("timestamp")).alias(c)

    parsed = fields.select("line_id", "line", number("thread_uid"), number("user_id"), "address", "label",
                           time("created_at"), time("modified_at"))
    reason = (F.when(~F.coalesce(F.col("line").rlike(_SIX_FIELDS), F.lit(False)), "fields")
              .when(F.col("thread_uid").isNull() | F.col("user_id").isNull(), "id")
              .when(F.col("address").isNull(), "address")
              .when(F.col("created_at").isNull() | F.col("modified_at").isNull(), "time"))
    return parsed.withColumn("reason", reason)
