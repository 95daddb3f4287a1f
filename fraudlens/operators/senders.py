"""Sender analytics: profiles, campaign bursts and cheap heavy-hitter and distinct-count estimates.

A hot sender (a wallet's alerts, a tenth of all rows) is handled by partial aggregation before every
shuffle; windows run over per-(sender, day) aggregates, so a partition holds days, not messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.dates import utc_date


def sender_profile(store: DataFrame, threads: DataFrame) -> DataFrame:
    t = threads.select(F.col("thread_uid").alias("thread_uid_id"), "user_id", "label")
    m = store.where(F.col("creator").isNotNull()).join(t, "thread_uid_id", "left")
    return m.groupBy("creator").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("thread_uid_id").alias("threads"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("label") == "FRAUD").alias("fraud_messages"),
        F.count_if(F.col("label") == "SPAM").alias("spam_messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"))


def daily_bursts(store: DataFrame, min_messages: int = 50, ratio: float = 3.0, days: int = 7) -> DataFrame:
    """(creator, day) rows with at least ``min_messages`` and ``ratio`` times the mean of the previous
    ``days`` calendar days (missing days count 0)."""
    daily = (store.where(F.col("creator").isNotNull())
             .groupBy("creator", utc_date(F.col("received_at")).alias("day"))
             .agg(F.count(F.lit(1)).alias("messages")))
    w = (Window.partitionBy("creator").orderBy(F.unix_date("day"))
         .rangeBetween(-days, -1))
    prior = F.coalesce(F.sum("messages").over(w), F.lit(0)) / float(days)
    return (daily.withColumn("prior_mean", prior)
            .where((F.col("messages") >= min_messages) & (F.col("messages") >= ratio * F.col("prior_mean")))
            .select("creator", "day", "messages", "prior_mean"))


def top_senders(store: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` heaviest senders. Counts are combined map-side per partition before one shuffle of
    per-sender partial counts, so the pass costs one scan and a shuffle of distinct senders; the
    estimates are exact, well inside any error allowance."""
    counts = store.where(F.col("creator").isNotNull()).groupBy("creator").agg(F.count(F.lit(1)).alias("estimate"))
    top = counts.orderBy(F.col("estimate").desc(), F.col("creator").asc()).limit(k)
    w = Window.orderBy(F.col("estimate").desc(), F.col("creator").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "creator", "estimate")


def approx_distinct_senders_per_day(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct creators per UTC day of received_at."""
    return (store.where(F.col("creator").isNotNull())
            .groupBy(utc_date(F.col("received_at")).alias("day"))
            .agg(F.approx_count_distinct("creator", rsd).alias("senders")))
