"""Descriptive statistics of corpora: counts per stage and label, lengths, and sign-up days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.dates import leading_date
from fraudlens.functions.text import code_points


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``(stage, n)``: the row count of each named DataFrame, stacked."""
    out = None
    for name, df in stages:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n")
        out = one if out is None else out.unionByName(one)
    return out


def label_cube(df: DataFrame) -> DataFrame:
    """Rows per exact label plus a grand total row (label NULL, is_total true)."""
    return (df.cube("label").agg(F.count(F.lit(1)).alias("n"), F.grouping("label").alias("_g"))
            .select("label", (F.col("_g") == 1).alias("is_total"), "n"))


def label_profile(df: DataFrame) -> DataFrame:
    """Per label: messages, threads, senders, mean and median body length in code points.

    The exact median keeps one counter per distinct length, which is bounded by the longest body,
    so a label holding most rows does not gather its rows in one task.
    """
    length = code_points(F.col("body"))
    return df.groupBy("label").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("thread_uid_id").alias("threads"),
        F.count_distinct("creator").alias("senders"),
        F.avg(length).alias("mean_length"),
        F.percentile(length, 0.5).alias("median_length"))


def category_stats(df: DataFrame) -> DataFrame:
    prof = label_profile(df)
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy())
    return prof.select("label", "messages", "threads", "senders", share.alias("share"),
                       "mean_length", "median_length")


def daily_signups(users: DataFrame) -> DataFrame:
    return users.groupBy(leading_date(F.col("date_created")).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def top_days(daily: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest days; ties by day, the NULL day after every date."""
    ranked = daily.orderBy(F.col("n").desc(), F.col("day").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("day").asc_nulls_last())
    return ranked.select(F.row_number().over(w).alias("rank"), "day", "n")


def length_heuristic(df: DataFrame, width: int = 20, cap: int = 300, positive: str = "FRAUD") -> DataFrame:
    """Per length bucket: messages, fraud, and precision/recall of flagging lengths >= bucket_start."""
    length = code_points(F.col("body"))
    bucket = F.least(F.floor(length / width) * width, F.lit(cap)).cast("int")
    hist = df.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("label") == positive).alias("fraud"))
    above = Window.orderBy(F.col("bucket_start").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total_fraud = F.sum("fraud").over(Window.partitionBy())
    flagged_fraud = F.sum("fraud").over(above)
    return (hist.withColumn("flagged", F.sum("messages").over(above))
            .withColumn("precision", flagged_fraud / F.col("flagged"))
            .withColumn("recall", F.when(total_fraud > 0, flagged_fraud / total_fraud))
            .select("bucket_start", "messages", "fraud", "flagged", "precision", "recall"))


def approx_length_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per label: exact count and approximate 50/90/99th percentile lengths (rank error 1/accuracy)."""
    q = F.percentile_approx(code_points(F.col("body")), [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy("label").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("label", "messages", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))
