"""Corpus and report jobs over the message store, the current threads and the user export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.text import writing_system
from fraudlens.operators import corpus, stats
from fraudlens.plans.context import Study
from fraudlens.session import job_dir


def labeled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).labeled


def messages_with_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return corpus.messages_with_threads(s.store, s.threads)


def curated_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).curated


def corpus_stage_counts(s: Study, labeled: DataFrame | None = None) -> DataFrame:
    """Row counts of the eight corpus stages, reading each source once.

    The labeled and curated counts come from one aggregation over the message store joined to the
    current labels, or over ``labeled``, the labeled messages, where a job has them written out already.
    The thread part of the curated corpus is its 'OK' and 'SPAM' rows, and the sheet adds its rows (the
    only source of exact 'FRAUD' labels in the curated corpus).
    """
    has_label = F.col("label").isNotNull()
    curated_part = F.col("label").isin("OK", "SPAM")
    has_body = F.col("body").isNotNull()
    count = F.count(F.lit(1))
    by_label = [F.count_if(has_label).alias("labeled"),
                F.count_if(has_label & has_body).alias("labeled_with_body"),
                F.count_if(curated_part).alias("t_cur"),
                F.count_if(curated_part & has_body).alias("t_cur_body")]
    if labeled is None:
        labels = s.thread_labels.select(F.col("thread_uid").alias("thread_uid_id"), "label")
        joined = s.store.select("thread_uid_id", "body").join(labels, "thread_uid_id", "left")
        store = joined.agg(count.alias("messages"), *by_label)
    else:
        store = s.store.agg(count.alias("messages")).crossJoin(labeled.agg(*by_label))
    sheet = s.verified.agg(count.alias("v"), F.count_if(F.col("label") == "FRAUD").alias("v_fraud"),
                           F.count_if(has_body).alias("v_body"))
    users = s.users.agg(count.alias("users"))
    threads = s.thread_labels.agg(count.alias("threads"))
    # Each table is one row of totals. Side by side they are read once; stacked, once for each stage.
    return store.crossJoin(sheet).crossJoin(users).crossJoin(threads).selectExpr(
        "stack(8, 'users', users, 'threads', threads, 'messages', messages, 'labeled', labeled, "
        "'labeled_with_body', labeled_with_body, 'curated', t_cur + v, 'curated_with_body', t_cur_body + v_body, "
        "'curated_fraud', v_fraud) AS (stage, n)")


def corpus_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row counts of each corpus stage, written as the counts table."""
    out = out_dir or job_dir(spark, "corpus_counts")
    corpus_stage_counts(Study(spark, data_dir)).coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def label_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.label_cube(Study(spark, data_dir).labeled_usable)


def daily_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_signups(Study(spark, data_dir).users)


def top_signup_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_days(stats.daily_signups(Study(spark, data_dir).users), 20)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.category_stats(Study(spark, data_dir).labeled_usable)


def length_heuristic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.length_heuristic(Study(spark, data_dir).labeled_usable)


def approx_body_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_length_quantiles(Study(spark, data_dir).labeled_usable)


def script_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = Study(spark, data_dir).labeled_usable
    return (df.groupBy("label", writing_system(F.col("body")).alias("script"))
            .agg(F.count(F.lit(1)).alias("messages")))


def verified_thread_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each verified id against its message's current thread label: confirmed, conflict, unlabeled, missing."""
    s = Study(spark, data_dir)
    ids = s.verified.where(F.col("id").isNotNull()).select("id").distinct()
    labels = corpus.messages_with_threads(s.store, s.threads).select("id", F.col("label").alias("thread_label"))
    stored = s.store.select("id", F.lit(True).alias("_in_store"))
    j = ids.join(stored, "id", "left").join(labels, "id", "left")
    status = (F.when(F.col("_in_store").isNull(), "missing")
              .when(F.col("thread_label") == "FRAUD", "confirmed")
              .when(F.col("thread_label").isNull(), "unlabeled").otherwise("conflict"))
    return j.select("id", F.when(F.col("_in_store").isNotNull(), F.col("thread_label")).alias("thread_label"),
                    status.alias("status"))


def user_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user of the current threads: threads, fraud threads, their messages, first fraud, in export."""
    s = Study(spark, data_dir)
    t = s.thread_labels.select("thread_uid", "user_id", (F.col("label") == "FRAUD").alias("is_fraud"))
    fraud_msgs = (s.store.where(F.col("thread_uid_id").isNotNull())
                  .groupBy(F.col("thread_uid_id").alias("thread_uid"))
                  .agg(F.count(F.lit(1)).alias("m"), F.min("received_at").alias("first_at")))
    fraud_threads = t.where("is_fraud").join(fraud_msgs, "thread_uid")
    per_user = t.groupBy("user_id").agg(F.count(F.lit(1)).alias("threads"),
                                        F.count_if(F.col("is_fraud")).alias("fraud_threads"))
    fraud_per_user = fraud_threads.groupBy("user_id").agg(F.sum("m").alias("fraud_messages"),
                                                          F.min("first_at").alias("first_fraud_at"))
    exported = s.users.select(F.col("user_id").alias("_uid")).distinct()
    return (per_user.join(fraud_per_user, "user_id", "left")
            .join(exported, F.col("user_id").cast("string") == F.col("_uid"), "left")
            .select("user_id", "threads", "fraud_threads",
                    F.coalesce("fraud_messages", F.lit(0)).cast("bigint").alias("fraud_messages"),
                    "first_fraud_at", F.col("_uid").isNotNull().alias("in_export")))
