"""How users label threads: how labels spread, change over time, agree between users, and how many messages
a fraud sender reached before anyone labeled the thread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions.dates import utc_date
from fraudlens.plans.context import Study
from fraudlens.plans.label_sql import LABEL_SPREAD
from fraudlens.session import cut_lineage, job_dir
from fraudlens.sources.threads import THREAD_ORDER


def label_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the current tables and corpora as SQL views and reports per label how many rows of each it has."""
    Study(spark, data_dir).register_views()
    return spark.sql(f"WITH {LABEL_SPREAD}")


def thread_label_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels of each thread in the order of its saves, repeats of the label before left out. Writes how often
    each label was changed into each other one.

    The saves of a thread are sorted in one task, which can spill them; only changes are gathered in memory.
    """
    saves = Study(spark, data_dir).raw("sms_threads").distinct()
    in_order = Window.partitionBy("thread_uid").orderBy(*[F.col(c).asc_nulls_first() for c in THREAD_ORDER])
    steps = (saves.select("thread_uid", "label", F.row_number().over(in_order).alias("n"), F.lag("label").over(in_order).alias("old_label"))
             .where((F.col("n") == 1) | ~F.col("label").eqNullSafe(F.col("old_label"))))
    steps = cut_lineage(steps)
    (steps.where("n > 1").groupBy("old_label", F.col("label").alias("new_label")).agg(F.count("*").alias("changes"))
     .write.parquet(out_dir or job_dir(spark, "label_changes")))
    listed = steps.groupBy("thread_uid").agg(F.array_sort(F.collect_list(F.struct("n", "label"))).alias("steps"))
    return listed.select("thread_uid", F.transform("steps", lambda s: s["label"]).alias("labels"), (F.size("steps") - 1).alias("changes"))


def sender_fraud_reach_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and UTC day, the messages received in threads before these were first labeled 'FRAUD'."""
    s = Study(spark, data_dir)
    fraud = s.raw("sms_threads").where("label = 'FRAUD'").groupBy("thread_uid").agg(F.min("modified_at").alias("labeled_at"))
    fraud = cut_lineage(s.threads.select("thread_uid", "user_id").join(fraud, "thread_uid"))
    early = (s.store.where(F.col("creator").isNotNull()).join(fraud, F.col("thread_uid_id") == F.col("thread_uid"))
             .where(F.col("received_at") < F.col("labeled_at")))
    return early.groupBy("creator", utc_date(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("messages"), F.count_distinct("thread_uid").alias("threads"), F.count_distinct("user_id").alias("users"))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For texts that several users labeled: how many of them agree on the most common label."""
    s = Study(spark, data_dir)
    threads = cut_lineage(s.threads.where(F.col("label").isNotNull()).select("thread_uid", "user_id", "label"))
    labeled = s.store.where(F.col("body").isNotNull()).join(threads, F.col("thread_uid_id") == F.col("thread_uid"))
    votes = cut_lineage(labeled.select("body", "label", "user_id").distinct())
    with_label = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0))
    per_body = votes.groupBy("body", "label").agg(F.count("*").alias("n")).groupBy("body").agg(
        F.max("n").alias("most"), *[with_label(x).alias(f"{x.lower()}_users") for x in ("OK", "SPAM", "FRAUD")])
    users = votes.groupBy("body").agg(F.count_distinct("user_id").alias("users")).where("users >= 2")
    return users.join(per_body, "body").select("body", "users", "ok_users", "spam_users", "fraud_users",
                                               (F.col("most") / F.col("users")).alias("agreement"))
