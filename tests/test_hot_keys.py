"""A key that holds a third of all rows is split over several tasks in the joins that most jobs rest on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import corpus, senders, similarity
from fraudlens.plans import reports
from fraudlens.plans.context import Study

SMALL_PARTITIONS = {"spark.sql.shuffle.partitions": "64",
                    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}


@pytest.fixture
def small_partitions(spark):
    before = {name: spark.conf.get(name, None) for name in SMALL_PARTITIONS}
    for name, value in SMALL_PARTITIONS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _keys(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 60_000, 1, 16).select("id", key.alias("key"))


def test_hot_thread_is_split(spark, small_partitions):
    store = _keys(spark).select("id", F.col("key").alias("thread_uid_id"), F.lit("a").alias("creator"), F.sha2(F.col("id").cast("string"), 256).alias("body"))
    threads = _keys(spark).groupBy(F.col("key").alias("thread_uid")).agg(F.lit("OK").alias("label"))
    assert "skew=true" in _plan(corpus.labeled_messages(store, threads))


def test_hot_body_is_split(spark, small_partitions):
    docs = _keys(spark).select("id", F.sha2(F.col("key").cast("string"), 256).alias("body"))
    assert "skew=true" in _plan(similarity.exact_groups(docs))


@pytest.fixture
def hot_thread_folder(spark, tmp_path):
    """Tables where one thread has a third of all messages. All rows are made up for the test."""
    now = F.timestamp_seconds(F.lit(1_500_000_000) + F.col("id"))
    keys = _keys(spark)
    tables = {
        "sms_messages": keys.select("id", F.col("key").alias("thread_uid_id"), F.sha2(F.col("id").cast("string"), 256).alias("creator"),
                                    F.concat(F.lit("call +92300"), F.col("id") + 100_000).alias("body"), now.alias("received_at"), now.alias("synced_at")),
        "sms_threads": keys.dropDuplicates(["key"]).select(F.col("key").alias("thread_uid"), F.col("key").alias("user_id"), F.lit("a").alias("address"),
                                                           F.lit("FRAUD").alias("label"), now.alias("created_at"), now.alias("modified_at")),
        "user_lines": spark.createDataFrame([(1, "1|" + "|" * 15)], "line_id long, line string"),
        "verified_frauds": spark.createDataFrame([(1.0, "FRAUD", "b", "c", 1.0, None, None)], "id double, label string, body string, creator string, "
                                                 "thread_uid_id double, remarks string, reviewed_on timestamp")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_jobs_split_a_hot_thread(spark, small_partitions, hot_thread_folder):
    study = Study(spark, hot_thread_folder)
    assert "skew=true" in _plan(senders.sender_profile(study.store, study.thread_labels))
    assert "skew=true" in _plan(reports.corpus_stage_counts(study))
    study.register_views()
    assert "skew=true" in _plan(spark.sql("SELECT m.body, t.label FROM messages m JOIN threads t ON m.thread_uid_id = t.thread_uid"))
