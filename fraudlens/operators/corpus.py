"""Corpora built from the message store, the current threads and the verified sheet.

- *labeled*: stored messages whose thread has a non-NULL current label, with that label.
- *curated*: labeled rows whose label is exactly 'OK' or 'SPAM', plus every verified sheet row.

The message store and the current threads are both unique on their keys, so the labeled corpus is
unique on ``id``. Both sides grow with the data, so the join is left to the planner (sort-merge, or a
broadcast chosen by adaptive execution from measured sizes); NULL keys are filtered before the shuffle.
Thread labels are written out before the join, so that Spark can split a thread with very many messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage

CORPUS_COLUMNS = ["id", "thread_uid_id", "creator", "body", "label"]


def messages_with_threads(store: DataFrame, threads: DataFrame) -> DataFrame:
    """Every stored message whose thread key matches a current thread, with the thread's label (or NULL)."""
    t = cut_lineage(threads.select(F.col("thread_uid").alias("thread_uid_id"), "label"))
    return (store.where(F.col("thread_uid_id").isNotNull())
            .join(t, "thread_uid_id", "inner")
            .select(*CORPUS_COLUMNS))


def labeled_messages(store: DataFrame, threads: DataFrame) -> DataFrame:
    """The labeled corpus: messages whose current thread label is not NULL; labels kept as they are."""
    t = threads.where(F.col("label").isNotNull())
    return messages_with_threads(store, t)


def unlabeled_messages(store: DataFrame, threads: DataFrame) -> DataFrame:
    """Stored messages without a label: NULL thread key, a key with no thread, or a NULL current label."""
    labeled_keys = cut_lineage(threads.where(F.col("label").isNotNull()).select(F.col("thread_uid").alias("thread_uid_id")))
    return store.join(labeled_keys, "thread_uid_id", "left_anti").select(store.columns)


def curated_corpus(labeled: DataFrame, verified: DataFrame) -> DataFrame:
    """Thread-labeled 'OK' and 'SPAM' rows (origin 'thread') plus all verified rows (origin 'verified')."""
    thread_part = (labeled.where(F.col("label").isin("OK", "SPAM"))
                   .select(F.lit("thread").alias("origin"), *CORPUS_COLUMNS))
    verified_part = verified.select(F.lit("verified").alias("origin"), *CORPUS_COLUMNS)
    return thread_part.unionByName(verified_part)


def with_body(df: DataFrame) -> DataFrame:
    """Rows whose body is not NULL (empty and blank bodies are kept)."""
    return df.where(F.col("body").isNotNull())
