"""Shared inputs of the jobs: raw tables of a data folder and the derived current tables and corpora.

Every job builds what it needs lazily from here, so its plan starts at the raw Parquet scans and the
optimizer can prune columns and push filters through the whole chain.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import corpus
from fraudlens.session import cut_lineage
from fraudlens.sources.messages import message_store
from fraudlens.sources.tables import read_table
from fraudlens.sources.threads import current_threads
from fraudlens.sources.users import parse_user_lines
from fraudlens.sources.verified import align_verified


class Study:
    """Tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def users(self) -> DataFrame:
        return parse_user_lines(self.raw("user_lines"))

    @cached_property
    def threads(self) -> DataFrame:
        return current_threads(self.raw("sms_threads"))

    @cached_property
    def thread_labels(self) -> DataFrame:
        """``(thread_uid, user_id, label)`` of the current threads, written out. Messages are joined with this table, as
        Spark can split a thread with very many messages only if the other side is not aggregated in the same query."""
        return cut_lineage(self.threads.select("thread_uid", "user_id", "label"))

    @cached_property
    def store(self) -> DataFrame:
        return message_store(self.raw("sms_messages"))

    @cached_property
    def verified(self) -> DataFrame:
        return align_verified(self.raw("verified_frauds"))

    @cached_property
    def labeled(self) -> DataFrame:
        return corpus.labeled_messages(self.store, self.threads)

    @cached_property
    def labeled_usable(self) -> DataFrame:
        """Labeled corpus rows with a non-NULL body: the input of every labeled-corpus analysis."""
        return corpus.with_body(self.labeled)

    @cached_property
    def curated(self) -> DataFrame:
        return corpus.curated_corpus(self.labeled, self.verified)

    @cached_property
    def curated_usable(self) -> DataFrame:
        """Curated rows with a non-NULL body and a non-NULL label: the curated documents."""
        return self.curated.where("body IS NOT NULL AND label IS NOT NULL")

    def register_views(self) -> None:
        """Expose the current tables and corpora to SQL as temporary views of this session:
        users, threads, messages, verified, labeled and curated."""
        for name, df in [("users", self.users), ("threads", cut_lineage(self.threads)), ("messages", self.store),
                         ("verified", self.verified), ("labeled", self.labeled), ("curated", self.curated)]:
            df.createOrReplaceTempView(name)
