"""Text jobs: tokenizers, punctuation and stop-word removal, spelling standardization, term statistics,
scam categories and sender analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.text import regex_tokenize as regex_tokens
from fraudlens.functions.text import strip_punctuation as strip_punct
from fraudlens.functions.text import tokenize
from fraudlens.operators import categories, lexicon, senders, terms
from fraudlens.plans.context import Study


def _store_words(s: Study) -> DataFrame:
    return s.store.where(F.col("body").isNotNull()).select("id", tokenize(F.col("body")).alias("words"))


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_words(Study(spark, data_dir)).select("id", "words", F.size("words").alias("tokens"))


def regex_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    w = s.store.where(F.col("body").isNotNull()).select("id", regex_tokens(F.col("body")).alias("words"))
    return w.select("id", "words", F.size("words").alias("tokens"))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return s.store.where(F.col("body").isNotNull()).select("id", strip_punct(F.col("body")).alias("clean_body"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return lexicon.remove_words(_store_words(s), "words", s.raw("stop_words"))


def standardize_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return lexicon.standardize(_store_words(s), "words", s.raw("spelling_variants"))


def spelling_by_skeleton(spark: SparkSession, data_dir: str) -> DataFrame:
    # With a plain explode, Spark would split each text three times, to drop empty lists first. Their null tokens do not count.
    tokens = _store_words(Study(spark, data_dir)).select(F.explode_outer("words").alias("token"))
    return lexicon.skeleton_canonical(tokens)


def _labeled_words(s: Study) -> DataFrame:
    return s.labeled_usable.select("id", "label", tokenize(F.col("body")).alias("words"))


def top_terms_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.top_terms_per_label(_labeled_words(Study(spark, data_dir)))


def discriminative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.discriminative_terms(_labeled_words(Study(spark, data_dir)))


def _categorized_frauds(s: Study) -> DataFrame:
    # The only exact 'FRAUD' labels of the curated corpus are those of the verified sheet.
    frauds = s.verified.where((F.col("label") == "FRAUD") & F.col("body").isNotNull())
    return categories.categorize(frauds, s.raw("scam_rules"))


def scam_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_counts(_categorized_frauds(Study(spark, data_dir)))


def scam_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return categories.weekly_trends(_categorized_frauds(s), s.store)


def sender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return senders.sender_profile(s.store, s.thread_labels)


def sender_daily_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return senders.daily_bursts(Study(spark, data_dir).store)


def approx_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return senders.top_senders(Study(spark, data_dir).store)


def approx_distinct_senders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return senders.approx_distinct_senders_per_day(Study(spark, data_dir).store)
