"""Keyword rules that assign fraud messages to scam categories.

A message's words are the lower-cased runs of letters, marks and digits. A rule matches when one word
equals its lower-cased term; the matching rule with the lowest priority wins, ties to the smaller
category name; no match gives 'uncategorized'. The category depends on the body alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.dates import utc_week_monday
from fraudlens.functions.text import word_runs
from fraudlens.session import cut_lineage

UNCATEGORIZED = "uncategorized"


def best_rule_per_term(rules: DataFrame) -> DataFrame:
    """``(term, priority, category)``: the winning rule of each lower-cased term."""
    return (rules.groupBy(F.lower("term").alias("term"))
            .agg(F.min(F.struct("priority", "category")).alias("_r"))
            .select("term", F.col("_r.priority").alias("priority"), F.col("_r.category").alias("category")))


def categorize(df: DataFrame, rules: DataFrame, body: str = "body") -> DataFrame:
    """Add ``category`` to every row of ``df``."""
    terms = best_rule_per_term(rules)
    # Each distinct body is categorized once. The written result lets Spark split a body that many rows share.
    bodies = df.select(body).distinct()
    words = bodies.select(body, F.explode(F.array_distinct(word_runs(F.col(body)))).alias("term"))
    best = cut_lineage(words.join(terms, "term").groupBy(body)
                       .agg(F.min(F.struct("priority", "category"))["category"].alias("category")))
    return df.join(best, body, "left").select(*df.columns, F.coalesce("category", F.lit(UNCATEGORIZED)).alias("category"))


def category_counts(categorized: DataFrame) -> DataFrame:
    return categorized.groupBy("category").agg(F.count(F.lit(1)).alias("messages"),
                                               F.count_distinct("body").alias("distinct_bodies"))


def weekly_trends(categorized: DataFrame, store: DataFrame) -> DataFrame:
    """Messages per ISO week (Monday) of received_at and category; ids missing from the store drop out."""
    j = categorized.where(F.col("id").isNotNull()).select("id", "category").join(
        store.select("id", "received_at"), "id")
    week = utc_week_monday(F.col("received_at"))
    return j.groupBy(week.alias("week"), "category").agg(F.count(F.lit(1)).alias("messages"))
