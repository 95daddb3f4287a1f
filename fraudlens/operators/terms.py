"""Term statistics over labeled messages: most common tokens per label and fraud-discriminating tokens.

Document frequencies come from distinct (message, token) pairs aggregated per (label, token); the
top-k per label is a ranking inside each label over its distinct tokens, not over messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.ranking import top_k_per_group


def doc_tokens(docs: DataFrame, words: str = "words") -> DataFrame:
    """Distinct non-empty tokens of each message: ``(id, label, token)``."""
    return docs.select("id", "label", F.explode(F.array_distinct(words)).alias("token")).where(F.col("token") != "")


def top_terms_per_label(docs: DataFrame, k: int = 20) -> DataFrame:
    per = doc_tokens(docs).groupBy("label", "token").agg(F.count(F.lit(1)).alias("docs"))
    top = top_k_per_group(per, ["label"], [F.col("docs").desc(), F.col("token").asc()], k, ["token"])
    return top.select("label", F.col("rank").cast("int"), "token", "docs")


def discriminative_terms(docs: DataFrame, positive: str = "FRAUD", negative: str = "OK",
                         min_docs: int = 5, k: int = 50) -> DataFrame:
    """Tokens ranked by smoothed log odds of appearing in ``positive`` versus ``negative`` messages."""
    two = docs.where(F.col("label").isin(positive, negative))
    sizes = two.groupBy().agg(F.count_if(F.col("label") == positive).alias("NF"),
                              F.count_if(F.col("label") == negative).alias("NO")).first()
    nf, no = int(sizes["NF"] or 0), int(sizes["NO"] or 0)
    per = doc_tokens(two).groupBy("token").agg(
        F.count_if(F.col("label") == positive).alias("fraud_docs"),
        F.count_if(F.col("label") == negative).alias("ok_docs"))
    scored = (per.where(F.col("fraud_docs") + F.col("ok_docs") >= min_docs)
              .withColumn("log_odds", F.log((F.col("fraud_docs") + 1.0) / (nf + 2.0))
                          - F.log((F.col("ok_docs") + 1.0) / (no + 2.0))))
    top = scored.orderBy(F.col("log_odds").desc(), F.col("token").asc()).limit(k)
    w = Window.orderBy(F.col("log_odds").desc(), F.col("token").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token", "fraud_docs", "ok_docs", "log_odds")
