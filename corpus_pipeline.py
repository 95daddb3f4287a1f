"""From raw documents to token files, in stages that each write their result before the next one reads it.

A run that is interrupted has lost the running stage at most. Every stage but the last returns documents with
all their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fraudlens.llm import phrase_index, quality_rules, queries, shingle_join, source_mixing
from fraudlens.session import job_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return shingle_join.keep_one_of_each(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of the benchmark."""
    return phrase_index.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts documents in the order of training, in which all sources keep their target weights. Documents of small
    sources repeat. The last column tells the order."""
    return source_mixing.mix_documents(docs)


def token_offsets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents as token files in the order of training and lists where each stands in them."""
    return queries.token_offsets_of(docs, docs.columns[-1])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("source mixing", mixed_documents),
    ("token files", token_offsets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the table ``documents`` in ``sf_dir``."""
    folder = job_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
