"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each takes ``(spark, data_dir)``, runs one operator over a whole table and returns a row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import (impact_search, line_dedup, phrase_index, pseudonyms, quality_classifier, quality_rules,
                           repeated_passages, shingle_join, source_mixing, token_files, url_filters, warc_archive, whitening)
from fraudlens.session import job_dir

TOKENIZER = "byte_bpe_50k.json"
#: Key of the pseudonyms where the environment sets none; good for trials only, as everybody can read it here.
TRIAL_KEY = "trial"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document, and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from good examples and unlabelled text."""
    described = quality_classifier.describe(_table(spark, data_dir, "documents"))
    classifier = quality_classifier.train(described, _table(spark, data_dir, "labels"))
    return quality_classifier.score_documents(described, classifier)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages as WARC records and says how each was stored, read back from the archive."""
    folder = job_dir(spark, "warc")
    warc_archive.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc_archive.describe_records(warc_archive.read_archive(spark, folder))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """When training reads each document, so that sources come in their target proportions throughout."""
    return source_mixing.mixing_plan(_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = phrase_index.overlap_with_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and says where each stands in them, with a checksum of its ids."""
    return token_offsets_of(_table(spark, data_dir, "documents"))


def token_offsets_of(documents: DataFrame, order: str = "doc_id") -> DataFrame:
    """``token_offsets`` of any documents, written in order of the column ``order``."""
    folder = job_dir(documents.sparkSession, "tokens")
    token_files.write_token_files(documents, tokenizer_path(), folder, order)
    read = token_files.read_token_files(documents.sparkSession, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def without_widespread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that many sources share."""
    return line_dedup.remove_widespread_lines(_table(spark, data_dir, "documents"))


def with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with pseudonyms for personal data. The secret key comes from ``PSEUDONYM_KEY``."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents"), os.environ.get("PSEUDONYM_KEY", TRIAL_KEY))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: 85 % of all four-word shingles are shared."""
    return shingle_join.link_documents(_table(spark, data_dir, "documents"), width=4, percent=85)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's address again, by rules first and by its template's quality else."""
    pages = _table(spark, data_dir, "pages")
    return url_filters.judge_urls(pages, url_filters.labels_by_document(pages, _table(spark, data_dir, "labels")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of each embedding."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes as it stands in an earlier one already, and a checksum of the rest."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best, by its terms."""
    index = impact_search.build_index(_table(spark, data_dir, "documents"), job_dir(spark, "impact-index"))
    return impact_search.best_documents(index, _table(spark, data_dir, "benchmark"))
