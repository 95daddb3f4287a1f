"""Removes lines that many sites share, such as licences, menus and notices.

How widely a line is spread is the number of distinct sites that hold it. Sketches (HyperLogLog) of the sites
of each line merge by aggregation, so a line that stands everywhere costs no more than any other. A sketch is
off by a few per cent; where that could decide, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage

MIN_SITES = 5
#: Shorter lines may be ordinary phrases as well as menu entries. They have to stand on ``SHORT_FACTOR`` times as many sites.
SHORT_CHARS, SHORT_FACTOR = 20, 4
#: The sketches have 2 to this power registers.
SKETCH_BITS = 10
#: Relative error that an estimate exceeds about once in a million lines.
MAX_ERROR = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _key(line: Column) -> Column:
    """Tells lines apart by two independent hashes, as one of 64 bits would meet by chance in a large corpus."""
    return F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b"), (F.length(F.trim(line)) < SHORT_CHARS).alias("short"))


def _lines(text: str = "text") -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")


def widespread_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines that stand on at least ``min_sites`` sites (``source``), or several times as many for short
    lines. Rows without a source count as one site. Blank lines are no lines."""
    site = F.xxhash64(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    # A site counts once for a line, so that a line on every page has no more rows than there are sites.
    lines = cut_lineage(documents.select(site.alias("site"), F.explode(F.transform(_lines(), _key)).alias("key")).distinct())
    # Nearly all lines stand on one site only. They go first, by a plain comparison.
    several = lines.groupBy("key").agg(F.min("site").alias("a"), F.max("site").alias("b")).filter("a < b").select("key")
    shared = cut_lineage(lines.join(cut_lineage(several), "key", "left_semi"))
    spread = shared.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    least = F.when(F.col("key.short"), SHORT_FACTOR * min_sites).otherwise(min_sites)
    spread = cut_lineage(spread.filter(F.col("sites") >= least * (1 - MAX_ERROR)))
    sure = F.col("sites") > least * (1 + MAX_ERROR)
    near = shared.join(spread.filter(~sure), "key", "left_semi").groupBy("key").count()
    return spread.filter(sure).select("key").union(near.filter(F.col("count") >= least).select("key"))


def remove_widespread_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``doc_id``, ``text`` without widespread lines, and ``n_removed`` for every document.

    All other lines stay as they are and in order. A null text stays null. Repeated rows are treated alike.
    """
    widespread = cut_lineage(widespread_lines(documents, min_sites))
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("t"))
    held = texts.select("t", F.explode(F.array_distinct(F.transform(_lines(), _key))).alias("key"))
    removed = cut_lineage(held.join(widespread, "key", "left_semi").groupBy("t").agg(F.collect_set("key").alias("gone")))
    lines = F.split("text", "\n")
    stays = lambda line: ~F.array_contains("gone", _key(line))
    kept = F.filter(lines, stays)
    joined = texts.join(removed, "t", "left")
    return joined.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                         F.when(F.col("gone").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias("n_removed"))
