"""Token-level rewrites with lookup lists: stop words, spelling lexicons and consonant skeletons.

A list has at most the words of a language, so it is sent along with the messages as one value, and each message is
rewritten where it is. Exploding the tokens and gathering them again would sort all tokens of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.text import consonant_skeleton


def remove_words(docs: DataFrame, words: str, stop: DataFrame, key: str = "id") -> DataFrame:
    """Drop every token equal to a word of ``stop`` (column ``word``); order, repeats and '' stay."""
    stop_set = stop.agg(F.collect_set("word").alias("_stop"))
    return (docs.crossJoin(F.broadcast(stop_set))
            .select(key, F.filter(words, lambda token: ~F.array_contains("_stop", token)).alias(words)))


def usable_lexicon(lexicon: DataFrame) -> DataFrame:
    """Lower-cased ``(variant, canonical)``; variants with more than one distinct canonical form are dropped."""
    low = lexicon.select(F.lower("variant").alias("variant"), F.lower("canonical").alias("canonical")).distinct()
    return (low.groupBy("variant").agg(F.count(F.lit(1)).alias("k"), F.min("canonical").alias("canonical"))
            .where(F.col("k") == 1).select("variant", "canonical"))


def standardize(docs: DataFrame, words: str, lexicon: DataFrame, key: str = "id") -> DataFrame:
    """Replace each token equal to a usable lexicon variant by its canonical form, keeping order."""
    entries = F.collect_list(F.struct("variant", "canonical"))
    lookup = usable_lexicon(lexicon).where(F.col("variant").isNotNull()).agg(F.map_from_entries(entries).alias("_forms"))
    return (docs.crossJoin(F.broadcast(lookup))
            .select(key, F.transform(words, lambda token: F.coalesce(F.try_element_at("_forms", token), token)).alias(words)))


def skeleton_canonical(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Per distinct all-letter token: skeleton, occurrences n, and canonical, the most frequent spelling
    sharing its skeleton (ties to the smaller token); a token with an empty skeleton is its own canonical."""
    counts = (tokens.where(F.col(token).rlike(r"^[a-z]+\z"))
              .groupBy(F.col(token).alias("token")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("skeleton", consonant_skeleton(F.col("token"))))
    # A window reads the counts once; joining them with the best of each skeleton would count all tokens twice.
    best = F.first("token").over(Window.partitionBy("skeleton").orderBy(F.desc("n"), "token"))
    return counts.select("token", "skeleton", "n", F.when(F.col("skeleton") == "", F.col("token")).otherwise(best).alias("canonical"))
