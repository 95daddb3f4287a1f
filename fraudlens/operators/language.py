"""Telling English from Roman Urdu in Latin-script text with Naive Bayes on character n-grams.

Features are hashed counts of character 1- to 4-grams of the lower-cased text padded with spaces,
which capture spelling patterns ('aa', 'kh', 'th') that separate the two languages even in short texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_BUCKETS = 1 << 16
#: Characters of the longest n-grams.
MAX_N = 4


def padded_text(text: Column) -> Column:
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"\s+", " "), F.lit(" "))


def char_ngrams(text: Column, max_n: int = MAX_N) -> Column:

    def grams(text: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(f"{n}:"), F.substring(text, i, n)))

    # As the element of an array, the padded text is computed once and not again for every n-gram.
    return F.flatten(F.transform(F.array(padded_text(text)), lambda text: F.flatten(F.array(*[grams(text, n) for n in range(1, max_n + 1)]))))


def pipeline(text: str = "text", label: str = "lang") -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="lang_index", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="grams", outputCol="gram_tf", numFeatures=NGRAM_BUCKETS),
        NaiveBayes(featuresCol="gram_tf", labelCol="lang_index", smoothing=1.0, modelType="multinomial",
                   predictionCol="lang_pred", rawPredictionCol="lang_raw", probabilityCol="lang_prob"),
    ])


def fit(samples: DataFrame, text: str = "text", label: str = "lang") -> PipelineModel:
    return pipeline(text, label).fit(samples.withColumn("grams", char_ngrams(F.col(text))))


def _term_hashes(n: int, data: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """The hashes that ``HashingTF`` gives the terms ``"<n>:<gram>"`` (MurmurHash3, seed 42), for n-grams that take ``size``
    bytes of ``data`` from ``start`` on."""
    def mixed(k: np.ndarray) -> np.ndarray:
        k = k * np.uint32(0xCC9E2D51)
        return (k << np.uint32(15) | k >> np.uint32(17)) * np.uint32(0x1B873593)

    prefix, h = b"%d:" % n, np.full(len(start), 42, np.uint32)
    for at in range(0, size + 2, 4):
        k = np.zeros(len(start), np.uint32)
        for i in range(at, min(at + 4, size + 2)):
            k |= (data[start + (i - 2)].astype(np.uint32) if i > 1 else np.uint32(prefix[i])) << np.uint32(8 * (i - at))
        h ^= mixed(k)
        if at + 4 <= size + 2:
            h = (h << np.uint32(13) | h >> np.uint32(19)) * np.uint32(5) + np.uint32(0xE6546B64)
    h ^= np.uint32(size + 2)
    h = (h ^ h >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return h ^ h >> np.uint32(16)


def _scores(texts: pa.StringArray, prior: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The Naive Bayes score of each padded text for each class: its prior and the weights of all n-grams."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]
    # Characters start at all bytes but the later ones of a UTF-8 sequence.
    chars = ends[0] + np.flatnonzero(data[ends[0] :] & 0xC0 != 0x80)
    first = np.searchsorted(chars, ends)
    length = np.diff(first)
    row = np.repeat(np.arange(len(texts)), length)
    place = np.arange(len(chars)) - first[row]
    bounds = np.append(chars, ends[-1])
    scores = np.tile(prior, (len(texts), 1))
    for n in range(1, MAX_N + 1):
        # A text of fewer characters is one n-gram.
        at = np.flatnonzero(place <= np.maximum(length - n, 0)[row])
        start, size = chars[at], bounds[np.minimum(at + n, first[row[at] + 1])] - chars[at]
        for one in np.unique(size):
            same = size == one
            bucket = _term_hashes(n, data, start[same], int(one)) % np.uint32(NGRAM_BUCKETS)
            for c in range(len(prior)):
                scores[:, c] += np.bincount(row[at[same]], weights[c][bucket], len(texts))
    return scores


def predict(model: PipelineModel, docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``lang``, the class that the fitted model gives each text. The n-grams of a batch of texts are hashed and
    weighed together, as one string for each n-gram takes many times as long as reading the text."""
    labels, bayes = pa.array(model.stages[0].labels), model.stages[-1]
    prior, weights = bayes.pi.toArray(), np.ascontiguousarray(bayes.theta.toArray())

    @F.arrow_udf("string")
    def language_of(texts: pa.Array) -> pa.Array:
        return labels.take(pa.array(_scores(texts.cast(pa.string()), prior, weights).argmax(axis=1)))

    return docs.withColumn("lang", language_of(padded_text(F.col(text))))


def holdout_accuracy(samples: DataFrame, side: Column, text: str = "text", label: str = "lang") -> float:
    train = samples.where(side == "train")
    test = samples.where(side == "test").withColumnRenamed(label, "_truth")
    model = fit(train, text, label)
    pred = predict(model, test, text)
    row = pred.agg(F.avg((F.col("lang") == F.col("_truth")).cast("double")).alias("acc")).first()
    return float(row["acc"] or 0.0)
