"""Hashed term features in two forms.

*Vectors*: MLlib ``HashingTF`` (MurmurHash3, seed 42, 2^18 buckets by default) and ``IDF`` produce sparse
vectors for MLlib models. *Long rows* ``(key..., bucket, value)`` come from the same vectors unpacked on
the JVM; they make models and features ordinary tables that joins, aggregates and SQL can use.

IDF is ``ln((N + 1) / (df + 1))`` with no minimum frequency, so an unseen bucket weighs ``ln(N + 1)``.
The IDF table has at most one row per bucket, a bound fixed by the bucket count, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, IDF, IDFModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.text import tokenize

NUM_BUCKETS = 1 << 18


def with_words(df: DataFrame, body: str = "body", out: str = "words") -> DataFrame:
    return df.withColumn(out, tokenize(F.col(body)))


def hashing_tf(words: str = "words", out: str = "tf", num_buckets: int = NUM_BUCKETS) -> HashingTF:
    return HashingTF(inputCol=words, outputCol=out, numFeatures=num_buckets)


def with_term_vector(df: DataFrame, words: str = "words", out: str = "tf",
                     num_buckets: int = NUM_BUCKETS) -> DataFrame:
    return hashing_tf(words, out, num_buckets).transform(df)


def sparse_entries(vector: str) -> Column:
    """Non-zero entries of a sparse MLlib vector column as ``array<struct<bucket int, value double>>``."""
    v = F.unwrap_udt(vector)
    return F.zip_with(v["indices"], v["values"],
                      lambda i, x: F.struct(i.alias("bucket"), x.alias("value")))


def explode_vector(df: DataFrame, vector: str, keep: Sequence[str], value: str = "value") -> DataFrame:
    """Long rows ``(keep..., bucket, value)``, one per non-zero entry; a zero vector gives no rows."""
    e = df.select(*keep, F.explode(sparse_entries(vector)).alias("_e"))
    return e.select(*keep, F.col("_e.bucket").alias("bucket"), F.col("_e.value").alias(value))


def term_counts(docs: DataFrame, keep: Sequence[str], words: str = "words",
                num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """``(keep..., bucket, count)``: tokens of each document per bucket; colliding words add up."""
    v = with_term_vector(docs, words, "_tf", num_buckets)
    out = explode_vector(v, "_tf", keep, "_c")
    return out.withColumn("count", F.col("_c").cast("bigint")).drop("_c")


def idf_table(counts: DataFrame, n_docs: int) -> DataFrame:
    """``(bucket, df, idf)`` for every bucket with df >= 1; ``n_docs`` counts all documents, empty ones too."""
    df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)))


def tfidf_rows(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Each count row weighted by its bucket's idf (unnormalized)."""
    w = counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
    return w.withColumn("weight", F.col("count") * F.col("idf")).drop("idf")


def fit_idf(docs: DataFrame, tf: str = "tf", out: str = "features") -> IDFModel:
    """MLlib IDF with the same smoothing as ``idf_table`` (minDocFreq 0)."""
    return IDF(inputCol=tf, outputCol=out, minDocFreq=0).fit(docs)


def label_index(docs: DataFrame, label: str = "label") -> DataFrame:
    """``(label, n, label_index)``: 0.0 for the most frequent label, ties by label in code point order.

    The table has one row per distinct label, so its ranking window is small.
    """
    counts = docs.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(label).asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def feature_pipeline(body: str = "body", label: str = "label", num_buckets: int = NUM_BUCKETS):
    """The whole featurization as one MLlib ``Pipeline``: tokens (the same expression as ``tokenize``),
    hashed counts, IDF and label indices (most frequent label first, ties alphabetical). Fitting it on a
    corpus and transforming gives ``words``, ``tf``, ``features`` and ``label_index``; the fitted
    ``PipelineModel`` can be saved and reused to featurize new messages the same way."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer, StringIndexer

    words = SQLTransformer(statement=(
        f"SELECT *, CASE WHEN length(lower({body})) > 0 AND length(regexp_replace(lower({body}), "
        f"'[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+\\\\z', '')) = 0 THEN array() "
        f"ELSE split(regexp_replace(lower({body}), '[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+\\\\z', ''), "
        f"'[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]', -1) END AS words FROM __THIS__"))
    return Pipeline(stages=[
        words,
        hashing_tf("words", "tf", num_buckets),
        IDF(inputCol="tf", outputCol="features", minDocFreq=0),
        StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="frequencyDesc"),
    ])
