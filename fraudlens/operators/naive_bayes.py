"""Multinomial Naive Bayes over hashed term weights.

The model in table form (``fit_table``) is one row per class and bucket with a positive weight sum,
plus one row per class with a NULL bucket holding the theta shared by all its other buckets:

    log_prior[c] = ln((n[c] + a) / (n + C a))
    theta[c, j]  = ln((S[c, j] + a) / (sum_j S[c, j] + B a))

It is bounded by classes x buckets rows. Scoring uses MLlib's ``NaiveBayes`` with the same smoothing on the
same vectors: its model is broadcast inside ``transform``, so scoring is a narrow, shuffle-free map.
Classes are numbered 0..C-1 in label-index order over the training rows only, so a label absent from
training is never predicted, and a score tie goes to the class with the lower label index.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.features import NUM_BUCKETS


def training_classes(train: DataFrame, index: DataFrame, label: str = "label") -> DataFrame:
    """``(label, label_index, class_pos, n)``: classes present in ``train``, numbered by label index."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("label_index")
    return (counts.join(index.select(label, "label_index"), label)
            .withColumn("class_pos", (F.row_number().over(w) - 1).cast("double")))


def fit_table(train_weights: DataFrame, classes: DataFrame, smoothing: float = 1.0,
              num_buckets: int = NUM_BUCKETS, value: str = "weight", label: str = "label") -> DataFrame:
    """Model table from long training rows ``(label, bucket, value)`` and the class table."""
    a = float(smoothing)
    s = (train_weights.groupBy(label, "bucket").agg(F.sum(value).alias("S")).where(F.col("S") > 0))
    totals = s.groupBy(label).agg(F.sum("S").alias("total"))
    everyone = Window.partitionBy()
    prior = (classes.select(label, "n")
             .withColumn("n_all", F.sum("n").over(everyone))
             .withColumn("C", F.count(F.lit(1)).over(everyone))
             .select(label, F.log((F.col("n") + a) / (F.col("n_all") + F.col("C") * a)).alias("log_prior")))
    denom = (prior.join(totals, label, "left")
             .select(label, "log_prior",
                     F.log(F.coalesce("total", F.lit(0.0)) + num_buckets * a).alias("log_denom")))
    per_bucket = (s.join(denom, label)
                  .select(label, F.col("bucket").cast("int"),
                          (F.log(F.col("S") + a) - F.col("log_denom")).alias("theta"), "log_prior"))
    shared = denom.select(label, F.lit(None).cast("int").alias("bucket"),
                          (F.lit(math.log(a)) - F.col("log_denom")).alias("theta"), "log_prior")
    return per_bucket.unionByName(shared)


def fit_model(train: DataFrame, features: str = "features", class_col: str = "class_pos",
              smoothing: float = 1.0, weight: str | None = None) -> NaiveBayesModel:
    nb = NaiveBayes(featuresCol=features, labelCol=class_col, smoothing=smoothing, modelType="multinomial")
    if weight:
        nb = nb.setWeightCol(weight)
    return nb.fit(train)


def predict(model: NaiveBayesModel, docs: DataFrame, classes: DataFrame, positive: str = "FRAUD",
            label: str = "label") -> DataFrame:
    """Add ``prediction`` (a class label), ``score`` (the best class score) and ``fraud_probability``
    (softmax of the class scores at ``positive``; NULL when ``positive`` is not a class).

    ``classes`` is the small table of training classes; its label order is read once on the driver.
    """
    order = [r[label] for r in classes.orderBy("class_pos").select(label).collect()]
    names = F.array(*[F.lit(x) for x in order])
    scored = model.setPredictionCol("_pos").setRawPredictionCol("_raw").setProbabilityCol("_prob").transform(docs)
    raw = vector_to_array("_raw")
    prob = vector_to_array("_prob")
    fraud = F.lit(None).cast("double")
    if positive in order:
        fraud = prob[order.index(positive)]
    return (scored.withColumn("prediction", names[F.col("_pos").cast("int")])
            .withColumn("score", F.array_max(raw))
            .withColumn("fraud_probability", fraud)
            .drop("_pos", "_raw", "_prob"))
