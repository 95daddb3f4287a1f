"""Naive Bayes hold-out experiments: featurize a corpus, split it, train, score and measure.

A corpus is a DataFrame of documents with ``id``, ``body`` and ``label`` (other columns ride along).
Tokens, hashed term vectors and label indices are fitted on the whole corpus; the IDF is fitted either on
all documents or on the training documents only. The featurized corpus is checkpointed once, so the
several passes an experiment makes (IDF, class counts, training, scoring) never recompute its sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.operators import features, naive_bayes, sampling
from fraudlens.session import cut_lineage


@dataclass
class Experiment:
    docs: DataFrame          # featurized documents with side, features, label_index
    index: DataFrame         # label index over the setting
    classes: DataFrame       # training classes with class_pos
    model: NaiveBayesModel
    predictions: DataFrame   # test documents with prediction, score, fraud_probability


def featurize(corpus: DataFrame, num_buckets: int = features.NUM_BUCKETS) -> DataFrame:
    docs = features.with_words(corpus)
    return features.with_term_vector(docs, "words", "tf", num_buckets)


def fit_features(corpus: DataFrame, *, idf_on: str = "all", use_idf: bool = True, split_prefix: str = sampling.SPLIT_PREFIX,
                 num_buckets: int = features.NUM_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """The documents with side and features, and the label index. The tokenized, hashed corpus is checkpointed once; the
    label index, IDF, class counts, training and scoring passes all read that instead of rebuilding it from its sources.
    """
    keep = [c for c in corpus.columns if c != "body"] + ["body"]
    docs = cut_lineage(featurize(corpus.select(*keep), num_buckets)
                       .withColumn("side", sampling.split_side(F.col("id"), split_prefix))
                       .drop("words"))
    index = cut_lineage(features.label_index(docs))
    if use_idf:
        fit_rows = docs if idf_on == "all" else docs.where(F.col("side") == "train")
        idf_model = features.fit_idf(fit_rows, "tf", "features")
        return idf_model.transform(docs).drop("tf"), index
    return docs.withColumnRenamed("tf", "features"), index


def run(corpus: DataFrame, *, balance: bool = False, balance_tie_break: Sequence[Column | str] = (), smoothing: float = 1.0,
        fitted: tuple[DataFrame, DataFrame] | None = None, **features_of) -> Experiment:
    """Train on the training side and score the test side.

    ``idf_on`` is 'all' (IDF fitted on every corpus document, before balancing) or 'train'.
    ``balance`` reduces the corpus by ``sampling.balance_classes`` after features are fitted.
    ``fitted`` is what ``fit_features`` returned for ``corpus``, where several experiments share it; without it,
    features are fitted here, with the options of ``fit_features``.
    """
    docs, index = fitted or fit_features(corpus, **features_of)
    if balance:
        docs = cut_lineage(sampling.balance_classes(docs, tie_break=balance_tie_break))
    docs = docs.join(F.broadcast(index.select("label", "label_index")), "label")
    train = docs.where(F.col("side") == "train")
    classes = cut_lineage(naive_bayes.training_classes(train, index))
    train = train.join(F.broadcast(classes.select("label", "class_pos")), "label")
    model = naive_bayes.fit_model(train, "features", "class_pos", smoothing)
    test = docs.where(F.col("side") == "test")
    pred = naive_bayes.predict(model, test, classes)
    return Experiment(docs, index, classes, model, pred)


def train_all(corpus: DataFrame, smoothing: float = 1.0, num_buckets: int = features.NUM_BUCKETS):
    """Fit IDF, label index and Naive Bayes on every document (no split); returns (idf, classes, model)."""
    docs = cut_lineage(featurize(corpus, num_buckets).drop("words", "body"))
    index = features.label_index(docs)
    idf_model = features.fit_idf(docs, "tf", "features")
    docs = idf_model.transform(docs)
    classes = cut_lineage(naive_bayes.training_classes(docs, index))
    train = docs.join(F.broadcast(classes.select("label", "class_pos")), "label")
    model = naive_bayes.fit_model(train, "features", "class_pos", smoothing)
    return idf_model, classes, model


def score(docs: DataFrame, idf_model, classes: DataFrame, model: NaiveBayesModel,
          num_buckets: int = features.NUM_BUCKETS) -> DataFrame:
    """Score new documents with a model from ``train_all``."""
    return naive_bayes.predict(model, idf_model.transform(featurize(docs, num_buckets)), classes)
