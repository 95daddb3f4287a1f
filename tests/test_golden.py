"""Small hand-made cases with known answers for tokens, hashes, TF-IDF, Naive Bayes, metrics and k-means."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F
from fraudlens.functions.hashing import keyed_hash
from fraudlens.functions.text import tokenize
from fraudlens.operators import experiments, features, kmeans, metrics, naive_bayes

TOKEN_CASES = [
    ("Win CASH now!", ["win", "cash", "now!"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc", ["a", "b", "c"]),
    ("a\r\nb", ["a", "", "b"]),
    ("a\xa0b", ["a\xa0b"]),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(TOKEN_CASES)], "i int, b string")
    got = {r.i: r.w for r in df.select("i", tokenize(F.col("b")).alias("w")).collect()}
    for i, (_, words) in enumerate(TOKEN_CASES):
        assert got[i] == words, TOKEN_CASES[i]


def test_portable_hash(spark):
    assert spark.range(1).select(keyed_hash("11:", F.lit(7))).first()[0] == 1938757134


SIX = [(1, "see you now", "OK"), (2, "see you", "OK"), (3, "call you", "OK"),
       (4, "win cash cash", "FRAUD"), (5, "win prize", "FRAUD"), (6, "sale now", "SPAM")]


def test_tfidf_and_naive_bayes_scores(spark):
    docs = spark.createDataFrame(SIX, "id long, body string, label string")
    fdocs = experiments.featurize(docs)
    idx = {r.label: r.label_index for r in features.label_index(fdocs).collect()}
    assert idx == {"OK": 0.0, "FRAUD": 1.0, "SPAM": 2.0}
    counts = features.term_counts(features.with_words(docs), ["id"])
    idf = {r.bucket: r.idf for r in features.idf_table(counts, 6).collect()}
    htf = HashingTF(numFeatures=1 << 18)
    assert idf[htf.indexOf("you")] == pytest.approx(0.559616, abs=1e-6)
    assert idf[htf.indexOf("win")] == pytest.approx(0.847298, abs=1e-6)
    assert idf[htf.indexOf("cash")] == pytest.approx(1.252763, abs=1e-6)

    idf_model, classes, model = experiments.train_all(docs)
    probe = spark.createDataFrame([(11, "win cash"), (12, "sale"), (13, "see you"), (14, "zzz")],
                                  "id long, body string")
    got = {r.id: (r.prediction, r.score) for r in experiments.score(probe, idf_model, classes, model).collect()}
    assert got[11][0] == "FRAUD" and got[11][1] == pytest.approx(-24.889104, abs=1e-5)
    assert got[12][0] == "SPAM" and got[12][1] == pytest.approx(-16.116931, abs=1e-5)
    assert got[13][0] == "OK" and got[13][1] == pytest.approx(-16.973207, abs=1e-5)
    assert got[14][0] == "OK" and got[14][1] == pytest.approx(-25.089409, abs=1e-5)

    # The model table gives the same priors, and its thetas reproduce the scores.
    weights = features.tfidf_rows(counts, features.idf_table(counts, 6)).join(docs.select("id", "label"), "id")
    table = naive_bayes.fit_table(weights.select("label", "bucket", "weight"),
                                  naive_bayes.training_classes(docs, features.label_index(docs)))
    priors = {r.label: r.log_prior for r in table.where("bucket IS NULL").collect()}
    assert priors["OK"] == pytest.approx(-0.810930, abs=1e-6)
    assert priors["FRAUD"] == pytest.approx(-1.098612, abs=1e-6)
    assert priors["SPAM"] == pytest.approx(-1.504077, abs=1e-6)
    theta = {(r.label, r.bucket): r.theta for r in table.collect()}
    win, cash = htf.indexOf("win"), htf.indexOf("cash")
    w_idf, c_idf = idf[win], idf[cash]
    score = priors["FRAUD"] + w_idf * theta[("FRAUD", win)] + c_idf * theta[("FRAUD", cash)]
    assert score == pytest.approx(-24.889104, abs=1e-5)


def test_metrics_cases(spark):
    conf = [("0", "0", 4), ("0", "1", 1), ("1", "0", 1), ("1", "1", 2), ("2", "0", 1), ("2", "1", 1)]
    pred = spark.createDataFrame([(t, p) for t, p, n in conf for _ in range(n)], "label string, prediction string")
    table = {(r.scope, r.label): r for r in metrics.metrics_table(pred).collect()}
    assert table[("overall", None)].precision == pytest.approx(0.6)
    c0, c1, c2 = table[("class", "0")], table[("class", "1")], table[("class", "2")]
    assert (c0.precision, c0.recall, c0.f1, c0.fpr) == pytest.approx((0.666667, 0.8, 0.727273, 0.4), abs=1e-6)
    assert (c1.precision, c1.recall, c1.f1, c1.fpr) == pytest.approx((0.5, 0.666667, 0.571429, 0.285714), abs=1e-6)
    assert (c2.precision, c2.recall, c2.f1, c2.fpr) == (0.0, 0.0, 0.0, 0.0)
    w = table[("weighted", None)]
    assert (w.precision, w.recall, w.f1, w.f05, w.fpr) == pytest.approx(
        (0.483333, 0.6, 0.535065, 0.502722, 0.285714), abs=1e-6)


def test_one_class_fpr_is_nan(spark):
    pred = spark.createDataFrame([("a", "a"), ("a", "a")], "label string, prediction string")
    row = metrics.class_metrics(metrics.confusion_counts(pred)).first()
    assert math.isnan(row.fpr)


def test_kmeans_four_points(spark):
    from pyspark.ml.linalg import Vectors

    pts = [(1, Vectors.dense([0.0, 0.0])), (2, Vectors.dense([0.0, 2.0])),
           (3, Vectors.dense([10.0, 0.0])), (4, Vectors.dense([10.0, 2.0]))]
    df = spark.createDataFrame(pts, ["id", "features"])
    model = kmeans.fit(df, 2)
    centers = sorted(tuple(c) for c in model.clusterCenters())
    assert centers == [(0.0, 1.0), (10.0, 1.0)]
    assert model.summary.trainingCost == pytest.approx(4.0)
    # Distances to the same centers from sparse vectors, plus (0, 4): distance 3.
    from pyspark.ml.linalg import SparseVector

    vecs = [(1, SparseVector(2, {1: 0.0})), (2, SparseVector(2, {1: 2.0})), (4, SparseVector(2, {0: 10.0, 1: 2.0})),
            (5, SparseVector(2, {1: 4.0})), (6, SparseVector(2, {}))]
    points = spark.createDataFrame(vecs, ["id", "features"])
    cent = spark.createDataFrame([("a", 1, 1.0), ("b", 0, 10.0), ("b", 1, 1.0)], "center string, bucket int, value double")
    near = {r.id: (r.center, r.sq_distance) for r in kmeans.nearest_center(points, cent, ["a", "b"]).collect()}
    assert near[1] == ("a", pytest.approx(1.0)) and near[4] == ("b", pytest.approx(1.0))
    assert near[5] == ("a", pytest.approx(9.0)) and near[6] == ("a", pytest.approx(1.0))


def test_feature_pipeline_matches_long_form(spark):
    from pyspark.ml.functions import vector_to_array

    docs = spark.createDataFrame(SIX + [(7, "", "OK"), (8, "   ", "SPAM"), (9, "A  b ", "FRAUD")],
                                 "id long, body string, label string")
    model = features.feature_pipeline().fit(docs)
    out = model.transform(docs)
    expected_words = {r.id: r.w for r in docs.select("id", tokenize(F.col("body")).alias("w")).collect()}
    assert {r.id: r.words for r in out.collect()} == expected_words
    idx = {r.label: r.label_index for r in features.label_index(docs).collect()}
    assert {r.label: r.label_index for r in out.select("label", "label_index").distinct().collect()} == idx
    counts = features.term_counts(features.with_words(docs), ["id"])
    long = {(r.id, r.bucket): r.weight for r in
            features.tfidf_rows(counts, features.idf_table(counts, docs.count())).collect()}
    rows = features.explode_vector(out, "features", ["id"], "weight").collect()
    assert {(r.id, r.bucket): pytest.approx(r.weight) for r in rows} == long
