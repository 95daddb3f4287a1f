"""Naive Bayes scored from the model table with joins must agree with the MLlib-scored predictions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from fraudlens.operators import features, sampling
from fraudlens.plans import classify
from fraudlens.plans.context import Study


def _long_form_scores(spark, d):
    s = Study(spark, d)
    docs = features.with_words(s.labeled_usable.select("id", "body", "label"))
    counts = features.term_counts(docs, ["id"])
    x = features.tfidf_rows(counts, features.idf_table(counts, docs.count()))
    table = classify.naive_bayes_fit(spark, d)
    shared = table.where("bucket IS NULL").select("label", F.col("theta").alias("shared"), "log_prior")
    specific = table.where("bucket IS NOT NULL").select("label", "bucket", "theta")
    test = docs.withColumn("side", sampling.split_side(F.col("id"))).where("side = 'test'").select("id")
    xt = x.join(test, "id")
    total_w = xt.groupBy("id").agg(F.sum("weight").alias("tw"))
    extra = (xt.join(specific, "bucket").join(shared.select("label", "shared"), "label")
             .groupBy("id", "label").agg(F.sum(F.col("weight") * (F.col("theta") - F.col("shared"))).alias("ex")))
    grid = test.join(shared, how="cross").join(total_w, "id", "left").join(extra, ["id", "label"], "left")
    score = (F.col("log_prior") + F.col("shared") * F.coalesce("tw", F.lit(0.0)) + F.coalesce("ex", F.lit(0.0)))
    index = features.label_index(s.labeled_usable).select("label", "label_index")
    ranked = grid.withColumn("score", score).join(index, "label")
    w = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("label_index").asc())
    return ranked.withColumn("r", F.row_number().over(w)).where("r = 1").select("id", "label", "score")


def test_model_table_scores_match_predictions(spark):
    d = data_dir("sf0.01")
    mine = {r.id: (r.label, r.score) for r in _long_form_scores(spark, d).collect()}
    theirs = {r.id: (r.prediction, r.score) for r in classify.naive_bayes_predict(spark, d).collect()}
    assert mine.keys() == theirs.keys()
    disagree = [i for i in mine if mine[i][0] != theirs[i][0]]
    assert len(disagree) == 0
    assert max(abs(mine[i][1] - theirs[i][1]) for i in mine) < 1e-6


def test_idf_on_training_rows_changes_scores(spark):
    d = data_dir("sf0.01")
    a = {r.id: r.score for r in classify._labeled_experiment(spark, d).predictions.select("id", "score").collect()}
    b = {r.id: r.score for r in classify._labeled_experiment(spark, d, idf_on="train").predictions
         .select("id", "score").collect()}
    assert a.keys() == b.keys()
    assert any(abs(a[i] - b[i]) > 1e-9 for i in a)
