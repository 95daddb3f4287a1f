"""What jobs send and write must not grow faster than the messages."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression

from conftest import data_dir
from fraudlens.operators import experiments, similarity
from fraudlens.plans import classify, cluster_jobs, model_jobs, reports
from fraudlens.plans.context import Study


class Reached(Exception):
    """Ends a job at the step that a test looks at."""


def test_regression_trains_on_few_partitions(spark, monkeypatch):
    def fit(_, train):
        assert train.rdd.getNumPartitions() <= 8
        raise Reached

    monkeypatch.setattr(LogisticRegression, "fit", fit)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "20")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        with pytest.raises(Reached):
            model_jobs.logistic_regression(spark, data_dir("sf0.001"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_large_tables_get_few_kmeans_partitions():
    assert [cluster_jobs.layout_parts(n) for n in (0, 26_000, 260_000)] == [1, 17, 51]
    assert cluster_jobs.layout_parts(160_000_000) < 100


def test_study_joins_messages_with_threads_once(spark, monkeypatch, capsys):
    def run(corpus, **_):
        corpus.explain()
        raise Reached

    monkeypatch.setattr(experiments, "run", run)
    with pytest.raises(Reached):
        classify.fraud_study_run(spark, data_dir("sf0.001"))
    assert "Join" not in capsys.readouterr().out


def test_scoring_joins_messages_with_threads_once(spark, monkeypatch, capsys):
    def score(rows, *_):
        rows.explain()
        raise Reached

    monkeypatch.setattr(experiments, "score", score)
    with pytest.raises(Reached):
        classify.score_new_messages(spark, data_dir("sf0.001"))
    assert "Join" not in capsys.readouterr().out


def test_only_cosines_of_arriving_messages_are_shuffled(spark, capsys):
    # Made-up messages; the last has no text.
    rows = [(1, "win a prize"), (2, "win a prize"), (3, "WIN a prize"), (4, "see you"), (5, "")]
    docs = spark.createDataFrame(rows, "id long, body string")
    match = similarity.probe_matcher(docs, docs.where("id in (1, 2)").select("id"))
    found = match(spark.createDataFrame([*rows, (6, None)], docs.schema))
    found.explain()
    # One join drops the probes and one meets them on their terms; norms and weights need none.
    assert capsys.readouterr().out.count("Join") == 2
    assert [(r.id, r.probe_id, round(r.cosine, 9)) for r in found.collect()] == [(3, 1, 1.0)]


def test_study_builds_the_features_of_each_corpus_once(spark, monkeypatch):
    built, featurize = [], experiments.featurize
    monkeypatch.setattr(experiments, "featurize", lambda corpus, *a: built.append(corpus.columns) or featurize(corpus, *a))
    names = {r.experiment for r in classify.fraud_study_run(spark, data_dir("sf0.001")).collect()}
    assert len(built) == 2
    assert names == {"experiment_curated", "experiment_labeled_balanced", "experiment_curated_balanced"}


def test_corpus_counts_read_each_source_once(spark, capsys):
    study = Study(spark, data_dir("sf0.001"))
    counts = reports.corpus_stage_counts(study)
    counts.explain()
    plan = capsys.readouterr().out
    assert [plan.count(f"/{name}.parquet]") for name in ("sms_messages", "verified_frauds", "user_lines")] == [1, 1, 1]
    assert sorted(counts.collect()) == sorted(reports.corpus_stage_counts(study, study.labeled).collect())
