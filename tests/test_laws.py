"""Laws of the approximate, clustering and sampling jobs, checked on sf0.01 against exact computations."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fraudlens.operators import sampling
from fraudlens.plans import cluster_jobs, reports, text_jobs
from fraudlens.plans.context import Study


def test_kmeans_is_converged(spark):
    d = data_dir("sf0.01")
    s = Study(spark, d)
    vectors = cluster_jobs.labeled_vectors(s)
    from fraudlens.operators import kmeans

    model = kmeans.fit(vectors, 3)
    rows, centers = cluster_jobs._fit_rows(spark, vectors, model)
    points = cluster_jobs.vector_rows(vectors)
    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("m"))
    means = (points.join(rows.select("id", "cluster"), "id").groupBy("cluster", "bucket")
             .agg(F.sum("value").alias("s")).join(sizes, "cluster")
             .select("cluster", "bucket", (F.col("s") / F.col("m")).alias("mean")))
    diff = (means.join(centers, ["cluster", "bucket"], "full")
            .select("cluster", (F.coalesce("mean", F.lit(0.0)) - F.coalesce("value", F.lit(0.0))).alias("d"))
            .groupBy("cluster").agg(F.sqrt(F.sum(F.col("d") * F.col("d"))).alias("dist")))
    assert all(r.dist <= 1e-4 for r in diff.collect())
    total = rows.agg(F.sum("sq_distance")).first()[0]
    assert total == pytest.approx(model.summary.trainingCost, rel=1e-6)


def test_distance_law(spark):
    d = data_dir("sf0.01")
    cost = cluster_jobs.kmeans_cost(spark, d).first()
    dist = cluster_jobs.distance_to_center(spark, d).agg(F.sum(F.col("distance") ** 2)).first()[0]
    assert cost.centers == 3
    assert dist == pytest.approx(cost.cost, rel=1e-9)


def test_approx_distinct_senders_within_bounds(spark):
    d = data_dir("sf0.01")
    s = Study(spark, d)
    exact = {r.day: r.n for r in s.store.where("creator IS NOT NULL")
             .groupBy(F.to_date("received_at").alias("day")).agg(F.count_distinct("creator").alias("n")).collect()}
    est = {r.day: r.senders for r in text_jobs.approx_distinct_senders_per_day(spark, d).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_within_bounds(spark):
    d = data_dir("sf0.01")
    lengths = {}
    for r in Study(spark, d).labeled_usable.select("label", F.length("body").alias("n")).collect():
        lengths.setdefault(r.label, []).append(r.n)
    for r in reports.approx_body_length_quantiles(spark, d).collect():
        xs = lengths[r.label]
        assert r.messages == len(xs)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in xs
            assert sum(x <= v for x in xs) / len(xs) >= q - 0.01
            assert sum(x < v for x in xs) / len(xs) <= q + 0.01


def test_top_senders_within_bounds(spark):
    d = data_dir("sf0.01")
    counts = {r.creator: r.n for r in Study(spark, d).store.where("creator IS NOT NULL")
              .groupBy("creator").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = text_jobs.approx_top_senders(spark, d).collect()
    assert len({r.creator for r in got}) == len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.estimate - counts[r.creator]) <= 0.001 * total
    listed = {r.creator for r in got}
    assert all(c in listed for c, n in counts.items() if n > 0.02 * total)


def test_split_and_sample_ignore_partitioning(spark):
    d = data_dir("sf0.01")
    df = Study(spark, d).labeled_usable.select("id", "label")
    a = {tuple(r) for r in sampling.train_test_split(df.repartition(1)).collect()}
    b = {tuple(r) for r in sampling.train_test_split(df.repartition(7, "label")).collect()}
    assert a == b
    s1 = {r.id for r in sampling.sample_to_size(df.repartition(3), 500).collect()}
    s2 = {r.id for r in sampling.sample_to_size(df.repartition(11), 500).collect()}
    assert s1 == s2 and len(s1) == 500


def test_language_bar(spark):
    from fraudlens.operators import language

    samples = Study(spark, data_dir("sf0.01")).raw("language_samples").where("lang IS NOT NULL")
    acc = language.holdout_accuracy(samples, sampling.split_side(F.col("sample_id"), "lang:"))
    assert acc >= 0.9 and not math.isnan(acc)


def test_days_are_utc_whatever_the_session_zone(spark):
    d = data_dir("sf0.01")
    out = {}
    for tz in ["UTC", "America/New_York"]:
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            out[tz] = (sorted(map(tuple, text_jobs.approx_distinct_senders_per_day(spark, d).collect())),
                       sorted(map(tuple, text_jobs.scam_category_trends(spark, d).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out["UTC"] == out["America/New_York"]


def test_kmeans_jobs_agree_whatever_the_shuffle_partitions(spark):
    folder = data_dir("sf0.001")
    want = {(r.cluster, r.bucket): r.value for r in cluster_jobs.kmeans_centers(spark, folder).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {(r.cluster, r.bucket): r.value for r in cluster_jobs.kmeans_model_round_trip(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_language_scores_equal_those_of_the_fitted_pipeline(spark):
    from fraudlens.operators import language

    # Made-up texts: both languages, an empty one, and characters of one to four bytes.
    texts = ["where are you", "kya haal hai", "", "a", " ok\t ok ", "café 😊 naïve", "کیا haal", "Aap KAHAN hain? 😊😊", "see you at 5 pm"]
    rows = [(i, t, "en" if i % 3 else "roman_urdu") for i, t in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language.fit(docs)
    plain = model.transform(docs.withColumn("grams", language.char_ngrams(docs.text))).select("id", "lang_raw").collect()
    want = {r.id: r.lang_raw.toArray() for r in plain}
    bayes = model.stages[-1]
    padded = [r.p for r in docs.select("id", language.padded_text(docs.text).alias("p")).orderBy("id").collect()]
    got = language._scores(pa.array(padded), bayes.pi.toArray(), bayes.theta.toArray())
    assert all(got[i] == pytest.approx(want[i], rel=1e-12) for i in want)
    labels = model.stages[0].labels
    assert {r.id: r.lang for r in language.predict(model, docs.drop("lang")).collect()} == {i: labels[int(v.argmax())] for i, v in want.items()}
