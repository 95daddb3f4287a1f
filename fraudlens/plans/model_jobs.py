"""Further models: language separation of Latin-script messages and logistic regression on TF-IDF."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.text import writing_system
from fraudlens.operators import experiments, features, language, metrics, naive_bayes, sampling
from fraudlens.plans.context import Study
from fraudlens.session import cut_lineage, job_dir

QUALITY_BAR = 0.9
#: Partitions that a model with a weight for each bucket is trained on at most.
TRAINING_PARTITIONS = 8


def language_split(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Label each Latin-script message 'en' or 'roman_urdu'. The classifier must first reach 90% accuracy
    on held-out samples; the model trained on all samples is saved, then applied."""
    s = Study(spark, data_dir)
    samples = s.raw("language_samples").where(F.col("lang").isNotNull()).select("sample_id", "text", "lang")
    side = sampling.split_side(F.col("sample_id"), "lang:")
    acc = language.holdout_accuracy(samples, side)
    if acc < QUALITY_BAR:
        raise RuntimeError(f"language classifier held-out accuracy {acc:.3f} is below {QUALITY_BAR}")
    model = language.fit(samples)
    model.write().overwrite().save(model_dir or job_dir(spark, "language_model"))
    targets = (s.store.where(F.col("body").isNotNull() & (writing_system(F.col("body")) == "latin"))
               .select("id", F.col("body").alias("text")))
    return language.predict(model, targets).select("id", "lang")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression on TF-IDF of the labeled corpus (IDF on all rows, the hash split of
    the Naive Bayes experiments), reported in the same metrics table."""
    docs = experiments.featurize(Study(spark, data_dir).labeled_usable.select("id", "body", "label")).drop("words", "body")
    docs = cut_lineage(docs.withColumn("side", sampling.split_side(F.col("id"))))
    index = cut_lineage(features.label_index(docs))
    docs = features.fit_idf(docs, "tf", "features").transform(docs).drop("tf")
    docs = docs.join(F.broadcast(index.select("label", "label_index")), "label")
    train = docs.where(F.col("side") == "train")
    classes = cut_lineage(naive_bayes.training_classes(train, index))
    train = train.join(F.broadcast(classes.select("label", "class_pos")), "label")
    lr = LogisticRegression(featuresCol="features", labelCol="class_pos", family="multinomial",
                            maxIter=100, regParam=0.01, elasticNetParam=0.0)
    # Every pass sends a gradient of all buckets and classes from each partition, so their number must not grow with the corpus.
    model = lr.fit(train.coalesce(TRAINING_PARTITIONS))
    order = [r.label for r in classes.orderBy("class_pos").select("label").collect()]
    names = F.array(*[F.lit(x) for x in order])
    pred = (model.transform(docs.where(F.col("side") == "test"))
            .withColumn("prediction", names[F.col("prediction").cast("int")]))
    return metrics.metrics_table(pred)
