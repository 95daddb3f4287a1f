"""Classifier jobs: sampling and splits, Naive Bayes features, model, predictions, metrics, experiments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import experiments, features, metrics, naive_bayes, sampling
from fraudlens.plans.context import Study
from fraudlens.session import cut_lineage, job_dir, release, stored


# ---- sampling and splits ----------------------------------------------------------------------------

def sample_to_size(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    df = Study(spark, data_dir).labeled_usable.select("id", "label")
    return sampling.sample_to_size(df, n).select("id", "label", "h")


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = Study(spark, data_dir).labeled_usable.select("id", "label")
    return sampling.balance_classes(df).select("id", "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = Study(spark, data_dir).labeled_usable.select("id", "label")
    return sampling.train_test_split(df)


# ---- features ------------------------------------------------------------------------------------------

def _labeled_counts(s: Study) -> tuple[DataFrame, DataFrame]:
    """The labeled documents with their tokens (checkpointed once, so counting documents and hashing
    terms read it instead of rebuilding the corpus) and their hashed term counts."""
    docs = cut_lineage(features.with_words(s.labeled_usable.select("id", "label", "body")).drop("body"))
    return docs, features.term_counts(docs, ["id"])


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labeled_counts(Study(spark, data_dir))[1]


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, counts = _labeled_counts(Study(spark, data_dir))
    return features.idf_table(counts, docs.count())


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, counts = _labeled_counts(Study(spark, data_dir))
    return features.tfidf_rows(counts, features.idf_table(counts, docs.count())).select("id", "bucket", "weight")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.label_index(Study(spark, data_dir).labeled_usable)


def curated_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tokens, TF-IDF and label indices fitted on the curated documents; the IDF and label tables are
    saved for reuse. One row per document copy and occupied bucket."""
    docs = cut_lineage(experiments.featurize(Study(spark, data_dir).curated_usable
                                             .select("origin", "id", "body", "label")).drop("words", "body"))
    n_docs = docs.count()
    counts = features.explode_vector(docs, "tf", ["origin", "id", "label"], "count")
    idf = features.idf_table(counts, n_docs)
    index = features.label_index(docs)
    out = out_dir or job_dir(spark, "curated_features")
    idf.write.mode("overwrite").parquet(f"{out}/idf")
    index.write.mode("overwrite").parquet(f"{out}/label_index")
    idf = spark.read.parquet(f"{out}/idf")
    index = spark.read.parquet(f"{out}/label_index")
    w = counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
    return (w.join(F.broadcast(index.select("label", "label_index")), "label")
            .select("origin", "id", "label", "label_index", F.col("bucket").cast("int"),
                    (F.col("count") * F.col("idf")).alias("weight")))


# ---- Naive Bayes on the labeled corpus -------------------------------------------------------------------

def _labeled_experiment(spark: SparkSession, data_dir: str, **kw) -> experiments.Experiment:
    return experiments.run(Study(spark, data_dir).labeled_usable.select("id", "body", "label"), **kw)


def naive_bayes_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model table of Naive Bayes on TF-IDF (IDF over all labeled rows) of the training rows; written."""
    docs, counts = _labeled_counts(Study(spark, data_dir))
    idf = features.idf_table(counts, docs.count())
    docs = docs.withColumn("side", sampling.split_side(F.col("id")))
    train_docs = docs.where(F.col("side") == "train").select("id", "label")
    weights = (features.tfidf_rows(counts, idf)
               .join(train_docs, "id").select("label", "bucket", "weight"))
    classes = naive_bayes.training_classes(train_docs, features.label_index(docs))
    table = naive_bayes.fit_table(weights, classes)
    out = out_dir or job_dir(spark, "naive_bayes_model")
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labeled_experiment(spark, data_dir).predictions.select("id", "label", "prediction", "score")


def prediction_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = _labeled_experiment(spark, data_dir).predictions
    return pred.select("id", "body", "label", "label_index", "prediction",
                       (F.col("prediction") == F.col("label")).alias("correct"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_labeled_experiment(spark, data_dir).predictions)


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.overall_metrics(metrics.confusion_counts(_labeled_experiment(spark, data_dir).predictions))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _labeled_experiment(spark, data_dir)
    m = metrics.class_metrics(metrics.confusion_counts(e.predictions))
    return (m.join(F.broadcast(e.index.select("label", "label_index")), "label", "left")
            .select("label", "label_index", "support", "precision", "recall", "f1", "fpr"))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    conf = metrics.confusion_counts(_labeled_experiment(spark, data_dir).predictions)
    return metrics.weighted_metrics(metrics.class_metrics(conf)).select("precision", "recall", "f1", "f05", "fpr")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics with the IDF fitted on training rows only."""
    return metrics.metrics_table(_labeled_experiment(spark, data_dir, idf_on="train").predictions)


def experiment_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_table(_labeled_experiment(spark, data_dir).predictions)


def experiment_labeled_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_table(_labeled_experiment(spark, data_dir, balance=True).predictions)


def bag_of_words_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_table(_labeled_experiment(spark, data_dir, use_idf=False).predictions)


def _curated_experiment(spark: SparkSession, data_dir: str, **kw) -> experiments.Experiment:
    docs = Study(spark, data_dir).curated_usable.select("origin", "id", "body", "label")
    return experiments.run(docs, **kw)


def experiment_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_table(_curated_experiment(spark, data_dir).predictions)


def experiment_curated_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    # Copies of one id: the thread row ranks before the verified row.
    tie = [F.when(F.col("origin") == "thread", 0).otherwise(1)]
    return metrics.metrics_table(
        _curated_experiment(spark, data_dir, balance=True, balance_tie_break=tie).predictions)


def fraud_study_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole study: ingest all sources, write the corpus reports, evaluate the three experiments."""
    from fraudlens.operators import stats
    from fraudlens.plans.reports import corpus_stage_counts

    out = out_dir or job_dir(spark, "fraud_study")
    s = Study(spark, data_dir)
    s.users.write.mode("overwrite").parquet(f"{out}/users")
    s.threads.write.mode("overwrite").parquet(f"{out}/threads")
    s.store.write.mode("overwrite").parquet(f"{out}/messages")
    s.verified.write.mode("overwrite").parquet(f"{out}/verified")
    ingested = Study(spark, data_dir)
    ingested.users = spark.read.parquet(f"{out}/users")
    ingested.threads = spark.read.parquet(f"{out}/threads")
    ingested.store = spark.read.parquet(f"{out}/messages")
    ingested.verified = spark.read.parquet(f"{out}/verified")
    # All reports and experiments start from the labeled messages, so these are joined with their threads once.
    labeled_messages = ingested.labeled = stored(ingested.labeled)
    ingested.thread_labels = ingested.threads.select("thread_uid", "user_id", "label")
    corpus_stage_counts(ingested, labeled_messages).coalesce(1).write.mode("overwrite").parquet(f"{out}/corpus_counts")
    stats.daily_signups(ingested.users).write.mode("overwrite").parquet(f"{out}/daily_signups")
    stats.label_cube(ingested.labeled_usable).write.mode("overwrite").parquet(f"{out}/label_cube")
    tie = [F.when(F.col("origin") == "thread", 0).otherwise(1)]
    curated = ingested.curated_usable.select("origin", "id", "body", "label")
    labeled = ingested.labeled_usable.select("id", "body", "label")
    curated_features = experiments.fit_features(curated)
    runs = [
        ("experiment_curated", experiments.run(curated, fitted=curated_features)),
        ("experiment_labeled_balanced", experiments.run(labeled, balance=True)),
        ("experiment_curated_balanced", experiments.run(curated, balance=True, balance_tie_break=tie, fitted=curated_features)),
    ]
    tables = [metrics.metrics_table(e.predictions).select(F.lit(name).alias("experiment"), "*")
              for name, e in runs]
    reduce(DataFrame.unionByName, tables).write.mode("overwrite").parquet(f"{out}/metrics")
    release(labeled_messages)
    return spark.read.parquet(f"{out}/metrics")


def fraud_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the FRAUD probability on the test rows of the labeled experiment. There is no row if
    no fraud was trained on."""
    e = _labeled_experiment(spark, data_dir)
    pred = e.predictions.where(F.col("fraud_probability").isNotNull())
    return metrics.auc_roc(pred, "fraud_probability", F.col("label") == "FRAUD").where("positives IS NOT NULL")


def cross_validate(spark: SparkSession, data_dir: str, alphas=(0.5, 1.0, 2.0), folds: int = 3) -> DataFrame:
    """Mean accuracy over three hash folds for each smoothing value; IDF refitted on each training part.

    Each (fold, smoothing) run is evaluated on its own and returns one accuracy, so only one model is
    broadcast at a time; the nine accuracies form the result.
    """
    corpus = Study(spark, data_dir).labeled_usable.select("id", "body", "label")
    docs = experiments.featurize(corpus).drop("words", "body")
    docs = docs.withColumn("fold", sampling.fold_of(F.col("id"), folds))
    index = cut_lineage(features.label_index(docs))
    docs = cut_lineage(docs.join(F.broadcast(index.select("label", "label_index")), "label"))
    rows = []
    for k in range(folds):
        train = docs.where(F.col("fold") != k)
        idf_model = features.fit_idf(train, "tf", "features")
        train_f = idf_model.transform(train)
        test_f = idf_model.transform(docs.where(F.col("fold") == k))
        classes = cut_lineage(naive_bayes.training_classes(train_f, index))
        train_f = train_f.join(F.broadcast(classes.select("label", "class_pos")), "label")
        for a in alphas:
            model = naive_bayes.fit_model(train_f, "features", "class_pos", a)
            pred = naive_bayes.predict(model, test_f, classes)
            acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
            rows.append((float(a), k, float(acc)))
    acc = spark.createDataFrame(rows, "alpha double, fold int, acc double")
    mean = acc.groupBy("alpha").agg(F.avg("acc").alias("mean_accuracy"))
    from pyspark.sql import Window
    best = F.row_number().over(Window.orderBy(F.col("mean_accuracy").desc(), F.col("alpha").asc())) == 1
    return mean.withColumn("best", best)


# ---- scoring with a model trained on every labeled message -------------------------------------------

def _scoring(spark: SparkSession, data_dir: str):
    """The messages with a body, ``(id, thread_uid_id, body, label, in_thread)``, and a model trained on the labeled ones.
    Messages are joined with their threads once, for training and for scoring."""
    s = Study(spark, data_dir)
    threads = s.thread_labels.select(F.col("thread_uid").alias("thread_uid_id"), "label", F.lit(True).alias("in_thread"))
    messages = stored(s.store.where(F.col("body").isNotNull()).select("id", "thread_uid_id", "body").join(threads, "thread_uid_id", "left"))
    return s, messages, experiments.train_all(messages.where(F.col("label").isNotNull()).select("id", "body", "label"))


def score_new_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every message of an unlabeled thread; the scores table is written."""
    _, messages, model = _scoring(spark, data_dir)
    targets = messages.where(F.col("label").isNull()).select("id", "body")
    scored = experiments.score(targets, *model).select("id", "prediction", "fraud_probability")
    out = out_dir or job_dir(spark, "scores")
    scored.write.mode("overwrite").parquet(out)
    release(messages)
    return spark.read.parquet(out)


def thread_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message fraud scores rolled up to current threads, labeled or not."""
    s, messages, model = _scoring(spark, data_dir)
    scored = experiments.score(messages.where("in_thread").select("id", "thread_uid_id", "body"), *model)
    per_thread = scored.groupBy(F.col("thread_uid_id").alias("thread_uid")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("prediction") == "FRAUD").alias("predicted_fraud"),
        F.max("fraud_probability").alias("max_fraud_probability"))
    return per_thread.join(s.thread_labels.select("thread_uid", "label"), "thread_uid").select(
        "thread_uid", "label", "messages", "predicted_fraud", "max_fraud_probability")
