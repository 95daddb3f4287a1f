"""K-means jobs on TF-IDF vectors of the labeled corpus."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions.hashing import keyed_hash
from fraudlens.operators import experiments, features, kmeans
from fraudlens.plans.context import Study
from fraudlens.session import cut_lineage, job_dir

SEED_LABELS = ["OK", "SPAM", "FRAUD"]


def layout_parts(messages: int) -> int:
    """In how many partitions the vectors are laid out. In each pass over them, every partition adds up and sends a value for
    each bucket of each center, which soon takes longer than its messages do. So large tables get few partitions."""
    return min(1 + math.isqrt(messages) // 10, 56 + messages // (1 << 22))


def labeled_vectors(s: Study) -> DataFrame:
    """Labeled documents with TF-IDF ``features`` (IDF fitted on them) and their token count.

    The hashed counts are checkpointed once; the IDF is fitted on them and applied lazily, a per-row
    product. MLlib's k-means persists its own input while it iterates. Rows are laid out by id, in a number
    of partitions that only the data decide, so that all jobs fit the same clusters whatever the settings."""
    parts = layout_parts(s.raw("sms_messages").count())
    docs = experiments.featurize(s.labeled_usable.select("id", "body", "label"))
    docs = docs.select("id", "label", F.size("words").alias("tokens"), "tf")
    docs = cut_lineage(docs.repartition(parts, "id").sortWithinPartitions("id"))
    idf = features.fit_idf(docs, "tf", "features")
    return idf.transform(docs).select("id", "label", "tokens", "features")


def vector_rows(vectors: DataFrame) -> DataFrame:
    return features.explode_vector(vectors, "features", ["id"], "value")


def _fit_rows(spark: SparkSession, vectors: DataFrame, model: KMeansModel) -> tuple[DataFrame, DataFrame]:
    centers = kmeans.centers_table(spark, model).withColumnRenamed("cluster", "center")
    k = len(model.clusterCenters())
    near = kmeans.nearest_center(vectors, centers, list(range(k)), carry=("label",))
    rows = near.select("id", "label", F.col("center").cast("int").alias("cluster"), "sq_distance")
    return rows, centers.withColumnRenamed("center", "cluster")


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """Cluster assignments and squared distances; the centers and the total cost are written."""
    vectors = labeled_vectors(Study(spark, data_dir))
    model = kmeans.fit(vectors, k)
    rows, centers = _fit_rows(spark, vectors, model)
    out = out_dir or job_dir(spark, "kmeans")
    centers.write.mode("overwrite").parquet(f"{out}/centers")
    rows.write.mode("overwrite").parquet(f"{out}/assignments")
    rows = spark.read.parquet(f"{out}/assignments")
    rows.agg(F.sum("sq_distance").alias("cost")).write.mode("overwrite").parquet(f"{out}/cost")
    return rows


def kmeans_centers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    vectors = labeled_vectors(Study(spark, data_dir))
    return kmeans.centers_table(spark, kmeans.fit(vectors, k))


def cluster_label_mix(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    rows = kmeans_fit(spark, data_dir, k)
    per = rows.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    tot = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("total"))
    mix = per.join(tot, "cluster").select("cluster", "label", F.lit(False).alias("is_total"), "n",
                                          (F.col("n") / F.col("total")).alias("share"))
    totals = tot.select("cluster", F.lit(None).cast("string").alias("label"), F.lit(True).alias("is_total"),
                        F.col("total").alias("n"), F.lit(1.0).alias("share"))
    return mix.unionByName(totals)


def kmeans_k_sweep(spark: SparkSession, data_dir: str, ks=(2, 3, 4, 5, 6)) -> DataFrame:
    """Within-cluster sum of squared distances for each k, to choose k by the elbow."""
    vectors = labeled_vectors(Study(spark, data_dir))
    rows = []
    for k in ks:
        model = kmeans.fit(vectors, k)
        rows.append((int(k), float(model.summary.trainingCost), int(model.summary.numIter)))
    return spark.createDataFrame(rows, "k int, cost double, iterations int")


def kmeans_model_round_trip(spark: SparkSession, data_dir: str, k: int = 3, model_dir: str | None = None) -> DataFrame:
    """Save the fitted model (overwriting), load it back, check it assigns the same clusters, and
    return the reloaded centers."""
    vectors = labeled_vectors(Study(spark, data_dir))
    model = kmeans.fit(vectors, k)
    path = model_dir or job_dir(spark, "kmeans_model")
    model.write().overwrite().save(path)
    loaded = KMeansModel.load(path)
    a = model.transform(vectors).select("id", F.col("cluster").alias("c1"))
    b = loaded.transform(vectors).select("id", F.col("cluster").alias("c2"))
    if not a.join(b, "id").where(F.col("c1") != F.col("c2")).isEmpty():
        raise RuntimeError("the reloaded k-means model assigns different clusters")
    return kmeans.centers_table(spark, loaded)


def _seed_centers(vectors: DataFrame) -> DataFrame:
    """Per seed label, the vector of its message with the smallest h('1:' + id) among those with tokens."""
    cand = (vectors.where(F.col("label").isin(*SEED_LABELS) & (F.col("tokens") >= 1))
            .withColumn("h", keyed_hash("1:", F.col("id"))))
    chosen = cand.groupBy("label").agg(F.min(F.struct("h", "id")).alias("s")).select("label", F.col("s.id").alias("id"))
    return (vector_rows(vectors.join(chosen, "id"))
            .join(chosen, "id").select(F.col("label").alias("center"), "bucket", "value"))


def _seeded(spark: SparkSession, data_dir: str):
    vectors = labeled_vectors(Study(spark, data_dir))
    centers = cut_lineage(_seed_centers(vectors))
    present = {r.center for r in centers.select("center").distinct().collect()}
    order = [c for c in SEED_LABELS if c in present]
    return vectors, centers, order


def distance_to_center(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, centers, order = _seeded(spark, data_dir)
    if not order:
        return spark.createDataFrame([], "id bigint, center_label string, distance double")
    near = kmeans.nearest_center(vectors, centers, order)
    return near.select("id", F.col("center").alias("center_label"), F.sqrt("sq_distance").alias("distance"))


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, centers, order = _seeded(spark, data_dir)
    if not order:
        return spark.createDataFrame([(0, 0.0)], "centers int, cost double")
    near = kmeans.nearest_center(vectors, centers, order)
    return near.agg(F.lit(len(order)).alias("centers"), F.sum("sq_distance").alias("cost"))
