"""K-means on hashed TF-IDF vectors, and distances to fixed centers in long form.

Fitting uses MLlib's ``KMeans`` (k-means|| start, Lloyd iterations) on sparse vectors, iterated until no
center moves; every center is then the mean of the messages assigned to it, which the fit checks. Centers are
exported as sparse rows ``(cluster, bucket, value)``; a center has at most one row per bucket, so the
table is bounded by k x buckets.

Distances never densify a message: ``|x - c|^2 = |x|^2 - 2 x.c + |c|^2``, where ``x.c`` joins the
message's entries to the center rows on bucket and a message sharing no bucket with a center has x.c = 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: A center counts as still when it moves less than this.
TOLERANCE = 1e-6
#: Furthest that a center of a finished fit may lie from the mean of its messages.
MAX_OFFSET = 1e-4


def fit(vectors: DataFrame, k: int, seed: int = 1, max_iter: int = 500, features: str = "features") -> KMeansModel:
    """Fits ``k`` centers; raises an error if ``max_iter`` passes were too few. The start depends on how
    ``vectors`` are partitioned and ordered, so equal fits need equal layouts."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=TOLERANCE, featuresCol=features, predictionCol="cluster")
    model = km.fit(vectors)
    means = model.transform(vectors).groupBy("cluster").agg(Summarizer.mean(F.col(features)).alias("mean")).collect()
    centers = model.clusterCenters()
    if any(np.linalg.norm(row["mean"].toArray() - centers[row["cluster"]]) > MAX_OFFSET for row in means):
        raise RuntimeError(f"k-means has not converged after {max_iter} passes")
    return model


def centers_table(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """Non-zero center coordinates as ``(cluster, bucket, value)``."""
    rows = []
    for c, center in enumerate(model.clusterCenters()):
        nz = center.nonzero()[0]
        rows.extend((c, int(j), float(center[j])) for j in nz)
    return spark.createDataFrame(rows, "cluster int, bucket int, value double")


def nearest_center(vectors: DataFrame, centers: DataFrame, center_order: list, key: str = "id",
                   vector: str = "features", carry: tuple[str, ...] = ()) -> DataFrame:
    """``(key, *carry, center, sq_distance)``: the nearest center of each vector (ties to the earlier
    center in ``center_order``). ``centers`` holds sparse rows ``(center, bucket, value)``.

    Point norms are computed row by row from the vector's entries; dot products come from one join of
    the entries with the broadcast center rows (at most k x buckets) and one aggregation per key. The
    few center norms are read once on the driver.
    """
    from fraudlens.operators.features import sparse_entries

    norms = {r["center"]: r["cn"] for r in
             centers.groupBy("center").agg(F.sum(F.col("value") * F.col("value")).alias("cn")).collect()}
    entries = vectors.select(key, *carry, sparse_entries(vector).alias("_e"))
    pn = entries.select(key, *carry, F.aggregate("_e", F.lit(0.0), lambda acc, e: acc + e["value"] * e["value"])
                        .alias("pn"))
    cent = F.broadcast(centers.select("center", "bucket", F.col("value").alias("cv")))
    dots = (entries.select(key, F.explode("_e").alias("e"))
            .select(key, F.col("e.bucket").alias("bucket"), F.col("e.value").alias("value"))
            .join(cent, "bucket")
            .groupBy(key).agg(*[F.sum(F.when(F.col("center") == F.lit(c), F.col("value") * F.col("cv"))).alias(f"d{i}")
                                for i, c in enumerate(center_order)]))
    j = pn.join(dots, key, "left")
    dist = F.array(*[F.struct(F.greatest(F.col("pn") - 2 * F.coalesce(F.col(f"d{i}"), F.lit(0.0))
                                         + F.lit(float(norms.get(c, 0.0))), F.lit(0.0)).alias("sq"),
                              F.lit(i).alias("pos"))
                     for i, c in enumerate(center_order)])
    best = F.array_min(dist)
    names = F.array(*[F.lit(c) for c in center_order])
    return j.select(key, *carry, names[best["pos"]].alias("center"), best["sq"].alias("sq_distance"))
