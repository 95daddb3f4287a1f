"""Reproducible sampling, class balancing and train/test splits keyed by a portable hash of the row id.

Choices depend only on ``h(prefix + id)`` (see ``functions.hashing``), never on partitioning, row order
or a random generator, so reruns, recomputed partitions and other engines agree.

Exact "n smallest hashes per group" is computed without ranking whole groups in one task: a histogram of
the hash's top bits per group (at most 65,536 bins per group) locates the bin where each group's cut
falls; bins below it are kept whole, and only the rows of that one boundary bin are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.hashing import keyed_hash

SAMPLE_PREFIX = "1234:"
SPLIT_PREFIX = "11:"
TRAIN_FRACTION = 0.8
_BIN_SHIFT = 16


def smallest_by_hash(df: DataFrame, hash_col: str, quota: DataFrame, group: str,
                     tie_break: Sequence[Column | str] = ()) -> DataFrame:
    """Per ``group`` value, the ``quota.n`` rows with the smallest ``(hash_col, *tie_break)``.

    ``quota`` has columns ``group`` and ``n``; groups missing from it keep no rows.
    """
    binned = df.withColumn("_bin", F.shiftright(F.col(hash_col), _BIN_SHIFT))
    hist = binned.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(group).orderBy("_bin")
    hist = (hist.join(quota, group)
            .withColumn("_upto", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_before", F.col("_upto") - F.col("_cnt"))
            .where(F.col("_before") < F.col("n"))
            .select(group, "_bin", "_before", "_upto", "n"))
    tagged = binned.join(hist, [group, "_bin"])
    whole = tagged.where(F.col("_upto") <= F.col("n"))
    edge = tagged.where(F.col("_upto") > F.col("n"))
    order = [F.col(hash_col), *[F.col(c) if isinstance(c, str) else c for c in tie_break]]
    rank = F.row_number().over(Window.partitionBy(group, "_bin").orderBy(*order))
    edge = edge.withColumn("_r", rank).where(F.col("_before") + F.col("_r") <= F.col("n")).drop("_r")
    return whole.unionByName(edge).drop("_bin", "_before", "_upto", "n")


def sample_to_size(df: DataFrame, n: int, key: str = "id", prefix: str = SAMPLE_PREFIX) -> DataFrame:
    """Exactly ``min(n, rows)`` rows with the smallest ``h(prefix + key)``, ties to the smaller key."""
    hashed = df.withColumn("h", keyed_hash(prefix, F.col(key))).withColumn("_g", F.lit(0))
    quota = hashed.sparkSession.createDataFrame([(0, int(n))], "_g int, n bigint")
    return smallest_by_hash(hashed, "h", quota, "_g", [key]).drop("_g")


def balance_classes(df: DataFrame, label: str = "label", key: str = "id", positive: str = "FRAUD",
                    others: Sequence[str] = ("OK", "SPAM"), prefix: str = SAMPLE_PREFIX,
                    tie_break: Sequence[Column | str] = ()) -> DataFrame:
    """Every ``positive`` row, plus per class in ``others`` the ``min(f, count)`` rows with the smallest
    ``h(prefix + key)``, where f counts the positive rows. Other labels are dropped; nothing is up-sampled."""
    pos = df.where(F.col(label) == positive)
    f = pos.count()
    rest = df.where(F.col(label).isin(*others)).withColumn("_h", keyed_hash(prefix, F.col(key)))
    quota = (rest.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
             .select(label, F.least("_c", F.lit(f)).alias("n")))
    chosen = smallest_by_hash(rest, "_h", quota, label, [key, *tie_break]).drop("_h")
    return pos.unionByName(chosen)


def split_side(key: Column, prefix: str = SPLIT_PREFIX, train_fraction: float = TRAIN_FRACTION) -> Column:
    """'train' when h(prefix + key) / 2^32 < train_fraction, else 'test'."""
    h = keyed_hash(prefix, key)
    return F.when(h / F.lit(float(2 ** 32)) < train_fraction, "train").otherwise("test")


def train_test_split(df: DataFrame, key: str = "id", prefix: str = SPLIT_PREFIX,
                     train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    return df.withColumn("side", split_side(F.col(key), prefix, train_fraction))


def fold_of(key: Column, folds: int, prefix: str = "cv:") -> Column:
    """Cross-validation fold ``h(prefix + key) mod folds``."""
    return F.pmod(keyed_hash(prefix, key), F.lit(folds)).cast("int")
