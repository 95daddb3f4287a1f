"""Classifier metrics from prediction rows ``(label, prediction)``.

Everything derives from the confusion counts, a table of at most classes^2 rows, so the prediction rows
are read once and the remaining arithmetic runs on tiny tables.

precision = tp / predicted (0 when never predicted); recall = tp / support;
F(b) = (1 + b^2) P R / (b^2 P + R) (0 when P = R = 0); fpr = (predicted - tp) / (T - support), NaN when
every test row has the class. Weighted values are support-weighted means of the per-class values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import cut_lineage

METRIC_COLUMNS = ["scope", "label", "support", "precision", "recall", "f1", "f05", "fpr"]


def confusion_counts(pred: DataFrame) -> DataFrame:
    return pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def f_beta(p: Column, r: Column, beta: float) -> Column:
    b2 = beta * beta
    return F.when((p == 0) & (r == 0), F.lit(0.0)).otherwise((1 + b2) * p * r / (b2 * p + r))


def _nan_divide(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(float("nan"))).otherwise(num / den)


def class_metrics(confusion: DataFrame) -> DataFrame:
    """Per true label: support, tp, predicted, precision, recall, f1, f05, fpr."""
    support = confusion.groupBy("label").agg(F.sum("n").alias("support"),
                                            F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))
                                                  .otherwise(0)).alias("tp"))
    predicted = confusion.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    m = (support.join(predicted, "label", "left")
         .withColumn("predicted", F.coalesce("predicted", F.lit(0)))
         .withColumn("T", F.sum("support").over(Window.partitionBy())))
    p = F.when(F.col("predicted") == 0, F.lit(0.0)).otherwise(F.col("tp") / F.col("predicted"))
    r = F.col("tp") / F.col("support")
    return (m.withColumn("precision", p).withColumn("recall", r)
            .withColumn("f1", f_beta(F.col("precision"), F.col("recall"), 1.0))
            .withColumn("f05", f_beta(F.col("precision"), F.col("recall"), 0.5))
            .withColumn("fpr", _nan_divide(F.col("predicted") - F.col("tp"), F.col("T") - F.col("support")))
            .select("label", "support", "tp", "predicted", "precision", "recall", "f1", "f05", "fpr"))


def overall_metrics(confusion: DataFrame) -> DataFrame:
    """One row (none without test rows): test_rows and accuracy; micro precision, recall, f1 equal it."""
    agg = confusion.agg(F.sum("n").alias("test_rows"),
                        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("ok"))
    acc = F.col("ok") / F.col("test_rows")
    return (agg.where(F.col("test_rows") > 0)
            .select(F.col("test_rows").cast("bigint"), acc.alias("accuracy"), acc.alias("precision"),
                    acc.alias("recall"), acc.alias("f1")))


def weighted_metrics(classes: DataFrame) -> DataFrame:
    """Support-weighted means of precision, recall, f1, f05 and fpr over the classes."""
    s = F.sum("support")
    return (classes.agg(*[(F.sum(F.col(c) * F.col("support")) / s).alias(c)
                          for c in ["precision", "recall", "f1", "f05", "fpr"]], s.alias("support"))
            .where(F.col("support") > 0))


def metrics_table(pred: DataFrame) -> DataFrame:
    """The evaluation table: an 'overall' row, one 'class' row per true label, and a 'weighted' row."""
    # Written out, as all three kinds of rows come from it and each would score the test rows again.
    conf = cut_lineage(confusion_counts(pred))
    classes = class_metrics(conf)
    overall = overall_metrics(conf).select(
        F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("label"),
        F.col("test_rows").alias("support"), "precision", "recall", "f1",
        F.col("accuracy").alias("f05"), F.lit(None).cast("double").alias("fpr"))
    per_class = classes.select(F.lit("class").alias("scope"), "label", "support", "precision", "recall",
                               "f1", "f05", "fpr")
    weighted = weighted_metrics(classes).select(
        F.lit("weighted").alias("scope"), F.lit(None).cast("string").alias("label"),
        F.col("support").cast("bigint").alias("support"), "precision", "recall", "f1", "f05", "fpr")
    return overall.unionByName(per_class).unionByName(weighted)


def auc_roc(scored: DataFrame, score: str, positive: Column, bins: int = 1024) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs ranked correctly, ties 1/2.

    Rows are first reduced to one row per distinct score with positive and negative counts. The
    cumulative negative count below each score is then a prefix sum: over equal-depth score ranges
    (a tiny table), plus a window within each range, so no task ranks the whole input.
    """
    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.sum(positive.cast("long")).alias("pos"), F.sum((~positive).cast("long")).alias("neg"))
    # Range bounds: bins - 1 approximate quantiles of the distinct scores, a fixed-size list.
    bounds = per_score.agg(F.percentile_approx("s", [i / bins for i in range(1, bins)], 10 * bins)).first()[0]
    bound_arr = F.array(*[F.lit(float(b)) for b in sorted(set(bounds or []))]).cast("array<double>")
    ranged = per_score.withColumn("range", F.size(F.filter(bound_arr, lambda x: x < F.col("s"))))
    per_range = ranged.groupBy("range").agg(F.sum("neg").alias("range_neg"))
    offsets = per_range.withColumn(
        "neg_before_range", F.sum("range_neg").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)))
    within = Window.partitionBy("range").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    cum = (ranged.join(offsets.select("range", "neg_before_range"), "range")
           .withColumn("neg_below", F.coalesce("neg_before_range", F.lit(0))
                       + F.coalesce(F.sum("neg").over(within), F.lit(0))))
    return cum.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                   F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_pairs")) \
        .select(F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                       F.col("_pairs") / (F.col("positives") * F.col("negatives"))).alias("auc_roc"))
