"""Evaluation of class predictions: accuracy, per-class report and exact ROC AUC.

All metrics reduce the predictions first (pair counts, or counts per distinct score) so the
work grows with the number of rows only in the map-side aggregation.  ROC AUC is exact,
rank-based and tie-aware (ties count one half): negatives scored below each positive are
counted from running totals over the distinct scores, computed by range partitions rather
than one task per class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CLASS_INDEX
from .ordering import running_totals

# Report classes in alphabetical order, the order of the class indices.
REPORT_CLASSES = sorted(CLASS_INDEX, key=CLASS_INDEX.get)


def model_accuracy(predictions: DataFrame, truth: str = "truth", predicted: str = "prediction",
                   split: str = "split") -> DataFrame:
    """Rows and share of correct predictions per split."""
    hit = F.coalesce((F.col(truth) == F.col(predicted)), F.lit(False)).cast("double")
    return (predictions.groupBy(split)
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))
            .select(F.col(split).alias("split"), "rows", "accuracy"))


def classification_report(predictions: DataFrame, truth: str = "truth",
                          predicted: str = "prediction",
                          classes: Sequence[str] = REPORT_CLASSES) -> DataFrame:
    """Precision, recall, F1 and support per class, then ``accuracy``, ``macro avg`` and
    ``weighted avg`` rows.  Any 0/0 gives 0."""
    spark = predictions.sparkSession
    pairs = predictions.groupBy(F.col(truth).alias("t"), F.col(predicted).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "class string, _i int")
    n = F.col("n")
    # each (truth, prediction) count adds to the truth's support and to the prediction's
    # predicted count, and to both hits when they agree
    credits = pairs.select(F.explode(F.array(
        F.struct(F.col("t").alias("class"), F.when(F.col("t") == F.col("p"), n).otherwise(0).alias("tp"),
                 F.lit(0).cast("long").alias("pred"), n.alias("support")),
        F.struct(F.col("p").alias("class"), F.lit(0).cast("long").alias("tp"), n.alias("pred"),
                 F.lit(0).cast("long").alias("support")))).alias("c")).select("c.*")
    sums = credits.groupBy("class").agg(F.sum("tp").alias("tp"), F.sum("pred").alias("pred"),
                                        F.sum("support").alias("support"))
    per_class = (names.join(sums, "class", "left")
                 .select("class", "_i", *[F.coalesce(c, F.lit(0)).alias(c)
                                          for c in ("tp", "pred", "support")]))

    def ratio(a, b):
        return F.when(b > 0, a / b.cast("double")).otherwise(F.lit(0.0))

    per_class = per_class.select(
        "class", "_i",
        ratio(F.col("tp"), F.col("pred")).alias("precision"),
        ratio(F.col("tp"), F.col("support")).alias("recall"),
        F.col("support").cast("long").alias("support"), "tp")
    per_class = per_class.withColumn("f1", F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
        .otherwise(F.lit(0.0)))
    totals = per_class.agg(F.sum("support").alias("total"), F.sum("tp").alias("hits"),
                           F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                           F.avg("f1").alias("mf"),
                           F.sum(F.col("precision") * F.col("support")).alias("wp"),
                           F.sum(F.col("recall") * F.col("support")).alias("wr"),
                           F.sum(F.col("f1") * F.col("support")).alias("wf"))
    total = F.col("total")
    acc = ratio(F.col("hits"), total)
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), total.cast("long").alias("support"), F.lit(len(classes)).alias("_i")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 total.cast("long").alias("support"), F.lit(len(classes) + 1).alias("_i")),
        F.struct(F.lit("weighted avg").alias("class"), ratio(F.col("wp"), total).alias("precision"),
                 ratio(F.col("wr"), total).alias("recall"), ratio(F.col("wf"), total).alias("f1"),
                 total.cast("long").alias("support"), F.lit(len(classes) + 2).alias("_i")),
    )).alias("s")).select("s.*")
    cols = ["class", "precision", "recall", "f1", "support", "_i"]
    return (per_class.select(*cols).unionByName(summary.select(*cols))
            .orderBy("_i").drop("_i"))


def roc_auc_ovr(scores: DataFrame, truth: str = "truth", score_map: str = "scores",
                classes: Sequence[str] = REPORT_CLASSES) -> DataFrame:
    """One-against-rest ROC AUC per class and their unweighted mean (row ``macro``).

    ``score_map`` maps each class to the row's score for it.  AUC is the chance that a random
    row of the class scores above a random row of another class, ties counting one half.  A
    class with no positive or no negative row has NULL AUC, and then so does the mean.
    """
    spark = scores.sparkSession
    per_score = (scores.select(
        F.col(truth).alias("_truth"),
        F.explode(F.map_filter(score_map, lambda k, v: k.isin(list(classes)))).alias("class", "score"))
        .groupBy("class", "score").agg(
            F.count(F.when(F.col("_truth") == F.col("class"), 1)).cast("double").alias("pos"),
            F.count(F.when(F.col("_truth").isNull() | (F.col("_truth") != F.col("class")), 1))
            .cast("double").alias("neg")))
    ranked = running_totals(per_score, ["score"], ["neg"], group=["class"])
    # negatives strictly below this score, plus half of those tied with it
    credit = F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))
    sums = ranked.groupBy("class").agg(F.sum(credit).alias("u"), F.sum("pos").alias("p"),
                                       F.sum("neg").alias("q"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "class string, _i int")
    auc = (names.join(sums, "class", "left")
           .select("class", "_i", F.when((F.col("p") > 0) & (F.col("q") > 0),
                                         F.col("u") / (F.col("p") * F.col("q"))).alias("auc")))
    macro = auc.agg(F.when(F.count("auc") == len(classes), F.avg("auc")).alias("auc")).select(
        F.lit("macro").alias("class"), F.lit(len(classes)).alias("_i"), "auc")
    return auc.unionByName(macro).orderBy("_i").drop("_i")


def level_crosstab(df: DataFrame, first: str, second: str, out: str = "rows") -> DataFrame:
    """Rows per (first, second) pair that occurs."""
    return df.groupBy(first, second).agg(F.count(F.lit(1)).alias(out))
