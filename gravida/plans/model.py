"""Model jobs: train and evaluate, score intake records and the registry, explain the model.

The model is trained once per input folder and saved under the session's shared folder;
every scoring job loads that bundle (see :func:`gravida.plans.common.risk_model`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import FEATURES, materialize, run_dir
from ..operators import cleaning, metrics, worklists
from ..operators import model as model_ops
from ..operators.model import RiskModel, prepare_training_rows
from ..operators.split import stratified_split
from ..sources.catalog import open_registry, replace_rows, writing
from .common import load, model_dir, risk_model, saved_model, training_split


def _split_rows(spark: SparkSession, root: str) -> DataFrame:
    (cohort,) = load(spark, root, "cohort_raw")
    labelled, _rejected = prepare_training_rows(cohort)
    return stratified_split(materialize(labelled))


def train_risk_model(spark: SparkSession, root: str, retrain: bool = False) -> DataFrame:
    """Train and evaluate the risk model: rows and accuracy per split.

    A model of the same cohort is trained again only to ``retrain``.

    Also writes the test-set classification report and one-against-rest AUCs next to the
    saved model bundle.
    """
    model = risk_model(spark, root, retrain)
    split = training_split(spark, root)
    if split is None:
        split = materialize(_split_rows(spark, root))
    # one scoring pass over every split row serves the accuracy table and the test reports
    scored = materialize(model.predict(split.withColumnRenamed("risk_level", "truth")).select(
        "split", "truth", "risk_level", "all_probabilities"))
    test = scored.where(F.col("split").isin("test", "both"))
    path = model_dir(spark, root)
    report = metrics.classification_report(test, truth="truth", predicted="risk_level")
    auc = metrics.roc_auc_ovr(test, truth="truth", score_map="all_probabilities")
    report.write.mode("overwrite").parquet(f"{path}/evaluation/classification_report")
    auc.write.mode("overwrite").parquet(f"{path}/evaluation/roc_auc")
    sides = scored.withColumn("split", F.explode(
        F.when(F.col("split") == "both", F.array(F.lit("train"), F.lit("test")))
        .otherwise(F.array("split"))))
    return metrics.model_accuracy(sides, truth="truth", predicted="risk_level")


def _intake_once(spark: SparkSession, root: str) -> DataFrame:
    (intake,) = load(spark, root, "intake_forms")
    return intake.dropDuplicates(["intake_id"])


def predict_risk(spark: SparkSession, root: str) -> DataFrame:
    """Level, confidence, severity and class probabilities of each intake record."""
    model = risk_model(spark, root)
    return model.predict(_intake_once(spark, root)).select(
        "intake_id", "risk_level", "risk_score", "severity", "all_probabilities")


def risk_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each intake record's prediction as the JSON text stored with a registration."""
    model = risk_model(spark, root)
    scored = model.predict(_intake_once(spark, root))
    return model.with_breakdown(scored, "breakdown").select("intake_id", "breakdown")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The model's importance of each of the 18 features."""
    return risk_model(spark, root).importance_table(spark)


def ranked_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """All 18 features ranked by importance (ties by name); a window over 18 rows."""
    table = feature_importance(spark, root)
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return table.withColumn("rank", F.row_number().over(order).cast("int"))


def top_risk_factors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most important features, listed from the least to the most important."""
    ranked = ranked_risk_factors(spark, root).where(F.col("rank") <= k)
    return (ranked.select("feature", "importance", (F.lit(k + 1) - F.col("rank")).cast("int")
                          .alias("position")).orderBy("position"))


def rescore_mothers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Score every mother and store mothers with the new score and breakdown."""
    target = open_registry(spark, root, target, "rescore_mothers")
    model = risk_model(spark, root)
    with writing(spark, target, "mothers"):
        (mothers,) = load(spark, target, "mothers")
        scored = materialize(model.with_breakdown(model.predict(mothers)))
        replace_rows(scored.select(*mothers.columns), target, "mothers")
    return scored.select("id", "risk_level", "risk_score", "severity", "risk_breakdown")


def severity_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Mothers whose predicted P(High) + P(Critical) exceeds one half, most severe first."""
    (mothers,) = load(spark, root, "mothers")
    return worklists.severity_worklist(risk_model(spark, root).predict(mothers))


def risk_reasons(spark: SparkSession, root: str) -> DataFrame:
    """For each mother on the severity worklist, how much each of her values adds to her risk."""
    (cohort,), (mothers,) = load(spark, root, "cohort_raw"), load(spark, root, "mothers")
    medians = cleaning.exact_medians(cleaning.numeric_features(cohort), FEATURES).first().asDict()
    return model_ops.risk_reasons(risk_model(spark, root), mothers, {c: medians.get(c) or 0.0 for c in FEATURES})


def rule_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based level against the model's level over the labelled cohort."""
    (cohort,) = load(spark, root, "cohort_raw")
    model = risk_model(spark, root)
    labelled = cleaning.label_cohort(cleaning.clean_cohort(cohort))
    imputed = cleaning.impute_median(labelled, FEATURES)  # vitals are already filled
    known, _ = cleaning.labelled_rows(imputed)
    scored = model.predict(known.withColumnRenamed("risk_level", "truth"))
    return metrics.level_crosstab(scored.withColumnRenamed("risk_level", "model_level"),
                                  "rule_level", "model_level")


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Save the model, load it in a new session, and compare both scorings of the intake."""
    model = risk_model(spark, root)
    path = f"{run_dir(spark, 'model-round-trip')}/bundle"
    model.save(spark, path)
    fresh = spark.newSession()
    loaded = RiskModel.load(fresh, path)
    intake = _intake_once(spark, root)
    before = model.predict(intake).select("intake_id", F.col("risk_level").alias("level_before"),
                                          F.col("all_probabilities").alias("_a"))
    after = loaded.predict(intake).select("intake_id", F.col("risk_level").alias("level_after"),
                                          F.col("all_probabilities").alias("_b"))
    diff = F.array_max(F.transform(F.map_keys("_a"),
                                   lambda k: F.abs(F.col("_a")[k] - F.col("_b")[k])))
    return (before.join(after, "intake_id")
            .select("intake_id", "level_before", "level_after", diff.alias("max_prob_diff")))


def refresh_risk_model(spark: SparkSession, root: str, retrain: bool = False) -> DataFrame:
    """The model of the whole cohort beside the one from before the last source file arrived.

    Both are judged on the last file's rows that the refreshed model was not trained on.  Saved
    models are reused while the cohort stays the same, except to ``retrain``.
    """
    (cohort,) = load(spark, root, "cohort_raw")
    models = {"refreshed": risk_model(spark, root, retrain)}
    split = training_split(spark, root)
    if split is None:
        split = _split_rows(spark, root)
    last = cohort.agg(F.max("source_file")).first()[0]
    earlier = cohort.where(F.col("source_file") != last)
    if not earlier.isEmpty():
        models["previous"] = saved_model(spark, f"{model_dir(spark, root)}/previous", earlier, retrain)
    judged = materialize(split.where(F.col("split").isin("test", "both") & (F.col("source_file") == last))
                         .withColumnRenamed("risk_level", "truth"))
    figures = [m.predict(judged).agg(
        F.lit(name).alias("model"), F.lit(m.training_rows).cast("long").alias("training_rows"),
        F.count("*").alias("test_rows"), F.avg((F.col("risk_level") == F.col("truth")).cast("double")).alias("accuracy"))
        for name, m in models.items()]
    return reduce(DataFrame.unionByName, figures)
