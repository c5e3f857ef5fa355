"""The four-class pregnancy risk model: training, scoring and persistence.

The model is a set of boosted trees, one per class and round (50 rounds, step 0.1, depth 4), fitted
jointly so that the softmax of their sums gives the four probabilities (see ``boosting``).  Features
are standardised with the training rows' mean and population deviation.  Scoring passes Arrow
batches through the trees; a saved model is one row of JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import materialize
from ..config import CLASS_INDEX, FEATURES, GBT_DEPTH, GBT_ROUNDS, GBT_STEP, MODEL_SEED, RISK_CLASSES
from ..functions.breakdown import breakdown_json
from .boosting import Trees, fit_trees, softmax
from .cleaning import clean_and_impute, encode_labels
from .split import stratified_split

ROWS_PER_PARTITION = 50_000

# Classes in index order (alphabetical): the order of the classes in the trees.
INDEXED_CLASSES = sorted(CLASS_INDEX, key=CLASS_INDEX.get)


@dataclass
class RiskModel:
    """A fitted scorer and what describes it."""

    trees: Trees
    classes: list[str] = field(default_factory=lambda: list(INDEXED_CLASSES))
    features: list[str] = field(default_factory=lambda: list(FEATURES))
    importances: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    training_rows: int = 0

    # --- persistence -------------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bundle as one JSON row; Spark marks the folder once it is complete."""
        meta = json.dumps({"classes": self.classes, "features": self.features,
                           "importances": self.importances, "means": self.means,
                           "scales": self.scales, "training_rows": self.training_rows,
                           "trees": self.trees.to_lists()})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        return cls(trees=Trees.from_lists(meta.pop("trees")), **meta)

    # --- scoring -----------------------------------------------------------------------
    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``risk_level``, ``risk_score`` (largest probability), ``severity`` (P(High) +
        P(Critical)) and ``all_probabilities`` (Low, Medium, High, Critical) to ``df``.

        Features are read by name in model order; an absent or NULL feature counts as 0.
        """
        trees = self.trees

        @F.pandas_udf("array<double>")
        def probabilities(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in batches:
                yield pd.Series(list(softmax(trees.scores(np.stack(columns, 1)))))

        inputs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in df.columns else F.lit(0.0)
                  for c in self.features]
        scored = df.withColumn("_probs", probabilities(*standardised(inputs, self.means, self.scales)))
        top = F.array_max("_probs")
        by_name = {name: F.col("_probs")[i] for i, name in enumerate(self.classes)}
        severity = by_name.get("High", F.lit(0.0)) + by_name.get("Critical", F.lit(0.0))
        ordered = [c for c in RISK_CLASSES if c in by_name]
        out = scored.withColumns({
            "risk_level": F.element_at(F.array(*[F.lit(c) for c in self.classes]),
                                       F.array_position("_probs", top).cast("int")),
            "risk_score": top,
            "severity": severity,
            "all_probabilities": F.map_from_arrays(F.array(*[F.lit(c) for c in ordered]),
                                                   F.array(*[by_name[c] for c in ordered])),
        })
        return out.drop("_probs")

    def importance_map(self) -> Column:
        """The 18 importances as a literal map, in model feature order."""
        return F.map_from_arrays(F.array(*[F.lit(f) for f in self.features]),
                                 F.array(*[F.lit(float(self.importances[f])) for f in self.features]))

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """``feature, importance`` rows (18, one per model feature)."""
        return spark.createDataFrame([(f, float(self.importances[f])) for f in self.features],
                                     "feature string, importance double")

    def with_breakdown(self, predictions: DataFrame, out: str = "risk_breakdown") -> DataFrame:
        """Add the prediction as JSON text, the stored form of a mother's breakdown."""
        return predictions.withColumn(out, breakdown_json(
            "risk_level", "risk_score", "all_probabilities", self.importance_map()))


def risk_reasons(model: RiskModel, mothers: DataFrame, typical: dict[str, float], threshold: float = 0.5) -> DataFrame:
    """Which of her own values raise the risk of each mother whose severity exceeds ``threshold``.

    One row per mother and feature: ``id, feature, value, typical, effect, position``.  ``effect`` is how
    much the severity falls if only this feature had its typical value, and ``position`` ranks it.
    """
    severe = model.predict(mothers).where(F.col("severity") > threshold).select(
        "id", F.col("severity").alias("_severity"), *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.lit(typical[c]).alias("typical"))
                               for c in FEATURES]))
    varied = materialize(severe).select("*", each.alias("_one")).select("id", "_severity", "_one.*", *[
        F.when(F.col("_one.feature") == c, F.col("_one.typical")).otherwise(F.col(c)).alias(c) for c in FEATURES])
    order = Window.partitionBy("id").orderBy(F.desc("effect"), "feature")  # 18 rows each
    return model.predict(varied).withColumn("effect", F.col("_severity") - F.col("severity")).select(
        "id", "feature", "value", "typical", "effect", F.row_number().over(order).alias("position"))


def prepare_training_rows(cohort_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean, impute and encode a raw cohort.

    Returns (labelled rows with ``label_index``, rejected unlabelled rows).  Remaining NULL
    features become their column's exact median over the whole file (0 when a column has
    no value at all).
    """
    imputed = clean_and_impute(cohort_raw)
    imputed = imputed.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in FEATURES})
    return encode_labels(imputed)


def standardised(values: list[Column], means: dict[str, float], scales: dict[str, float]) -> list[Column]:
    """The features' values less their means, over their deviations."""
    return [(v - F.lit(means[c])) / F.lit(scales[c]) for c, v in zip(FEATURES, values)]


def fit_risk_model(train: DataFrame, rounds: int = GBT_ROUNDS, step: float = GBT_STEP,
                   depth: int = GBT_DEPTH) -> RiskModel:
    """Fit the boosted model on ``train`` (features and ``label_index``)."""
    stats_row = train.agg(*[x for c in FEATURES for x in (
        F.avg(F.col(c)).alias(f"m_{c}"), F.stddev_pop(F.col(c)).alias(f"s_{c}"))]).first()
    means = {c: float(stats_row[f"m_{c}"] or 0.0) for c in FEATURES}
    scales = {c: (float(stats_row[f"s_{c}"]) if stats_row[f"s_{c}"] else 1.0) for c in FEATURES}

    values = standardised([F.col(c).cast("double") for c in FEATURES], means, scales)
    rows = train.count()
    # Few rows need few tasks in each of the many passes; neither tasks nor order change the trees.
    prepared = train.select(*[v.alias(c) for c, v in zip(FEATURES, values)], "label_index") \
        .coalesce(max(1, -(-rows // ROWS_PER_PARTITION)))
    trees, gains = fit_trees(prepared, FEATURES, "label_index", len(INDEXED_CLASSES), rounds, step, depth)
    total = float(gains.sum()) or 1.0
    return RiskModel(trees=trees, importances={c: float(g) / total for c, g in zip(FEATURES, gains)},
                     means=means, scales=scales, training_rows=rows)


def train_risk_model(cohort_raw: DataFrame, rounds: int = GBT_ROUNDS,
                     seed: int = MODEL_SEED) -> tuple[RiskModel, DataFrame]:
    """Clean, split and fit.  Returns the model and the split rows (``row_id``, features,
    ``risk_level``, ``label_index``, ``split``), which :func:`split_accuracy` evaluates."""
    labelled, _rejected = prepare_training_rows(cohort_raw)
    # Materialise the cleaned rows and then the split in the shared checkpoint folder: the
    # cleaning and the medians run once, and fitting and evaluation read the same rows even
    # after an executor loss.
    labelled = materialize(labelled)
    split = materialize(stratified_split(labelled, seed=seed))
    train = split.where(F.col("split").isin("train", "both"))
    model = fit_risk_model(train, rounds=rounds)
    return model, split


def split_accuracy(model: RiskModel, split: DataFrame) -> DataFrame:
    """Rows and accuracy per split (``train``, ``test``); a ``both`` row counts in each."""
    scored = model.predict(split.withColumnRenamed("risk_level", "_truth")).select(
        "split", (F.col("risk_level") == F.col("_truth")).cast("double").alias("_hit"))
    sides = scored.withColumn("split", F.explode(
        F.when(F.col("split") == "both", F.array(F.lit("train"), F.lit("test")))
        .otherwise(F.array("split"))))
    return sides.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg("_hit").alias("accuracy"))
