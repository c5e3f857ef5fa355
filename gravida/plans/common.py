"""Shared pieces of the end-to-end jobs: table loading, fixed run dates, the model cache."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import shared_dir
from ..functions.parsing import ntz_literal
from ..operators.model import RiskModel, split_accuracy, train_risk_model
from ..sources.catalog import append_rows, is_registry
from ..sources.folders import table_files
from ..sources.tables import read_table

# Jobs are pinned to one reporting date and one insert time, so that reruns over the same
# tables give the same rows; pass other values for live runs.
AS_OF = dt.date(2025, 1, 1)
NOW = dt.datetime(2025, 1, 1, 0, 0, 0)

# Signature on outgoing messages.
SENDER = "HealthTeam"


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named tables under ``root``."""
    return [read_table(spark, root, name) for name in names]


def record_run(figures: DataFrame, target: str, job: str, now: dt.datetime, batch: str | None = None) -> None:
    """Keep the counts in ``figures``, one row with a column for each, in the registry's table ``runs``."""
    rows = figures.unpivot([], figures.columns, "outcome", "rows").select(
        F.lit(job).alias("job"), ntz_literal(now).alias("at"), "outcome", F.col("rows").cast("long").alias("rows"))
    append_rows(rows, target, "runs", batch)


_MODELS: dict[str, RiskModel] = {}
_SPLITS: dict[str, DataFrame] = {}


def model_dir(spark: SparkSession, root: str) -> str:
    """Folder of the model trained on ``root``'s present cohort, under the shared folder."""
    # A changed cohort has other files, and so another model.
    if is_registry(spark, root):
        digest = hashlib.sha1(repr((root, sorted(read_table(spark, root, "cohort_raw").inputFiles()))).encode())
    else:
        place = root if "://" in root else os.path.abspath(root)
        digest = hashlib.sha1(repr((place, table_files(spark, root, "cohort_raw"))).encode())
    return f"{shared_dir(spark)}/models/joint-risk-{digest.hexdigest()[:16]}"


def _complete(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/metadata/_SUCCESS")
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def risk_model(spark: SparkSession, root: str, retrain: bool = False) -> RiskModel:
    """The risk model for ``root``'s cohort: loaded when a saved bundle exists, otherwise (or to
    ``retrain``) trained on ``cohort_raw`` and saved.  A missing cohort is an error."""
    path = model_dir(spark, root)
    if path in _MODELS and not retrain:
        return _MODELS[path]
    return saved_model(spark, path, read_table(spark, root, "cohort_raw"), retrain)


def saved_model(spark: SparkSession, path: str, cohort: DataFrame, retrain: bool = False) -> RiskModel:
    """The model saved in ``path``; without one, or to ``retrain``, trained on ``cohort`` and saved there."""
    if _complete(spark, path) and not retrain:
        model = RiskModel.load(spark, path)
    else:
        model, split = train_risk_model(cohort)
        model.save(spark, path)
        _SPLITS[path] = split
    _MODELS[path] = model
    return model


def training_split(spark: SparkSession, root: str) -> DataFrame | None:
    """The split rows of a model trained by this process, if any."""
    return _SPLITS.get(model_dir(spark, root))


def forget_models() -> None:
    """Drop the in-process model cache (saved bundles stay)."""
    _MODELS.clear()
    _SPLITS.clear()


__all__ = ["AS_OF", "NOW", "SENDER", "load", "risk_model", "saved_model", "model_dir", "forget_models",
           "training_split", "split_accuracy", "record_run"]
