"""Domain constants and session settings shared by every job.

The values here define the clinical model and the registry rules: the feature order the
risk model expects, the intake form's accepted ranges, the defaults stored for columns a
file lacks, and the risk classes.  They are plain data so that every operator agrees on
them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The 18 model features, in the order the risk model consumes them.
FEATURES = [
    "age", "bmi", "blood_pressure", "gestational_age",
    "previous_c_section", "previous_miscarriages", "previous_preterm_birth",
    "chronic_hypertension", "diabetes", "gestational_diabetes",
    "preeclampsia_history", "multiple_pregnancy", "smoking",
    "alcohol_use", "family_history", "hb_level", "urine_protein", "blood_glucose",
]

# The ten yes/no history flags among the features.
FLAGS = [
    "previous_c_section", "previous_preterm_birth", "chronic_hypertension", "diabetes",
    "gestational_diabetes", "preeclampsia_history", "multiple_pregnancy", "smoking",
    "alcohol_use", "family_history",
]

# The six vital signs that cleaning fills with their median.
VITALS = ["age", "bmi", "blood_pressure", "gestational_age", "hb_level", "blood_glucose"]

# Inclusive ranges the registration form accepts for each feature.
INTAKE_RANGES = {
    "age": (15, 50),
    "bmi": (15.0, 50.0),
    "blood_pressure": (80, 200),
    "gestational_age": (1, 42),
    **{flag: (0, 1) for flag in FLAGS},
    "previous_miscarriages": (0, 3),
    "hb_level": (5.0, 15.0),
    "urine_protein": (0, 3),
    "blood_glucose": (50, 300),
}

# Values stored for features absent from a loaded file (the intake form's initial values).
CLINICAL_DEFAULTS = {
    "age": 25.0, "bmi": 25.0, "blood_pressure": 120.0, "gestational_age": 20.0,
    "hb_level": 11.0, "blood_glucose": 90.0,
}

# Systolic pressure assumed when a reading is missing.
DEFAULT_SYSTOLIC = 120.0

# Risk classes from least to most severe.
RISK_CLASSES = ["Low", "Medium", "High", "Critical"]

# Class indices follow alphabetical order of the class names.
CLASS_INDEX = {name: i for i, name in enumerate(sorted(RISK_CLASSES))}

# Text a cohort file may use for a missing cell (besides an empty cell).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
    "<NA>", "#N/A", "#NA",
]

# Placeholder identity given to cohort rows loaded without one.
PLACEHOLDER_NAME_PREFIX = "Patient_"
PLACEHOLDER_PHONE_PREFIX = "+123456"
PLACEHOLDER_VILLAGE = "Unknown Village"

# Note written on tasks created from the high-risk list, and the completion stamp.
FOLLOW_UP_NOTE = "VHW follow-up required"
COMPLETION_STAMP = " - Completed on "

# Gradient boosting settings of the risk model.
GBT_ROUNDS = 50
GBT_STEP = 0.1
GBT_DEPTH = 4
MODEL_SEED = 42

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "gravida", master: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints, snapshots and exports.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without one gets a
    fresh temporary folder, so tests and laptops work; a cluster without the setting is an
    error, since a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gravida-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run, under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


_STAGES: list[str] = []


def drop_stages(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process wrote, once no DataFrame needs them."""
    while _STAGES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_STAGES.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    This cuts the lineage: later actions read the written rows instead of recomputing the
    plan, every action sees the same rows (a plan that samples or numbers rows would
    otherwise be re-evaluated differently), and the table survives the loss of any executor.
    One write job, no second pass as a checkpoint of an unpersisted plan would need.
    """
    spark = df.sparkSession
    path = run_dir(spark, "stage")
    _STAGES.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
