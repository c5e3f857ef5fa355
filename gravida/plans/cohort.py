"""Cohort cleaning and labelling jobs over an input folder holding ``cohort_raw``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import FEATURES, VITALS, materialize, run_dir
from ..schemas import COHORT_RAW
from ..operators import cleaning
from ..operators.split import fit_scaler, standardize as scale
from ..operators.split import stratified_split as split_rows
from ..sources.catalog import append_rows, open_registry, show_part, writing
from ..sources.csv import export_csv, read_checked_csv
from ..sources.folders import folder_files, write_table
from ..sources.tables import read_table
from .common import load


def _cohort(spark: SparkSession, root: str) -> DataFrame:
    (cohort,) = load(spark, root, "cohort_raw")
    return cohort


def parse_systolic(spark: SparkSession, root: str) -> DataFrame:
    """Systolic pressure and the malformed flag of every cohort row."""
    raw = _cohort(spark, root).select("row_id", "blood_pressure")
    return cleaning.parse_systolic(raw).select("row_id", "blood_pressure", "bp_malformed")


def coerce_vitals(spark: SparkSession, root: str) -> DataFrame:
    """The six vitals of every cohort row, numeric, gaps filled with exact medians."""
    raw = _cohort(spark, root).select("row_id", *VITALS)
    return cleaning.coerce_vitals(raw).select("row_id", *VITALS)


def clean_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned cohort (not written)."""
    return cleaning.clean_cohort(_cohort(spark, root))


def clean_cohort_file(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw cohort and write it as CSV with a header under the shared folder."""
    cleaned = materialize(clean_cohort(spark, root))
    export_csv(cleaned, f"{run_dir(spark, 'clean-cohort')}/csv")
    return cleaned


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """All 18 features of the cleaned cohort with gaps filled by exact medians."""
    return cleaning.clean_and_impute(_cohort(spark, root)).select("row_id", *FEATURES)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Imputed features standardised with their own mean and population deviation."""
    imputed = impute_median(spark, root)
    return scale(imputed, fit_scaler(imputed, FEATURES), FEATURES).select("row_id", *FEATURES)


def label_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Rule points, score and level of every cleaned cohort row, beside its file label."""
    return cleaning.label_cohort(clean_cohort(spark, root)).select(
        "row_id", "rule_points", "rule_score", "rule_level", "risk_level")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows per label as stored, most frequent first."""
    return cleaning.label_distribution(_cohort(spark, root))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Class indices of labelled rows; the unlabelled rows are written as a rejection report."""
    encoded, rejected = cleaning.encode_labels(_cohort(spark, root).select("row_id", "risk_level"))
    write_table(rejected, run_dir(spark, "encode-labels"), "rejected_unlabelled")
    return encoded


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Train or test for every labelled cohort row (exact, class-proportional test counts)."""
    labelled, _rejected = cleaning.labelled_rows(_cohort(spark, root).select("row_id", "risk_level"))
    return split_rows(labelled).select("row_id", "risk_level", "split")


def top_up_classes(spark: SparkSession, root: str) -> DataFrame:
    """Relabelled copies that bring every risk class to two rows (none when no class is short)."""
    return cleaning.top_up_classes(_cohort(spark, root))


def first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 1,000 cohort rows in file order."""
    return cleaning.first_rows(_cohort(spark, root), 1000)


def placeholder_identity(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder name, phone and village for every cohort row."""
    ids = cleaning.placeholder_identity(_cohort(spark, root).select("row_id"))
    return ids.select("row_id", "name", "phone", "village")


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """The 18 model features of each intake record, in model order, missing as 0."""
    (intake,) = load(spark, root, "intake_forms")
    once = intake.dropDuplicates(["intake_id"])
    return cleaning.align_features(once).select("intake_id", "features")


def validate_intake(spark: SparkSession, root: str) -> DataFrame:
    """The registration-form rules each intake record breaks."""
    (intake,) = load(spark, root, "intake_forms")
    once = intake.dropDuplicates(["intake_id"])
    return cleaning.validate_intake(once).select("intake_id", "valid", "reasons")


def load_cohort_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the CSV files in the folder ``root`` that the registry ``target`` hasn't loaded yet.

    All lines of a run are stored in one write, to ``cohort_lines``, so a run that fails leaves none of
    its files half loaded.  Of these lines, the training cohort ``cohort_raw`` shows the whole ones and
    ``cohort_rejects`` those with too few or too many cells.  Returns the lines of the new files.
    """
    target = open_registry(spark, root, target, "load_cohort_files")
    with writing(spark, target, "cohort_lines"):
        known = spark.catalog.tableExists(f"`{target}`.cohort_lines")
        done = {r.path for r in read_table(spark, target, "cohort_lines").select("path").distinct().collect()} if known else set()
        lines = read_checked_csv(spark, [path for path in folder_files(spark, root, ".csv") if path not in done])
        stored = append_rows(lines, target, "cohort_lines")
        if not known:
            show_part(spark, target, "cohort_raw", "cohort_lines", COHORT_RAW.names, "reason IS NULL")
            show_part(spark, target, "cohort_rejects", "cohort_lines", ["source_file", "reason", "line"], "reason IS NOT NULL")
    return stored.drop("path")
