"""Cleaning and labelling of clinical cohort files.

A cohort file arrives as text: missing-value tokens, pressures written ``133/93``, integers
written ``1.0``, units and junk.  These operators turn it into numbers, fill gaps with exact
medians, and label rows with the rule-based risk score, all as column expressions and
aggregations that Spark distributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (CLASS_INDEX, CLINICAL_DEFAULTS, FEATURES, INTAKE_RANGES, PLACEHOLDER_NAME_PREFIX,
                      PLACEHOLDER_PHONE_PREFIX, PLACEHOLDER_VILLAGE, RISK_CLASSES, VITALS, materialize)
from ..functions.parsing import nan_to_null, systolic, systolic_malformed, to_number
from ..functions.risk import level_from_points, rule_points
from .ordering import positions, running_totals


def parse_systolic(df: DataFrame, column: str = "blood_pressure") -> DataFrame:
    """Replace a text pressure column by its systolic number and add ``bp_malformed``.

    Missing readings become 120; unreadable ones become NULL with ``bp_malformed`` true.  A
    frame without the column is returned unchanged.
    """
    if column not in df.columns:
        return df
    return df.withColumns({
        "bp_malformed": systolic_malformed(column),
        column: systolic(column),
    })


def numeric_features(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Read each present feature column as a number: pressure by :func:`parse_systolic`, the
    rest as trimmed decimal text; missing tokens and unreadable text become NULL."""
    out = parse_systolic(df) if "blood_pressure" in columns else df
    return out.withColumns({
        c: (to_number(c) if dict(df.dtypes)[c] == "string" else nan_to_null(F.col(c).cast("double")))
        for c in columns if c in df.columns and c != "blood_pressure"
    })


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding the exact median of each column's non-NULL values.

    The median is the mean of the two middle values when their count is even.  Values are first
    counted per (column, value), which Spark combines map-side.  Running totals over ranges of
    values then show where the middle lies, so no task holds more than one range of a column.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), nan_to_null(F.col(c).cast("double")).alias("v"))
        for c in columns
    ]))
    counted = (df.select(pairs.alias("kv"))
               .select("kv.k", "kv.v")
               .where(F.col("v").isNotNull())
               .groupBy("k", "v").count())
    ranked = running_totals(counted, ["v"], ["count"], group=["k"])
    sizes = ranked.groupBy(F.col("k").alias("_k")).agg(F.max("cum_count").alias("n"))  # a row per column

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("cum_count") >= position, F.col("v")))

    middles = ranked.join(F.broadcast(sizes), F.col("k") == F.col("_k")).groupBy("k").agg(
        ((value_at(F.ceil(F.col("n") / 2)) + value_at(F.floor(F.col("n") / 2) + 1)) / 2).alias("m"))
    return middles.groupBy().pivot("k", list(columns)).agg(F.first("m"))


def fill_with(df: DataFrame, values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs of ``columns`` from the one-row frame ``values``.

    The row is read as one scalar subquery, run once and inlined into the projection, so
    filling costs no join.
    """
    row = values.select(F.struct(*[F.col(c).cast("double").alias(c) for c in columns])).scalar()
    return (df.withColumn("_fill", row)
            .withColumns({c: F.coalesce(F.col(c).cast("double"), F.col("_fill")[c]) for c in columns})
            .drop("_fill"))


def coerce_vitals(df: DataFrame) -> DataFrame:
    """Make the six vitals numeric and fill their gaps with each column's exact median."""
    present = [c for c in VITALS if c in df.columns]
    parsed = numeric_features(df, present)
    return fill_with(parsed, exact_medians(parsed, present), present)


def impute_median(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Fill every listed column with its exact, interpolated median; an all-NULL column stays
    NULL."""
    present = [c for c in columns if c in df.columns]
    return fill_with(df, exact_medians(df, present), present)


def _parsed(raw: DataFrame) -> DataFrame:
    """The numbers of a raw cohort, stored: medians and filling both read them, and parsing costs more."""
    parsed = numeric_features(raw, FEATURES)
    return materialize(parsed if "bp_malformed" in parsed.columns else parsed.withColumn("bp_malformed", F.lit(False)))


def clean_cohort(raw: DataFrame) -> DataFrame:
    """Clean a raw cohort: parse pressure, read every feature as a number, and fill the six
    vitals with their exact medians over the whole file.  One row per input row."""
    parsed = _parsed(raw)
    filled = fill_with(parsed, exact_medians(parsed, VITALS), VITALS)
    keep = [c for c in raw.columns if c not in FEATURES and c != "risk_level"]
    return filled.select(*keep, *[F.col(c).cast("double") for c in FEATURES],
                         *(["risk_level"] if "risk_level" in raw.columns else []),
                         F.coalesce("bp_malformed", F.lit(False)).alias("bp_malformed"))


def clean_and_impute(raw: DataFrame) -> DataFrame:
    """:func:`clean_cohort` followed by :func:`impute_median` of every feature, in one pass.

    Filling a vital with its median leaves that median unchanged, so the medians of all 18
    parsed columns serve both steps: one aggregation over the file instead of two.
    """
    parsed = _parsed(raw)
    filled = fill_with(parsed, exact_medians(parsed, FEATURES), FEATURES)
    keep = [c for c in raw.columns if c not in FEATURES and c != "risk_level"]
    return filled.select(*keep, *[F.col(c).cast("double") for c in FEATURES],
                         *(["risk_level"] if "risk_level" in raw.columns else []),
                         F.coalesce("bp_malformed", F.lit(False)).alias("bp_malformed"))


def align_features(df: DataFrame, out: str = "features") -> DataFrame:
    """Add ``out``: the 18 features in model order as doubles; absent or NULL gives 0."""
    values = [
        F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)) if c in df.columns else F.lit(0.0)
        for c in FEATURES
    ]
    return df.withColumn(out, F.array(*values))


def fill_clinical_defaults(df: DataFrame) -> DataFrame:
    """Add every feature absent from ``df`` with its stored default (0 for flags and counts).
    Present columns, NULLs included, pass unchanged."""
    return df.withColumns({
        c: F.lit(CLINICAL_DEFAULTS.get(c, 0.0)).cast("double")
        for c in FEATURES if c not in df.columns
    })


def placeholder_identity(df: DataFrame, order: str = "row_id") -> DataFrame:
    """Invent a name, phone and village for rows loaded without them.

    ``n`` is the row's 0-based rank in ``order``: name ``Patient_<n>``, phone ``+123456``
    followed by ``n`` with at least four digits, village ``Unknown Village``.
    """
    ranked = positions(df, [order], out="_n")
    n = F.col("_n") - 1
    return ranked.withColumns({
        "name": F.concat(F.lit(PLACEHOLDER_NAME_PREFIX), n.cast("string")),
        "phone": F.concat(F.lit(PLACEHOLDER_PHONE_PREFIX), F.format_string("%04d", n)),
        "village": F.lit(PLACEHOLDER_VILLAGE),
    }).drop("_n")


def intake_reasons(df: DataFrame) -> Column:
    """Sorted list of the registration form rules a record breaks (empty when valid)."""
    checks = [
        F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit("name")),
        F.when(F.col("phone").isNull() | (F.col("phone") == ""), F.lit("phone")),
    ]
    for c in FEATURES:
        lo, hi = INTAKE_RANGES[c]
        value = F.col(c).cast("double") if c in df.columns else F.lit(None).cast("double")
        checks.append(F.when(value.isNull() | F.isnan(value) | ~value.between(lo, hi), F.lit(c)))
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate_intake(df: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted failed fields) and ``valid`` to intake records."""
    return (df.withColumn("reasons", intake_reasons(df))
            .withColumn("valid", F.size("reasons") == 0))


def label_cohort(clean: DataFrame) -> DataFrame:
    """Add the rule-based ``rule_points`` (hundredths), ``rule_score`` and ``rule_level``."""
    return (clean.withColumn("rule_points", rule_points(present=clean.columns))
            .withColumn("rule_score", F.col("rule_points") / F.lit(100.0))
            .withColumn("rule_level", level_from_points("rule_points")))


def label_distribution(cohort: DataFrame, label: str = "risk_level") -> DataFrame:
    """Rows per label exactly as stored, most frequent first (NULL is a label of its own)."""
    return (cohort.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc_nulls_first(label)))


def labelled_rows(cohort: DataFrame, label: str = "risk_level") -> tuple[DataFrame, DataFrame]:
    """Split a cohort into rows with a known class label and rejected, unlabelled rows."""
    known = F.col(label).isin(RISK_CLASSES)
    return cohort.where(known), cohort.where(~F.coalesce(known, F.lit(False)))


def encode_labels(cohort: DataFrame, label: str = "risk_level",
                  out: str = "label_index") -> tuple[DataFrame, DataFrame]:
    """Encode class labels alphabetically (Critical 0, High 1, Low 2, Medium 3).

    Returns (encoded rows, rejected rows whose label is not a known class)."""
    accepted, rejected = labelled_rows(cohort, label)
    mapping = F.create_map(*[x for name, idx in sorted(CLASS_INDEX.items())
                             for x in (F.lit(name), F.lit(idx))])
    return accepted.withColumn(out, mapping[F.col(label)].cast("int")), rejected


def top_up_classes(cohort: DataFrame, order: str = "row_id", label: str = "risk_level",
                   classes: Sequence[str] = RISK_CLASSES, minimum: int = 2) -> DataFrame:
    """Copies that bring every class to ``minimum`` rows.

    For a class holding c < minimum rows, the first minimum - c labelled rows in ``order`` are
    copied under that class.  Returns only the copies: ``source_<order>`` and the new label.
    """
    spark = cohort.sparkSession
    labelled = cohort.where(F.col(label).isin(list(classes)))
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    wanted = spark.createDataFrame([(c,) for c in classes], f"{label} string")
    short = (wanted.join(counts, label, "left")
             .withColumn("_deficit", F.lit(minimum) - F.coalesce("_c", F.lit(0)))
             .where(F.col("_deficit") > 0))
    first = (labelled.select(order).orderBy(order).limit(minimum)
             .withColumn("_rank", F.row_number().over(Window.orderBy(order))))
    copies = short.withColumn("_rank", F.explode(F.sequence(F.lit(1), F.col("_deficit"))))
    return (copies.join(first, "_rank")
            .select(F.col(order).alias(f"source_{order}"), F.col(label)))


def first_rows(df: DataFrame, n: int = 1000, order: str = "row_id") -> DataFrame:
    """The first ``n`` rows in file order (all when fewer)."""
    return df.orderBy(order).limit(n)


# --- the same results in SQL -----------------------------------------------------------------

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_number(text: str) -> str:
    """SQL reading trimmed text as a decimal number, NULL otherwise."""
    from ..functions.parsing import NUMBER_PATTERN

    pattern = NUMBER_PATTERN.strip("^$")
    return (f"CASE WHEN regexp_full_match(trim({text}), '{pattern}') "
            f"THEN CAST(trim({text}) AS DOUBLE) END")


def _parsed_cohort_sql() -> str:
    from ..config import MISSING_TOKENS

    tokens = _sql_list(MISSING_TOKENS)
    head = "split_part(blood_pressure, '/', 1)"
    cols = []
    for c in FEATURES:
        if c == "blood_pressure":
            cols.append(f"CASE WHEN blood_pressure IS NULL OR blood_pressure IN ({tokens}) THEN 120.0 "
                        f"ELSE {_sql_number(head)} END AS blood_pressure")
        else:
            cols.append(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {_sql_number(c)} END AS {c}")
    malformed = (f"(blood_pressure IS NOT NULL AND blood_pressure NOT IN ({tokens}) AND "
                 f"{_sql_number(head)} IS NULL) AS bp_malformed")
    return ("SELECT row_id, source_file, risk_level, " + ", ".join(cols) + ", " + malformed +
            " FROM cohort_raw")


PARSED_COHORT_SQL = _parsed_cohort_sql()

PARSE_SYSTOLIC_SQL = f"SELECT row_id, blood_pressure, bp_malformed FROM ({PARSED_COHORT_SQL})"

# The cleaned cohort: parsed features, the six vitals filled with their exact medians.
CLEAN_COHORT_SQL = (
    f"WITH parsed AS ({PARSED_COHORT_SQL}) SELECT row_id, source_file, "
    + ", ".join(f"coalesce({c}, (SELECT median({c}) FROM parsed)) AS {c}" if c in VITALS else c
                for c in FEATURES)
    + ", risk_level, bp_malformed FROM parsed")

COERCE_VITALS_SQL = f"SELECT row_id, {', '.join(VITALS)} FROM ({CLEAN_COHORT_SQL})"

IMPUTE_MEDIAN_SQL = (
    f"WITH clean AS ({CLEAN_COHORT_SQL}) SELECT row_id, "
    + ", ".join(f"coalesce({c}, (SELECT median({c}) FROM clean)) AS {c}" for c in FEATURES)
    + " FROM clean")

STANDARDIZE_SQL = (
    f"WITH imputed AS ({IMPUTE_MEDIAN_SQL}) SELECT row_id, "
    + ", ".join(f"({c} - (SELECT avg({c}) FROM imputed)) / (SELECT CASE WHEN stddev_pop({c}) = 0 "
                f"THEN 1.0 ELSE stddev_pop({c}) END FROM imputed) AS {c}" for c in FEATURES)
    + " FROM imputed")


def _rule_points_sql() -> str:
    from ..functions.risk import RULE_POINTS

    ops = {"==": "="}
    return " + ".join(f"(CASE WHEN {c} {ops.get(op, op)} {v} THEN {p} ELSE 0 END)"
                      for p, c, op, v in RULE_POINTS)


RULE_POINTS_SQL = _rule_points_sql()

LABEL_COHORT_SQL = f"""
SELECT row_id, CAST(points AS INTEGER) AS rule_points, points / 100.0 AS rule_score,
  CASE WHEN points <= 30 THEN 'Low' WHEN points <= 60 THEN 'Medium' WHEN points <= 80 THEN 'High'
       ELSE 'Critical' END AS rule_level, risk_level
FROM (SELECT row_id, risk_level, {RULE_POINTS_SQL} AS points FROM ({CLEAN_COHORT_SQL}))
"""

LABEL_DISTRIBUTION_SQL = "SELECT risk_level, count(*) AS rows FROM cohort_raw GROUP BY risk_level"

ENCODE_LABELS_SQL = """
SELECT row_id, risk_level, CAST(CASE risk_level WHEN 'Critical' THEN 0 WHEN 'High' THEN 1
  WHEN 'Low' THEN 2 ELSE 3 END AS INTEGER) AS label_index
FROM cohort_raw WHERE risk_level IN ('Critical', 'High', 'Low', 'Medium')
"""

FIRST_ROWS_SQL = "SELECT * FROM cohort_raw ORDER BY row_id LIMIT 1000"

PLACEHOLDER_IDENTITY_SQL = """
SELECT row_id, 'Patient_' || CAST(n AS VARCHAR) AS name, '+123456' || printf('%04d', n) AS phone,
  'Unknown Village' AS village
FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS n FROM cohort_raw)
"""

TOP_UP_CLASSES_SQL = """
WITH labelled AS (SELECT row_id FROM cohort_raw WHERE risk_level IN ('Low', 'Medium', 'High', 'Critical')),
first AS (SELECT row_id, row_number() OVER (ORDER BY row_id) AS r FROM labelled ORDER BY row_id LIMIT 2),
classes AS (SELECT * FROM (VALUES ('Low'), ('Medium'), ('High'), ('Critical')) t(risk_level)),
short AS (SELECT c.risk_level, 2 - count(x.risk_level) AS deficit FROM classes c
          LEFT JOIN (SELECT risk_level FROM cohort_raw) x ON x.risk_level = c.risk_level
          GROUP BY c.risk_level)
SELECT first.row_id AS source_row_id, short.risk_level FROM short JOIN first ON first.r <= short.deficit
"""

ALIGN_FEATURES_SQL = (
    "SELECT intake_id, [" + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in FEATURES)
    + "] AS features FROM (SELECT DISTINCT ON (intake_id) * FROM intake_forms)")


def _intake_reasons_sql() -> str:
    checks = ["CASE WHEN name IS NULL OR name = '' THEN 'name' END",
              "CASE WHEN phone IS NULL OR phone = '' THEN 'phone' END"]
    for c in FEATURES:
        lo, hi = INTAKE_RANGES[c]
        checks.append(f"CASE WHEN {c} IS NULL OR NOT ({c} BETWEEN {lo} AND {hi}) THEN '{c}' END")
    return "list_sort(list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL))"


INTAKE_REASONS_SQL = _intake_reasons_sql()

VALIDATE_INTAKE_SQL = (
    f"SELECT intake_id, len(reasons) = 0 AS valid, reasons FROM (SELECT intake_id, "
    f"{INTAKE_REASONS_SQL} AS reasons FROM (SELECT DISTINCT ON (intake_id) * FROM intake_forms))")
