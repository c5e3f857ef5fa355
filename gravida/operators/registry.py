"""Writes to the registry: defaults, constraint checks, inserts, appends and updates.

Parquet cannot update in place, so every operator here returns DataFrames (decisions, rows
to append, or a complete new version of a table) and leaves writing to the caller.  The
checks the registry's schema declares are enforced here: NOT NULL, value lists and unique
phones.  Foreign keys are reported, never enforced, as in the source registry.

"Earlier in the batch" rules (an earlier record already took this phone) are decided by
aggregation: the earliest qualifying record per phone is found with a map-side ``min`` and
joined back, so a phone repeated by a third of a batch costs one aggregate row, not one
task holding every copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import COMPLETION_STAMP, FOLLOW_UP_NOTE
from ..functions.parsing import ntz_literal
from ..schemas import TABLES
from .cleaning import intake_reasons
from .ordering import new_keys

# Column defaults the registry declares, applied to columns an insert omits.
TABLE_DEFAULTS = {
    "mothers": {"risk_score": 0.0},
    "vhws": {},
    "appointments": {"status": "Scheduled", "reminder_sent": False},
    "follow_ups": {"status": "Pending"},
    "notifications": {"status": "pending"},
    "sync_log": {},
}
# Columns stamped with the insert time when omitted.
NOW_COLUMNS = {
    "mothers": ["created_at"], "vhws": ["created_at"], "appointments": ["created_at"],
    "follow_ups": ["assigned_date"], "notifications": ["created_at"], "sync_log": [],
}
VISIT_TYPES = ["Antenatal", "Postnatal"]
VISIT_STATUSES = ["Scheduled", "Attended", "Missed"]
TASK_STATUSES = ["Pending", "Completed", "Failed"]
PRIORITIES = ["low", "medium", "high", "urgent"]


def apply_defaults(df: DataFrame, table: str, now: dt.datetime,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Rows shaped as ``table``: given columns as they are (an explicit NULL stays NULL),
    omitted ones from the declared default, the insert time, or NULL.  ``keep`` lists extra
    columns to carry along (a request id, say)."""
    schema = TABLES[table]
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in TABLE_DEFAULTS[table]:
            cols.append(F.lit(TABLE_DEFAULTS[table][f.name]).cast(f.dataType).alias(f.name))
        elif f.name in NOW_COLUMNS[table]:
            cols.append(ntz_literal(now).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*keep, *cols)


# The checks each registry table declares: required columns, allowed values, unique phones.
NOT_NULL = {
    "mothers": ["name"], "vhws": ["name"], "appointments": ["appointment_date"],
    "follow_ups": [], "notifications": [], "sync_log": [],
}
VALUE_LISTS = {
    "appointments": {"appointment_type": VISIT_TYPES, "status": VISIT_STATUSES},
    "follow_ups": {"status": TASK_STATUSES},
    "notifications": {"priority": PRIORITIES},
}
UNIQUE_PHONE = {"mothers", "vhws"}


def check_constraints(batch: DataFrame, existing: DataFrame, table: str,
                      order: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Check rows bound for ``table`` against its declared constraints.

    Adds ``reasons`` (sorted): ``<column>_missing`` for a required column that is NULL,
    ``<column>_invalid`` for a value outside its list (NULL passes a list), and
    ``duplicate_phone`` where phones are unique and the phone is already in ``existing`` or
    held by an earlier row of the batch in ``order``.  Foreign keys are not checked here
    (see :func:`gravida.operators.reports.registry_orphans`).

    Returns (accepted rows, rejected rows with their reasons).
    """
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c}_missing")) for c in NOT_NULL[table]
              if c in batch.columns]
    for c, allowed in VALUE_LISTS.get(table, {}).items():
        if c in batch.columns:
            checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(allowed), F.lit(f"{c}_invalid")))
    checked = batch.withColumn("_own", F.array_compact(F.array(*checks)) if checks
                               else F.array().cast("array<string>"))
    if table in UNIQUE_PHONE and "phone" in batch.columns:
        key = list(order)[-1] if order else batch.columns[0]
        first = first_per_phone(checked.where(F.size("_own") == 0), list(order) or [key], key)
        checked = checked.join(_taken_phones(existing), "phone", "left").join(first, "phone", "left")
        duplicate = F.col("phone").isNotNull() & (
            F.col("_taken").isNotNull()
            | (F.col("_first").isNotNull() & (_order_struct(list(order) or [key], key) > F.col("_first"))))
        checked = checked.withColumn("_own", F.concat("_own", F.when(
            duplicate, F.array(F.lit("duplicate_phone"))).otherwise(F.array().cast("array<string>"))))
        checked = checked.drop("_taken", "_first")
    decided = checked.withColumn("reasons", F.array_sort("_own")).drop("_own")
    return decided.where(F.size("reasons") == 0), decided.where(F.size("reasons") > 0)


def _known(df: DataFrame, key: str, targets: DataFrame, out: str = "_known") -> DataFrame:
    """Add ``out``: true when ``key`` names an ``id`` of ``targets``, where ids are unique.

    The ids are joined as they are: Spark can then split a key that a tenth of ``df`` shares."""
    ids = targets.select(F.col("id").alias("_tid")).where(F.col("_tid").isNotNull())
    return (df.join(ids, df[key] == ids["_tid"], "left")
            .withColumn(out, F.col("_tid").isNotNull()).drop("_tid"))


def visit_reasons(type_col: str = "appointment_type", date_col: str = "appointment_date") -> Column:
    """The appointments table's checks: a date is required and the type, when given, must be
    exactly one of the listed types."""
    return F.array_compact(F.array(
        F.when(F.col(date_col).isNull(), F.lit("date_missing")),
        F.when(F.col(type_col).isNotNull() & ~F.col(type_col).isin(VISIT_TYPES), F.lit("type_invalid")),
    ))


def check_visit_constraints(requests: DataFrame, mothers: DataFrame) -> DataFrame:
    """Add ``reasons`` (sorted), ``accepted`` and ``orphan`` (a non-NULL mother id that names
    no mother; reported, not refused)."""
    checked = _known(requests, "mother_id", mothers)
    return (checked.withColumn("reasons", F.array_sort(visit_reasons()))
            .withColumn("accepted", F.size("reasons") == 0)
            .withColumn("orphan", F.col("mother_id").isNotNull() & ~F.col("_known"))
            .drop("_known"))


def schedule_appointments(requests: DataFrame, mothers: DataFrame, appointments: DataFrame,
                          now: dt.datetime,
                          order: Sequence[str] = ("requested_at", "request_id")
                          ) -> tuple[DataFrame, DataFrame]:
    """Decide each visit request and build the appointments rows to append.

    A request is refused for an unknown or NULL mother, a missing date, or a type not exactly
    ``Antenatal`` or ``Postnatal`` (NULL passes).  Past dates and repeats are accepted.
    Accepted requests get ids above the table's maximum in ``order``.

    Returns (decisions ``request_id, accepted, reasons, appointment_id``, new rows).
    """
    checked = _known(requests, "mother_id", mothers)
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(~F.col("_known"), F.lit("unknown_mother")),
        F.when(F.col("appointment_date").isNull(), F.lit("date_missing")),
        F.when(F.col("appointment_type").isNotNull() & ~F.col("appointment_type").isin(VISIT_TYPES),
               F.lit("type_invalid")),
    )))
    decided = checked.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
    wanted = ["request_id", "mother_id", "appointment_date", "appointment_type"]
    accepted = decided.where("accepted").select(*wanted, *[c for c in order if c not in wanted])
    keyed = new_keys(accepted.dropDuplicates(["request_id"]), appointments, "id", list(order))
    new_rows = apply_defaults(keyed, "appointments", now, keep=["request_id"])
    ids = new_rows.select("request_id", F.col("id").alias("appointment_id"))
    decisions = (decided.join(ids, "request_id", "left")
                 .select("request_id", "accepted", "reasons", "appointment_id"))
    return decisions, new_rows.drop("request_id")


def first_per_phone(df: DataFrame, order: Sequence[str], key: str, out: str = "_first") -> DataFrame:
    """One row per non-NULL phone: the smallest (order..., key) struct among ``df``'s rows."""
    fields = list(order) + ([key] if key not in order else [])
    return (df.where(F.col("phone").isNotNull())
            .groupBy("phone").agg(F.min(F.struct(*fields)).alias(out)))


def _order_struct(order: Sequence[str], key: str) -> Column:
    return F.struct(*[F.col(c) for c in list(order) + ([key] if key not in order else [])])


def _taken_phones(mothers: DataFrame) -> DataFrame:
    return (mothers.where(F.col("phone").isNotNull()).select("phone").distinct()
            .withColumn("_taken", F.lit(True)))


def insert_or_ignore(batch: DataFrame, mothers: DataFrame,
                     order: Sequence[str] = ("received_at", "intake_id"),
                     key: str = "intake_id") -> DataFrame:
    """Add ``inserted``: false for records with a NULL name, or whose phone is already in
    ``mothers`` or taken by an earlier inserted record.  NULL phones never conflict.

    The earliest named record per phone is found by a map-side ``min`` over the batch; a
    record whose phone is already registered is skipped whatever its place, so that ``min``
    need not look at the registry.  Both per-phone tables join the batch on the phone, so
    the batch is shuffled once.
    """
    named = batch.where(F.col("name").isNotNull())
    first = first_per_phone(named, order, key)
    decided = batch.join(_taken_phones(mothers), "phone", "left").join(first, "phone", "left")
    inserted = (F.col("name").isNotNull() & F.col("_taken").isNull()
                & (F.col("phone").isNull() | (_order_struct(order, key) == F.col("_first"))))
    return decided.withColumn("inserted", F.coalesce(inserted, F.lit(False))).drop("_taken", "_first")


def register_decisions(batch: DataFrame, mothers: DataFrame,
                       order: Sequence[str] = ("received_at", "intake_id"),
                       key: str = "intake_id") -> DataFrame:
    """Validate a batch of intake records and decide which are registered.

    Adds ``reasons`` (sorted): the form rules broken, plus ``duplicate_phone`` when the phone
    equals a registered mother's or that of an earlier accepted record, and ``accepted``.
    The earliest valid record per phone is the only one that can be accepted for it; when
    the phone is already registered none is, so the per-phone ``min`` ignores the registry.
    """
    checked = batch.withColumn("_form", intake_reasons(batch))
    first = first_per_phone(checked.where(F.size("_form") == 0), order, key)
    checked = checked.join(_taken_phones(mothers), "phone", "left").join(first, "phone", "left")
    duplicate = F.col("phone").isNotNull() & (
        F.col("_taken").isNotNull() | (F.col("_first").isNotNull() & (_order_struct(order, key) > F.col("_first"))))
    reasons = F.array_sort(F.concat("_form", F.when(duplicate, F.array(F.lit("duplicate_phone")))
                                    .otherwise(F.array().cast("array<string>"))))
    return (checked.withColumn("reasons", reasons)
            .withColumn("accepted", F.size("reasons") == 0)
            .drop("_form", "_taken", "_first"))


def mothers_rows(records: DataFrame, now: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    """Shape accepted records (an ``id``, identity, features, optional score and breakdown)
    as mothers rows; integer features are rounded to whole numbers.  ``keep`` lists extra
    columns to carry along in front."""
    schema = TABLES["mothers"]
    shaped = records
    for f in schema.fields:
        if f.name in records.columns and f.dataType.typeName() in ("integer", "long") and f.name != "id":
            shaped = shaped.withColumn(f.name, F.round(F.col(f.name).cast("double")).try_cast(f.dataType))
    return apply_defaults(shaped, "mothers", now, keep=keep)


def bulk_load(cohort_raw: DataFrame, mothers: DataFrame, model, now: dt.datetime,
              order: str = "row_id") -> tuple[DataFrame, DataFrame]:
    """Clean, score and stage a whole cohort file as mothers rows under placeholder identities.

    Rows are taken in ``order``; the n-th (from 0) is named ``Patient_<n>`` with phone ``+123456`` and n in at least four
    digits.  A row is ignored when its phone is already registered (placeholder phones
    are distinct, so no two rows of one file collide).  Present features are stored as
    cleaned, absent ones with their clinical defaults; the score is ``model``'s prediction.

    Returns (new mothers rows with ``row_id`` in front, keyed above the table's maximum id
    in ``order``; every row with an ``inserted`` flag).
    """
    from .cleaning import clean_cohort, fill_clinical_defaults, placeholder_identity

    cleaned = fill_clinical_defaults(clean_cohort(cohort_raw))
    named = placeholder_identity(cleaned, order)
    decided = (named.join(_taken_phones(mothers), "phone", "left")
               .withColumn("inserted", F.col("_taken").isNull()).drop("_taken"))
    keyed = new_keys(decided.where("inserted").drop("inserted"), mothers, "id", [order])
    scored = model.with_breakdown(model.predict(keyed)).drop("risk_level", "severity",
                                                             "all_probabilities")
    return mothers_rows(scored, now, keep=[order]), decided


def create_follow_ups(mothers: DataFrame, follow_ups: DataFrame, now: dt.datetime,
                      vhw_id: int = 1, threshold: float = 0.5,
                      score_col: str = "risk_score") -> DataFrame:
    """One new ``Pending`` task per mother scored above ``threshold``, assigned to
    ``vhw_id``, with ids above the table's maximum in (score descending, mother id) order."""
    chosen = mothers.where(F.col(score_col) > threshold).select(
        F.col("id").alias("mother_id"), F.col(score_col).alias("_score"))
    keyed = new_keys(chosen, follow_ups, "id", [F.desc("_score"), F.asc("mother_id")])
    tasks = keyed.select("id", "mother_id", F.lit(vhw_id).cast("long").alias("vhw_id"),
                         F.lit(FOLLOW_UP_NOTE).alias("notes"))
    return apply_defaults(tasks, "follow_ups", now)


def tasks_for_missed_visits(missed: DataFrame, mothers: DataFrame, follow_ups: DataFrame, vhws: DataFrame,
                            default_vhw: int = 1) -> DataFrame:
    """One row per registered mother with visits in ``missed``: ``mother_id, missed_visits, follow_up_id,
    vhw_id``.

    A mother without a pending task gets one, with an id above the table's maximum in ``mother_id``
    order.  It goes to her assigned worker, or to ``default_vhw`` if that names none.  For others
    both columns are NULL.  Visits are counted per mother before any join.
    """
    counted = missed.groupBy("mother_id").agg(F.count("*").alias("missed_visits"))
    people = mothers.select(F.col("id").alias("mother_id"), F.col("assigned_vhw_id").alias("_vhw"))
    pending = follow_ups.where(F.col("status") == "Pending").select("mother_id").distinct()
    late = counted.join(people, "mother_id")
    new = new_keys(_known(late.join(pending, "mother_id", "left_anti"), "_vhw", vhws, "_works"),
                   follow_ups, "id", ["mother_id"], out="follow_up_id")
    tasks = new.select("mother_id", "follow_up_id",
                       F.when(F.col("_works"), F.col("_vhw")).otherwise(F.lit(default_vhw)).cast("long").alias("vhw_id"))
    return late.drop("_vhw").join(tasks, "mother_id", "left")


def merge_groups(mothers: DataFrame, groups: DataFrame) -> DataFrame:
    """``mothers`` with each group (``id``, ``group_id``) made one record under its lowest id.

    Every column takes its value from the first record of the group, by id, that has one.  Found by
    aggregation, so no task holds a whole group.
    """
    own = groups.select(F.col("id").alias("_member"), F.col("group_id").alias("_group"))
    grouped = mothers.join(own, F.col("id") == F.col("_member"))

    def first_value(c: str) -> Column:
        return F.min(F.when(F.col(c).isNotNull(), F.struct("id", c)))[c].alias(c)

    merged = grouped.groupBy("_group").agg(*[first_value(c) for c in mothers.columns if c != "id"])
    alone = mothers.join(own, F.col("id") == F.col("_member"), "left_anti")
    return alone.unionByName(merged.withColumnRenamed("_group", "id"))


def resolve_actions(actions: DataFrame, mothers: DataFrame) -> DataFrame:
    """The mother each completion request names: its ``mother_id`` when given, else the
    lowest id among mothers with exactly that name.  Unresolved requests drop out."""
    by_name = mothers.groupBy("name").agg(F.min("id").alias("_by_name"))
    return (actions.join(by_name, actions["mother_name"] == by_name["name"], "left")
            .select("action_id", F.coalesce(actions["mother_id"], F.col("_by_name")).alias("mother_id"))
            .where(F.col("mother_id").isNotNull()))


def complete_follow_ups(follow_ups: DataFrame, mothers: DataFrame, actions: DataFrame,
                        as_of: dt.date) -> DataFrame:
    """The whole follow_ups table after applying completion requests.

    Every task of a mother named by k >= 1 requests becomes ``Completed`` and its notes get
    the completion stamp k times; NULL notes stay NULL; other tasks are unchanged.
    """
    counts = (resolve_actions(actions, mothers).groupBy("mother_id")
              .agg(F.count(F.lit(1)).cast("int").alias("_k")))
    stamp = COMPLETION_STAMP + as_of.isoformat()
    joined = follow_ups.join(counts, "mother_id", "left")
    hit = F.col("_k").isNotNull()
    return joined.select(
        "id", "mother_id", "vhw_id", "assigned_date",
        F.when(hit, F.lit("Completed")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.concat(F.col("notes"), F.repeat(F.lit(stamp), F.col("_k"))))
        .otherwise(F.col("notes")).alias("notes"))


# --- the same results in SQL, with the fixed insert time 2025-01-01 00:00:00 ------------------

APPLY_DEFAULTS_SQL = """
SELECT request_id, mother_id, appointment_date, appointment_type, 'Scheduled' AS status,
  false AS reminder_sent, TIMESTAMP '2025-01-01 00:00:00' AS created_at
FROM appointment_requests
"""

CHECK_CONSTRAINTS_SQL = """
SELECT request_id, len(reasons) = 0 AS accepted, reasons,
  mother_id IS NOT NULL AND mother_id NOT IN (SELECT id FROM mothers) AS orphan
FROM (SELECT *, list_sort(list_filter([
    CASE WHEN appointment_date IS NULL THEN 'date_missing' END,
    CASE WHEN appointment_type IS NOT NULL AND appointment_type NOT IN ('Antenatal', 'Postnatal')
         THEN 'type_invalid' END], lambda x: x IS NOT NULL)) AS reasons
      FROM appointment_requests)
"""

SCHEDULE_APPOINTMENTS_SQL = """
WITH decided AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN mother_id IS NULL OR mother_id NOT IN (SELECT id FROM mothers) THEN 'unknown_mother' END,
      CASE WHEN appointment_date IS NULL THEN 'date_missing' END,
      CASE WHEN appointment_type IS NOT NULL AND appointment_type NOT IN ('Antenatal', 'Postnatal')
           THEN 'type_invalid' END], lambda x: x IS NOT NULL)) AS reasons
  FROM appointment_requests)
SELECT request_id, len(reasons) = 0 AS accepted, reasons,
  CASE WHEN len(reasons) = 0 THEN (SELECT coalesce(max(id), 0) FROM appointments)
    + row_number() OVER (PARTITION BY len(reasons) = 0 ORDER BY requested_at, request_id) END
    AS appointment_id
FROM decided
"""

ASSIGN_IDS_SQL = """
SELECT intake_id, (SELECT coalesce(max(id), 0) FROM mothers)
  + row_number() OVER (ORDER BY received_at, intake_id) AS id
FROM (SELECT DISTINCT ON (intake_id) * FROM intake_forms)
"""

CREATE_FOLLOW_UPS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM follow_ups)
  + row_number() OVER (ORDER BY risk_score DESC, id) AS id, id AS mother_id,
  CAST(1 AS BIGINT) AS vhw_id, TIMESTAMP '2025-01-01 00:00:00' AS assigned_date,
  'Pending' AS status, 'VHW follow-up required' AS notes
FROM mothers WHERE risk_score > 0.5
"""

COMPLETE_FOLLOW_UPS_SQL = """
WITH resolved AS (
  SELECT coalesce(a.mother_id, (SELECT min(m.id) FROM mothers m WHERE m.name = a.mother_name)) AS mother_id
  FROM follow_up_actions a),
counts AS (SELECT mother_id, count(*) AS k FROM resolved WHERE mother_id IS NOT NULL GROUP BY mother_id)
SELECT f.id, f.mother_id, f.vhw_id, f.assigned_date,
  CASE WHEN c.k IS NOT NULL THEN 'Completed' ELSE f.status END AS status,
  CASE WHEN c.k IS NOT NULL THEN f.notes || repeat(' - Completed on 2025-01-01', CAST(c.k AS INTEGER))
       ELSE f.notes END AS notes
FROM follow_ups f LEFT JOIN counts c ON f.mother_id = c.mother_id
"""

INSERT_OR_IGNORE_SQL = """
WITH batch AS (SELECT DISTINCT ON (intake_id) * FROM intake_forms),
eligible AS (SELECT * FROM batch WHERE name IS NOT NULL
             AND (phone IS NULL OR phone NOT IN (SELECT phone FROM mothers WHERE phone IS NOT NULL))),
chosen AS (
  SELECT intake_id FROM (SELECT intake_id, row_number() OVER (PARTITION BY phone
                           ORDER BY received_at, intake_id) AS r FROM eligible WHERE phone IS NOT NULL)
  WHERE r = 1
  UNION ALL SELECT intake_id FROM eligible WHERE phone IS NULL)
SELECT b.intake_id, c.intake_id IS NOT NULL AS inserted
FROM batch b LEFT JOIN chosen c ON b.intake_id = c.intake_id
"""


def _register_sql() -> str:
    from .cleaning import INTAKE_REASONS_SQL

    return f"""
WITH batch AS (SELECT *, {INTAKE_REASONS_SQL} AS form FROM (SELECT DISTINCT ON (intake_id) * FROM intake_forms)),
taken AS (SELECT DISTINCT phone FROM mothers WHERE phone IS NOT NULL),
firsts AS (
  SELECT phone, min((received_at, intake_id)) AS first FROM batch
  WHERE len(form) = 0 AND phone NOT IN (SELECT phone FROM taken) GROUP BY phone),
decided AS (
  SELECT b.intake_id, b.received_at, list_sort(list_concat(b.form, CASE WHEN b.phone IS NOT NULL AND (
      b.phone IN (SELECT phone FROM taken) OR (f.first IS NOT NULL AND (b.received_at, b.intake_id) > f.first))
      THEN ['duplicate_phone'] ELSE [] END)) AS reasons
  FROM batch b LEFT JOIN firsts f ON b.phone = f.phone)
SELECT intake_id, len(reasons) = 0 AS accepted, reasons,
  CASE WHEN len(reasons) = 0 THEN (SELECT coalesce(max(id), 0) FROM mothers)
    + row_number() OVER (PARTITION BY len(reasons) = 0 ORDER BY received_at, intake_id) END AS mother_id
FROM decided
"""


REGISTER_MOTHERS_SQL = _register_sql()
