"""Dashboard and analytics reports over the registry.

Each report is one lazy plan: Parquet scans with pruned columns and pushed filters, partial
(map-side) aggregation, and at most one join.  Where a report needs facts per mother
(visits per village), the facts are first aggregated per mother so that a mother with a huge
number of visits costs one row in the join, not millions.

The ``*_SQL`` constants state each report's result in plain SQL over tables of the same
names; the tests check the Spark plans against them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import VITALS, materialize
from ..functions.risk import risk_band, risk_color, risk_label, rule_points, triage_level
from .cleaning import numeric_features
from .ordering import broadcast_if_small, positions


def _count_if(cond) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# --- headline counts -----------------------------------------------------------------------

DASHBOARD_KPIS_SQL = """
SELECT (SELECT count(*) FROM mothers) AS total_mothers,
       (SELECT count(*) FROM appointments) AS total_appointments,
       (SELECT count(*) FROM appointments WHERE status = 'Missed') AS missed_appointments,
       (SELECT count(*) FROM mothers WHERE risk_score > 0.5) AS high_risk_mothers
"""


def dashboard_kpis(mothers: DataFrame, appointments: DataFrame,
                   high_risk_above: float = 0.5) -> DataFrame:
    """One row: mothers, appointments, appointments with status ``Missed``, and mothers
    scored above ``high_risk_above``.  One aggregate per table; the appointments figures
    enter as one scalar subquery."""
    a = appointments.agg(F.struct(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("status") == "Missed").alias("missed"))).scalar()
    return mothers.agg(F.count(F.lit(1)).alias("total_mothers"),
                       _count_if(F.col("risk_score") > high_risk_above).alias("high_risk_mothers")) \
        .select("total_mothers", a["total"].alias("total_appointments"),
                a["missed"].alias("missed_appointments"), "high_risk_mothers")


TABLE_COUNTS_SQL = """
SELECT 'mothers' AS table_name, count(*) AS rows FROM mothers
UNION ALL SELECT 'vhws', count(*) FROM vhws
UNION ALL SELECT 'appointments', count(*) FROM appointments
UNION ALL SELECT 'follow_ups', count(*) FROM follow_ups
UNION ALL SELECT 'notifications', count(*) FROM notifications
"""


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- lists of mothers ---------------------------------------------------------------------

RECENT_MOTHERS_SQL = """
SELECT id, name, age, risk_score, created_at FROM mothers
ORDER BY created_at DESC NULLS LAST, id LIMIT 10
"""


def recent_mothers(mothers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest registrations (NULL times last, ties by id)."""
    return (mothers.select("id", "name", "age", "risk_score", "created_at")
            .orderBy(F.desc_nulls_last("created_at"), F.asc("id")).limit(k))


HIGH_RISK_WORKLIST_SQL = """
SELECT id, name, phone, village, risk_score, created_at, age, bmi, blood_pressure,
       CASE WHEN risk_score > 0.8 THEN 'Critical' WHEN risk_score > 0.6 THEN 'High'
            ELSE 'Medium' END AS triage_level
FROM mothers WHERE risk_score > 0.5 ORDER BY risk_score DESC, id LIMIT 20
"""


def high_risk_worklist(mothers: DataFrame, threshold: float = 0.5, k: int = 20,
                       score_col: str = "risk_score") -> DataFrame:
    """Top ``k`` mothers scored above ``threshold``, highest first, with triage level."""
    return (mothers.where(F.col(score_col) > threshold)
            .select("id", "name", "phone", "village", score_col, "created_at", "age", "bmi",
                    "blood_pressure")
            .orderBy(F.desc(score_col), F.asc("id")).limit(k)
            .withColumn("triage_level", triage_level(score_col)))


RISK_WATCHLIST_SQL = """
SELECT id, name, phone, village, risk_score, edd, created_at,
       CASE WHEN risk_score > 0.7 THEN 'red' WHEN risk_score > 0.4 THEN 'orange'
            ELSE 'green' END AS risk_color
FROM mothers WHERE risk_score > 0.4 ORDER BY risk_score DESC, id
"""


def risk_watchlist(mothers: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Every mother scored above ``threshold``, highest first, with due date and colour."""
    return (mothers.where(F.col("risk_score") > threshold)
            .select("id", "name", "phone", "village", "risk_score", "edd", "created_at",
                    risk_color("risk_score").alias("risk_color"))
            .orderBy(F.desc("risk_score"), F.asc("id")))


MOTHER_DIRECTORY_SQL = "SELECT id, name, phone FROM mothers"


def mother_directory(mothers: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``id, name, phone`` of every mother, or of those whose id is in ``ids``."""
    out = mothers.select("id", "name", "phone")
    if ids is not None:
        out = out.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    return out


# --- bands and scores per mother ----------------------------------------------------------

RISK_DISTRIBUTION_SQL = """
SELECT CASE WHEN risk_score >= 0.8 THEN 'Critical' WHEN risk_score >= 0.6 THEN 'High'
            WHEN risk_score >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_level,
       count(*) AS count
FROM mothers GROUP BY 1
"""


def risk_distribution(mothers: DataFrame) -> DataFrame:
    """Mothers per analytics band; NULL scores fall in Low; empty bands are absent."""
    return (mothers.select(risk_band("risk_score").alias("risk_level"))
            .groupBy("risk_level").agg(F.count(F.lit(1)).alias("count")))


RISK_LABEL_SQL = """
SELECT id, risk_score,
       CASE WHEN risk_score IS NULL THEN NULL WHEN risk_score <= 0.3 THEN 'Low'
            WHEN risk_score <= 0.6 THEN 'Medium' WHEN risk_score <= 0.8 THEN 'High'
            ELSE 'Critical' END AS risk_level
FROM mothers
"""


def risk_labels(mothers: DataFrame) -> DataFrame:
    """Each mother's stored score and its right-closed level."""
    return mothers.select("id", "risk_score", risk_label("risk_score").alias("risk_level"))


TRIAGE_LEVEL_SQL = """
SELECT id, CASE WHEN risk_score > 0.8 THEN 'Critical' WHEN risk_score > 0.6 THEN 'High'
                ELSE 'Medium' END AS triage_level
FROM mothers
"""


def triage_levels(mothers: DataFrame) -> DataFrame:
    """Each mother's worker triage level."""
    return mothers.select("id", triage_level("risk_score").alias("triage_level"))


RISK_COLOR_SQL = """
SELECT id, CASE WHEN risk_score > 0.7 THEN 'red' WHEN risk_score > 0.4 THEN 'orange'
                ELSE 'green' END AS risk_color
FROM mothers
"""


def risk_colors(mothers: DataFrame) -> DataFrame:
    """Each mother's watchlist colour."""
    return mothers.select("id", risk_color("risk_score").alias("risk_color"))


RULE_RISK_SCORE_SQL = """
SELECT id, CAST(rule_points AS INTEGER) AS rule_points, rule_points / 100.0 AS rule_score FROM (
  SELECT id,
    (CASE WHEN chronic_hypertension = 1 THEN 30 ELSE 0 END)
  + (CASE WHEN preeclampsia_history = 1 THEN 25 ELSE 0 END)
  + (CASE WHEN blood_pressure > 140 THEN 20 ELSE 0 END)
  + (CASE WHEN diabetes = 1 THEN 20 ELSE 0 END)
  + (CASE WHEN multiple_pregnancy = 1 THEN 20 ELSE 0 END)
  + (CASE WHEN urine_protein > 0 THEN 20 ELSE 0 END)
  + (CASE WHEN gestational_diabetes = 1 THEN 15 ELSE 0 END)
  + (CASE WHEN blood_glucose > 140 THEN 15 ELSE 0 END)
  + (CASE WHEN age > 35 THEN 10 ELSE 0 END)
  + (CASE WHEN age < 20 THEN 10 ELSE 0 END)
  + (CASE WHEN bmi > 30 THEN 10 ELSE 0 END)
  + (CASE WHEN smoking = 1 THEN 10 ELSE 0 END)
  + (CASE WHEN alcohol_use = 1 THEN 10 ELSE 0 END)
  + (CASE WHEN hb_level < 11 THEN 10 ELSE 0 END)
  + (CASE WHEN bmi < 18.5 THEN 5 ELSE 0 END) AS rule_points
  FROM mothers)
"""


def rule_risk_scores(mothers: DataFrame) -> DataFrame:
    """Rule points (hundredths) and rule score of each mother from her stored features."""
    return (mothers.select("id", rule_points().alias("rule_points"))
            .withColumn("rule_score", F.col("rule_points") / F.lit(100.0)))


# --- grouped reports ----------------------------------------------------------------------

ATTENDANCE_SUMMARY_SQL = """
SELECT appointment_type, status, count(*) AS count FROM appointments GROUP BY 1, 2
"""


def attendance_summary(appointments: DataFrame) -> DataFrame:
    """Appointments per (visit type, status); NULL is a value of its own."""
    return (appointments.groupBy("appointment_type", "status")
            .agg(F.count(F.lit(1)).alias("count")))


VILLAGE_RISK_SQL = """
SELECT village, count(*) AS total_mothers, avg(risk_score) AS avg_risk,
       count(*) FILTER (WHERE risk_score > 0.6) AS high_risk_count
FROM mothers GROUP BY village ORDER BY avg_risk DESC NULLS LAST, village
"""


def village_risk(mothers: DataFrame, high_risk_above: float = 0.6) -> DataFrame:
    """Per village as stored: mothers, mean stored score, and mothers above the threshold."""
    return (mothers.groupBy("village").agg(
        F.count(F.lit(1)).alias("total_mothers"),
        F.avg("risk_score").alias("avg_risk"),
        _count_if(F.col("risk_score") > high_risk_above).alias("high_risk_count"))
        .orderBy(F.desc_nulls_last("avg_risk"), F.asc("village")))


VHW_CASELOAD_SQL = """
SELECT f.vhw_id, v.name AS vhw_name,
       count(*) FILTER (WHERE f.status = 'Pending') AS pending,
       count(*) FILTER (WHERE f.status = 'Completed') AS completed,
       count(*) FILTER (WHERE f.status = 'Failed') AS failed,
       count(*) FILTER (WHERE f.status IS NULL OR f.status NOT IN ('Pending', 'Completed', 'Failed')) AS other,
       count(*) AS total
FROM follow_ups f LEFT JOIN vhws v ON f.vhw_id = v.id
GROUP BY f.vhw_id, v.name
"""


def vhw_caseload(follow_ups: DataFrame, vhws: DataFrame) -> DataFrame:
    """Tasks per worker by status, with the worker's name.

    Tasks are counted per worker first (map-side), so a worker holding half of all tasks
    costs one row before the join with the worker table.
    """
    status = F.col("status")
    counts = follow_ups.groupBy("vhw_id").agg(
        _count_if(status == "Pending").alias("pending"),
        _count_if(status == "Completed").alias("completed"),
        _count_if(status == "Failed").alias("failed"),
        _count_if(status.isNull() | ~status.isin("Pending", "Completed", "Failed")).alias("other"),
        F.count(F.lit(1)).alias("total"))
    names = broadcast_if_small(vhws.select(F.col("id").alias("vhw_id"), F.col("name").alias("vhw_name")))
    return (counts.join(names, "vhw_id", "left")
            .select("vhw_id", "vhw_name", "pending", "completed", "failed", "other", "total"))


VILLAGE_ATTENDANCE_SQL = """
SELECT m.village, count(*) AS visits,
       count(*) FILTER (WHERE a.status = 'Attended') AS attended,
       count(*) FILTER (WHERE a.status = 'Missed') AS missed,
       count(*) FILTER (WHERE a.status = 'Scheduled' AND a.appointment_date < DATE '2025-01-01') AS overdue,
       CASE WHEN count(*) FILTER (WHERE a.status IN ('Attended', 'Missed')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE a.status = 'Attended')::DOUBLE
                 / count(*) FILTER (WHERE a.status IN ('Attended', 'Missed')) END AS attendance_rate
FROM appointments a JOIN mothers m ON a.mother_id = m.id
GROUP BY m.village
"""


def village_attendance(appointments: DataFrame, mothers: DataFrame, as_of: dt.date) -> DataFrame:
    """Visits, attended, missed and overdue visits per village, and the attendance rate.

    Visits are first counted per mother, then joined to mothers (one row per mother on each
    side), then summed per village: no mother's visit volume can skew the join.
    """
    status = F.col("status")
    per_mother = appointments.groupBy("mother_id").agg(
        F.count(F.lit(1)).alias("visits"),
        _count_if(status == "Attended").alias("attended"),
        _count_if(status == "Missed").alias("missed"),
        _count_if((status == "Scheduled") & (F.col("appointment_date") < F.lit(as_of))).alias("overdue"))
    joined = per_mother.join(mothers.select(F.col("id").alias("mother_id"), "village"), "mother_id")
    out = joined.groupBy("village").agg(*[F.sum(c).cast("long").alias(c)
                                         for c in ("visits", "attended", "missed", "overdue")])
    decided = F.col("attended") + F.col("missed")
    return out.withColumn("attendance_rate",
                          F.when(decided > 0, F.col("attended") / decided.cast("double")))


VERIFY_REGISTRATION_SQL = """
SELECT n.name, count(m.id) AS mothers_count, count(m.id) > 0 AS saved
FROM (SELECT DISTINCT name FROM intake_forms WHERE name IS NOT NULL) n
LEFT JOIN mothers m ON m.name = n.name
GROUP BY n.name
"""


def verify_registration(names: DataFrame, mothers: DataFrame, name_col: str = "name") -> DataFrame:
    """For each distinct submitted name, how many mothers carry exactly that name."""
    wanted = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    counts = mothers.groupBy("name").agg(F.count(F.lit(1)).alias("mothers_count"))
    return (wanted.join(counts, "name", "left")
            .select("name", F.coalesce("mothers_count", F.lit(0)).cast("long").alias("mothers_count"))
            .withColumn("saved", F.col("mothers_count") > 0))


# --- approximate reports for very large registries ----------------------------------------

def approx_village_risk_quantiles(mothers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per village as stored: scored mothers, and approximate median and 90th percentile of
    the stored score.  Sketches merge map-side, so a huge village is never one task's rows."""
    q = F.percentile_approx("risk_score", [0.5, 0.9], accuracy)
    return (mothers.groupBy("village")
            .agg(F.count("risk_score").alias("mothers"), q.alias("_q"))
            .select("village", "mothers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_mothers(appointments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: visits (exact) and distinct mothers (HyperLogLog, ~``rsd``)."""
    return (appointments.groupBy(F.date_format("appointment_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.approx_count_distinct("mother_id", rsd).alias("mothers")))


def approx_vital_medians(cohort_raw: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per vital, after coercion and before filling: values present and approximate median."""
    parsed = numeric_features(cohort_raw.select(*VITALS), VITALS)
    row = parsed.agg(*[F.count(c).alias(f"n_{c}") for c in VITALS],
                     *[F.percentile_approx(c, 0.5, accuracy).alias(f"m_{c}") for c in VITALS])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"),
                 F.col(f"m_{c}").cast("double").alias("median"))
        for c in VITALS
    ]))
    return row.select(stacked.alias("s")).select("s.*")


# --- referential checks -------------------------------------------------------------------

REGISTRY_ORPHANS_SQL = """
SELECT 'appointments' AS table_name, 'mother_id' AS column_name, id AS row_id, mother_id AS missing_id
  FROM appointments WHERE mother_id IS NOT NULL AND mother_id NOT IN (SELECT id FROM mothers)
UNION ALL
SELECT 'follow_ups', 'mother_id', id, mother_id
  FROM follow_ups WHERE mother_id IS NOT NULL AND mother_id NOT IN (SELECT id FROM mothers)
UNION ALL
SELECT 'follow_ups', 'vhw_id', id, vhw_id
  FROM follow_ups WHERE vhw_id IS NOT NULL AND vhw_id NOT IN (SELECT id FROM vhws)
UNION ALL
SELECT 'notifications', 'user_id', id, user_id
  FROM notifications WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM mothers)
UNION ALL
SELECT 'mothers', 'assigned_vhw_id', id, assigned_vhw_id
  FROM mothers WHERE assigned_vhw_id IS NOT NULL AND assigned_vhw_id NOT IN (SELECT id FROM vhws)
"""


def missing_references(facts: DataFrame, table: str, column: str, targets: DataFrame) -> DataFrame:
    """Distinct non-NULL values of ``column`` that name no ``id`` of ``targets``, tagged with
    the table and column.  Values are reduced to distinct ids map-side first, so a heavily
    referenced id costs one row."""
    keys = targets.select(F.col("id").alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    referenced = facts.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    return (referenced.join(keys, "_ref", "left_anti")
            .select(F.lit(table).alias("_table"), F.lit(column).alias("_column"), "_ref"))


def referencing_rows(facts: DataFrame, table: str, column: str, missing: DataFrame) -> DataFrame:
    """The rows of ``facts`` whose ``column`` is among the ``missing`` ids of that table."""
    ids = missing.where((F.col("_table") == table) & (F.col("_column") == column)).select("_ref")
    return (facts.join(ids, F.col(column) == F.col("_ref"), "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col("id").alias("row_id"), F.col(column).alias("missing_id")))


def registry_orphans(mothers: DataFrame, vhws: DataFrame, appointments: DataFrame,
                     follow_ups: DataFrame, notifications: DataFrame) -> DataFrame:
    """Every reference to a missing mother or worker; reported, never refused.

    The missing ids of all five references are found from distinct ids and written once;
    when their number is checked to be small they are broadcast, so the fact tables are
    filtered in place rather than shuffled.
    """
    references = [
        (appointments, "appointments", "mother_id", mothers),
        (follow_ups, "follow_ups", "mother_id", mothers),
        (follow_ups, "follow_ups", "vhw_id", vhws),
        (notifications, "notifications", "user_id", mothers),
        (mothers, "mothers", "assigned_vhw_id", vhws),
    ]
    found = missing_references(*references[0])
    for ref in references[1:]:
        found = found.unionByName(missing_references(*ref))
    missing = broadcast_if_small(materialize(found), max_rows=1_000_000)
    out = None
    for facts, table, column, _targets in references:
        part = referencing_rows(facts, table, column, missing)
        out = part if out is None else out.unionByName(part)
    return out


# --- coverage and delivery planning ----------------------------------------------------------

def village_key(c) -> Column:
    """A village name compared loosely: spaces collapsed and trimmed, lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


VILLAGE_COVERAGE_SQL = r"""
WITH m AS (SELECT lower(trim(regexp_replace(village, '\s+', ' ', 'g'))) AS v, risk_score FROM mothers),
mv AS (SELECT v, count(*) AS mothers, count(*) FILTER (WHERE risk_score > 0.5) AS high_risk_mothers
       FROM m WHERE v IS NOT NULL AND v <> '' GROUP BY v),
w AS (SELECT DISTINCT id, lower(trim(regexp_replace(x, '\s+', ' ', 'g'))) AS v
      FROM (SELECT id, unnest(string_split(assigned_villages, ',')) AS x FROM vhws)),
wv AS (SELECT v, count(*) AS workers FROM w WHERE v <> '' GROUP BY v)
SELECT mv.v AS village, mothers, high_risk_mothers, coalesce(workers, 0) AS workers,
       coalesce(workers, 0) > 0 AS covered
FROM mv LEFT JOIN wv ON mv.v = wv.v
"""


def village_coverage(mothers: DataFrame, vhws: DataFrame, high_risk_above: float = 0.5) -> DataFrame:
    """Per village where mothers live: mothers, high-risk mothers, and the health workers
    whose assigned-village list names it; ``covered`` is false where no worker is assigned.

    Village names are compared loosely (case and spacing), since registrations and worker
    lists spell them differently.  Mothers are counted per village map-side before the join,
    so the join has one row per village on each side.
    """
    per_village = (mothers.select(village_key("village").alias("village"), "risk_score")
                   .where(F.col("village").isNotNull() & (F.col("village") != ""))
                   .groupBy("village").agg(
                       F.count(F.lit(1)).alias("mothers"),
                       _count_if(F.col("risk_score") > high_risk_above).alias("high_risk_mothers")))
    assigned = (vhws.select("id", F.explode(F.split("assigned_villages", ",")).alias("v"))
                .select("id", village_key("v").alias("village"))
                .where(F.col("village") != "").distinct()
                .groupBy("village").agg(F.count(F.lit(1)).alias("workers")))
    return (per_village.join(assigned, "village", "left")
            .select("village", "mothers", "high_risk_mothers",
                    F.coalesce("workers", F.lit(0)).cast("long").alias("workers"))
            .withColumn("covered", F.col("workers") > 0))


# Days from the last menstrual period to the expected delivery date (Naegele's rule).
GESTATION_DAYS = 280

EXPECTED_DELIVERIES_SQL = """
SELECT strftime(due, '%Y-%m') AS month, count(*) AS mothers,
       count(*) FILTER (WHERE risk_score > 0.5) AS high_risk_mothers
FROM (SELECT coalesce(edd, CAST(lmp + INTERVAL 280 DAY AS DATE)) AS due, risk_score FROM mothers)
WHERE due IS NOT NULL GROUP BY 1
"""


def expected_deliveries(mothers: DataFrame, high_risk_above: float = 0.5) -> DataFrame:
    """Expected deliveries per calendar month, and how many are high-risk.

    The due date is the recorded ``edd``, or ``lmp`` plus 280 days when only the last
    period is known; mothers with neither are not counted.
    """
    due = F.coalesce(F.col("edd"), F.date_add(F.col("lmp"), GESTATION_DAYS))
    return (mothers.select(due.alias("due"), "risk_score").where(F.col("due").isNotNull())
            .groupBy(F.date_format("due", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("mothers"),
                 _count_if(F.col("risk_score") > high_risk_above).alias("high_risk_mothers")))


WORKER_BACKLOG_SQL = """
SELECT f.vhw_id, v.name AS vhw_name, count(*) AS pending,
  count(*) FILTER (WHERE f.assigned_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY) AS under_week,
  count(*) FILTER (WHERE f.assigned_date < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY
                     AND f.assigned_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY) AS under_month,
  count(*) FILTER (WHERE f.assigned_date < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY) AS older,
  min(f.assigned_date) AS oldest_assigned
FROM follow_ups f LEFT JOIN vhws v ON f.vhw_id = v.id
WHERE f.status = 'Pending'
GROUP BY f.vhw_id, v.name
"""


def worker_backlog(follow_ups: DataFrame, vhws: DataFrame, now: dt.datetime) -> DataFrame:
    """Pending tasks per health worker by age at ``now``: assigned within the last week,
    within the last 30 days, or earlier (a NULL assignment date counts in ``pending`` only),
    with the oldest assignment, to rebalance caseloads.  Counted per worker map-side."""
    from ..functions.parsing import ntz_literal

    at = ntz_literal(now)
    assigned = F.col("assigned_date")
    week, month = F.expr("INTERVAL 7 DAYS"), F.expr("INTERVAL 30 DAYS")
    counts = (follow_ups.where(F.col("status") == "Pending").groupBy("vhw_id").agg(
        F.count(F.lit(1)).alias("pending"),
        _count_if(assigned >= at - week).alias("under_week"),
        _count_if((assigned < at - week) & (assigned >= at - month)).alias("under_month"),
        _count_if(assigned < at - month).alias("older"),
        F.min(assigned).alias("oldest_assigned")))
    names = broadcast_if_small(vhws.select(F.col("id").alias("vhw_id"), F.col("name").alias("vhw_name")))
    return (counts.join(names, "vhw_id", "left")
            .select("vhw_id", "vhw_name", "pending", "under_week", "under_month", "older",
                    "oldest_assigned"))


REMINDER_COVERAGE_SQL = """
SELECT m.village, count(*) AS upcoming,
  count(*) FILTER (WHERE a.reminder_sent) AS reminded,
  count(*) FILTER (WHERE m.phone IS NULL OR m.phone = '') AS unreachable
FROM appointments a JOIN mothers m ON a.mother_id = m.id
WHERE a.status = 'Scheduled' AND a.appointment_date >= DATE '2025-01-01'
GROUP BY m.village
"""


def reminder_coverage(appointments: DataFrame, mothers: DataFrame, as_of: dt.date) -> DataFrame:
    """Upcoming scheduled visits per village (as stored; NULL is a group): how many, how
    many already reminded, and how many belong to mothers without a phone to reach.

    Visits are counted per mother before the join, so the join has one row per mother."""
    upcoming = (appointments
                .where((F.col("status") == "Scheduled") & (F.col("appointment_date") >= F.lit(as_of)))
                .groupBy("mother_id").agg(F.count(F.lit(1)).alias("upcoming"),
                                          _count_if(F.col("reminder_sent")).alias("reminded")))
    people = mothers.select(F.col("id").alias("mother_id"), "village",
                            (F.col("phone").isNull() | (F.col("phone") == "")).alias("_no_phone"))
    return (upcoming.join(people, "mother_id").groupBy("village").agg(
        F.sum("upcoming").cast("long").alias("upcoming"),
        F.sum("reminded").cast("long").alias("reminded"),
        F.sum(F.when(F.col("_no_phone"), F.col("upcoming")).otherwise(0)).cast("long").alias("unreachable")))


def risk_mix_by_month(mothers: DataFrame) -> DataFrame:
    """``month, risk_level, count, share``: mothers per month of registration and analytics band,
    and the band's share of the month.  Mothers without a time form a month of NULL."""
    score = F.col("risk_score")
    level = F.when(score >= 0.8, "Critical").when(score >= 0.6, "High").when(score >= 0.4, "Medium").otherwise("Low")
    counted = mothers.groupBy(F.date_format("created_at", "yyyy-MM").alias("month"), level.alias("risk_level")).count()
    return counted.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("month")))


def care_timeline(mothers: DataFrame, appointments: DataFrame, follow_ups: DataFrame,
                  notifications: DataFrame) -> DataFrame:
    """``mother_id, kind, source_id, happened_at, status, position``: the events of each registered
    mother by time (unknown times last), kind and id.

    Places are taken in one global order and counted from each mother's first event, so a mother
    with a large share of all events does not end up in one task.
    """
    def events(df: DataFrame, kind: str, mother: str, time: str, status: str | None) -> DataFrame:
        return df.select(F.col(mother).alias("mother_id"), F.lit(kind).alias("kind"), F.col("id").alias("source_id"),
                         F.col(time).cast("timestamp_ntz").alias("happened_at"),
                         (F.col(status) if status else F.lit(None).cast("string")).alias("status"))

    others = events(appointments, "visit", "mother_id", "appointment_date", "status") \
        .unionByName(events(follow_ups, "follow_up", "mother_id", "assigned_date", "status")) \
        .unionByName(events(notifications, "message", "user_id", "created_at", "status"))
    known = mothers.select(F.col("id").alias("_id"))
    every = others.join(known, F.col("mother_id") == F.col("_id")).drop("_id") \
        .unionByName(events(mothers, "registration", "id", "created_at", None))
    placed = positions(every, ["mother_id", F.asc_nulls_last("happened_at"), "kind", "source_id"], out="_place")
    firsts = placed.groupBy(F.col("mother_id").alias("_mother")).agg(F.min("_place").alias("_first"))
    return placed.join(firsts, F.col("mother_id") == F.col("_mother")).select(
        "mother_id", "kind", "source_id", "happened_at", "status", (F.col("_place") - F.col("_first") + 1).alias("position"))
