"""Report and worklist jobs over a registry folder.

Each job takes the session and the folder holding the registry tables and returns the
report as a lazy DataFrame.  Worklists that workers take into the field are also written as
CSV under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize, run_dir
from ..operators import messaging, monitoring, reports, worklists
from ..sources.csv import export_csv
from ..sources.catalog import append_rows, open_registry, update_rows, writing
from ..sources.folders import write_table
from ..sources.tables import read_table, read_visits
from .common import AS_OF, NOW, SENDER, load


def _exported(worklist: DataFrame, name: str, *order) -> DataFrame:
    """``worklist``, computed once, exported as CSV and returned in ``order``."""
    once = materialize(worklist).orderBy(*order)
    export_csv(once, f"{run_dir(worklist.sparkSession, name)}/csv")
    return once


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts for the dashboard."""
    mothers, appointments = load(spark, root, "mothers", "appointments")
    return reports.dashboard_kpis(mothers, appointments)


def recent_mothers(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest registrations."""
    (mothers,) = load(spark, root, "mothers")
    return reports.recent_mothers(mothers)


def high_risk_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty mothers above 0.5 with triage level; also exported as CSV."""
    (mothers,) = load(spark, root, "mothers")
    out = reports.high_risk_worklist(mothers)
    return _exported(out, "high-risk-worklist", F.desc("risk_score"), "id")


def risk_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Every mother above 0.4 with due date and colour; also exported as CSV."""
    (mothers,) = load(spark, root, "mothers")
    out = reports.risk_watchlist(mothers)
    return _exported(out, "risk-watchlist", F.desc("risk_score"), "id")


def overdue_appointments(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Overdue visits with contacts and triage level; also exported as CSV."""
    (mothers,) = load(spark, root, "mothers")
    out = worklists.overdue_appointments(read_visits(spark, root, before=as_of), mothers, as_of)
    return _exported(out, "overdue-appointments", F.desc_nulls_last("risk_score"), "appointment_id")


def pending_follow_ups(spark: SparkSession, root: str) -> DataFrame:
    """Pending tasks with the mother's contacts, newest first."""
    follow_ups, mothers = load(spark, root, "follow_ups", "mothers")
    return worklists.pending_follow_ups(follow_ups, mothers)


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Mothers per analytics risk band."""
    (mothers,) = load(spark, root, "mothers")
    return reports.risk_distribution(mothers)


def attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Appointments per visit type and status."""
    (appointments,) = load(spark, root, "appointments")
    return reports.attendance_summary(appointments)


def village_risk(spark: SparkSession, root: str) -> DataFrame:
    """Mothers, mean stored score and high-risk mothers per village."""
    (mothers,) = load(spark, root, "mothers")
    return reports.village_risk(mothers)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each registry table."""
    names = ["mothers", "vhws", "appointments", "follow_ups", "notifications"]
    return reports.table_counts(dict(zip(names, load(spark, root, *names))))


def mother_directory(spark: SparkSession, root: str) -> DataFrame:
    """Id, name and phone of every mother."""
    (mothers,) = load(spark, root, "mothers")
    return reports.mother_directory(mothers)


def verify_registration(spark: SparkSession, root: str) -> DataFrame:
    """For each submitted intake name, how many mothers carry it."""
    intake, mothers = load(spark, root, "intake_forms", "mothers")
    return reports.verify_registration(intake, mothers)


def risk_label(spark: SparkSession, root: str) -> DataFrame:
    """Each mother's stored score and its right-closed level."""
    (mothers,) = load(spark, root, "mothers")
    return reports.risk_labels(mothers)


def triage_level(spark: SparkSession, root: str) -> DataFrame:
    """Each mother's triage level."""
    (mothers,) = load(spark, root, "mothers")
    return reports.triage_levels(mothers)


def risk_color(spark: SparkSession, root: str) -> DataFrame:
    """Each mother's watchlist colour."""
    (mothers,) = load(spark, root, "mothers")
    return reports.risk_colors(mothers)


def rule_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Rule points and score of each mother from her stored features."""
    (mothers,) = load(spark, root, "mothers")
    return reports.rule_risk_scores(mothers)


def vhw_caseload(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up tasks per worker by status."""
    follow_ups, vhws = load(spark, root, "follow_ups", "vhws")
    return reports.vhw_caseload(follow_ups, vhws)


def village_attendance(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Attended, missed and overdue visits and the attendance rate per village."""
    appointments, mothers = load(spark, root, "appointments", "mothers")
    return reports.village_attendance(appointments, mothers, as_of)


def approx_village_risk_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of stored scores per village."""
    (mothers,) = load(spark, root, "mothers")
    return reports.approx_village_risk_quantiles(mothers)


def approx_distinct_mothers(spark: SparkSession, root: str) -> DataFrame:
    """Visits and approximate distinct mothers per month."""
    (appointments,) = load(spark, root, "appointments")
    return reports.approx_distinct_mothers(appointments)


def approx_vital_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians of the six cleaned vitals."""
    (cohort,) = load(spark, root, "cohort_raw")
    return reports.approx_vital_medians(cohort)


def registry_orphans(spark: SparkSession, root: str) -> DataFrame:
    """References to missing mothers or workers across the registry."""
    tables = load(spark, root, "mothers", "vhws", "appointments", "follow_ups", "notifications")
    return reports.registry_orphans(*tables)


def appointment_reminders(spark: SparkSession, root: str, target: str | None = None,
                          as_of: dt.date = AS_OF, now: dt.datetime = NOW) -> DataFrame:
    """Reminders for upcoming visits, appended to the outbox as pending messages.

    Every such visit is returned.  Only those with a phone and a text are queued and marked as
    reminded, so the others are tried again once the gap is filled.
    """
    target = open_registry(spark, root, target, "appointment_reminders")
    with writing(spark, target, "appointments", "notifications"):
        mothers, notifications = load(spark, target, "mothers", "notifications")
        visits = read_visits(spark, target, since=as_of)
        reminders = materialize(messaging.appointment_reminders(visits, mothers, as_of, SENDER))
        complete = reminders.where((F.trim("phone") != "") & F.col("message").isNotNull())
        append_rows(messaging.outbox_rows(complete, notifications, now), target, "notifications")
        update_rows(complete.select(F.col("appointment_id").alias("id"), F.lit(True).alias("reminder_sent")),
                    target, "appointments")
    return reminders.select("appointment_id", "phone", "message")


def risk_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert text for each mother with a phone and a readable stored prediction."""
    (mothers,) = load(spark, root, "mothers")
    return messaging.risk_alerts(mothers, SENDER)


def probability_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per-class probabilities from each mother's stored prediction, with labels."""
    (mothers,) = load(spark, root, "mothers")
    return messaging.probability_breakdown(mothers)


def village_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Villages with mothers and the workers assigned to them."""
    mothers, vhws = load(spark, root, "mothers", "vhws")
    return reports.village_coverage(mothers, vhws)


def expected_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Expected deliveries per month and how many are high-risk."""
    (mothers,) = load(spark, root, "mothers")
    return reports.expected_deliveries(mothers)


def worker_backlog(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Pending tasks per worker by age on the reporting date."""
    follow_ups, vhws = load(spark, root, "follow_ups", "vhws")
    return reports.worker_backlog(follow_ups, vhws, now)


def reminder_coverage(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Upcoming visits per village: reminded, and reachable by phone."""
    (mothers,) = load(spark, root, "mothers")
    return reports.reminder_coverage(read_visits(spark, root, since=as_of), mothers, as_of)


def visit_gaps(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Mothers who wait more than four weeks from their last attended to their next visit."""
    appointments, mothers = load(spark, root, "appointments", "mothers")
    return worklists.visit_gaps(appointments, mothers, as_of)


def risk_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per month and risk band, with the band's share of the month."""
    (mothers,) = load(spark, root, "mothers")
    return reports.risk_mix_by_month(mothers)


def care_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every registration, visit, task and message of each mother, in order."""
    return reports.care_timeline(*load(spark, root, "mothers", "appointments", "follow_ups", "notifications"))


def worker_worklists(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each health worker's mothers who need attention; also exported as one CSV per worker."""
    mothers, vhws, follow_ups = load(spark, root, "mothers", "vhws", "follow_ups")
    lists = materialize(worklists.worker_worklists(mothers, vhws, read_visits(spark, root, before=as_of), follow_ups, as_of))
    export_csv(lists.repartition("vhw_id").sortWithinPartitions("vhw_id", "position"),
               f"{run_dir(spark, 'worker-worklists')}/csv", by=["vhw_id"])
    return lists


def visit_dropout(spark: SparkSession, root: str) -> DataFrame:
    """How many mothers of each registration month reach a first, second and further antenatal visit."""
    return monitoring.visit_dropout(*load(spark, root, "mothers", "appointments"))


def research_extract(spark: SparkSession, root: str) -> DataFrame:
    """The registry without identities, written to a folder of its own beside the number left out."""
    (mothers,) = load(spark, root, "mothers")
    out = run_dir(spark, "research-extract")
    write_table(monitoring.research_extract(mothers), out, "extract")
    extract = read_table(spark, out, "extract")
    write_table(mothers.agg(F.count("*").alias("mothers")).withColumn(
        "left_out", F.col("mothers") - extract.agg(F.count("*")).scalar()), out, "summary")
    return extract


def duplicate_mothers(spark: SparkSession, root: str) -> DataFrame:
    """Mothers who share name, village and age with another record, by group."""
    return monitoring.duplicate_mothers(*load(spark, root, "mothers"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per risk feature, how registered mothers differ from the training cohort."""
    return monitoring.feature_drift(*load(spark, root, "cohort_raw", "mothers"))
