"""Registry write jobs: registration, bulk load, visits, follow-ups and merges.

Every job takes its requests from the input folder, and reads and changes the tables of a target
registry, where the next job finds the changes.  The target is the name of a registry in the catalog
(:mod:`gravida.sources.catalog`); a new one starts from the input folder's tables, which are never
written.  A job holds the tables that it changes until it is done.  Each job returns its decisions;
refused records and counts are further tables of the registry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FOLLOW_UP_NOTE, materialize, run_dir
from ..operators import messaging, monitoring, registry, reports, sync
from ..operators.ordering import new_keys
from ..sources.registry import init_registry as create_registry
from ..sources.catalog import append_rows, open_registry, replace_rows, update_rows, writing
from ..sources.folders import write_table
from ..sources.tables import read_table, read_visits
from .common import AS_OF, NOW, load, record_run, risk_model
from .sync import sync_to_cloud


INTAKE_ORDER = ["received_at", "intake_id"]


def _intake_once(spark: SparkSession, root: str) -> DataFrame:
    """The intake batch with redelivered copies counted once."""
    (intake,) = load(spark, root, "intake_forms")
    return intake.dropDuplicates(["intake_id"])


def init_registry(spark: SparkSession, root: str) -> DataFrame:
    """Create a registry in a new folder, seeding workers from ``root``'s ``vhws``."""
    (vhws,) = load(spark, root, "vhws")
    return create_registry(spark, run_dir(spark, "registry"), seed_vhws=vhws)


def apply_defaults(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Requested visits shaped as appointments rows, omitted columns from their defaults."""
    (requests,) = load(spark, root, "appointment_requests")
    given = requests.select("request_id", "mother_id", "appointment_date", "appointment_type")
    return registry.apply_defaults(given, "appointments", now, keep=["request_id"]).select(
        "request_id", "mother_id", "appointment_date", "appointment_type", "status",
        "reminder_sent", "created_at")


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """The registry key each new intake record would get, in arrival order."""
    (mothers,) = load(spark, root, "mothers")
    batch = _intake_once(spark, root).select(*INTAKE_ORDER)
    return new_keys(batch, mothers, "id", INTAKE_ORDER).select("intake_id", "id")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Check visit requests; accepted and refused requests are also written apart."""
    requests, mothers = load(spark, root, "appointment_requests", "mothers")
    checked = materialize(registry.check_visit_constraints(requests, mothers))
    out = run_dir(spark, "check-constraints")
    write_table(checked.where("accepted"), out, "requests_accepted")
    write_table(checked.where(~F.col("accepted")), out, "requests_rejected")
    return checked.select("request_id", "accepted", "reasons", "orphan")


def insert_or_ignore(spark: SparkSession, root: str, target: str | None = None,
                     now: dt.datetime = NOW) -> DataFrame:
    """Insert intake records, skipping nameless ones and taken phones; appends the inserted
    records as mothers rows and records the inserted and skipped counts."""
    target = open_registry(spark, root, target, "insert_or_ignore")
    with writing(spark, target, "mothers"):
        (mothers,) = load(spark, target, "mothers")
        batch = _intake_once(spark, root)
        decided = materialize(registry.insert_or_ignore(batch, mothers, INTAKE_ORDER))
        inserted = new_keys(decided.where("inserted"), mothers, "id", INTAKE_ORDER)
        append_rows(registry.mothers_rows(inserted, now), target, "mothers")
    record_run(decided.agg(F.count_if("inserted").alias("inserted"), F.count_if(~F.col("inserted")).alias("skipped")),
               target, "insert_or_ignore", now)
    return decided.select("intake_id", "inserted")


def register_mothers(spark: SparkSession, root: str, target: str | None = None,
                     now: dt.datetime = NOW) -> DataFrame:
    """Validate, score and append intake records; refused ones go to a quarantine
    table, and references to missing mothers or workers to an orphan report."""
    target = open_registry(spark, root, target, "register_mothers")
    model = risk_model(spark, root)
    with writing(spark, target, "mothers"):
        (mothers,) = load(spark, target, "mothers")
        decided = materialize(registry.register_decisions(_intake_once(spark, root), mothers, INTAKE_ORDER))
        accepted = materialize(new_keys(decided.where("accepted"), mothers, "id", INTAKE_ORDER))
        scored = model.with_breakdown(model.predict(accepted))
        append_rows(registry.mothers_rows(scored, now), target, "mothers")
    append_rows(decided.where(~F.col("accepted")), target, "intake_quarantine")
    tables = load(spark, target, "mothers", "vhws", "appointments", "follow_ups", "notifications")
    replace_rows(reports.registry_orphans(*tables), target, "orphans")
    ids = accepted.select("intake_id", F.col("id").alias("mother_id"))
    return (decided.join(ids, "intake_id", "left")
            .select("intake_id", "accepted", "reasons", "mother_id"))


def schedule_appointments(spark: SparkSession, root: str, target: str | None = None,
                          now: dt.datetime = NOW) -> DataFrame:
    """Decide visit requests; accepted ones become visits, refused ones are kept apart."""
    target = open_registry(spark, root, target, "schedule_appointments")
    (requests,) = load(spark, root, "appointment_requests")
    with writing(spark, target, "appointments"):
        mothers, appointments = load(spark, target, "mothers", "appointments")
        decisions, new_rows = registry.schedule_appointments(requests, mothers, appointments, now)
        decisions = materialize(decisions)
        append_rows(new_rows, target, "appointments")
    append_rows(decisions.where(~F.col("accepted")), target, "requests_refused")
    return decisions


def create_follow_ups(spark: SparkSession, root: str, target: str | None = None,
                      now: dt.datetime = NOW) -> DataFrame:
    """New pending tasks for every mother above 0.5, appended to the table."""
    target = open_registry(spark, root, target, "create_follow_ups")
    with writing(spark, target, "follow_ups"):
        mothers, follow_ups = load(spark, target, "mothers", "follow_ups")
        return append_rows(registry.create_follow_ups(mothers, follow_ups, now), target, "follow_ups")


def complete_follow_ups(spark: SparkSession, root: str, target: str | None = None,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Apply completion requests and store the new follow_ups rows."""
    target = open_registry(spark, root, target, "complete_follow_ups")
    (actions,) = load(spark, root, "follow_up_actions")
    with writing(spark, target, "follow_ups"):
        follow_ups, mothers = load(spark, target, "follow_ups", "mothers")
        return replace_rows(registry.complete_follow_ups(follow_ups, mothers, actions, as_of), target, "follow_ups")


def bulk_load_cohort(spark: SparkSession, root: str, target: str | None = None,
                     now: dt.datetime = NOW) -> DataFrame:
    """Clean, score and insert the whole cohort under placeholder identities; rows whose
    phone is already registered are ignored.  Appends to mothers and records the
    inserted and ignored counts."""
    target = open_registry(spark, root, target, "bulk_load")
    model = risk_model(spark, root)
    with writing(spark, target, "mothers"):
        (cohort,), (mothers,) = load(spark, root, "cohort_raw"), load(spark, target, "mothers")
        staged, decided = registry.bulk_load(cohort, mothers, model, now)
        new_rows = materialize(staged)
        figures = materialize(decided.agg(F.count_if("inserted").alias("inserted"), F.count_if(~F.col("inserted")).alias("ignored")))
        append_rows(new_rows.drop("row_id"), target, "mothers")
    record_run(figures, target, "bulk_load_cohort", now)
    return new_rows.select("id", "row_id", "name", "phone", "village", "risk_score")


def pull_from_cloud(spark: SparkSession, root: str, target: str | None = None,
                    now: dt.datetime = NOW) -> DataFrame:
    """Merge pulled records into mothers; records the pulled and refused counts."""
    target = open_registry(spark, root, target, "pull_from_cloud")
    (remote,) = load(spark, root, "remote_mothers")
    with writing(spark, target, "mothers"):
        (mothers,) = load(spark, target, "mothers")
        merged, kept_local, refused = sync.merge_pulled(mothers, remote, now)
        merged = materialize(merged)
        incoming = merged.where(F.col("source") == "remote").drop("source")
        replace_rows(kept_local.unionByName(registry.mothers_rows(incoming, now)), target, "mothers")
    record_run(incoming.agg(F.count("*").alias("pulled")).withColumn("refused", refused.agg(F.count("*")).scalar()),
               target, "pull_from_cloud", now)
    return merged


def close_overdue_visits(spark: SparkSession, root: str, target: str | None = None, as_of: dt.date = AS_OF,
                         now: dt.datetime = NOW) -> DataFrame:
    """Mark visits that are still scheduled but past as missed, and see to it that each mother
    concerned has a pending follow-up task.

    Tasks are stored before the visits change.  A run that fails in between can be repeated: by
    then the mothers have their tasks.
    """
    target = open_registry(spark, root, target, "close_overdue_visits")
    with writing(spark, target, "appointments", "follow_ups"):
        overdue = materialize(read_visits(spark, target, before=as_of).where(F.col("status") == "Scheduled").select("id", "mother_id"))
        tasks = materialize(registry.tasks_for_missed_visits(overdue, *load(spark, target, "mothers", "follow_ups", "vhws")))
        new = tasks.where(F.col("follow_up_id").isNotNull()).select(
            F.col("follow_up_id").alias("id"), "mother_id", "vhw_id", F.lit(FOLLOW_UP_NOTE).alias("notes"))
        append_rows(registry.apply_defaults(new, "follow_ups", now), target, "follow_ups")
        update_rows(overdue.select("id", F.lit("Missed").alias("status")), target, "appointments")
    return tasks


def deliver_outbox(spark: SparkSession, root: str, target: str | None = None, now: dt.datetime = NOW) -> DataFrame:
    """Hand the pending messages over for sending and store what became of each.

    The registry's table ``handed_over`` stands for the gateway.  A message is handed over once, even
    if a run fails before it has stored the outcome.
    """
    target = open_registry(spark, root, target, "deliver_outbox")
    with writing(spark, target, "notifications", "handed_over"):
        outcome = materialize(messaging.deliveries(*load(spark, target, "notifications", "mothers"), now))
        sent = outcome.where(F.col("status") == "sent").select("notification_id", "phone", "message")
        if spark.catalog.tableExists(f"`{target}`.handed_over"):
            sent = sent.join(read_table(spark, target, "handed_over").select("notification_id"), "notification_id", "left_anti")
        append_rows(sent, target, "handed_over")
        update_rows(outcome.select(F.col("notification_id").alias("id"), "status", "sent_at"), target, "notifications")
    return outcome.drop("message")


def merge_duplicate_mothers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Make one record of each mother who was registered twice, and move her visits, tasks and
    messages to it; every mother afterwards, with the rows that refer to her.

    The replaced records are kept in ``merged_mothers`` and the old references in
    ``merged_references``.  Both are stored before anything changes, and references move before their
    mothers go, so a run that fails can be repeated.
    """
    target = open_registry(spark, root, target, "merge_duplicate_mothers")
    references = {"appointments": "mother_id", "follow_ups": "mother_id", "notifications": "user_id"}
    with writing(spark, target, "mothers", *references):
        (mothers,) = load(spark, target, "mothers")
        groups = materialize(monitoring.duplicate_mothers(mothers).select("id", "group_id", "group_size"))
        append_rows(mothers.join(groups.drop("group_size"), "id"), target, "merged_mothers")
        moved = groups.where("id != group_id").select(F.col("id").alias("_old"), F.col("group_id").alias("_new"))
        for name, column in references.items():
            (rows,) = load(spark, target, name)
            changes = materialize(rows.select("id", column).join(moved, F.col(column) == F.col("_old")).select("id", "_old", "_new"))
            append_rows(changes.select(F.lit(name).alias("table_name"), F.col("id").alias("record_id"),
                                       F.col("_old").alias("old_id"), F.col("_new").alias("new_id")), target, "merged_references")
            update_rows(changes.select("id", F.col("_new").alias(column)), target, name)
        merged = replace_rows(registry.merge_groups(mothers, groups), target, "mothers")
    result = merged.select("id", "name", "phone", "village", "age", "risk_score").join(
        groups.where("id = group_id").select("id", "group_size"), "id", "left")
    for (name, column), count in zip(references.items(), ("visits", "tasks", "messages")):
        counts = read_table(spark, target, name).groupBy(F.col(column).alias("id")).agg(F.count("*").alias(count))
        result = result.join(counts, "id", "left")
    return result.select("id", F.coalesce("group_size", F.lit(1)).cast("long").alias("records"), "name", "phone", "village", "age",
                         "risk_score", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("visits", "tasks", "messages")])


UPDATE_TIME = dt.datetime(2025, 1, 15)


def registry_update(spark: SparkSession, root: str, target: str | None = None,
                    now: dt.datetime = UPDATE_TIME) -> DataFrame:
    """Register arrivals, book requested visits, ship changes and merge the upstream copy.

    Each step works on the registry as the step before left it.  One row per mother afterwards:
    where her record comes from, whether this run shipped it, the visits it booked for her, and
    how many of her visits are overdue.
    """
    target = open_registry(spark, root, target, "registry_update")
    registered = materialize(register_mothers(spark, root, target, now).where("accepted")
                             .select(F.col("mother_id").alias("id"), F.lit(True).alias("_new")))
    booked = schedule_appointments(spark, root, target, now).where("accepted") \
        .select(F.col("appointment_id").alias("id"), F.lit(True).alias("_booked"))
    shipped = sync_to_cloud(spark, root, target, now).select(F.col("record_id").alias("id")).distinct() \
        .withColumn("_shipped", F.lit(True))
    merged = pull_from_cloud(spark, root, target, now)
    overdue = (F.col("status") == "Scheduled") & (F.col("appointment_date") < F.lit(now.date()))
    visits = read_table(spark, target, "appointments").select("id", "mother_id", "status", "appointment_date") \
        .join(booked, "id", "left").groupBy(F.col("mother_id").alias("id")) \
        .agg(F.count("_booked").alias("_booked"), F.count_if(overdue).alias("_overdue"))
    return merged.join(registered, "id", "left").join(shipped, "id", "left").join(visits, "id", "left").select(
        "id", "name", "phone", "village",
        F.when((F.col("source") == "local") & F.col("_new"), "intake").otherwise(F.col("source")).alias("source"),
        F.coalesce("_shipped", F.lit(False)).alias("shipped"),
        F.coalesce("_booked", F.lit(0)).cast("long").alias("booked"),
        F.coalesce("_overdue", F.lit(0)).cast("long").alias("overdue"))
