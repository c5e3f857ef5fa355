"""Sync jobs: ship new mothers rows upstream, log them, and export worklists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize, run_dir
from ..operators import sync, worklists
from ..sources.csv import export_csv, read_exported
from ..sources.catalog import append_rows, open_registry, writing
from ..sources.tables import read_visits
from .common import AS_OF, NOW, load, record_run


def incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    """Mothers created after the last logged sync of the mothers table."""
    mothers, log = load(spark, root, "mothers", "sync_log")
    return sync.incremental_extract(mothers, log)


def sync_payloads(spark: SparkSession, root: str) -> DataFrame:
    """JSON payload of each extracted mothers row."""
    return sync.sync_payloads(incremental_extract(spark, root))


def append_sync_log(spark: SparkSession, root: str, target: str | None = None,
                    now: dt.datetime = NOW) -> DataFrame:
    """Log one successful sync per extracted record and record their count; returns the new log rows."""
    target = open_registry(spark, root, target, "append_sync_log")
    with writing(spark, target, "sync_log"):
        logged = append_rows(sync.sync_log_rows(incremental_extract(spark, target), now), target, "sync_log")
    record_run(logged.agg(F.count("*").alias("logged")), target, "append_sync_log", now)
    return logged


def sync_to_cloud(spark: SparkSession, root: str, target: str | None = None,
                  now: dt.datetime = NOW) -> DataFrame:
    """Ship the mothers registered since the last sync as payloads, log each and record their count.

    Payloads are stored for delivery, in the registry's table ``outgoing``, before the log says that
    they were shipped.
    """
    target = open_registry(spark, root, target, "sync_to_cloud")
    with writing(spark, target, "sync_log"):
        extracted = materialize(incremental_extract(spark, target))
        outgoing = append_rows(sync.sync_payloads(extracted), target, "outgoing")
        append_rows(sync.sync_log_rows(extracted, now), target, "sync_log")
    record_run(extracted.agg(F.count("*").alias("synced")), target, "sync_to_cloud", now)
    return outgoing


def resync_missed_mothers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ship the mothers that :func:`sync_to_cloud` passes over for good, and log each of them.

    The log dates them at the present cut-off, so newer mothers still wait for the ordinary sync.
    """
    target = open_registry(spark, root, target, "resync_missed_mothers")
    with writing(spark, target, "sync_log"):
        mothers, log = load(spark, target, "mothers", "sync_log")
        cutoff = sync.sync_cutoff(log).first()[0]
        missed = materialize(sync.missed_records(mothers, log))
        append_rows(missed.select("record_id", "payload"), target, "outgoing")
        append_rows(sync.sync_log_rows(missed, cutoff, key="record_id"), target, "sync_log")
    record_run(missed.agg(F.count("*").alias("synced")), target, "resync_missed_mothers", cutoff)
    return missed


EXPORT_COLUMNS = ["appointment_id", "mother_id", "name", "phone", "village", "risk_score",
                  "appointment_date", "appointment_type", "triage_level"]


def export_csv_job(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Write the overdue-visit worklist as a CSV folder and read it back as text."""
    (mothers,) = load(spark, root, "mothers")
    overdue = worklists.overdue_appointments(read_visits(spark, root, before=as_of), mothers, as_of)
    path = export_csv(overdue, f"{run_dir(spark, 'export-overdue')}/csv")
    return read_exported(spark, path, EXPORT_COLUMNS)
