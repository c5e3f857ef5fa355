"""Worklists for village health workers: overdue visits and pending follow-ups.

Both join a fact table to ``mothers`` on the mother's id.  The fact side can be heavily
skewed (a walk-in placeholder record may own a tenth of all visits); the join is left to a
sort-merge join whose skewed partitions adaptive execution splits at run time, and mothers
is never force-broadcast since it grows with the programme.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.risk import triage_level
from .ordering import broadcast_if_small, positions


def overdue_appointments(appointments: DataFrame, mothers: DataFrame, as_of: dt.date,
                         score_col: str = "risk_score") -> DataFrame:
    """Visits still ``Scheduled`` and dated before ``as_of``, one row per visit, with the
    mother's contacts and triage level, highest risk first (NULL last), then by visit id."""
    visits = (appointments
              .where((F.col("status") == "Scheduled") & (F.col("appointment_date") < F.lit(as_of)))
              .select(F.col("id").alias("appointment_id"), "mother_id", "appointment_date",
                      "appointment_type"))
    people = mothers.select(F.col("id").alias("mother_id"), "name", "phone", "village",
                            F.col(score_col).alias("risk_score"))
    return (visits.join(people, "mother_id")
            .select("appointment_id", "mother_id", "name", "phone", "village", "risk_score",
                    "appointment_date", "appointment_type",
                    triage_level("risk_score").alias("triage_level"))
            .orderBy(F.desc_nulls_last("risk_score"), F.asc("appointment_id")))


def pending_follow_ups(follow_ups: DataFrame, mothers: DataFrame) -> DataFrame:
    """``Pending`` tasks with the mother's contacts, newest first (NULL dates last)."""
    tasks = (follow_ups.where(F.col("status") == "Pending")
             .select(F.col("id").alias("follow_up_id"), "mother_id", "status", "notes",
                     "assigned_date"))
    people = mothers.select(F.col("id").alias("mother_id"), "name", "phone", "village")
    return (tasks.join(people, "mother_id")
            .select("follow_up_id", "name", "phone", "village", "status", "notes", "assigned_date")
            .orderBy(F.desc_nulls_last("assigned_date"), F.asc("follow_up_id")))


def severity_worklist(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Mothers whose predicted P(High) + P(Critical) exceeds ``threshold``, most severe first,
    with their 1-based place in that order.

    ``scored`` holds ``id, name, phone, village, severity``.  The list is filtered before it
    is ordered, and the place is computed over the filtered rows by a range-partitioned
    ranking, never by one task holding every row.
    """
    chosen = scored.where(F.col("severity") > threshold).select("id", "name", "phone", "village",
                                                               "severity")
    ranked = positions(chosen, [F.desc("severity"), F.asc("id")], out="position")
    return ranked.orderBy("position")


def visit_gaps(appointments: DataFrame, mothers: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """Mothers with more than ``days`` days between their last attended visit, up to ``as_of``, and
    their next scheduled one, from ``as_of`` on."""
    date, status = F.col("appointment_date"), F.col("status")
    visits = appointments.groupBy("mother_id").agg(
        F.max(F.when((status == "Attended") & (date <= F.lit(as_of)), date)).alias("last_attended"),
        F.min(F.when((status == "Scheduled") & (date >= F.lit(as_of)), date)).alias("next_scheduled"))
    gaps = visits.withColumn("gap_days", F.date_diff("next_scheduled", "last_attended")).where(F.col("gap_days") > days)
    people = mothers.select(F.col("id").alias("mother_id"), "name", "phone", "village", "risk_score")
    return people.join(gaps, "mother_id")


def worker_worklists(mothers: DataFrame, vhws: DataFrame, visits: DataFrame, follow_ups: DataFrame, as_of: dt.date) -> DataFrame:
    """The mothers who need attention, as one list per assigned worker, most at risk first.

    That is every mother scored above 0.5, with overdue visits or with pending tasks.  Those whose
    ``assigned_vhw_id`` names no worker form a list of their own (NULL).  ``position`` counts from 1 in
    each list; it is found by ranges, so a worker with most of all mothers takes no longer.
    """
    late = (F.col("status") == "Scheduled") & (F.col("appointment_date") < F.lit(as_of))
    overdue = visits.where(late).groupBy(F.col("mother_id").alias("id")).agg(F.count("*").alias("_overdue"))
    pending = follow_ups.where(F.col("status") == "Pending").groupBy(F.col("mother_id").alias("id")).agg(F.count("*").alias("_pending"))
    workers = broadcast_if_small(vhws.select(F.col("id").alias("vhw_id")).distinct())
    counts = {name: F.coalesce(f"_{short}", F.lit(0)).cast("long") for name, short in
              (("overdue_visits", "overdue"), ("pending_tasks", "pending"))}
    listed = mothers.join(overdue, "id", "left").join(pending, "id", "left").withColumns(counts) \
        .where((F.coalesce("risk_score", F.lit(0.0)) > 0.5) | (F.col("overdue_visits") > 0) | (F.col("pending_tasks") > 0)) \
        .join(workers, F.col("assigned_vhw_id") == F.col("vhw_id"), "left") \
        .select(F.col("id").alias("mother_id"), "vhw_id", "name", "phone", "village", "risk_score", *counts)
    placed = positions(listed, [F.desc_nulls_last("risk_score"), F.col("mother_id")], group=["vhw_id"])
    return placed.select("mother_id", "vhw_id", "position", *listed.columns[2:])
