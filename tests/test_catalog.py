"""Registries in the catalog: writers at the same time, replaced and updated rows, pruned scans."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from gravida.plans import registry as jobs
from gravida.plans import reports
from gravida.schemas import TABLES
from gravida.sources import catalog
from gravida.sources.folders import write_table
from gravida.sources.tables import read_table, read_visits


def rows(spark, name, *given):
    """Built rows, given as dictionaries; other columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in TABLES[name]) for r in given], TABLES[name])


def ids(spark, registry, name):
    return sorted(r.id for r in read_table(spark, registry, name).collect())


def test_a_write_inside_another_loses_no_row(spark, scratch):
    write_table(rows(spark, "mothers", dict(id=1, name="a")), scratch, "mothers")
    registry = catalog.open_registry(spark, scratch)
    catalog.append_rows(rows(spark, "mothers", dict(id=2, name="b")), registry, "mothers")
    with catalog.writing(spark, registry, "mothers"):
        late = rows(spark, "mothers", dict(id=3, name="c"))
        catalog.append_rows(rows(spark, "mothers", dict(id=4, name="d")), registry, "mothers")
        catalog.append_rows(late, registry, "mothers")
    assert ids(spark, registry, "mothers") == [1, 2, 3, 4]
    assert read_table(spark, scratch, "mothers").count() == 1  # the folder stays as it was


def test_of_two_jobs_one_fails_or_both_are_kept(spark, scratch):
    write_table(rows(spark, "mothers", dict(id=1, name="a")), scratch, "mothers")
    registry = catalog.open_registry(spark, scratch)
    kept, refused = [], []

    def add(number):
        try:
            catalog.append_rows(rows(spark, "mothers", dict(id=number, name="x")), registry, "mothers")
            kept.append(number)
        except catalog.RegistryBusy:
            refused.append(number)

    with catalog.writing(spark, registry, "mothers"):
        other = threading.Thread(target=add, args=(9,))
        other.start()
        other.join()
        assert refused == [9]
        catalog.append_rows(rows(spark, "mothers", dict(id=2, name="b")), registry, "mothers")
    threads = [threading.Thread(target=add, args=(n,)) for n in range(10, 16)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert len(kept) + len(refused) == 7 and ids(spark, registry, "mothers") == sorted([1, 2, *kept])


def test_a_failed_job_leaves_the_table_free(spark, scratch):
    registry = catalog.open_registry(spark, scratch)
    with pytest.raises(ZeroDivisionError), catalog.writing(spark, registry, "mothers", "vhws"):
        1 / 0
    catalog.append_rows(rows(spark, "vhws", dict(id=1, name="w")), registry, "vhws")
    assert ids(spark, registry, "vhws") == [1]


def test_readers_keep_the_rows_they_started_with(spark, scratch):
    registry = catalog.open_registry(spark, scratch)
    catalog.append_rows(rows(spark, "vhws", dict(id=1, name="w"), dict(id=2, name="v")), registry, "vhws")
    before = read_table(spark, registry, "vhws")
    catalog.replace_rows(before.where("id = 2"), registry, "vhws")
    assert before.count() == 2 and ids(spark, registry, "vhws") == [2]


def visits(spark, root):
    day = dt.date
    people = [dict(id=1, name="a", phone="+1"), dict(id=2, name="b"), dict(id=3, name="c", phone=" ")]
    write_table(rows(spark, "mothers", *people), root, "mothers")
    write_table(rows(spark, "notifications"), root, "notifications")
    write_table(rows(spark, "appointments", *[
        dict(id=i, mother_id=m, appointment_date=d, appointment_type=t, status="Scheduled") for i, m, d, t in (
            (1, 1, day(2025, 1, 3), "Antenatal"), (2, 1, day(2025, 1, 4), None), (3, 2, day(2025, 1, 5), "Antenatal"),
            (4, 3, day(2025, 2, 5), "Antenatal"), (5, 1, day(2024, 12, 5), "Antenatal"))],
        dict(id=6, mother_id=1, status="Scheduled")), root, "appointments")


def test_only_delivered_reminders_count(spark, scratch):
    visits(spark, scratch)
    registry = catalog.open_registry(spark, scratch)
    got = {r.appointment_id: (r.phone, r.message is not None) for r in reports.appointment_reminders(spark, scratch, registry).collect()}
    assert got == {1: ("+1", True), 2: ("+1", False), 3: (None, True), 4: (" ", True)}
    assert [r.user_id for r in read_table(spark, registry, "notifications").collect()] == [1]
    marked = {r.id for r in read_table(spark, registry, "appointments").where("reminder_sent").collect()}
    assert marked == {1} and ids(spark, registry, "appointments") == [1, 2, 3, 4, 5, 6]
    again = {r.appointment_id for r in reports.appointment_reminders(spark, scratch, registry).collect()}
    assert again == {2, 3, 4} and read_table(spark, registry, "notifications").count() == 1


def test_an_update_writes_only_the_months_it_touches(spark, scratch):
    visits(spark, scratch)
    registry = catalog.open_registry(spark, scratch)
    change = spark.createDataFrame([(3, "Attended"), (99, "Attended")], "id long, status string")
    catalog.update_rows(change, registry, "appointments")  # takes over the folder's rows
    files = set(spark.table(f"{registry}.appointments").inputFiles())
    assert catalog.update_rows(change.withColumn("status", F.lit("Missed")), registry, "appointments") == ["2025-01"]
    replaced = files - set(spark.table(f"{registry}.appointments").inputFiles())
    assert replaced and all("month=2025-01" in f for f in replaced)
    assert {r.id: r.status for r in read_table(spark, registry, "appointments").collect()} == {
        1: "Scheduled", 2: "Scheduled", 3: "Missed", 4: "Scheduled", 5: "Scheduled", 6: "Scheduled"}
    assert catalog.update_rows(change.where("id = 99"), registry, "appointments") == []


def test_date_ranges_read_only_their_months(spark, scratch):
    visits(spark, scratch)
    registry = catalog.open_registry(spark, scratch)
    catalog.replace_rows(read_table(spark, registry, "appointments"), registry, "appointments")
    found = read_visits(spark, registry, dt.date(2025, 1, 4), dt.date(2025, 2, 1))
    assert sorted(r.id for r in found.collect()) == [2, 3]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and ">= 2025-01" in plan and "<= 2025-02" in plan
    assert sorted(r.appointment_id for r in reports.overdue_appointments(spark, registry, dt.date(2025, 1, 5)).collect()) == [1, 2, 5]


def test_missed_visits_are_closed_and_followed_up(spark, scratch):
    visits(spark, scratch)
    day = dt.date
    write_table(rows(spark, "mothers", dict(id=1, name="a", assigned_vhw_id=7), dict(id=2, name="b", assigned_vhw_id=8),
                     dict(id=3, name="c"), dict(id=4, name="d")), scratch, "mothers", "overwrite")
    write_table(rows(spark, "vhws", dict(id=7, name="w")), scratch, "vhws")
    write_table(rows(spark, "follow_ups", dict(id=40, mother_id=3, status="Pending"), dict(id=41, mother_id=1, status="pending")),
                scratch, "follow_ups")
    write_table(rows(spark, "appointments", *[
        dict(id=i, mother_id=m, appointment_date=d, status=s) for i, m, d, s in (
            (1, 1, day(2024, 1, 1), "Scheduled"), (2, 1, day(2024, 1, 1), "Scheduled"), (3, 2, day(2024, 12, 31), "Scheduled"),
            (4, 3, day(2024, 5, 1), "Scheduled"), (5, 4, day(2025, 1, 1), "Scheduled"), (6, 4, day(2024, 1, 1), None),
            (7, None, day(2024, 2, 1), "Scheduled"), (8, 99, day(2024, 2, 1), "Scheduled"))]), scratch, "appointments", "overwrite")
    registry = catalog.open_registry(spark, scratch)
    got = sorted(tuple(r) for r in jobs.close_overdue_visits(spark, scratch, registry).collect())
    assert got == [(1, 2, 42, 7), (2, 1, 43, 1), (3, 1, None, None)]
    status = {r.id: r.status for r in read_table(spark, registry, "appointments").collect()}
    assert status == {1: "Missed", 2: "Missed", 3: "Missed", 4: "Missed", 5: "Scheduled", 6: None, 7: "Missed", 8: "Missed"}
    assert reports.overdue_appointments(spark, registry).count() == 0
    before = sorted(map(str, read_table(spark, registry, "follow_ups").collect()))
    assert jobs.close_overdue_visits(spark, scratch, registry).count() == 0
    assert sorted(map(str, read_table(spark, registry, "follow_ups").collect())) == before and len(before) == 4


def test_messages_go_out_once_and_failures_are_told(spark, scratch):
    now = dt.datetime(2025, 1, 1)
    write_table(rows(spark, "mothers", dict(id=1, name="a", phone=" +1 "), dict(id=2, name="b", phone="  ")), scratch, "mothers")
    given = [(1, 1, "hello", "pending"), (2, 2, "hello", "pending"), (3, 9, "hello", "pending"), (4, None, "hello", "pending"),
             (5, 1, " ", "pending"), (6, 1, "hello", "pending"), (7, 1, "hello", None), (8, 1, "hello", "sent")]
    write_table(rows(spark, "notifications", *[dict(id=i, user_id=u, message=m, status=s) for i, u, m, s in given]), scratch, "notifications")
    registry = catalog.open_registry(spark, scratch)
    got = sorted(tuple(r) for r in jobs.deliver_outbox(spark, scratch, registry).collect())
    assert got == [(1, " +1 ", "sent", None, now), (2, "  ", "failed", "no_phone", None), (3, None, "failed", "unknown_mother", None),
                   (4, None, "failed", "unknown_mother", None), (5, " +1 ", "failed", "no_text", None), (6, " +1 ", "sent", None, now)]
    stored = {r.id: (r.status, r.sent_at) for r in read_table(spark, registry, "notifications").collect()}
    assert stored == {i: (s, t) for i, _, s, _, t in got} | {7: (None, None), 8: ("sent", None)}
    assert jobs.deliver_outbox(spark, scratch, registry).count() == 0
    assert sorted(r.notification_id for r in read_table(spark, registry, "handed_over").collect()) == [1, 6]
