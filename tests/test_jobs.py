"""Jobs in a row over one target registry, and jobs on built tables with written-out results."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from gravida.operators.model import fit_risk_model, prepare_training_rows
from gravida.operators.split import split_plan
from gravida.operators.sync import sync_payloads
from gravida.plans import common, model, registry, reports, streams, sync
from gravida.schemas import TABLES
from gravida.sources.csv import plain_decimal
from gravida.sources.catalog import open_registry
from gravida.sources.folders import table_path, write_table
from gravida.sources.tables import read_table


def write(spark, root, name, rows):
    """Write built rows, given as dictionaries; other columns are NULL."""
    schema = TABLES[name]
    write_table(spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema), root, name)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_later_batches_see_earlier_writes(spark, tables):
    target = open_registry(spark, tables)
    before = read_table(spark, tables, "appointments").count()
    first = registry.schedule_appointments(spark, tables, target).where("accepted").collect()
    second = registry.schedule_appointments(spark, tables, target).where("accepted").collect()
    ids = [r.appointment_id for r in first + second]
    assert first and len(set(ids)) == len(ids)
    assert read_table(spark, target, "appointments").count() == before + len(ids)
    assert read_table(spark, tables, "appointments").count() == before

    assert sync.sync_to_cloud(spark, tables, target).count() > 0
    assert sync.sync_to_cloud(spark, tables, target).count() == 0

    assert registry.bulk_load_cohort(spark, tables, target).count() > 0
    assert registry.bulk_load_cohort(spark, tables, target).count() == 0

    assert reports.appointment_reminders(spark, tables, target).count() > 0
    # only visits that had no phone or no text are tried again
    assert all(not (r.phone or "").strip() or r.message is None for r in reports.appointment_reminders(spark, tables, target).collect())

    registered = registry.register_mothers(spark, tables, target).where("accepted").collect()
    again = registry.register_mothers(spark, tables, target).where("accepted").collect()
    assert registered and not again
    mothers = read_table(spark, target, "mothers")
    assert mothers.select("id").distinct().count() == mothers.count()


def test_folder_tables_stream_once(spark, tables, scratch):
    root = f"{scratch}/in"
    mothers = read_table(spark, tables, "mothers")
    mothers.where("id <= 100").repartition(3).write.parquet(table_path(root, "mothers"))
    target = open_registry(spark, root)
    streams.stream_sync(spark, root, target)
    mothers.where("id > 100").write.mode("append").parquet(table_path(root, "mothers"))
    shipped = [r.record_id for r in streams.stream_sync(spark, root, target).collect()]
    assert sorted(shipped) == sorted(r.id for r in mothers.collect())


def test_the_reporting_date_matters(spark, scratch):
    write(spark, scratch, "mothers", [dict(id=1, name="a", phone="1", risk_score=0.9)])
    write(spark, scratch, "appointments", [
        dict(id=i, mother_id=1, appointment_date=dt.date(2025, 1, d), status=s, appointment_type="Antenatal")
        for i, d, s in ((1, 5, "Scheduled"), (2, 9, "Scheduled"), (3, 1, "Attended"))])
    overdue = {day: [r.appointment_id for r in reports.overdue_appointments(spark, scratch, dt.date(2025, 1, day)).collect()]
               for day in (5, 6, 10)}
    assert overdue == {5: [], 6: [1], 10: [1, 2]}


def test_visit_gaps_and_timeline(spark, scratch):
    day = dt.date
    write(spark, scratch, "mothers", [dict(id=1, name="a", created_at=dt.datetime(2024, 1, 1), risk_score=0.8),
                                      dict(id=2, name="b"), dict(id=3, name="c", created_at=dt.datetime(2024, 1, 9))])
    write(spark, scratch, "appointments", [
        dict(id=1, mother_id=1, appointment_date=day(2024, 12, 1), status="Attended"),
        dict(id=2, mother_id=1, appointment_date=day(2025, 1, 2), status="Scheduled"),
        dict(id=3, mother_id=2, appointment_date=day(2024, 12, 5), status="Attended"),
        dict(id=4, mother_id=2, appointment_date=day(2025, 1, 2), status="Scheduled"),
        dict(id=5, mother_id=9, appointment_date=day(2025, 1, 2), status="Scheduled")])
    write(spark, scratch, "follow_ups", [dict(id=1, mother_id=1, status="Pending")])
    write(spark, scratch, "notifications", [dict(id=1, user_id=1, created_at=dt.datetime(2024, 12, 1), status="sent")])
    assert [(r.mother_id, r.gap_days) for r in reports.visit_gaps(spark, scratch).collect()] == [(1, 32)]  # 28 is no gap
    events = sorted((r.mother_id, r.position, r.kind, r.source_id) for r in reports.care_timeline(spark, scratch).collect())
    assert events == [(1, 1, "registration", 1), (1, 2, "message", 1), (1, 3, "visit", 1), (1, 4, "visit", 2),
                      (1, 5, "follow_up", 1), (2, 1, "visit", 3), (2, 2, "visit", 4), (2, 3, "registration", 2),
                      (3, 1, "registration", 3)]
    mix = {(r.month, r.risk_level): (r["count"], r.share) for r in reports.risk_mix_by_month(spark, scratch).collect()}
    assert mix == {("2024-01", "Critical"): (1, 0.5), ("2024-01", "Low"): (1, 0.5), (None, "Low"): (1, 1.0)}


def test_extract_starts_after_the_last_sync(spark, scratch):
    at = dt.datetime
    write(spark, scratch, "mothers", [dict(id=1, name="a", created_at=at(2024, 1, 1)), dict(id=2, name="b"),
                                      dict(id=3, name="c", created_at=at(2024, 1, 1, 0, 0, 1))])
    write(spark, scratch, "sync_log", [dict(table_name="mothers", record_id=1, sync_time=at(2024, 1, 1), status="failed"),
                                       dict(table_name="appointments", record_id=1, sync_time=at(2025, 1, 1), status="success")])
    assert [r.id for r in sync.incremental_extract(spark, scratch).collect()] == [3]


def test_payloads_keep_microseconds(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 2, 3, 4, 123456))], "id long, created_at timestamp_ntz")
    assert json.loads(sync_payloads(rows).first().payload)["created_at"] == "2024-01-01T02:03:04.123456"


def test_numbers_are_written_without_exponents(spark):
    values = [0.0005, 0.1, 12345678.5, 1e7, -2.5e-5, 0.0, 1e-30, None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_decimal(F.col("v"))).collect()]
    assert got == ["0.0005", "0.1", "12345678.5", "10000000", "-0.000025", "0", "1.0E-30", None]


def test_equal_remainders_go_by_class_name():
    assert split_plan({"a": 11, "b": 16, "c": 21, "d": 3})[2] == {"a": 3, "b": 3, "c": 4, "d": 1}
    assert split_plan({"a": 7, "b": 12, "c": 6})[2] == {"a": 2, "b": 2, "c": 1}


def test_training_in_parts_is_repeatable(spark, tables, monkeypatch):
    from gravida.operators import model as operators

    labelled, _ = prepare_training_rows(read_table(spark, tables, "cohort_raw"))
    labelled = labelled.cache()
    monkeypatch.setattr(operators, "ROWS_PER_PARTITION", labelled.count() // 4)
    fits = [fit_risk_model(df, rounds=3).predict(labelled).select("row_id", "risk_level", "all_probabilities")
            for df in (labelled, labelled.repartition(7))]
    a, b = ({r.row_id: (r.risk_level, r.all_probabilities) for r in f.collect()} for f in fits)
    assert a == b


def test_a_changed_cohort_gets_its_own_model(spark, tables, scratch):
    cohort = read_table(spark, tables, "cohort_raw")
    cohort.write.parquet(table_path(scratch, "cohort_raw"))
    first = common.model_dir(spark, scratch)
    assert common.model_dir(spark, scratch) == first
    cohort.limit(5).write.mode("append").parquet(table_path(scratch, "cohort_raw"))
    assert common.model_dir(spark, scratch) != first


def test_scored_mothers(spark, tables):
    target = open_registry(spark, tables)
    scored = {r.id: r.risk_score for r in model.rescore_mothers(spark, tables, target).collect()}
    stored = {r.id: r.risk_score for r in read_table(spark, target, "mothers").collect()}
    assert scored == stored and len(stored) == read_table(spark, tables, "mothers").count()
    severe = model.severity_worklist(spark, tables).collect()
    assert all(r.severity > 0.5 for r in severe)
    assert [r.severity for r in severe] == sorted((r.severity for r in severe), reverse=True)


def test_pending_tasks_newest_first(spark, scratch):
    at = dt.datetime
    write(spark, scratch, "mothers", [dict(id=1, name="a", phone="+1", village="V"), dict(id=2, name="b")])
    write(spark, scratch, "follow_ups", [dict(id=i, mother_id=m, status=s, assigned_date=t, notes="n") for i, m, s, t in (
        (1, 1, "Pending", at(2024, 1, 1)), (2, 2, "Pending", at(2024, 5, 1)), (3, 1, "Completed", at(2024, 6, 1)),
        (4, 9, "Pending", at(2024, 6, 1)), (5, 1, "Pending", None), (6, 1, "pending", at(2024, 6, 1)))])
    got = [(r.follow_up_id, r.name, r.phone, r.village) for r in reports.pending_follow_ups(spark, scratch).collect()]
    assert got == [(2, "b", None, None), (1, "a", "+1", "V"), (5, "a", "+1", "V")]


def test_factor_ranks_follow_the_importances(spark, tables):
    importance = {r.feature: r.importance for r in model.feature_importance(spark, tables).collect()}
    best_first = sorted(importance, key=lambda f: (-importance[f], f))
    ranked = {r["rank"]: (r.feature, r.importance) for r in model.ranked_risk_factors(spark, tables).collect()}
    assert ranked == {i: (f, importance[f]) for i, f in enumerate(best_first, 1)} and len(ranked) == 18
    top = model.top_risk_factors(spark, tables).collect()
    assert [(r.feature, r.position) for r in top] == [(f, i) for i, f in enumerate(reversed(best_first[:10]), 1)]


def test_agreement_counts_every_labelled_row_once(spark, tables):
    from gravida.operators import cleaning

    cohort = read_table(spark, tables, "cohort_raw")
    labelled = cleaning.label_cohort(cleaning.clean_cohort(cohort)).where(F.col("risk_level").isin("Low", "Medium", "High", "Critical"))
    by_rule = {r.rule_level: r["count"] for r in labelled.groupBy("rule_level").count().collect()}
    table = model.rule_model_agreement(spark, tables).toPandas()
    rule, _, count = table.columns[:3]
    assert table.groupby(rule)[count].sum().loc[lambda n: n > 0].to_dict() == by_rule
