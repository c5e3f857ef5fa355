"""Upkeep jobs on built rows with written-out results."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from gravida.config import FEATURES
from gravida.operators import cleaning
from gravida.plans import model, registry, reports, streams, sync
from gravida.schemas import TABLES
from gravida.sources.catalog import open_registry
from gravida.sources.folders import table_path, write_table
from gravida.sources.tables import read_table

AT = dt.datetime


def write(spark, root, name, rows):
    """Write built rows, given as dictionaries; other columns are NULL."""
    schema = TABLES[name]
    write_table(spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema), root, name)


def test_duplicates_ignore_case_and_outer_spaces(spark, scratch):
    people = [("Ana", "Juba", 20), (" ana ", "JUBA", 20), ("Ana", "Juba", 21), ("Aná", "Juba", 20), ("Eva", None, 20),
              ("Eva", None, 20), ("", "Juba", 20), (" ", "Juba", 20), ("Eva", "Juba", None), ("Eva", "Juba", None), ("ANA", "Juba ", 20)]
    write(spark, scratch, "mothers", [dict(id=i, name=n, village=v, age=a, phone=str(i)) for i, (n, v, a) in enumerate(people, 5)])
    got = sorted(tuple(r) for r in reports.duplicate_mothers(spark, scratch).collect())
    assert got == [(5, 5, 3, "Ana", "Juba", 20, "5"), (6, 5, 3, " ana ", "JUBA", 20, "6"), (15, 5, 3, "ANA", "Juba ", 20, "15")]


def test_drift_counts_unreadable_cells_as_missing(spark, scratch):
    write(spark, scratch, "cohort_raw", [dict(row_id=i, source_file="a", age=a, blood_pressure=b, bmi="20") for i, (a, b) in enumerate(
        [("20", "110/70"), (" 30.0 ", " 130 / 80"), ("NA", None), ("old", "high")])])
    write(spark, scratch, "mothers", [dict(id=1, name="a", age=30, bmi=25.0), dict(id=2, name="b", blood_pressure=140.0, bmi=25.0)])
    got = {r.feature: tuple(r)[1:] for r in reports.feature_drift(spark, scratch).collect()}
    assert set(got) == set(FEATURES)
    assert got["age"] == (0.5, 0.5, 25.0, 30.0, 1.0)
    assert got["blood_pressure"] == (0.5, 0.5, 120.0, 140.0, 2.0)
    assert got["bmi"] == (0.0, 0.0, 20.0, 25.0, None)
    assert got["smoking"] == (1.0, 1.0, None, None, None)


def test_missed_mothers_are_shipped_once(spark, scratch):
    write(spark, scratch, "mothers", [dict(id=i, name="a", created_at=t) for i, t in enumerate(
        [AT(2024, 1, 1), AT(2024, 1, 1), AT(2024, 1, 1), None, AT(2024, 5, 1), AT(2024, 5, 2)])])
    write(spark, scratch, "sync_log", [dict(table_name=t, record_id=i, sync_time=at, status=s) for t, i, at, s in [
        ("mothers", 0, AT(2024, 2, 1), "success"), ("mothers", 0, AT(2024, 3, 1), "failed"), ("mothers", 1, AT(2024, 3, 1), "failed"),
        ("mothers", 1, AT(2024, 5, 1), "failed"), ("mothers", 1, AT(2024, 5, 1), "failed"), ("appointments", 2, AT(2024, 9, 1), "success")]])
    target = open_registry(spark, scratch)
    got = {r.record_id: (r.reason, r.last_tried, json.loads(r.payload)["id"]) for r in
           sync.resync_missed_mothers(spark, scratch, target).collect()}
    assert got == {1: ("failed", AT(2024, 5, 1), 1), 2: ("never_tried", None, 2), 3: ("never_tried", None, 3), 4: ("never_tried", None, 4)}
    assert sync.resync_missed_mothers(spark, scratch, target).count() == 0
    assert [r.record_id for r in sync.sync_to_cloud(spark, scratch, target).collect()] == [5]


def test_deliveries_add_up_over_files_and_restarts(spark, scratch):
    root, work = f"{scratch}/in", f"{scratch}/work"
    rows = [dict(intake_id=i, device_id=d, captured_at=c, received_at=r) for i, d, c, r in [
        (1, "a", AT(2024, 1, 1), AT(2024, 1, 2, 0, 0, 1, 500000)), (2, "a", AT(2024, 1, 1), AT(2024, 1, 1, 1)),
        (3, "b", AT(2024, 1, 1), AT(2024, 1, 1))]]
    write(spark, root, "intake_forms", rows)
    streams.stream_device_deliveries(spark, root, work)
    spark.createDataFrame([tuple(r.get(f.name) for f in TABLES["intake_forms"]) for r in rows[:1] * 2], TABLES["intake_forms"]) \
        .write.mode("append").parquet(table_path(root, "intake_forms"))
    got = {tuple(r) for r in streams.stream_device_deliveries(spark, root, work).collect()}
    assert got == {("a", 2, 2, AT(2024, 1, 2, 0, 0, 1, 500000), 86401.5), ("b", 1, 0, AT(2024, 1, 1), 0.0)}


def test_update_runs_its_steps_on_one_registry(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    target = open_registry(spark, tables)
    got = registry.registry_update(spark, tables, target).toPandas()
    assert got.id.is_unique and set(got.source) == {"local", "intake", "remote"}
    assert not got.isna()[["source", "shipped", "booked", "overdue"]].any(axis=None)
    stored = read_table(spark, target, "mothers")
    assert sorted(got.id) == sorted(r.id for r in stored.select("id").collect())
    visits = read_table(spark, target, "appointments").toPandas().merge(got[["id"]], left_on="mother_id", right_on="id")
    old = read_table(spark, tables, "appointments").agg(F.max("id")).first()[0]
    assert got.booked.sum() == (visits.id_x > old).sum() > 0
    late = visits[(visits.status == "Scheduled") & (visits.appointment_date < dt.date(2025, 1, 15))]
    assert got.overdue.sum() == len(late)
    assert got[got.source == "intake"].shipped.all()


def test_refreshed_and_previous_model_are_judged_on_the_same_rows(spark, data_root, scratch):
    cohort = read_table(spark, os.path.join(data_root, "sf0.001"), "cohort_raw")
    write_table(cohort, scratch, "cohort_raw")
    first = {r.model: tuple(r) for r in model.refresh_risk_model(spark, scratch).collect()}
    assert first["previous"][1] < first["refreshed"][1]
    assert first["previous"][2] == first["refreshed"][2] > 0
    assert {r.model: tuple(r) for r in model.refresh_risk_model(spark, scratch, retrain=True).collect()} == first


def test_approximate_reports_keep_their_error_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    mothers, visits, cohort = (read_table(spark, root, n) for n in ("mothers", "appointments", "cohort_raw"))

    def off(values, guess, share):
        """How many places ``guess`` lies from the wanted one among the sorted values."""
        return max(0, (values < guess).sum() + 1 - share * len(values), share * len(values) - (values <= guess).sum())

    scores = mothers.select("village", "risk_score").toPandas()
    rows = reports.approx_village_risk_quantiles(spark, root).collect()
    assert len(rows) == scores.village.nunique(dropna=False)
    for r in rows:
        own = scores[scores.village.isna() if r.village is None else scores.village == r.village].risk_score.dropna()
        assert r.mothers == len(own)
        if len(own):
            assert off(own, r.p50, 0.5) <= 0.01 * len(own) + 1 and off(own, r.p90, 0.9) <= 0.01 * len(own) + 1

    exact = visits.groupBy(F.date_format("appointment_date", "yyyy-MM")).agg(F.count("*"), F.count_distinct("mother_id"))
    exact = {m: (n, d) for m, n, d in exact.collect()}
    errors = []
    for r in reports.approx_distinct_mothers(spark, root).collect():
        assert r.visits == exact[r.month][0]
        errors.append(abs(r.mothers / exact[r.month][1] - 1))
    assert len(errors) == len(exact) and sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)

    vitals = cleaning.numeric_features(cohort).toPandas()
    for r in reports.approx_vital_medians(spark, root).collect():
        own = vitals[r.column_name].dropna()
        assert r.n == len(own) and off(own, r.median, 0.5) <= 0.001 * len(own) + 1


def test_worker_lists_leave_nobody_out(spark, scratch):
    day = dt.date
    write(spark, scratch, "mothers", [
        dict(id=1, name="a", risk_score=0.9, assigned_vhw_id=7), dict(id=2, name="b", risk_score=0.5, assigned_vhw_id=7),
        dict(id=3, name="c", assigned_vhw_id=7), dict(id=4, name="d", risk_score=0.1, assigned_vhw_id=8),
        dict(id=5, name="e", risk_score=0.9, assigned_vhw_id=7), dict(id=6, name="f", risk_score=0.6)])
    write(spark, scratch, "vhws", [dict(id=7, name="w"), dict(id=9, name="v")])
    write(spark, scratch, "appointments", [dict(id=i, mother_id=m, appointment_date=d, status=s) for i, m, d, s in (
        (1, 3, day(2024, 1, 1), "Scheduled"), (2, 3, day(2024, 1, 1), "Scheduled"), (3, 2, day(2025, 1, 1), "Scheduled"),
        (4, 2, day(2024, 1, 1), "Missed"))])
    write(spark, scratch, "follow_ups", [dict(id=1, mother_id=4, status="Pending", vhw_id=7), dict(id=2, mother_id=2, status="Completed")])
    got = sorted((r.vhw_id or 0, r.position, r.mother_id, r.overdue_visits, r.pending_tasks)
                 for r in reports.worker_worklists(spark, scratch).collect())
    assert got == [(0, 1, 6, 0, 0), (0, 2, 4, 0, 1), (7, 1, 1, 0, 0), (7, 2, 5, 0, 0), (7, 3, 3, 2, 0)]


def test_visits_reached_by_month(spark, scratch):
    day, month = dt.date, dt.datetime(2024, 3, 5)
    write(spark, scratch, "mothers", [dict(id=1, name="a", created_at=month), dict(id=2, name="b", created_at=month), dict(id=3, name="c")])
    write(spark, scratch, "appointments", [
        dict(id=i, mother_id=m, appointment_date=day(2024, 1, d), appointment_type=t, status=s) for i, (m, d, t, s) in enumerate((
            (1, 1, "Antenatal", "Attended"), (1, 1, "Antenatal", "Attended"), (1, 2, "Antenatal", "Attended"),
            (1, 3, "Postnatal", "Attended"), (2, 1, "Antenatal", "Missed"), (9, 1, "Antenatal", "Attended")))])
    got = {(r.month, r.visit_number): (r.mothers, r.share) for r in reports.visit_dropout(spark, scratch).collect()}
    assert got == {("2024-03", 0): (2, 1.0), ("2024-03", 1): (1, 0.5), ("2024-03", 2): (1, 0.5), (None, 0): (1, 1.0)}


def test_the_research_extract_singles_nobody_out(spark, scratch):
    march = dt.datetime(2024, 3, 5)
    people = [dict(age=20, village=" Anel"), dict(age=35, village="anel ")] * 3 + [dict(age=30, village="Tudze")] * 4 \
        + [dict(age=30)] + [dict(age=19, village="Anel")] * 4 + [dict(village="Anel")] * 5
    write(spark, scratch, "mothers", [dict(p, id=i, name="x", phone=f"+{i}", created_at=march) for i, p in enumerate(people)])
    extract = reports.research_extract(spark, scratch)
    assert not {"id", "name", "phone", "age", "created_at", "lmp", "edd"} & set(extract.columns)
    got = {(r.age_group, r.month, r.village): r["count"] for r in extract.groupBy("age_group", "month", "village").count().collect()}
    assert got == {("20-35", "2024-03", "anel"): 6, ("20-35", "2024-03", None): 5, (None, "2024-03", "anel"): 5}


def test_merged_mothers_keep_their_history(spark, scratch):
    write(spark, scratch, "mothers", [
        dict(id=1, name="Ada ", village="V", age=30, bmi=20.0), dict(id=2, name="Bo", village="V", age=30, phone="+2"),
        dict(id=5, name="ada", village="v", age=30, phone="+5", bmi=25.0, risk_score=0.7), dict(id=9, name="ADA", village="v", age=30, phone="+9")])
    write(spark, scratch, "appointments", [dict(id=i, mother_id=m) for i, m in ((1, 1), (2, 5), (3, 9), (4, 2), (5, 77), (6, None))])
    write(spark, scratch, "follow_ups", [dict(id=1, mother_id=9, notes="n")])
    write(spark, scratch, "notifications", [dict(id=1, user_id=5, message="m"), dict(id=2, user_id=2)])
    target = open_registry(spark, scratch)
    got = sorted((r.id, r.records, r.name, r.phone, r.risk_score, r.visits, r.tasks, r.messages)
                 for r in registry.merge_duplicate_mothers(spark, scratch, target).collect())
    assert got == [(1, 3, "Ada ", "+5", 0.7, 3, 1, 1), (2, 1, "Bo", "+2", None, 1, 0, 1)]
    assert read_table(spark, target, "mothers").where("id = 1").first().bmi == 20.0
    assert sorted((r.id, r.mother_id or 0) for r in read_table(spark, target, "appointments").collect()) == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 77), (6, 0)]
    assert sorted(r.id for r in read_table(spark, target, "merged_mothers").collect()) == [1, 5, 9]
    assert sorted((r.table_name, r.record_id, r.old_id) for r in read_table(spark, target, "merged_references").collect()) \
        == [("appointments", 2, 5), ("appointments", 3, 9), ("follow_ups", 1, 9), ("notifications", 1, 5)]
    assert {r.records for r in registry.merge_duplicate_mothers(spark, scratch, target).collect()} == {1}


def test_reasons_add_up_to_what_the_model_says(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = model.risk_reasons(spark, root).toPandas()
    severe = {r.id: r.severity for r in model.severity_worklist(spark, root).collect()}
    assert set(got.id) == set(severe) and len(got) == 18 * len(severe) > 0
    assert all(sorted(g.position) == list(range(1, 19)) for _, g in got.groupby("id"))
    assert (got[got.value == got.typical].effect == 0).all() and (got.effect <= got.id.map(severe)).all()
    first = got[(got.effect != 0) & (got.position == 1)].iloc[0]
    mother = read_table(spark, root, "mothers").where(f"id = {first.id}").withColumn(first.feature, F.lit(first.typical))
    assert abs(severe[first.id] - model.risk_model(spark, root).predict(mother).first().severity - first.effect) < 1e-12
