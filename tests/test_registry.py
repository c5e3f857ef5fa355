"""Registry writes: defaults, constraints, inserts, merges and completions."""

import datetime as dt

from pyspark.sql import functions as F

from gravida.operators import registry, sync
from gravida.schemas import MOTHERS

NOW = dt.datetime(2025, 1, 1)


def mothers_frame(spark, rows):
    """rows: (id, name, phone) plus optional extra values by name."""
    full = []
    for r in rows:
        values = {f.name: None for f in MOTHERS.fields}
        values.update(r)
        full.append(tuple(values[f.name] for f in MOTHERS.fields))
    return spark.createDataFrame(full, MOTHERS)


def intake_frame(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, t0 + dt.timedelta(minutes=m), name, phone) for i, m, name, phone in rows],
        "intake_id long, received_at timestamp_ntz, name string, phone string")


def test_insert_or_ignore(spark):
    mothers = mothers_frame(spark, [dict(id=1, name="A", phone="p")])
    batch = intake_frame(spark, [(1, 1, "X", "p"), (2, 2, "Y", "q"), (3, 3, "Z", "q"),
                                 (4, 4, "W", None), (5, 5, "V", None), (6, 0, None, "r"),
                                 (7, 6, "", "r")])
    got = dict(registry.insert_or_ignore(batch, mothers).select("intake_id", "inserted").collect())
    assert got == {1: False, 2: True, 3: False, 4: True, 5: True, 6: False, 7: True}


def test_apply_defaults_keeps_explicit_nulls(spark):
    df = spark.createDataFrame([(1, 5, None, None)],
                               "request_id long, mother_id long, appointment_date date, appointment_type string")
    row = registry.apply_defaults(df, "appointments", NOW, keep=["request_id"]).first()
    assert row.appointment_type is None and row.appointment_date is None
    assert (row.status, row.reminder_sent, row.created_at) == ("Scheduled", False, NOW)


def test_visit_constraints(spark):
    mothers = mothers_frame(spark, [dict(id=1, name="A")])
    req = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 1), None), (2, 1, dt.date(2024, 1, 1), "antenatal"),
         (3, 1, None, "Postnatal"), (4, 99, dt.date(2024, 1, 1), "Antenatal"),
         (5, None, dt.date(2024, 1, 1), " Postnatal")],
        "request_id long, mother_id long, appointment_date date, appointment_type string")
    got = {r.request_id: (r.accepted, r.reasons, r.orphan)
           for r in registry.check_visit_constraints(req, mothers).collect()}
    assert got == {1: (True, [], False), 2: (False, ["type_invalid"], False),
                   3: (False, ["date_missing"], False), 4: (True, [], True),
                   5: (False, ["type_invalid"], False)}


def test_schedule_appointments(spark):
    mothers = mothers_frame(spark, [dict(id=1, name="A")])
    appointments = spark.createDataFrame([(10,)], "id long")
    t = dt.datetime(2024, 5, 1)
    req = spark.createDataFrame(
        [(1, 1, dt.date(2020, 1, 1), "Antenatal", t), (2, 2, dt.date(2024, 1, 1), None, t),
         (3, 1, dt.date(2024, 1, 1), None, t - dt.timedelta(days=1)), (4, None, None, "Emergency", t)],
        "request_id long, mother_id long, appointment_date date, appointment_type string, requested_at timestamp_ntz")
    decisions, rows = registry.schedule_appointments(req, mothers, appointments, NOW)
    got = {r.request_id: (r.accepted, r.reasons, r.appointment_id) for r in decisions.collect()}
    assert got == {1: (True, [], 12), 2: (False, ["unknown_mother"], None), 3: (True, [], 11),
                   4: (False, ["date_missing", "type_invalid", "unknown_mother"], None)}
    assert {r.status for r in rows.collect()} == {"Scheduled"}


def test_register_decisions_duplicate_phone_rules(spark):
    mothers = mothers_frame(spark, [dict(id=1, name="A", phone="taken")])
    rows = []
    good = dict(age=30, bmi=22.0, blood_pressure=120, gestational_age=20, hb_level=11.0,
                urine_protein=0, blood_glucose=90, previous_miscarriages=0)
    flags = ["previous_c_section", "previous_preterm_birth", "chronic_hypertension", "diabetes",
             "gestational_diabetes", "preeclampsia_history", "multiple_pregnancy", "smoking",
             "alcohol_use", "family_history"]
    t0 = dt.datetime(2024, 1, 1)
    spec = [(1, 1, "a", "taken", {}), (2, 2, "b", "p", {"age": 99}), (3, 3, "c", "p", {}),
            (4, 4, "d", "p", {}), (5, 5, "e", "p", {"age": 99}), (6, 6, " ", "q", {})]
    cols = ["age", "bmi", "blood_pressure", "gestational_age", "hb_level", "urine_protein",
            "blood_glucose", "previous_miscarriages", *flags]
    for i, m, name, phone, over in spec:
        values = {**good, **{f: 0 for f in flags}, **over}
        rows.append((i, t0 + dt.timedelta(minutes=m), name, phone, *[values[c] for c in cols]))
    schema = "intake_id long, received_at timestamp_ntz, name string, phone string, " + ", ".join(
        f"{c} double" if c in ("bmi", "hb_level") else f"{c} int" for c in cols)
    batch = spark.createDataFrame(rows, schema)
    got = {r.intake_id: r.reasons for r in registry.register_decisions(batch, mothers).collect()}
    assert got == {1: ["duplicate_phone"], 2: ["age"], 3: [], 4: ["duplicate_phone"],
                   5: ["age", "duplicate_phone"], 6: []}


def test_complete_follow_ups_by_name_and_id(spark):
    mothers = mothers_frame(spark, [dict(id=3, name="Ann"), dict(id=8, name="Ann"),
                                    dict(id=9, name="Bea")])
    tasks = spark.createDataFrame(
        [(1, 3, 1, None, "Pending", "note"), (2, 3, 1, None, "Failed", None),
         (3, 8, 1, None, "Pending", "x"), (4, 9, 1, None, "Pending", "y")],
        "id long, mother_id long, vhw_id long, assigned_date timestamp_ntz, status string, notes string")
    actions = spark.createDataFrame(
        [(1, "Ann", None), (2, "ann", None), (3, None, 9), (4, "Nobody", None), (5, "Ann", None)],
        "action_id long, mother_name string, mother_id long")
    out = {r.id: (r.status, r.notes) for r in
           registry.complete_follow_ups(tasks, mothers, actions, dt.date(2025, 1, 1)).collect()}
    stamp = " - Completed on 2025-01-01"
    assert out == {1: ("Completed", "note" + stamp * 2), 2: ("Completed", None),
                   3: ("Pending", "x"), 4: ("Completed", "y" + stamp)}


def test_create_follow_ups(spark):
    mothers = mothers_frame(spark, [dict(id=1, name="a", risk_score=0.9), dict(id=2, name="b", risk_score=0.5),
                                    dict(id=3, name="c", risk_score=0.9), dict(id=4, name="d"),
                                    dict(id=5, name="e", risk_score=0.51)])
    existing = spark.createDataFrame([(40,)], "id long")
    got = sorted(registry.create_follow_ups(mothers, existing, NOW).select(
        "id", "mother_id", "vhw_id", "status", "notes").collect())
    assert got == [(41, 1, 1, "Pending", "VHW follow-up required"),
                   (42, 3, 1, "Pending", "VHW follow-up required"),
                   (43, 5, 1, "Pending", "VHW follow-up required")]


def remote_frame(spark, rows):
    return spark.createDataFrame(
        [(seq, i, name, None, phone, None, None, None, None, NOW) for seq, i, name, phone in rows],
        "change_seq long, id long, name string, age int, phone string, village string, lmp date, "
        "edd date, risk_score double, pulled_at timestamp_ntz")


def test_merge_replaces_by_id_or_phone(spark):
    local = mothers_frame(spark, [dict(id=1, name="A", phone="p", bmi=20.0), dict(id=2, name="B", phone="q")])
    merged, kept, _ = sync.merge_pulled(local, remote_frame(spark, [(1, 1, "N", "q")]), NOW)
    assert [(r.id, r.phone, r.source) for r in merged.collect()] == [(1, "q", "remote")]
    local = mothers_frame(spark, [dict(id=1, name="A", phone="p")])
    merged, _, _ = sync.merge_pulled(local, remote_frame(spark, [(1, 2, "N", "p"), (2, 2, "M", "r")]), NOW)
    assert [(r.id, r.name, r.phone) for r in merged.collect()] == [(2, "M", "r")]


def test_merge_refuses_nameless_and_numbers_new_rows(spark):
    local = mothers_frame(spark, [dict(id=5, name="A", phone="p")])
    remote = remote_frame(spark, [(1, 5, None, "z"), (2, None, "N", "s"), (3, 9, "K", None),
                                  (4, None, "L", None)])
    merged, _, refused = sync.merge_pulled(local, remote, NOW)
    got = sorted((r.id, r.name, r.source) for r in merged.collect())
    assert got == [(5, "A", "local"), (9, "K", "remote"), (10, "N", "remote"), (11, "L", "remote")]
    assert refused.count() == 1


def test_merge_equals_sequential_application(spark):
    """The batch merge agrees with applying the records one at a time, new ids being drawn
    above every id in play."""
    import random
    rnd = random.Random(2)
    local_rows = [dict(id=i, name=f"m{i}", phone=f"p{i}") for i in range(1, 30)]
    remote_rows = [(s, rnd.choice([None] + list(range(1, 40))), rnd.choice([None, "n"]),
                    rnd.choice([None] + [f"p{i}" for i in range(1, 45)])) for s in range(1, 60)]
    table = {r["id"]: (r["name"], r["phone"], "local") for r in local_rows}
    top = max(max(table), max(i for _, i, n, _ in remote_rows if i is not None and n is not None))
    for seq, i, name, phone in remote_rows:
        if name is None:
            continue
        if i is None:
            top += 1
            i = top
        for k in [k for k, v in table.items() if k == i or (phone is not None and v[1] == phone)]:
            del table[k]
        table[i] = (name, phone, "remote")
    merged, _, _ = sync.merge_pulled(mothers_frame(spark, local_rows), remote_frame(spark, remote_rows), NOW)
    got = {r.id: (r.name, r.phone, r.source) for r in merged.collect()}
    assert got == table


def test_generic_constraints(spark):
    from gravida.schemas import APPOINTMENTS
    existing = mothers_frame(spark, [dict(id=1, name="A", phone="p")])
    batch = spark.createDataFrame(
        [(1, None, "p"), (2, "B", "q"), (3, "C", "q"), (4, None, "r"), (5, "E", "r"), (6, "F", None)],
        "k long, name string, phone string")
    ok, bad = registry.check_constraints(batch, existing, "mothers", order=["k"])
    assert sorted(r.k for r in ok.collect()) == [2, 5, 6]
    assert {r.k: r.reasons for r in bad.collect()} == {
        1: ["duplicate_phone", "name_missing"], 3: ["duplicate_phone"], 4: ["name_missing"]}
    visits = spark.createDataFrame([(1, None, "Antenatal", "Done"), (2, dt.date(2024, 1, 1), None, None)],
                                   "id long, appointment_date date, appointment_type string, status string")
    ok, bad = registry.check_constraints(visits, spark.createDataFrame([], APPOINTMENTS), "appointments")
    assert [r.id for r in ok.collect()] == [2]
    assert bad.first().reasons == ["appointment_date_missing", "status_invalid"]
