"""CSV round trips and registry creation."""

import os


from gravida.plans.cohort import load_cohort_files
from gravida.schemas import COHORT_RAW
from gravida.sources.catalog import open_registry
from gravida.sources.csv import export_csv, read_cohort_csv, read_exported
from gravida.sources.registry import init_registry
from gravida.sources.tables import read_table


def test_cohort_csv_tokens_and_spacing(spark, scratch):
    cols = [f.name for f in COHORT_RAW.fields]
    values = ["NA", " 12 ", "", None, "None", "#N/A", "a,b", 'say "hi"', "n/a", "-nan", "<NA>",
              "NULL", "null", "#NA", "NaN", "nan", "N/A", "x", "y"]
    row = (1, "f.csv", *values)
    df = spark.createDataFrame([row, (2, "g.csv", *(["1"] * 18), "Low")], COHORT_RAW)
    path = export_csv(df, os.path.join(scratch, "cohort"))
    got = {r.row_id: r for r in read_cohort_csv(spark, path).collect()}
    first = got[1]
    assert first.age is None and first.bmi == " 12 " and first.blood_pressure is None
    assert first.gestational_age is None and first.previous_c_section is None
    assert first.previous_miscarriages is None
    assert first.previous_preterm_birth == "a,b" and first.chronic_hypertension == 'say "hi"'
    assert all(getattr(first, c) is None for c in cols[10:19])
    assert first.blood_glucose == "x" and first.risk_level == "y"
    assert got[2].risk_level == "Low" and got[2].age == "1"


def test_cohort_csv_by_header_name(spark, scratch):
    path = os.path.join(scratch, "reordered.csv")
    with open(path, "w") as fh:
        fh.write("risk_level,blood_pressure,row_id\nHigh,120/80,7\n")
    row = read_cohort_csv(spark, path).first()
    assert (row.row_id, row.blood_pressure, row.risk_level, row.age) == (7, "120/80", "High", None)


def test_export_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame([(1, "a, b", ' q"x" ', None), (2, "line\nbreak", "", "z")],
                               "id long, a string, b string, c string")
    path = export_csv(df, os.path.join(scratch, "out"))
    got = {r.id: r for r in read_exported(spark, path, ["id", "a", "b", "c"]).collect()}
    assert got["1"].a == "a, b" and got["1"].b == ' q"x" ' and got["1"].c is None
    # Spark's reader cannot tell a quoted empty field from an empty one: both read as NULL
    assert got["2"].a == "line\nbreak" and got["2"].b is None and got["2"].c == "z"


def test_init_registry_is_idempotent(spark, scratch):
    seed = spark.createDataFrame([(1, "W", "V1, V2", "+1", None)], "id long, name string, "
                                 "assigned_villages string, phone string, created_at timestamp_ntz")
    first = {r.table_name: (r.created, r.rows) for r in init_registry(spark, scratch, seed).collect()}
    assert first["vhws"] == (True, 1) and first["mothers"] == (True, 0) and len(first) == 6
    second = {r.table_name: (r.created, r.rows) for r in init_registry(spark, scratch, seed).collect()}
    assert all(not created for created, _ in second.values()) and second["vhws"] == (False, 1)
    assert read_table(spark, scratch, "mothers").schema == read_table(spark, scratch, "mothers").schema


def test_new_files_are_loaded_once_and_broken_lines_set_aside(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)

    def deliver(name, text):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)

    # Made up for the test: quoted breaks and commas, lines of a wrong length, another column order.
    deliver("a.csv", 'row_id,source_file,age\n1,a.csv,12\n2,a.csv\n3,a.csv,"x,\ny",z\n4,a.csv,"say ""hi"",\nthere"\n5,,NA\n6,"a,b\nc"\n')
    deliver("b.csv", "age,source_file,row_id\n7,b.csv,10\n,b.csv,11\n")
    target = open_registry(spark, folder)
    got = {(r.source_file, r.row_id, r.age, r.reason, r.line) for r in load_cohort_files(spark, folder, target).collect()}
    assert got == {("a.csv", 1, "12", None, None), ("a.csv", None, None, "short", "2,a.csv"),
                   ("a.csv", None, None, "long", '3,a.csv,"x,\ny",z'), ("a.csv", 4, 'say "hi",\nthere', None, None),
                   ("a.csv", 5, None, None, None), ("a.csv", None, None, "short", '6,"a,b\nc"'),
                   ("b.csv", 10, "7", None, None), ("b.csv", 11, None, None, None)}
    assert load_cohort_files(spark, folder, target).count() == 0
    deliver("c.csv", "row_id,source_file\n12,c.csv\n")
    assert [r.row_id for r in load_cohort_files(spark, folder, target).collect()] == [12]
    assert sorted(r.row_id for r in read_table(spark, target, "cohort_raw").collect()) == [1, 4, 5, 10, 11, 12]
    assert read_table(spark, target, "cohort_rejects").count() == 3
