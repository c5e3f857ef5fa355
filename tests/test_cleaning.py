"""Cleaning operators on small built rows, odd rows included."""

import pytest

from gravida.config import FEATURES
from gravida.operators import cleaning


def test_coerce_vitals_fills_with_median(spark):
    df = spark.createDataFrame([(1, "20"), (2, "30"), (3, "unknown"), (4, None)], "row_id long, bmi string")
    got = dict(cleaning.coerce_vitals(df).select("row_id", "bmi").collect())
    assert got == {1: 20.0, 2: 30.0, 3: 25.0, 4: 25.0}


def test_impute_median_interpolates_and_keeps_empty_columns(spark):
    df = spark.createDataFrame([(1, 0.0, None), (2, 1.0, None), (3, None, None)],
                               "row_id long, smoking double, diabetes double")
    got = {r.row_id: (r.smoking, r.diabetes)
           for r in cleaning.impute_median(df, ["smoking", "diabetes"]).collect()}
    assert got == {1: (0.0, None), 2: (1.0, None), 3: (0.5, None)}


def test_exact_median_matches_python(spark):
    import statistics
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    got = cleaning.exact_medians(df, ["x"]).first()["x"]
    assert got == statistics.median([v for v in values if v is not None])


def test_medians_of_columns_that_span_many_ranges(spark):
    import random
    import statistics
    rng = random.Random(5)
    rows = [(rng.gauss(0, 9), float(rng.randint(0, 3)), 7.0 if i < 3 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "x double, few double, rare double").repartition(6)
    got = cleaning.exact_medians(df, ["x", "few", "rare"]).first()
    assert tuple(got) == tuple(statistics.median(v for v in column if v is not None) for column in zip(*rows))


def test_clean_cohort_parses_every_feature(spark):
    row = {c: "1.0" for c in FEATURES}
    row.update(age=" 36 ", bmi="unknown", blood_pressure="high", hb_level="12.8 g/dL",
               smoking="NA", diabetes="")
    other = {c: "0" for c in FEATURES}
    other.update(age="20", bmi="22.5", blood_pressure="130/80", hb_level="11", blood_glucose="95")
    schema = "row_id long, source_file string, " + ", ".join(f"{c} string" for c in FEATURES) + \
        ", risk_level string"
    df = spark.createDataFrame([(1, "a.csv", *[row[c] for c in FEATURES], "High"),
                                (2, "a.csv", *[other[c] for c in FEATURES], None)], schema)
    out = {r.row_id: r for r in cleaning.clean_cohort(df).collect()}
    assert out[1].age == 36.0 and out[1].bmi == 22.5 and out[1].hb_level == 11.0
    assert out[1].blood_pressure == 130.0 and out[1].bp_malformed is True
    assert out[1].smoking is None and out[1].diabetes is None and out[1].previous_c_section == 1.0
    assert out[2].blood_pressure == 130.0 and out[2].bp_malformed is False
    assert out[2].risk_level is None and out[1].source_file == "a.csv"


def test_clean_cohort_parses_the_text_once(spark):
    raw = spark.createDataFrame([(1, *["2"] * len(FEATURES))], "row_id long, " + ", ".join(f"{c} string" for c in FEATURES))
    plan = cleaning.clean_cohort(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "rlike" not in plan.lower()  # medians and filling read stored numbers


def test_fill_clinical_defaults_only_adds_absent_columns(spark):
    df = spark.createDataFrame([(1, None), (2, 30.0)], "row_id long, age double")
    out = {r.row_id: r for r in cleaning.fill_clinical_defaults(df).collect()}
    assert out[1].age is None and out[2].age == 30.0
    assert out[1].bmi == 25.0 and out[1].blood_pressure == 120.0 and out[1].hb_level == 11.0
    assert out[1].gestational_age == 20.0 and out[1].blood_glucose == 90.0 and out[1].smoking == 0.0


def test_placeholder_identity(spark):
    ids = [5, 900, 12, 7] + list(range(1000, 13346))
    df = spark.createDataFrame([(i,) for i in ids], "row_id long")
    out = {r.row_id: (r.name, r.phone, r.village)
           for r in cleaning.placeholder_identity(df).collect()}
    ordered = sorted(ids)
    assert out[ordered[7]] == ("Patient_7", "+1234560007", "Unknown Village")
    assert out[ordered[12345]] == ("Patient_12345", "+12345612345", "Unknown Village")
    assert len({p for _, p, _ in out.values()}) == len(ids)


def test_validate_intake_ranges(spark):
    base = {"name": "A", "phone": "1", "age": 30, "bmi": 22.0, "blood_pressure": 120,
            "gestational_age": 20, "previous_miscarriages": 0, "hb_level": 11.0,
            "urine_protein": 0, "blood_glucose": 90}
    for flag in ["previous_c_section", "previous_preterm_birth", "chronic_hypertension", "diabetes",
                 "gestational_diabetes", "preeclampsia_history", "multiple_pregnancy", "smoking",
                 "alcohol_use", "family_history"]:
        base[flag] = 0
    cases = [dict(age=14), dict(age=15), dict(age=50), dict(age=51), dict(name=""),
             dict(name=" "), dict(name=None, phone=""), dict(smoking=None)]
    rows = []
    for i, c in enumerate(cases):
        r = dict(base)
        r.update(c)
        rows.append((i, r["name"], r["phone"], *[r[f] for f in FEATURES]))
    schema = "intake_id long, name string, phone string, " + ", ".join(
        f"{f} double" if f in ("bmi", "hb_level") else f"{f} int" for f in FEATURES)
    got = {r.intake_id: r.reasons for r in cleaning.validate_intake(spark.createDataFrame(rows, schema)).collect()}
    assert got == {0: ["age"], 1: [], 2: [], 3: ["age"], 4: ["name"], 5: [], 6: ["name", "phone"],
                   7: ["smoking"]}


def test_top_up_classes(spark):
    labels = ["Low"] * 5 + ["Medium"] * 2 + ["High"] + ["nan", None]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(labels)], "row_id long, risk_level string")
    got = sorted(cleaning.top_up_classes(df).collect())
    assert got == sorted([(0, "High"), (0, "Critical"), (1, "Critical")])


def test_encode_labels_rejects_unknown(spark):
    df = spark.createDataFrame([(1, "Low"), (2, "Medium"), (3, "High"), (4, "Critical"), (5, "nan"),
                                (6, ""), (7, None), (8, "low")], "row_id long, risk_level string")
    encoded, rejected = cleaning.encode_labels(df)
    assert dict(encoded.select("row_id", "label_index").collect()) == {1: 2, 2: 3, 3: 1, 4: 0}
    assert sorted(r.row_id for r in rejected.collect()) == [5, 6, 7, 8]


def test_label_distribution_counts_every_label(spark):
    df = spark.createDataFrame([(1, "Low"), (2, "Low"), (3, None), (4, ""), (5, "nan")],
                               "row_id long, risk_level string")
    rows = cleaning.label_distribution(df).collect()
    assert rows[0] == ("Low", 2) and sum(r.rows for r in rows) == 5 and len(rows) == 4


def test_first_rows_in_file_order(spark):
    df = spark.createDataFrame([(i,) for i in range(2500, 0, -1)], "row_id long").repartition(7)
    got = [r.row_id for r in cleaning.first_rows(df, 1000).collect()]
    assert got == list(range(1, 1001))


def test_align_features_zero_for_missing(spark):
    df = spark.createDataFrame([(1, 30, None)], "intake_id long, age int, bmi double")
    features = cleaning.align_features(df).first().features
    assert len(features) == 18 and features[0] == 30.0 and features[1:] == [0.0] * 17
