"""Column functions: pressure parsing, rule points, bands, messages, stored predictions."""

import pytest
from pyspark.sql import functions as F

from gravida.functions import breakdown, messages, parsing, risk


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def test_systolic_readings(spark):
    values = ["110/82", "135", " 120 / 80", "110/", None, "high", "/80", "12O/80", "NA", "", "nan"]
    df = _one_col(spark, values).select(
        "i", parsing.systolic("v").alias("bp"), parsing.systolic_malformed("v").alias("bad"))
    got = {r.i: (r.bp, r.bad) for r in df.collect()}
    assert [got[i] for i in range(len(values))] == [
        (110.0, False), (135.0, False), (120.0, False), (110.0, False), (120.0, False),
        (None, True), (None, True), (None, True), (120.0, False), (120.0, False), (120.0, False)]


def test_to_number(spark):
    values = ["20", " 30 ", "unknown", None, "1.0", "12.8 g/dL", "N/A", "-1.5", ".5", "1e2"]
    got = [r[0] for r in _one_col(spark, values).orderBy("i").select(parsing.to_number("v")).collect()]
    assert got == [20.0, 30.0, None, None, 1.0, None, None, -1.5, 0.5, 100.0]


def _features(spark, rows):
    cols = ["chronic_hypertension", "preeclampsia_history", "blood_pressure", "diabetes",
            "multiple_pregnancy", "urine_protein", "gestational_diabetes", "blood_glucose", "age",
            "bmi", "smoking", "alcohol_use", "hb_level"]
    schema = ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(
        [tuple(None if r.get(c) is None else float(r[c]) for c in cols) for r in rows], schema)


def test_rule_points_edges(spark):
    rows = [
        # nothing above a threshold: pressure 140, age 35, BMI 30, Hb 11, glucose 140
        dict(blood_pressure=140, age=35, bmi=30, hb_level=11, blood_glucose=140),
        # every compatible factor at its worst
        dict(chronic_hypertension=1, preeclampsia_history=1, blood_pressure=141, diabetes=1,
             multiple_pregnancy=1, urine_protein=2, gestational_diabetes=1, blood_glucose=141,
             age=36, bmi=31, smoking=1, alcohol_use=1, hb_level=10),
        dict(),  # all missing
        dict(blood_pressure=float("nan"), age=float("nan")),
        dict(blood_pressure=141, age=36),
        dict(bmi=18.4, age=19),
    ]
    got = [r[0] for r in _features(spark, rows).select(risk.rule_points()).collect()]
    assert got == [0, 215, 0, 0, 30, 15]
    # all fifteen conditions add to 230; two age and two BMI conditions exclude each other
    assert sum(p for p, *_ in risk.RULE_POINTS) == 230


def test_level_from_points_is_right_closed(spark):
    df = spark.createDataFrame([(p,) for p in [30, 31, 60, 80, 81, None]], "p int")
    got = [r[0] for r in df.select(risk.level_from_points("p")).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "Critical", None]


def test_score_bands(spark):
    df = spark.createDataFrame([(s,) for s in [0.1, 0.3, 0.31, 0.4, 0.6, 0.7, 0.71, 0.8, 0.81, None]],
                               "s double")
    rows = df.select(risk.risk_label("s"), risk.triage_level("s"), risk.risk_color("s"),
                     risk.risk_band("s")).collect()
    labels, triage, color, band = zip(*rows)
    assert labels == ("Low", "Low", "Medium", "Medium", "Medium", "High", "High", "High",
                      "Critical", None)
    assert triage == ("Medium",) * 5 + ("High", "High", "High", "Critical", "Medium")
    assert color == ("green",) * 3 + ("green", "orange", "orange", "red", "red", "red", "green")
    assert band == ("Low", "Low", "Low", "Medium", "High", "High", "High", "Critical", "Critical", "Low")


def test_messages(spark):
    df = spark.createDataFrame(
        [("Antenatal", "2025-01-29", "High"), (None, "2025-02-01", "Critical"),
         ("Postnatal", "2025-03-01", "Low")],
        "t string, d string, level string").withColumn("d", F.to_date("d"))
    rows = df.select(messages.reminder_text("t", "d", "Team").alias("r"),
                     messages.alert_text("level", "Team").alias("a")).collect()
    assert rows[0].r == "Reminder: Your Antenatal visit is on 2025-01-29. Please attend. - Team"
    assert rows[1].r is None
    assert rows[0].a == "⚠️ HIGH RISK ALERT: Please see a healthcare provider immediately. - Team"
    assert rows[1].a == ("⚠️ RISK ALERT: Risk level is Critical. Please follow up with your "
                         "healthcare provider. - Team")


@pytest.mark.parametrize("text, level, low", [
    ('{"risk_level": "Low", "risk_score": 0.64, "all_probabilities": {"Low": 0.64, "High": 0.36}}',
     "Low", 0.64),
    ("{'risk_level': 'Medium', 'risk_score': np.float64(0.47), 'all_probabilities': "
     "{'Low': 0.3484, 'Medium': 0.47}}", "Medium", 0.3484),
    ("not a prediction", None, None),
    (None, None, None),
])
def test_parse_breakdown(spark, text, level, low):
    df = spark.createDataFrame([(text,)], "t string")
    parsed = df.select(breakdown.parse_breakdown("t").alias("p")).first().p
    got_level = parsed.risk_level if parsed is not None else None
    got_low = (parsed.all_probabilities or {}).get("Low") if parsed is not None else None
    assert (got_level, got_low) == (level, low)
