"""The risk model on the smallest cohort: probabilities, accuracy, persistence, breakdown."""

import json
import os

import pytest
from pyspark.sql import functions as F

from gravida.config import FEATURES
from gravida.operators.model import RiskModel, split_accuracy, train_risk_model
from gravida.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, data_root):
    cohort = read_table(spark, os.path.join(data_root, "sf0.001"), "cohort_raw")
    return train_risk_model(cohort, rounds=10)


def test_probabilities_sum_to_one(spark, trained, data_root):
    model, _split = trained
    intake = read_table(spark, os.path.join(data_root, "sf0.001"), "intake_forms")
    rows = model.predict(intake).collect()
    assert rows
    for r in rows:
        probs = r.all_probabilities
        assert set(probs) == {"Low", "Medium", "High", "Critical"}
        assert abs(sum(probs.values()) - 1.0) < 1e-9 and all(0 <= p <= 1 for p in probs.values())
        assert r.risk_score == max(probs.values()) and probs[r.risk_level] == r.risk_score
        assert r.severity == pytest.approx(probs["High"] + probs["Critical"])


def test_accuracy_beats_majority(spark, trained):
    model, split = trained
    acc = {r.split: (r.rows, r.accuracy) for r in split_accuracy(model, split).collect()}
    test_rows = split.where(F.col("split") == "test")
    majority = test_rows.groupBy("risk_level").count().agg(F.max("count")).first()[0] / test_rows.count()
    assert acc["test"][0] == test_rows.count()
    assert acc["test"][1] > majority


def test_importances(trained):
    model, _ = trained
    assert set(model.importances) == set(FEATURES)
    assert abs(sum(model.importances.values()) - 1.0) < 1e-9
    assert min(model.importances.values()) >= 0


def test_round_trip_scores_identically(spark, trained, data_root, scratch):
    model, _ = trained
    model.save(spark, os.path.join(scratch, "bundle"))
    loaded = RiskModel.load(spark.newSession(), os.path.join(scratch, "bundle"))
    intake = read_table(spark, os.path.join(data_root, "sf0.001"), "intake_forms")
    a = {r.intake_id: r.all_probabilities for r in model.predict(intake).collect()}
    b = {r.intake_id: r.all_probabilities for r in loaded.predict(intake).collect()}
    assert a == b and loaded.importances == model.importances


def test_identical_features_score_identically(spark, trained):
    model, _ = trained
    row = {c: 1.0 for c in FEATURES}
    df = spark.createDataFrame([(i, *[row[c] for c in FEATURES]) for i in range(6)],
                               "k long, " + ", ".join(f"{c} double" for c in FEATURES)).repartition(3)
    assert len({tuple(sorted(r.all_probabilities.items())) for r in model.predict(df).collect()}) == 1


def test_breakdown_round_trip(spark, trained):
    model, _ = trained
    df = spark.createDataFrame([(1, *[0.0] * len(FEATURES))],
                               "k long, " + ", ".join(f"{c} double" for c in FEATURES))
    row = model.with_breakdown(model.predict(df), "b").first()
    parsed = json.loads(row.b)
    assert list(parsed) == ["risk_level", "risk_score", "all_probabilities", "feature_importance"]
    assert parsed["risk_score"] == row.risk_score and parsed["all_probabilities"] == row.all_probabilities
    assert parsed["feature_importance"] == model.importances
