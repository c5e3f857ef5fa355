"""Metrics against brute force over small built predictions."""

import itertools
import random

import pytest

from gravida.operators import metrics

CLASSES = ["Critical", "High", "Low", "Medium"]


def brute_auc(rows, cls):
    pos = [s[cls] for t, s in rows if t == cls]
    neg = [s[cls] for t, s in rows if t != cls]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_example_with_ties(spark):
    rows = [("High", {"High": 0.8}), ("High", {"High": 0.5}), ("Low", {"High": 0.5}),
            ("Low", {"High": 0.2})]
    df = spark.createDataFrame(rows, "truth string, scores map<string,double>")
    got = dict(metrics.roc_auc_ovr(df, classes=["High"]).collect())
    assert got["High"] == pytest.approx(0.875)


def test_auc_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(300):
        t = rnd.choice(CLASSES)
        rows.append((t, {c: round(rnd.random(), 1) for c in CLASSES}))
    df = spark.createDataFrame(rows, "truth string, scores map<string,double>")
    got = dict(metrics.roc_auc_ovr(df).collect())
    for c in CLASSES:
        assert got[c] == pytest.approx(brute_auc(rows, c))
    assert got["macro"] == pytest.approx(sum(brute_auc(rows, c) for c in CLASSES) / 4)


def test_auc_missing_class_is_null(spark):
    df = spark.createDataFrame([("Low", {"Low": 1.0, "High": 0.0}), ("Low", {"Low": 0.0, "High": 1.0})],
                               "truth string, scores map<string,double>")
    got = dict(metrics.roc_auc_ovr(df, classes=["High", "Low"]).collect())
    assert got["High"] is None and got["Low"] is None and got["macro"] is None


def test_classification_report_matches_brute_force(spark):
    rnd = random.Random(5)
    pairs = [(rnd.choice(CLASSES), rnd.choice(CLASSES[:3])) for _ in range(200)]
    df = spark.createDataFrame(pairs, "truth string, prediction string")
    got = {r["class"]: r for r in metrics.classification_report(df).collect()}
    f1s, sup = {}, {}
    for c in CLASSES:
        tp = sum(1 for t, p in pairs if t == c and p == c)
        pp = sum(1 for t, p in pairs if p == c)
        sp = sum(1 for t, p in pairs if t == c)
        prec = tp / pp if pp else 0.0
        rec = tp / sp if sp else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        f1s[c], sup[c] = f1, sp
        assert got[c].precision == pytest.approx(prec) and got[c].recall == pytest.approx(rec)
        assert got[c].f1 == pytest.approx(f1) and got[c].support == sp
    acc = sum(1 for t, p in pairs if t == p) / len(pairs)
    assert got["accuracy"].f1 == pytest.approx(acc) and got["accuracy"].support == 200
    assert got["macro avg"].f1 == pytest.approx(sum(f1s.values()) / 4)
    assert got["weighted avg"].f1 == pytest.approx(sum(f1s[c] * sup[c] for c in CLASSES) / 200)
    assert got["Medium"].precision == 0.0  # never predicted: 0/0 gives 0


def test_model_accuracy(spark):
    df = spark.createDataFrame([("a", "a", "train"), ("a", "b", "train"), ("b", "b", "test")],
                               "truth string, prediction string, split string")
    got = {r.split: (r.rows, r.accuracy) for r in metrics.model_accuracy(df).collect()}
    assert got == {"train": (2, 0.5), "test": (1, 1.0)}
