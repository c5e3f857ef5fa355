"""Exact stratified split and standardisation."""

import pytest
from pyspark.sql import functions as F

from gravida.operators.split import fit_scaler, split_plan, standardize, stratified_split


@pytest.mark.parametrize("n, test_rows, mode", [(9, 9, "both"), (19, 10, "stratified"),
                                                (21, 5, "stratified"), (2000, 400, "stratified")])
def test_split_sizes_two_balanced_classes(n, test_rows, mode):
    counts = {"Low": n // 2, "High": n - n // 2}
    got_mode, t, quotas = split_plan(counts)
    assert got_mode == mode and t == test_rows
    if quotas:
        assert sum(quotas.values()) == test_rows


def test_split_falls_back_for_single_row_class():
    mode, t, quotas = split_plan({"Low": 30, "High": 1})
    assert (mode, t, quotas) == ("plain", 7, None)


def test_largest_remainder_quotas():
    mode, t, quotas = split_plan({"Low": 616, "Medium": 654, "High": 167, "Critical": 63})
    assert t == 300 and sum(quotas.values()) == 300
    assert quotas == {"Low": 123, "Medium": 131, "High": 33, "Critical": 13}


def test_stratified_split_is_exact_and_partition_independent(spark):
    labels = ["Low"] * 616 + ["Medium"] * 654 + ["High"] * 167 + ["Critical"] * 63
    df = spark.createDataFrame([(i * 7 + 3, l) for i, l in enumerate(labels)], "row_id long, risk_level string")
    a = stratified_split(df.repartition(1))
    b = stratified_split(df.repartition(9))
    ta = {r.row_id for r in a.where(F.col("split") == "test").collect()}
    tb = {r.row_id for r in b.where(F.col("split") == "test").collect()}
    assert ta == tb and len(ta) == 300
    per_class = dict(a.where(F.col("split") == "test").groupBy("risk_level").count().collect())
    assert per_class == {"Low": 123, "Medium": 131, "High": 33, "Critical": 13}


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, None), (2, 3.0, 5.0, None)], "row_id long, a double, b double, c double")
    out = {r.row_id: (r.a, r.b, r.c) for r in standardize(df, fit_scaler(df, ["a", "b", "c"]), ["a", "b", "c"]).collect()}
    assert out == {1: (-1.0, 0.0, None), 2: (1.0, 0.0, None)}
