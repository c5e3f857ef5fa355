"""Distributed positions, running totals and new keys against brute force."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gravida.operators.ordering import new_keys, positions, running_totals


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_positions_match_brute_force(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.randint(0, 20)) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, g string, v int").repartition(partitions)
    got = {r.k: r.pos for r in positions(df, ["v", "k"], group=["g"], out="pos",
                                          num_partitions=partitions + 2).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "g", "v"]).fillna({"g": "<null>"})
    want = (pdf.sort_values(["v", "k"]).groupby("g").cumcount() + 1).to_dict()
    assert got == {pdf.k[i]: want[i] for i in want}


def test_positions_descending_global(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(100)], "id long, s double")
    got = positions(df, [F.desc("s"), F.asc("id")], out="p").orderBy("p").collect()
    assert [r.p for r in got] == list(range(1, 101))
    assert [(r.s, r.id) for r in got] == sorted(((float(i % 7), i) for i in range(100)),
                                                 key=lambda x: (-x[0], x[1]))


def test_running_totals(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y"]), float(rnd.randint(0, 50)), float(rnd.randint(0, 3)))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, score double, w double")
    agg = df.groupBy("g", "score").agg(F.sum("w").alias("w"))
    got = {(r.g, r.score): r.cum_w for r in running_totals(agg, ["score"], ["w"], group=["g"],
                                                            num_partitions=5).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "score", "w"]).groupby(["g", "score"]).w.sum()
    want = pdf.groupby(level=0).cumsum().to_dict()
    assert got == want


def test_new_keys_are_dense_above_existing(spark):
    existing = spark.createDataFrame([(3,), (17,)], "id long")
    batch = spark.createDataFrame([(i, 100 - i) for i in range(50)], "intake_id long, t long").repartition(4)
    got = dict(new_keys(batch, existing, "id", ["t", "intake_id"]).select("intake_id", "id").collect())
    assert sorted(got.values()) == list(range(18, 68))
    assert got[49] == 18 and got[0] == 67
    empty = spark.createDataFrame([], "id long")
    assert sorted(r.id for r in new_keys(batch, empty, "id", ["t"]).collect()) == list(range(1, 51))
