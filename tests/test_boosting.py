"""Joint boosting against a direct search over all splits."""

from unittest import mock

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from gravida.operators.boosting import Trees, fit_trees, range_ends, softmax


def test_first_round_is_the_best_split_of_each_class(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (300, 3)).astype(float)
    y = np.where(x[:, 1] > 3, 2, np.where(x[:, 0] > 2, 1, 0))
    rows = spark.createDataFrame([(*map(float, v), int(k)) for v, k in zip(x, y)], "a double, b double, c double, y int")
    trees, gains = fit_trees(rows.repartition(3), ["a", "b", "c"], "y", 3, 1, 0.1, 1)
    share = np.bincount(y) / len(y)
    assert np.allclose(softmax(trees.start[None])[0], share)
    for k in range(3):
        rest = (y == k) - share[k]
        errors = {(j, t): sum(((s - s.mean()) ** 2).sum() for s in (rest[x[:, j] <= t], rest[x[:, j] > t]))
                  for j in range(3) for t in range(5)}
        j, t = min(errors, key=errors.get)
        assert (trees.feature[0, k, 0], trees.threshold[0, k, 0]) == (j, t)
        want = [0.1 * 2 / 3 * rest[side].mean() / (share[k] * (1 - share[k])) for side in (x[:, j] <= t, x[:, j] > t)]
        assert np.allclose(trees.value[0, k], want, atol=1e-5)
    assert gains[2] == 0 < gains[1]


def test_rounds_learn_what_no_single_feature_shows(spark):
    rows = [(float(a), float(b), a ^ b) for a in (0, 1) for b in (0, 1) for _ in range(10 + a)]
    df = spark.createDataFrame(rows, "a double, b double, y int")
    trees, _ = fit_trees(df, ["a", "b"], "y", 3, 25, 0.3, 2)  # no row has the third class
    p = softmax(Trees.from_lists(trees.to_lists()).scores(np.array([[0., 0], [0, 1], [1, 0], [1, 1]])))
    assert p.argmax(axis=1).tolist() == [0, 1, 1, 0] and p.max(axis=1).min() > 0.9 and p[:, 2].max() < 0.01


def test_ranges_hold_equal_shares_of_the_rows(spark):
    rows = spark.range(62_000).select((F.col("id") * 7 % 62_000).cast("double").alias("a"), (F.col("id") % 2).cast("double").alias("b"))
    even, flag = range_ends(rows.repartition(5), ["a", "b"], 62_000)
    assert even.tolist() == [0.0, *(2000.0 * i - 1 for i in range(1, 32))] and flag.tolist() == [0, 1]


def test_tasks_share_out_the_sums_before_they_reach_the_driver(spark):
    """However many tasks there are, few results come back, and the trees stay the same."""
    rows = spark.range(4000).select((F.col("id") % 50).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"),
                                    (F.col("id") % 50 > 20).cast("int").alias("y"))
    collected, real = [], DataFrame.toArrow
    with mock.patch.object(DataFrame, "toArrow", lambda df: collected.append(real(df)) or collected[-1]):
        one, _ = fit_trees(rows.coalesce(1), ["a", "b"], "y", 2, 2, 0.1, 2)
        sent = sum(t.num_rows for t in collected)
        many, _ = fit_trees(rows.repartition(24), ["a", "b"], "y", 2, 2, 0.1, 2)
    assert sum(t.num_rows for t in collected) == 2 * sent
    assert one.to_lists() == many.to_lists()
