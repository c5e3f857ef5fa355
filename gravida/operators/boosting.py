"""Gradient-boosted trees for several classes at once.

In each round every class gets a tree, fitted to what is left between the labels and the softmax
of the scores so far.  Features are cut into at most 32 ranges of about as many rows.  Spark sums the residuals per tree
node, feature and range in one job per level for all classes, so only those sums reach the driver,
and their number depends neither on the number of rows nor on that of tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from .ordering import running_totals

RANGES = 32
UNIT = 1 << 24  # residuals are summed as whole numbers, so the order of rows can't change a model
SCORE_ANEW = 10  # rounds after which scores are taken from all trees instead of the last scores
JOINT_RANGES = 1024  # features are counted together while they have no more combinations of ranges
SUM_TASKS = 4  # tasks that add up the sums of all others

# Tasks carry this module's code, so scoring works where the library isn't installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Trees:
    """Complete binary trees; a node sends values above its threshold to the right.

    ``start`` holds each class's first score.  The arrays have a row per round and a column per
    class; ``feature`` and ``threshold`` list the inner nodes level by level, ``value`` the leaves.
    """

    start: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """One row of scores per row of ``x``, one column per class."""
        return self.add_to(np.tile(self.start[:, None], len(x)), np.ascontiguousarray(x.T)).T

    def add_to(self, scores: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Add every tree's values to ``scores``, a row per class; ``x`` has a row per feature."""
        for r in range(len(self.value)):
            for k in range(len(scores)):
                scores[k] += self.value[r, k].take(node_of(x, self.feature[r, k], self.threshold[r, k]))
        return scores

    def to_lists(self) -> dict[str, list]:
        return {name: getattr(self, name).tolist() for name in ("start", "feature", "threshold", "value")}

    @classmethod
    def from_lists(cls, lists: dict[str, list]) -> "Trees":
        return cls(**{name: np.array(values) for name, values in lists.items()})


def node_of(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Each row's place in the level below the given inner nodes, from the left.

    ``x`` has a row per feature.  Going up from the lowest nodes, each node picks one of the places
    found on its two sides.  Bits are masked for whole columns, which is faster than following rows.
    """
    kind = np.min_scalar_type(len(feature)).type
    places = [np.zeros(x.shape[1], kind)] * (len(feature) + 1)
    width = 1  # places on one side of a node
    while len(places) > 1:
        first = len(places) // 2 - 1
        for i in range(first + 1):
            left, right = places[2 * i], places[2 * i + 1] + kind(width)
            goes_right = np.negative((x[feature[first + i]] > threshold[first + i]).astype(kind))  # all bits or none
            places[i] = left ^ ((left ^ right) & goes_right)
        places, width = places[:first + 1], 2 * width
    return places[0]


def softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True)


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per node the feature, the last range that goes left, the gain and both sides' sums.

    ``sums`` has the axes node, feature, range and (rows, residuals, curvature).  A split gains what
    it takes off the squared error of the residuals; a node without any gain sends all rows left.
    """
    left = sums.cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left
    n, m = left[..., 0], right[..., 0]
    apart = left[..., 1] / np.maximum(n, 1) - right[..., 1] / np.maximum(m, 1)
    gain = np.where((n > 0) & (m > 0), n * m / np.maximum(n + m, 1) * apart ** 2, 0).reshape(len(sums), -1)
    best = gain.argmax(axis=1)
    most = gain.max(axis=1)
    feature, last = best // sums.shape[2], best % sums.shape[2]
    split = most > 1e-9
    feature, last = np.where(split, feature, 0), np.where(split, last, sums.shape[2] - 1)
    nodes = np.arange(len(sums))
    return feature, last, np.where(split, most, 0), np.stack([left[nodes, feature, last], right[nodes, feature, last]], 1)


def range_ends(rows: DataFrame, features: list[str], count: int) -> list[np.ndarray]:
    """The last value of each feature's ranges, in order.

    They stand at equal distances among the ``count`` sorted values.  Equal values are counted first and
    running totals then show the places, so no task holds a whole feature.
    """
    places = F.array(*[F.lit(float(max(1, ceil(i / (RANGES - 1) * count)))) for i in range(RANGES)])
    pairs = F.explode(F.array(*[F.struct(F.lit(j).alias("feature"), F.col(c).alias("value")) for j, c in enumerate(features)]))
    counted = rows.select(pairs.alias("_pair")).select("_pair.*").groupBy("feature", "value").count()
    ranked = running_totals(counted, ["value"], ["count"], group=["feature"])
    ends = ranked.where(F.exists(places, lambda p: (p > F.col("cum_count") - F.col("count")) & (p <= F.col("cum_count"))))
    found = ends.select("feature", "value").collect()  # at most RANGES for each feature
    return [np.unique([r.value for r in found if r.feature == j] or [0.0]) for j in range(len(features))]


def joint_features(sizes: list[int]) -> list[list[int]]:
    """Groups of features whose ranges, ``sizes`` of them, have at most ``JOINT_RANGES`` combinations."""
    groups: list[list[int]] = []
    for j in sorted(range(len(sizes)), key=lambda j: -sizes[j]):
        group = next((g for g in groups if prod(sizes[i] for i in g) * sizes[j] <= JOINT_RANGES), None)
        if group is None:
            groups.append(group := [])
        group.append(j)
    return groups


def fit_trees(rows: DataFrame, features: list[str], label: str, classes: int, rounds: int, step: float,
              depth: int) -> tuple[Trees, np.ndarray]:
    """The trees and each feature's total gain.

    ``rows`` holds the ``features`` as doubles without NULLs and in ``label`` the class as a number
    from 0.  A class without rows keeps a probability near 0.
    """
    width, inner = len(features), 2 ** depth - 1
    counts = np.array(rows.agg(*[F.count_if(F.col(label) == k) for k in range(classes)]).first(), float)
    cuts = range_ends(rows, features, int(counts.sum()))
    start = np.log(np.maximum(counts / max(counts.sum(), 1), 1e-7))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [np.searchsorted(cuts[j][:-1], batch.column(j).to_numpy()) for j in range(width)]
                packed = np.stack([*columns, batch.column(width).to_numpy()]).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array([packed.tobytes()], pa.binary())], names=["packed"])

    # A row of this table holds the ranges and labels of up to one Arrow batch of rows.
    blocks = materialize(rows.select(*features, F.col(label).cast("int")).mapInArrow(pack, "packed binary"))
    several = blocks.rdd.getNumPartitions() > 1

    sizes = [len(c) for c in cuts]
    groups = joint_features(sizes)
    feature = np.zeros((rounds, classes, inner), int)
    last = np.full((rounds, classes, inner), RANGES)
    value = np.zeros((rounds, classes, 2 ** depth))
    gains = np.zeros(width)

    def unpack(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of rows with their scores; both have the rows as their second axis."""
        for i in range(batch.num_rows):
            x = np.frombuffer(batch.column(0)[i].as_buffer(), np.uint8).reshape(width + 1, -1)
            yield x, (np.frombuffer(batch.column(1)[i].as_buffer()).reshape(classes, -1) if batch.num_columns > 1
                      else np.tile(start[:, None], x.shape[1]))

    def score(before: DataFrame, trees: Trees) -> DataFrame:
        """``before`` with the values of ``trees`` added to its scores, or to the first ones if it has none."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = [trees.add_to(scores.copy(), x).tobytes() for x, scores in unpack(batch)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.binary())], names=["packed", "scores"])

        return before.mapInArrow(add, "packed binary, scores binary").persist(StorageLevel.MEMORY_AND_DISK)

    def level_sums(scored: DataFrame, upper: Trees, nodes: int) -> np.ndarray:
        """The sums of every class, node, feature and range below the inner nodes of ``upper``."""
        shape = (classes, nodes, width, RANGES + 1)
        lowest = 2 * nodes > inner  # only the leaves' values need the curvature

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            joint = [np.zeros((3, classes, nodes * prod(sizes[j] for j in g)), np.int64) for g in groups]
            for batch in batches:
                for x, scores in unpack(batch):
                    p = softmax(scores.T).T
                    codes = [reduce(lambda code, j: code * sizes[j] + x[j], g, np.zeros(x.shape[1], int)) for g in groups]
                    for k in range(classes):
                        node = node_of(x, upper.feature[0, k], upper.threshold[0, k]).astype(int)
                        weights = [None, np.rint(((x[width] == k) - p[k]) * UNIT)]
                        if lowest:
                            weights.append(np.rint(p[k] * (1 - p[k]) * UNIT))
                        for code, total in zip(codes, joint):
                            cell = node * (total.shape[2] // nodes) + code
                            for i, w in enumerate(weights):
                                # Sums of whole numbers below 2^53 are exact in doubles.
                                total[i, k] += np.bincount(cell, w, total.shape[2]).astype(np.int64)
            sums = np.zeros((3, *shape), np.int64)
            for g, total in zip(groups, joint):
                total = total.reshape(3, classes, nodes, *[sizes[j] for j in g])
                for i, j in enumerate(g):
                    others = tuple(3 + o for o in range(len(g)) if o != i)
                    sums[:, :, :, j, :sizes[j]] = total.sum(axis=others)
            sums = sums.reshape(3, -1)
            cells = np.flatnonzero(sums[0])
            yield pa.RecordBatch.from_arrays([pa.array(cells), *map(pa.array, sums[:, cells])], names=["cell", "n", "rest", "bend"])

        parts = scored.mapInArrow(add_up, "cell long, n long, rest long, bend long")
        if several:
            parts = parts.groupBy("cell").agg(F.sum("n"), F.sum("rest"), F.sum("bend")).coalesce(SUM_TASKS)
        found = parts.toArrow()
        out = np.zeros((int(np.prod(shape)), 3), np.int64)
        np.add.at(out, found.column(0).to_numpy(), np.stack([found.column(i).to_numpy() for i in (1, 2, 3)], 1))
        return (out / [1, UNIT, UNIT]).reshape(*shape, 3)

    def trees(first: int, end: int) -> Trees:
        return Trees(start, feature[first:end].copy(), last[first:end].copy(), value[first:end].copy())

    scored = None
    for r in range(rounds):
        before = scored
        # Scores grow by the last round's trees.  Starting anew now and then keeps short what has to be
        # computed again when an executor is lost.
        scored = score(blocks, trees(0, r)) if r % SCORE_ANEW == 0 else score(before, trees(r - 1, r))
        for level in range(depth):
            nodes = 2 ** level
            upper = Trees(start, feature[r:r + 1, :, :nodes - 1].copy(), last[r:r + 1, :, :nodes - 1].copy(), value[:0])
            sums = level_sums(scored, upper, nodes)
            if before is not None and level == 0:
                before.unpersist()
            for k in range(classes):
                at = slice(nodes - 1, 2 * nodes - 1)
                feature[r, k, at], last[r, k, at], gain, sides = best_splits(sums[k])
                np.add.at(gains, feature[r, k, at], gain)
                if level == depth - 1:
                    rest, bend = sides[..., 1].ravel(), sides[..., 2].ravel()
                    value[r, k] = step * (classes - 1) / classes * np.where(bend > 1e-9, rest / np.maximum(bend, 1e-9), 0)
    if scored is not None:
        scored.unpersist()
    edges = np.full((width, RANGES + 1), np.inf)
    for j, c in enumerate(cuts):
        edges[j, :len(c)] = c
    return Trees(start, feature, edges[feature, last], value), gains
