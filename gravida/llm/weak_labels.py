"""A quality classifier without hand labels.

Several simple judges look at every text and call it good, call it bad or abstain.  Expectation-
maximisation over how often each combination of calls occurs estimates how reliable each judge
is, and so how likely a text is good given its calls.  Those likelihoods train a linear scorer
over hashed byte trigrams and the distances at which words recur, which then judges every text,
also where all judges abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shingles import word_hashes

BAD, GOOD, ABSTAIN = 0, 1, 2
BUCKETS = 2048
GAPS = 8  # distances at which words recur: 1, 2-3, 4-7 ... words back
SAMPLE = 8000  # texts that the scorer is trained on
FALSE_ALARMS = 0.002  # judges are so strict that each complains about this share of good texts at most

_SIGNS = np.zeros(256, bool)
_SIGNS[list(b"#*$%&|<>{}[]\\^~_=+")] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?,;:")] = True


def judge(text: str) -> list[int]:
    """Each judge's call; all abstain on a text without words."""
    hashes = word_hashes(text)
    n = len(hashes)
    if not n:
        return [ABSTAIN] * 6
    raw = np.frombuffer(text.encode(), np.uint8)
    signs = _SIGNS[raw].mean()
    capitals = ((raw >= 65) & (raw <= 90)).mean()
    stops = _STOPS[raw].sum() / n
    distinct = len(np.unique(hashes)) / n
    lines = [line for line in text.split("\n") if line.strip()]
    repeated = 1 - len(set(lines)) / len(lines) if lines else 0
    adjacent = (hashes[1:] == hashes[:-1]).mean() if n > 1 else 0
    return [
        BAD if signs > 0.03 else GOOD if signs < 0.005 else ABSTAIN,
        BAD if capitals > 0.3 else GOOD if capitals < 0.1 else ABSTAIN,
        ABSTAIN if n < 20 else BAD if stops < 0.02 or stops > 0.6 else GOOD if 0.04 < stops < 0.3 else ABSTAIN,
        ABSTAIN if n < 50 else BAD if distinct < 0.2 else GOOD if distinct > 0.5 else ABSTAIN,
        ABSTAIN if len(lines) < 4 else BAD if repeated > 0.3 else GOOD if repeated < 0.05 else ABSTAIN,
        BAD if adjacent > 0.2 else GOOD if adjacent < 0.05 else ABSTAIN,
    ]


def pattern(calls: list[int]) -> int:
    """The calls as one number in base three."""
    return sum(call * 3 ** i for i, call in enumerate(calls))


def estimate(counts: dict[int, int], judges: int = 6, rounds: int = 100) -> dict[int, float]:
    """The likelihood that a text is good, per pattern of calls.

    ``counts`` says how many texts have each pattern.  Judges are taken to err independently;
    each has its own rates of approval on good and on bad texts, and to abstain says nothing.
    Kinds of junk differ, so most judges approve of most bad texts; the search therefore starts
    from the belief that any complaint is right.
    """
    patterns = sorted(counts)
    calls = np.array([[p // 3 ** i % 3 for i in range(judges)] for p in patterns], int).reshape(-1, judges)
    weight = np.array([counts[p] for p in patterns], float)
    likely = np.where((calls == BAD).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        log = np.zeros((2, len(patterns)))
        for side, share in ((GOOD, likely), (BAD, 1 - likely)):
            mass = weight * share
            log[side] = np.log((mass.sum() + 1) / (weight.sum() + 2))
            for j in range(judges):
                rates = np.bincount(calls[:, j], mass, minlength=3)[:ABSTAIN] + 1
                rates = rates / rates.sum()
                if side == GOOD:
                    rates[BAD] = min(rates[BAD], FALSE_ALARMS)
                log[side] += np.append(np.log(rates), 0)[calls[:, j]]
        likely = 1 / (1 + np.exp(np.clip(log[BAD] - log[GOOD], -500, 500)))
    return dict(zip(patterns, likely.tolist()))


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, then of the shares of words that last
    occurred at each distance; zero for texts of fewer than three bytes."""
    out = np.zeros(BUCKETS + GAPS, np.float32)
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(raw) >= 3:
        grams = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
        out[:BUCKETS] = np.bincount(grams >> np.uint32(21), minlength=BUCKETS) / len(grams)
        words = word_hashes(text)
        order = np.argsort(words, kind="stable")
        back = np.diff(order)[np.diff(words[order]) == 0]
        level = np.minimum(np.log2(back).astype(int), GAPS - 1)
        out[BUCKETS:] = np.bincount(level, minlength=GAPS) / max(len(words), 1)
    return np.sqrt(out)


def fit(x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 20.0, decay: float = 1e-5) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on likelihoods ``y``."""
    weights = np.zeros(x.shape[1] + 1, np.float32)
    if not len(y):
        return weights
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))) - y) / len(y)
        weights[:-1] -= rate * (x.T @ error + decay * weights[:-1])
        weights[-1] -= rate * 0.1 * error.sum()
    return weights


def classify(docs: DataFrame, sample: int = SAMPLE, threshold: float = 0.3, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``weak_label`` (likelihood of good by the judges alone),
    ``score`` (by the trained scorer) and ``kept`` (a score of at least ``threshold``).

    The judges' rates come from all texts.  The scorer is trained on the ``sample`` rows whose
    keys have the smallest hashes.  NULL texts count as empty; texts of fewer than three bytes
    get the scorer's bias.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(np.array([pattern(judge(t.as_py())) for t in batch.column(1)], np.int32),
                                 return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(n, pa.int64())],
                                             names=["pattern", "n"])

    counted = rows.mapInArrow(call, "pattern int, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    likely = estimate({r["pattern"]: r["n"] for r in counted.collect()})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t).tobytes() for t in texts], pa.binary()),
                 pa.array([likely[pattern(judge(t))] for t in texts], pa.float64())], names=["x", "y"])

    chosen = rows.select(F.xxhash64(key).alias("_order")).orderBy("_order").limit(sample).agg(F.max("_order")).first()[0]
    drawn = rows.where(F.xxhash64(key) <= F.lit(chosen)).mapInArrow(learn, "x binary, y double") \
        .limit(sample).toArrow() if chosen is not None else None
    if drawn is None:
        weights = np.zeros(BUCKETS + GAPS + 1, np.float32)
    else:
        x = np.frombuffer(b"".join(drawn.column("x").to_pylist()), np.float32).reshape(-1, BUCKETS + GAPS)
        weights = fit(x, drawn.column("y").to_numpy().astype(np.float32))

    schema = T.StructType([rows.schema[0], T.StructField("weak_label", T.DoubleType()),
                           T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            logits = np.array([features(t) @ weights[:-1] + weights[-1] for t in texts], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([likely[pattern(judge(t))] for t in texts], pa.float64()),
                 pa.array(1 / (1 + np.exp(-logits)))], names=schema.names)

    return rows.mapInArrow(score, schema).withColumn("kept", F.col("score") >= threshold)
