"""Exact stratified train/test split and feature standardisation.

``randomSplit`` and ``sampleBy`` give sizes that are only right on average.  The split here
takes exactly ``ceil(share * n)`` test rows, spread over classes by largest remainder, and
picks which rows of a class go to test by a seeded hash of the row id, ranked with a
range-partitioned ranking, so the result is the same whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FEATURES, MODEL_SEED
from .ordering import positions


def split_plan(counts: dict[str, int]) -> tuple[str, int, dict[str, int] | None]:
    """Decide the split from the class counts.

    Returns (mode, t, quotas): mode ``both`` (every row serves as train and test),
    ``stratified`` (``quotas`` test rows per class) or ``plain`` (``t`` test rows overall).
    """
    n = sum(counts.values())
    classes = len(counts)
    if n < 10 or classes < 2:
        return "both", n, None
    parts = 2 if n < 20 else 5  # one part of so many is for testing
    t = -(-n // parts)
    if min(counts.values()) < 2 or t < classes or n - t < classes:
        return "plain", t, None
    quotas = {c: k // parts for c, k in counts.items()}
    left = t - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (-(counts[c] % parts), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return "stratified", t, quotas


def stratified_split(df: DataFrame, label: str = "risk_level", key: str = "row_id",
                     seed: int = MODEL_SEED, out: str = "split") -> DataFrame:
    """Add ``out``: ``train``, ``test`` or ``both`` (tiny inputs) for each row.

    The class counts (one row per class) are the only values brought to the driver.
    """
    counts = {r[0]: int(r[1]) for r in df.groupBy(label).count().collect()}
    mode, t, quotas = split_plan(counts)
    if mode == "both":
        return df.withColumn(out, F.lit("both"))
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    if mode == "plain":
        ranked = positions(hashed, ["_h", key], out="_pos")
        is_test = F.col("_pos") <= F.lit(t)
    else:
        ranked = positions(hashed, ["_h", key], group=[label], out="_pos")
        quota = F.create_map(*[x for c, q in sorted(quotas.items()) for x in (F.lit(c), F.lit(q))])
        is_test = F.col("_pos") <= quota[F.col(label)]
    return (ranked.withColumn(out, F.when(is_test, "test").otherwise("train"))
            .drop("_h", "_pos"))


def fit_scaler(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """One row with the mean and population deviation of each column (``mean_<c>``,
    ``scale_<c>``); a deviation of 0 becomes a scale of 1."""
    aggs = []
    for c in columns:
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"mean_{c}"))
        sd = F.stddev_pop(F.col(c).cast("double"))
        aggs.append(F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"scale_{c}"))
    return df.agg(*aggs)


def standardize(df: DataFrame, scaler: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Replace each column by (x - mean) / scale, using the one-row ``scaler`` (read as one
    scalar subquery, so no join)."""
    stats = scaler.select(F.struct(*scaler.columns)).scalar()
    return (df.withColumn("_stats", stats)
            .withColumns({c: (F.col(c).cast("double") - F.col("_stats")[f"mean_{c}"])
                          / F.col("_stats")[f"scale_{c}"] for c in columns})
            .drop("_stats"))
