"""Order-dependent operators that must stay distributed: dense positions and new keys.

A position in a global order ("the k-th record") is the classic place where a job falls
back to one task: ``row_number()`` over an unpartitioned window moves every row to one
partition.  Here rows are range-partitioned on the order instead, each partition is sorted
locally, and a row's position is its index inside its partition plus the number of rows in
earlier partitions.  Only one small table crosses to every task: one row per (partition,
group), whose size is bounded by the partition count times the number of groups.

The range-partitioned, sorted rows are checkpointed before the per-partition counts are
taken, so both uses see the same partitioning even if a task is retried after an executor is
lost; Spark's range partitioner samples its bounds afresh on every execution, so without the
checkpoint two executions could split the rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import materialize

_PARTITION_BYTES = 128 << 20
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _range_partitions(df: DataFrame) -> int:
    """Range partitions for ordering ``df``: at least the shuffle setting, and more where the
    tables it reads are larger than that many scan partitions.

    Sizes come from the optimizer's estimate of each table, so nothing runs to find them.
    """
    conf = df.sparkSession.conf
    configured = int(conf.get("spark.sql.shuffle.partitions"))
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    known = sum(size for size in sizes if size < 1 << 60)  # a leaf of unknown size claims to be endless
    return max(configured, -(-known // _PARTITION_BYTES))


def positions(df: DataFrame, order: Sequence, group: Sequence[str] = (), out: str = "position",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row within its group in ``order``.

    ``order`` must be a total order (end it with a unique key).  ``group`` should have few
    distinct values (a handful of classes, or none for one global order): the offsets table
    has one row per (partition, group).
    """
    n = num_partitions or _range_partitions(df)
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = materialize(df.repartitionByRange(n, *keys)
                         .sortWithinPartitions(*keys)
                         .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.select(
        "*",
        F.shiftrightunsigned("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    ).drop("_mid")
    stats = ranged.groupBy("_part", *group).agg(F.min("_local").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    gkeys = [f"_g{i}" for i in range(len(group))]
    stats = stats.select(F.col("_part").alias("_spart"),
                         *[F.col(g).alias(k) for g, k in zip(group, gkeys)], "_first", "_n")
    w = Window.partitionBy(*gkeys).orderBy("_spart").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    cond = [F.col("_part") == F.col("_spart")] + [F.col(g).eqNullSafe(F.col(k))
                                                  for g, k in zip(group, gkeys)]
    joined = ranged.join(F.broadcast(stats), cond, "inner")
    pos = (F.col("_local") - F.col("_first") + F.col("_before") + 1).cast("long")
    return joined.select(*[c for c in df.columns], pos.alias(out))


def new_keys(batch: DataFrame, existing: DataFrame | None, key: str, order: Sequence,
             out: str | None = None) -> DataFrame:
    """Give ``batch`` consecutive keys above ``max(existing[key])`` (from 1 when empty), in
    ``order``.  Keys are distinct and dense whatever the partitioning."""
    out = out or key
    ranked = positions(batch, order, out="_k")
    if existing is None:
        base = F.lit(0).cast("long")
    else:
        base = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()
    return ranked.withColumn(out, base + F.col("_k")).drop("_k")


def running_totals(df: DataFrame, order: Sequence, weights: Sequence[str],
                   group: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<w>`` for each weight column: the inclusive running sum of ``w`` within each
    group, in ``order``.

    Rows are cut into ranges of (group, order) and summed inside each range; the totals of
    earlier ranges are then added from a table of one row per (range, group).  No task ever
    holds more than its range of rows, however large a group is.
    """
    n = num_partitions or _range_partitions(df)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = materialize(df.repartitionByRange(n, *map(F.col, group), *order)
                         .withColumn("_part", F.spark_partition_id()))
    gkeys = [f"_g{i}" for i in range(len(group))]
    totals = ranged.groupBy(F.col("_part").alias("_spart"), *[F.col(g).alias(k) for g, k in zip(group, gkeys)]) \
        .agg(*[F.sum(F.col(w).cast("double")).alias(f"_t_{w}") for w in weights])
    earlier = Window.partitionBy(*gkeys).orderBy("_spart").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_spart", *gkeys, *[
        F.coalesce(F.sum(f"_t_{w}").over(earlier), F.lit(0.0)).alias(f"_o_{w}") for w in weights])
    cond = [F.col("_part") == F.col("_spart")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, gkeys)]
    inside = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.coalesce(F.sum(F.col(w).cast("double")).over(inside), F.lit(0.0)).alias(f"_local_{w}")
                                 for w in weights])
    return local.join(F.broadcast(offsets), cond).select(
        *df.columns, *[(F.col(f"_local_{w}") + F.col(f"_o_{w}")).alias(f"cum_{w}") for w in weights])


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Meant for dimension tables whose size is not fixed by design (workers, villages); larger
    inputs are returned unchanged and joined by a shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
