"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

1. Each text becomes its set of five-word shingles and a signature of 48 bytes.  Texts with
   equal sets are one node from here on, so copies cost nothing further.
2. Signatures are cut into 8 chunks of 6 bytes.  Two signatures that differ in at most 15 bytes
   have a chunk that differs in at most one, so each chunk is indexed six times, leaving out one
   byte each time: all such pairs meet in a bucket.  A pair with a similarity of 85% misses every
   bucket about six times in a million.  Lower thresholds leave out two bytes each time and
   allow signatures to differ more, which keeps misses as rare down to 80%.
3. Inside a bucket, signatures are compared and near ones linked, as a tree: a group of near
   copies yields as many links as members, never all pairs.  Linked nodes form candidate groups.
4. Each candidate group is compared on full shingle sets, and the links that hold give the
   components.

Buckets and groups above a fixed size are cut into blocks, so no task holds one whole.  Blocks are
compared with each other only where their members are not connected yet (:func:`link_groups`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import materialize
from .components import connected_components
from .shingles import POSITIONS, set_id, shingle_set, signature

CHUNKS = 8
WIDTH = POSITIONS // CHUNKS
DISTANCE = 20  # bytes in which the signatures of a candidate pair may differ
WIDE_BELOW = 85  # percent of similarity under which the index is wider
WIDE_DISTANCE = 24
BUCKET_ROWS = 50_000  # signatures of a bucket that one task compares
GROUP_SHINGLES = 4_000_000  # shingles of a candidate group that one task compares
BRIDGES = 16  # members of a larger bucket or group that all its tasks compare


def describe(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``n_shingles``, ``node`` (id of the shingle set) and ``signature``; the last two
    are NULL for texts without words."""
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = T.StructType([rows.schema[0], T.StructField("n_shingles", T.LongType()),
                           T.StructField("node", T.LongType()), T.StructField("signature", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(1):
                s = shingle_set(value.as_py())
                out.append((len(s), set_id(s), signature(s)) if len(s) else (0, None, None))
            columns = [pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def bucket_keys(nodes: DataFrame, spare: int = 1) -> DataFrame:
    """``node`` and ``bucket``: one row per chunk and choice of ``spare`` left-out bytes."""
    choices = list(combinations(range(WIDTH), spare))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy()
            chunks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8) \
                .reshape(len(node), CHUNKS, WIDTH).astype(np.int64)
            for chunk in range(CHUNKS):
                for number, out in enumerate(choices):
                    key = np.full(len(node), chunk * len(choices) + number, np.int64)
                    for i in range(WIDTH):
                        if i not in out:
                            key = (key << 8) | chunks[:, chunk, i]
                    yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(key)],
                                                     names=["node", "bucket"])

    return nodes.select("node", "signature").mapInArrow(run, "node long, bucket long")


def link_groups(members: DataFrame, groups: DataFrame, group: str, limit: int,
                attach: Callable[[DataFrame], DataFrame], compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``a``, ``b`` that connect the near members of each group as all near pairs would.

    ``members`` holds ``node``, ``group`` and the member's weight ``n``; ``groups`` holds ``group``
    and its ``weight``.  ``attach`` keeps the columns that ``compare`` looks at and adds missing ones.

    A group above ``limit`` is cut into blocks.  First each block is compared alone, together with
    a few bridges: members that every block gets.  That connects a group of near copies as a
    whole, at a cost in proportion to its size.  Then only members outside the largest connected
    part of their group are compared with the rest of it.
    """
    def block(blocks: F.Column) -> F.Column:
        return F.pmod(F.xxhash64("node"), blocks)

    def search(placed: DataFrame) -> DataFrame:
        return compare(attach(placed).repartition(group, "lo", "hi").sortWithinPartitions(group, "lo", "hi"))

    blocks = F.ceil(F.col("weight") / limit)
    # Heavier members are more often bridges, so their expected number is BRIDGES in any group.
    bridge = F.pmod(F.xxhash64("node", F.lit("bridge")), F.ceil(F.col("weight") / F.col("n") / BRIDGES)) == 0
    homes = F.when(bridge, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(block(blocks)))
    links = search(members.join(groups, group).withColumn("lo", F.explode(homes)).withColumn("hi", F.col("lo")))

    large = groups.where(F.col("weight") > limit)
    if large.isEmpty():
        return links
    links = materialize(links)
    parts = materialize(members.join(large.select(group), group).join(
        connected_components(links).withColumnRenamed("root", "_part"), "node", "left")
        .withColumn("_part", F.coalesce("_part", "node")))
    sizes = parts.groupBy(group, "_part").agg(F.sum("n").alias("w")).groupBy(group).agg(
        F.max(F.struct("w", "_part")).alias("main"), F.sum("w").alias("all"))
    open_groups = sizes.where(F.col("all") > F.col("main.w")).select(
        group, F.col("main._part").alias("_main"), F.ceil(F.col("main.w") / limit).alias("_settled"),
        F.ceil((F.col("all") - F.col("main.w")) / limit).alias("_loose"))
    # Loose blocks come first in the numbering and meet all blocks; settled ones meet loose ones only.
    loose, zero = F.col("_part") != F.col("_main"), F.lit(0).cast("long")
    own = F.when(loose, block(F.col("_loose"))).otherwise(F.col("_loose") + block(F.col("_settled")))
    others = F.sequence(zero, F.col("_loose") - 1 + F.when(loose, F.col("_settled")).otherwise(zero))
    placed = parts.join(open_groups, group).withColumn("_own", own).withColumn("_other", F.explode(others))
    return links.union(search(placed.withColumns({"lo": F.least("_own", "_other"), "hi": F.greatest("_own", "_other")})))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups of sorted rows, and where each group starts."""
    waiting: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        change = np.zeros(len(table), bool)
        change[:1] = True
        for k in keys:
            values = table.column(k).to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(change)

    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        if waiting[0].slice(0, 1).select(keys) == batch.slice(len(batch) - 1).select(keys):
            continue  # still inside one group
        table = pa.Table.from_batches(waiting)
        first = starts(table)
        yield table.slice(0, first[-1]), first[:-1]
        waiting = table.slice(first[-1]).to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, starts(table)


def link_tree(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect members 0 to ``n`` - 1 exactly as all near pairs would.

    ``near(i, others)`` tells which of ``others`` are near ``i``.  A member that is linked is not
    compared again with those found before it, so a tight group takes few comparisons.
    """
    left = np.arange(n)
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            i = waiting.pop()
            hit = near(i, left)
            for j in left[hit]:
                yield i, j
            waiting.extend(left[hit])
            left = left[~hit]


def near_signatures(shared: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between signatures of the same bucket that differ in at most ``distance`` bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket", "lo", "hi"]):
            nodes = table.column("node").to_numpy()
            marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, POSITIONS)
            ends = np.append(starts[1:], len(nodes))
            # First all rows against the first of their group; most groups are settled by that.
            head = np.repeat(starts, ends - starts)
            near = (marks != marks[head]).sum(axis=1) <= distance
            links = [np.stack([nodes[head[near]], nodes[near]])]
            for g in np.flatnonzero(np.minimum.reduceat(near, starts) == 0):
                own, ids = marks[starts[g]:ends[g]], nodes[starts[g]:ends[g]]
                tree = list(link_tree(len(ids), lambda i, others: (own[others] != own[i]).sum(axis=1) <= distance))
                if tree:
                    links.append(ids[np.array(tree).T])
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return shared.mapInArrow(run, "a long, b long")


def similar_texts(grouped: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between texts of a group whose shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["root", "lo", "hi"]):
            a, b = [], []
            for start, end in zip(starts, np.append(starts[1:], len(table))):
                sets = {set_id(s): s for s in (shingle_set(t.as_py()) for t in table.column("text")[start:end]) if len(s)}
                if len(sets) < 2:
                    continue
                ids, sizes = list(sets), np.array([len(s) for s in sets.values()])
                codes = np.unique(np.concatenate(list(sets.values())), return_inverse=True)[1]
                at = np.cumsum(sizes) - sizes
                mark = np.zeros(codes.max() + 1, np.int32)

                def near(i: int, others: np.ndarray) -> np.ndarray:
                    own = codes[at[i]:at[i] + sizes[i]]
                    # Sets of too different sizes cannot be similar.
                    fit = (100 * sizes[others] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[others])
                    some = others[fit]
                    if not len(some):
                        return fit
                    mark[own] = 1
                    lengths = sizes[some]
                    begins = np.cumsum(lengths) - lengths
                    places = np.arange(lengths.sum()) + np.repeat(at[some] - begins, lengths)
                    both = np.add.reduceat(mark[codes[places]], begins)
                    mark[own] = 0
                    fit[fit] = 100 * both >= percent * (sizes[i] + lengths - both)
                    return fit

                for i, j in link_tree(len(ids), near):
                    a.append(ids[i])
                    b.append(ids[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return grouped.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text",
                    bucket_rows: int = BUCKET_ROWS, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per input row: ``key``, ``n_shingles``, ``component_id`` (the smallest key that can
    be reached over links) and ``kept`` (whether that is the row's own key).

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at
    least ``percent``; a text of fewer words is one shingle.  NULL texts and texts without words
    are linked with nothing.  A NULL key is never the smallest one; rows of a component without
    any other key have no ``component_id`` and are kept.
    """
    rows = materialize(describe(docs, key, text))
    nodes = materialize(rows.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min(key).alias("first"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n")))

    wide = percent < WIDE_BELOW
    keys = bucket_keys(nodes, 2 if wide else 1)
    buckets = materialize(keys.groupBy("bucket").agg(F.count("node").alias("weight")).where("weight > 1"))
    near = link_groups(keys.withColumn("n", F.lit(1)), buckets, "bucket", bucket_rows,
                       lambda rows: rows.join(nodes.select("node", "signature"), "node")
                       .select("bucket", "lo", "hi", "node", "signature"),
                       lambda rows: near_signatures(rows, WIDE_DISTANCE if wide else DISTANCE))

    members = materialize(connected_components(near).join(nodes.select("node", F.col("first").alias("_first"), "n"), "node"))
    groups = materialize(members.groupBy("root").agg(F.sum("n").alias("weight")))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    links = link_groups(members, groups, "root", group_shingles,
                        lambda rows: texts.join(rows, F.col("_key").eqNullSafe(F.col("_first")))
                        .select("root", "lo", "hi", "text"),
                        lambda rows: similar_texts(rows, percent))

    linked = connected_components(links)
    placed = rows.join(linked, "node", "left").select(
        key, "n_shingles", F.coalesce("root", "node").alias("_root"))
    smallest = materialize(nodes.join(linked, "node", "left").groupBy(F.coalesce("root", "node").alias("_component"))
                           .agg(F.min("first").alias("component_id")))
    return placed.join(smallest, F.col("_root") == F.col("_component"), "left").select(
        key, "n_shingles", F.when(F.col("_root").isNull(), F.col(key)).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull()))
