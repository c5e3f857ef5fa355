"""Merkle trees over a table's rows, with proofs that single rows are unchanged.

Rows are the leaves, one tree per group in the order of a key; the roots of these trees are the
leaves of one tree above them.  A node is labelled with the interval of leaf ranks that it covers:
a node of level ``l`` covers ranks ``lo`` to ``lo + 3**l``, cut at the last leaf.  Labels replace
pointers: the ancestor of a leaf at a level is the one node there whose interval contains its rank,
and a node's siblings cover what its parent's interval has besides its own.

Levels are dealt with in bands of seven.  A bucket holds the nodes of a band below one node of the
next, 2,187 at most, so a group with a third of all rows is many buckets, and each band takes
one shuffle of a table 2,187 times smaller than the last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from ..operators.ordering import positions
from .words import indexes

FAN = 3  # children of a node
BAND = 7  # levels that one bucket holds
WIDTH = FAN ** BAND


def digest(*parts: Column) -> Column:
    """The SHA-256 of the texts joined together, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _parents(level: Column) -> Column:
    """The digests of the nodes above a run of nodes."""
    return F.transform(indexes(F.ceil(F.size(level) / FAN).cast("int")), lambda i: F.sha2(
        F.array_join(F.slice(level, i * FAN + 1, F.lit(FAN)), ""), 256))


def _levels(members: Column, bucket: Column) -> Column:
    """The digests of a bucket by level.  Only a tree of one bucket stops where one node is left."""
    one_left = sum(((F.size(members) > FAN ** i).cast("int") for i in range(BAND)), F.lit(0))
    steps = F.when(bucket == 0, one_left).otherwise(BAND)
    return F.aggregate(indexes(steps), F.array(members["digest"]),
                       lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, place: Column) -> Column:
    """From member ``place`` of a bucket upwards, the siblings' digests left and right of its branch."""
    def step(level: Column) -> Column:
        width = F.pow(F.lit(float(FAN)), level).cast("int")
        own = F.floor(place / width).cast("int")
        first = own - own % FAN
        nodes = F.get(levels, level)
        return F.struct(F.array_join(F.slice(nodes, first + 1, own - first), "").alias("left"),
                        F.array_join(F.slice(nodes, own + 2, first + FAN - 1 - own), "").alias("right"))

    return F.transform(indexes(F.size(levels) - 1), step)


def _build(leaves: DataFrame) -> list[DataFrame]:
    """The bands of all trees, lowest first: ``tree, bucket, members, levels``.

    ``leaves`` has ``tree`` (not NULL), ``rank`` from 0, and ``member``, a struct with ``digest``.
    """
    bands = []
    while True:
        bucket = F.floor(F.col("rank") / WIDTH).alias("bucket")
        grouped = leaves.groupBy("tree", bucket).agg(F.array_sort(F.collect_list(F.struct("rank", "member"))).alias("_all"))
        members = F.transform("_all", lambda m: m["member"])
        bands.append(materialize(grouped.select("tree", "bucket", members.alias("members")).withColumn(
            "levels", _levels(F.col("members"), F.col("bucket")))))
        if bands[-1].where(F.col("bucket") > 0).isEmpty():
            return bands
        top = F.element_at(F.element_at("levels", -1), 1)
        leaves = bands[-1].select("tree", F.col("bucket").alias("rank"), F.struct(top.alias("digest")).alias("member"))


def _prove(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``rank`` and ``member`` of every leaf, its ``path`` (the siblings by level, up to the
    root) and what ``above`` has for its tree, where ``path`` leads on from the tree's own root."""
    extra = [c for c in above.columns if c not in ("tree", "path")]
    known = above.withColumn("bucket", F.lit(0).cast("long"))
    for band in reversed(bands):
        placed = F.transform("members", lambda m, i: F.struct(
            m.alias("member"), i.alias("place"), _siblings(F.col("levels"), i).alias("near")))
        leaves = band.join(known, ["tree", "bucket"]).select(
            "tree", "bucket", F.col("path").alias("far"), *extra, F.explode(placed).alias("leaf")).select(
            "tree", (F.col("bucket") * WIDTH + F.col("leaf.place")).alias("rank"), "leaf.member",
            F.concat("leaf.near", "far").alias("path"), *extra)
        known = leaves.drop("member").withColumnRenamed("rank", "bucket")
    return leaves


def fold(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf to the root, each run from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def prove(rows: DataFrame, group: str, order: Sequence[str], leaf: Column, carry: dict[str, Column]) -> DataFrame:
    """One row per row of ``rows``: the columns in ``carry``, ``leaf``, ``subroot``, ``root``, and
    ``path``, the siblings with which :func:`fold` gets from the leaf to the root.

    Rows are grouped by ``group`` (NULL is a group, and the first) and sorted by ``order`` with
    missing values first; rows equal in ``order`` are sorted by their digest.  An empty table has no
    root and gives no rows.
    """
    # A sign before each name keeps NULL apart from an empty name, and sorts it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.struct(*order, leaf.alias("digest")).alias("key"),
                         F.struct(leaf.alias("digest"), *[c.alias(n) for n, c in carry.items()]).alias("member"))
    ranked = positions(leaves, ["key"], group=["tree"], out="rank").withColumn("rank", F.col("rank") - 1)
    bands = _build(ranked)
    tops = bands[-1].select("tree", F.element_at(F.element_at("levels", -1), 1).alias("digest"))
    roots = positions(tops, ["tree"], out="rank").select(
        F.lit("").alias("tree"), (F.col("rank") - 1).alias("rank"), F.struct("digest", F.col("tree").alias("name")).alias("member"))
    over = _build(roots)
    root = over[-1].select("tree", F.element_at(F.element_at("levels", -1), 1).alias("root"),
                           F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    subroots = materialize(_prove(over, root).select(
        F.col("member.name").alias("tree"), F.col("member.digest").alias("subroot"), "root", "path"))
    return _prove(bands, subroots).select(
        *[F.col(f"member.{n}").alias(n) for n in carry], F.col("member.digest").alias("leaf"), "subroot", "root", "path")


def verify(rows: DataFrame, group: str, order: Sequence[str], columns: Sequence[str], found: dict[str, str]) -> DataFrame:
    """Check each row, as it is found now, against the tree of the rows as they were.

    ``columns`` make up a leaf; ``found`` names, for some of them, the column with the present
    value.  Returns the columns in ``order`` and ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` of
    the rows as they were, ``folded_root``, which follows from the present row and its siblings, and
    ``verified``, whether it is the root.
    """
    now = row_digest([found.get(c, c) for c in columns])
    carry = {f"key{i}": F.col(c) for i, c in enumerate(order)} | {"now": now}
    proved = prove(rows, group, order, row_digest(columns), carry)
    folded = proved.withColumn("folded_root", fold(F.col("path"), F.col("now")))
    return folded.select(*[F.col(f"key{i}").alias(c) for i, c in enumerate(order)], "leaf", "subroot", "root",
                         path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
