"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a 63-bit key whose upper bits hash the text, so equal texts are
neighbours, and whose lower bits hash the document's key, so even one huge group of equal
texts can be cut.  The cut points are found by counting, exactly and over all rows, the bytes
below candidate boundaries; each pass refines only the intervals that hold an unsettled cut.
The documents themselves are exchanged once, when the cuts are known.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from ..operators.ordering import positions

KEY_BITS = 63
ID_BITS = 24
FIRST_BITS = 12  # boundaries of the first pass: 4,096
MORE_BITS = 8  # each unsettled interval is cut in 256 per further pass
OVERHEAD = 16  # bytes that a stored record takes besides its text


@dataclass(frozen=True)
class Cut:
    """A boundary: rows with a key of at least ``at`` lie above it."""

    at: int
    rows_below: int


def find_cuts(keyed: DataFrame, shards: int, tolerance: float) -> list[Cut]:
    """The ``shards - 1`` boundaries of ``keyed`` (columns ``_key``, ``size``) whose bytes below
    are within ``tolerance`` of a shard of their share, or as near as single keys allow.

    A pass brings back at most 4,096 counts, or 256 per cut.
    """
    bits, cuts = FIRST_BITS, {}
    unsettled = dict.fromkeys(range(1, shards))  # cut -> (prefix, bytes below it, rows below it)
    rows = keyed
    total = None
    while unsettled:
        prefix = F.shiftright("_key", KEY_BITS - bits)
        counted = sorted(rows.groupBy(prefix.alias("p")).agg(F.sum("size"), F.count("size")).collect())
        if total is None:
            total = sum(size for _, size, _ in counted)
            unsettled = dict.fromkeys(unsettled, (0, 0, 0))
            parent_bits = 0
        starts = [p for p, _, _ in counted]
        still = {}
        for cut, (parent, size_below, rows_below) in unsettled.items():
            share = total * cut / shards
            i = bisect_right(starts, (parent << (bits - parent_bits)) - 1)
            while i < len(counted) and size_below + counted[i][1] < share:
                size_below, rows_below = size_below + counted[i][1], rows_below + counted[i][2]
                i += 1
            if i == len(counted):  # no rows at all
                cuts[cut] = Cut(0, 0)
                continue
            p, size, n = counted[i]
            near = min(share - size_below, size_below + size - share)
            if near <= tolerance * total / shards or bits == KEY_BITS:
                after = size_below + size - share < share - size_below
                cuts[cut] = Cut((p + after) << (KEY_BITS - bits), rows_below + n * after)
            else:
                still[cut] = (p, size_below, rows_below)
        unsettled, parent_bits = still, bits
        if unsettled:
            open_prefixes = sorted({p for p, _, _ in unsettled.values()})
            rows = keyed.where(F.shiftright("_key", KEY_BITS - bits).isin(open_prefixes))
            bits = min(KEY_BITS, bits + MORE_BITS)
    return [cuts[i] for i in range(1, shards)]


def shard_by_bytes(docs: DataFrame, shards: int = 40, tolerance: float = 0.001,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``size`` (bytes of the text plus 16), ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (place in the shard, from 0 without gaps), stored in shard order.

    Columns of ``docs`` with these names are replaced.  A NULL text counts as no bytes.  Rows
    equal in key and text stay together; all others can be parted.  With fewer rows than
    shards, some shards are empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    low = (1 << ID_BITS) - 1
    order = F.shiftrightunsigned(F.xxhash64(body), 1).bitwiseAND(F.lit((1 << KEY_BITS) - 1 - low)) \
        .bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit(low)))
    own = {"size", "text_crc32", "shard", "slot"}
    # The given columns travel as one, so none of their names can clash with those used here.
    sized = docs.select(F.struct(*[c for c in docs.columns if c not in own]).alias("row"),
                        (F.octet_length(body) + OVERHEAD).cast("long").alias("size"),
                        F.crc32(body.cast("binary")).alias("text_crc32"), order.alias("_key"))
    cuts = find_cuts(materialize(sized.select("_key", "size")), shards, tolerance)

    shard = reduce(lambda a, b: a + b, [(F.col("_key") >= c.at).cast("int") for c in cuts], F.lit(0))
    placed = positions(sized, ["_key", F.col("row")[key]], out="_place").withColumn("shard", shard)
    before = F.element_at(F.array(*[F.lit(n).cast("long") for n in (0, *(c.rows_below for c in cuts))]),
                          F.col("shard") + 1)
    return placed.select("row.*", "size", "text_crc32", "shard", (F.col("_place") - 1 - before).alias("slot"))
