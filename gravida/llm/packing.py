"""Best-fit packing of tokenized documents into training sequences of a fixed length.

What fits with what depends on lengths alone, and there are at most as many lengths as a
sequence has tokens.  So the packing is planned on the count of pieces per length: documents
above a third of a sequence are matched, at most two to a sequence, and shorter ones fill the
gaps by best fit.  Every planned layout is used as often as its lengths last.  Each piece then
finds its own place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import materialize
from ..operators.ordering import positions
from . import tokens

CAPACITY = 2048
SEPARATOR = 0  # token id that ends each document


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id",
                    text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``key, piece, start, length, ids_crc32`` and, if
    asked for, ``ids``.

    A document is its token ids and a separator.  Longer ones are cut so that only the first
    piece is shorter than ``capacity``.  A NULL or empty text is a separator alone.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    fields = [rows.schema[0], *(T.StructField(n, t) for n, t in (
        ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()),
        ("ids_crc32", T.LongType())))]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.load(tokenizer)
        for batch in batches:
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                all_ids = np.append(encoder.encode(value.as_py()), SEPARATOR).astype("<u4")
                begin, end = 0, len(all_ids) % capacity or capacity
                for n in range(-(-len(all_ids) // capacity)):
                    part = all_ids[begin:end]
                    row.append(i)
                    piece.append(n)
                    start.append(begin)
                    length.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
                    if with_ids:
                        ids.append(part.astype(np.int32))
                    begin, end = end, end + capacity
            arrays = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                      *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            if with_ids:
                arrays.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in fields])

    return rows.mapInArrow(cut, T.StructType(fields))


def plan_layouts(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Layouts for ``counts`` (length -> pieces): how many sequences, and (length, pieces) in each.

    A layout starts with the longest piece left.  If that is above a third of the capacity, the
    longest other such piece that fits joins it.  The gap is filled with the longest shorter
    pieces that fit.  The layout is repeated while the pieces last, so the number of layouts
    follows the number of lengths, not of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    lengths = sorted(left)
    third = capacity / 3
    layouts = []
    while lengths:
        layout = {lengths[-1]: 1}
        gap = capacity - lengths[-1]

        def longest(limit: float) -> int:
            """The longest length up to ``limit`` with a piece to spare, or 0."""
            i = bisect_right(lengths, limit)
            while i and left[lengths[i - 1]] == layout.get(lengths[i - 1], 0):
                i -= 1
            return lengths[i - 1] if i else 0

        if lengths[-1] > third and (n := longest(gap)) > third:
            layout[n] = layout.get(n, 0) + 1
            gap -= n
        while n := longest(min(gap, third)):
            take = min(gap // n, left[n] - layout.get(n, 0))
            layout[n] = layout.get(n, 0) + take
            gap -= take * n
        times = min(left[n] // k for n, k in layout.items())
        layouts.append((times, sorted(layout.items(), reverse=True)))
        for n, k in layout.items():
            left[n] -= times * k
            if not left[n]:
                lengths.remove(n)
    return layouts


def pack(pieces: DataFrame, capacity: int = CAPACITY, key: str = "doc_id") -> DataFrame:
    """``pieces`` (unique by ``key`` and ``piece``, with a ``length``) with the ``sequence_id``
    each goes to and its ``offset`` there; offsets have no gaps."""
    pieces = materialize(pieces)
    counts = {int(r["length"]): r["count"] for r in pieces.groupBy("length").count().collect()}
    first, sequence, per, offset = [], [], [], []  # by length and rank: where a run of places begins
    used: dict[int, int] = {}
    base = 0
    for times, layout in plan_layouts(counts, capacity):
        at = 0
        for n, k in layout:
            first.append((n, used.get(n, 0)))
            sequence.append(base)
            per.append(k)
            offset.append(at)
            used[n] = used.get(n, 0) + times * k
            at += n * k
        base += times
    order = sorted(range(len(first)), key=first.__getitem__)
    starts = np.array([(first[i][0] << 48) + first[i][1] for i in order], np.int64)
    sequence, per, offset = (np.array(x, np.int64)[order] for x in (sequence, per, offset))

    ranked = positions(pieces, [key, "piece"], group=["length"], out="_rank")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    kept = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy() - 1
            run = np.searchsorted(starts, (n << 48) + rank, side="right") - 1
            nth = rank - (starts[run] & ((1 << 48) - 1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence[run] + nth // per[run]),
                 pa.array(offset[run] + nth % per[run] * n)], names=schema.names)

    return ranked.mapInArrow(place, schema)


def sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Whole sequences from packed pieces that carry ``ids``: ``sequence_id``, the keys in order
    and the joined ``ids``.  A group never exceeds the capacity in tokens."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(key).alias("doc"), "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc").alias("docs"), F.flatten("parts.ids").alias("ids"))
