"""Removing long strings that an earlier document already holds, to the byte.

Only the order of equal suffixes matters here, so suffixes get names (hashes) instead of places in
a suffix array.  As in induced sorting, few suffixes are looked at across the corpus, and the rest
follow from them.  Every window of 50 bytes is represented by the 20-byte string in it with the
least hash.  Neighbouring windows mostly share it and form a run.  Equal windows have equal
representatives, wherever they stand, so

1. each run sends the name of its representative and of its whole context.  If a representative
   stands in one context only, all its windows repeat together, and the earliest document wins;
2. where it stands in several contexts, the windows of each context send their own names, once for
   all equal contexts.

Texts are packed into blocks, which combine equal names before anything is shuffled: a passage that
a third of all documents share is one name per block.  Blocks are written once, bucketed, so the
answers come to the texts and the texts never move again.  Names have 64 bits or more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import run_dir

LENGTH = 50  # bytes of a repeated string
GRAM = 20  # bytes of a representative
MANY = np.uint32(0xFFFFFFFF)  # stands for more contexts than that
UNNAMED = np.iinfo(np.int64).max  # the order of a document without a key: after all others

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit; changes ``x``."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _join(h: np.ndarray, apart: int) -> np.ndarray:
    """Hashes of the strings that reach from each hashed string to the one ``apart`` bytes on."""
    return _mix(h[:-apart] * _ODD + h[apart:])


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        h, done = np.minimum(h[:-done], h[done:]), 2 * done
    return np.minimum(h[:-(width - done)], h[width - done:]) if width > done else h


class Runs:
    """The windows of a block's texts, and their runs: ``start``, ``length``, ``name`` and ``context``.

    ``windows`` has the name of every window by its first byte; ``doc`` is each run's document.
    """

    def __init__(self, text: np.ndarray, ends: np.ndarray, piece_size: int):
        inside = np.ones(len(text), bool)  # whether a window can start at a byte
        for back in range(1, LENGTH):
            at = ends - back
            inside[at[at >= 0]] = False
        count = max(0, len(text) - LENGTH + 1)
        self.windows = np.zeros(count, np.uint64)
        found = []
        for i in range(0, count, piece_size):
            piece = text[i:i + piece_size + LENGTH - 1]
            eight = np.ndarray((len(piece) - 7,), "<u8", piece.tobytes(), strides=(1,)).astype(np.uint64)
            sixteen = _mix(_mix(eight[:-8].copy()) * _ODD + eight[8:])
            grams, halves = _join(sixteen, GRAM - 16), _join(sixteen, 16)
            names = self.windows[i:i + piece_size] = _join(halves, LENGTH - 32)
            least = _least(grams, LENGTH - GRAM + 1)
            valid = np.flatnonzero(inside[i:i + len(names)])
            if not len(valid):
                continue
            own = least[valid]
            first = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (np.diff(valid) > 1))))
            length = np.diff(np.append(first, len(valid)))
            place = (np.arange(len(valid)) - np.repeat(first, length)).astype(np.uint64)
            context = np.add.reduceat(_mix(names[valid] + place * _ODD), first)
            found.append((valid[first] + i, length, _mix(own[first]), (context >> np.uint64(32)).astype(np.uint32)))
        empty = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint32))]
        self.start, self.length, self.name, self.context = map(np.concatenate, zip(*(found or empty)))
        self.doc = np.searchsorted(ends, self.start, side="right")


class Names:
    """The different pairs of name and context in a block, each with its earliest document.

    A name with more than ``most`` contexts is kept once, for :data:`MANY`.  All are sorted by the group
    (of ``groups``) that compares them with those of other blocks; ``of`` tells where each given pair
    has gone.
    """

    def __init__(self, name: np.ndarray, context: np.ndarray, order: np.ndarray, groups: int, most: int):
        by = np.lexsort((context, name))
        name, context, order = name[by], context[by], order[by]
        new_name = np.concatenate(([True], name[1:] != name[:-1]))[:len(name)]
        new = new_name | np.concatenate(([True], context[1:] != context[:-1]))[:len(name)]
        if len(name):  # fold the contexts of a name that has too many
            per_name = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_name))
            folded = (per_name > most)[np.cumsum(new_name) - 1]
            context, new = np.where(folded, MANY, context), np.where(folded, new_name, new)
        first = np.flatnonzero(new)
        earliest = np.minimum.reduceat(order, first) if len(first) else order
        group = (name[first] % np.uint64(groups)).astype(np.int64)
        sort = np.lexsort((earliest, group))
        self.name, self.context, self.order, self.group = name[first][sort], context[first][sort], earliest[sort], group[sort]
        self.of = np.empty(len(by), np.int64)
        self.of[by] = np.argsort(sort)[np.cumsum(new) - 1]

    def rows(self, block: int) -> pa.RecordBatch:
        """One row per group that has names: what :func:`_settle` compares."""
        groups, at = np.unique(self.group, return_index=True)
        cuts = list(zip(at, np.append(at[1:], len(self.group))))
        return pa.RecordBatch.from_pydict({
            "group": groups, "block": np.full(len(groups), block),
            "names": [self.name[a:b].tobytes() for a, b in cuts],
            "contexts": [self.context[a:b].tobytes() for a, b in cuts],
            "orders": [_pack(self.order[a:b]) for a, b in cuts]}, schema=_NAMES)


_NAMES = pa.schema([("group", pa.int64()), ("block", pa.int64()), ("names", pa.binary()), ("contexts", pa.binary()),
                    ("orders", pa.binary())])
NAMES_SCHEMA = "group long, block long, names binary, contexts binary, orders binary"
NOWHERE, EARLIER, UNSETTLED = 0, 1, 2


def _pack(order: np.ndarray) -> bytes:
    """Rising numbers as their differences, bytes of equal value side by side: these compress well."""
    return np.diff(order, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def _settle(table: pa.Table) -> pa.Table:
    """For each name in a group: whether an earlier document has it in the same context; if none
    has, whether it stands in other contexts too."""
    column = {c: table.column(c).to_pylist() for c in ("names", "contexts", "orders")}
    name = np.concatenate([np.frombuffer(v, np.uint64) for v in column["names"]])
    context = np.concatenate([np.frombuffer(v, np.uint32) for v in column["contexts"]])
    order = np.concatenate([_unpack(v) for v in column["orders"]])
    by = np.lexsort((context, name))
    new_name = np.concatenate(([True], np.diff(name[by]) != 0))
    new = new_name | np.concatenate(([True], np.diff(context[by]) != 0))
    first, number = np.flatnonzero(new), np.cumsum(new) - 1
    earlier = np.minimum.reduceat(order[by], first)[number] < order[by]
    contexts = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_name))[np.cumsum(new_name) - 1]
    many = context[by] == MANY
    answer = np.empty(len(name), np.uint8)
    answer[by] = np.where(earlier & ~many, EARLIER, np.where((contexts > 1) | many, UNSETTLED, NOWHERE))
    ends = np.cumsum([len(v) // 8 for v in column["names"]])
    return pa.table({"block": table.column("block"), "group": table.column("group"),
                     "answer": pa.array([a.tobytes() for a in np.split(answer, ends[:-1])], pa.binary())})


def _ask(names: DataFrame) -> DataFrame:
    """``block`` and ``answers``: those of all groups."""
    settled = names.groupBy("group").applyInArrow(_settle, "block long, group long, answer binary")
    return settled.groupBy("block").agg(F.collect_list(F.struct("group", "answer")).alias("answers"))


def _answers(parts: list[dict] | None) -> np.ndarray:
    """The answers to a block's :class:`Names`, in their order."""
    return np.frombuffer(b"".join(p["answer"] for p in sorted(parts or [], key=lambda p: p["group"])), np.uint8)


def _blocks(texts: DataFrame, most_bytes: int) -> DataFrame:
    """``texts`` (order and bytes) in rows of up to ``most_bytes``, or of one longer text: ``block, orders,
    ends, text``, sorted by their order."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        rows, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if rows and size + len(text) > most_bytes:
                    yield block(number, rows)
                    rows, size, number = [], 0, number + 1
                rows.append((key, text))
                size += len(text)
        if rows:
            yield block(number, rows)

    def block(number: int, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        rows.sort(key=lambda r: r[0])
        return pa.RecordBatch.from_pydict({
            "block": [number], "orders": [np.array([k for k, _ in rows], np.int64).tobytes()],
            "ends": [np.cumsum([len(t) for _, t in rows], dtype=np.int64).tobytes()], "text": [b"".join(t for _, t in rows)]})

    return texts.mapInArrow(pack, "block long, orders binary, ends binary, text binary")


def _bucketed(df: DataFrame, column: str) -> DataFrame:
    """``df`` written once to the shared folder, in buckets by ``column``: joins on it leave it in place."""
    spark = df.sparkSession
    table = f"blocks_{uuid.uuid4().hex}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), column).format("parquet") \
        .option("path", f"{run_dir(spark, 'blocks')}/table").option("compression", "zstd").saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog forgets the name; the files stay
    return stored


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = 4 << 20,
                   piece_size: int = 1 << 17, contexts: int = 8) -> DataFrame:
    """Each text without the bytes that a 50-byte string covers which also starts in an earlier document.

    Documents are ordered by the whole number ``key``; those without one come last, and rows with
    equal keys don't affect each other.  Strings are judged on the texts as given, and end with
    them.  Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the other
    bytes, which may begin or end inside a character.  A NULL text counts as empty.

    The last three parameters change the speed, never the result: the text in a block, the windows
    hashed at once (as many as fit the processor's cache), and the contexts of one representative
    that a block names singly.
    """
    spark = docs.sparkSession
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key).cast("long"), F.lit(int(UNNAMED)))
    blocks = _bucketed(_blocks(docs.select(order, F.coalesce(text, F.lit("")).cast("binary")), block_bytes), "block")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray, Runs, Names]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                orders, ends = np.frombuffer(row["orders"], np.int64), np.frombuffer(row["ends"], np.int64)
                data = np.frombuffer(row["text"], np.uint8)
                runs = Runs(data, ends, piece_size)
                yield row, orders, ends, data, runs, Names(runs.name, runs.context, orders[runs.doc], groups, contexts)

    def unsettled(runs: Runs, names: Names, orders: np.ndarray, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, Names]:
        """Whether each run repeats as a whole; the windows to compare singly, and their names."""
        own, answer = orders[runs.doc], answers[names.of]
        folded = names.context[names.of] == MANY
        whole = (answer == EARLIER) | (own > names.order[names.of]) & ~folded
        open_runs = np.flatnonzero((answer == UNSETTLED) & ~whole)
        length = runs.length[open_runs]
        at = np.repeat(runs.start[open_runs] - np.cumsum(length) + length, length) + np.arange(length.sum())
        single = runs.windows[at]
        return whole, at, Names(single, np.zeros(len(at), np.uint32), np.repeat(own[open_runs], length), groups, contexts)

    def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, *_, names in read(batches):
            yield names.rows(row["block"])

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, orders, _, _, runs, names in read(batches):
            yield unsettled(runs, names, orders, _answers(row["answers"]))[2].rows(row["block"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, orders, ends, data, runs, names in read(batches):
            whole, at, single = unsettled(runs, names, orders, _answers(row["answers"]))
            repeated = np.zeros(len(data) + 1, np.int32)  # +1 where repeated windows begin, -1 after their end
            np.add.at(repeated, runs.start[whole], 1)
            np.add.at(repeated, (runs.start + runs.length + LENGTH - 1)[whole], -1)
            own = orders[np.searchsorted(ends, at, side="right")]
            hit = at[(_answers(row["single"])[single.of] == EARLIER) | (own > single.order[single.of])]
            np.add.at(repeated, hit, 1)
            np.add.at(repeated, hit + LENGTH, -1)
            gone = np.cumsum(repeated[:-1]) > 0
            starts = np.concatenate(([0], ends[:-1]))
            opens = gone & ~np.concatenate(([False], gone[:-1]))[:len(gone)]
            opens[starts[starts < len(gone)]] = gone[starts[starts < len(gone)]]
            removed, spans = (np.concatenate(([0], np.cumsum(v))) for v in (gone, opens))
            removed, spans = removed[ends] - removed[starts], spans[ends] - spans[starts]
            offsets = np.concatenate(([0], np.cumsum(ends - starts - removed))).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(orders, mask=orders == UNNAMED), pa.array(ends - starts), pa.array(removed), pa.array(spans), kept],
                names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    answered = blocks.join(_ask(blocks.mapInArrow(name_runs, NAMES_SCHEMA)), "block", "left")
    single = _ask(answered.mapInArrow(name_windows, NAMES_SCHEMA)).withColumnRenamed("answers", "single")
    return answered.join(single, "block", "left").mapInArrow(
        cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)
