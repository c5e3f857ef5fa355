"""Documents scored by masked pseudo-likelihood.

A small network predicts each word from the two words on either side of it, and a document's
score is the sum of the log-probabilities of its words.  Unlike a left-to-right model, every
word is judged with both sides in view.

The vocabulary is every word of the corpus with its count.  The network predicts ids: the most
frequent words have ids of their own, all others share ids by hash.  An id is two digits in base
64, and the network predicts the first digit, then the second given the first, so a prediction
costs 128 outputs and not 4,096.  A word that shares its id gets the id's probability times its
own part of the id's occurrences, so the probabilities of all words add up to one.

Training runs where the data is.  The corpus is dealt into shares; in each round every task
trains its own copy of the network on its part of one share, and the copies are averaged,
weighted by words.  After the last round each document has been trained on once.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import materialize

SIDE = 64
IDS = SIDE * SIDE
SHARED = 256  # ids that stand for more than one word
KNOWN = 1 << 18  # words whose counts every task holds; those of rarer words are joined
EDGE = IDS - 1  # stands before the first and after the last word
SPAN = 2  # words in view on each side
WIDTH = 16
BATCH = 4096  # words per training step
ROUNDS = 3
RATE = 0.5
SCALE = 1 << 16  # parameters are summed as whole numbers, so their order does not matter

SHAPES = {"words": (IDS, WIDTH), "places": (2 * SPAN, WIDTH), "first": (WIDTH, SIDE), "first_bias": (SIDE,),
          "given": (SIDE, WIDTH), "second": (WIDTH, SIDE), "second_bias": (SIDE, SIDE)}


def initial() -> np.ndarray:
    """All parameters in one array."""
    rng = np.random.default_rng(7)
    parts = {k: rng.normal(0, 0.1, s) for k, s in SHAPES.items()}
    parts["places"] += 1
    parts["first_bias"][:] = 0
    parts["second_bias"][:] = 0
    return np.concatenate([p.ravel() for p in parts.values()]).astype(np.float32)


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the parameters by name."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at:at + size].reshape(shape)
        at += size
    return out


class Vocabulary(dict):
    """Places of the known words in order of frequency; other words have negative places by hash.

    ``words`` are the known words with their counts, ``totals`` the occurrences of all words by hash.
    """

    def __init__(self, words: list[tuple[str, int]], totals: dict[int, int]):
        words = sorted(words, key=lambda w: (-w[1], w[0]))
        super().__init__((w, i) for i, (w, _) in enumerate(words))
        own = EDGE - SHARED
        shared = np.array([totals.get(i, 0) for i in range(SHARED)], np.int64)
        for word, n in words[:own]:
            shared[self.bucket(word)] -= n
        part = np.log(np.maximum(shared, 1))
        buckets = np.array([self.bucket(w) for w, _ in words[own:]], np.int64)
        # Both arrays end with the entries of the negative places.
        self.id = np.concatenate([np.arange(min(own, len(words))), own + buckets, own + np.arange(SHARED)]).astype(np.int16)
        self.part = np.concatenate([np.zeros(min(own, len(words))),
                                    np.log([n for _, n in words[own:]]) - part[buckets], -part])

    @staticmethod
    def bucket(word: str) -> int:
        return zlib.crc32(word.encode()) % SHARED

    def __missing__(self, word: str) -> int:
        return self.bucket(word) - SHARED

    def __reduce__(self) -> tuple:
        return _restore, (dict(self), self.id, self.part)

    def code(self, text: str) -> tuple[bytes, float, list[str]]:
        """The ids of a text's words, the sum of the logarithms of their parts of their ids, and
        the words whose counts that sum still lacks."""
        words = text.lower().split()
        places = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        return self.id[places].tobytes(), float(self.part[places].sum()), [words[i] for i in np.flatnonzero(places < 0)]


def _restore(places: dict[str, int], ids: np.ndarray, part: np.ndarray) -> Vocabulary:
    out = Vocabulary.__new__(Vocabulary)
    out.update(places)
    out.id, out.part = ids, part
    return out


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of all values, scaled to stay in range, and the sum of each row."""
    x -= x.max()
    np.exp(np.maximum(x, -80, out=x), out=x)
    return x, x @ np.ones((x.shape[1], 1), x.dtype)


def predict(p: dict[str, np.ndarray], line: np.ndarray, at: np.ndarray) -> tuple:
    """Both digits' weights for the words at places ``at`` of ``line`` and the sums that make them
    probabilities, with what the gradient needs.  The words themselves are never in view."""
    near = np.stack([line[at + k] for k in (*range(-SPAN, 0), *range(1, SPAN + 1))])
    seen = p["words"][near]
    hidden = np.tanh(np.einsum("kij,kj->ij", seen, p["places"]))
    digit = line[at] // SIDE
    both = hidden + p["given"][digit]
    return near, seen, hidden, both, *_exponentials(hidden @ p["first"] + p["first_bias"]), \
        *_exponentials(both @ p["second"] + p["second_bias"][digit])


def log_probabilities(p: dict[str, np.ndarray], line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The log-probability of each word at places ``at`` given its neighbours."""
    *_, first, first_sum, second, second_sum = predict(p, line, at)
    i = np.arange(len(at))
    return np.log(first[i, line[at] // SIDE] / first_sum[:, 0] + 1e-30) \
        + np.log(second[i, line[at] % SIDE] / second_sum[:, 0] + 1e-30)


def step(p: dict[str, np.ndarray], line: np.ndarray, at: np.ndarray, speed: dict[str, np.ndarray]) -> None:
    """One training step on the words at places ``at``; ``speed`` holds the squared gradients
    so far, which slow down parameters that move often."""
    near, seen, hidden, both, first, first_sum, second, second_sum = predict(p, line, at)
    i, digit, rest = np.arange(len(at)), line[at] // SIDE, line[at] % SIDE
    first /= first_sum * len(at)
    second /= second_sum * len(at)
    first[i, digit] -= 1 / len(at)
    second[i, rest] -= 1 / len(at)
    back = second @ p["second"].T
    inner = (first @ p["first"].T + back) * (1 - hidden ** 2)
    to_words = (inner * p["places"][:, None]).reshape(-1, WIDTH)
    flat = near.ravel()
    words = np.stack([np.bincount(flat, column, minlength=IDS) for column in to_words.T], axis=1).astype(np.float32)
    order = np.argsort(digit.astype(np.int8), kind="stable")
    starts = np.flatnonzero(np.diff(digit[order], prepend=-1))

    def by_digit(values: np.ndarray) -> np.ndarray:
        out = np.zeros((SIDE, values.shape[1]), np.float32)
        out[digit[order[starts]]] = np.add.reduceat(values[order], starts, axis=0)
        return out

    gradient = {"words": words, "places": np.einsum("kij,ij->kj", seen, inner),
                "first": hidden.T @ first, "first_bias": first.sum(axis=0),
                "given": by_digit(back), "second": both.T @ second, "second_bias": by_digit(second)}
    for name, g in gradient.items():
        speed[name] += g * g
        p[name] -= np.float32(RATE * 0.1) * g / np.sqrt(speed[name] + np.float32(1e-8))


def lines(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The documents of a batch one after the other with edges between them, some at a time:
    the line of ids, the places of the words, and the number of words of each document."""
    documents = [np.frombuffer(v.as_py(), np.int16) for v in batch.column("ids")]
    edge = np.full(SPAN, EDGE, np.int64)
    start = 0
    while start < len(documents):
        end, size = start, 0
        while end < len(documents) and (end == start or size + len(documents[end]) <= 1 << 18):
            size += len(documents[end])
            end += 1
        some = documents[start:end]
        counts = np.array([len(d) for d in some])
        line = np.concatenate([edge, *(x for d in some for x in (d, edge))]).astype(np.int64)
        at = np.arange(counts.sum()) + SPAN * (1 + np.repeat(np.arange(len(some)), counts))
        yield line, at, counts
        start = end


def count_words(rows: DataFrame) -> DataFrame:
    """Every ``word`` of all texts (column ``_text``) and how often it occurs, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                             names=["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column("_text"):
                seen.update(text.as_py().lower().split())
                if len(seen) > 500_000:
                    yield flush()
        yield flush()

    return materialize(rows.select("_text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def least_count(counts: DataFrame, known: int) -> int:
    """The smallest count that at most ``known`` words reach."""
    least, reached = 1 << 62, 0
    for n, words in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        reached += words
        if reached > known:
            break
        least = n
    return least


def train(coded: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Parameters trained on all documents of ``coded`` (columns ``ids`` and ``share``)."""
    flat = initial()

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = flat.copy()
        p, n = unpack(own), 0
        speed = {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}
        for batch in batches:
            for line, at, _ in lines(batch):
                for i in range(0, len(at), BATCH):
                    step(p, line, at[i:i + BATCH], speed)
                n += len(at)
        if n:
            sums = np.rint(own.astype(np.float64) * n * SCALE).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([sums], pa.list_(pa.int64()))], names=["n", "sums"])

    for share in range(rounds):
        copies = materialize(coded.where(F.col("share") == share).select("ids").mapInArrow(local, "n long, sums array<long>"))
        n = copies.agg(F.sum("n")).first()[0]
        if n:
            total = copies.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).toArrow()
            flat = np.zeros_like(flat)
            flat[total.column("pos").to_numpy()] = total.column("total").to_numpy() / (n * SCALE)
    return flat


def score(docs: DataFrame, rounds: int = ROUNDS, key: str = "doc_id", text: str = "text", known: int = KNOWN) -> DataFrame:
    """One row per input row: ``key``, ``n_words``, ``log_likelihood`` (sum over the words, in nats)
    and ``mean_log_likelihood`` (NULL without words).

    The model is trained on ``docs`` itself.  NULL texts count as empty and score 0.  The result is
    the same on every run over the same files with the same split sizes.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    counts = count_words(rows)
    least = least_count(counts, known)
    totals = counts.groupBy(F.crc32(F.col("word").cast("binary")) % SHARED).agg(F.sum("n")).collect()
    words = Vocabulary([tuple(r) for r in counts.where(F.col("n") >= least).select("word", "n").collect()],
                       {int(bucket): n for bucket, n in totals})
    schema = T.StructType([rows.schema[0], T.StructField("ids", T.BinaryType()), T.StructField("_part", T.DoubleType()),
                           T.StructField("_rare", T.ArrayType(T.StringType()))])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [words.code(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[i] for c in coded], t) for i, t in
                                    enumerate((pa.binary(), pa.float64(), pa.list_(pa.string()))))], names=schema.names)

    coded = materialize(rows.mapInArrow(code, schema).withColumns({
        "share": F.pmod(F.xxhash64("ids"), F.lit(rounds)), "_row": F.monotonically_increasing_id()}))
    # Summed as whole numbers, so the order of the words does not matter.
    rare = coded.select(F.col("_row").alias("_of"), F.explode("_rare").alias("word")).join(counts.where(F.col("n") < least), "word") \
        .groupBy("_of").agg((F.sum(F.round(F.log("n") * (1 << 32)).cast("long")) / (1 << 32)).alias("_counts"))
    flat = train(coded, rounds)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = unpack(flat)
        for batch in batches:
            sums, words = [], []
            for line, at, counts in lines(batch):
                logs = np.concatenate([np.zeros(1), *(log_probabilities(p, line, at[i:i + BATCH]).astype(np.float64)
                                                      for i in range(0, len(at), BATCH))])
                ends = np.cumsum(counts)
                running = np.cumsum(logs)
                sums.append(running[ends] - running[ends - counts])
                words.append(counts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.concatenate(words), pa.int64()), pa.array(np.concatenate(sums))]
                if words else [*batch.columns[:3], pa.array([], pa.int64()), pa.array([], pa.float64())],
                names=result.names)

    result = T.StructType([rows.schema[0], coded.schema["_row"], coded.schema["_part"],
                           T.StructField("n_words", T.LongType()), T.StructField("log_likelihood", T.DoubleType())])
    return coded.select(key, "_row", "_part", "ids").mapInArrow(judge, result) \
        .join(rare, F.col("_row") == F.col("_of"), "left") \
        .select(key, "n_words", (F.col("log_likelihood") + F.col("_part") + F.coalesce("_counts", F.lit(0.0))).alias("log_likelihood")) \
        .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
