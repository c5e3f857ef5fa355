"""Token counts of whole documents, to plan budgets and find texts over a context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import tokens


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).

    ``tokenizer`` is a file every executor can open.  A NULL text counts as empty: 0 bytes,
    0 tokens.  Texts of any length are counted whole, in overlapping chunks that are spliced
    at token boundaries (see :mod:`gravida.llm.tokens`).  No rows are shuffled.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = T.StructType([rows.schema[0], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.load(tokenizer)
        for batch in batches:
            sizes = [(len(t.encode()), len(encoder.encode(t)))
                     for t in (v.as_py() for v in batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([s[i] for s in sizes], pa.int64()) for i in (0, 1))],
                names=[key, "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
