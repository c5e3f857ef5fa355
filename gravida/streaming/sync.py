"""Shipping mothers rows upstream as they are appended to the registry.

The mothers folder is append-only, so Structured Streaming's file source sees
every new file exactly once, whatever the rows' ``created_at``: a late, back-dated row is
shipped like any other, which a cut-off on creation time would miss.  Each micro-batch adds its
payloads, its log rows and its count to the target registry under a name of its own, so a replayed
batch replaces them and never ships or logs a row twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize
from ..operators import sync
from ..schemas import MOTHERS
from ..sources.catalog import append_rows, rows_written_by
from .registrations import writer_name


def ship_batch(batch: DataFrame, batch_id: int, target: str, writer: str, now: dt.datetime) -> None:
    """Ship one micro-batch: payloads, log rows and the count."""
    rows, name = materialize(batch), f"{writer}-{batch_id}"
    append_rows(sync.sync_payloads(rows), target, "outgoing", name)
    append_rows(sync.sync_log_rows(rows, now), target, "sync_log", name)
    append_rows(rows.agg(F.count("*").alias("shipped")).withColumn("run", F.lit(batch_id).cast("long")), target, "shipments", name)


def stream_sync(spark: SparkSession, source: str, target: str, checkpoint: str, now: dt.datetime,
                file_glob: str | None = None):
    """Ship every mothers row appended to ``source`` since the last run, then stop."""
    reader = spark.readStream.schema(MOTHERS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    writer = writer_name(checkpoint)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda df, batch_id: ship_batch(df, batch_id, target, writer, now))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def shipped(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """Every payload that the stream has shipped so far: ``record_id, payload``."""
    return rows_written_by(spark, target, "outgoing", writer_name(checkpoint))
