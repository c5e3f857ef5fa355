"""Deliveries of the field devices, followed while their records arrive.

A copy may arrive any time after the original, so no watermark can close a record.  Each
micro-batch therefore leaves one row per device and record under ``batch_id=N``, in overwrite
mode, so a replayed batch counts once; the report adds these rows up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLES


def seconds_between(start: str, end: str) -> Column:
    """Seconds with fraction from one ``TIMESTAMP_NTZ`` column to another, in no time zone."""
    gap = F.col(end) - F.col(start)
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(unit), gap).cast("double") * size for unit, size in parts.items()), F.lit(0.0))


def count_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Keep one micro-batch's deliveries per device and record."""
    batch.groupBy("device_id", "intake_id").agg(
        F.count("*").alias("copies"), F.max("received_at").alias("last_received"),
        F.max(seconds_between("captured_at", "received_at")).alias("longest_delay")) \
        .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def stream_deliveries(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None) -> None:
    """Count every intake record that reached ``source`` since the last run, then stop."""
    reader = spark.readStream.schema(TABLES["intake_forms"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    (reader.parquet(source).select("device_id", "intake_id", "captured_at", "received_at").writeStream
     .foreachBatch(lambda df, batch_id: count_batch(df, batch_id, out))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def device_report(spark: SparkSession, out: str) -> DataFrame:
    """Per device: different records, further copies of them, last arrival and longest delay in seconds."""
    records = spark.read.parquet(out).groupBy("device_id", "intake_id").agg(
        F.sum("copies").alias("copies"), F.max("last_received").alias("last_received"),
        F.max("longest_delay").alias("longest_delay"))
    return records.groupBy("device_id").agg(
        F.count("*").alias("records"), (F.sum("copies") - F.count("*")).alias("redeliveries"),
        F.max("last_received").alias("last_received"), F.max("longest_delay").alias("longest_delay"))
