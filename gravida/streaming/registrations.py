"""Registering intake records as they arrive from field devices.

Intake files land in a folder; Structured Streaming's file source reads each new file once
and tracks what it has read in its checkpoint.  Each micro-batch is registered exactly as a
batch job would: validated, checked against the registry's phones (the registry, not a
time window, so uniqueness never expires), scored and appended to the registry's mothers, where
every later job sees them.

A micro-batch writes under a name of its own (:func:`gravida.sources.catalog.append_rows`) and looks at
the registry without that name's rows.  Replayed after a failure, it therefore decides as before
and replaces its rows instead of adding them twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize
from ..functions.messages import alert_text
from ..operators import registry
from ..operators.messaging import outbox_rows
from ..operators.model import RiskModel
from ..operators.ordering import broadcast_if_small, new_keys
from ..schemas import INTAKE_FORMS
from ..sources.catalog import append_rows, rows_besides, rows_written_by, writing

ORDER = ["received_at", "intake_id"]


def writer_name(checkpoint: str) -> str:
    """The name under which the stream of a checkpoint writes."""
    return f"stream_{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}"


def register_batch(batch: DataFrame, batch_id: int, target: str, writer: str, model: RiskModel, now: dt.datetime,
                   alert_sender: str | None = None) -> None:
    """Register one micro-batch of intake records (see module docs for replays).

    With ``alert_sender``, mothers at high or critical risk also get an alert in the outbox.
    """
    spark, name = batch.sparkSession, f"{writer}-{batch_id}"
    with writing(spark, target, "mothers", "notifications"):
        mothers = rows_besides(spark, target, "mothers", name)
        fresh = batch.dropDuplicates(["intake_id"])
        earlier = rows_besides(spark, target, "registrations", name)
        if earlier is not None:
            fresh = fresh.join(earlier.select("intake_id"), "intake_id", "left_anti")
        fresh = materialize(fresh)
        # A batch is small beside the registry, whose phones are then read but not shuffled.
        asked = broadcast_if_small(fresh.select("phone").distinct())
        decided = materialize(registry.register_decisions(fresh, mothers.select("phone").join(asked, "phone", "left_semi"), ORDER))
        accepted = materialize(new_keys(decided.where("accepted"), mothers, "id", ORDER))
        scored = materialize(model.with_breakdown(model.predict(accepted)))
        append_rows(registry.mothers_rows(scored, now), target, "mothers", name)
        append_rows(decided.where(~F.col("accepted")), target, "intake_quarantine", name)
        ids = accepted.select("intake_id", F.col("id").alias("mother_id"))
        append_rows(decided.join(ids, "intake_id", "left").select("intake_id", "accepted", "reasons", "mother_id"),
                    target, "registrations", name)
        if alert_sender:
            text = F.when(F.col("risk_level").isin("High", "Critical"), alert_text("risk_level", alert_sender))
            alerts = materialize(scored.select("intake_id", F.col("id").alias("mother_id"), "phone", "risk_level", text.alias("message")))
            queued = outbox_rows(alerts.where(F.col("message").isNotNull()), rows_besides(spark, target, "notifications", name),
                                 now, priority="urgent", order="mother_id")
            append_rows(queued, target, "notifications", name)
            append_rows(alerts, target, "registration_alerts", name)


def stream_registrations(spark: SparkSession, source: str, target: str, checkpoint: str, model: RiskModel,
                         now: dt.datetime, file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         alert_sender: str | None = None):
    """Run the registration stream over every file now in ``source`` and stop.

    The registry ``target`` receives mothers, refused records (``intake_quarantine``) and all decisions
    (``registrations``).  Call again with the same ``checkpoint`` to pick up files that arrived
    since; nothing already processed is processed again.
    """
    reader = spark.readStream.schema(INTAKE_FORMS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = writer_name(checkpoint)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda df, batch_id: register_batch(df, batch_id, target, writer, model, now, alert_sender))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def decisions(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """Every decision that the stream has committed, one row per intake record."""
    return rows_written_by(spark, target, "registrations", writer_name(checkpoint))


def alerts(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """Every mother that the stream has registered, with her risk level and the alert sent, if any."""
    return rows_written_by(spark, target, "registration_alerts", writer_name(checkpoint))
