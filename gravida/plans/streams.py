"""Streaming jobs over an input folder: registrations and sync, each run to completion.

Each job streams the folder's table files through its checkpoint, then restarts from the
same checkpoint once more; the second run finds nothing new, which is the exactly-once
behaviour a scheduled job relies on.  A later run into the same registry (or, for deliveries, with
the same ``work`` folder) goes on from there.  The result is read from what the stream committed.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..config import run_dir, shared_dir
from ..sources.catalog import open_registry
from ..sources.folders import stream_source
from ..streaming import deliveries, registrations, sync
from .common import NOW, SENDER, risk_model


def _checkpoint(spark: SparkSession, root: str, target: str, stream: str) -> str:
    """Where a stream from ``root`` into the registry ``target`` keeps its progress, for later runs too."""
    return f"{shared_dir(spark)}/streams/{target}/{stream}-{hashlib.sha1(root.encode()).hexdigest()[:12]}"


def stream_registrations(spark: SparkSession, root: str, target: str | None = None, now: dt.datetime = NOW) -> DataFrame:
    """Register the intake table as a stream, run twice from one checkpoint; committed decisions."""
    target = open_registry(spark, root, target, "stream_registrations")
    checkpoint = _checkpoint(spark, root, target, "registrations")
    model = risk_model(spark, root)
    source, glob = stream_source(spark, root, "intake_forms")
    for _run in range(2):
        registrations.stream_registrations(spark, source, target, checkpoint, model, now, file_glob=glob)
    return registrations.decisions(spark, target, checkpoint)


def stream_risk_alerts(spark: SparkSession, root: str, target: str | None = None, now: dt.datetime = NOW) -> DataFrame:
    """Register the intake table as a stream and alert the mothers at high or critical risk; one row
    per registered mother."""
    target = open_registry(spark, root, target, "stream_risk_alerts")
    checkpoint = _checkpoint(spark, root, target, "alerts")
    model = risk_model(spark, root)
    source, glob = stream_source(spark, root, "intake_forms")
    for _run in range(2):
        registrations.stream_registrations(spark, source, target, checkpoint, model, now, file_glob=glob, alert_sender=SENDER)
    return registrations.alerts(spark, target, checkpoint)


def stream_sync(spark: SparkSession, root: str, target: str | None = None, now: dt.datetime = NOW) -> DataFrame:
    """Ship the mothers table as a stream, run twice from one checkpoint; shipped payloads."""
    target = open_registry(spark, root, target, "stream_sync")
    checkpoint = _checkpoint(spark, root, target, "sync")
    source, glob = stream_source(spark, root, "mothers")
    for _run in range(2):
        sync.stream_sync(spark, source, target, checkpoint, now, file_glob=glob)
    return sync.shipped(spark, target, checkpoint)


def stream_device_deliveries(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Deliveries per field device from the intake table as a stream, run twice from one checkpoint."""
    work = work or run_dir(spark, "stream-device-deliveries")
    source, glob = stream_source(spark, root, "intake_forms")
    for _run in range(2):
        deliveries.stream_deliveries(spark, source, f"{work}/out", f"{work}/checkpoint", file_glob=glob)
    return deliveries.device_report(spark, f"{work}/out")
