"""Streams equal their batch jobs and survive restarts without loss or duplicates."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from gravida.operators import registry
from gravida.operators.model import train_risk_model
from gravida.plans import sync as sync_jobs
from gravida.sources.catalog import open_registry
from gravida.sources.tables import read_table
from gravida.streaming import registrations, sync as sync_stream

NOW = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def small_model(spark, data_root):
    cohort = read_table(spark, os.path.join(data_root, "sf0.001"), "cohort_raw")
    return train_risk_model(cohort, rounds=3)[0]


def test_registration_stream_matches_batch_across_restarts(spark, data_root, scratch, small_model):
    root = os.path.join(data_root, "sf0.001")
    intake = read_table(spark, root, "intake_forms")
    mothers = read_table(spark, root, "mothers")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # deliver the intake in three files, in arrival order, with a redelivered copy in the last
    times = [r.received_at for r in intake.orderBy("received_at", "intake_id").collect()]
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]
    parts = [intake.where(F.col("received_at") < cut1),
             intake.where((F.col("received_at") >= cut1) & (F.col("received_at") < cut2)),
             intake.where(F.col("received_at") >= cut2).unionByName(
                 intake.where(F.col("received_at") < cut1).limit(1))]
    target, ckpt = open_registry(spark, root), os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts):
        staged = os.path.join(scratch, f"staged{i}")
        part.coalesce(1).write.parquet(staged)
        (written,) = glob.glob(os.path.join(staged, "*.parquet"))
        shutil.copy(written, os.path.join(landing, f"intake-{i}.parquet"))
        registrations.stream_registrations(spark, landing, target, ckpt, small_model, NOW)
    registrations.stream_registrations(spark, landing, target, ckpt, small_model, NOW)
    streamed = {r.intake_id: (r.accepted, tuple(r.reasons)) for r in registrations.decisions(spark, target, ckpt).collect()}
    batch = {r.intake_id: (r.accepted, tuple(r.reasons)) for r in registry.register_decisions(
        intake.dropDuplicates(["intake_id"]), mothers).collect()}
    assert streamed == batch
    ids = [r.mother_id for r in registrations.decisions(spark, target, ckpt).where("accepted").collect()]
    assert len(ids) == len(set(ids)) and sorted(ids) == list(range(min(ids), min(ids) + len(ids)))
    # batch jobs on the same registry see the new mothers
    stored = {r.id for r in read_table(spark, target, "mothers").collect()}
    assert set(ids) <= stored and len(stored) == mothers.count() + len(ids)


def test_alerts_go_out_once_per_mother_at_risk(spark, data_root, small_model):
    root = os.path.join(data_root, "sf0.001")
    target = open_registry(spark, root)
    before = {r.id for r in read_table(spark, target, "notifications").collect()}
    intake = read_table(spark, root, "intake_forms")
    for number, part in ((0, intake.where("intake_id % 3 = 0")), (1, intake.where("intake_id % 3 > 0")), (1, intake.where("intake_id % 3 > 0"))):
        registrations.register_batch(part, number, target, "writer", small_model, NOW, "HealthTeam")
    told = read_table(spark, target, "registration_alerts").collect()
    registered = read_table(spark, target, "registrations").where("accepted").collect()
    assert sorted((r.intake_id, r.mother_id) for r in told) == sorted((r.intake_id, r.mother_id) for r in registered)
    assert all((r.message is not None) == (r.risk_level in ("High", "Critical")) for r in told)
    queued = [r for r in read_table(spark, target, "notifications").collect() if r.id not in before]
    assert sorted((r.user_id, r.message) for r in queued) == sorted((r.mother_id, r.message) for r in told if r.message)
    assert len({r.id for r in queued}) == len(queued) > 0 and {r.status for r in queued} == {"pending"}


def test_a_replayed_batch_changes_nothing(spark, data_root, small_model):
    root = os.path.join(data_root, "sf0.001")
    target = open_registry(spark, root)
    intake = read_table(spark, root, "intake_forms")

    def state():
        return [sorted(map(str, read_table(spark, target, t).collect())) for t in ("mothers", "registrations", "intake_quarantine")]

    for number, half in enumerate((intake.where("intake_id % 2 = 0"), intake.where("intake_id % 2 = 1"))):
        registrations.register_batch(half, number, target, "writer", small_model, NOW)
    before = state()
    registrations.register_batch(half, number, target, "writer", small_model, NOW)
    assert state() == before


def test_shipped_rows_are_logged_once_where_sync_jobs_look(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    target = open_registry(spark, root)
    logged, mothers = read_table(spark, target, "sync_log").count(), read_table(spark, root, "mothers")
    for _attempt in range(2):
        sync_stream.ship_batch(mothers, 0, target, "writer", NOW)
    assert read_table(spark, target, "sync_log").count() == logged + mothers.count()
    assert [(r.run, r.shipped) for r in read_table(spark, target, "shipments").collect()] == [(0, mothers.count())]
    assert sync_jobs.sync_to_cloud(spark, root, target).count() == 0


def test_sync_stream_ships_each_row_once(spark, data_root, scratch):
    mothers = read_table(spark, os.path.join(data_root, "sf0.001"), "mothers")
    source = os.path.join(scratch, "mothers")
    os.makedirs(source)
    target, ckpt = open_registry(spark, os.path.join(data_root, "sf0.001")), os.path.join(scratch, "ckpt")

    def land(df, name):
        staged = os.path.join(scratch, name)
        df.coalesce(1).write.parquet(staged)
        (written,) = glob.glob(os.path.join(staged, "*.parquet"))
        shutil.copy(written, os.path.join(source, f"{name}.parquet"))

    land(mothers.where(F.col("id") <= 100), "first")
    sync_stream.stream_sync(spark, source, target, ckpt, NOW)
    sync_stream.stream_sync(spark, source, target, ckpt, NOW)
    # a late, back-dated row is appended after the first runs
    land(mothers.where(F.col("id") > 100).withColumn("created_at", F.lit(None).cast("timestamp_ntz")),
         "second")
    sync_stream.stream_sync(spark, source, target, ckpt, NOW)
    shipped = [r.record_id for r in sync_stream.shipped(spark, target, ckpt).collect()]
    assert sorted(shipped) == sorted(r.id for r in mothers.collect())
