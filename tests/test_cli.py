"""The command-line entry runs a job and writes its result."""

import os

from gravida.__main__ import jobs, main


def test_every_report_is_reachable():
    names = jobs()
    for name in ("overdue_appointments", "train_risk_model", "register_mothers", "export_csv",
                 "stream_sync", "village_coverage"):
        assert name in names


def test_runs_a_job(spark, data_root, scratch):
    out = os.path.join(scratch, "kpis")
    assert main(["dashboard_kpis", os.path.join(data_root, "sf0.001"), out], spark=spark) == 0
    row = spark.read.parquet(out).first()
    assert row.total_mothers > 0 and row.total_appointments > 0
