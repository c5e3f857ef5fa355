"""Incremental extract, payloads and sync log rows."""

import datetime as dt
import json


from gravida.operators import sync


def test_extract_with_empty_log_and_equal_time(spark):
    t = dt.datetime(2024, 1, 1, 12)
    rows = spark.createDataFrame([(1, t), (2, t + dt.timedelta(seconds=1)), (3, None),
                                  (4, dt.datetime(1970, 1, 1))], "id long, created_at timestamp_ntz")
    empty = spark.createDataFrame([], "table_name string, record_id long, sync_time timestamp_ntz, status string")
    assert sorted(r.id for r in sync.incremental_extract(rows, empty).collect()) == [1, 2]
    log = spark.createDataFrame([("mothers", 1, t, "failed"), ("appointments", 2, t + dt.timedelta(days=9), "success")],
                                "table_name string, record_id long, sync_time timestamp_ntz, status string")
    assert [r.id for r in sync.incremental_extract(rows, log).collect()] == [2]


def test_payload_round_trip(spark):
    df = spark.createDataFrame([(1, "A \"q\"", None, dt.date(2024, 2, 29), dt.datetime(2024, 1, 2, 3, 4, 5), 0.1)],
                               "id long, name string, phone string, edd date, created_at timestamp_ntz, risk_score double")
    row = sync.sync_payloads(df).first()
    payload = json.loads(row.payload)
    assert row.record_id == 1 and payload["phone"] is None and payload["name"] == 'A "q"'
    assert payload["edd"] == "2024-02-29" and payload["created_at"].startswith("2024-01-02T03:04:05")
    assert payload["risk_score"] == 0.1 and set(payload) == set(df.columns)


def test_sync_log_rows(spark):
    df = spark.createDataFrame([(7,)], "id long")
    row = sync.sync_log_rows(df, dt.datetime(2025, 1, 1)).first()
    assert tuple(row) == ("mothers", 7, dt.datetime(2025, 1, 1), "success")
