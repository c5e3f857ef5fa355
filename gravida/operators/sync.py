"""Shipping registry changes upstream and merging records pulled back.

The extract is everything created after the last logged sync of the table; each record
becomes a JSON payload holding every column, and one log row per shipped record.  The pull
merges upstream records into a new snapshot, where an incoming record replaces every local
row sharing its id or its phone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import ntz_literal
from .ordering import new_keys

EPOCH = dt.datetime(1970, 1, 1)

def sync_cutoff(sync_log: DataFrame, table: str = "mothers") -> DataFrame:
    """One row: the latest logged sync time of ``table`` (any status), or 1970-01-01."""
    return (sync_log.where(F.col("table_name") == table)
            .agg(F.coalesce(F.max("sync_time"), ntz_literal(EPOCH)).alias("_cutoff")))


def incremental_extract(rows: DataFrame, sync_log: DataFrame, table: str = "mothers",
                        time_col: str = "created_at") -> DataFrame:
    """Rows created strictly after the cut-off; NULL creation times never qualify."""
    return rows.where(F.col(time_col) > sync_cutoff(sync_log, table).scalar())


def payload_text(columns: list[str]) -> Column:
    """JSON text of the named columns, NULL written as null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false",
                                          "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def sync_payloads(rows: DataFrame, key: str = "id") -> DataFrame:
    """``record_id`` and ``payload``: JSON of every column by name."""
    return rows.select(F.col(key).alias("record_id"), payload_text(rows.columns).alias("payload"))


def missed_records(rows: DataFrame, sync_log: DataFrame, table: str = "mothers", key: str = "id",
                   time_col: str = "created_at") -> DataFrame:
    """Rows that :func:`incremental_extract` will never ship again although no attempt succeeded.

    They are not newer than the cut-off, or have no creation time.  ``record_id``, ``reason``
    (``failed`` after attempts, else ``never_tried``), ``last_tried`` and ``payload``.
    """
    tries = sync_log.where(F.col("table_name") == table).groupBy(F.col("record_id").alias("_record")).agg(
        F.max("sync_time").alias("_tried"), F.bool_or(F.col("status") == "success").alias("_done"))
    passed_over = F.col(time_col).isNull() | (F.col(time_col) <= sync_cutoff(sync_log, table).scalar())
    return rows.where(passed_over).join(tries, F.col(key) == F.col("_record"), "left") \
        .where(~F.coalesce("_done", F.lit(False))).select(
            F.col(key).alias("record_id"),
            F.when(F.col("_record").isNull(), "never_tried").otherwise("failed").alias("reason"),
            F.col("_tried").alias("last_tried"), payload_text(rows.columns).alias("payload"))


def sync_log_rows(rows: DataFrame, now: dt.datetime, table: str = "mothers",
                  key: str = "id", status: str = "success") -> DataFrame:
    """One sync_log row per shipped record."""
    return rows.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("record_id"),
                       ntz_literal(now).alias("sync_time"),
                       F.lit(status).alias("status"))


MERGED_COLUMNS = ["id", "name", "age", "phone", "village", "lmp", "edd", "risk_score"]


def merge_pulled(local: DataFrame, remote: DataFrame, now: dt.datetime,
                 order: str = "change_seq") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge pulled records into the local table, as if applied one at a time in ``order``.

    A remote record with a NULL name is refused and affects nothing.  A remote record
    survives unless a later one shares its id or its (non-NULL) phone; a local row survives
    unless any accepted remote record shares its id or non-NULL phone.  Remote records with
    a NULL id get new ids above every id in play, in ``order``.

    Returns (merged rows with a ``source`` column, surviving local rows with all their
    columns, refused remote records).  The winners of each key are found by aggregation and
    rejoined on the unique change number, so a key repeated many times never skews a join.
    """
    refused = remote.where(F.col("name").isNull())
    accepted = remote.where(F.col("name").isNotNull())
    last_by_id = (accepted.where(F.col("id").isNotNull()).groupBy("id")
                  .agg(F.max(order).alias(order)).select(order))
    last_by_phone = (accepted.where(F.col("phone").isNotNull()).groupBy("phone")
                     .agg(F.max(order).alias(order)).select(order))
    survivors = (accepted
                 .join(last_by_id.withColumn("_id_ok", F.lit(True)), order, "left")
                 .join(last_by_phone.withColumn("_phone_ok", F.lit(True)), order, "left")
                 .where((F.col("id").isNull() | F.col("_id_ok").isNotNull())
                        & (F.col("phone").isNull() | F.col("_phone_ok").isNotNull()))
                 .drop("_id_ok", "_phone_ok"))
    taken_ids = accepted.where(F.col("id").isNotNull()).select("id").distinct()
    taken_phones = accepted.where(F.col("phone").isNotNull()).select("phone").distinct()
    kept_local = (local.join(taken_ids, "id", "left_anti")
                  .join(taken_phones, local["phone"] == taken_phones["phone"], "left_anti"))
    in_play = local.select("id").unionByName(accepted.select("id"))
    with_id = survivors.where(F.col("id").isNotNull())
    new_id = new_keys(survivors.where(F.col("id").isNull()).drop("id"), in_play, "id", [order])
    incoming = with_id.unionByName(new_id.select(*with_id.columns))
    merged = (kept_local.select(*MERGED_COLUMNS, "created_at", F.lit("local").alias("source"))
              .unionByName(incoming.select(*MERGED_COLUMNS,
                                           ntz_literal(now).alias("created_at"),
                                           F.lit("remote").alias("source"))))
    return merged, kept_local, refused


PULL_FROM_CLOUD_SQL = """
WITH accepted AS (SELECT * FROM remote_mothers WHERE name IS NOT NULL),
survivors AS (
  SELECT * FROM accepted r
  WHERE (r.id IS NULL OR r.change_seq = (SELECT max(change_seq) FROM accepted x WHERE x.id = r.id))
    AND (r.phone IS NULL OR r.change_seq = (SELECT max(change_seq) FROM accepted x WHERE x.phone = r.phone))),
kept AS (
  SELECT * FROM mothers m
  WHERE m.id NOT IN (SELECT id FROM accepted WHERE id IS NOT NULL)
    AND (m.phone IS NULL OR m.phone NOT IN (SELECT phone FROM accepted WHERE phone IS NOT NULL))),
top AS (SELECT max(id) AS top FROM (SELECT id FROM mothers UNION ALL SELECT id FROM accepted))
SELECT id, name, age, phone, village, lmp, edd, risk_score, created_at, 'local' AS source FROM kept
UNION ALL
SELECT coalesce(id, (SELECT top FROM top) + row_number() OVER (PARTITION BY id IS NULL ORDER BY change_seq)),
  name, age, phone, village, lmp, edd, risk_score, TIMESTAMP '2025-01-01 00:00:00', 'remote'
FROM survivors
"""
