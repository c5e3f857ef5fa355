"""Registries in the Spark catalog: the tables that jobs change and later jobs read.

A registry is a database of the catalog.  Each table in it, say ``mothers``, is a view that any query
can name.  The view shows the folder that the registry started from, which is never written, and a
table of the rows added since.  A job that replaces all rows writes a new table and then turns the
view to it, so readers see either the old rows or the new ones.

Added rows are partitioned by ``batch``, one for each write, and Spark stages every write apart from
the others: two writers can't touch each other's files, and a write that is repeated under the same
batch name takes the place of its first attempt.  Visits are also laid out by ``month``.

A job that reads a table to change it, to number new rows for example, holds it meanwhile with
:func:`writing`; a second job that wants the same table fails with :class:`RegistryBusy`.

A registry lasts as long as the session's catalog: configure a persistent one (such as a Hive
metastore) to keep it between sessions.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import shared_dir
from ..schemas import REGISTRY_TABLES, TABLES
from .folders import table_exists, table_path

# Tables laid out by the month of a date, besides the batch.
BY_MONTH = {"appointments": "appointment_date"}
NO_MONTH = "none"  # the partition of rows without that date

_held = threading.local()


class RegistryBusy(RuntimeError):
    """Another job is changing the table."""


def is_registry(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` names a registry of the catalog, rather than a folder."""
    return "/" not in root and spark.catalog.databaseExists(root)


def open_registry(spark: SparkSession, root: str, target: str | None = None, job: str = "registry") -> str:
    """Make ``target`` a registry that starts from the tables under the folder ``root``; returns its name.

    Nothing is copied.  An existing registry is left as it is; without ``target``, a new one is made.
    """
    target = target or f"{job}_{uuid.uuid4().hex[:12]}"
    if is_registry(spark, target):
        return target
    if "/" in target:
        raise ValueError(f"a registry is a name in the catalog, not a folder: {target}")
    spark.sql(f"CREATE DATABASE `{target}` LOCATION '{shared_dir(spark)}/registries/{target}'")
    for name in REGISTRY_TABLES:
        if is_registry(spark, root):
            _show(spark, target, name, [f"`{root}`.`{name}`"])
        elif table_exists(spark, root, name):
            spark.catalog.createTable(f"`{target}`.`{name}_before`", table_path(root, name), "parquet", TABLES[name])
            _show(spark, target, name, [f"`{target}`.`{name}_before`"])
    return target


def _show(spark: SparkSession, registry: str, name: str, sources: list[str], rows: str = "") -> None:
    """Let the view ``name`` show ``sources`` and the table ``rows``."""
    columns = [f"`{c}`" for c in spark.table((sources or [f"`{registry}`.`{rows}`"])[0]).columns if c not in ("batch", "month")]
    month = f", coalesce(date_format({BY_MONTH[name]}, 'yyyy-MM'), '{NO_MONTH}') AS month" if name in BY_MONTH else ""
    parts = [f"SELECT {', '.join(columns)}{month} FROM {s}" for s in sources]
    if rows:
        parts.append(f"SELECT {', '.join(columns)}{', month' if month else ''} FROM `{registry}`.`{rows}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{registry}`.`{name}` TBLPROPERTIES ('rows' = '{rows}', 'sources' = '{' '.join(sources)}') "
              f"AS {' UNION ALL '.join(parts)}")


def show_part(spark: SparkSession, registry: str, name: str, table: str, columns: list[str], condition: str) -> None:
    """Let the view ``name`` show some columns and rows of another table of the registry, to be read only."""
    spark.sql(f"CREATE VIEW `{registry}`.`{name}` AS SELECT {', '.join(columns)} FROM `{registry}`.`{table}` WHERE {condition}")


def _parts(spark: SparkSession, registry: str, name: str) -> tuple[list[str], str]:
    """What the view ``name`` shows: sources that are only read, and the table of added rows, if any."""
    if not spark.catalog.tableExists(f"`{registry}`.`{name}`"):
        return [], ""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{registry}`.`{name}`").collect()}
    return found["sources"].split(), found["rows"]


@contextmanager
def writing(spark: SparkSession, registry: str, *names: str) -> Iterator[None]:
    """Hold the named tables while a job reads and changes them.

    The catalog creates a table of a name only once, so such a table marks each one held.  It is
    dropped at the end; if the session dies before that, drop it by hand.
    """
    held = _held.__dict__.setdefault("tables", set())
    taken = []
    try:
        for mark in sorted(f"`{registry}`.`{name}_writer`" for name in names):
            if mark in held:
                continue
            try:
                spark.sql(f"CREATE TABLE {mark} (since TIMESTAMP) USING parquet")
            except AnalysisException as error:
                if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                    raise
                raise RegistryBusy(f"another job is changing this table; {mark} marks it") from None
            held.add(mark)
            taken.append(mark)
        yield
    finally:
        for mark in taken:
            held.discard(mark)
            spark.sql(f"DROP TABLE {mark}")


def _partitioned(df: DataFrame, name: str, batch: str) -> DataFrame:
    """``df`` with its partition columns, rows of a month together."""
    if name not in BY_MONTH:
        return df.withColumn("batch", F.lit(batch))
    month = F.coalesce(F.date_format(BY_MONTH[name], "yyyy-MM"), F.lit(NO_MONTH))
    return df.withColumn("month", month).withColumn("batch", F.lit(batch)).hint("rebalance", "month")


def _new_table(df: DataFrame, registry: str, name: str) -> str:
    """Store ``df``, which has its partition columns, as a new table."""
    rows = f"{name}_{uuid.uuid4().hex[:12]}"
    by = ["month", "batch"] if name in BY_MONTH else ["batch"]
    # With this option a write replaces the partitions that it has rows for, and no others.
    df.write.partitionBy(*by).format("parquet").option("partitionOverwriteMode", "dynamic") \
        .saveAsTable(f"`{registry}`.`{rows}`")
    return rows


def append_rows(df: DataFrame, registry: str, name: str, batch: str | None = None) -> DataFrame:
    """Add the rows of ``df`` to table ``name``, which is created if need be; returns them as stored.

    ``batch`` names the write.  Repeated under the same name, a write replaces what it wrote before.
    """
    spark, batch = df.sparkSession, batch or uuid.uuid4().hex
    with writing(spark, registry, name):
        sources, rows = _parts(spark, registry, name)
        shaped = _partitioned(df, name, batch)
        if rows:
            shaped.write.mode("overwrite").insertInto(f"`{registry}`.`{rows}`")
        else:
            rows = _new_table(shaped, registry, name)
            _show(spark, registry, name, sources, rows)
    return spark.table(f"`{registry}`.`{rows}`").where(F.col("batch") == batch).select(*df.columns)


def rows_besides(spark: SparkSession, registry: str, name: str, batch: str) -> DataFrame | None:
    """Table ``name`` without what an earlier attempt at the write ``batch`` has left in it; None
    if there is no such table yet."""
    sources, rows = _parts(spark, registry, name)
    parts = [spark.table(s) for s in sources]
    if rows:
        parts.append(spark.table(f"`{registry}`.`{rows}`").where(F.col("batch") != batch).drop("batch", "month"))
    return reduce(DataFrame.unionByName, parts) if parts else None


def rows_written_by(spark: SparkSession, registry: str, name: str, writer: str) -> DataFrame:
    """What the writes named ``<writer>-...`` have added to table ``name``."""
    rows = spark.table(f"`{registry}`.`{_parts(spark, registry, name)[1]}`")
    return rows.where(F.col("batch").startswith(f"{writer}-")).drop("batch", "month")


def replace_rows(df: DataFrame, registry: str, name: str) -> DataFrame:
    """Make ``df`` the whole content of table ``name``; returns it as stored."""
    spark = df.sparkSession
    with writing(spark, registry, name):
        rows = _new_table(_partitioned(df, name, uuid.uuid4().hex), registry, name)
        _show(spark, registry, name, [], rows)
    return spark.table(f"`{registry}`.`{rows}`").select(*df.columns)


def update_rows(changes: DataFrame, registry: str, name: str, key: str = "id") -> list[str]:
    """Set the columns of ``changes`` in the rows of table ``name`` that have its ``key`` values.

    Only partitions with such rows are written again: months where the table is laid out by month,
    else batches.  Returns them.  The first update of a registry's table takes over the rows of the
    folder that it started from, and so writes them all.
    """
    spark = changes.sparkSession
    with writing(spark, registry, name):
        sources, rows = _parts(spark, registry, name)
        part = "month" if name in BY_MONTH else "batch"
        columns = [c for c in changes.columns if c != key]
        new = changes.select(F.col(key).alias("_key"), F.struct(*columns).alias("_new"))
        if sources:
            stored = spark.table(f"`{registry}`.`{name}`").drop("month")
        else:
            stored = spark.table(f"`{registry}`.`{rows}`")
            touched = [r[0] for r in stored.join(new, F.col(key) == F.col("_key"), "left_semi").select(part).distinct().collect()]
            stored = stored.where(F.col(part).isin(touched))
        updated = stored.join(new, F.col(key) == F.col("_key"), "left").select(*[
            F.when(F.col("_key").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in stored.columns])
        if sources:
            rows = _new_table(_partitioned(updated, name, uuid.uuid4().hex), registry, name)
            _show(spark, registry, name, [], rows)
            touched = [r[0] for r in spark.table(f"`{registry}`.`{rows}`").select(part).distinct().collect()]
        elif touched:
            updated.write.mode("overwrite").insertInto(f"`{registry}`.`{rows}`")
    return sorted(touched)
