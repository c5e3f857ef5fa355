"""Reading tables by name, from a folder of Parquet tables or from a registry in the catalog.

Declared tables are read with their schema, so column types never depend on what a writer inferred,
and Catalyst can prune columns and push filters straight into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLES
from .catalog import is_registry
from .folders import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder or registry ``root``."""
    if is_registry(spark, root):
        table = spark.table(f"`{root}`.`{name}`")
        return table.select(TABLES[name].names) if name in TABLES else table
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(table_path(root, name))


def read_visits(spark: SparkSession, root: str, since: dt.date | None = None, before: dt.date | None = None) -> DataFrame:
    """The appointments dated from ``since`` on and before ``before``; a registry reads only their months."""
    visits = spark.table(f"`{root}`.appointments") if is_registry(spark, root) else read_table(spark, root, "appointments")
    by_month = "month" in visits.columns
    if since:
        visits = visits.where(F.col("appointment_date") >= F.lit(since))
        visits = visits.where(F.col("month") >= f"{since:%Y-%m}") if by_month else visits
    if before:
        visits = visits.where(F.col("appointment_date") < F.lit(before))
        visits = visits.where(F.col("month") <= f"{before:%Y-%m}") if by_month else visits
    return visits.select(TABLES["appointments"].names)
