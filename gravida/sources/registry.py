"""Creating and opening a registry: one Parquet table per registry table under a root.

Creation is idempotent: a missing table is created empty with its declared schema, an
existing one is opened untouched and never dropped, and the worker table is seeded only
when it holds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import REGISTRY_TABLES, TABLES
from .folders import table_exists, table_path
from .tables import read_table


def init_registry(spark: SparkSession, root: str, seed_vhws: DataFrame | None = None) -> DataFrame:
    """Create any missing registry table under ``root`` and seed ``vhws`` when it is empty.

    Returns one row per table: ``table_name``, ``created`` (made by this call) and ``rows``
    after the call.
    """
    created = {}
    for name in REGISTRY_TABLES:
        exists = table_exists(spark, root, name)
        if not exists:
            spark.createDataFrame([], TABLES[name]).write.mode("errorifexists").parquet(
                table_path(root, name))
        created[name] = not exists
    if seed_vhws is not None:
        current = read_table(spark, root, "vhws")
        if current.limit(1).count() == 0:
            seed = seed_vhws.select(*[F.col(f.name).cast(f.dataType) for f in TABLES["vhws"].fields])
            seed.write.mode("append").parquet(table_path(root, "vhws"))
    counts = None
    for name in REGISTRY_TABLES:
        part = read_table(spark, root, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(created[name]).alias("created"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts
