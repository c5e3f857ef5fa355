"""Folders of Parquet tables: one per table, at ``<root>/<name>.parquet`` (a file or a folder of parts)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as table ``name`` under ``root``; refuses to replace an existing one."""
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def _fs_and_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when ``root`` holds a readable table ``name``."""
    fs, path = _fs_and_path(spark, table_path(root, name))
    return bool(fs.exists(path))


def table_files(spark: SparkSession, root: str, name: str) -> list[tuple[str, int, int]]:
    """Name, size and time of each file of table ``name``, in order."""
    fs, path = _fs_and_path(spark, table_path(root, name))
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path))


def folder_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """The paths of the files in ``folder`` whose names end with ``suffix``, in order of their names."""
    fs, path = _fs_and_path(spark, folder)
    return sorted(f.getPath().toString() for f in fs.listStatus(path) if f.getPath().getName().endswith(suffix))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder to stream table ``name`` from, and the file name to look for if the table is a
    single file there."""
    fs, path = _fs_and_path(spark, table_path(root, name))
    return (root, f"{name}.parquet") if fs.getFileStatus(path).isFile() else (table_path(root, name), None)
