"""CSV input and output: cohort files in, worklists out.

Cohort files are read by header name with every cell as text, then typed explicitly, so a
file with its columns in another order still lands in the right fields.  Missing-value
tokens become NULL; all other text is kept exactly, spaces included.

Worklists are written with a header and RFC 4180 quoting (a quote inside a field is
doubled), so commas, quotes and line breaks in text survive.  NULL is written as an empty
field and an empty string as ``""``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import missing_to_null
from ..schemas import COHORT_RAW

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Every column of a headed CSV as text, named by the header.  Empty cells are NULL.

    ``multi_line`` allows line breaks inside quoted fields; it makes each file one task, so
    leave it off for large inputs that have none.
    """
    return (spark.read.options(**_CSV_OPTIONS)
            .option("inferSchema", "false")
            .option("multiLine", "true" if multi_line else "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def _by_name(raw: DataFrame, schema: T.StructType) -> list[Column]:
    """The columns of ``schema`` from text columns of these names: missing-value tokens are NULL, and
    so are absent columns and cells that don't read as their type."""
    cols = []
    for f in schema.fields:
        if f.name not in raw.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(missing_to_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return cols


def read_cohort_csv(spark: SparkSession, path: str, schema: T.StructType = COHORT_RAW,
                    multi_line: bool = False) -> DataFrame:
    """Read cohort CSV files by header name into ``schema``.

    Text columns turn empty cells and the standard missing-value tokens into NULL; other
    columns are cast to their declared type (NULL when a cell does not read).
    """
    raw = read_csv_text(spark, path, multi_line)
    return raw.select(*_by_name(raw, schema))


def read_checked_csv(spark: SparkSession, paths: Sequence[str], schema: T.StructType = COHORT_RAW,
                     source: str = "source_file") -> DataFrame:
    """Every data line of headed CSV files, broken ones too: ``schema``, ``reason``, ``line`` and ``path``.

    Each file is read by its own header, so files may differ in the order of their columns.  A line
    with fewer or more cells than its header is not read but kept as text in ``line``, with the reason
    ``short`` or ``long``.  Column ``source`` is the file's name where the line gives no other.  A line
    break inside quotes ends no line.
    """
    headers = defaultdict(list)
    for path in paths:
        headers[tuple(read_csv_text(spark, path).columns)].append(path)
    parts = []
    for header, files in headers.items():
        layout = T.StructType([T.StructField(c, T.StringType()) for c in (*header, "_line")])
        raw = spark.read.options(**_CSV_OPTIONS, multiLine="true", columnNameOfCorruptRecord="_line", enforceSchema="true",
                                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false") \
            .schema(layout).csv(files).select("*", "_metadata.file_name", "_metadata.file_path")
        broken, line = F.col("_line").isNotNull(), F.regexp_replace("_line", r"\r?\n$", "")
        cells = F.regexp_count(F.regexp_replace(line, '"[^"]*"', ""), F.lit(",")) + 1
        typed = raw.select(*_by_name(raw, schema), "_line", "file_name", "file_path")
        parts.append(typed.select(
            *[F.coalesce(F.when(~broken, F.col(c)), "file_name").alias(c) if c == source else F.when(~broken, F.col(c)).alias(c)
              for c in schema.names],
            F.when(broken, F.when(cells < len(header), "short").otherwise("long")).alias("reason"), line.alias("line"),
            F.col("file_path").alias("path")))
    if not parts:
        return spark.createDataFrame([], T.StructType(
            [*schema.fields, *[T.StructField(c, T.StringType()) for c in ("reason", "line", "path")]]))
    return reduce(DataFrame.unionByName, parts)


def plain_decimal(value: Column) -> Column:
    """A double as text in its shortest exact decimal form, without an exponent where 38 digits
    (18 of them after the point) can hold it."""
    text = value.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    exact = digits.try_cast("double") == value
    return F.when(text.contains("E") & exact, digits).otherwise(F.regexp_replace(text, r"\.0$", ""))


def export_csv(df: DataFrame, path: str, partitions: int | None = None, by: Sequence[str] = ()) -> str:
    """Write ``df`` as a CSV folder with a header line; returns the folder.

    ``partitions`` sets the number of files; by default each task writes its own part, so a
    large worklist is written in parallel.  ``by`` names columns to write a folder of their own for
    each value of; the files there lack these columns.
    """
    out = df.coalesce(partitions) if partitions else df
    out = out.withColumns({f.name: plain_decimal(F.col(f.name)) for f in df.schema
                           if isinstance(f.dataType, T.DoubleType)})
    (out.write.partitionBy(*by).options(**_CSV_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .mode("errorifexists").csv(path))
    return path


def read_exported(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A folder written by :func:`export_csv`, every column as text in ``columns`` order."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
            .option("enforceSchema", "false").schema(schema).csv(path))
