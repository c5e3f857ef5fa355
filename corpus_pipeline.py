"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before it kept, and
returns a DataFrame; all but the last return the columns of ``docs``.  :func:`run` writes each
result as Parquet to the shared folder and reads it again, so a lost executor never sets the run
back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.config import materialize, run_dir
from gravida.llm import decontamination, near_duplicates, packing, quality_rules, secrets
from gravida.llm.queries import byte_bpe
from gravida.sources.tables import read_table


SIMILAR = 80  # percent of shared shingles from which two documents are near duplicates


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = quality_rules.trusted_keys(read_table(spark, root, "labels"))
    ratios = quality_rules.log_ratios(docs, trusted)
    own = docs.select(F.struct("*").alias("row"), "text")  # whatever else docs has, no name can clash
    return quality_rules.measure(own, ratios).where("kept").select("row.*")


def number_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one column, ``doc``, with a ``number`` of its own: ids may be missing or repeated.

    Written once, so that every later step sees the same numbers.
    """
    return materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of the numbered ``rows`` whose numbers are not in ``dropped``, a table of one column."""
    return rows.join(dropped.toDF("number"), "number", "left_anti").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A missing id counts as the largest; of rows with the same id, one stays.
    """
    rows = number_rows(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "number")
    judged = near_duplicates.near_duplicates(rows.select(order.alias("order"), "doc.text"), SIMILAR, key="order")
    return without(rows, judged.where(~F.col("kept")).select("order.number"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = number_rows(docs)
    texts = rows.select("number", "doc.text")
    return without(rows, decontamination.find_leaks(texts, read_table(spark, root, "benchmark"), key="number").select("number"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    clean = secrets.redact(docs, f"{run_dir(spark, 'secrets')}/ledger")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of each document with their token ``ids`` and their places in training sequences.

    ``packing.sequences`` joins them to whole sequences.  Places are found from lengths alone, so
    the token ids move once.
    """
    rows = number_rows(docs.select("doc_id", "text"))
    texts = rows.select(F.struct("number", "doc.doc_id").alias("row"), "doc.text")
    places = packing.pack(packing.tokenize_pieces(texts, byte_bpe(), key="row"), key="row") \
        .select(F.col("row.number").alias("number"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    ids = packing.tokenize_pieces(texts, byte_bpe(), key="row", with_ids=True).select("row.number", "row.doc_id", "piece", "ids")
    return places.join(ids, ["number", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
