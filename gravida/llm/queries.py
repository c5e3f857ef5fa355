"""The operators applied to the whole tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import run_dir
from ..sources.tables import read_table
from . import decontamination, near_duplicates as near, packing, pseudo_likelihood, quality_rules, repeats
from . import secrets, shards, token_counts, warc, weak_labels, whitening


def byte_bpe() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def masked_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's words are, given their neighbours, under a model of the corpus."""
    return pseudo_likelihood.score(read_table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and spans, from a ledger started for this run."""
    found = secrets.scan(read_table(spark, root, "documents"), f"{run_dir(spark, 'secrets')}/ledger")
    spans = F.coalesce("spans", F.array())
    base = F.filter(spans, lambda s: s["kind"].isin(*secrets.BASE))

    def count(kind: str) -> F.Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.BASE), F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
                        secrets.span_text(spans).alias("spans"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shards.shard_by_bytes(read_table(spark, root, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2,048 tokens."""
    return packing.pack(packing.tokenize_pieces(read_table(spark, root, "documents"), byte_bpe()))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near.near_duplicates(read_table(spark, root, "documents"))


def quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Every document judged by a classifier that was trained on heuristic labels."""
    return weak_labels.classify(read_table(spark, root, "documents"))


def warc_archive(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as deduplicated web archives, as the archives read back."""
    path = f"{run_dir(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts, likeness to trusted texts and the verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    trusted = quality_rules.trusted_keys(read_table(spark, root, "labels"))
    return quality_rules.measure(docs, quality_rules.log_ratios(docs, trusted)).drop("text")


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), byte_bpe())


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark items it holds; those without any are ``kept``."""
    docs = read_table(spark, root, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, root, "benchmark"))
    by_doc = leaks.groupBy(F.col("doc_id").alias("_doc")).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return docs.select("doc_id").join(by_doc, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", F.coalesce("item_ids", F.array()).alias("item_ids"), F.col("_doc").isNull().alias("kept"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the four main directions, scaled to the same variance."""
    found = whitening.whiten(read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the long strings that earlier ones hold."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
