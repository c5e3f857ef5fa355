"""Secret scanning over an incremental ledger of text versions.

Every version of every document is addressed by the SHA-256 of its text.  The ledger is a
Parquet table of findings per (blob, rule version); a run scans only the blobs that the
ledger does not hold for the current rules, appends their findings, and joins the ledger
back to every row that has the blob.  A text that was scanned before, under any key, is never
scanned again until the rules change.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize

_KEY_NAME = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_BREAK = r"(?:\s|\\[nr])++"  # also line breaks written as \n, as in JSON
# A private key from its first line to its END line.  If that is missing, the key ends with its
# base64 lines, of which the last may be short and a checksum may follow.
PRIVATE_KEY = (rf"-----BEGIN {_KEY_NAME}(?:(?:(?!-----BEGIN )[\s\S])*?-----END {_KEY_NAME}"
               rf"|(?:{_BREAK}[A-Za-z-]+: [^\r\n]*+)*(?:{_BREAK}[A-Za-z0-9+/=]{{40,}}+)+"
               rf"(?:{_BREAK}[A-Za-z0-9+/]++=*+(?=\s*?(?:[\r\n]|\Z)))?(?:{_BREAK}=[A-Za-z0-9+/]{{4}}(?=\s|\Z))?)?")

# Kinds of secrets in the order they are listed at equal starts: the pattern, the group whose
# length counts, and the least length.  Matches are leftmost and do not overlap within a kind.
RULES = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
    "private_key": (PRIVATE_KEY, 0, 0),
    "github": (r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    "github_pat": (r"github_pat_[A-Za-z0-9_]+", 0, 40),
    # Longer names, as in DB_PASSWORD_PROD=...; values without a digit are mostly plain words.
    "named": (r"(?i:password|passwd|secret|token|api_?key|access_?key)[_-][A-Za-z0-9_-]{0,60}[\"']?\x20*[:=]\x20*[\"']?"
              r"(?=[A-Za-z+/_.=-]*[0-9])([A-Za-z0-9+/_.=-]+)", 1, 12),
    "bearer": (r"[Bb](?:earer|EARER)\x20+(?=[A-Za-z+/_.~=-]*[0-9])([A-Za-z0-9+/_.~=-]+)", 1, 20),
    "address": (r"://[^\s:/@\"'<>]{0,200}:[^\s/@\"'<>]{1,200}@", 0, 0),  # user and password in an address
}
BASE = ("assign", "access", "hex")

LEDGER_SCHEMA = ("blob binary, rules string, "
                 "spans array<struct<start: long, end: long, kind: string>>")


def rule_version(rules: dict = RULES) -> str:
    """A short name that changes with any rule."""
    return hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[:16]


def find_spans(text: str, compiled: list[tuple[str, re.Pattern, int, int]]) -> list[dict]:
    """Secrets in ``text`` as code-point spans, by start and then by the order of the rules."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(compiled):
        if kind in ("assign", "named") and "=" not in text and ":" not in text:
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, m.end(), kind))
    return [{"start": s, "end": e, "kind": k} for s, _, e, k in sorted(found)]


def scan(docs: DataFrame, ledger: str, rules: dict = RULES, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``blob`` (SHA-256 of the text) and ``spans``, an array
    of (start, end, kind) with ends exclusive.

    ``ledger`` is a folder in shared storage, created when missing; one run may write to it at
    a time.  NULL texts count as empty and have no spans.  Keys may be NULL or repeated: each
    row gets the spans of its own text.
    """
    spark = docs.sparkSession
    version = rule_version(rules)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), content.alias("_text"),
                       F.unhex(F.sha2(content, 256)).alias("blob"))
    paths = materialize(rows.select(key, "blob"))

    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)

    def known() -> DataFrame:
        entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        return entries.where(F.col("rules") == version).select("blob", "spans")

    # One row stands for each unseen blob, so copies are never moved or scanned.
    unseen = paths.groupBy("blob").agg(F.min(key).alias("_key")).join(known(), "blob", "left_anti")
    fresh = rows.join(unseen.withColumnRenamed("blob", "_blob"),
                      (F.col("blob") == F.col("_blob")) & F.col(key).eqNullSafe(F.col("_key")),
                      "left_semi")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(k, re.compile(p, re.ASCII), g, n) for k, (p, g, n) in rules.items()]
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                    ("kind", pa.string())]))
        for batch in batches:
            found = [find_spans(t.as_py(), compiled) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(found), pa.string()),
                 pa.array(found, spans)], names=["blob", "rules", "spans"])

    fresh.select("blob", "_text").mapInArrow(search, LEDGER_SCHEMA).dropDuplicates(["blob"]) \
        .write.mode("append").parquet(ledger)
    return paths.join(known(), "blob", "left").select(key, "blob", "spans")


def span_text(spans) -> F.Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact(docs: DataFrame, ledger: str, rules: dict = RULES, key: str = "doc_id",
           text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; rows, columns and all other text stay.

    Overlapping spans are replaced together.  NULL texts stay NULL.
    """
    found = scan(docs, ledger, rules, key, text).where(F.size("spans") > 0).select("blob", "spans").dropDuplicates(["blob"])
    content = F.col("row")[text]
    # The given columns travel as one, so none of their names can clash with those used here.
    joined = docs.select(F.struct("*").alias("row")).join(
        found, F.unhex(F.sha2(F.coalesce(content, F.lit("")), 256)) == F.col("blob"), "left")
    # Walks the spans by start, copying the text between them.
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    cut = F.aggregate(
        "spans", start,
        lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(F.struct(
            F.when(s["start"] < a["at"], a["done"]).otherwise(F.concat(
                a["done"], F.substring(content, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
                F.lit(mark))).alias("done"), s["end"].alias("at"))),
        lambda a: F.concat(a["done"], F.substring(content, (a["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return joined.select(*[F.when(F.col("blob").isNull(), content).otherwise(cut).alias(c)
                           if c == text else F.col("row")[c].alias(c) for c in docs.columns])
