"""Quality rules: counts that expose junk, and how much a text reads like trusted ones.

The verdict compares two multinomials over hashed n-grams: one of all texts, one of the texts
that were labelled good.  A document's score is the mean log-likelihood ratio of its n-grams,
so it does not depend on length.  An n-gram is the last two characters of a word and of the
word before it: word endings carry grammar in any language, where whole words are mostly unique
to their topic, and they expose repeated words, stray signs and shouted text.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import broadcast_if_small
from .words import SPACE, indexes, let, split_words

BUCKETS = 1 << 14
THRESHOLD = -0.5  # nats per n-gram; texts in a rare language of the trusted set lie below 0 too
LEAST_WORDS = 50


def ngram_buckets(words: Column) -> Column:
    """The bucket of each word's n-gram."""
    return let(F.transform(words, lambda w: F.substring(w, -2, 2)), lambda ends: F.transform(
        ends, lambda e, i: F.pmod(F.xxhash64(F.coalesce(F.get(ends, i - 1), F.lit("")), e),
                                  F.lit(BUCKETS)).cast("int")))


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> list[float]:
    """Per bucket, the log of its share in trusted texts over its share in all texts.

    Counts cover every row of ``docs``; each bucket starts at one.  ``trusted`` holds the keys of
    the good texts; without any, the ratios favour no text.
    """
    good = trusted.select(F.col(key).alias("_good")).where(F.col("_good").isNotNull()).distinct()
    grams = docs.join(broadcast_if_small(good, 1_000_000), F.col(key) == F.col("_good"), "left") \
        .select(F.col("_good").isNotNull().cast("int").alias("good"),
                F.explode(ngram_buckets(split_words(F.col(text)))).alias("bucket"))
    target, raw = [1] * BUCKETS, [1] * BUCKETS
    for bucket, n_good, n in grams.groupBy("bucket").agg(F.sum("good"), F.count("good")).collect():
        target[bucket] += n_good
        raw[bucket] += n
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(raw)) - math.log(sum(target))
    return [math.log(t) - math.log(r) + shift for t, r in zip(target, raw)]


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more in the text."""
    windows = F.transform(indexes(F.size(words) - 2), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, j: F.coalesce(F.get(ordered, j - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(ordered, j + 1)["h"] == x["h"], F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(
            again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return let(F.sort_array(windows), covered)


def measure(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD,
            text: str = "text") -> DataFrame:
    """``docs`` with the rule columns; columns of the same names are replaced.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters that mark up or
    pad text; ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``;
    ``base_failed``, fewer than 50 words or more than half of them repeated; ``kept``, neither failed
    nor below ``threshold``; ``score``, the mean log ratio (0 without words).  A NULL text has no
    words and fails.
    """
    body = F.coalesce(F.col("row")[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    # The table is folded into the plan as one constant array.
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    score = let(table, lambda t: F.aggregate(ngram_buckets(F.col("_words")), F.lit(0.0),
                                             lambda total, b: total + F.get(t, b)))
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
    # The given columns travel as one, so none of their names can clash with those used here.
    counted = docs.select(F.struct("*").alias("row"), split_words(F.col(text)).alias("_words")).select(
        "row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(F.col("_words"), repeated_words).cast("long").alias("n_repeat_words"),
        (score / F.greatest(F.size("_words"), F.lit(1))).alias("score"))
    failed = (F.col("n_words") < LEAST_WORDS) | (2 * F.col("n_repeat_words") > F.col("n_words"))
    return counted.withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)) \
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in own], *own)


def trusted_keys(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keys of rows labelled good and not toxic."""
    return labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select(key)
