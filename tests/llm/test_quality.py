import collections
import os
import re

import numpy as np
from pyspark.sql import functions as F

from gravida.llm import quality_rules, weak_labels
from gravida.sources.tables import read_table

SCHEMA = "doc_id long, text string, score string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_rule_counts_and_verdict(spark):
    # Made up for the test: repeated lines and words, signs, several scripts, a very long text.
    texts = [None, "", "\n \n", "a b c a b c", "a a a a", "x\nx\n\nx \nx", "é漢😀 ## <b>", "a b c",
             " ".join(f"word{i}" for i in range(60)), "one two three four " * 20, "line one\n" * 60,
             " ".join(f"w{i % 5000}" for i in range(20_000))]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)] + [(8, texts[8], None), (None, "a", "")], SCHEMA)
    ratios = quality_rules.log_ratios(docs, docs.where("doc_id = 8").select("doc_id"))
    got = quality_rules.measure(docs, ratios).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.text)
        assert r.kept == (not r.base_failed and r.score >= quality_rules.THRESHOLD)
    assert quality_rules.measure(docs.limit(0), quality_rules.log_ratios(docs.limit(0), docs.select("doc_id"))).count() == 0


def test_score_is_the_mean_log_ratio(spark):
    docs = spark.createDataFrame([(1, "good text good text", ""), (2, "bad bad", "")], SCHEMA)
    ratios = quality_rules.log_ratios(docs, spark.createDataFrame([(1,), (1,)], "doc_id long"))
    buckets = {r.doc_id: r.b for r in docs.select("doc_id", quality_rules.ngram_buckets(F.split("text", " ")).alias("b")).collect()}
    n = quality_rules.BUCKETS
    raw, good = np.ones(n), np.ones(n)
    np.add.at(raw, buckets[1] + buckets[2], 1)
    np.add.at(good, buckets[1], 1)
    want = np.log(good / good.sum()) - np.log(raw / raw.sum())
    scores = {r.doc_id: r.score for r in quality_rules.measure(docs, ratios).collect()}
    for i in (1, 2):
        assert abs(scores[i] - want[buckets[i]].mean()) < 1e-9
    assert scores[1] > scores[2]


def test_rules_part_good_from_bad_on_held_out_labels(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    docs, labels = read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels")
    ratios = quality_rules.log_ratios(docs, quality_rules.trusted_keys(labels.where("xxhash64(doc_id) % 2 = 0")))
    judged = quality_rules.measure(docs, ratios).where("xxhash64(doc_id) % 2 != 0").join(labels, "doc_id").where("not base_failed").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.98
    assert judged[judged.quality == 0].kept.mean() < 0.3


def test_estimate_finds_the_reliable_judge():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.8
    accuracy = np.array([0.95, 0.9, 0.6])
    calls = np.where(rng.random((20_000, 3)) < np.where(truth[:, None], 0.999, accuracy), truth[:, None], ~truth[:, None])
    seen = collections.Counter(weak_labels.pattern(c) for c in calls.astype(int).tolist())
    likely = weak_labels.estimate(seen, judges=3)
    right = sum(n for p, n in seen.items() for _ in [0] if likely[p] > 0.5) / len(truth)
    assert abs(right - truth.mean()) < 0.02
    assert likely[weak_labels.pattern([0, 1, 1])] < 0.5 and likely[weak_labels.pattern([1, 1, 1])] > 0.9


def test_classifier_agrees_with_hand_labels(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    judged = weak_labels.classify(read_table(spark, root, "documents")).join(read_table(spark, root, "labels"), "doc_id").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.99
    assert judged[judged.quality == 0].kept.mean() < 0.05


def test_features_see_words_that_recur():
    gaps = lambda text: (weak_labels.features(text)[weak_labels.BUCKETS:] ** 2).round(3).tolist()
    assert gaps("one two three four") == [0] * 8
    assert gaps("a A a b") == [0.5] + [0] * 7
    assert gaps("one two one two") == [0, 0.5] + [0] * 6
    assert gaps("x") == gaps("") == gaps(" \n  ") == [0] * 8


def test_classifier_on_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", ""), (1, "", ""), (2, "plain words here.", "")], SCHEMA)
    assert weak_labels.classify(docs).count() == 4
    assert weak_labels.classify(docs.limit(0)).count() == 0
