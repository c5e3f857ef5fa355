import base64
import collections
import hashlib
import tempfile
import zlib

from gravida.llm import pseudo_likelihood as pll
from gravida.llm import shards, warc

import numpy as np
import pytest


def test_archives_give_back_the_pages(spark):
    # Made up for the test: payloads with record ends, line breaks in an address, copies.
    pages = [(1, "http://a/", "<p>x</p>"), (2, "http://b/\r\nWARC-Type: x", "<p>x</p>"), (3, None, "a\r\n\r\nb\r\n\r\n"),
             (4, "u", None), (5, "u", ""), (6, "u", "é漢" * 5000), (None, "u", "<p>x</p>"), (None, "u", "alone"), (2, "u", "<p>x</p>")]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(df.repartition(3), path)
    got = warc.read_archives(spark, path).collect()

    def row(page, html):
        data = (html or "").encode()
        last = max((p for p, _, h in pages if (h or "") == (html or "") and p is not None), default=None)
        again = last is not None and page != last
        return (page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                "revisit" if again else "response", last if again else None, None if again else html or "")

    assert collections.Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in got) \
        == collections.Counter(row(p, h) for p, _, h in pages)


def test_small_payloads_and_no_pages(spark):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warc.write_archives(df, f"{folder}/a", least_bytes=3)
    assert {r.page_id: r.refers_to for r in warc.read_archives(spark, f"{folder}/a").collect()} == {1: None, 2: None, 3: 4, 4: None}
    warc.write_archives(df.limit(0), f"{folder}/b")
    assert warc.read_archives(spark, f"{folder}/b").count() == 0


def test_shards_are_even_and_complete(spark):
    texts = ["same text"] * 900 + [f"text {i} " + "x" * (i % 50) for i in range(2000)] + [None, "", "é漢"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot long")
    got = shards.shard_by_bytes(docs, 7, 0.01).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    total, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        data = (r.text or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        total[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(total) == set(range(7))
    mean = sum(total.values()) / 7
    assert all(abs(n - mean) <= 0.02 * mean + 80 for n in total.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_few_and_odd_rows(spark):
    rows = [(1, "a", 0), (1, "a", 0), (None, None, None)]
    got = shards.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, size long"), 40).collect()
    assert len(got) == 3 and all(0 <= r.shard < 40 for r in got)
    assert shards.shard_by_bytes(spark.createDataFrame([], "doc_id long, text string, size long"), 4).count() == 0


def test_network_predicts_structure(spark):
    rng = np.random.default_rng(0)
    # Every middle word follows from its neighbours, while all words are equally frequent.
    texts = [" ".join(w for k in rng.integers(0, 8, 120) for w in (f"a{k}", f"b{k}", f"c{k}")) for _ in range(300)]
    rows = [(i, t, "") for i, t in enumerate(texts)]
    rows += [(1000, " ".join(rng.permutation(texts[0].split())), ""), (1001, None, ""), (None, "", ""), (1, texts[1], "")]
    got = pll.score(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2)).collect()
    assert len(got) == len(rows)
    mean = {r.doc_id: r.mean_log_likelihood for r in got}
    assert np.mean([mean[i] for i in range(300)]) > -np.log(24) + 0.5
    assert mean[1000] < min(mean[i] for i in range(300))
    assert mean[1001] is None and mean[None] is None
    assert pll.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("limits", [{}, {"known": 4000}])
def test_rare_words_are_told_apart_by_their_counts(spark, limits):
    often, *seldom = [w for w in (f"r{i}" for i in range(200_000)) if zlib.crc32(w.encode()) % pll.SHARED == 7][:500]
    texts = [" ".join(f"w{i}" for i in range(pll.EDGE - pll.SHARED))] * 6 + [often] * 5 + seldom
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.log_likelihood for r in pll.score(docs, **limits).collect()}
    assert len(got) == len(texts)
    assert abs(got[6] - got[11] - np.log(5)) < 1e-6
    assert abs(got[11] - got[12]) < 1e-6


def test_probabilities_add_up_to_one():
    p = pll.unpack(pll.initial())
    line = np.zeros(5, np.int64) + 70
    total = 0
    for word in range(pll.IDS):
        line[2] = word
        total += np.exp(pll.log_probabilities(p, line, np.array([2])))[0]
    assert abs(total - 1) < 1e-4


def test_a_step_follows_the_gradient():
    flat = pll.initial()
    line = np.random.default_rng(2).integers(0, 300, 400)
    at = np.arange(2, 398)
    before = pll.log_probabilities(pll.unpack(flat), line, at).mean()
    speed = {k: np.zeros(s) for k, s in pll.SHAPES.items()}
    for _ in range(30):
        pll.step(pll.unpack(flat), line, at, speed)
    assert pll.log_probabilities(pll.unpack(flat), line, at).mean() > before + 1
