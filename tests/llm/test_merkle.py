import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from gravida.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(level, proofs):
    """The root over ``level`` and, for each of its nodes, the siblings on the way there."""
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for i, run in enumerate(runs):
            for j, (_, below) in enumerate(run):
                for name in below:
                    proofs[name] += [n for k, (n, _) in enumerate(run) if k != j]
        level = [(sha(*[n for n, _ in run]), [x for _, below in run for x in below]) for run in runs]
    return level[0][0]


def expected(rows):
    groups, proofs, sub = collections.defaultdict(list), collections.defaultdict(list), {}
    for i, row in enumerate(rows):
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in names:
        sub[g] = climb([(d, [i]) for _, _, d, i in sorted(groups[g])], proofs)
    root = climb([(sub[g], [x[3] for x in groups[g]]) for g in names], proofs)
    return [(row[0], leaf(row), sub[row[1]], root, sha(*proofs[i])) for i, row in enumerate(rows)]


@pytest.mark.parametrize("width", [1, 2])
def test_tree_matches_a_direct_build(spark, monkeypatch, width):
    # Small buckets make a small table as deep as a huge one.
    monkeypatch.setattr(merkle, "BAND", width)
    monkeypatch.setattr(merkle, "WIDTH", 3 ** width)
    rows = [(i, "hot", f"text {i}\n") for i in range(82)] + [(200 + i, f"s{i}", "é漢" * i) for i in range(9)] \
        + [(300, None, None), (301, None, "x"), (302, "", ""), (None, "hot", None), (5, "hot", "text 5\n"), (5, "hot", "text 5\n")]
    df = spark.createDataFrame([(*r, "x", "x") for r in rows], "doc_id long, source string, text string, tree string, path string")
    changed = df.withColumn("now", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    got = merkle.verify(changed.repartition(5), "source", ["doc_id"], COLUMNS, {"text": "now"}).collect()
    assert collections.Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == collections.Counter(expected(rows))
    broken = sorted(r.doc_id for r in got if not r.verified)
    assert broken == list(range(0, 82, 2)) and all(r.folded_root != r.root for r in got if not r.verified)


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(7, None, "a")], "doc_id long, source string, text string")
    (row,) = merkle.verify(df, "source", ["doc_id"], COLUMNS, {}).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((7, None, "a")) and row.proof_sha256 == sha()
    assert merkle.verify(df.limit(0), "source", ["doc_id"], COLUMNS, {}).count() == 0


def test_bands_of_the_usual_width(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "if(id % 3 = 0, 's', 'hot') AS source", "repeat('x', id % 7) AS text")
    got = merkle.verify(df, "source", ["doc_id"], COLUMNS, {}).collect()
    rows = [(i, "s" if i % 3 == 0 else "hot", "x" * (i % 7)) for i in range(5000)]
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == sorted(expected(rows))
    assert all(r.verified for r in got)
