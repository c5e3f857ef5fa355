import random

import pytest

from gravida.llm import repeats


def expected(rows):
    """Every string of 50 bytes compared with those of all earlier documents."""
    last = float("inf")
    data = [(last if k is None else k, (t or "").encode()) for k, t in rows]
    first = {}
    for k, t in data:
        for i in range(len(t) - 49):
            first[t[i:i + 50]] = min(k, first.get(t[i:i + 50], last))
    out = []
    for (key, _), (k, t) in zip(rows, data):
        gone = [False] * len(t)
        for i in range(len(t) - 49):
            if first[t[i:i + 50]] < k:
                gone[i:i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def made_up(seed):
    """Texts that share passages, edited copies, runs of one character, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé漢 ", k=rng.randint(1, 9))) for _ in range(40)]
    passages = [" ".join(rng.choices(words, k=k)) for k in (12, 15, 30, 80)]
    rows = []
    for i in range(60):
        text = " ".join(rng.choices(words, k=rng.randint(0, 60)))
        for p in rng.sample(passages, rng.randint(0, 3)):
            cut = rng.randint(0, 20)
            text += p[cut:] + " ".join(rng.choices(words, k=3))
        rows.append((i, text))
    rows += [(100 + i, rows[i][1][:50] + "X" + rows[i][1][50:]) for i in range(10)]
    rows += [(200, "=" * 700), (201, "=" * 300 + "-" * 60), (202, "ab" * 200), (203, "=" * 49), (204, None), (205, "")]
    rows += [(7, rows[7][1]), (7, rows[8][1]), (None, rows[9][1]), (None, rows[9][1]), (None, "alone " * 20), (-5, rows[3][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, block, piece, contexts", [(1, 1 << 22, 1 << 17, 8), (2, 900, 1 << 17, 8), (3, 300, 64, 1)])
def test_removes_exactly_what_repeats(spark, seed, block, piece, contexts):
    # Small blocks and pieces make small texts as hard as large ones.
    rows = made_up(seed)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, block string").repartition(3)
    got = repeats.remove_repeats(df, block_bytes=block, piece_size=piece, contexts=contexts).collect()
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got], key=str) == expected(rows)


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
