import random

import numpy as np
import pytest

from gravida.llm.components import connected_components
from gravida.llm.near_duplicates import link_groups, link_tree, near_duplicates
from gravida.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, node string"


def words(text):
    return (text or "").encode().lower().split()


def expected(rows):
    """Components by comparing all pairs."""
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t, _ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: copies, edited copies, chains of edits, short and empty texts."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "One", "one two three", "one two three four", "a b c d e", "A B C D E"]
    for _ in range(12):
        text = [f"w{rng.randrange(400)}" for _ in range(rng.choice((30, 80, 300)))]
        for _ in range(rng.choice((1, 2, 8))):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice((0, 1, 2))):
                text[rng.randrange(len(text))] = f"x{rng.randrange(400)}"
    rng.shuffle(texts)
    return [(i * 3, t, "other") for i, t in enumerate(texts)]


@pytest.mark.parametrize("limits", [{}, {"bucket_rows": 2, "group_shingles": 200}])
def test_components_equal_all_pairs(spark, rows, limits):
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), **limits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)
    assert len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("near, sizes, most", [
    (lambda a, b: True, [400], 2 * 400),
    # One tight part, and pairs that only a comparison across blocks can find.
    (lambda a, b: b < 360 or a >= 360 and a // 2 == b // 2, [2] * 20 + [360], 4 * 400),
])
def test_large_groups_are_linked_whole_but_not_pair_by_pair(spark, near, sizes, most):
    looked_at = []

    def compare(rows):
        tasks = {}
        for r in rows.collect():
            tasks.setdefault((r.lo, r.hi), []).append(r.node)
        looked_at.extend(len(nodes) for nodes in tasks.values())
        links = [(a, b) for nodes in tasks.values() for a in nodes for b in nodes if a < b and near(a, b)]
        return spark.createDataFrame(links, "a long, b long")

    members = spark.createDataFrame([(i, 0, 1) for i in range(400)], "node long, root long, n long")
    groups = spark.createDataFrame([(0, 400)], "root long, weight long")
    links = link_groups(members, groups, "root", 40, lambda rows: rows.select("root", "lo", "hi", "node"), compare)
    assert sorted(r["count"] for r in connected_components(links).groupBy("root").count().collect()) == sizes
    assert sum(looked_at) < most


def test_odd_rows(spark):
    rows = [(None, "a b c d e f", None), (5, "a b c d e f", None), (5, "a b c d e f", None), (None, None, None), (7, None, None)]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted([(None, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True), (None, 0, None, True), (7, 0, 7, True)], key=str)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shingles_of_long_and_foreign_texts():
    text = "É " * 70_000 + "é"
    assert len(shingle_set(text)) == 2
    assert len(shingle_set("É a b c d")) == len(shingle_set("É A B C D"))
    assert (shingle_set("É A b c d") == shingle_set("É a b c d")).all()
    assert (shingle_set("é a b c d") != shingle_set("É a b c d")).all()
    assert len(shingle_set("a b")) == 1  # a no-break space does not end a word


def test_tree_connects_what_pairs_connect():
    values = np.array([1, 9, 2, 3, 20, 10, 4])
    links = list(link_tree(len(values), lambda i, others: abs(values[others] - values[i]) <= 1))
    assert len(links) == 4  # {1, 2, 3, 4}, {9, 10}, {20}


def test_connected_components(spark):
    links = [(1, 2), (2, 3), (3, 4), (9, 8), (8, 9), (5, 5)] + [(100 + i, 101 + i) for i in range(30)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[i] for i in (1, 2, 3, 4)} == {1} and got[8] == got[9] == 8
    assert {got[i] for i in range(100, 131)} == {100}
