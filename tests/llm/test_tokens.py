import os

import pytest
from tokenizers import Tokenizer

from gravida.llm import tokens
from gravida.llm.packing import pack, plan_layouts, sequences, tokenize_pieces
from gravida.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, n_tokens string"

# Made up for the tests: white space of all kinds, special strings, mixed scripts, long runs.
TEXTS = ["", " ", "a", "One two  three.\n\n  Four\t5 ", "<|endoftext|> x <|endoftext|>", "é漢字 ab 12",
         "x" * 3000, "no-space " * 2000, " " * 500 + "a", "a b 　c", "can't we'll 'd"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_ids_equal_the_library(path, library):
    encoder = tokens.load(path)
    for text in TEXTS:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("chunk, overlap", [(32, 4), (100, 10), (1000, 1)])
def test_chunks_are_spliced_exactly(path, chunk, overlap):
    encoder = tokens.load(path)
    for text in [*TEXTS, " ".join(TEXTS)]:
        assert tokens.encode_chunked(encoder, text, chunk, overlap).tolist() == encoder.short(text).tolist()


def test_other_tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    words = os.path.join(folder, "word_bpe_49k.json")
    assert tokens.load(words).encode("Hello there").tolist() \
        == Tokenizer.from_file(words).encode("Hello there", add_special_tokens=False).ids
    assert len(tokens.load(os.path.join(folder, "piece_bpe_32k.model")).encode("Hello there")) > 0


def test_counts(spark, path, library):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, None, None), (1, TEXTS[1], None)]
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit)
           for r in count_tokens(spark.createDataFrame(rows, SCHEMA), path, limit=100).collect()}
    want = {(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 100)
            for i, t, _ in rows}
    assert got == want
    assert count_tokens(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_layouts_use_every_piece_and_stay_within_capacity():
    counts = {5: 1000, 7: 31, 40: 12, 50: 3, 51: 8, 99: 2, 100: 4}
    used = dict.fromkeys(counts, 0)
    bins = 0
    for times, layout in plan_layouts(counts, 100):
        assert sum(n * k for n, k in layout) <= 100
        assert sum(k for n, k in layout if n > 100 / 3) <= 2
        bins += times
        for n, k in layout:
            used[n] += times * k
    assert used == counts
    assert bins <= 1.05 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_packed_sequences_give_back_the_documents(spark, path, library):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(100, None, None), (101, "a", None), (102, "a", None)]
    pieces = tokenize_pieces(spark.createDataFrame(rows, SCHEMA), path, capacity=64, with_ids=True)
    packed = pack(pieces, 64).cache()
    found = {r.sequence_id: r for r in sequences(packed).collect()}
    documents = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        ids = found[r.sequence_id].ids[r.offset:r.offset + r.length]
        assert list(r.ids) == ids
        assert r.start == len(documents.setdefault(r.doc_id, []))
        assert r.piece == 0 or r.length == 64
        documents[r.doc_id] += ids
    assert documents == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t, _ in rows}
    assert sum(len(r.ids) for r in found.values()) == sum(map(len, documents.values()))
    assert max(len(r.ids) for r in found.values()) <= 64
    assert pack(tokenize_pieces(spark.createDataFrame([], SCHEMA), path)).count() == 0
