import tokenizers

import corpus_pipeline
from gravida.llm import packing, quality_rules, shards
from gravida.llm.queries import byte_bpe

SCHEMA = "doc_id long, text string"


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_near_copies_from_four_fifths_are_dropped(spark):
    # 104 words have 100 shingles; 22 more or 28 more words leave a similarity of 0.82 and 0.78.
    texts = [words(k * 1000, 104 + more) for k in range(40) for more in (0, 22 if k % 2 else 28)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert got == {i for i in range(80) if i % 4 != 3}


def test_rows_are_judged_one_by_one_whatever_their_ids(spark, scratch):
    text, leak = words(0, 60), words(500, 30)
    rows = [(5, text), (5, text), (None, text), (7, text), (7, words(100, 60)), (None, words(200, 60)), (None, leak), (7, leak + " end")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0], rows[4], rows[5], rows[7]], key=str)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows[:6], key=str)


def test_no_column_name_clashes(spark, scratch):
    # Every name that the stages and their operators use for columns of their own.
    names = ["_row", "number", "doc", "row", "_blob", "blob", "_spans", "spans", "_words", "_key", "_place", "_mid", "_part", "order", "kept"]
    text = words(0, 60) + " password = abcdef123456XY"  # made up for the test
    docs = spark.createDataFrame([(1, text, *names), (2, text, *names), (3, words(900, 70), *names)],
                                 SCHEMA + "".join(f", {n} string" for n in names))
    spark.createDataFrame([(1, words(5000, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, corpus_pipeline.drop_near_duplicates(spark, docs, scratch), scratch)
    clean = corpus_pipeline.redact_secrets(spark, left, scratch)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [1, 3]
    assert all(tuple(r)[2:] == tuple(names) for r in clean.collect())
    assert "abcdef123456XY" not in clean.where("doc_id = 1").first().text
    placed = shards.shard_by_bytes(docs, 2)
    assert placed.count() == 3 and set(docs.columns) < set(placed.columns)
    assert quality_rules.measure(docs, [0.0] * quality_rules.BUCKETS).count() == 3


def test_sequences_hold_the_redacted_texts(spark, scratch):
    secret = "password = abcdef123456XY"  # made up for the test
    item = words(5000, 30)
    texts = {1: words(0, 60) + f" {secret} end", 2: words(0, 60) + f" {secret} end", 3: "too short", 4: words(100, 50) + " " + item,
             5: words(900, 3000), None: words(300, 80), 7: None}
    spark.createDataFrame(list(texts.items()), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    codec = tokenizers.Tokenizer.from_file(byte_bpe())
    pieces = {}
    for r in sorted(packed.collect(), key=lambda r: r.start):
        pieces.setdefault(r.doc_id, []).extend(r.ids)
    assert all(ids[-1] == packing.SEPARATOR for ids in pieces.values())
    assert {k: codec.decode(ids[:-1], skip_special_tokens=False) for k, ids in pieces.items()} == {
        1: words(0, 60) + " [secret] end", 5: texts[5], None: texts[None]}
    whole = packing.sequences(packed).collect()
    assert sum(len(r.ids) for r in whole) == sum(map(len, pieces.values()))
    assert all(len(r.ids) <= packing.CAPACITY for r in whole)
