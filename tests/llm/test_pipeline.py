"""The whole corpus pipeline on a small table with clashing column names and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline
from roverwx.llm.simhash import one_of_each


def test_pipeline_keeps_clean_documents_and_their_columns(spark, scratch):
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n)) + "."
    item = text(40)
    rows = [(i, text(rng.randrange(60, 200)), "s", i) for i in range(300)]
    copy, leak, junk = (400, rows[5][1], "s", 400), (401, f"{text(50)} {item} {text(50)}", "s", 401), [(500 + i, "WIN!!! $$$ " * 30, "s", 500 + i) for i in range(60)]
    rows += [copy, leak, *junk, (7, text(100), "s", 1007)]
    columns = "doc_id long, text string, source string, size int, kept string, leaks string, copies string, target string, grade string"
    table = [(*row, "k", "l", "c", "t", "g") for row in rows]
    spark.createDataFrame(table, columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(300)] + [(r[0], 0, 0) for r in junk], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    got = corpus_pipeline.run(spark, scratch).collect()
    sizes = {r["size"] for r in got}
    assert sizes == set(range(300)) | {1007}
    assert {(r.kept, r.leaks, r.copies, r.target, r.grade) for r in got} == {("k", "l", "c", "t", "g")}
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_one_row_of_each_group_with_repeated_and_missing_ids(spark):
    rng = random.Random(22)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(50))
    a, b, c, d = text(), text(), text(), text()
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (2, a), (None, c), (None, d), (None, d), (3, d)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in one_of_each(docs).collect()) == sorted([(1, a), (1, b), (0, c), (3, d)])
