"""Source mixing and sharding on small tables that the tests build."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from roverwx.llm.mixing import mix_sources, repeated
from roverwx.llm.sharding import shard_of, shuffle_into_shards, write_shards

SCHEMA = "doc_id long, source string, words long, size string, copies int"


def targets(sizes: dict[str, int], weights=(5, 2, 1), share=1.5, most=2.0) -> dict[str, float]:
    """Divide by weight, stop at the limit, divide the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    found, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in found]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not over:
            return found | {s: level * weight[s] for s in open_}
        for s in over:
            found[s] = most * sizes[s]
            left -= found[s]


def test_mix_meets_targets_with_bounded_copies(spark):
    rows = [(i, ["b", "a", None, "c"][i % 4] if i % 3 else "a", i * 7 % 90, "clash", 5) for i in range(3000)]
    rows += rows[:5] + [(None, "b", None, None, None), (9001, "empty", 0, None, None)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), F.col("words")).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
        assert 0 <= r.copies <= 2
    want = targets(dict(sizes))
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source]
    for source, words in taken.items():
        assert abs(words - want[source]) <= 3 * 90, source


def test_mix_repeats_itself_on_any_partitioning(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), (F.col("id") % 40).alias("words"))
    mixed = lambda df: sorted((r.doc_id, r.copies) for r in mix_sources(df, F.col("words")).collect())
    assert mixed(docs) == mixed(docs.repartition(7))
    copies = sum(n for _, n in mixed(docs))
    assert repeated(mix_sources(docs, F.col("words"))).count() == copies


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty, F.col("words")).count() == 0
    assert shuffle_into_shards(empty.withColumn("text", F.lit("")), 4).count() == 0


def test_shards_are_gapless_and_keep_rows(spark, scratch):
    rows = [(i if i % 50 else None, "word " * (i % 30) if i % 9 else None, "x", i) for i in range(700)] + [(3, "same", "x", 1)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, `odd name` int")
    got = shuffle_into_shards(docs, 5, bucket_bytes=2000).collect()
    assert Counter((r.doc_id, r.text, r["odd name"]) for r in got) == Counter((a, b, d) for a, b, _, d in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 5
    again = shuffle_into_shards(docs.repartition(3), 5, bucket_bytes=2000).collect()
    key = lambda r: (r.shard, r.slot)
    assert [(*key(r), r.text) for r in sorted(got, key=key)] == [(*key(r), r.text) for r in sorted(again, key=key)]
    write_shards(shuffle_into_shards(docs, 5), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)


def test_one_more_shard_only_takes(spark):
    moved = spark.range(4000).select(shard_of(F.col("id"), 8).alias("a"), shard_of(F.col("id"), 9).alias("b")).filter("a <> b").collect()
    assert 300 < len(moved) < 600 and {r.b for r in moved} == {8}
