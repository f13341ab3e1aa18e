"""Filter audits against filters applied one after the other, and neighbours against all distances."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from roverwx.llm.filter_audit import filter_interactions, mask_counts
from roverwx.llm.nearest import nearest_rows


def test_every_order_of_the_filters(spark):
    rng = random.Random(5)
    words = [a + b for a in "bcdfg" for b in "aeiou"]
    texts = [" ".join(rng.choices(words + ["UP"] * rng.choice((0, 9)) + ["#"] * rng.choice((0, 1)), k=rng.choice((0, 20, 30, 60)))) for _ in range(60)] + [None, "", "Éa b\x1cc " * 3000]
    rows = [(i, rng.choice(["x", "y", None, ""]), rng.choice(texts)) for i in range(300)] + [(7, "x", "again"), (7, "x", "again"), (None, "y", "again")]
    rng.shuffle(rows)
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(200)] + [(3, 1, 0), (3, 0, 0), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("mask", F.lit("other"))
    got = filter_interactions(mask_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "ABCDE").collect()

    least = {}
    for i, _, text in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    marked = []
    for i, source, text in rows:
        text = text or ""
        own = text.encode().split()
        fails = {"A": len(own) < 50, "B": 100 * len(set(own)) < 65 * len(own), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                 "D": any(c in "#$%&*|" for c in text), "E": text in least and (i is None or least[text] < i)}
        marked.append((source or "", {f for f, failed in fails.items() if failed}, i in good, i in toxic))
    want, shares = {}, {}
    for part in {"x", "y", ""}:
        own = [m[1:] for m in marked if m[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out, kept = [m for m in left if f in m[0]], [m for m in left if f not in m[0]]
                want[part, "".join(order), step] = (
                    len(kept), len(out), sum(f in m[0] for m in own) - len(out), sum(m[0] == {f} for m in own), sum(m[1] for m in out), sum(m[2] for m in out))
                shares[part, f] = shares.get((part, f), 0) + len(out)
                left = kept
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want and len(got) == len(want)
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_interactions(mask_counts(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "ABCDE").count() == 0


def test_neighbours_match_all_distances(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate((rng.normal(size=(900, 24)) * rng.choice([0.01, 1, 1000], (900, 1))).astype(np.float32))}
    vectors |= {i: vectors[1] for i in range(1000, 1400)} | {i: vectors[20] for i in range(1500, 1504)}
    odd = [(2000, None), (2020, []), (2040, [0.0] * 24), (2060, [1.0, None]), (2080, [float("nan")] * 24), (None, [1.0] * 24), (2100, [1.0, 2.0]), (2101, [1.0, 2.5]), (2120, [float("inf")] * 24)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("x")).repartition(5)
    for block_bytes in (1 << 20, 4000):
        got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_rows(frame, F.col("vec_id") % 20 == 0, block_bytes=block_bytes).collect()}
        ids, all_vectors = np.array(list(vectors)), np.array(list(vectors.values()), np.float64)
        want = {(2100, 1): (2101, 0.5)}
        for query in (i for i in vectors if i % 20 == 0):
            distances = np.sqrt(np.square(all_vectors - vectors[query]).sum(axis=1))
            near = [i for i in np.lexsort((ids, distances)) if ids[i] != query][:10]
            want |= {(query, rank): (int(ids[i]), float(distances[i])) for rank, i in enumerate(near, 1)}
        assert got.keys() == want.keys()
        assert all(got[k][0] == want[k][0] and np.isclose(got[k][1], want[k][1], rtol=1e-12) for k in want)
    assert nearest_rows(frame.limit(0), F.lit(True)).count() == 0


def test_vectors_of_many_components(spark):
    rng = np.random.default_rng(4)
    vectors = rng.uniform(0.9, 1, (60, 3000))
    got = nearest_rows(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), F.col("vec_id") < 5, most=3).collect()
    for r in got:
        distances = np.sqrt(np.square(vectors - vectors[r.query_id]).sum(axis=1))
        assert np.argsort(distances, kind="stable")[r.rank] == r.vec_id
