"""SimHash groups against a comparison of all pairs, and connected components against a plain search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roverwx.llm.components import connected_components
from roverwx.llm.simhash import fingerprint, near_duplicates, near_links, one_of_each


def groups(nodes, links) -> dict:
    """The least node that each can reach."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def all_pairs(prints: list[int], most: int = 3) -> list[tuple[int, int]]:
    return [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if bin((a ^ b) & ((1 << 64) - 1)).count("1") <= most]


def test_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(1000 + i, 1001 + i) for i in range(60)] + [(7, 2000 + i) for i in range(50)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups({n for link in links for n in link}, links)
    assert got == {n: want[n] for link in links if link[0] != link[1] for n in link}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("crowd", [4096, 3])
def test_links_connect_like_all_pairs(spark, crowd):
    """With a tiny crowd limit nearly every variant is divided again; the groups stay the same."""
    rng = random.Random(crowd)
    prints = {0, -1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            near = centre
            for _ in range(rng.randrange(6)):
                near ^= 1 << rng.randrange(64)
            prints.add(int(np.uint64(near).view(np.int64)))
    prints = sorted(prints)
    links = near_links(spark.createDataFrame([(p,) for p in prints], "f long"), crowd=crowd).collect()
    assert groups(prints, [(r.a, r.b) for r in links]) == groups(prints, all_pairs(prints))


def test_documents(spark):
    long = " ".join(f"w{i * i % 977}" for i in range(5000))
    rows = [(5, long), (2, long + " end"), (9, long), (7, None), (4, ""), (4, ""), (8, " \n"), (6, "One two"), (3, "one TWO"), (None, long), (11, "É one é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicates(docs).collect()}
    assert len(near_duplicates(docs).collect()) == len(rows)
    own = {d: c for (d, _), c in got.items()}
    assert own[5] == own[9] == own[2] == own[None] == 2
    assert own[7] == own[4] == own[8] == 4 and own[6] == own[3] == 3 and own[11] == 11
    kept = one_of_each(docs.selectExpr("*", "1 as who", "2 as turn")).collect()
    assert sorted(r.doc_id for r in kept) == [2, 3, 4, 11] and kept[0].who == 1 and kept[0].turn == 2
    assert one_of_each(docs.limit(0)).count() == 0


def test_fingerprint_bits():
    assert fingerprint(None, 3) == fingerprint(" \t", 3) == 0
    assert fingerprint("A b C", 3) == fingerprint("a B c", 3) != fingerprint("a b d", 3)
