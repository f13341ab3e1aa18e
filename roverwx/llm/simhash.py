"""SimHash near-duplicates, found through deletion-variant signatures.

A 64-bit fingerprint is the majority vote of the hashes of a text's shingles,
so texts that share most shingles differ in few bits.  To find all pairs
within 3 bits, fingerprints are cut into only two segments: one of them then
differs by at most one bit.  Each segment is indexed once per position with
that bit left out, and two segments within one bit of each other share such a
variant.  Fingerprints with an equal variant are compared in full.

Only distinct fingerprints are indexed, so exact copies cost nothing.  Within
a variant, links that connect its members are enough: a group of near copies
is never expanded into all of its pairs.  Where very many fingerprints share a
variant, they are first divided again, by variants of halves of their other
segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverwx.llm.common import whole_row
from roverwx.llm.components import connected_components
from roverwx.session import stored

#: Greatest distance that the two segments and their halves can guarantee to find.
MOST_BITS = 3
#: Fingerprints of one variant that are compared as they are; more are divided first.
CROWD = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all runs of ``shingle`` words, repeats included.

    A shorter text is one run; a text without words has fingerprint 0.  ASCII
    letters count as lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, runs, 1 << 16):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(start, min(runs, start + (1 << 16)))]
        votes += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > runs).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text as a long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(text)


def variants(value: Column, bits: int) -> list[Column]:
    """The ``bits``-bit value with each of its bits left out in turn, marked with the position of that bit."""
    return [value.bitwiseAND(F.lit(((1 << bits) - 1) ^ (1 << p))) + F.lit(p << bits) for p in range(bits)]


def spanning_links(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links within ``most`` bits that connect all that such links can connect, as positions in ``prints``."""
    left, links = np.arange(len(prints)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[here]) <= most
            if near.any():
                found = left[near]
                links += [(here, f) for f in found]
                reached.extend(found)
                left = left[~near]
    return links


def compared(keys: np.ndarray, prints: np.ndarray, most: int) -> pa.RecordBatch:
    """Links within each run of equal ``keys``, which are sorted."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
    two = starts[ends - starts == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= most]
    links = [np.stack([two, two + 1], axis=1)]
    for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
        if found := spanning_links(prints[start:end], most):
            links.append(start + np.array(found))
    a, b = prints[np.concatenate(links)].view(np.int64).T
    return answer(None, a, b)


def answer(keys: np.ndarray | None, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
    column = lambda values: pa.nulls(len(a), pa.int64()) if values is None else pa.array(values, pa.int64())
    return pa.RecordBatch.from_arrays([column(keys), column(a), column(b)], ["key", "a", "b"])


def linked(keyed: DataFrame, most: int, crowd: int | None) -> DataFrame:
    """Links among the fingerprints ``f`` of equal ``key``.

    Rows without ``key`` are links from ``a`` to ``b``.  Where over ``crowd``
    fingerprints share a key, each comes back as ``a`` with its ``key``, to be
    divided further.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, crowded = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["f"].to_numpy().view(np.uint64)])
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on in the next batch
            if crowded is None and last:
                yield compared(keys[:last], prints[:last], most)
                keys, prints = keys[last:], prints[last:]
            if crowded is not None or (crowd is not None and len(keys) > crowd):
                crowded = keys[0] if crowded is None else crowded
                of_it = int(np.searchsorted(keys, crowded, "right"))
                yield answer(keys[:of_it], prints[:of_it].view(np.int64), None)
                keys, prints = keys[of_it:], prints[of_it:]
                crowded = None if len(keys) else crowded
        if len(keys):
            yield compared(keys, prints, most)

    return keyed.repartition("key").sortWithinPartitions("key", "f").mapInArrow(compare, "key long, a long, b long")


def near_links(prints: DataFrame, most: int = MOST_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``f`` of ``prints`` within ``most`` bits."""
    if not 0 <= most <= MOST_BITS:
        raise ValueError(f"two segments find distances up to {MOST_BITS} bits, not {most}")
    segment = lambda f, s: F.shiftrightunsigned(f, 32 * s).bitwiseAND(F.lit((1 << 32) - 1))
    keys = F.array(*[v + F.lit(s << 37) for s in (0, 1) for v in variants(segment("f", s), 32)])
    first = stored(linked(prints.select("f", F.explode(keys).alias("key")), most, crowd), "near-links")
    # A crowded key fixes one segment but for a bit; 3 bits over the two halves of the other leave one half with at most 1.
    other = F.when(F.col("key") < F.lit(1 << 37), segment("a", 1)).otherwise(segment("a", 0))
    halves = first.filter("key is not null").select("a", "key", other.alias("other"))
    half = lambda h: F.shiftright("other", 16 * h).bitwiseAND(F.lit((1 << 16) - 1))
    finer = F.array(*[F.shiftleft("key", 21) + v + F.lit(h << 20) for h in (0, 1) for v in variants(half(h), 16)])
    again = halves.select(F.col("a").alias("f"), F.explode(finer).alias("key"))
    return first.filter("key is null").union(linked(again, most, None)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, most: int = MOST_BITS) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``most`` bits are linked;
    ``component_id`` is the least key that can be reached, the document's own
    included.  Null texts count as empty, texts without words share
    fingerprint 0, and repeated rows stay.  A row with a null key is linked
    like any other, but names a component only if none of its rows has a key.
    """
    marked = stored(docs.select(F.col(key).alias("key"), simhash(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("key").alias("least"))
    roots = connected_components(near_links(prints.select(F.col("fingerprint").alias("f")), most))
    rooted = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, most: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the least key.

    Null keys come after all others; of several rows with that key the one with
    the least hash stays.
    """
    rows = docs.select(whole_row(docs).alias("row"), F.col(text).alias("text")).withColumn("digest", F.xxhash64("row"))
    who = F.struct(F.col("row")[key].isNull().alias("unnamed"), F.col("row")[key].alias("key"), "digest")
    first = near_duplicates(rows.select(who.alias("who"), "text"), "who", "text", shingle, most).filter("who = component_id").select("who.digest").distinct()
    turn = F.row_number().over(W.partitionBy("digest").orderBy("digest"))
    return rows.drop("text").join(first, "digest", "left_semi").withColumn("turn", turn).filter("turn = 1").select("row.*")
