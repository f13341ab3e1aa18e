"""Benchmark decontamination by greedy string tiling.

A document that shares a run of words with a benchmark item is compared with
it by greedy string tiling: the longest run of words found in both and not yet
covered becomes a tile, again and again, down to a least length.  Runs are
found by running Karp-Rabin: sums over the words give the hash of any window,
and the greatest length at which both sides share one is found by halving.  Tiles may stand in any order, so a passage whose sentences were
moved around is covered like one that was copied straight; the item has leaked
if its tiles cover enough of it.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roverwx.session import stored


WORD = re.compile(r"\w+")
#: Text of the benchmark that the workers hold at a time; larger benchmarks are compared in several passes.
BLOCK_BYTES = 16 << 20
LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))
BASE = 0x9E3779B97F4A7C15


class Words:
    """Numbers that stand for words, with running hashes of their windows; ``free`` ones are not yet covered."""

    def __init__(self, ids: np.ndarray, free: np.ndarray):
        self.ids, self.free = ids, free
        powers = lambda base: np.cumprod(np.array([1] + [base] * len(ids), np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((ids + 2).astype(np.uint64) * powers(BASE)[:-1])])
        self.shifts = powers(pow(BASE, -1, 1 << 64))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and Karp-Rabin hash of each window of ``length`` free words."""
        if len(self.ids) < length:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(taken[length:] == taken[:-length])
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.shifts[starts]

    def cover(self, start: int, length: int) -> None:
        self.free[start:start + length] = False


def longest_shared(text: Words, item: Words, least: int, most: int) -> int:
    """Length of the longest free run that both have, 0 below ``least``: what holds for a length holds for all shorter ones."""
    found = 0
    while least <= most:
        length = (least + most) // 2
        if np.isin(item.windows(length)[1], text.windows(length)[1]).any():
            found, least = length, length + 1
        else:
            most = length - 1
    return found


def tiled(text_ids: np.ndarray, item_ids: np.ndarray, least: int) -> int:
    """How many words of an item greedy tiles of at least ``least`` words find in a text; ids below 0 match nothing.

    Of equally long tiles the one that comes first in the text is taken, then
    the one that comes first in the item.
    """
    text, item = Words(text_ids, text_ids >= 0), Words(item_ids, np.ones(len(item_ids), bool))
    most = min(len(text_ids), len(item_ids))
    while length := longest_shared(text, item, least, most):
        text_at, text_hashes = text.windows(length)
        item_at, item_hashes = item.windows(length)
        waiting = defaultdict(deque)
        for at, h in zip(item_at.tolist(), item_hashes.tolist()):
            waiting[h].append(at)
        shared, behind = np.isin(text_hashes, item_hashes), 0
        for t, h in zip(text_at[shared].tolist(), text_hashes[shared].tolist()):
            starts = waiting[h]
            while t >= behind and starts:
                i = starts.popleft()  # what is covered or differs now will not fit later texts of this hash either
                if item.free[i:i + length].all() and (text_ids[t:t + length] == item_ids[i:i + length]).all():
                    text.cover(t, length)
                    item.cover(i, length)
                    behind = t + length
        most = length - 1
    return int((~item.free).sum())


class Items:
    """One block of benchmark items, indexed by their runs of ``least`` words."""

    def __init__(self, rows: list[Row], least: int, coverage: float):
        self.least, self.coverage = least, coverage
        self.items = [(r.item_id, words) for r in rows if len(words := WORD.findall((r.text or "").lower())) >= least]
        self.seeds = defaultdict(set)
        for n, (_, words) in enumerate(self.items):
            for run in zip(*[words[i:] for i in range(least)]):
                self.seeds[run].add(n)

    def leaks(self, text: str | None) -> list[dict]:
        """The items that ``text`` covers far enough, with the share it covers."""
        words = WORD.findall((text or "").lower())
        shared = self.seeds.keys() & set(zip(*[words[i:] for i in range(self.least)])) if len(words) >= self.least else ()
        found = []
        for n in sorted({n for run in shared for n in self.seeds[run]}):
            item_id, item = self.items[n]
            ids = {}
            item_ids = np.array([ids.setdefault(w, len(ids)) for w in item])
            share = tiled(np.fromiter(map(ids.get, words, repeat(-1)), np.int64, len(words)), item_ids, self.least) / len(item)
            if share >= self.coverage:
                found.append({"item_id": item_id, "coverage": share})
        return found


def with_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8, text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items found in each text, with the share covered.

    Words are compared in lower case without punctuation.  Items (``item_id``,
    ``text``) of fewer than ``least`` words, null texts included, are too short
    to tell and never leak; a null document text holds no leaks.  An input
    column named leaks is replaced.
    """
    spark = docs.sparkSession
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = docs.withColumn("leaks", F.array().cast("array<struct<item_id:bigint,coverage:double>>"))
    for block in range(blocks):
        held = spark.sparkContext.broadcast(Items(items.filter(F.col("block") == block).collect(), least, coverage))
        found = (stored(found, "leaks") if block else found).withColumn("leaks", F.concat("leaks", leaks_of(F.col(text), held)))
    return found


def leaks_of(text: Column, held: Broadcast[Items]) -> Column:
    """The leaks of a text from one block of items."""

    @F.arrow_udf("array<struct<item_id:bigint,coverage:double>>")
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([held.value.leaks(t.as_py()) for t in texts], LEAKS)

    # Spark would repeat the call in filters that it derives from the result; it does not repeat a nondeterministic one.
    return leaks.asNondeterministic()(text)
