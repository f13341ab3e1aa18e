"""How filters interact: what each removes in every order in which they could be applied.

A document is described by its mask, the set of filters that it fails.  In a
given order, the first filter of the mask removes it.  All orders that begin
with the same filters stand side by side when orders are sorted, so the orders
in which a mask is removed at a step form a few intervals of ranks.  Counts
are added where an interval begins and taken away where it ends; a running sum
over the ranks then gives the removals of every order at once.

Spark counts the documents of each mask; only these counts, at most two to the
power of the number of filters for each part, meet the orders.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverwx.llm.common import words_of

#: Orders grow with the factorial of the number of filters.
MOST_FILTERS = 6
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def document_failures(text: Column) -> dict[str, Column]:
    """Whether a text is too short (A), repetitive (B), in capitals (C) or holds symbols (D)."""
    words = words_of(text)
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def mask_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Documents of each ``part`` and ``mask``: ``n``, and how many are ``good`` and ``toxic`` by ``labels``.

    Bits 0 to 3 of a mask are the filters of ``document_failures``, bit 4 says
    that a document with a smaller key has the same text, in any part.  Null
    texts and parts are empty, a null key is larger than all others, repeated
    rows count each time and are no copies of each other.  A document without
    a label is neither good nor toxic; with several, one is enough to be.
    """
    known = labels.groupBy(F.col(key).alias("of")).agg(
        *[F.max((F.coalesce(F.col(name), F.lit(0)) == 1).cast("int")).alias(kind) for name, kind in (("quality", "good"), ("toxic", "toxic"))])
    said = F.coalesce(F.col(text), F.lit(""))
    bits = sum((F.coalesce(fails.cast("int"), F.lit(0)) * (1 << i) for i, fails in enumerate(document_failures(F.col("said")).values())), F.lit(0))
    marked = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), said.alias("said")).select(
        "key", "part", F.sha2("said", 256).alias("digest"), bits.alias("mask"))
    counts = ["n", "good", "toxic"]
    count = lambda of: [F.sum(of(c)).alias(c) for c in counts]
    each = marked.join(known, F.col("key") == F.col("of"), "left").withColumn("n", F.lit(1)).groupBy("digest", "part", "mask", "key").agg(
        *count(lambda c: F.coalesce(c, F.lit(0))))
    # Copies are counted before they meet, so a text with very many of them is a few rows here.
    who = F.struct(F.col("key").isNull().alias("unnamed"), "key")
    texts = each.groupBy("digest", "part", "mask").agg(*count(F.col), F.min(F.struct(who.alias("who"), *counts)).alias("first"))
    original = F.col("first.who") == F.min("first.who").over(W.partitionBy("digest"))
    first = F.struct("mask", *[F.when(F.col("original"), F.col("first")[c]).otherwise(0).alias(c) for c in counts])
    later = F.struct((F.col("mask") + 16).alias("mask"), *[(F.col(c) - F.when(F.col("original"), F.col("first")[c]).otherwise(0)).alias(c) for c in counts])
    return texts.withColumn("original", original).select("part", F.inline(F.array(first, later))).groupBy("part", "mask").agg(*count(F.col))


@cache
def interval_ends(filters: int) -> np.ndarray:
    """For each step, rank and mask, 1 where an interval of orders begins in which the step removes the mask, -1 behind its end."""
    ends = np.zeros((filters, factorial(filters) + 1, 1 << filters), np.int64)
    masks = np.arange(1 << filters)
    for step in range(filters):
        width = factorial(filters - 1 - step)
        for number, order in enumerate(permutations(range(filters), step + 1)):
            removed = (masks >> order[-1] & 1 == 1) & (masks & sum(1 << f for f in order[:-1]) == 0)
            ends[step, number * width] += removed
            ends[step, (number + 1) * width] -= removed
    return ends


def audited(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The totals of every order and step, orders in sorted order, from the counts of all masks (documents, good, toxic)."""
    filters = len(counts).bit_length() - 1
    orders = np.array(list(permutations(range(filters))))
    removed, good, toxic = np.moveaxis(np.cumsum(interval_ends(filters) @ counts, axis=1)[:, :-1], 0, 1).transpose(2, 0, 1)
    masks = np.arange(len(counts))
    failing = np.array([counts[masks >> f & 1 == 1, 0].sum() for f in range(filters)])
    shares = np.array([removed[orders == f].sum() for f in range(filters)])
    return {
        "kept": counts[:, 0].sum() - np.cumsum(removed, axis=1), "removed": removed, "redundant": failing[orders] - removed,
        "unique_fails": counts[1 << orders, 0], "good_lost": good, "toxic_lost": toxic, "shapley": shares[orders]}


def filter_interactions(masks: DataFrame, names: str) -> DataFrame:
    """What every filter removes at each step of every order, for each ``part`` of ``masks``.

    ``masks`` has ``part``, ``mask``, ``n``, ``good`` and ``toxic``; bit i of a
    mask is the filter ``names[i]``.  Returns for each order and step the
    documents ``kept`` after it and ``removed`` by it, those that its filter
    finds ``redundant`` because an earlier one took them, those that fail no
    other filter, the good and toxic documents lost, and what the filter
    removes over all orders together.  A table without rows has no parts.
    """
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {len(names)}")
    orders = ["".join(order) for order in permutations(names)]

    def audit(part: pa.Table) -> pa.Table:
        counts = np.zeros((1 << len(names), 3), np.int64)
        np.add.at(counts, part["mask"].to_numpy(), np.stack([part[c].to_numpy() for c in ("n", "good", "toxic")], axis=1))
        steps = len(orders) * len(names)
        return pa.table({
            "part": pa.array([part["part"][0].as_py()] * steps, pa.string()), "filter_order": np.repeat(orders, len(names)),
            "step": pa.array(np.tile(np.arange(1, len(names) + 1), len(orders)), pa.int32()),
            **{name: values.ravel() for name, values in audited(counts).items()}})

    return masks.groupBy("part").applyInArrow(audit, STEPS)
