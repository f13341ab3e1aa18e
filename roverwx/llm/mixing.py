"""Mixing sources to target weights by systematic sampling.

A source whose target is ``r`` times its size expects ``r`` copies of each of
its documents.  The documents of a source stand in one line, nearly ordered by
size; the expected copies are summed along it from one random offset, and a
document is emitted once per whole number that its own share crosses.  Along a
line ordered by size the words taken stay within about one document of the
target, and no document is taken more than ``ceil(r)`` times.

The line is cut into many short pieces by size class and key hash, so its
positions come from counts of the pieces and a ranking inside each; a source
that holds most of the corpus is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverwx.llm.common import whole_row, with_results
from roverwx.session import stored

#: Expected copies are whole multiples of 2**-UNIT_BITS, so that sums are exact and reruns agree.
UNIT_BITS = 20
#: Pieces of the line within one size class of one source.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    The sources in code-point order, null last, take the ``weights`` in turn
    and divide ``share`` times the total size by them.  A target stops at
    ``most`` times its source's size; the excess goes to the others by weight.
    That ends at one level L with target = min(most * size, L * weight).  With
    the sources in the order in which they reach their stop, L is the largest
    of the levels that result from stopping the first 0, 1, 2, ... of them.
    """
    by_name = W.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    stop = F.lit(float(most)) * F.col("source_size")
    by_stop = W.orderBy(stop / F.col("weight"), F.col("source").isNull(), "source")
    stopped = F.coalesce(F.sum(stop).over(by_stop.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_stop.rowsBetween(0, W.unboundedFollowing))
    everything = W.partitionBy(F.lit(0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("total") - stopped) / open_weight)
        .withColumn("target", F.least(stop, F.max("level").over(everything) * F.col("weight")))
        .drop("weight", "total", "level")
    )


def mix_sources(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with how many copies of it the mix takes.

    Adds ``size``, ``source_size``, ``target`` (both of the row's source) and
    ``copies``; see ``source_targets`` for the targets.  A null size counts as
    0, rows without a source form a source of their own, equal rows count
    separately, and an empty table gives an empty result.  A source of total
    size 0 has target 0 and is not taken.
    """
    packed = docs.select(
        whole_row(docs).alias("row"),
        F.col(source).cast("string").alias("source"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.col(key), F.lit(seed)).alias("dice"),
    ).withColumns({
        "tag": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "size_class": F.floor(F.log2(F.col("size") + 1) * 4).cast("int"),
        "slice": F.pmod("dice", F.lit(SLICES)).cast("int"),
    })
    piece = ["tag", "size_class", "slice"]
    pieces = stored(
        packed.groupBy(*piece).agg(F.first("source").alias("source"), F.count("*").alias("n"),
                                   F.sum("size").alias("size")), "mix-pieces")

    earlier = lambda *by: W.partitionBy(*by).rowsBetween(W.unboundedPreceding, -1)
    classes = pieces.groupBy("tag", "size_class").agg(F.sum("n").alias("n")).select(
        "tag", "size_class", F.coalesce(F.sum("n").over(earlier("tag").orderBy("size_class")), F.lit(0)).alias("class_at"))
    per_source = pieces.groupBy("tag").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    unit = 1 << UNIT_BITS
    rates = source_targets(per_source, weights, share, most).select(
        "tag", "source_size", "target",
        F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * unit)).otherwise(0)
        .cast("long").alias("rate"),
        F.pmod(F.xxhash64("tag", F.lit(seed)), F.lit(unit)).alias("offset"))
    starts = (
        pieces.select(*piece, F.coalesce(F.sum("n").over(earlier("tag", "size_class").orderBy("slice")), F.lit(0)).alias("slice_at"))
        .join(classes, ["tag", "size_class"]).join(rates, "tag")
        .select(*piece, "source_size", "target", "rate", "offset", (F.col("class_at") + F.col("slice_at")).alias("start")))

    line = W.partitionBy(*piece).orderBy("size", "dice", F.xxhash64("row"))
    at = F.col("start") + F.row_number().over(line) - 1
    reached = lambda n: F.shiftright(F.col("offset") + n * F.col("rate"), UNIT_BITS)
    ranked = packed.join(starts, piece).withColumn("at", at).withColumn("copies", reached(F.col("at") + 1) - reached(F.col("at")))
    return with_results(ranked, "row", ["size", "source_size", "target", "copies"])


def repeated(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per copy taken: rows with 0 copies go, the others repeat; ``copies`` is dropped."""
    each = F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int")))
    return mixed.withColumn(copies, each).drop(copies)
