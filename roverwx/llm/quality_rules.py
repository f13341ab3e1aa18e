"""Quality rules on text statistics: fixed bounds first, then robust multivariate outliers.

The statistics of a text become a vector of logarithms and shares.  For every
language and source, a minimum-covariance-determinant estimate finds centre
and spread of the ordinary texts: from several starts it repeatedly refits on
the rows that lie closest by Mahalanobis distance, and goes on with the start
whose covariance has the least determinant.  Texts far from the centre on that
scale are rejected.

One fit step is one aggregation for all starts: the rows are summed up by group
and class of distance, and the next estimate adds up the classes that hold the
closest rows, the last of them in part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roverwx.llm.common import let, words_of
from roverwx.session import stored

#: Share of each group's rows that an estimate rests on.
CORE = 0.75
#: Covariance of the 75% of normal rows closest to the centre, in 5 dimensions, is smaller than that of all by this factor.
CORE_FACTOR = 1.41
#: Fit steps of every start, and further ones of the best.
TRIAL_STEPS, LAST_STEPS = 2, 2
#: Every group borrows this many rows' weight from all groups together, so small groups have estimates too.
BORROWED = 100.0
#: Least standard deviation of each component; smaller differences mean nothing.
LEAST_SPREAD = {"x_length": 0.5, "x_word": 0.15, "x_symbols": 0.5, "x_lines": 0.5, "x_repeats": 0.15}
#: Mahalanobis distance (squared) from which a text is rejected.
CUTOFF = 36.0
#: Distance classes per doubling.
FINENESS = 8


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its statistics; a null text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in runs of three that occur again in the text).
    """
    others = [f"`{c}`" for c in docs.columns if c != text]
    full = F.coalesce(F.col(text), F.lit(""))
    return docs.select(*others, full.alias("full"), words_of(full).alias("words")).select(
        *others, F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("full", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(F.filter(F.split("full", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that occurs more than once."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(3)]))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda o: let(F.sort_array(F.transform(
            F.filter(o, lambda run, k: run.h.eqNullSafe(F.get(o, k - 1).h) | run.h.eqNullSafe(F.get(o, k + 1).h)), lambda run: run.i)),
            lambda at: F.aggregate(F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))), F.lit(0), lambda n, more: n + more)))

    return F.when(F.size(words) < 3, 0).otherwise(
        let(runs, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))))


def vectors(statistics: DataFrame) -> DataFrame:
    """Add the components of the statistics' vector."""
    words = F.greatest("n_words", F.lit(1))
    return statistics.withColumns({
        "x_length": F.log(words), "x_word": F.log((F.col("word_chars") + 1) / words), "x_symbols": F.log(F.col("n_symbols") / words + 0.05),
        "x_lines": F.log(F.col("n_dup_lines") / words * 10 + 0.05), "x_repeats": F.sqrt(F.col("n_repeat_words") / words)})


def distance(parts: list[str]) -> Column:
    """Squared Mahalanobis distance by forward substitution with the group's Cholesky factor ``l_i_j`` and centre ``m_i``."""
    solved: list[Column] = []
    for i, name in enumerate(parts):
        known = sum((F.col(f"l_{i}_{j}") * solved[j] for j in range(i)), F.lit(0.0))
        solved.append((F.col(name) - F.col(f"m_{i}") - known) / F.col(f"l_{i}_{i}"))
    return reduce(lambda a, b: a + b, [z * z for z in solved])


def factored(sums: DataFrame, by: list[str], parts: list[str]) -> DataFrame:
    """Centre and Cholesky factor of each group and ``start`` from its count ``n``, sums ``s_i`` and products ``p_i_j``."""
    size, pairs = len(parts), [(i, j) for i in range(len(parts)) for j in range(i + 1)]
    everyone = W.partitionBy("start")
    total = F.sum("n").over(everyone)
    mean = lambda c: (F.col(c) + BORROWED * F.sum(c).over(everyone) / total) / (F.col("n") + BORROWED)
    fitted = sums.select(*by, "start", *[mean(f"s_{i}").alias(f"m_{i}") for i in range(size)], *[mean(f"p_{i}_{j}").alias(f"p_{i}_{j}") for i, j in pairs])
    for i, j in pairs:
        spread = (F.col(f"p_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}")) * CORE_FACTOR + (LEAST_SPREAD[parts[i]] ** 2 if i == j else 0.0)
        rest = spread - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        fitted = fitted.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return fitted.drop(*[f"p_{i}_{j}" for i, j in pairs])


def first_estimates(rows: DataFrame, by: list[str], parts: list[str]) -> DataFrame:
    """Three starts for each group, with medians as the centre and quartile distances as spreads.

    They differ in the correlations: none, those of all rows, and those of
    scores that level off, so that far rows weigh little.  Medians and
    quartiles are exact on values rounded to hundredths.
    """
    size, pairs = range(len(parts)), [(i, j) for i in range(len(parts)) for j in range(i + 1)]
    quarters = rows.groupBy(*by).agg(*[F.percentile(F.round(c, 2), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c) for c in parts])
    scales = stored(quarters.select(*by, *[F.col(c)[1].alias(f"m_{i}") for i, c in enumerate(parts)], *[
        F.greatest((F.col(c)[2] - F.col(c)[0]) / 1.35, F.lit(LEAST_SPREAD[c])).alias(f"w_{i}") for i, c in enumerate(parts)]), "outlier-scales")
    score = [(F.col(c) - F.col(f"m_{i}")) / F.col(f"w_{i}") for i, c in enumerate(parts)]
    kinds = {1: score, 2: [F.tanh(z) for z in score]}
    products = rows.join(scales, by).groupBy(*by).agg(F.count("*").alias("n"), *[
        F.sum(z[i] * z[j]).alias(f"c{kind}_{i}_{j}") for kind, z in kinds.items() for i, j in pairs])

    def related(kind: int, i: int, j: int) -> Column:
        if i == j or kind == 0:
            return F.lit(float(i == j))
        return F.col(f"c{kind}_{i}_{j}") / (F.sqrt(F.col(f"c{kind}_{i}_{i}") * F.col(f"c{kind}_{j}_{j}")) + 1e-9)

    known = stored(products.join(scales, by), "outlier-scales")
    starts = [known.select(*by, F.lit(kind).alias("start"), "n", *[(F.col("n") * F.col(f"m_{i}")).alias(f"s_{i}") for i in size], *[
        (F.col("n") * (F.col(f"m_{i}") * F.col(f"m_{j}") + F.col(f"w_{i}") * F.col(f"w_{j}") * related(kind, i, j))).alias(f"p_{i}_{j}")
        for i, j in pairs]) for kind in (0, *kinds)]
    return factored(reduce(DataFrame.unionByName, starts), by, parts)


def refitted(rows: DataFrame, estimates: DataFrame, by: list[str], parts: list[str]) -> DataFrame:
    """Every estimate fitted anew on the share ``CORE`` of its group's rows that lie closest to it."""
    near = rows.join(estimates, by).withColumn("ring", F.ceil(F.log2(distance(parts) + 2.0 ** -10) * FINENESS).cast("int"))
    size, own = range(len(parts)), [*by, "start"]
    rings = near.groupBy(*own, "ring").agg(
        F.count("*").alias("n"), *[F.sum(parts[i]).alias(f"s_{i}") for i in size],
        *[F.sum(F.col(parts[i]) * F.col(parts[j])).alias(f"p_{i}_{j}") for i in size for j in range(i + 1)])
    group = W.partitionBy(*own)
    inside = F.coalesce(F.sum("n").over(group.orderBy("ring").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    # All starts of a group rest on the same weight of rows, which makes their determinants comparable.
    core = rings.withColumn("share", F.least(F.lit(1.0), (CORE * F.sum("n").over(group) - inside) / F.col("n"))).filter("share > 0")
    sums = core.groupBy(*own).agg(*[F.sum(F.col(c) * F.col("share")).alias(c) for c in rings.columns if c not in (*own, "ring")])
    return stored(factored(sums, by, parts), "outlier-estimates")


def least_determinant(estimates: DataFrame, by: list[str], parts: list[str]) -> DataFrame:
    """The estimate of each group whose covariance has the least determinant; the first of equal ones."""
    size = reduce(Column.__add__, [F.log(f"l_{i}_{i}") for i in range(len(parts))])
    rest = [c for c in estimates.columns if c not in by]
    return estimates.groupBy(*by).agg(F.min_by(F.struct(*rest), F.struct(size, F.col("start"))).alias("best")).select(*by, "best.*").withColumn("start", F.lit(0))


def with_distances(rows: DataFrame, by: list[str], parts: list[str]) -> DataFrame:
    """Add ``distance`` to ``rows``, whose columns ``by`` hold no nulls."""
    estimates = stored(first_estimates(rows, by, parts), "outlier-estimates")
    for _ in range(TRIAL_STEPS):
        estimates = refitted(rows, estimates, by, parts)
    estimates = stored(least_determinant(estimates, by, parts), "outlier-estimates")
    for _ in range(LAST_STEPS):
        estimates = refitted(rows, estimates, by, parts)
    return rows.join(estimates, by).withColumn("distance", distance(parts)).drop(*[c for c in estimates.columns if c not in by])


def quality_verdicts(docs: DataFrame, key: str = "doc_id", least_words: int = 50, most_repeats: int = 50) -> DataFrame:
    """Statistics of every document, whether it fails the fixed bounds, and whether it is kept.

    ``base_failed``: fewer than ``least_words`` words, or over
    ``most_repeats`` percent of them in repeated runs.  The others are kept
    unless they are outliers among the texts of their ``lang`` and ``source``;
    a null language or source is a value of its own.  ``distance`` is null
    where the fixed bounds decide.  Repeated rows are judged separately.
    """
    tag = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(f"by_{c}")
    counted = text_statistics(docs.select(F.col(key).alias("key"), tag("lang"), tag("source"), F.col("text")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    rows = stored(vectors(counted.withColumn("base_failed", failed)), "text-statistics")
    parts, by = list(LEAST_SPREAD), ["by_lang", "by_source"]
    judged = with_distances(rows.filter("not base_failed"), by, parts).unionByName(
        rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") < CUTOFF)).alias("kept"), "distance")
