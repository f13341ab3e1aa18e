"""Quality classifier: ordinal cumulative-link regression on graded ratings.

A text is the set of its hashed features: lower-cased words, word shapes such
as ``Aa*`` and how often words and lines repeat.  All grades share one weight
per feature and differ only in their thresholds:

    P(grade > k) = sigmoid(sum of weights - threshold k)

which gives every text an expected grade and the probability of the top grade.
Weights are at most 0, so features can only count as faults: a short or unusual
text without known faults scores as well as any.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roverwx.llm.common import whole_row, with_results

HASHES = 1 << 18
#: Upper case to A, digits to 0, lower case and everything beyond ASCII to a.
SHAPES = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if 97 <= b <= 122 or b > 127 else b for b in range(256))
RUN = re.compile(rb"(.)\1+")
#: Words whose features a worker keeps at a time.
REMEMBERED = 200_000


def word_features(word: bytes) -> tuple[int, int]:
    """The hashed lower-cased word and the hashed shape of the word."""
    shape = RUN.sub(rb"\1", word.translate(SHAPES))
    return zlib.crc32(word.lower()) % HASHES, zlib.crc32(b"shape " + shape) % HASHES


def repeat_features(text: str, words: list[bytes]) -> set[int]:
    """One feature for each doubling of the words that repeat the word before, and of the repeated lines."""
    again = sum(map(bytes.__eq__, words, words[1:]))
    lines = [line for line in text.split("\n") if line.strip()]
    found = {zlib.crc32(b"again %d" % k) % HASHES for k in range(again.bit_length())}
    return found | {zlib.crc32(b"lines %d" % k) % HASHES for k in range((len(lines) - len(set(lines))).bit_length())}


def text_features(text: str | None, known: dict[bytes, tuple[int, ...]], used: np.ndarray | None = None) -> set[int]:
    """The features of a text, or those of them that ``used`` marks; ``known`` remembers words between texts."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    found = repeat_features(text, words)
    for word in set(words):
        features = known.get(word)
        if features is None:
            if len(known) >= REMEMBERED:
                known.clear()
            features = known[word] = tuple(f for f in word_features(word) if used is None or used[f])
        found.update(features)
    return found if used is None else {f for f in found if used[f]}


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, top: int, evidence: float = 4.5,
                epochs: int = 40, step: float = 0.5, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights (``HASHES`` of them) and ``top`` thresholds by stochastic gradient steps on the likelihood.

    A weight stays 0 unless its score test against "no effect" reaches
    ``evidence`` standard errors, which keeps rare words from learning labels
    by heart.
    """
    weights, thresholds = np.zeros(HASHES), np.linspace(-2.0, -1.0, top)
    if not len(features):
        return weights, thresholds
    lengths = np.array([len(f) for f in features])
    flat = np.concatenate(features).astype(np.int64)
    seen = np.bincount(flat, minlength=HASHES)
    pull = np.bincount(flat, np.repeat(grades - grades.mean(), lengths), minlength=HASHES)
    tested = -pull / np.sqrt(np.maximum(seen, 1)) / max(grades.std(), 1e-9) >= evidence
    features = [f[tested[f]] for f in features]
    rng, n = np.random.default_rng(0), len(features)
    past, past_t = np.full(HASHES, 1e-8), np.full(top, 1e-8)
    for _ in range(epochs):
        order = rng.permutation(n)
        for rows in (order[i:i + 64] for i in range(0, n, 64)):
            own = np.concatenate([features[i] for i in rows]).astype(np.int64)
            of = np.repeat(np.arange(len(rows)), [len(features[i]) for i in rows])
            score = np.bincount(of, weights[own], minlength=len(rows))
            above = 1 / (1 + np.exp(thresholds - score[:, None]))
            edge = np.ones((len(rows), 1))
            reach, slope = np.hstack([edge, above, 0 * edge]), np.hstack([0 * edge, above * (1 - above), 0 * edge])
            at, grade = np.arange(len(rows)), grades[rows]
            p = np.maximum(reach[at, grade] - reach[at, grade + 1], 1e-9)
            lower, upper = slope[at, grade] / p, slope[at, grade + 1] / p
            used = np.unique(own)
            g = np.bincount(own, (upper - lower)[of], minlength=HASHES)[used] / len(rows) + ridge * weights[used]
            past[used] += g * g
            weights[used] = np.minimum(weights[used] - step * g / np.sqrt(past[used]), 0)
            g = (np.bincount(grade, lower, minlength=top + 1)[1:] - np.bincount(grade, upper, minlength=top + 1)[:-1]) / len(rows)
            past_t += g * g
            thresholds = np.sort(thresholds - step * g / np.sqrt(past_t))
    return weights, thresholds


class QualityModel:
    """Fitted weights and thresholds, applied to a text column on the executors."""

    def __init__(self, weights: dict[int, float], thresholds: list[float]):
        self.weights, self.thresholds = weights, thresholds

    def above(self, text: Column) -> Column:
        """Array of P(grade > k) for each threshold k; a null text scores as an empty one."""
        weights, thresholds = self.weights, np.array(self.thresholds)
        used = np.zeros(HASHES, bool)
        used[list(weights)] = True
        known: dict[bytes, tuple[int, ...]] = {}

        @F.arrow_udf("array<double>")
        def score(texts: pa.Array) -> pa.Array:
            sums = np.array([sum(map(weights.__getitem__, text_features(t.as_py(), known, used))) for t in texts])
            return pa.array(list(1 / (1 + np.exp(thresholds - sums.reshape(-1, 1)))), pa.list_(pa.float64()))

        return score(text)

    @property
    def faultless(self) -> float:
        """Probability of the top grade for a text without any known fault."""
        return float(1 / (1 + np.exp(self.thresholds[-1])))


def fit_quality(docs: DataFrame, ratings: DataFrame, top: int, sample_rows: int = 20_000, key: str = "doc_id") -> QualityModel:
    """Fit on at most ``sample_rows`` rated documents, chosen by the hash of their key.

    ``ratings`` has the key and ``grade``, 0 to ``top``; rows without either are
    not used.  One task fits the model on the hashed sample and returns the
    weights that are not 0.  Without any rating, no text has faults.
    """
    rated = ratings.filter(F.col(key).isNotNull() & F.col("grade").isNotNull()).select(key, F.col("grade").cast("int").alias("grade"))
    sample = rated.orderBy(F.xxhash64(key), "grade").limit(sample_rows)
    known: dict[bytes, tuple[int, ...]] = {}

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(text_features(t.as_py(), known)) for t in texts], pa.list_(pa.int32()))

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("dice", "ascending"), ("grade", "ascending")])
        features = [np.asarray(f.values) for f in rows["features"].combine_chunks()] if rows.num_rows else []
        weights, thresholds = fit_ordinal(features, rows["grade"].to_numpy(), top)
        some = np.flatnonzero(weights)
        return pa.table({"feature": pa.array(np.concatenate([some, -1 - np.arange(top)]), pa.int32()),
                         "value": np.concatenate([weights[some], thresholds])})

    # The sample has at most ``sample_rows`` rows of two numbers, whatever the size of the corpus.
    found = (
        docs.select(key, "text").join(F.broadcast(sample), key)
        .select(F.lit(0).alias("model"), F.xxhash64(key).alias("dice"), "grade", hashed("text").alias("features"))
        .groupBy("model").applyInArrow(fit, "feature int, value double").collect())
    values = {r.feature: r.value for r in found}
    thresholds = [values.pop(-1 - k, -1.0 + k) for k in range(top)]
    return QualityModel(values, thresholds)


def graded(docs: DataFrame, model: QualityModel, least_tail: float = 0.8) -> DataFrame:
    """Add ``expected_grade``, ``top_grade_probability`` and ``kept`` to ``docs``.

    A document is kept if its probability of the top grade is at least
    ``least_tail`` times that of a text without faults.  Input columns of
    these names are replaced.
    """
    rows = docs.select(whole_row(docs).alias("row"), model.above(F.col("text")).alias("above"))
    found = rows.select(
        "row", F.aggregate("above", F.lit(0.0), lambda total, p: total + p).alias("expected_grade"), F.element_at("above", -1).alias("top_grade_probability"),
    ).withColumn("kept", F.col("top_grade_probability") >= least_tail * model.faultless)
    return with_results(found, "row", ["expected_grade", "top_grade_probability", "kept"])
