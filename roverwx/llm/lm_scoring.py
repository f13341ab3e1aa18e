"""Scoring texts with a log-bilinear language model trained on the corpus.

The vector of a word as context times the vector of a word as target, plus that
word's bias, tells how well the second follows the first.  What these values
add up to over the whole vocabulary depends on the context alone.  It is worked
out once for every word, in large matrix products spread over the tasks, so
that a normalised probability costs one small product for each token.

The most frequent words have vectors of their own.  Words too rare to be held
by every worker share vectors by their endings and are told apart by their
counts, so every text has a proper probability, unknown words included.

Training is noise-contrastive and takes every token of the training texts.  The
texts are divided into groups by a hash of each row.  In each of several rounds some
groups take steps from the same parameters, which are then averaged, so the
result does not depend on how many tasks run at a time.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from roverwx.session import stored


#: The token that ends every text; no word holds a line break.
END = b"\n"
#: Vectors that the words not held share by their endings, and numbers in a vector.
SHARED, WIDTH = 256, 24
#: Most frequent words whose counts and vectors every worker holds; the counts of all others are joined.
HELD_WORDS = 65_000
#: Held words of a small corpus, and training tokens for each word of a larger one.
FIRST_WORDS, TOKENS_A_WORD = 20_000, 1000
#: Rounds of training, about how many tokens one group has, and tokens of one step.
ROUNDS, GROUP_TOKENS, BATCH = 4, 4_000_000, 1024
#: Tokens that are scored together, context words that are normalised together, rows of the parameters that are averaged together.
SCORED_TOKENS, CONTEXTS, ROWS = 50_000, 32, 512
#: Words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, ASCII letters in lower case, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """Columns ``word`` and ``n`` over the only column of ``texts``; each task counts its words before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": [w.decode("utf-8", "replace") for w in counts], "n": pa.array(counts.values(), pa.int64())})

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch[0]:
                counts.update(tokens(text.as_py()))
                if len(counts) >= COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[Row]:
    """The words of ``counts`` above the least count that at most ``most`` words reach, most frequent first."""
    reached = F.sum("words").over(Window.orderBy(F.desc("n")))
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("reached", reached)
    least = by_count.filter(F.col("reached") <= most).agg(F.min("n")).first()[0]
    rows = counts.filter(F.col("n") >= F.lit(least)).collect() if least else []
    return sorted(rows, key=lambda r: (-r.n, r.word))


class Lexicon:
    """Numbers of the most frequent words, 0 for the end, and behind them the numbers that all other words share."""

    def __init__(self, counts: dict[bytes, int]):
        words = [END, *(w for w in counts if w != END)]
        self.numbers = {w: i for i, w in enumerate(words) if w in counts}
        self.held = len(words)
        endings = sorted(w[::-1] for w in words[1:])
        self.bounds = [endings[len(endings) * i // SHARED] for i in range(1, SHARED)] if endings else []
        self.counts = np.array([counts.get(w, 0) for w in words] + [0] * SHARED, np.float64)
        self.logs = np.log10(self.counts + 0.5)
        self.logs[self.held:] = 0.0

    def shared(self, word: bytes) -> int:
        """Which of the shared numbers, from 0, a word has that is not held."""
        return bisect_right(self.bounds, word[::-1])

    def read(self, text: str | None) -> tuple[np.ndarray, list[bytes]]:
        """The number of each token, and the words not held."""
        words = tokens(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))
        rare = np.flatnonzero(numbers < 0)
        others = [words[i] for i in rare.tolist()]
        numbers[rare] = [self.held + self.shared(w) for w in others]
        return numbers, others


def together(texts: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The texts in runs of about ``SCORED_TOKENS``."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= SCORED_TOKENS:
            yield run
            run, size = [], 0
    if run:
        yield run


def in_line(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each behind an end, and the places of their own tokens."""
    lengths = np.array([len(text) for text in texts])
    line = np.concatenate([part for text in texts for part in (np.zeros(1, np.int32), text)])
    return line, np.arange(lengths.sum(), dtype=np.int32) + np.repeat(np.arange(1, len(texts) + 1, dtype=np.int32), lengths)


class LogBilinear:
    """One row of parameters for each word as context and, behind all of these, for each word as target.

    The last number of a target is its bias, which meets a 1 in every context.
    """

    def __init__(self, shares: np.ndarray, rows: np.ndarray | None = None):
        """``shares`` of the words in all tokens, above 0."""
        self.words, self.shares = len(shares), shares
        if rows is None:
            rows = np.random.default_rng(0).normal(0, 0.3, (2 * self.words, WIDTH + 1)).astype(np.float32)
            rows[:self.words, -1], rows[self.words:, -1] = 1, np.log(shares)
        self.rows = rows

    def log_sums(self, contexts: np.ndarray) -> np.ndarray:
        """Natural logarithm of the sum that makes the probabilities of all words after each of ``contexts`` add up to 1."""
        found, targets = np.empty(len(contexts), np.float32), self.rows[self.words:].T.copy()
        for at in range(0, len(contexts), CONTEXTS):
            values = self.rows[contexts[at:at + CONTEXTS]] @ targets
            most = values.max(axis=1, keepdims=True)
            values -= most
            found[at:at + CONTEXTS] = most[:, 0] + np.log(np.exp(values, out=values).sum(axis=1))
        return found


class Scorer:
    """A trained model with the sums of all contexts."""

    def __init__(self, model: LogBilinear, log_sums: np.ndarray, within: np.ndarray):
        """``within`` is taken from the decimal logarithm of each word's probability."""
        self.model, self.log_sums, self.within = model, log_sums, within

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Decimal logarithm of each text's probability."""
        line, places = in_line(texts)
        before, word = line[places - 1], line[places]
        found = np.einsum("ij,ij->i", self.model.rows.take(before, axis=0), self.model.rows.take(self.model.words + word, axis=0))
        found = (found - self.log_sums[before]) / np.log(10) - self.within[word]
        return np.add.reduceat(found, np.cumsum([0, *(len(text) for text in texts[:-1])]))


class Trainer:
    """Noise-contrastive estimation with AdaGrad steps; the noise follows the shares of the words."""

    def __init__(self, model: LogBilinear, past: np.ndarray, seed: int, step: float = 0.3, noise: int = 32):
        self.model, self.past, self.noise, self.step = model, past, noise, step
        self.reach = np.cumsum(model.shares)
        self.log_noise = np.log(noise * model.shares).astype(np.float32)
        self.rng = np.random.default_rng(seed)

    def move(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Step the given rows of the parameters against their slopes; those of repeated rows add up."""
        order = np.argsort(rows, kind="stable")
        starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        rows, slopes = rows[order[starts]], np.add.reduceat(slopes[order], starts, axis=0)
        past = self.past[rows] + np.einsum("ij,ij->i", slopes, slopes) / np.float32(WIDTH)
        self.past[rows] = past
        self.model.rows[rows] -= slopes * (np.float32(self.step) / np.sqrt(past))[:, None]

    def learn(self, before: np.ndarray, words: np.ndarray) -> None:
        """One step: tell ``words`` from noise, given the word before each."""
        noise = np.minimum(np.searchsorted(self.reach, self.rng.random(self.noise) * self.reach[-1], "right"), self.model.words - 1)
        contexts, targets, others = (self.model.rows.take(r, axis=0) for r in (before, self.model.words + words, self.model.words + noise))
        sure = lambda values: (1 + np.tanh(values / 2)) / 2
        real = sure(np.einsum("ij,ij->i", contexts, targets) - self.log_noise[words]) - 1
        false = sure(contexts @ others.T - self.log_noise[noise])
        slopes = real[:, None] * targets + false @ others
        slopes[:, -1] = 0
        self.move(np.concatenate([before, self.model.words + words, self.model.words + noise]),
                  np.concatenate([slopes, real[:, None] * contexts, false.T @ contexts]))

    def read(self, texts: list[np.ndarray], passes: int) -> None:
        """Steps over every token of ``texts`` in random order, ``passes`` times."""
        line, places = in_line(texts)
        for _ in range(passes):
            self.rng.shuffle(places)
            for start in range(0, len(places), BATCH):
                at = places[start:start + BATCH]
                self.learn(line[at - 1], line[at])


def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of each block of rows, weighted by how much each group learned about them, and the sum of these weights; blocks come in order."""
    block, mean, weights = None, None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "rows": [np.column_stack([mean / weights, weights]).astype(np.float32).tobytes()]})

    for batch in batches:
        for number, rows in zip(batch["block"].to_pylist(), batch["rows"]):
            rows = np.frombuffer(rows.as_py(), np.float32).reshape(-1, WIDTH + 2).astype(np.float64)
            weight = rows[:, -1:] + 1e-9
            if number != block:
                if block is not None:
                    yield result()
                block, mean, weights = number, 0, 0
            mean, weights = mean + rows[:, :-1] * weight, weights + weight
    if block is not None:
        yield result()


def fit_model(texts: DataFrame, lexicon: Broadcast[Lexicon], shares: np.ndarray, total: int, steps: int) -> LogBilinear:
    """Train on all ``total`` tokens of ``texts`` (``key``, ``text``); a corpus of fewer than ``steps`` steps is read several times."""
    sc, model = texts.sparkSession.sparkContext, LogBilinear(shares)
    passes, groups = max(1, -(-steps * BATCH // max(total, 1))), -(-total // GROUP_TOKENS)
    rows, past = model.rows, np.full(len(model.rows), 100, np.float32)
    digest = F.xxhash64("key", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pa.array([lexicon.value.read(text.as_py())[0].tobytes() for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["part"], batch["digest"], numbers], ["part", "digest", "numbers"])

    def train(group: pa.Table) -> pa.Table:
        part, (old, before) = group["part"][0].as_py(), state.value
        trainer = Trainer(LogBilinear(shares, old.copy()), before.copy(), part)
        trainer.read([np.frombuffer(n.as_py(), np.int32) for n in group.sort_by("digest")["numbers"]], passes)
        learned = np.column_stack([trainer.model.rows, trainer.past - before])
        starts = range(0, len(learned), ROWS)
        return pa.table({"block": pa.array(starts, pa.int32()), "part": pa.array([part] * len(starts), pa.int32()),
                         "rows": [learned[start:start + ROWS].tobytes() for start in starts]})

    for turn in range(min(ROUNDS, groups)):
        state = sc.broadcast((rows, past))
        own = texts.select(F.pmod(digest, F.lit(groups)).cast("int").alias("part"), digest.alias("digest"), "text")
        learned = own.filter(F.col("part") % ROUNDS == turn).mapInArrow(read, "part int, digest long, numbers binary").groupBy("part").applyInArrow(
            train, "block int, part int, rows binary")
        blocks = learned.repartition("block").sortWithinPartitions("block", "part").select("block", "rows").mapInArrow(averaged, "block int, rows binary").collect()
        if blocks:
            found = np.concatenate([np.frombuffer(r.rows, np.float32).reshape(-1, WIDTH + 2) for r in sorted(blocks, key=lambda r: r.block)])
            rows, past = found[:, :-1].copy(), past + found[:, -1]
        state.unpersist()
    return LogBilinear(shares, rows)


def all_log_sums(spark: SparkSession, model: LogBilinear) -> np.ndarray:
    """``log_sums`` of every word, worked out by many tasks."""
    held, blocks = spark.sparkContext.broadcast(model), -(-model.words // (32 * CONTEXTS))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["id"].to_pylist():
                contexts = np.arange(block * 32 * CONTEXTS, min(held.value.words, (block + 1) * 32 * CONTEXTS))
                yield pa.RecordBatch.from_pydict({"id": [block], "sums": [held.value.log_sums(contexts).tobytes()]})

    rows = spark.range(0, blocks, 1, blocks).mapInArrow(sums, "id long, sums binary").collect()
    held.unpersist()
    return np.concatenate([np.frombuffer(r.sums, np.float32) for r in sorted(rows, key=lambda r: r.id)])


def scored(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", steps: int = 8000) -> DataFrame:
    """Score every text with models learned from the rows that are not ``held_out``.

    Returns the key, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` and ``score``: the decimal logarithms of the text's
    probability by smoothed word counts and by the log-bilinear model.  A null
    text is an empty one, which has just its end; a null ``held_out`` counts
    as false.  Without training texts all tokens are unknown.  ``steps`` is the
    least number of training steps; larger corpora take more.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = rows.filter("not held_out").select("key", "text")
    counts = stored(word_counts(texts.select("text")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    held_words = min(HELD_WORDS, max(FIRST_WORDS, total // TOKENS_A_WORD))
    lexicon = sc.broadcast(Lexicon({r.word.encode(): r.n for r in frequent_words(counts, held_words)}))

    @F.arrow_udf("int")
    def other(words: pa.Array) -> pa.Array:
        """The shared number of a word that is not held."""
        held = lexicon.value
        return pa.array([None if w in held.numbers else held.shared(w) for w in (x.as_py().encode() for x in words)], pa.int32())

    # The words not held share their numbers with one place each for unknown words.
    others = np.full(SHARED, 0.5)
    for r in counts.groupBy(other("word").alias("c")).agg(F.sum(F.col("n") + 0.5).alias("n")).filter("c is not null").collect():
        others[r.c] += r.n
    sizes = np.concatenate([lexicon.value.counts[:-SHARED] + 0.5, others])
    model = fit_model(texts, lexicon, sizes / sizes.sum(), total, steps)
    within = np.concatenate([np.zeros(len(sizes) - SHARED), np.log10(others)])
    scorer = sc.broadcast(Scorer(model, all_log_sums(docs.sparkSession, model), within))
    spread = float(np.log10(total + 0.5 * (distinct + 1)))

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = lexicon.value
        for batch in rows:
            for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                read = [held.read(text.as_py()) for text in part["text"]]
                lengths = [len(own) for own, _ in read]
                bases = [held.logs[own].sum() - len(own) * spread for own, _ in read]
                scores = [score for some in together([own for own, _ in read]) for score in scorer.value.scores(some)]
                rare = [[w.decode("utf-8", "replace") for w in others] for _, others in read]
                yield pa.RecordBatch.from_arrays(
                    [part["key"], part["digest"], part["held_out"], pa.array(lengths, pa.int64()), pa.array(bases, pa.float64()),
                     pa.array(scores, pa.float64()), pa.array(rare, pa.list_(pa.string()))],
                    ["key", "digest", "held_out", "n_tokens", "base_score", "score", "rare"])

    kind = rows.schema["key"].dataType.simpleString()
    parts = stored(rows.select("key", F.xxhash64("key", "text").alias("digest"), "held_out", "text").mapInArrow(
        score, f"key {kind}, digest long, held_out boolean, n_tokens long, base_score double, score double, rare array<string>"), "lm-scores")
    # Rare words add the same logarithm of their count to both scores.  Equal rows add theirs together, so the sums are shared out.
    words = parts.filter(F.size("rare") > 0).select("digest", (1 / F.size("rare")).alias("part"), F.explode("rare").alias("word"))
    rare = words.join(counts, "word", "left").groupBy("digest").agg(
        F.round(F.sum("part")).alias("rows"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
        F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).alias("unknown"))
    more, unknown = (F.coalesce(F.col(c) / F.col("rows"), F.lit(0.0)) for c in ("more", "unknown"))
    return parts.join(rare, "digest", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("n_tokens") - F.round(unknown).cast("long")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
