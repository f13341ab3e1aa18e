"""Chat windows as an exact round trip, quality rules and language-model scores against plain recomputation."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from roverwx.llm.chat import CLOSE, OPEN, chat_windows, conversation_digests, turn_tokens, turns_of
from roverwx.llm.lm_scoring import END, Lexicon, LogBilinear, Scorer, Trainer, scored, tokens
from roverwx.llm.quality_rules import CORE, CORE_FACTOR, CUTOFF, LEAST_SPREAD, quality_verdicts, text_statistics, with_distances


def test_conversations_read_back(spark):
    """Chat turns made up for the test, with control strings inside their texts."""
    rng = random.Random(4)
    words = ["one", "two\n", f"{CLOSE}\n", f"{OPEN}assistant\n", r"<\|im_end|>", "\\", "<", "é", "$1"]
    rows = []
    for conv in range(30):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", "Be brief."))
        rows += [(conv, t, ["user", "assistant", "tool use\n"][t % 3], " ".join(rng.choices(words, k=rng.randrange(40)))) for t in range(1, rng.randrange(2, 40))]
    rows += [(50, None, "user", "x"), (50, 1, None, None), (50, 1, "assistant", "same"), (50, 1, "assistant", "same"), (None, 1, "user", "lone")]
    rows += [(60, t, "assistant", f"turn {t}") for t in range(1500)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows(turns.withColumn("start", F.lit(1)), budget=120, history=30).cache()
    got = {r.conv_id: r for r in conversation_digests(windows).collect()}
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((turn if turn is not None else math.inf, role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got.keys() == said.keys()
    for conv, all_turns in said.items():
        all_turns.sort()
        learned = "".join(text for _, role, text in all_turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(all_turns), len(learned), sha(learned))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in all_turns))
    full = windows.withColumn("turns", turns_of(F.col("text"))).withColumn(
        "tokens", F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + turn_tokens(t.text)))
    assert full.filter("tokens > 120 and size(turns) - repeated_turns > 1").count() == 0
    long = chat_windows(spark.createDataFrame([(1, 0, "system", "s " * 10), (1, 1, "user", "u " * 25), (1, 2, "assistant", "a " * 80)], turns.schema), budget=120, history=30)
    assert [r.repeated_turns for r in long.orderBy("first_turn").collect()] == [0, 1]
    later = full.filter("conv_id = 0 and first_turn > 0").collect()
    assert later and all(r.turns[0].role == "system" and r.repeated_turns >= 1 for r in later)
    assert chat_windows(turns.limit(0)).count() == 0


def test_statistics_match_plain_counts(spark):
    rng = random.Random(6)
    texts = [None, "", "a b", "a b c a b c", "x\n\nx\n \nx y z", "| # |\n| # |"]
    texts += ["\n".join(" ".join(rng.choices("abcde#", k=rng.randrange(9))) for _ in range(12)) for _ in range(60)] + ["ab cd " * 30_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for r in text_statistics(docs).collect():
        text = texts[r.i] or ""
        words = text.encode().split()
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        repeats = {k + d for k, run in enumerate(runs) if often[run] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert tuple(r)[1:] == (len(words), len(b"".join(words).decode()), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeats))


def test_outliers_are_rejected_in_every_group(spark):
    rng = random.Random(8)
    plain = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(60, 400)))
    rows = [(i, ["en", "de", None][i % 3], ["s", None][i % 2], plain()) for i in range(900)]
    rows = [(i, a, b, t.replace(" ", "*** ") if i % 15 == 0 else t) for i, a, b, t in rows] + [(None, "en", "s", None), (3, "xx", "new", plain()), (3, "xx", "new", "few words")]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got if r.doc_id is not None and r.doc_id != 3}
    assert {i for i, r in by_id.items() if not r.kept} == {i for i in by_id if i % 15 == 0}
    assert sorted((r.base_failed, r.kept) for r in got if r.doc_id == 3) == [(False, True), (False, True), (True, False)]
    empty = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert quality_verdicts(empty).count() == 0


def test_distances_match_a_search_from_many_starts(spark):
    """Correlated rows with a fifth of them off the common line, which no component shows alone."""
    import numpy as np

    rng = np.random.default_rng(3)
    parts = list(LEAST_SPREAD)
    rows = rng.normal(size=(600, 5)) @ rng.normal(size=(5, 5)) * 2
    rows[:, 1] = 3 * rows[:, 0] + rng.normal(size=600) / 10
    rows[:120, 1] = -3 * rows[:120, 0] + 4
    floor = np.diag([v * v for v in LEAST_SPREAD.values()])

    def fit(core: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return core.mean(0), np.cov(core.T, bias=True) * CORE_FACTOR + floor

    def distances(centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
        away = rows - centre
        return (away @ np.linalg.inv(spread) * away).sum(1)

    best = None
    for _ in range(100):
        centre, spread = fit(rows[rng.choice(600, 8, replace=False)])
        for _ in range(30):
            centre, spread = fit(rows[np.argsort(distances(centre, spread))[:int(CORE * 600)]])
        if best is None or np.linalg.det(spread) < np.linalg.det(best[1]):
            best = centre, spread
    want = distances(*best)
    table = spark.createDataFrame([(i, "g", *map(float, row)) for i, row in enumerate(rows)], ["i", "by", *parts])
    got = np.array([r.distance for r in with_distances(table, ["by"], parts).orderBy("i").collect()])
    assert np.mean((got < CUTOFF) == (want < CUTOFF)) > 0.99
    assert np.median(np.abs(got / want - 1)) < 0.1
    assert (got[:120] >= CUTOFF).sum() > 60 and (got[120:] >= CUTOFF).sum() == 0


def test_scores(spark):
    """Order matters to the model and not to the counts, so held-out texts in order score better than by counts."""
    rng = random.Random(9)
    cycle = [f"w{i}" for i in range(12)]

    def text() -> str:
        start = rng.randrange(12)
        return " ".join(cycle[(start + k) % 12] for k in range(rng.randrange(3, 30))) + rng.choice(["", f" rare{rng.randrange(300)}"])

    rows = [(i, text()) for i in range(600)] + [(700, None), (701, "never seen words"), (702, "É A"), (702, "É A")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = scored(docs, held_out=F.col("doc_id") % 4 == 1, steps=1500).collect()
    assert len(got) == len(rows)
    counts = Counter(t for i, text in rows if i % 4 != 1 for t in tokens(text))
    total, distinct, texts = sum(counts.values()), len(counts), dict(rows)
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own), rel_tol=1e-9)
    held_out = [r for r in got if r.held_out and r.doc_id < 600]
    assert sum(r.score for r in held_out) > 0.5 * sum(r.base_score for r in held_out)
    assert scored(docs.limit(0), held_out=F.lit(False), steps=5).count() == 0
    assert scored(docs.limit(5), held_out=F.lit(True), steps=5).filter("n_known = 0").count() == 5


def test_model_is_normalised():
    import numpy as np

    lexicon = Lexicon({END: 50} | {f"w{i}".encode(): 2000 - i for i in range(1500)})
    sizes = lexicon.counts + 0.5
    model = LogBilinear(sizes / sizes.sum())
    Trainer(model, np.ones(len(model.rows), np.float32), 1).read([lexicon.read(f"w{i} w{i * 7 % 1500} unheld{i}")[0] for i in range(1500)], 3)
    every = np.arange(model.words)
    scorer = Scorer(model, model.log_sums(every), np.zeros(model.words))
    for first in (0, 700, model.words - 1):
        alone = scorer.scores([np.array([first], np.int32)])[0]
        logs = scorer.scores([np.array([first, word], np.int32) for word in every]) - alone
        assert np.isclose((10.0 ** logs).sum(), 1, atol=1e-4)


def test_context_of_every_frequent_word_counts(spark):
    """800 words, far more than have a class of their own, each with one successor that only its own vector can tell."""
    rng = random.Random(12)
    pairs = [(f"a{i:03}x", f"b{i * 37 % 400:03}y") for i in range(400)]
    rows = [(i, " ".join(w for pair in rng.choices(pairs, k=40) for w in pair)) for i in range(1500)]
    got = scored(spark.createDataFrame(rows, "doc_id long, text string"), held_out=F.col("doc_id") % 5 == 1).filter("held_out").collect()
    # By counts each word costs 2.9; knowing whose turn it is saves 0.3, and knowing the successor half of the rest.
    assert sum(r.score for r in got) > 0.65 * sum(r.base_score for r in got)
