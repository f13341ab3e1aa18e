"""Repairs of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from pyspark.sql import functions as F

from roverwx.llm import conversation_repair
from roverwx.llm.conversation_repair import END, SOUND, repaired_conversations, repairs

WANTED = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def best_repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, tuple[str, ...]]:
    """Cost, audit and lines of the cheapest repair of (fault, role, text), by trying every edit."""

    @cache
    def rest(at: int, last: str, inserted: int) -> tuple[int, str, tuple[str, ...]]:
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        if inserted < 3:
            ways += [(c + 2, "I" + w, (f"{ROLES[r]}:", *t)) for r in WANTED[last] if r in ROLES for c, w, t in [rest(at, r, inserted + 1)]]
        if at < len(turns):
            fault, role, text = turns[at]
            c, w, t = rest(at + 1, last, 0)
            ways.append((c + 3, "D" + w, t))
            for r in WANTED[last] if fault not in ("blank", "duplicate") else "":
                c, w, t = rest(at + 1, r, 0)
                cut = fault == "truncated"
                ways += [(c + cut, "K" + w, (f"{role}:{text}", *t))] if role[:1] == r else []
                ways += [(c + cut + 2, "R" + w, (f"{ROLES[r]}:{text}", *t))] if r in ROLES else []
        return min(ways, default=(10**6, "", ()))

    return rest(0, "", 0)


def faults(turns: list[tuple[int | None, str, str]]) -> list[tuple[str, str, str]]:
    seen, found = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        found.append(("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated", role, text))
        seen.add((role, text))
    return found


def test_repairs_match_a_search_through_all_edits(spark):
    """Conversations made up for the test, with all faults."""
    rng = random.Random(11)
    rows, said = [], {}
    for conv in range(400):
        turns = sorted({rng.randrange(12): None for _ in range(rng.randrange(1, 9))})
        own = [(t, rng.choice(["user", "assistant", "system", "tool", "user", "assistant", " "]), rng.choice(["One.", "Two!", "cut", "", " \n", "é?", "x.  ", "Three."])) for t in turns]
        own = [row for row in own for _ in range(1 + (rng.random() < 0.1))]
        said[conv] = own
        rows += [(conv, *row) for row in own]
    said[1000] = [(None, " ", " "), (5, "user", "Hi."), (9, "assistant", "Yes.")]
    rows += [(1000, None, None, None), (1000, 9, "assistant", "Yes."), (1000, 5, "user", "Hi."), (None, None, "user", "Lone.")]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("digest", F.lit(1))
    ids = spark.createDataFrame([(c,) for c in [*said, None, 2000, 2000]], "conv_id long")
    got = {r.conv_id: r for r in repaired_conversations(frame, ids).collect()}
    assert got.keys() == said.keys() | {None, 2000}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2000])[1:] == (0, 0, 0, 0, 0, 0, "", empty) and (got[None].cost, got[None].audit) == (2, "KI")
    for conv, own in said.items():
        r, marked = got[conv], faults(own)
        cost, audit, lines = best_repair(marked)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), own
        count = lambda fault: sum(f == fault for f, *_ in marked)
        numbers = {t for t, *_ in own if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (
            max(numbers) - min(numbers) + 1 - len(numbers), count("blank"), count("duplicate"), count("truncated"), illegal)
    assert repaired_conversations(frame.limit(0)).count() == 0


def test_long_conversations_are_ranked_in_parts(monkeypatch):
    rng = random.Random(2)
    line = b"".join(bytes(rng.choices(range(1, SOUND + 8), k=rng.randrange(200))) + bytes([END]) for _ in range(20))
    whole = repairs(line)
    assert len(whole) == 20
    for size in (7, 64, 301):
        monkeypatch.setattr(conversation_repair, "BLOCK", size)
        assert repairs(line) == whole
