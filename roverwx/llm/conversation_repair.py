"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and
an assistant turn.  Turns can be kept, given another role or deleted, and
empty turns can be inserted.  A position in the conversation and the role of
the last turn written form a node, an edit leads from node to node, and the
cost of the way to the end is worked out backwards from there.

Often several ways cost the same.  Then the one whose edits, written as one
string (the audit), come first in order is taken.  To find it, the nodes are
ranked by the first edit of their best way, then by the first two, four, eight
and so on: the rank for twice the length follows from a node's own rank and
that of the node to which its pointer leads, and the pointers double with it.

A conversation's digest needs its turns one after the other, so they pass
through one task, which holds a few bytes for each of them and never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Role initials that a node can stand behind, "-" at the start, and those that may follow each.
BEHIND = "-sua"
FOLLOWING = {"-": "su", "s": "u", "u": "a", "a": "u"}
#: Where a conversation may end.
COMPLETE = "-a"
#: Roles that an edit can write, by initial.
WRITTEN = {"u": "user", "a": "assistant"}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: The edits in the order in which audits compare, after the end of a conversation.
EDITS = ".DIKR"

#: What is known of a turn, in one byte: its kind (see ``kind_of``) and three flags.
END, BLANK, DUPLICATE, SOUND = 0, 1, 2, 3
KIND, ILLEGAL, NEW_TURN, FIRST = 15, 16, 32, 64
#: Turns that are ranked together, and white space.
BLOCK = 1 << 15
SPACE = " \t\n\v\f\r"
AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Edits(NamedTuple):
    """The cheapest edits of a turn: cost of the way to the end from each node before it, above ``least``, and the first of these edits."""

    least: int
    costs: tuple[int, ...]
    letters: tuple[int, ...]
    heads: tuple[tuple[bool, ...], ...]


def kind_of(initial: Column, truncated: Column) -> Column:
    """Number of a turn that can stay, by role initial and whether its text breaks off."""
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    return F.lit(SOUND) + role * 2 + truncated.cast("int")


@cache
def cheapest(kind: int, ahead: tuple[int, ...]) -> Edits:
    """Edits of a turn of ``kind``, given the costs from each node behind it; for ``END``, edits after the last turn."""
    role, truncated = BEHIND[(kind - SOUND) // 2] if kind >= SOUND else "", (kind - SOUND) % 2 * TRUNCATED_COST
    ways: list[list[tuple[int, str, int]]] = []
    for state, last in enumerate(BEHIND):
        found = [(DELETE_COST + ahead[state], "D", state)] if kind != END else [(0, ".", state)] if last in COMPLETE else []
        if kind >= SOUND:
            found += [(truncated + ahead[BEHIND.index(r)], "K", BEHIND.index(r)) for r in FOLLOWING[last] if r == role]
            found += [(REROLE_COST + truncated + ahead[BEHIND.index(r)], "R", BEHIND.index(r)) for r in FOLLOWING[last] if r in WRITTEN]
        ways.append(found)
    best = [min((cost for cost, *_ in found), default=1 << 30) for found in ways]
    inserted = [[BEHIND.index(r) for r in FOLLOWING[last] if r in WRITTEN] for last in BEHIND]
    for _ in BEHIND:
        best = [min([best[s], *(INSERT_COST + best[t] for t in inserted[s])]) for s in range(len(BEHIND))]
    letters, heads = [], []
    for state, found in enumerate(ways):
        found = found + [(INSERT_COST + best[t], "I", t) for t in inserted[state]]
        letter = min(name for cost, name, _ in found if cost == best[state])
        letters.append(EDITS.index(letter))
        heads.append(tuple(any(way == (best[state], letter, t) for way in found) for t in range(len(BEHIND))))
    return Edits(min(best), tuple(b - min(best) for b in best), tuple(letters), tuple(heads))


def ranked(letters: np.ndarray, heads: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The node that follows each node on its first way, and the ranks of the nodes of the first turn.

    ``letters`` and ``heads`` give for each turn and node its first edit and
    the nodes to which that can lead; ``after`` ranks the nodes behind the
    last turn.
    """
    turns, states = letters.shape
    rank = np.concatenate([letters, after[None]]).astype(np.int64).ravel()
    moves = (letters != EDITS.index("I")) & (letters != 0)
    at = np.append((np.arange(turns)[:, None] + moves).ravel(), np.full(states, turns))
    to = np.concatenate([heads.reshape(-1, states), np.eye(states, dtype=bool)])
    first_at, first_to = at, to
    never = np.iinfo(np.int64).max
    while True:
        met = np.where(to, rank.reshape(-1, states)[at], never)
        least = met.min(axis=1)
        further = at[at * states + met.argmin(axis=1)]
        # Ways that agree so far may lead to several nodes; those that go on best remain.
        best = np.logical_or.reduce([(met[:, s] == least)[:, None] & to[at * states + s] for s in range(states)])
        rank = np.unique(rank * (rank.max() + 1) + least, return_inverse=True)[1]
        if (further == at).all() and (best == to).all():
            break
        at, to = further, best
    following = np.where(first_to, rank.reshape(-1, states)[first_at], never).argmin(axis=1)
    return following[:-states].reshape(turns, states), rank[:states]


def repairs(line: bytes) -> list[tuple[int, str]]:
    """Cost and audit of each conversation of ``line``, the kinds of their turns with ``END`` after each."""
    costs, choices = [], np.empty((len(line), len(BEHIND)), np.uint8)
    total, ahead, after = 0, (0,) * len(BEHIND), np.arange(len(BEHIND))
    for stop in range(len(line), 0, -BLOCK):
        start, seen, numbers = max(0, stop - BLOCK), {}, []
        for kind in reversed(line[start:stop]):
            if kind == END:
                costs.append(total + ahead[0])
                total = 0
            edits = cheapest(kind, ahead if kind else (0,) * len(BEHIND))
            total, ahead = total + edits.least, edits.costs
            numbers.append(seen.setdefault(edits, len(seen)))
        used = np.array(numbers[::-1])
        letters = np.array([e.letters for e in seen], np.uint8)[used]
        following, after = ranked(letters, np.array([e.heads for e in seen])[used], after)
        choices[start:stop] = following | letters << 2
    costs.append(total + ahead[0])
    ways, audits, at = choices.tobytes(), [], 0
    while at < len(line):
        way, audit = ways[4 * at], []
        while way >> 2:
            audit.append(EDITS[way >> 2])
            at += audit[-1] != "I"
            way = ways[4 * at + (way & 3)]
        audits.append("".join(audit))
        at += 1
    return list(zip(costs[:0:-1], audits))


def turn_bytes(turns: DataFrame) -> DataFrame:
    """``conv``, ``turn`` and what is known of each turn as a ``byte``, in order of ``turn``, ``role`` and ``digest``."""
    seen = F.row_number().over(W.partitionBy("conv", "role", "digest").orderBy("turn")) > 1
    order = W.partitionBy("conv").orderBy("turn", "role", "digest", "seen")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    flags = (F.when(~pair.isin("su", "ua", "au"), ILLEGAL).otherwise(0)
             + F.when(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)), NEW_TURN).otherwise(0)
             + F.when(F.row_number().over(order) == 1, FIRST).otherwise(0))
    kind = F.when(F.col("last") == "", BLANK).when(F.col("seen"), DUPLICATE).otherwise(kind_of(initial, ~F.col("last").isin(".", "!", "?")))
    return turns.withColumn("seen", seen).withColumn("byte", (kind + flags).cast("byte")).sortWithinPartitions(
        "conv", "turn", "role", "digest", "seen").select("conv", "turn", "byte")


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turn_bytes``: ``conv`` and the fields of ``AUDIT``."""

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        line = bytearray()
        conv, own, low, high = None, bytearray(), None, None

        def close() -> None:
            n = np.bincount(np.frombuffer(own, np.uint8), minlength=128).reshape(8, 16)
            gaps = high - low + 1 - int(n[[2, 3, 6, 7]].sum()) if low is not None else 0
            waiting.append((conv, gaps, int(n[:, BLANK].sum()), int(n[:, DUPLICATE].sum()), int(n[:, SOUND + 1::2].sum()), int(n[1::2].sum())))
            line.extend((np.frombuffer(own, np.uint8) & KIND).tobytes() + bytes([END]))

        def rows() -> pa.RecordBatch:
            found = [(*known, cost, way) for known, (cost, way) in zip(waiting, repairs(bytes(line)))]
            waiting.clear()
            line.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        names = ["conv", *(f.split()[0] for f in AUDIT.split(", "))]
        for batch in batches:
            types = [batch.schema.field("conv").type, *[pa.int64()] * 6, pa.string()]
            known = batch["byte"].to_numpy().view(np.uint8)
            starts = np.flatnonzero(known & FIRST).tolist()
            for start, stop in zip([0, *starts], [*starts, len(known)]):
                if start == stop:
                    continue
                if known[start] & FIRST:
                    if own:
                        close()
                    if len(line) >= BLOCK:
                        yield rows()
                    conv, own, low, high = batch["conv"][start].as_py(), bytearray(), None, None
                own += known[start:stop].tobytes()
                numbered = np.flatnonzero(known[start:stop] & NEW_TURN)
                if len(numbered):
                    low = batch["turn"][start + int(numbered[0])].as_py() if low is None else low
                    high = batch["turn"][start + int(numbered[-1])].as_py()
        if own:
            close()
            yield rows()

    kind = turns.schema["conv"].dataType.simpleString()
    return turns.mapInArrow(audit, f"conv {kind}, {AUDIT}")


class Written:
    """The digest of a repaired conversation, fed turn by turn."""

    def __init__(self, audit: str):
        self.audit, self.at, self.last, self.digest = audit, 0, "-", hashlib.sha256()

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.last == '-' else chr(10)}{role}:{text}".encode("utf-8", "replace"))
        self.last = role[0]

    def new_role(self) -> str:
        return next(WRITTEN[r] for r in FOLLOWING[self.last] if r in WRITTEN)

    def insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self.write(self.new_role(), "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.write(role if edit == "K" else self.new_role(), text)


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns stand in the order of their numbers, those without one first, equal
    numbers by role and then by a hash of the text.  Each turn has at most one
    fault: it is ``blank``, a ``duplicate`` of an earlier turn or
    ``truncated``, that is, without ``.``, ``!`` or ``?`` at its end.  ``gaps``
    counts missing turn numbers, ``illegal`` neighbours whose roles cannot
    follow each other.  ``audit`` has an edit for each turn (Keep, Rerole,
    Delete) and those Inserted between them; ``repaired_sha256`` covers the
    lines ``role:text`` that result.

    Null roles and texts count as one space, rows with a null ``conv_id`` form
    one conversation.  ``conversations`` may name ids that shall have a row even
    without turns, with zeros and an empty audit.
    """
    said = turns.select(F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    found = audits(turn_bytes(said.select("conv", "turn", "role", "digest", last.alias("last"))))
    fields = [f.split()[0] for f in AUDIT.split(", ")]
    named = said.select("conv") if conversations is None else conversations.select(F.col("conv_id").alias("conv"))
    # A row for the name of the conversation, one for its audit, then its turns.
    parts = [named.distinct().withColumn("part", F.lit(0)), found.select("conv", F.lit(1).alias("part"), F.struct(*fields).alias("found")), said.withColumn("part", F.lit(2))]
    stream = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    stream = stream.repartition("conv").sortWithinPartitions("conv", "part", "turn", "role", "digest").select("conv", "part", "found", "role", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, known, written = None, None, None

        def row() -> dict:
            written.insert()
            return {"conv_id": conv, **(known or nothing), "repaired_sha256": written.digest.hexdigest()}

        nothing = dict.fromkeys(fields, 0) | {"audit": ""}
        for batch in batches:
            done = []
            schema = pa.schema([("conv_id", batch.schema.field("conv").type), *[(f, pa.int64()) for f in fields[:-1]], ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for own, part, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "part", "found", "role", "text"))):
                if written is None or own != conv or part == 0:
                    if written is not None:
                        done.append(row())
                    conv, known, written = own, None, Written("")
                if part == 1:
                    known, written = audit, Written(audit["audit"])
                elif part == 2:
                    written.turn(role, text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if written is not None:
            yield pa.RecordBatch.from_pylist([row()], schema)

    kind = said.schema["conv"].dataType.simpleString()
    return stream.mapInArrow(write, f"conv_id {kind}, {AUDIT}, repaired_sha256 string")
