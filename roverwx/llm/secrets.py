"""Secret scans: known credential formats and high-entropy strings in texts.

Known formats are found by pattern.  Beyond them, candidate strings, runs of
one character class, are read through a sliding window whose Shannon entropy
is kept up to date from the counts of the two characters that enter and leave;
the parts where it reaches the class's threshold are secrets unless the
candidate is on the allow-list.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Sequence
from math import log2

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of known formats, in the order in which spans of equal start are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Lower-case parts of the words of ``ASSIGN``; most texts hold none of them.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "entropy")

#: Characters of a window; a shorter string is one window.
WINDOW = 20
#: Runs that can hold a string of any character class below.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Character classes, what a string of the class must hold, and the entropy in bits that a full window of random characters exceeds.
CLASSES = (
    (re.compile(r"[0-9A-F]{16,}"), re.compile(""), 3.0),
    (re.compile(r"[a-z0-9]{16,}"), re.compile(r"(?=.*[0-9])(?=.*[a-z])"), 3.5),
    (re.compile(r"[A-Z0-9]{16,}"), re.compile(r"(?=.*[0-9])(?=.*[A-Z])"), 3.5),
    (re.compile(r"[A-Za-z0-9+/_=-]{16,}"), re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"), 3.7),
)
#: Strings that look random but are no secrets: UUIDs, paths of plain words, words with a number, and sample credentials of manuals.
ALLOWED = (r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}", r"/?([A-Za-z]+[/_-])+[A-Za-z]*[0-9]*", r"[0-9]*([A-Z]?[a-z]+|[A-Z]+)[0-9]*", r".*EXAMPLE.*")

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def random_parts(text: str, least: float) -> list[tuple[int, int]]:
    """The parts of ``text`` covered by windows whose entropy reaches ``least`` bits, or less by what a shorter window can hold less."""
    counts: dict[str, int] = {}
    window = min(WINDOW, len(text))
    share = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    total, parts = 0.0, []
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += share[n + 1] - share[n]
        if i >= window:
            gone = text[i - window]
            n = counts[gone]
            counts[gone] = n - 1
            total += share[n - 1] - share[n]
        if i >= window - 1 and log2(WINDOW) - total / window >= least:
            start = i - window + 1
            if parts and start <= parts[-1][1]:
                parts[-1] = (parts[-1][0], i + 1)
            else:
                parts.append((start, i + 1))
    return parts


def secrets_in(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, end exclusive) of every secret, by start and then kind."""
    lower = text.lower()
    known = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if any(h in lower for h in ASSIGN_HINTS) else []
    known += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    known += [("hex", *m.span()) for run in runs for m in HEX.finditer(text, *run)]
    added: list[tuple[int, int]] = []
    covered: list[tuple[int, int]] = []
    for _, a, b in sorted(known, key=lambda s: s[1]):
        if not covered or a >= covered[-1][1]:
            covered.append((a, b))
        elif b > covered[-1][1]:
            covered[-1] = (covered[-1][0], b)
    for run in runs:
        if allowed.fullmatch(text, *run):
            continue
        # Only what known formats leave of a candidate is measured.
        parts, at, i = [], run[0], bisect_left(covered, run[0], key=lambda span: span[1])
        while i < len(covered) and covered[i][0] < run[1]:
            parts.append((at, covered[i][0]))
            at, i = covered[i][1], i + 1
        parts.append((at, run[1]))
        found = [
            (m.start() + start, m.start() + end) for strings, holds, least in CLASSES for part in parts for m in strings.finditer(text, *part)
            if holds.match(m[0]) and not allowed.fullmatch(m[0]) for start, end in random_parts(m[0], least)]
        for start, end in sorted(found):
            if added and start < added[-1][1]:
                added[-1] = (added[-1][0], max(end, added[-1][1]))
            else:
                added.append((start, end))
    return sorted(known + [("entropy", *span) for span in added], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """All secrets of a text as an array of ``kind``, ``start`` and ``end``; none for a null text.

    Spans of known formats are always reported, those found by entropy only
    outside them and unless the whole candidate string matches a pattern of
    ``allowed``.
    """
    pattern = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        permitted = re.compile(pattern)
        found = [secrets_in(t.as_py() or "", permitted) for t in texts]
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found], SPANS)

    return scan(text)
