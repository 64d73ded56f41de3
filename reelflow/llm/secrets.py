"""Secrets in texts: fixed patterns, and values that are costly to guess.

Three patterns find assignments, access keys and long hex strings. Other
values in a credential context ("pwd: …", "passphrase is …") are judged by how
many guesses they withstand: dynamic programming splits the value into the
cheapest sequence of common words, dates, repeats, keyboard walks and
brute-force spans, and only values above a cost count as secrets. An assigned
value that goes on after the characters of its pattern is also reported whole.

Defined results for odd input: null and empty texts have no secrets; spans are
code points, end exclusive; ties in start go by kind in the order assign,
access, hex, guess.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST_ASSIGNED, SHORTEST_ACCESS = 8, 16
#: Texts without any of these have no assignment.
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")

CONTEXT = re.compile(r"""(?ai:\b(?:pwd|pass(?:word|wd|phrase|code)?|secret|token|api[_ -]?key|private[_ -]?key|credentials?|login|pin))["']?"""
                     r"""(?:\x20*[:=]\x20*|\x20(?:is|ist|est|es)\x20)["']?([^\s"'<>,;]{6,})""")
#: What an assigned value can go on with after the characters of its pattern.
VALUE_REST = re.compile(r"""[^\s"'<>,;]+""")
CONTEXT_HINTS = ("pwd", "pass", "secret", "token", "key", "credential", "login", "pin")
#: log10 of the guesses from which a value counts as a secret.
LEAST_GUESSES = 8.0
#: Longer values are judged by overlapping parts of this length; a value costs at least what its parts do.
JUDGED_LENGTH = 128

#: Common parts of passwords, most frequent first.
COMMON_PARTS = ("password", "admin", "welcome", "letmein", "login", "secret", "qwerty", "dragon", "monkey", "master",
                "sunshine", "princess", "football", "shadow", "summer", "winter", "spring", "autumn", "hello",
                "test", "user", "root", "love", "changeme", "default", "example", "your", "here", "the", "token")
KEYBOARD_ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "azertyuiop", "qwertzuiop")
WALKS = frozenset(row[i:j] for base in KEYBOARD_ROWS for row in (base, base[::-1])
                  for i in range(len(row)) for j in range(i + 3, len(row) + 1))
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
LETTER_OF_DIGIT = str.maketrans("013457@$", "oieastas")


def brute_force(value: str) -> float:
    """log10 of the values of the same length and kinds of characters."""
    kinds = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10))
    size = sum(n for is_kind, n in kinds if any(map(is_kind, value)))
    size += 33 * any(not c.isalnum() for c in value) + 100 * any(ord(c) > 127 for c in value)
    return len(value) * math.log10(max(2, size))


def known_parts(value: str) -> Iterator[tuple[int, int, float]]:
    """Spans of ``value`` that a guesser tries early: (start, end, log10 guesses)."""
    lowered = value.lower()
    plain = lowered.translate(LETTER_OF_DIGIT)
    for rank, word in enumerate(COMMON_PARTS, 1):
        start = plain.find(word)
        while start >= 0:
            end = start + len(word)
            changed = value[start:end] != lowered[start:end] or plain[start:end] != lowered[start:end]
            yield start, end, math.log10(10 * rank) + changed
            start = plain.find(word, start + 1)
    for start in range(len(value)):
        if date := DATE.match(value, start):
            yield start, date.end(), math.log10(365 * 120)
        if repeat := REPEAT.match(value, start):
            unit = repeat[1]
            inner = brute_force(unit) if len(unit) < 3 else guess_cost(unit)
            yield start, repeat.end(), inner + math.log10(len(repeat[0]) / len(unit))
        for end in range(min(len(value), start + 26), start + 2, -1):
            if lowered[start:end] in WALKS:
                yield start, end, math.log10(len(KEYBOARD_ROWS) * 26 * (end - start))
                break


def guess_cost(value: str) -> float:
    """log10 of the guesses for the cheapest split of ``value`` into known and brute-force parts."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in known_parts(value):
        ending.setdefault(end, []).append((start, cost))
    each = brute_force(value) / max(1, len(value))
    best = [0.0] * (len(value) + 1)
    for end in range(1, len(value) + 1):
        best[end] = min([best[end - 1] + each, *(best[start] + cost + 0.3 for start, cost in ending.get(end, ()))])
    return best[-1]


def is_costly(value: str) -> bool:
    """Whether ``value``, or a part of a long one, withstands enough guesses to be a secret."""
    starts = range(0, max(1, len(value) - JUDGED_LENGTH // 2), JUDGED_LENGTH // 2)
    return any(guess_cost(value[start:start + JUDGED_LENGTH]) >= LEAST_GUESSES for start in starts)


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Spans (start, number of the kind, end) of ``text``, in order."""
    text = text or ""
    lowered = text.lower()
    spans = []
    if any(hint in lowered for hint in ASSIGN_HINTS):
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= SHORTEST_ASSIGNED:
                spans.append((m.start(), 0, m.end()))
                if rest := VALUE_REST.match(text, m.end()):
                    spans.append((m.start(1), 3, rest.end()))
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(hint in lowered for hint in CONTEXT_HINTS):
        for m in CONTEXT.finditer(text):
            covered = any(start <= m.start(1) and m.end(1) <= end for start, _, end in spans)
            known = any(start < m.end(1) and m.start(1) < end for start, _, end in spans)
            if not covered and (known or any(map(str.isdigit, m[1])) and is_costly(m[1])):
                spans.append((m.start(1), 3, m.end(1)))
    return sorted(spans)


def secret_spans(text: Column) -> Column:
    """The secrets of ``text``: an array of (kind, start, end)."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [{"kind": KINDS[kind], "start": start, "end": end}
                                    for start, kind, end in find_secrets(x)])

    return found(text)


def redact(text: str | None) -> str | None:
    """``text`` with every secret replaced by ``[SECRET]``; overlapping ones share one."""
    if text is None:
        return None
    out, done, covered = [], 0, 0
    for start, _, end in find_secrets(text):
        if start >= covered:
            out += [text[done:start], "[SECRET]"]
        done = covered = max(covered, end)
    return "".join([*out, text[done:]])


def redacted(text: Column) -> Column:
    """``text`` without its secrets."""
    return F.pandas_udf(lambda texts: texts.map(redact), "string")(text)
