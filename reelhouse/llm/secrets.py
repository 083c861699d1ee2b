"""Finding credentials in texts, by their form and by their randomness.

Known forms (assignments to a password-like name, access key ids, long hexadecimal
runs) are found by patterns.  Other candidate strings, unbroken runs of hexadecimal
or of token characters, are scanned with a sliding window whose Shannon entropy is
kept up to date by counting only the character that enters and the one that leaves.
Windows above the character class's threshold are joined to spans.  What known forms
cover is taken out of a span; the rest of it stays, unless it is plain words or numbers.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known forms: kind, pattern, the group that must have a least length, that length.
FORMS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
WINDOW = 20


class CharacterClass(NamedTuple):
    kind: str
    run: re.Pattern
    bits: float  # least entropy per character of a window that counts as random


#: Prose, names and paths stay under these; random strings of the class lie above.
CLASSES = (
    CharacterClass("random_hex", re.compile(r"(?<![A-Za-z0-9])[0-9A-Fa-f]{%d,}(?![A-Za-z0-9])" % WINDOW), 3.0),
    CharacterClass("random_token", re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW), 3.8),
)
#: Strings that look random but aren't secret: UUIDs, alphabets, documented examples.  What stands around them is scanned.
ALLOWED = (
    re.compile(r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])"),
    re.compile(r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"),
    re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9]*(?:EXAMPLE|example|0123456789|abcdefghij|ABCDEFGHIJ)[A-Za-z0-9]*"),
)
#: The letters that often follow each letter in words of European languages.
FOLLOWERS = {
    "a": "bcdfghiklmnprstuvwyz", "b": "aeilorsuy", "c": "aehiklortuy", "d": "aeiorsuy", "e": "abcdefghilmnoprstuvwxyz",
    "f": "aefilortu", "g": "aeghilnorstu", "h": "aeilmnortuw", "i": "abcdefglmnoprstvz", "j": "aeou", "k": "aeilnost",
    "l": "adeilostuy", "m": "abeimopu", "n": "acdefgiknostuy", "o": "bcdfgiklmnoprstuvw", "p": "aehiloprstu", "q": "u",
    "r": "abcdegiklmnorstuvy", "s": "acehiklmopstuw", "t": "aehiorstuyz", "u": "bcdefgilmnprst", "v": "aeioru",
    "w": "aehior", "x": "aceipt", "y": "aeos", "z": "aeiotu",
}
KINDS = (*(form[0] for form in FORMS), *(c.kind for c in CLASSES))


class Span(NamedTuple):
    start: int  # code points
    kind: int  # place in KINDS
    end: int  # exclusive


def random_windows(run: str, bits: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Joined windows of ``run`` whose characters have an entropy of at least ``bits``."""
    counts: dict[str, int] = {}
    # Entropy = log2(window) - sum(n * log2(n)) / window, so that sum is all that has to be kept.
    weight = [n * log2(n) if n else 0.0 for n in range(window + 2)]
    most = (log2(window) - bits) * window + 1e-9
    total, start, end = 0.0, 0, 0
    for i, new in enumerate(run):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += weight[n + 1] - weight[n]
        if i >= window:
            old = run[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += weight[n - 1] - weight[n]
        if i >= window - 1 and total <= most:
            if end and i - window + 1 > end:
                yield start, end
                end = 0
            if not end:
                start = i - window + 1
            end = i + 1
    if end:
        yield start, end


def is_plain(part: str) -> bool:
    """Whether a string is made of numbers or of words: at most a third of its letters follow one that they rarely follow."""
    if re.fullmatch(r"[0-9+/_=-]+", part):
        return True
    if not re.fullmatch(r"[A-Za-z+/_=-]+", part):
        return False
    letters = part.lower()
    pairs = [(a, b) for a, b in zip(letters, letters[1:]) if a in FOLLOWERS and b in FOLLOWERS]
    return 3 * sum(b not in FOLLOWERS[a] for a, b in pairs) <= len(pairs)


def _joined(spans: list[Span]) -> list[tuple[int, int]]:
    """Where spans lie, as ordered intervals that don't overlap."""
    joined: list[tuple[int, int]] = []
    for start, _, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _outside(start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of an interval that ordered intervals, none overlapping, leave uncovered."""
    i = max(bisect_right(known, (start,)) - 1, 0)
    while start < end:
        while i < len(known) and known[i][1] <= start:
            i += 1
        first, last = known[i] if i < len(known) else (end, end)
        if start < first:
            yield start, min(first, end)
        start, i = last, i + 1


def find_secrets(text: str | None, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[Span]:
    """Every span by start and then kind; an empty list for a null or empty text."""
    found: list[Span] = []
    if not text:
        return found
    for k, (_, pattern, group, least) in enumerate(FORMS):
        found += [Span(m.start(), k, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = _joined(found)
    taken: set[tuple[int, int]] = set()
    for k, (_, pattern, bits) in enumerate(CLASSES, len(FORMS)):
        for m in pattern.finditer(text):
            harmless = _joined([Span(h.start(), k, h.end()) for a in allowed for h in a.finditer(m[0])])
            for first, last in _outside(0, len(m[0]), harmless):
                for start, end in random_windows(m[0][first:last], bits):
                    at = m.start() + first
                    for part in _outside(at + start, at + end, known):
                        if part not in taken and not is_plain(text[slice(*part)]):
                            taken.add(part)
                            found.append(Span(part[0], k, part[1]))
    return sorted(found)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each secret, or overlapping group of them, replaced by ``mark``."""
    if not text:
        return text
    parts, at = [], 0
    for start, end in _joined(find_secrets(text)):
        parts += [text[at:start], mark]
        at = end
    return "".join([*parts, text[at:]])


def secrets_in(text: Column) -> Column:
    """An array of (kind, start, end) per text, in code points, end exclusive; empty for a null text."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[(KINDS[k], start, end) for start, k, end in find_secrets(t)] for t in texts])

    return scan.asNondeterministic()(text)  # keeps Spark from scanning twice


def redacted(text: Column) -> Column:
    """The text without its secrets; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return clean(text)
