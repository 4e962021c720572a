"""Column expressions for text: exact Unicode comparisons, lengths and the email rule.

All of them stay inside the JVM, so they run in whole-stage code generation and never
ship rows to Python.
"""

from __future__ import annotations

import functools
import itertools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from gardien.schemas import EMAIL_PATTERN


@functools.lru_cache(maxsize=1)
def _singleton_sources() -> dict[str, tuple[str, ...]]:
    """For each canonical decomposition, the single code points that decompose to it."""
    found: dict[str, list[str]] = {}
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd != ch:
            found.setdefault(nfd, []).append(ch)
    return {key: tuple(chars) for key, chars in found.items()}


def _segment_spellings(segment: str) -> set[str]:
    """Every string whose canonical decomposition is ``segment`` (a base and at most one mark)."""
    sources = _singleton_sources()
    spellings = {segment}
    spellings.update(sources.get(segment, ()))
    if len(segment) == 2:
        bases = {segment[0], *sources.get(segment[0], ())}
        marks = {segment[1], *sources.get(segment[1], ())}
        spellings.update(b + m for b in bases for m in marks)
    else:
        spellings.update(sources.get(segment, ()))
    return spellings


@functools.lru_cache(maxsize=256)
def canonical_spellings(text: str) -> tuple[str, ...]:
    """All strings canonically equivalent to ``text``: those whose NFC form equals NFC(text).

    Supports texts whose decomposed characters carry at most one combining mark each,
    which covers the service's fixed audit messages.
    """
    nfd = unicodedata.normalize("NFD", text)
    segments: list[str] = []
    for ch in nfd:
        if unicodedata.combining(ch) and segments:
            segments[-1] += ch
        else:
            segments.append(ch)
    if any(len(seg) > 2 for seg in segments):
        raise ValueError("texts with stacked combining marks are not supported")
    options = [sorted(_segment_spellings(seg)) for seg in segments]
    return tuple(sorted("".join(parts) for parts in itertools.product(*options)))


def nfc_equals(col: Column | str, text: str) -> Column:
    """True when ``col`` equals ``text`` after NFC normalization; NULL stays NULL.

    Instead of normalizing every row, the column is compared with the finite set of
    canonically equivalent spellings of the constant, which Spark evaluates as a hash set.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*canonical_spellings(text))


def trimmed_length(col: Column | str) -> Column:
    """Length in Unicode code points after removing trailing U+0020 spaces only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(F.regexp_replace(c, r" +\z", ""))


def email_is_valid(col: Column | str) -> Column:
    """The declared email format rule over the whole string; NULL for a NULL email."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(EMAIL_PATTERN)


def is_blank(col: Column | str) -> Column:
    """NULL or the empty string (white space alone is not blank)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


# Capitals that Spark lower-cases by context or to two characters, and their simple lower case.
_SPECIAL_CASES = ("\u03a3\u0130", "\u03c3i")


def simple_lower(col: Column | str) -> Column:
    """Lower case character by character, so that the length stays and the neighbours do not matter."""
    return F.lower(F.translate(col, *_SPECIAL_CASES))
