"""Labels that differ in Unicode form, accents, case or outer white space, compared inside the JVM.

Labels written by different producers may use decomposed accents (e + U+0301) or
compatibility-free singletons (U+0341) instead of precomposed letters. Knowing all such
spellings of a few known labels lets a job test "NFC-equal to a known label" with a
plain `isin`, inside the JVM, without normalising every row in Python.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _decomposition_index() -> dict[str, tuple[str, ...]]:
    """NFD text -> code points that canonically decompose to it (characters without a
    canonical decomposition only spell themselves and are left out)."""
    index: dict[str, list[str]] = {}
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        d = unicodedata.decomposition(ch)
        if d and not d.startswith("<"):
            index.setdefault(unicodedata.normalize("NFD", ch), []).append(ch)
    return {k: tuple(v) for k, v in index.items()}


def canonical_variants(text: str) -> frozenset[str]:
    """All strings whose NFC form equals NFC(text).

    Exact when no base character of the text carries more than one combining mark (so no
    mark reordering can produce further spellings); otherwise a ValueError is raised.
    """
    target = unicodedata.normalize("NFD", text)
    marks_in_a_row = 0
    for ch in target:
        marks_in_a_row = marks_in_a_row + 1 if unicodedata.combining(ch) else 0
        if marks_in_a_row > 1:
            raise ValueError(f"{text!r} stacks combining marks; its spellings are not enumerated")
    index = _decomposition_index()
    longest = max(len(k) for k in index)
    # spellings[i]: every way to write target[:i] with code points whose NFD concatenates to it
    spellings: list[set[str]] = [set() for _ in range(len(target) + 1)]
    spellings[0].add("")
    for i in range(len(target)):
        if not spellings[i]:
            continue
        for j in range(i + 1, min(len(target), i + longest) + 1):
            segment = target[i:j]
            options = index.get(segment, ())
            if j == i + 1:
                options = (segment, *options)
            for ch in options:
                spellings[j].update(prefix + ch for prefix in spellings[i])
    want = unicodedata.normalize("NFC", text)
    return frozenset(s for s in spellings[len(target)] if unicodedata.normalize("NFC", s) == want)


# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _without_marks(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))


@lru_cache(maxsize=1)
def _plain_letters() -> tuple[str, str]:
    """Characters that decompose into one other character and marks, and these characters."""
    pairs = [(c, p) for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.decomposition(c) and len(p := _without_marks(c)) == 1 and p != c]
    return "".join(c for c, _ in pairs), "".join(p for _, p in pairs)


def folded(text: Column) -> Column:
    """The text without accents and other marks, in lower case, without white space at its ends.

    Texts that differ only in these become equal, inside the JVM. Exact but for characters that
    decompose into several letters, such as Korean syllables, which stay whole."""
    return F.btrim(F.lower(F.regexp_replace(F.translate(text, *_plain_letters()), r"\p{M}+", "")), F.lit(WHITE_SPACE))


def repaired_label(text: Column, labels: Sequence[str]) -> Column:
    """The label that equals the text once both are `folded`; without one, the text as it is."""
    plain = folded(text)
    repaired = F.when(text.isin(*labels), text)
    for label in labels:
        repaired = repaired.when(plain == F.lit(_without_marks(label).lower().strip(WHITE_SPACE)), F.lit(label))
    return repaired.otherwise(text)
