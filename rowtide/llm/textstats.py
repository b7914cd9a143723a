"""Counts that describe a text, computed over the whole text for batches of documents."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np

from rowtide.llm.common import WORD

# Characters that are rare in prose and frequent in markup, tables and code.
SYMBOLS = "#*$%&|<>"
WINDOW = 5

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct",
    "n_upper",
    "n_letters",
    "n_digits",
]

_WORDS = re.compile(WORD).findall
_HAS_WORD = re.compile(WORD).search
_UPPER, _LETTER, _DIGIT, _SYMBOL, _SPACE, _OTHER = range(6)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        if category[0] == "L":
            kinds[code] = _UPPER if category == "Lu" else _LETTER
        elif category[0] == "N":
            kinds[code] = _DIGIT
    kinds[[ord(c) for c in SYMBOLS]] = _SYMBOL
    kinds[[0x20, *range(0x09, 0x0E)]] = _SPACE
    return kinds


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that the list holds twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    base = len(numbers)
    keys, top = ids, base
    for k in range(1, window):
        if top > (1 << 62) // base:  # number the different windows so far anew; stays exact
            keys = np.unique(keys, return_inverse=True)[1].astype(np.int64)
            top = len(keys)
        keys, top = keys[:-1] * base + ids[k:], top * base
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for k in range(window):
        covered[k : k + len(keys)] |= twice
    return int(covered.sum())


def text_counts(texts: list[str | None]) -> np.ndarray:
    """One row of ``COUNTS`` for each text; a null text counts like an empty one."""
    out = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    kinds = _kinds()
    for i, text in enumerate(texts):
        if not text:
            continue
        words = _WORDS(text)
        chars = np.bincount(kinds[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")], minlength=6)
        lines = [line for line in text.split("\n") if _HAS_WORD(line)]
        out[i] = (
            len(words),
            len(text) - chars[_SPACE],
            chars[_SYMBOL],
            len(lines) - len(set(lines)),
            repeated_words(words),
            len(lines),
            len(set(words)),
            chars[_UPPER],
            chars[_UPPER] + chars[_LETTER],
            chars[_DIGIT],
        )
    return out
