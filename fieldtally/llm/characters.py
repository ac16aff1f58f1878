"""Convert text to code point arrays and classify each character."""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np

# Punctuation used in ordinary prose. Any other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—…¿。、，"


class CharClass(IntEnum):
    """Character classes, ordered with letters first. Letters in caseless scripts are ``LOWER``."""

    LOWER = 0
    UPPER = 1
    DIGIT = 2
    PUNCTUATION = 3
    SYMBOL = 4
    SPACE = 5


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    return _char_class_table().take(code_points)


@cache
def _char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    table = np.full(len(characters), CharClass.SYMBOL, np.uint8)
    table[is_letter] = CharClass.LOWER
    table[is_letter & np.strings.isupper(characters)] = CharClass.UPPER
    table[np.strings.isdigit(characters)] = CharClass.DIGIT
    table[np.strings.isspace(characters)] = CharClass.SPACE
    table[to_code_points(_PROSE_PUNCTUATION)] = CharClass.PUNCTUATION
    return table
