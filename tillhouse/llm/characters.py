"""Unicode decoding and character classification for batches of texts."""

from enum import IntFlag, auto
from functools import cache

import numpy as np

from tillhouse.llm.arrays import RaggedArray

WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


class CharClass(IntFlag):
    SPACE = auto()
    LETTER = auto()
    CAPITAL = auto()
    DIGIT = auto()
    SYMBOL = auto()


def code_points(texts: RaggedArray, lower: bool = False) -> RaggedArray:
    """Decode UTF-8 texts to code points. Invalid bytes become the replacement character."""
    decoded = [str(text, "utf-8", "replace") for text in texts]
    if lower:
        decoded = [text.lower() for text in decoded]
    values = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return RaggedArray.of_lengths(values, list(map(len, decoded)))


def in_char_class(codepoints: np.ndarray, char_class: CharClass) -> np.ndarray:
    """Return a mask of the code points that belong to any of the given character classes."""
    return _char_class_mask(char_class).take(codepoints)


@cache
def _char_class_mask(char_class: CharClass) -> np.ndarray:
    characters = np.arange(0x110000, dtype="<u4").view("<U1")
    mask_builders = {
        CharClass.SPACE: lambda: np.isin(characters, list(WHITESPACE)),
        CharClass.LETTER: lambda: np.char.isalpha(characters),
        CharClass.CAPITAL: lambda: np.char.isupper(characters),
        CharClass.DIGIT: lambda: np.char.isdigit(characters),
        CharClass.SYMBOL: lambda: np.isin(characters, list(SYMBOLS)),
    }
    return np.logical_or.reduce([mask_builders[flag]() for flag in char_class])
