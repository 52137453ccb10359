"""Normalise obfuscated spellings, such as homoglyphs and leetspeak, for lexicon matching."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

# Cyrillic, Greek and Latin characters, and digits, that resemble each letter. "l" maps to "i"
# because "1" can substitute for either.
HOMOGLYPHS = {
    "a": "аαɑ4",
    "b": "вьβ8",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еεє3",
    "g": "ɡ69",
    "h": "нһΗ",
    "i": "іιıłl1",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "оοø0",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ2",
}
# Symbols that are treated as letters when more of the word follows.
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i", "|": "i"}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL_TRANSLATION = str.maketrans(SYMBOL_TO_LETTER)
_IN_WORD_SYMBOLS_PATTERN = re.compile(r"[@$!|](?<![@$!|].)[@$!|]*+(?=[^\W_])")
_NUMBER_PATTERN = re.compile(r"\d(?<!\w.)\d*+(?!\w)")
# Replaces standalone numbers, which count as words but must not be decoded as leetspeak.
_NUMBER_PLACEHOLDER = "〇"


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each replacement on first lookup."""

    def __init__(self, replacement: Callable[[str], str]) -> None:
        super().__init__()
        self._replacement = replacement

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._replacement(chr(code_point))
        return self[code_point]


def _skeleton(character: str) -> str:
    decomposed = unicodedata.normalize(
        "NFKD", _HOMOGLYPH_TO_LETTER.get(character, character)
    )
    decomposed = "".join(
        _HOMOGLYPH_TO_LETTER.get(char, char) for char in decomposed
    ).casefold()
    composed = unicodedata.normalize(
        "NFC", "".join(_HOMOGLYPH_TO_LETTER.get(char, char) for char in decomposed)
    )
    categorised = ((char, unicodedata.category(char)) for char in composed)
    visible = (
        (char, category)
        for char, category in categorised
        if category not in ("Mn", "Me", "Cf")
    )
    return "".join(char if category[0] in "LMN" else " " for char, category in visible)


def _base_letter(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return base if all(map(unicodedata.combining, marks)) else character


_SKELETONS = _LazyTranslationTable(_skeleton)
_BASE_LETTERS = _LazyTranslationTable(_base_letter)


def fold_words(text: str) -> list[str]:
    """Split text into words, folding case and homoglyphs.

    ``1d10t``, ``ＩＤＩＯＴ`` and ``id!оt`` (with a Cyrillic о) all become ``idiot``.
    Invisible characters and leftover combining marks are removed. Accented letters are preserved
    because they distinguish words in many languages.
    """
    text = unicodedata.normalize("NFC", text)
    text = _IN_WORD_SYMBOLS_PATTERN.sub(
        lambda match: match[0].translate(_SYMBOL_TRANSLATION), text
    )
    return _NUMBER_PATTERN.sub(_NUMBER_PLACEHOLDER, text).translate(_SKELETONS).split()


def get_spelling_variants(folded_text: str) -> set[str]:
    """Return the folded text and its unaccented variant, which has the same length."""
    return (
        {folded_text}
        if folded_text.isascii()
        else {folded_text, folded_text.translate(_BASE_LETTERS)}
    )
