"""Normalize text so that obfuscated spellings (homoglyphs, leetspeak) map to the same form as the original word."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

from tickstar.llm.arrays import run_offsets
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Cyrillic, Greek and other homoglyphs of each Latin letter. The letters l and i share a normalized form, because
# a capital I and the digit 1 can be read as either.
_HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вьβʙ",
    "c": "сϲςᴄ",
    "d": "ԁđᴅ",
    "e": "еεᴇ",
    "g": "ɡɢ",
    "h": "нһΗʜ",
    "i": "lіӏιıłɪʟ",
    "j": "јϳ",
    "k": "кκᴋ",
    "m": "мΜᴍ",
    "n": "пΝηɴ",
    "o": "оοσøᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υμᴜ",
    "v": "νѵ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уүΥγʏ",
    "z": "Ζ",
}
# Digits and symbols that are read as letters when adjacent to a letter, and symbols that need one on both sides.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}
_INNER_LEET_SUBSTITUTIONS = {"!": "i", "|": "i", "+": "t"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_INVISIBLE = 0
_UNDECIDED = 1
_END = ord("\n")
_SPACE = ord(" ")


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text, leaving a single space before and after each word.

    Case, accents, width and font variants and invisible characters are removed, and homoglyphs are mapped to Latin
    letters. Standalone numbers are left unchanged.
    """
    padded = [f" {text} \n" for text in texts]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lookup = np.zeros(max(int(codepoints.max(initial=0)), 127) + 1, "<u4")
    for codepoint in [*range(128), *np.unique(codepoints[codepoints > 127]).tolist()]:
        lookup[codepoint] = _normalize_character(chr(codepoint))
    normalized = lookup.take(codepoints)
    normalized[np.cumsum(list(map(len, padded)), dtype=np.int64) - 1] = _END
    if not normalized.all():
        codepoints = codepoints[normalized != _INVISIBLE]
        normalized = normalized[normalized != _INVISIBLE]
    _resolve_leetspeak(codepoints, normalized)
    is_space = normalized == _SPACE
    return (
        normalized[~(is_space & np.roll(is_space, 1))]
        .tobytes()
        .decode("utf-32-le")
        .split("\n")[:-1]
    )


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return _INVISIBLE
    unaccented = "".join(
        part
        for part in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(part)
    )
    base = unaccented if len(unaccented) == 1 else character
    if base in _LEET_SUBSTITUTIONS or base in _INNER_LEET_SUBSTITUTIONS:
        return _UNDECIDED
    lowercase = base.lower()[0]
    return (
        ord(
            _HOMOGLYPH_TO_LATIN.get(base)
            or _HOMOGLYPH_TO_LATIN.get(lowercase, lowercase)
        )
        if base.isalnum()
        else _SPACE
    )


def _resolve_leetspeak(codepoints: np.ndarray, normalized: np.ndarray) -> None:
    """Resolve each run of digits and symbols in place, using its neighbours to decide whether it is leetspeak."""
    positions = np.flatnonzero(normalized == _UNDECIDED)
    offsets = run_offsets(positions - np.arange(len(positions)))
    neighbours = [
        normalized[positions[offsets[:-1]] - 1],
        normalized[positions[offsets[1:] - 1] + 1],
    ]
    adjacent_letter_counts = np.repeat(
        sum(side >= ord("a") for side in neighbours), np.diff(offsets)
    )
    candidates = codepoints[positions]
    for codepoint in np.unique(candidates):
        symbol = unicodedata.normalize("NFKD", chr(codepoint))[0]
        mask = candidates == codepoint
        is_letter = adjacent_letter_counts[mask] >= (
            1 if symbol in _LEET_SUBSTITUTIONS else 2
        )
        letter = (_LEET_SUBSTITUTIONS | _INNER_LEET_SUBSTITUTIONS)[symbol]
        normalized[positions[mask]] = np.where(
            is_letter, ord(letter), ord(symbol) if symbol.isdigit() else _SPACE
        )
