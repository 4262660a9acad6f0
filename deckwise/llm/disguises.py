"""Transducers that normalise obfuscated identifiers and track offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

# Cyrillic, Greek and punctuation homoglyphs, keyed by the ASCII character they resemble.
HOMOGLYPHS = {
    "a": "аα",
    "c": "сϲ",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "т",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "-": "‐‑‒–—−",
    ".": "。｡·",
}
DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# The names of "@" and "." in English, French, German and Spanish.
AT_NAMES = ("at", "arobase", "ät", "arroba")
DOT_NAMES = ("dot", "point", "punkt", "punto")


class Edit(NamedTuple):
    """A replacement of input span ``source_start:source_end`` by output span ``start:end``."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites every match of a pattern and records the edits, leaving other text unchanged."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def __call__(self, text: str) -> tuple[str, list[Edit]]:
        edits = []

        def replace_match(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


@dataclass(frozen=True)
class NormalisedText:
    """Normalised text, with the edits made by each transducer that changed it."""

    text: str
    steps: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised text back to its span in the original text."""
        for edits in reversed(self.steps):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end


def _source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    num_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[num_preceding - 1] if num_preceding else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position + edit.source_end - edit.end
    return source_position, source_position + 1


_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char for ascii_char, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}


def _normalise_glyph(glyph: str) -> str:
    """Drop invisible characters; map homoglyphs, digits and full-width or styled forms to ASCII."""
    if glyph in _HOMOGLYPH_TO_ASCII:
        return _HOMOGLYPH_TO_ASCII[glyph]
    if unicodedata.category(glyph) == "Cf":
        return ""
    if glyph.isdecimal():
        return str(int(glyph))
    nfkc_form = unicodedata.normalize("NFKC", glyph)
    return nfkc_form if nfkc_form.isascii() else glyph


def _bracketed_pattern(*names: str) -> str:
    return rf" ?[\[({{<] ?(?i:{'|'.join(names)}) ?[\])}}>] ?"


_SPELLED_DIGIT_PATTERN = rf"(?ai:{'|'.join(DIGIT_NAMES)})\b"
_DOT_PATTERN = _bracketed_pattern(r"\.", *DOT_NAMES) + "| (?ai:dot) |_(?ai:dot)_"
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]{1,63}+"
# A bare "at" is a common word, so match it only before a domain with an obfuscated dot, or when it
# is uppercase and precedes a lowercase domain.
_BARE_AT_PATTERN = rf" (?ai:at) (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,4}}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN})[A-Za-z])"
_UPPERCASE_AT_PATTERN = r" AT (?=[a-z0-9-]++\.[a-z])"
_AT_PATTERN = (
    _bracketed_pattern("@", *AT_NAMES)
    + f"| @ |_(?ai:at)_|{_BARE_AT_PATTERN}|{_UPPERCASE_AT_PATTERN}"
)
_CARD_OR_IP_PATTERN = (
    r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
)

TRANSDUCERS = (
    # Any character other than ASCII and the accented Latin-1 letters may be a homoglyph.
    Transducer(re.compile("[^\x00-\x7f\xc0-\xff]"), _normalise_glyph),
    Transducer(
        re.compile(
            rf"\b{_SPELLED_DIGIT_PATTERN}(?:[ ,-]{{1,3}}(?={_SPELLED_DIGIT_PATTERN}))?"
        ),
        lambda name: str(DIGIT_NAMES.index(name.rstrip(" ,-").lower())),
    ),
    Transducer(re.compile(r"\b(?ai:plus) ?(?=[0-9])"), lambda _: "+"),
    Transducer(re.compile(_AT_PATTERN), lambda _: "@"),
    Transducer(re.compile(_DOT_PATTERN), lambda _: "."),
    # Split space-separated numbers, which would otherwise match as one and be rejected as too long.
    Transducer(
        re.compile(rf" (?<=[0-9] )(?=(?:{_CARD_OR_IP_PATTERN})\b)"), lambda _: "\n"
    ),
    Transducer(re.compile(r" (?<=[0-9]{13} )(?=[0-9])"), lambda _: "\n"),
)


def normalise(text: str) -> NormalisedText:
    """Apply all transducers to the text in order."""
    steps = []
    for transducer in TRANSDUCERS:
        text, edits = transducer(text)
        if edits:
            steps.append(edits)
    return NormalisedText(text, steps)
