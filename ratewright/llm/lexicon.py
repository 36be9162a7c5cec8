"""Match a weighted lexicon against text that may contain obfuscated words."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Allowlist of harmless phrases that contain a potentially insulting word.
EXCEPTIONS = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Cyrillic, Greek and extended Latin homoglyphs of ASCII letters.
_HOMOGLYPHS_BY_LETTER = {
    "a": "аАαΑɑ",
    "b": "вВβΒ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "łŁ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟøØ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_HOMOGLYPHS = {
    glyph: letter
    for letter, glyphs in _HOMOGLYPHS_BY_LETTER.items()
    for glyph in glyphs
}

# Leetspeak digits and symbols. A 1 may mean i or l, and a symbol may be ordinary punctuation,
# so text containing any of these characters is matched under each interpretation.
_LEET_CHARS = "03457891@$!"
_LEET_TRANSLATIONS = [
    bytes.maketrans(
        _LEET_CHARS.encode(), f"oeastbg{letter_for_one}{symbol_replacements}".encode()
    )
    for symbol_replacements in ("   ", "asi")
    for letter_for_one in "il"
]
_NUMBER_OR_EXCLAMATION = re.compile(r"(?<![^ ])[0-9@$!]++(?![^ ])|(?<!!)!++(?![^ ])")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases within which matches are ignored.

    A term is a word, a multi-word phrase, or a word prefix followed by ``*``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS


class TextNormalizer:
    """Normalizes case, character width, homoglyphs and leetspeak, and strips invisible characters."""

    def __init__(self) -> None:
        self._plain = _LazyTranslationTable(_plain)
        self._unaccented = _LazyTranslationTable(_unaccented)

    def readings(self, text: str) -> list[list[str]]:
        """Return the tokens of each normalized variant of the text, most literal variant first.

        An accent may obfuscate a word or form a different one, so both the accented and
        unaccented variants are included.
        """
        variants = [unicodedata.normalize("NFC", text).translate(self._plain)]
        if not variants[0].isascii():
            variants.append(variants[0].translate(self._unaccented))
        if any(char in variants[0] for char in _LEET_CHARS):
            cleaned = (
                _NUMBER_OR_EXCLAMATION.sub(" ", variant).encode()
                for variant in variants
            )
            variants = [
                variant.translate(table).decode()
                for variant in cleaned
                for table in _LEET_TRANSLATIONS
            ]
        return [variant.split() for variant in dict.fromkeys(variants)]


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass of an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._folding = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term in lexicon.weights:
            self._add(term, term)
        for phrase in lexicon.exceptions:
            self._add(phrase, None)
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[Counter[str], int]:
        """Return each term's maximum count across the normalized variants, and the word count."""
        variants = self._folding.readings(text)
        term_counts: Counter[str] = Counter()
        for words in variants if len(self._automaton) else ():
            term_counts |= self._hits(f" {' '.join(words)} ")
        return term_counts, len(variants[0])

    def _add(self, phrase: str, term: str | None) -> None:
        if words := self._folding.readings(phrase)[0]:
            pattern = f" {' '.join(words)}{'' if phrase.endswith('*') else ' '}"
            self._automaton.add_word(pattern, (len(pattern), term))

    def _hits(self, text: str) -> Counter[str]:
        matches = [
            (end + 1 - length, end, term)
            for end, (length, term) in self._automaton.iter(text)
        ]
        # Matches are ordered by end offset, so overlapping exceptions keep the largest end offset.
        exception_spans = (
            range(start, end) for start, end, term in matches if term is None
        )
        exception_end_by_pos = {
            pos: span.stop for span in exception_spans for pos in span
        }
        return Counter(
            term
            for start, end, term in matches
            if exception_end_by_pos.get(start, -1) < end
        )


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __init__(self, replace: Callable[[str], str]) -> None:
        self._replace = replace

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._replace(chr(code_point)))


def _plain(char: str) -> str:
    normalized = unicodedata.normalize("NFKC", char)
    visible = (
        c for c in normalized if unicodedata.category(c) not in ("Mn", "Mc", "Cf")
    )
    return "".join(
        _HOMOGLYPHS.get(c, c.casefold()) if c.isalnum() or c in _LEET_CHARS else " "
        for c in visible
    )


def _unaccented(char: str) -> str:
    base, *marks = unicodedata.normalize("NFD", char)
    return _plain(base) if all(map(unicodedata.combining, marks)) else char
