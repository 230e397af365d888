"""Lexicon matching that tolerates obfuscated spelling."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable

import ahocorasick
import regex

# English insults and threats, keyed by initial weight: how strongly one occurrence indicates abuse.
SEED_TERMS = {
    4.0: "clown, dumb, fool, garbage, jerk, trash, ugly",
    8.0: "disgusting, freak, loser, losers, pathetic, shut up, stupid, vile, worthless",
    14.0: "asshole, bastard, bitch, cretin, dumbass, idiot, idiots, imbecile, moron, morons, scum",
    25.0: "fuck off, fuck you, go to hell, i will kill you, kill yourself, piece of shit, scumbag",
}

# Allowlist of harmless phrases that contain a lexicon term.
EXCEPTION_PHRASES = (
    "circus clown",
    "class clown",
    "clown fish",
    "dumb luck",
    "freak accident",
    "garbage collection",
    "garbage collector",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "ugly duckling",
)

# Maps each Latin letter to its look-alike digits and Cyrillic and Greek letters.
_HOMOGLYPHS = {
    "a": "4аАαΑ",
    "b": "8ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "9ɡ",
    "h": "һНΗ",
    "i": "1іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
}
_HOMOGLYPH_TRANSLATION = str.maketrans(
    {glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs}
)
_SYMBOL_TRANSLATION = str.maketrans("@$!", "asi")
_SYMBOL_AS_LETTER_PATTERN = regex.compile(
    r"[@$]+(?=\w)|(?<=\w)(?:!(?=\w)|\${1,2}(?!\$))"
)
_INVISIBLE_CHARS_PATTERN = regex.compile(r"\p{Cf}+")
_SEPARATOR_PATTERN = regex.compile(r"[^\p{L}\p{M}\p{N} ]+")

PREFIX_WILDCARD = "*"


def normalize_text(text: str) -> str:
    """Normalize text to lowercase words separated by single spaces.

    Styled letters, homoglyphs, and leetspeak digits and symbols are mapped to plain letters.
    Invisible characters are removed. Accents are kept because they distinguish words in most
    languages.
    """
    if not text.isascii():
        text = _INVISIBLE_CHARS_PATTERN.sub("", unicodedata.normalize("NFKC", text))
    if any(symbol in text for symbol in "@$!"):
        text = _SYMBOL_AS_LETTER_PATTERN.sub(
            lambda match: match[0].translate(_SYMBOL_TRANSLATION), text
        )
    return " ".join(
        _SEPARATOR_PATTERN.sub(
            " ", text.translate(_HOMOGLYPH_TRANSLATION).lower()
        ).split()
    )


class LexiconMatcher:
    """Matches terms and exception phrases with a single Aho-Corasick automaton.

    Terms match whole words. A term ending in ``*`` instead matches any longer word with that
    prefix. Matches inside an exception phrase are ignored.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        patterns = {
            f" {normalize_text(term)}{'' if term.endswith(PREFIX_WILDCARD) else ' '}": term
            for term in terms
            if normalize_text(term)
        }
        # Normalization maps the digit "1" to "i", but it can also stand for "l".
        variants = {
            pattern.replace("l", "i"): term
            for pattern, term in patterns.items()
            if not term.endswith(PREFIX_WILDCARD)
        }
        exception_patterns = {
            f" {normalize_text(phrase)} ": None for phrase in exceptions
        }
        self._automaton = ahocorasick.Automaton()
        for pattern, term in (variants | patterns | exception_patterns).items():
            self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def count(self, normalized_text: str) -> Counter[str]:
        """Count the occurrences of each term in a single pass over normalized text."""
        counts: Counter[str] = Counter()
        if not len(self._automaton):
            return counts
        text, exception_end = f" {normalized_text} ", -1
        matches = self._automaton.iter(text)
        for _, is_term, end, term in sorted(
            (end - length, term is not None, end, term)
            for end, (length, term) in matches
        ):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end and not text.startswith(" ", end + 1):
                counts[term] += 1
        return counts
