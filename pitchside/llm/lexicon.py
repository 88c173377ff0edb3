"""A weighted lexicon of abusive terms and a matcher that finds them in obfuscated text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick

# Cyrillic and Greek letters, digits and symbols that resemble a Latin letter. Since "1" and "I" can
# stand for either "l" or "i", those two letters are folded together.
_HOMOGLYPHS = {
    "a": "АаΑα4@",
    "b": "ВвΒβ8",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕε3",
    "g": "9",
    "h": "НнһΗ",
    "i": "ІіӏΙιıLl1",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜμ",
    "n": "Νη",
    "o": "ОоΟο0",
    "p": "РрΡρ",
    "s": "Ѕѕ5$",
    "t": "ТтΤτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "ХхΧχ",
    "y": "УуΥ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Standalone numbers and runs of symbols are not leetspeak.
_NON_LEETSPEAK_PATTERN = re.compile(
    r"[0-9$@](?:(?<![\w$@].)(?<=\d)\d*(?![\w$@])|(?<=[$@])[$@]{2,})"
)


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with their `weights`. A trailing `*` makes an entry a prefix match.

    Matches inside a phrase from `exceptions` are ignored. A text's density is the sum of its match
    weights divided by its word count raised to `length_power`. A density equal to `threshold`
    scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    length_power: float = 0.5
    threshold: float = 0.08


# Common English insults, weighted by how rarely they are benign, with benign phrases as exceptions.
ENGLISH_INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            ["asshole*", "dumbass*", "fuck you", "kill yourself", "scumbag*"], 1.0
        ),
        **dict.fromkeys(
            ["bastard", "bitch", "cretin*", "idiot*", "imbecile*", "moron*"], 0.9
        ),
        **dict.fromkeys(["jerk", "loser", "losers", "scum", "shut up", "stupid"], 0.7),
        **dict.fromkeys(["disgusting", "dumb", "pathetic", "vermin", "worthless"], 0.5),
        **dict.fromkeys(["clown", "fool", "freak", "garbage", "trash", "ugly"], 0.3),
    },
    exceptions=(
        "april fool",
        "circus clown",
        "clown fish",
        "garbage collection",
        "garbage collector",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bin",
        "trash can",
    ),
)


class _CharFoldingTable(dict):
    """Translation table that computes and caches each code point's folded form on first lookup."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        category = unicodedata.category(char)
        if category == "Cf" or 0x300 <= code <= 0x36F:
            folded = ""
        elif char in _HOMOGLYPH_TO_LATIN or category[0] in "LMN":
            folded = _HOMOGLYPH_TO_LATIN.get(char, char.lower()[0])
        else:
            folded = " "
        self[code] = folded
        return folded


_CHAR_FOLDING_TABLE = _CharFoldingTable()


def folded_words(text: str) -> list[str]:
    """Tokenize text, folding case and homoglyphs and removing invisible characters and punctuation.

    Accented letters are preserved, since in many languages they distinguish benign words from
    offensive ones.
    """
    normalized = _NON_LEETSPEAK_PATTERN.sub(" ", unicodedata.normalize("NFKC", text))
    return normalized.translate(_CHAR_FOLDING_TABLE).split()


def normalize_entry(entry: str) -> str:
    return " ".join(folded_words(entry)) + "*" * entry.endswith("*")


class LexiconMatcher:
    """An Aho-Corasick automaton that matches all normalized entries in a single pass over a text."""

    def __init__(self, entries: Iterable[str], exceptions: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for index, entry in [
            *enumerate(entries),
            *((None, phrase) for phrase in exceptions),
        ]:
            key = f" {normalize_entry(entry)} ".removesuffix("* ")
            if key.strip():
                self._automaton.add_word(key, (len(key), index))
        self._automaton.make_automaton()

    def matches(self, words: list[str]) -> list[int]:
        """Return the indices of matched entries, resolving overlaps by leftmost-longest match."""
        hits = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        indices, last_end = [], -1
        for start, neg_end, index in sorted(
            (end - size + 1, -end, i) for end, (size, i) in hits
        ):
            if start >= last_end:
                last_end = -neg_end
                if index is not None:
                    indices.append(index)
        return indices
