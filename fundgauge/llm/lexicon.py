"""Weighted lexicon matching with Aho-Corasick, on text normalised to resist obfuscation."""

import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np

from fundgauge.llm.text import code_points, collapse_spaces, without

# Maps each Latin letter to its lookalike digits, symbols and Cyrillic or Greek letters.
# The digit 1 resembles both i and l, so those two letters fold to the same character.
HOMOGLYPHS = {
    "a": "4аα",
    "b": "8вβ",
    "c": "сϲ¢",
    "d": "ԁ",
    "e": "3еε€",
    "g": "9ɡ",
    "h": "һн",
    "i": "1lіιıӏł",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "0оοø",
    "p": "рρ",
    "r": "г",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}

# Greek capitals that resemble a different Latin letter than their lowercase forms do.
UPPERCASE_HOMOGLYPHS = {"Η": "h", "Ν": "n", "Υ": "y", "Ζ": "z"}

# Symbols that are treated as letters only inside a word.
IN_WORD_SYMBOLS = {"!": "i", "|": "i", "@": "a"}

# Smoothing term added to the word count to limit the effect of one match in a very short text.
PRIOR_WORDS = 25

_FOLDED_CODE_POINTS = 0x20000
_INVISIBLE = 0


class Lexicon(NamedTuple):
    """Weighted terms, exception phrases that suppress them, and the evidence value that scores 0.5.

    A term is a word or phrase. A trailing ``*`` makes it a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.1


@cache
def folding_table() -> np.ndarray:
    """Build the table that maps code points to a lowercase letter, a space or a removal marker.

    Accents are preserved because they distinguish words in most languages.
    """
    canonical = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def fold_character(character: str) -> int:
        if unicodedata.category(character) in ("Mn", "Me", "Cf"):
            return _INVISIBLE
        base = unicodedata.normalize("NFKC", character)[0]
        base = UPPERCASE_HOMOGLYPHS.get(base, base.lower()[0])
        if (
            base in canonical
            or (base.isascii() and base.isalnum())
            or base in IN_WORD_SYMBOLS
        ):
            return ord(canonical.get(base, base))
        return ord(
            character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "
        )

    return np.array(
        [fold_character(chr(code)) for code in range(_FOLDED_CODE_POINTS)], np.uint32
    )


def normalise_texts(texts: Sequence[str], table: np.ndarray) -> list[str]:
    """Normalise each text to folded words with a single space before, between and after them."""
    raw, bounds = code_points([unicodedata.normalize("NFC", text) for text in texts])
    codes = np.where(raw < len(table), table.take(raw, mode="clip"), raw)
    codes, bounds = without(codes, bounds, codes == _INVISIBLE)
    symbol_positions = {
        symbol: np.flatnonzero(codes == ord(symbol)) for symbol in IN_WORD_SYMBOLS
    }
    codes[np.concatenate(list(symbol_positions.values()))] = 32
    is_letter = codes != 32
    for symbol, positions in symbol_positions.items():
        codes[positions[is_letter[positions - 1] & is_letter[positions + 1]]] = ord(
            IN_WORD_SYMBOLS[symbol]
        )
    codes, bounds = collapse_spaces(codes, bounds)
    joined = codes.tobytes().decode("utf-32-le")
    return [joined[start:end] for start, end in zip(bounds, bounds[1:])]


def normalise_terms(terms: Sequence[str], table: np.ndarray) -> list[str]:
    """Normalise lexicon terms, preserving any trailing ``*`` wildcard."""
    return [
        normalised.strip() + "*" * term.endswith("*")
        for term, normalised in zip(terms, normalise_texts(terms, table))
    ]


def term_pattern(term: str) -> str:
    """Return the substring to search for in normalised text to match a normalised ``term``."""
    return f" {term[:-1]}" if term.endswith("*") else f" {term} "


def build_matcher(
    terms: Sequence[str],
) -> Callable[[str], Iterator[tuple[int, int, int]]]:
    """Build a matcher that yields ``(start, end, term_id)`` for normalised terms and text."""
    automaton = ahocorasick.Automaton()
    for term_id, term in enumerate(terms):
        if term.strip("*"):
            automaton.add_word(term_pattern(term), (len(term_pattern(term)), term_id))
    automaton.make_automaton()

    def find_matches(text: str) -> Iterator[tuple[int, int, int]]:
        for last_index, (length, term_id) in (
            automaton.iter(text) if len(automaton) else ()
        ):
            yield last_index + 1 - length, last_index + 1, term_id

    return find_matches


def length_norm(normalised_text: str) -> float:
    """Return the length normalisation divisor: the square root of the smoothed word count."""
    return (normalised_text.count(" ") - 1 + PRIOR_WORDS) ** 0.5


def build_evidence_scorer(
    lexicon: Lexicon, table: np.ndarray
) -> Callable[[str], float]:
    """Build a scorer that sums a normalised text's term weights and divides by its length norm.

    Of the matches that start at the same word, only the highest weight counts. Matches inside an
    exception phrase are ignored.
    """
    weights = list(lexicon.weights.values())
    find_matches = build_matcher(
        normalise_terms([*lexicon.weights, *lexicon.exceptions], table)
    )

    def score_evidence(text: str) -> float:
        matches = list(find_matches(text))
        exception_ends = {}
        for start, end, term_id in matches:
            if term_id >= len(weights):
                exception_ends.update(dict.fromkeys(range(start, end), end))
        max_weights = {}
        for start, end, term_id in matches:
            if term_id < len(weights) and end > exception_ends.get(start, 0):
                max_weights[start] = max(weights[term_id], max_weights.get(start, 0))
        return sum(max_weights.values()) / length_norm(text)

    return score_evidence
