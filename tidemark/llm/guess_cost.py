"""How many guesses a password is worth, by its cheapest split into guessable parts."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator

#: Words that people put into passwords, most frequent first; a word's place is its guess count.
COMMON_WORDS = """
password welcome admin login letmein monkey dragon master sunshine princess football baseball
shadow superman batman hello freedom whatever trustno secret summer winter spring autumn flower
iloveyou love angel lucky happy ninja mustang michael jordan hunter ranger thomas robert daniel
andrew charlie george jessica jennifer michelle ashley amanda nicole taylor soccer hockey tigger
pepper ginger cookie cheese banana orange apple purple silver golden diamond killer access server
system manager user guest root test demo example sample changeme default temp public private
database oracle mysql network internet computer office company account service backup house
correct horse battery staple january february march april june july august september october
november december monday tuesday wednesday thursday friday saturday sunday
""".split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
LEET = str.maketrans("@4831!0$57", "aabeiiosst")
YEARS = 150
DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?[01]?\d[-./]?[0-3]?\d)?|[0-3]?\d[-./][01]?\d[-./](?:19|20)?\d\d", re.ASCII)

#: Letters of the shortest and the longest word that is looked up.
WORD_LETTERS = (3, 32)

_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_WALKS = [walk for row in KEYBOARD_ROWS for walk in (row, row[::-1])]
_WALK_STARTS = sum(map(len, KEYBOARD_ROWS))


def word_ranks(ranks: dict[str, int]) -> dict[str, int]:
    """Guess counts of given words and of the usual password words; the lower one holds."""
    return _RANKS | {word: min(rank, _RANKS.get(word, rank)) for word, rank in ranks.items()}


def _spellings(value: str) -> tuple[str, str]:
    """The value in lower case, and with the letters that its digits and signs may stand for."""
    lower = value.lower()
    if len(lower) != len(value):  # a few letters grow when lower-cased
        lower = value
    return lower, lower.translate(LEET)


def possible_words(value: str) -> Iterator[str]:
    """Every run of letters in the value that may be a word, some of them repeatedly."""
    shortest, longest = WORD_LETTERS
    for spelt in set(_spellings(value)):
        letters = 0  # that end here without a gap
        for end, c in enumerate(spelt, 1):
            letters = letters + 1 if c.isalpha() or unicodedata.category(c)[0] == "M" else 0
            yield from (spelt[end - n : end] for n in range(shortest, min(letters, longest) + 1))


def _symbols(text: str) -> int:
    """Size of the smallest usual alphabet that has every character of the text."""
    kinds = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10))
    size = sum(n for is_kind, n in kinds if any(map(is_kind, text)))
    return size + 33 * any(not c.isalnum() for c in text) or 100


def _repeats(value: str, unit: int) -> list[int]:
    """How many times in a row the next ``unit`` characters stand at each place."""
    same = [0] * (len(value) + 1)
    for start in range(len(value) - unit - 1, -1, -1):
        same[start] = same[start + 1] + 1 if value[start] == value[start + unit] else 0
    return [1 + n // unit for n in same]


def _parts(value: str, ranks: dict[str, int]):
    """Guessable parts (start, end, bits): words, dates, repeats and keyboard walks."""
    lower, plain = _spellings(value)
    n = len(value)
    repeats = [_repeats(value, unit) for unit in (1, 2, 3, 4)]
    for start in range(n):
        for end in range(start + WORD_LETTERS[0], min(n, start + WORD_LETTERS[1]) + 1):
            for spelt, extra in ((lower, 0), (plain, 1)):
                if rank := ranks.get(spelt[start:end]):
                    word = value[start:end]
                    case = 0 if word.islower() else 1 if word.istitle() or word.isupper() else len(word)
                    yield start, end, math.log2(rank) + 1 + extra + case
                    break
        if date := DATE.match(value, start):
            yield start, date.end(), math.log2(YEARS * (1 if date.end() - start == 4 else 365 * 4))
        for unit, times in enumerate((r[start] for r in repeats), 1):
            if times > 1 and times * unit >= 3:
                yield start, start + times * unit, unit * math.log2(_symbols(value[start : start + unit])) + math.log2(times)
        for walk in _WALKS:
            at, end = walk.find(lower[start]), start
            while at >= 0 and end < n and at < len(walk) and walk[at] == lower[end]:
                at, end = at + 1, end + 1
            if end - start >= 3:
                yield start, end, math.log2(2 * _WALK_STARTS * (end - start))


def guess_bits(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """Binary logarithm of the guesses needed, over the cheapest split of ``value``.

    Dynamic programming over end positions: the best split up to a place is the best split up
    to the start of a part that ends there, plus the part.  What no pattern covers is guessed
    character by character from the alphabet of the whole value; joining two parts costs one
    bit.  ``ranks`` has the guess counts of known words in lower case; see ``word_ranks``.
    """
    n = len(value)
    ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
    each = math.log2(_symbols(value)) if value else 0.0
    for start, end, bits in _parts(value, ranks):
        ending[end].append((start, bits))
    best, by_force = [0.0] * (n + 1), [False] * (n + 1)
    for end in range(1, n + 1):
        best[end], by_force[end] = best[end - 1] + each + (end > 1 and not by_force[end - 1]), True
        for start, bits in ending[end]:
            if (total := best[start] + bits + (start > 0)) < best[end]:
                best[end], by_force[end] = total, False
    return best[n]
