"""Choose starts of suffixes by content, so that equal passages get equal starts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: A passage that stands elsewhere is removed from this length on.
MATCH_BYTES = 200
#: Leading bytes by which sampled suffixes are ordered and matched.
HEAD_BYTES = 48
WINDOW = MATCH_BYTES - HEAD_BYTES + 1
#: Longer texts are hashed in segments, so memory doesn't grow with a text.
SEGMENT_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 to the 64."""
    powers = [np.full(2 * SEGMENT_BYTES, factor, np.uint64) for factor in (_BASE, _INVERSE)]
    for power in powers:
        power[0] = 1
        np.multiply.accumulate(power, out=power)
    return tuple(powers)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Hashes:
    """Hashes of any substrings of a text of up to two segments, from running sums over its bytes."""

    def __init__(self, text: bytes):
        self.size = len(text)
        self.up, self.down = _powers()
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_CODES[np.frombuffer(text, np.uint8)] * self.up[: self.size], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, by start."""
        return _mixed((self.sums[length:] - self.sums[:-length]) * self.down[: self.size - length + 1])


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least value in each window, the first of equals.

    The upper half of each value and its position make one number; the least of a window
    follows from those of two shorter ones.
    """
    least, span = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64), 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


Suffixes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def sampled_suffixes(text: bytes) -> Suffixes:
    """Sampled suffixes of a text: (first, last, head, around).

    Every string of 200 bytes picks, of the suffixes whose first 48 bytes lie inside it, the
    one with the least hash.  So equal strings pick the same place in themselves.  ``first``
    and ``last`` are the first and last string that picks a suffix; ``head`` is the hash of
    its 48 bytes, ``around`` that of all bytes of the strings that pick it.
    """
    parts = [_of_segment(text, at) for at in range(0, max(1, len(text) - MATCH_BYTES + 1), SEGMENT_BYTES)]
    return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))


def _of_segment(text: bytes, at: int) -> Suffixes:
    """The suffixes that the strings starting in one segment pick."""
    part = text[at : at + SEGMENT_BYTES + MATCH_BYTES - 1]
    if len(part) < MATCH_BYTES:
        return tuple(np.empty(0, t) for t in (np.int32, np.int32, np.uint64, np.uint64))
    hashes = Hashes(part)
    heads = hashes.of_length(HEAD_BYTES)
    picks = _least_in_windows(heads, WINDOW)
    first = np.flatnonzero(np.diff(picks, prepend=-1))
    last = np.append(first[1:], len(picks)) - 1
    start = picks[first]
    around = hashes.of(first, last + MATCH_BYTES) ^ _mixed((start - first).astype(np.uint64) + np.uint64(1))
    return (first + at).astype(np.int32), (last + at).astype(np.int32), heads[start], around
