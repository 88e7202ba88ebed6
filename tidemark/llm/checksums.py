"""CRC-32C of many records at once, as record files for training data carry it."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: The Castagnoli polynomial, lowest power first.
POLYNOMIAL = 0x82F63B78
ALL_ONES = np.uint32(0xFFFFFFFF)


@lru_cache(maxsize=64)
def _advance(doublings: int) -> np.ndarray:
    """What 2**doublings words of zeros make of a checksum, looked up by each of its four bytes."""
    state = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    if doublings:
        half = _advance(doublings - 1)
        return _look_up(half, _look_up(half, state))
    for _ in range(32):
        state = (state >> 1) ^ (np.uint32(POLYNOMIAL) * (state & 1))
    return state


def _look_up(tables: np.ndarray, words: np.ndarray) -> np.ndarray:
    return tables[0][words & 255] ^ tables[1][words >> 8 & 255] ^ tables[2][words >> 16 & 255] ^ tables[3][words >> 24]


def crc32c(records: list[np.ndarray]) -> np.ndarray:
    """The CRC-32C of each record, a non-empty array of unsigned 32-bit little-endian words.

    Checksums are linear, so those of neighbouring halves add up once the left one has been
    advanced over the right one.  Zeros before a record change nothing, so records of about
    one length are filled up to a power of two and halved together.
    """
    out = np.empty(len(records), np.uint32)
    doublings = np.array([(len(r) - 1).bit_length() for r in records], int)
    for size in np.unique(doublings):
        chosen = np.flatnonzero(doublings == size)
        words = np.zeros((len(chosen), 1 << size), np.uint32)
        for row, i in zip(words, chosen):
            start = len(row) - len(records[i])
            row[start:] = records[i]
            row[start] ^= ALL_ONES
        words = _look_up(_advance(0), words)
        for k in range(size):
            words = _look_up(_advance(k), words[:, 0::2]) ^ words[:, 1::2]
        out[chosen] = words[:, 0] ^ ALL_ONES
    return out


def masked(checksums: np.ndarray) -> np.ndarray:
    """Checksums as record files store them, so that a checksum of data with checksums stays sound."""
    return (checksums >> 15 | checksums << 17) + np.uint32(0xA282EAD8)
