"""Hashed character n-grams of texts, lower-cased in ASCII."""

from __future__ import annotations

from functools import reduce

import numpy as np

from caseflow.llm.text_arrays import LOWER_CODES

_CODES = (LOWER_CODES >> np.uint64(31)).astype(np.uint32)


def characters(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each character of UTF-8 texts, and the number of characters before each text."""
    codes = _CODES[data]
    later = np.flatnonzero((data & 0xC0) == 0x80)
    if not len(later):
        return codes, begins
    lead = np.ones(len(data), bool)
    lead[later] = False
    place = np.cumsum(lead, dtype=np.int32) - 1
    codes = codes[lead]
    np.add.at(codes, place[later], _CODES[data[later]] * (later - np.flatnonzero(lead)[place[later]]).astype(np.uint32) * np.uint32(0x9E3779B1))
    return codes, np.append(place, len(codes))[begins]


def ngrams(codes: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Feature, below ``2**bits``, of the n-gram that begins at each character, also where it crosses into the next text."""
    n = max(len(codes) - size + 1, 0)
    mixed = reduce(lambda x, k: (x ^ (x >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[k : k + n], range(1, size), codes[:n])
    return ((mixed ^ (mixed >> np.uint32(16))) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - bits)
