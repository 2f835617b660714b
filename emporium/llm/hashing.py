"""Vectorised 64-bit hashes of words, shingles and byte windows."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15 | 3
INVERSE = pow(MULTIPLIER, -1, 2**64)
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
#: ASCII capitals count as small letters; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers = {MULTIPLIER: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept for the next call."""
    known = _powers[base]
    if len(known) < count:
        grown = np.full(max(count, 2 * len(known)), base, np.uint64)
        grown[0] = 1
        known = _powers[base] = np.multiply.accumulate(grown)
    return known[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def range_hashes(raw: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hash of raw[start:end] for each pair; equal bytes give equal hashes wherever they stand."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_CODES[raw] * powers(MULTIPLIER, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(raw) + 1)[starts])


def window_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` bytes, by start."""
    count = len(raw) - width + 1
    return range_hashes(raw, slice(0, count), slice(width, None)) if count > 0 else np.zeros(0, np.uint64)


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 bytes, and the start and end of each word between ASCII white space."""
    raw = LOWER[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~WHITE[raw]
    change = np.diff(inside)
    return raw, np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(text: str) -> np.ndarray:
    raw, starts, ends = word_spans(text)
    return range_hashes(raw, starts, ends) if len(starts) else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; a shorter text is one shingle, no words none."""
    width = min(width, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(MULTIPLIER) + words[i : i + count]
    return mix(total)
