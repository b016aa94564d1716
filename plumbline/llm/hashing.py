"""Compute byte n-gram hashes and their minimizers in a logarithmic number of array passes."""

from __future__ import annotations

import numpy as np

# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15
LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit ``values`` so that high and low bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(MULTIPLIER)
    return values ^ (values >> np.uint64(29))


def ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``length`` bytes in ``data``."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    span = min(length, 8)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    overlapping_words = np.ndarray(len(data) - span + 1, "<u8", padded, strides=(1,))
    hashes = mix64(overlapping_words & np.uint64((1 << 8 * span) - 1))
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * np.uint64(pow(MULTIPLIER, span, 1 << 64))
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window of ``window_size`` hashes.

    Only the upper 32 bits are compared. Ties resolve to the first position.
    """
    keys = hashes & ~LOW_32_MASK
    keys |= np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return keys.astype(np.uint32)
