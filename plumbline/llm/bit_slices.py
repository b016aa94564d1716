"""A bit-sliced index of integer vectors, with top-k search by bitmap arithmetic (Rinfret, O'Neil and O'Neil, 2001).

Slice s of an attribute is a bitmap holding bit s of that attribute for every row. One operation on a 64-bit word
therefore processes 64 rows, and a weighted sum of attributes is itself a list of slices.

A search sums only the most significant bits of the attributes and weights. The approximation error is bounded, so
rows whose approximate score trails the k-th by more than the bound can be pruned safely. Precision is increased while
too many candidates remain. Only the final candidates are decoded and scored exactly.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

# Initial search precision, and the number of bits added while the candidates exceed both BOUNDARY_ROWS per requested
# row and BOUNDARY_SHARE of the block. These settings affect performance only, never the results.
ATTRIBUTE_BITS = 7
WEIGHT_BITS = 5
FURTHER_BITS = 2
BOUNDARY_ROWS, BOUNDARY_SHARE = 6, 0.01


class BitSlicedBlock(NamedTuple):
    """A block of rows sorted by ``ids``. ``slices[attribute, bit]`` stores their values minus the attribute's minimum.

    ``diameter`` holds a single value, an upper bound on the distance between any two rows.
    """

    ids: np.ndarray
    floors: np.ndarray
    diameter: np.ndarray
    slices: np.ndarray


def build_block(ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
    """Build the index for an integer matrix with at least one row and one column."""
    order = np.argsort(ids, kind="stable")
    min_values = vectors.min(axis=0)
    shifted = np.ascontiguousarray((vectors[order] - min_values).T)
    bit_depth = max(int(shifted.max()).bit_length(), 1)
    slices = np.stack(
        [pack_bitmap(shifted >> bit & 1 == 1) for bit in range(bit_depth)], axis=1
    )
    diameter = 2 * np.linalg.norm(
        shifted - shifted.mean(axis=1, keepdims=True), axis=0
    ).max(keepdims=True)
    return BitSlicedBlock(ids[order], min_values, diameter, slices)


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of ``flags`` into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.packbits(np.pad(flags, padding), axis=-1, bitorder="little").view("<u8")


def unpack_bitmap(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the output of :func:`pack_bitmap` into booleans, keeping the padding."""
    return np.unpackbits(
        np.ascontiguousarray(bitmaps).view(np.uint8), axis=-1, bitorder="little"
    ).view(bool)


def vectors_of(block: BitSlicedBlock, rows: np.ndarray) -> np.ndarray:
    """Decode the vectors at the indices ``rows`` from the slices."""
    bits = (
        block.slices.view(np.uint8)[:, :, rows >> 3] >> (rows & 7).astype(np.uint8) & 1
    )
    return (
        bits.transpose(2, 0, 1) @ (1 << np.arange(block.slices.shape[1])) + block.floors
    )


def search(
    block: BitSlicedBlock, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the ids and inner products of each query's top ``k`` rows, excluding its own id. Ties go to the lower id.

    The required precision depends mostly on the block, so each query starts at the lower of the last two precisions.
    """
    bit_depth = block.slices.shape[1]
    if (
        np.abs(queries).astype(float) @ (np.abs(block.floors) + 2.0**bit_depth)
    ).max() >= 2.0**62:
        raise OverflowError(
            "The inner products do not fit 64 bits; choose a smaller scale."
        )
    signed_slices = np.stack((block.slices, ~block.slices))
    max_candidates = max(BOUNDARY_ROWS * k, BOUNDARY_SHARE * len(block.ids))
    results, extra_bits_history = [], [0]
    for query_id, weights in zip(query_ids, queries):
        eligible = pack_bitmap(block.ids != query_id)
        for extra_bits in count(min(extra_bits_history[-2:]), FURTHER_BITS):
            if (
                len(
                    rows := _top_k_candidates(
                        block, signed_slices, weights, eligible, k, extra_bits
                    )
                )
                <= max_candidates
            ):
                break
        extra_bits_history.append(extra_bits)
        scores = vectors_of(block, rows) @ weights
        top_k = np.argsort(-scores, kind="stable")[:k]
        results.append((block.ids[rows[top_k]], scores[top_k]))
    return results


def _top_k_candidates(
    block: BitSlicedBlock,
    signed_slices: np.ndarray,
    weights: np.ndarray,
    eligible: np.ndarray,
    k: int,
    extra_bits: int,
) -> np.ndarray:
    """Prune the eligible rows by approximate score. If the scores are exact, at most ``k`` remain, even with ties."""
    dropped_bits = max(block.slices.shape[1] - ATTRIBUTE_BITS - extra_bits, 0)
    quantized, margin = _quantize_weights(
        weights, WEIGHT_BITS + extra_bits, 1 << dropped_bits, float(block.diameter[0])
    )
    total = weighted_sum(signed_slices[:, :, dropped_bits:], quantized)
    threshold = max(kth_highest(total, eligible, k) - margin, 0)
    rows = np.flatnonzero(unpack_bitmap(eligible & at_least(total, threshold)))
    if margin:
        return rows
    is_tied = ~unpack_bitmap(at_least(total, threshold + 1))[rows]
    return np.sort(rows[np.argsort(is_tied, kind="stable")[:k]])


def weighted_sum(signed_slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each row's inner product with ``weights``, up to a constant, as slices (least significant first).

    Each set bit of a weight adds a shifted copy of its attribute; a negative weight adds the complement stored in
    ``signed_slices[1]``. Full adders reduce the bitmaps at each bit position and pass their carries to the next.
    """
    bit_depth, num_words = signed_slices.shape[2:]
    magnitude = np.abs(weights)
    attribute, shift = np.nonzero(
        magnitude[:, None] >> np.arange(int(magnitude.max()).bit_length()) & 1
    )
    is_negative = (weights[attribute] < 0).astype(int)
    total = np.zeros(
        ((int(magnitude.sum()) << bit_depth).bit_length(), num_words), np.uint64
    )
    carries: list[np.ndarray] = []
    for bit in range(len(total)):
        active = (shift <= bit) & (bit < shift + bit_depth)
        addends = np.concatenate(
            [
                signed_slices[
                    is_negative[active], attribute[active], bit - shift[active]
                ],
                *carries,
            ]
        )
        carries = []
        while len(addends) > 2:
            num_adders = len(addends) // 3
            a, b, c = addends[: 3 * num_adders].reshape(3, num_adders, num_words)
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & c)
            c ^= partial_sum
            addends = addends[2 * num_adders :]
        if len(addends) == 2:
            carries.append(addends[:1] & addends[1:])
        total[bit] = np.bitwise_xor.reduce(addends, axis=0)
    return total


def kth_highest(total: np.ndarray, eligible: np.ndarray, k: int) -> int:
    """Return the ``k``-th highest sum among the eligible rows, or 0 if there are fewer than ``k``.

    Slices are scanned from the most significant down. Candidates with the bit set either all rank above the ``k``-th
    row or become the only remaining candidates.
    """
    value, candidates = 0, eligible
    for bit_slice in total[::-1]:
        num_set = int(np.bitwise_count(candidates & bit_slice).sum())
        if num_set >= k:
            value = 2 * value + 1
            candidates = candidates & bit_slice
        else:
            value = 2 * value
            candidates = candidates & ~bit_slice
            k = k - num_set
    return value


def at_least(total: np.ndarray, value: int) -> np.ndarray:
    """Return a bitmap of the rows whose sum is at least ``value``."""
    mask = ~np.zeros(total.shape[1], np.uint64)
    if value >> len(total):
        return ~mask
    for bit, bit_slice in enumerate(total):
        mask = mask & bit_slice if value >> bit & 1 else mask | bit_slice
    return mask


def _quantize_weights(
    weights: np.ndarray, bits: int, attribute_step: int, diameter: float
) -> tuple[np.ndarray, int]:
    """Round ``weights`` to their most significant ``bits`` and return them with an error margin.

    A row whose approximate score exceeds another's by more than the margin also has the higher exact score. Dropping
    slices truncates each attribute by less than one step. Rounding the weights changes the difference between two rows
    by at most their distance times the norm of the rounding error (Cauchy-Schwarz).
    """
    step = 1 << max(int(np.abs(weights).max()).bit_length() - bits, 0)
    quantized = (weights + step // 2) // step
    rounding_error = float(np.linalg.norm((weights - quantized * step) / step))
    error_bound = (
        int(np.abs(quantized).sum()) * (attribute_step - 1) + rounding_error * diameter
    )
    return quantized, math.ceil(error_bound / attribute_step)
