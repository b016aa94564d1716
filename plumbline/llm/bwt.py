"""Burrows-Wheeler transforms (BWTs) of small shards, merged by interleave refinement.

A shard is a cyclic string, and its rows are its rotations in sorted order. Rows are numbered consecutively across
shards. Merging preserves the row order within each shard, so it only has to determine how the shards interleave, which
it does from the BWTs alone (Holt and McMillan, 2014). It also computes the longest common prefix (LCP) of adjacent
rows and skips blocks that are already resolved (Egidi and Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from plumbline.llm.texts import change_mask, lengths_to_offsets, concat_ranges

SHARD_BYTES = 1 << 16
WORD_BYTES = 8


class Shard(NamedTuple):
    """A transformed shard: the byte preceding each sorted rotation, and the rotation's start position."""

    bwt: np.ndarray
    positions: np.ndarray


class MergedShards(NamedTuple):
    """The rows of all shards in merged order, and each row's LCP length with the previous row."""

    rows: np.ndarray
    common: np.ndarray


def transform(text: np.ndarray) -> Shard:
    """Compute the BWT of at most ``SHARD_BYTES`` bytes, sorting the rotations by prefix tripling.

    Three 16-bit ranks and a position are packed into one sort key, and only tied rotations are sorted again.
    """
    size = len(text)
    rank = text.astype(np.uint64) << 8 | np.roll(text, -1)
    positions = np.arange(size)
    unresolved = np.arange(size)
    depth = 2
    while len(unresolved) and depth < 3 * size:
        tied = positions[unresolved]
        keys = (
            rank[tied] << 48
            | rank.take(tied + depth, mode="wrap") << 32
            | tied.view(np.uint64)
        )
        keys |= rank.take(tied + 2 * depth, mode="wrap") << 16
        keys.sort()
        positions[unresolved] = tied = (keys & 0xFFFF).view(np.int64)
        is_block_start = change_mask(keys >> 16)
        rank[tied] = np.maximum.accumulate(unresolved * is_block_start)
        unresolved = unresolved[_in_multi_row_block(is_block_start)]
        depth = 3 * depth
    return Shard(text[positions - 1], positions)


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergedShards:
    """Interleave the rows of several BWTs by their first ``depth`` bytes. LCP lengths are capped at ``depth``.

    Each initial pass extends every row's context by one byte with a stable counting sort of the interleaved BWT.
    After ``WORD_BYTES`` passes, most rows have a unique prefix. The rest form blocks with a common prefix. Each later
    pass reads one more word of those rows only, merges the shards' sorted runs within each block and splits the block.
    """
    bwt = np.concatenate(bwts)
    offsets = lengths_to_offsets([len(part) for part in bwts])
    successor = np.concatenate(
        [
            offset + np.argsort(part, kind="stable")
            for offset, part in zip(offsets, bwts)
        ]
    )
    rows = np.arange(len(bwt))
    last_to_first = np.empty_like(rows)
    last_to_first[successor] = rows
    for _ in range(WORD_BYTES):
        rows = last_to_first[rows][np.argsort(bwt[rows], kind="stable")]

    words, next_word_row = _leading_words(bwt, successor)
    lcp = np.full(len(bwt), depth)
    lcp[0] = 0
    unresolved = np.arange(len(bwt))
    cursors = rows.copy()
    is_block_start = lcp == 0
    for prefix_len in range(0, depth, WORD_BYTES):
        keys = words[cursors]
        dst, src = _merge_runs(keys, is_block_start)
        keys[dst], cursors[dst], rows[unresolved[dst]] = (
            keys[src],
            cursors[src],
            rows[unresolved[src]],
        )
        splits = np.flatnonzero(change_mask(keys) & ~is_block_start)
        lcp[unresolved[splits]] = np.minimum(
            prefix_len + _common_prefix_bytes(keys[splits - 1], keys[splits]), depth
        )
        is_block_start[splits] = True
        tied = np.flatnonzero(_in_multi_row_block(is_block_start))
        unresolved = unresolved[tied]
        cursors = next_word_row[cursors[tied]]
        is_block_start = is_block_start[tied]
    return MergedShards(rows, lcp)


def prefix_interval_ids(merged: MergedShards, depth: int) -> np.ndarray:
    """Return, for each shard row, the id of the interval of merged rows that share its first ``depth`` bytes."""
    interval_ids = np.empty_like(merged.rows)
    interval_ids[merged.rows] = np.cumsum(merged.common < depth)
    return interval_ids


def _in_multi_row_block(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose block contains more than one row."""
    return ~(is_block_start & np.roll(is_block_start, -1))


def _leading_words(
    bwt: np.ndarray, successor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first ``WORD_BYTES`` bytes as a big-endian integer, and the row that starts after them."""
    words = bwt[successor].astype(np.uint64)
    next_row = successor
    for bits in (8, 16, 32):
        words = words << bits | words[next_row]
        next_row = next_row[next_row]
    return words, next_row


def _merge_runs(
    words: np.ndarray, is_block_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the destination and source indices that sort each block by ``words``, skipping already sorted blocks."""
    descents = np.flatnonzero((words[1:] < words[:-1]) & ~is_block_start[1:])
    if not len(descents):
        return descents, descents
    boundaries = np.flatnonzero(np.append(is_block_start, True))
    blocks = np.searchsorted(boundaries, descents, "right") - 1
    blocks = blocks[change_mask(blocks)]
    sizes = boundaries[blocks + 1] - boundaries[blocks]
    indices = concat_ranges(boundaries[blocks], sizes)
    return indices, indices[np.lexsort((words[indices], np.repeat(blocks, sizes)))]


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the leading bytes shared by each pair of big-endian words."""
    difference = left ^ right
    for bits in (1, 2, 4, 8, 16, 32):
        difference |= difference >> bits
    return (np.bitwise_count(~difference) // 8).astype(np.int64)
