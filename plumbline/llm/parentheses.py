"""Balanced-parentheses encoding of a forest, indexed by a range min-max tree (Navarro and Sadakane, 2014).

A depth-first traversal emits "(" on entering a node and ")" on leaving it, one bit each. The excess at a position is
the number of opening minus closing parentheses up to it. The minimum and maximum excess are stored for each 8-bit
block and each node of a segment tree over the blocks. All operations are vectorized over an array of positions.
"""

from __future__ import annotations

import numpy as np

from plumbline.llm.texts import lengths_to_offsets

BLOCK_SIZE = 8
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int8)
# Lookup table of the cumulative excess after each bit, for every possible block value.
_PREFIX_EXCESS = (2 * _BITS - 1).cumsum(axis=1, dtype=np.int8)


class _RankBitVector:
    """A bit vector padded to a power-of-two number of ``blocks``, with the count of set bits ``before`` each block."""

    def __init__(self, bits: np.ndarray) -> None:
        n_blocks = 1 << (len(bits) // BLOCK_SIZE).bit_length()
        self.blocks = np.packbits(
            np.pad(bits, (0, n_blocks * BLOCK_SIZE - len(bits))), bitorder="little"
        )
        self.before = lengths_to_offsets(np.bitwise_count(self.blocks))[:-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(positions, BLOCK_SIZE)
        return self.before[block] + np.bitwise_count(
            self.blocks[block] & ((1 << offset) - 1)
        )


class BalancedParentheses:
    """A forest built from its node ``depths`` in preorder, with roots at depth 0. Node i opens at ``opens[i]``."""

    def __init__(self, depths: np.ndarray) -> None:
        self.opens = 2 * np.arange(len(depths)) - depths
        bits = np.zeros(2 * len(depths), bool)
        bits[self.opens] = True
        self._opening = _RankBitVector(bits)
        self._pairs = _RankBitVector(bits & ~np.roll(bits, -1))
        self._width = len(self._opening.blocks)
        self._entry_excess = 2 * self._opening.before - BLOCK_SIZE * np.arange(
            self._width
        )
        self._lowest, self._highest = (
            _build_segment_tree(
                self._entry_excess
                + reducer.reduce(_PREFIX_EXCESS, axis=1)[self._opening.blocks],
                reducer,
            )
            for reducer in (np.minimum, np.maximum)
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses before each position."""
        return self._opening.rank(positions)

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, i.e. "()" pairs, that start before each position."""
        return self._pairs.rank(positions)

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Find each matching closing parenthesis: the next position where the excess returns to its prior value."""
        target = 2 * self.rank(opens) - opens
        block, offset = np.divmod(opens, BLOCK_SIZE)
        hits = self._reaches(block, target) & (np.arange(BLOCK_SIZE) > offset[:, None])
        in_later_block = ~hits.any(axis=1)
        block[in_later_block] = self._next_block(
            block[in_later_block], target[in_later_block]
        )
        hits[in_later_block] = self._reaches(
            block[in_later_block], target[in_later_block]
        )
        return BLOCK_SIZE * block + hits.argmax(axis=1)

    def _reaches(self, block: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (
            _PREFIX_EXCESS[self._opening.blocks[block]]
            == (target - self._entry_excess[block])[:, None]
        )

    def _next_block(self, block: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Find the next block with the ``target`` excess: ascend until a right sibling contains it, then descend."""
        node = self._width + block
        active = np.arange(len(block))
        while active.size:
            current = node[active]
            in_right_sibling = (current % 2 == 0) & self._spans(
                current | 1, target[active]
            )
            node[active] = np.where(in_right_sibling, current | 1, current >> 1)
            active = active[~in_right_sibling]
        while (internal := np.flatnonzero(node < self._width)).size:
            node[internal] = 2 * node[internal] + ~self._spans(
                2 * node[internal], target[internal]
            )
        return node - self._width

    def _spans(self, node: np.ndarray, excess: np.ndarray) -> np.ndarray:
        return (self._lowest[node] <= excess) & (excess <= self._highest[node])


def _build_segment_tree(leaves: np.ndarray, reducer: np.ufunc) -> np.ndarray:
    """Build a segment tree rooted at index 1, where node i combines nodes 2i and 2i + 1 with ``reducer``."""
    layers = [leaves]
    while len(layers[-1]) > 1:
        layers.append(reducer(layers[-1][::2], layers[-1][1::2]))
    return np.concatenate([layers[-1], *reversed(layers)])
