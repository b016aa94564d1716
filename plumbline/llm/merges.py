"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is the encoding of its bytes if and only if every token and every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, 2023). A cheap greedy longest match therefore proposes tokens, all adjacent
pairs are validated in one batch, and only words with an invalid pair fall back to exact pairwise merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from plumbline.llm.texts import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from plumbline.llm.tokenizing import ID_TYPE


class TokenTrie:
    """A prefix trie over byte strings. Edge n - 1 leads to node n and is keyed by its parent node and byte."""

    def __init__(self, tokens: Mapping[bytes, int]) -> None:
        prefixes = sorted(
            {token[:length] for token in tokens for length in range(len(token) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self.edges = pd.Index(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.token = np.array([tokens.get(prefix, -1) for prefix in prefixes])

    def greedy(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by left-to-right longest match. Return the token ids and per-word offsets."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        token_ids, match_end = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self.edges.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            matched = np.flatnonzero(self.token[nodes] >= 0)
            token_ids[starts[matched]], match_end[starts[matched]] = (
                self.token[nodes[matched]],
                starts[matched] + length,
            )
            active = np.flatnonzero((nodes > 0) & (starts + length < word_end[starts]))
            starts, nodes = starts[active], nodes[active]
        is_token_start = np.zeros(len(data), bool)
        cursors = offsets[:-1]
        while len(cursors):
            is_token_start[cursors] = True
            cursors = match_end[cursors][match_end[cursors] < word_end[cursors]]
        return token_ids[is_token_start], lengths_to_offsets(is_token_start)[offsets]


class MergeTable:
    """A BPE vocabulary containing all 256 bytes, with its merges in rank order.

    Each token must come from a single merge ranked after the merges of its parts, as BPE training produces. A word
    equal to one of the ``whole`` tokens is encoded as that token, and no other word may contain one.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        whole: Iterable[bytes] = (),
    ):
        self.size = max(ids.values()) + 1
        self.byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self.merged = [ids[left + right] for left, right in merges]
        left, right = (
            np.array([(ids[left], ids[right]) for left, right in merges], np.int64)
            .reshape(-1, 2)
            .T
        )
        ranks = np.arange(len(merges))
        self.pairs = pd.Index(left * self.size + right)
        self.pair_ranks = dict(zip(self.pairs.tolist(), ranks.tolist()))
        self.rank, self.left, self.right = np.full((3, self.size), -1)
        self.rank[self.merged], self.left[self.merged], self.right[self.merged] = (
            ranks,
            left,
            right,
        )
        if (self.rank[self.merged] != ranks).any() or (
            np.maximum(self.rank[left], self.rank[right]) >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge that ranks after the merges of its parts."
            )
        # Only tokens that are the encoding of their own bytes may be proposed.
        valid_ids = set(self.byte_ids)
        compatible_mask = self.compatible(left, right, ranks)
        for token_id, *parts, is_compatible in zip(
            self.merged, left.tolist(), right.tolist(), compatible_mask
        ):
            if is_compatible and valid_ids.issuperset(parts):
                valid_ids.add(token_id)
        valid_ids.update(ids[token] for token in whole)
        self.trie = TokenTrie(
            {token: id_ for token, id_ in ids.items() if id_ in valid_ids}
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each non-empty binary word as binary-packed token ids."""
        proposed, offsets = self.trie.greedy(*flatten_binary(words))
        word_indices = offsets_to_segment_ids(offsets)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        failed = np.zeros(len(words), bool)
        failed[
            word_indices[
                pair_starts[
                    ~self.compatible(
                        proposed[pair_starts],
                        proposed[pair_starts + 1],
                        len(self.merged),
                    )
                ]
            ]
        ] = True
        fallback_ids = [
            self.merge_exactly(word) for word in np.asarray(words.filter(failed))
        ]

        counts = np.diff(offsets)
        counts[failed] = list(map(len, fallback_ids))
        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], ID_TYPE)
        ids[np.repeat(~failed, counts)] = proposed[~failed[word_indices]]
        ids[concat_ranges(offsets[:-1][failed], counts[failed])] = list(
            chain.from_iterable(fallback_ids)
        )
        return to_binary_array(ids, offsets)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Return whether each token pair has no merge ranked before ``rank_limit`` that crosses its boundary.

        Merges at the boundary are undone in reverse order. The pair exposed at each step must not rank before the
        merge just undone. On equal rank, the leftmost pair merges first.
        """
        is_compatible = np.ones(len(left), bool)
        indices = np.arange(len(left))
        while len(indices):
            boundary_rank = self.pairs.get_indexer(left * self.size + right)
            has_conflict = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            is_compatible[indices[has_conflict]] = False
            left_rank = self.rank[left]
            right_rank = self.rank[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(
                ~has_conflict & (np.maximum(left_rank, right_rank) >= 0)
            )
            indices = indices[active]
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self.right[left], left)[active]
            right = np.where(undo_left, right, self.left[right])[active]
        return is_compatible

    def merge_exactly(self, word: bytes) -> list[int]:
        """Merge the leftmost lowest-rank pair until none remain, using a linked list and a heap of pairs."""
        get_rank = self.pair_ranks.get
        size = self.size
        end = len(word)
        ids = [self.byte_ids[byte] for byte in word]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [
            (rank, pos)
            for pos, (a, b) in enumerate(pairwise(ids))
            if (rank := get_rank(a * size + b)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if right_pos == end or get_rank(ids[pos] * size + ids[right_pos]) != rank:
                continue
            ids[pos], ids[right_pos] = self.merged[rank], -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    left >= 0
                    and right < end
                    and (rank := get_rank(ids[left] * size + ids[right])) is not None
                ):
                    heapq.heappush(heap, (rank, left))
        return [id_ for id_ in ids if id_ >= 0]
