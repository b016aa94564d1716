"""Compute trie statistics for one shard of sorted paths using a balanced-parentheses representation."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from plumbline.llm.conversation_paths import LABEL_BYTES
from plumbline.llm.parentheses import BalancedParentheses
from plumbline.llm.texts import (
    flatten_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

SHARD_NODES_SCHEMA = (
    "shard long, node binary, parent binary, conv_id long, depth long, parent_conv_id long, weight long, "
    "is_stub boolean, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
)


def compute_shard_nodes(
    segments: pa.RecordBatch, shard: int, segment_turns: int
) -> pa.RecordBatch:
    """Compute shard-local trie nodes (``SHARD_NODES_SCHEMA``) from segments sorted by ``path`` and ``conv_id``.

    Only boundary nodes, those on the first or last path, can be shared with other shards. They get an id in ``node``,
    which their children reference in ``parent``. A full segment ends in a stub for its continuation rather than a real
    leaf, and supplies that subtree's totals in ``leaves_below`` and ``saved_below``.
    """
    data, byte_offsets = flatten_binary(segments["path"])
    labels = data.view(f"V{LABEL_BYTES}")
    offsets = byte_offsets // LABEL_BYTES
    conv_ids = segments["conv_id"].to_numpy()
    positions = _trie_node_positions(labels, offsets)
    first_path = offsets_to_segment_ids(offsets)[positions]
    levels = positions - offsets[first_path]

    tree = BalancedParentheses(levels)
    closes = tree.find_close(tree.opens)
    nodes = np.arange(len(positions))
    subtree_ends = tree.rank(closes)
    leaf_counts = tree.leaf_rank(closes) - tree.leaf_rank(tree.opens)

    last_node = np.searchsorted(positions, offsets[1:]) - 1
    path_ranges = (
        first_path,
        lengths_to_offsets(np.bincount(last_node, minlength=len(nodes)))[subtree_ends],
    )
    has_continuation = np.diff(offsets) > segment_turns
    is_stub = levels == segment_turns
    leaves_below, saved_below = (
        _range_sums(segments[name].to_numpy(), *path_ranges)
        for name in ("leaves_below", "saved_below")
    )
    weights = segments["weights"].flatten().to_numpy()[positions]
    n_convs = path_ranges[1] - path_ranges[0]
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack(path_ranges).ravel()
    )[::2]

    parents = _parent_indices(levels)
    is_root = levels == 0
    boundary_nodes = np.flatnonzero((first_path == 0) | (subtree_ends == len(nodes)))
    ids = pa.array(
        [
            hashlib.sha256(
                labels[offsets[first_path[node]] : positions[node] + 1]
            ).digest()
            for node in boundary_nodes
        ]
    )
    ids = ids.take(
        pa.array(
            np.searchsorted(boundary_nodes, nodes), mask=~np.isin(nodes, boundary_nodes)
        )
    )
    ends_offsets = lengths_to_offsets(
        np.bincount(last_node[~has_continuation], minlength=len(nodes))
    )
    return pa.record_batch(
        {
            "shard": np.full(len(nodes), shard),
            "node": ids,
            "parent": ids.take(pa.array(parents, mask=is_root)),
            "conv_id": min_conv_ids,
            "depth": segments["top"].to_numpy()[first_path] + levels,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_root),
            "weight": weights,
            "is_stub": is_stub,
            "n_convs": n_convs,
            "n_children": np.bincount(parents[~is_root], minlength=len(nodes)),
            "n_leaves": leaf_counts
            - _range_sums(is_stub, nodes, subtree_ends)
            + leaves_below,
            "saved_tokens": _range_sums((n_convs - 1) * weights, nodes, subtree_ends)
            + saved_below,
            "ends": pa.ListArray.from_arrays(
                ends_offsets.astype(np.int32), conv_ids[~has_continuation]
            ),
        }
    )


def _trie_node_positions(labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the trie nodes in preorder, as label positions past each path's common prefix with the previous path."""
    path_ids = offsets_to_segment_ids(offsets)
    positions = np.arange(len(labels))
    prev_length = np.append(0, np.diff(offsets))[path_ids]
    differs = (positions - offsets[path_ids] >= prev_length) | (
        labels != labels[positions - prev_length]
    )
    return np.flatnonzero(_range_sums(differs, offsets[path_ids], positions + 1))


def _range_sums(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[stops] - prefix_sums[starts]


def _parent_indices(levels: np.ndarray) -> np.ndarray:
    """Return each node's parent index, given the node levels in preorder. The result for a root is arbitrary."""
    level_order = np.argsort(levels, kind="stable")
    sort_keys = levels * len(levels) + np.arange(len(levels))
    return level_order[
        np.searchsorted(sort_keys[level_order], sort_keys - len(levels)) - 1
    ]
