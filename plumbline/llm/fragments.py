"""Split texts into fragments so that identical windows always fall in fragments with the same anchor.

A window is a fixed-length substring. Its anchor is the hash of its minimizer, an n-gram selected using only the
window's bytes. Adjacent windows usually share an anchor and form one fragment.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from plumbline.llm import bwt
from plumbline.llm.hashing import ngram_hashes, minimizers
from plumbline.llm.texts import (
    change_mask,
    flatten_binary,
    concat_ranges,
    find_true_runs,
)

# The anchor never changes in periodic text, so fragments are also capped at roughly this many windows.
FRAGMENT_WINDOWS = 512
MAX_WINDOW_BYTES = bwt.SHARD_BYTES // 8


class FragmentBounds(NamedTuple):
    """Parallel arrays with one entry per fragment. ``sightings`` counts the anchor positions its windows selected."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray
    digest_high: np.ndarray
    digest_low: np.ndarray


class Spans(NamedTuple):
    """Byte ranges covered by runs of adjacent windows, relative to their fragments."""

    fragment: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def split_fragments(
    texts: pa.Array, window_size: int, ngram_size: int
) -> FragmentBounds:
    """Split ``texts`` into fragments that together contain every ``window_size``-byte window exactly once."""
    data, offsets = flatten_binary(texts)
    hashes = ngram_hashes(data, ngram_size)
    minimizer_positions = minimizers(hashes, window_size - ngram_size + 1)
    has_window = np.diff(offsets) >= window_size
    is_run_start = change_mask(minimizer_positions)
    is_run_start[offsets[:-1][has_window]] = True
    run_starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, run_starts, "right") - 1
    in_bounds = run_starts + window_size <= offsets[text_idx + 1]
    run_starts = run_starts[in_bounds]
    text_idx = text_idx[in_bounds]
    anchors = hashes[minimizer_positions[run_starts]].view(np.int64)

    first_runs = np.flatnonzero(
        change_mask(
            text_idx, anchors, (run_starts - offsets[text_idx]) // FRAGMENT_WINDOWS
        )
    )
    anchor_counts = np.diff(first_runs, append=len(run_starts))
    starts = run_starts[first_runs]
    text_idx = text_idx[first_runs]
    anchors = anchors[first_runs]
    stops = np.minimum(
        np.append(starts, len(data))[1:] + window_size - 1, offsets[text_idx + 1]
    )
    view = memoryview(data)
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(view[a:b])
            for a, b in zip(starts.tolist(), stops.tolist())
        ]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return FragmentBounds(
        text_idx,
        starts - offsets[text_idx],
        stops - starts,
        anchors,
        anchor_counts,
        high,
        low,
    )


def find_duplicate_windows(
    fragments: pa.Array, copy_counts: np.ndarray, window_size: int
) -> tuple[Spans, Spans]:
    """Return the spans of duplicate windows and of first occurrences, counting each fragment ``copy_counts`` times.

    Fragments are packed into shards whose BWTs are merged, so identical windows map to the same prefix interval.
    Rotations that cross a fragment boundary within their first ``window_size`` bytes are ignored.
    """
    data, offsets = flatten_binary(fragments)
    lengths = np.diff(offsets)
    shard_starts = offsets[:-1][
        change_mask(offsets[:-1] // (bwt.SHARD_BYTES - lengths.max()))
    ]
    shards = [
        bwt.transform(data[start:stop])
        for start, stop in pairwise([*shard_starts, len(data)])
    ]
    positions = np.concatenate(
        [offset + shard.positions for offset, shard in zip(shard_starts, shards)]
    )
    position_to_interval = np.empty_like(positions)
    position_to_interval[positions] = bwt.prefix_interval_ids(
        bwt.merge([shard.bwt for shard in shards], window_size), window_size
    )

    window_counts = lengths - window_size + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    interval_ids = position_to_interval[starts]
    occurrences = np.bincount(interval_ids, np.repeat(copy_counts, window_counts))
    first_positions = np.full(len(occurrences), len(data))
    np.minimum.at(first_positions, interval_ids, starts)
    duplicates = starts[occurrences[interval_ids] > 1]
    first_seen = starts[first_positions[interval_ids] == starts]
    return _spans(duplicates, offsets, window_size), _spans(
        first_seen, offsets, window_size
    )


def _spans(window_starts: np.ndarray, offsets: np.ndarray, window_size: int) -> Spans:
    is_window_start = np.zeros(offsets[-1], bool)
    is_window_start[window_starts] = True
    starts, stops = find_true_runs(is_window_start, offsets)
    fragment_idx = np.searchsorted(offsets, starts, "right") - 1
    return Spans(
        fragment_idx,
        starts - offsets[fragment_idx],
        stops + window_size - 1 - offsets[fragment_idx],
    )
