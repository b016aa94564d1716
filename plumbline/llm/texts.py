"""Utilities for processing text columns as flat NumPy buffers, in slices that bound per-task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, transform

SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 13
# Larger slices amortize work that runs once per distinct word in a slice.
WIDE_SLICE_BYTES = 8 << 20
REMEMBERED_WORDS, REMEMBERED_WORD_BYTES = 1 << 20, 128


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark copying a large binary value on each iteration of a loop that slices it."""
    return transform(array(value), func)[0]


def make_text_udf(
    make_processor: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build a UDF that calls ``make_processor`` once per task and applies the result to slices of binary texts.

    The UDF is marked nondeterministic only to prevent Spark from re-evaluating it in pushed-down filters.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = make_processor()
        for texts in batches:
            for chunk in slices(texts, slice_bytes):
                yield process(texts[chunk])
            pa.default_memory_pool().release_unused()

    return lambda text: arrow_udf(process_batches, result_type).asNondeterministic()(
        utf8_bytes(text)
    )


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of at most ``SLICE_ROWS`` rows and, excluding each one's last text, ``slice_bytes`` bytes."""
    blocks = flatten_binary(texts)[1][:-1] // slice_bytes
    boundaries = {
        *(np.flatnonzero(np.diff(blocks)) + 1).tolist(),
        *range(0, len(texts), SLICE_ROWS),
        len(texts),
    }
    return [slice(start, stop) for start, stop in pairwise(sorted(boundaries))]


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of binary or string ``values`` and the offsets that delimit each value."""
    _, offsets, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    bounds = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`flatten_binary`. Offsets count elements of ``data``, which may be wider than a byte."""
    bounds = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def decode_utf8(values: pa.Array) -> pa.Array:
    """Decode binary ``values`` to strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()],
            pa.string(),
        )


def joined(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``values`` within each segment defined by ``offsets``."""
    data, bounds = flatten_binary(values)
    return to_binary_array(data, bounds[offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the rows of ``values`` in each segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of maximal runs of true values, splitting runs at ``offsets``."""
    current = np.append(mask, False)
    previous = np.append(False, mask)
    is_boundary = current != previous
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & current), np.flatnonzero(is_boundary & previous)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace (space and 0x09 to 0x0D) and return the words with their per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    data, bounds = flatten_binary(word_lists.values)
    non_empty = np.diff(bounds) > 0
    return (
        to_binary_array(data, np.append(0, bounds[1:][non_empty])),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``, and ``offsets`` delimit each text's codes."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Split texts with :func:`split_words` and dictionary-encode the words."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def memoize_by_word(
    compute: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Memoize ``compute`` over arrays of distinct words, caching the first ``REMEMBERED_WORDS`` short words seen."""
    cached_words = pa.array([], pa.binary())
    results = compute(cached_words)

    def compute_cached(words: pa.Array) -> pa.Array:
        nonlocal cached_words, results
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(misses))
        cached_words, results = pa.concat_arrays(
            [cached_words, misses]
        ), pa.concat_arrays([results, compute(misses)])
        all_results = results
        if np.diff(flatten_binary(misses)[1]).max(initial=0) > REMEMBERED_WORD_BYTES:
            is_cacheable = (
                np.diff(flatten_binary(cached_words)[1]) <= REMEMBERED_WORD_BYTES
            )
            cached_words, results = cached_words.filter(is_cacheable), results.filter(
                is_cacheable
            )
        cached_words, results = (
            cached_words[:REMEMBERED_WORDS],
            results[:REMEMBERED_WORDS],
        )
        return all_results.take(indices)

    return compute_cached
