"""A text classifier that averages subword embeddings and applies a softmax output (Joulin et al., 2016).

Each word is represented by the hashes of the whole word and of its character n-grams, including boundary markers. A
text's vector is the mean embedding of these hashed features. An end-of-text feature ensures that empty texts also have
a vector, and a repeated-word feature is added for every word that equals the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from plumbline.llm.hashing import MULTIPLIER, mix64
from plumbline.llm.texts import (
    EncodedWords,
    decode_utf8,
    change_mask,
    dictionary_encode_words,
    flatten_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    slices,
)

END_OF_TEXT = 0
REPEATED_WORD = 1
RESERVED_BUCKETS = 2
TRAINING_SLICE_BYTES = 1 << 18
WINDOW_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class Hyperparameters:
    """Model dimensions and training settings. Small datasets train for extra epochs to reach ``min_steps``."""

    buckets: int = 1 << 18
    dimensions: int = 16
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    epochs: int = 8
    min_steps: int = 5000
    learning_rate: float = 2.0
    seed: int = 7


@dataclass(frozen=True)
class Model:
    """A trained classifier with one ``embeddings`` row per hash bucket and one ``output`` column per class."""

    settings: Hyperparameters
    embeddings: np.ndarray
    output: np.ndarray


def train(
    texts: pa.Array, labels: Sequence[int], num_classes: int, settings: Hyperparameters
) -> Model:
    """Train with per-example SGD on the cross-entropy loss, decaying the learning rate linearly to zero.

    An empty training set produces a model that predicts uniform probabilities.
    """
    rng = np.random.default_rng(settings.seed)
    shape = (settings.buckets, settings.dimensions)
    embeddings = np.zeros(shape, np.float32)
    output = rng.normal(size=(settings.dimensions, num_classes)).astype(np.float32)
    examples = [
        bag
        for chunk in slices(texts, TRAINING_SLICE_BYTES)
        for bag in iter_bucket_counts(texts[chunk], settings)
    ]
    epochs = max(settings.epochs, settings.min_steps // max(len(examples), 1))
    order = [
        example_idx
        for _ in range(epochs)
        for example_idx in rng.permutation(len(examples))
    ]
    for step, example_idx in enumerate(order):
        buckets, counts = examples[example_idx]
        weights = counts.astype(np.float32) / np.float32(counts.sum())
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = softmax(hidden @ output)
        error[labels[example_idx]] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        embeddings[buckets] = vectors - np.outer(weights, output @ error)
        output -= np.outer(hidden, error)
    return Model(settings, embeddings, output)


def predict_proba(
    texts: pa.Array, bucket_logits: np.ndarray, settings: Hyperparameters
) -> np.ndarray:
    """Return the class probabilities of each text, where ``bucket_logits`` is a model's ``embeddings @ output``.

    The model is linear up to the softmax, so the logits of each distinct word are summed only once.
    """
    words = dictionary_encode_words(texts)
    word_logits = np.zeros((len(words.distinct), bucket_logits.shape[1]))
    sizes = np.zeros(len(words.distinct), np.int64)
    for word_slice, buckets, offsets in iter_hashed_windows(words.distinct, settings):
        word_logits[word_slice] += segment_sums(
            bucket_logits[buckets], offsets, np.float64
        )
        sizes[word_slice] += np.diff(offsets)
    repeats = _count_repeated_words(words)
    logits = segment_sums(word_logits[words.codes], words.offsets, np.float64)
    logits += bucket_logits[END_OF_TEXT] + np.outer(
        repeats, bucket_logits[REPEATED_WORD]
    )
    counts = segment_sums(sizes[words.codes], words.offsets) + 1 + repeats
    return softmax(logits / counts[:, None])


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def iter_bucket_counts(
    texts: pa.Array, settings: Hyperparameters
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their feature counts."""
    if np.diff(flatten_binary(texts)[1]).max(initial=0) > TRAINING_SLICE_BYTES:
        histograms = (
            _count_buckets_incrementally(
                dictionary_encode_words(texts[i : i + 1]), settings
            )
            for i in range(len(texts))
        )
    else:
        histograms = _count_buckets_by_sorting(dictionary_encode_words(texts), settings)
    return (
        (buckets, counts.astype(np.min_scalar_type(counts.max())))
        for buckets, counts in histograms
    )


def _count_buckets_by_sorting(
    words: EncodedWords, settings: Hyperparameters
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buckets, offsets = subword_buckets(words.distinct, settings)
    sizes = np.diff(offsets)
    for (start, stop), repeats in zip(
        pairwise(words.offsets), _count_repeated_words(words)
    ):
        codes = words.codes[start:stop]
        markers = np.repeat(np.int32([END_OF_TEXT, REPEATED_WORD]), [1, repeats])
        yield np.unique(
            np.append(buckets[concat_ranges(offsets[codes], sizes[codes])], markers),
            return_counts=True,
        )


def _count_buckets_incrementally(
    words: EncodedWords, settings: Hyperparameters
) -> tuple[np.ndarray, np.ndarray]:
    """Count buckets window by window for a single text that is too long to keep all its hashes in memory."""
    counts = np.zeros(settings.buckets, np.int64)
    word_counts = np.bincount(words.codes)
    counts[[END_OF_TEXT, REPEATED_WORD]] = 1, _count_repeated_words(words)[0]
    for word_slice, buckets, offsets in iter_hashed_windows(words.distinct, settings):
        np.add.at(counts, buckets, np.repeat(word_counts[word_slice], np.diff(offsets)))
    return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    return segment_sums(
        ~change_mask(words.codes, offsets_to_segment_ids(words.offsets)), words.offsets
    )


def subword_buckets(
    words: pa.Array, settings: Hyperparameters
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hash buckets of all words and the per-word offsets into them."""
    sizes = np.zeros(len(words), np.int64)
    chunks = [np.empty(0, np.int32)]
    for word_slice, buckets, offsets in iter_hashed_windows(words, settings):
        sizes[word_slice] += np.diff(offsets)
        chunks.append(buckets)
    return np.concatenate(chunks), lengths_to_offsets(sizes)


def iter_hashed_windows(
    words: pa.Array, settings: Hyperparameters
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each character window, yield the slice of words it covers, their concatenated buckets and per-word offsets.

    Words are delimited by single spaces, which serve as both start and end markers. A long word can span several
    windows; its whole-word hash is a running sum that is carried across them and emitted with its last character.
    """
    max_ngram = max(settings.gram_lengths)
    code_points = np.frombuffer(
        " ".join(["", *np.asarray(decode_utf8(words)), " " * max_ngram]).encode(
            "utf-32-le"
        ),
        "<u4",
    )
    boundaries = np.flatnonzero(code_points == ord(" "))[: len(words) + 1]
    carry = np.zeros(1, np.uint64)
    for start in range(0, boundaries[-1], WINDOW_CHARACTERS):
        size = min(WINDOW_CHARACTERS, boundaries[-1] - start)
        word_slice = slice(
            np.searchsorted(boundaries, start, "right") - 1,
            np.searchsorted(boundaries, start + size),
        )
        local_bounds = boundaries[word_slice.start : word_slice.stop + 1] - start
        characters = code_points[start : start + size + max_ngram].astype(np.uint64)
        offsets = local_bounds.clip(0, size)
        pos_in_word = np.arange(size) - np.repeat(local_bounds[:-1], np.diff(offsets))
        remaining = np.repeat(np.diff(local_bounds), np.diff(offsets)) + 1 - pos_in_word

        word_hashes = segment_sums(
            mix64(characters[:size] | pos_in_word.view(np.uint64) << 32),
            offsets,
            np.uint64,
        )
        word_hashes[:1] += carry
        carry = word_hashes[-1:] * (local_bounds[-1] > size)
        hashes = np.zeros((size, 1 + len(settings.gram_lengths)), np.uint64)
        rolling_hash = np.zeros(size, np.uint64)
        hashes[offsets[1:] - 1, 0] = word_hashes
        for length in range(1, max_ngram + 1):
            rolling_hash = (
                rolling_hash + characters[length - 1 : length - 1 + size]
            ) * np.uint64(MULTIPLIER)
            if length in settings.gram_lengths:
                hashes[:, 1 + settings.gram_lengths.index(length)] = rolling_hash
        is_valid = np.column_stack(
            [remaining == 2, *(remaining >= length for length in settings.gram_lengths)]
        )
        buckets = (mix64(hashes[is_valid]) >> 32) * np.uint64(
            settings.buckets - RESERVED_BUCKETS
        ) >> 32
        hashes_per_word = segment_sums(is_valid.ravel(), offsets * is_valid.shape[1])
        yield word_slice, buckets.astype(
            np.int32
        ) + RESERVED_BUCKETS, lengths_to_offsets(hashes_per_word)
