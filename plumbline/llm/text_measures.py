"""Text metrics used by the quality rules. Words are delimited by ASCII whitespace (space and 0x09 to 0x0D)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.texts import (
    EncodedWords,
    decode_utf8,
    dictionary_encode_words,
    flatten_binary,
    offsets_to_segment_ids,
    segment_sums,
)

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are one of SYMBOLS",
    "n_alphabetic_words": "words with a letter",
    "n_upper_words": "words with upper-case but no lower-case letters",
    "n_repeat_words": "words in three-word windows that occur twice or more in the text, the first included",
    "n_lines": "lines, split at line feeds, that hold a word",
    "n_dup_lines": "such lines that equal an earlier line",
}
SYMBOLS = b"#*$%&|<>"


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the ``MEASURES`` for each binary text."""
    words = dictionary_encode_words(texts)
    counts = {
        name: segment_sums(values[words.codes], words.offsets)
        for name, values in _compute_word_metrics(words.distinct).items()
    }
    counts["n_words"] = np.diff(words.offsets)
    counts["n_repeat_words"] = segment_sums(_in_repeated_window(words), words.offsets)
    counts["n_lines"], counts["n_dup_lines"] = np.array(
        [_count_lines(text) for text in texts.to_pylist()]
    ).T
    return pa.StructArray.from_arrays(
        [counts[name] for name in MEASURES], list(MEASURES)
    )


def _compute_word_metrics(words: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_binary(words)
    strings = decode_utf8(words)
    return {
        "word_chars": segment_sums(data & 0xC0 != 0x80, offsets),
        "n_symbols": segment_sums(
            np.isin(np.arange(256), list(SYMBOLS))[data], offsets
        ),
        "n_alphabetic_words": np.asarray(pc.match_substring_regex(strings, r"\pL")),
        "n_upper_words": np.asarray(pc.utf8_is_upper(strings)),
    }


def _in_repeated_window(words: EncodedWords) -> np.ndarray:
    """Flag words in trigrams that repeat within a text. Keys are exact rather than hashed, so they cannot collide."""
    codes = words.codes.astype(np.int64)
    text_ids = offsets_to_segment_ids(words.offsets)
    vocab_size = len(words.distinct)
    text_radix = len(words.offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_keys = codes[starts] * vocab_size + codes[starts + 1]
    if vocab_size**3 * text_radix >= 1 << 63:
        bigram_keys = pd.factorize(bigram_keys)[0]
    trigram_keys = (
        bigram_keys * vocab_size + codes[starts + 2]
    ) * text_radix + text_ids[starts]
    repeated_starts = starts[pd.Series(trigram_keys).duplicated(keep=False).to_numpy()]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))
