"""Encode text with a ``tokenizers`` file, packing the token ids into binary values as little-endian uint32."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterable
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from plumbline.llm.texts import (
    WIDE_SLICE_BYTES,
    decode_utf8,
    to_binary_array,
    dictionary_encode_words,
    flatten_binary,
    joined,
    memoize_by_word,
    make_text_udf,
)

ID_TYPE = np.dtype("<u4")
WORDS_PER_CALL = 500
PIECE_BYTES = 1024
LETTERS_THEN_PUNCTUATION = r"^([A-Za-zß-öø-ÿÀ-ÖØ-Þ]+)([[:punct:]]+)$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    These files are read on the driver; executors receive only their content.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def token_ids(
    text: Column | str, tokenizer_path: str, *, by_word: bool = False
) -> Column:
    """Encode a text column to token ids without added special tokens, truncation or padding. Nulls produce no ids.

    ``by_word`` encodes each distinct word only once per task, which is several times faster. It requires a tokenizer
    that splits on and discards whitespace and also splits between letters and punctuation; others raise an error.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _supports_per_word_encoding(_load_tokenizer(definition)):
        raise ValueError(
            f"{tokenizer_path} keeps white space or joins punctuation, so it cannot encode word by word."
        )
    if by_word:
        return make_text_udf(
            partial(word_encoder, definition), "binary", WIDE_SLICE_BYTES
        )(text)
    return make_text_udf(partial(text_encoder, definition), "binary")(text)


def make_chunked_encoder(
    encode: Callable[[pa.Array], pa.Array],
    boundary_chars: str,
    added_tokens: Iterable[str],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``encode`` so that long binary values are encoded in chunks of slightly more than ``PIECE_BYTES``.

    This bounds memory use for text without spaces, such as base64. Chunks end only at the tokenizer's own word
    boundaries: between an ASCII letter and one of ``boundary_chars``, unless an added token contains that pair.
    """
    pair_exclusions = "".join(
        f"(?!{re.escape(a + b)})" for token in added_tokens for a, b in pairwise(token)
    )
    boundary_pattern = re.compile(
        f"{pair_exclusions}[A-Za-z](?=[{re.escape(boundary_chars)}])".encode()
    )

    def encode_chunks(values: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(values)
        split_rows, split_offsets = [], []
        for row_idx in np.flatnonzero(np.diff(offsets) > PIECE_BYTES):
            position, stop = offsets[row_idx : row_idx + 2]
            while match := boundary_pattern.search(
                data.data, position + PIECE_BYTES, stop
            ):
                split_rows.append(row_idx)
                split_offsets.append(position := match.end())
        if not split_offsets:
            return encode(values)
        row_indices = np.arange(len(offsets))
        chunks = to_binary_array(data, np.sort(np.append(offsets, split_offsets)))
        return joined(
            encode(chunks), row_indices + np.searchsorted(split_rows, row_indices)
        )

    return encode_chunks


def _load_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    parts = [
        *"One more test of 12 spaces".split(),
        *(part for mark in string.punctuation for part in ("Été", mark)),
    ]
    text = " One  more\ttest\n\nof 12\r\x0b\x0cspaces " + "".join(
        f"Été{mark} " for mark in string.punctuation
    )
    return np.array_equal(
        _encode(tokenizer, text),
        np.concatenate([_encode(tokenizer, part) for part in parts]),
    )


def text_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder from binary texts to packed token ids that tokenizes each text in a single call."""
    tokenizer = _load_tokenizer(definition)
    return lambda texts: pa.array(
        [_encode(tokenizer, text).tobytes() for text in decode_utf8(texts).to_pylist()]
    )


def word_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Like :func:`text_encoder`, but tokenize each distinct word once and its trailing punctuation separately."""
    tokenizer = _load_tokenizer(definition)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    word_ends = [
        id_
        for token, id_ in tokenizer.get_vocab().items()
        if suffix and token.endswith(suffix)
    ]
    splits_digits = all(
        np.array_equal(*(_encode(tokenizer, f"one{sep}{n}") for sep in ("", " ")))
        for n in range(10)
    )
    boundary_chars = string.punctuation + string.digits * splits_digits
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    encode_words = partial(_encode_words, tokenizer, np.array(word_ends, ID_TYPE))
    encode_parts = memoize_by_word(
        make_chunked_encoder(encode_words, boundary_chars, added_tokens)
    )

    def encode(texts: pa.Array) -> pa.Array:
        words = dictionary_encode_words(texts)
        parts = dictionary_encode_words(
            pc.replace_substring_regex(
                decode_utf8(words.distinct), LETTERS_THEN_PUNCTUATION, r"\1 \2"
            )
        )
        ids_by_word = joined(
            encode_parts(parts.distinct).take(parts.codes), parts.offsets
        )
        return joined(ids_by_word.take(words.codes), words.offsets)

    return encode


def _encode_words(
    tokenizer: Tokenizer, word_ends: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode words, concatenating the alphabetic ones because the tokenizer is faster on one text than on many.

    The ids are split after end-of-word tokens, provided there is one per word. All other words are encoded separately.
    """
    strings = decode_utf8(words)
    can_concat = np.asarray(pc.utf8_is_alpha(strings))
    lines = map(
        " ".join, batched(np.asarray(strings.filter(can_concat)), WORDS_PER_CALL)
    )
    ids = np.concatenate(
        [np.empty(0, ID_TYPE), *(_encode(tokenizer, line) for line in lines)]
    )
    offsets = np.append(0, np.flatnonzero(np.isin(ids, word_ends)) + 1)
    if len(offsets) != can_concat.sum() + 1:
        can_concat = np.zeros_like(can_concat)
        offsets = offsets[:1]
    batches = batched(np.asarray(strings.filter(~can_concat)), WORDS_PER_CALL)
    fallback_ids = (
        enc.ids
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )
    arrays = [
        to_binary_array(ids, offsets),
        pa.array(
            [np.array(seq, ID_TYPE).tobytes() for seq in fallback_ids], pa.binary()
        ),
    ]
    return pa.concat_arrays(arrays).take(
        np.argsort(np.argsort(~can_concat, kind="stable"))
    )
