"""Byte-level BPE encoding and decoding of text columns, matching the output of the tokenizers library.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format training loaders memory-map.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from tokenizers.pre_tokenizers import ByteLevel

from plumbline.llm.merges import MergeTable
from plumbline.llm.texts import (
    decode_utf8,
    to_binary_array,
    flatten_binary,
    joined,
    lengths_to_offsets,
    memoize_by_word,
    slices,
    make_text_udf,
)
from plumbline.llm.tokenizing import ID_TYPE, make_chunked_encoder

# Pre-tokenization pattern of byte-level tokenizers. Merges never cross the resulting word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Unicode still assigns characters from this code point on, so the pattern's character classes vary by Unicode version.
FIRST_UNSTABLE_CHAR = "Ͱ"
# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
ENCODE_SLICE_BYTES = 4 << 20
MERGE_SLICE_BYTES = 1 << 17


class ByteBpe:
    """A byte-level BPE tokenizer loaded from ``tokenizer.json``. Truncation and padding settings are ignored."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config, path)
        char_to_byte = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(char_to_byte).encode("latin-1")

        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = {
            to_bytes(token): id_
            for token, id_ in config["model"]["vocab"].items()
            if token not in added_vocab
        }
        vocab |= {token.encode(): id_ for token, id_ in added_vocab.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.table = MergeTable(
            vocab,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            map(str.encode, added_vocab),
        )
        id_to_token = {id_: token for token, id_ in vocab.items()}
        self.tokens = pa.array(
            [id_to_token.get(id_, b"") for id_ in range(self.table.size + 1)],
            pa.binary(),
        )
        self.words = regex.compile(WORD_PATTERN)
        self.library_words = ByteLevel(add_prefix_space=False)
        self.added_tokens = list(added_vocab)
        self.added = regex.compile(
            f"({'|'.join(map(regex.escape, sorted(added_vocab, key=len, reverse=True))) or '(?!)'})"
        )
        self.starts_word = ~np.isin(
            np.arange(256),
            [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_vocab)],
        )
        self.starts_word &= not any(" " in token for token in added_vocab)

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes binary texts as binary token ids, recognizing any added tokens in the text.

        A space before a non-whitespace character always starts a word, so texts are split there and each distinct
        chunk is encoded once.
        """

        def encode_slices(chunks: pa.Array) -> pa.Array:
            parts = [
                self._encode_chunks(chunks[part])
                for part in slices(chunks, MERGE_SLICE_BYTES)
            ]
            return pa.chunked_array(parts, pa.binary()).combine_chunks()

        encode_distinct = memoize_by_word(
            make_chunked_encoder(
                encode_slices, string.punctuation + string.digits, self.added_tokens
            )
        )

        def encode_texts(texts: pa.Array) -> pa.Array:
            data, offsets = flatten_binary(texts)
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[:-2] = (data[:-1] == ord(" ")) & self.starts_word[data[1:]]
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            chunks = to_binary_array(data, boundaries).dictionary_encode()
            return joined(
                encode_distinct(chunks.dictionary).take(chunks.indices),
                np.searchsorted(boundaries, offsets),
            )

        return encode_texts

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        chunk_words = [self._split(chunk) for chunk in np.asarray(decode_utf8(chunks))]
        words = (
            pa.array(chain.from_iterable(chunk_words), pa.string())
            .view(pa.binary())
            .dictionary_encode()
        )
        return joined(
            self.table.encode(words.dictionary).take(words.indices),
            lengths_to_offsets(list(map(len, chunk_words))),
        )

    def _split(self, chunk: str) -> list[str]:
        words = []
        for i, part in enumerate(self.added.split(chunk)):
            if i % 2:
                words.append(part)
            elif part.isascii() or max(part) < FIRST_UNSTABLE_CHAR:
                words += self.words.findall(part)
            else:
                words += (
                    part[start:stop]
                    for _, (start, stop) in self.library_words.pre_tokenize_str(part)
                )
        return words


def encode(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Encode each text as binary token ids, without truncation. Null or empty text yields an empty value."""
    return make_text_udf(tokenizer.encoder, "binary", ENCODE_SLICE_BYTES)(text)


def decode(ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode binary token ``ids`` to text, including added tokens. Null is treated as empty, unknown ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD."""
    tokens = tokenizer.tokens

    def decode_batch(encoded: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(encoded)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"Token ids must take {ID_TYPE.itemsize} bytes each.")
        clamped_ids = np.minimum(data.view(ID_TYPE), len(tokens) - 1)
        return decode_utf8(
            joined(tokens.take(clamped_ids), offsets // ID_TYPE.itemsize)
        )

    return make_text_udf(lambda: decode_batch, "string")(ids)


def encode_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, binary token ``ids`` and ``n_tokens`` for every input row, including duplicate ids and texts.

    Null or empty text has no tokens.
    Long texts are not truncated, other columns are dropped, and empty input yields no rows.
    """
    encoded = docs.select(id_col, encode(text_col, tokenizer).alias("ids"))
    return encoded.withColumn("n_tokens", expr(f"length(ids) DIV {ID_TYPE.itemsize}"))


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 on to the non-printable bytes they encode. Other Latin-1 bytes encode themselves."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {0x100 + i: byte for i, byte in enumerate(non_printable)}


def _check_supported(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += (
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    )
    unsupported += (
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
