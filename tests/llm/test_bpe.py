"""Tests for byte-level BPE: parity with the tokenizers library and lossless round trips."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from plumbline.llm import bpe, queries
from plumbline.llm.merges import MergeTable
from plumbline.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    to_binary_array,
    hypothesis_settings,
)


@pytest.fixture(scope="module")
def ours() -> bpe.ByteBpe:
    return bpe.ByteBpe(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_with_library(tokenizer: Tokenizer, text: str | None) -> bytes:
    return pack_token_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)


@hypothesis_settings
@given(
    st.lists(
        st.one_of(
            st.text(),
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        ),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_library_for_arbitrary_text(ours, library, texts):
    assert ours.encoder()(to_binary_array(texts)).to_pylist() == [
        encode_with_library(library, text) for text in texts
    ]


def test_encode_matches_library_for_all_latin_characters(ours, library):
    texts = [
        f"a{char}1{char}. {char}{char} x"
        for char in map(chr, range(ord(bpe.FIRST_UNSTABLE_CHAR)))
    ]
    assert ours.encoder()(to_binary_array(texts)).to_pylist() == [
        encode_with_library(library, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_with_unreachable_tokens_match_library(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens[:5])
        if "".join(pair := pair[:: rng.choice([1, -1])]) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    vocab = {bytes([byte]): byte for byte in range(256)} | {
        token.encode(): 256 + n for n, token in enumerate(tokens[2:])
    }
    merge_table = MergeTable(
        vocab, [(left.encode(), right.encode()) for left, right in merges]
    )
    model = BPE({token: vocab[token.encode()] for token in tokens}, merges)
    words = tokens + [
        "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(200)
    ]
    assert merge_table.encode(to_binary_array(words)).to_pylist() == [
        pack_token_ids([token.id for token in model.tokenize(word)]) for word in words
    ]


def test_falls_back_to_exact_merge_only_when_greedy_encoding_is_wrong(
    ours, sample_texts, monkeypatch
):
    words = sorted(
        {
            f" {word}".encode()
            for word in sample_texts[min(sample_texts)].split()
            if word.isalpha()
        }
        | {b" the"}
    )
    greedy_ids = {
        word: ours.table.trie.greedy(
            np.frombuffer(word, np.uint8), np.array([0, len(word)])
        )[0]
        for word in words
    }
    mismatched_words = [
        word
        for word in words
        if greedy_ids[word].tolist() != ours.table.merge_exactly(word)
    ]
    fallback_words = []
    monkeypatch.setattr(
        MergeTable, "merge_exactly", lambda _, word: fallback_words.append(word) or [0]
    )
    ours.table.encode(to_binary_array(words))
    assert fallback_words == mismatched_words and 0 < len(mismatched_words) < len(words)


def test_edge_case_rows_round_trip(odd_docs, no_docs, ours, library):
    encoded = bpe.encode_documents(odd_docs, ours).withColumn(
        "text", bpe.decode("ids", ours)
    )
    expected_ids = [encode_with_library(library, text) for _, text in EDGE_CASE_ROWS]
    assert_rows(
        encoded,
        [
            (doc_id, ids, len(ids) // 4, text or "")
            for (doc_id, text), ids in zip(EDGE_CASE_ROWS, expected_ids)
        ],
    )
    assert_rows(bpe.encode_documents(no_docs, ours), [])


def test_decode_matches_library_for_arbitrary_ids(table, ours, library):
    rng = random.Random(1)
    sequences = [
        [rng.choice([rng.randrange(300), rng.randrange(52_000)]) for _ in range(9)]
        for _ in range(300)
    ]
    df = table(
        [(n, pack_token_ids(ids)) for n, ids in enumerate(sequences)] + [(-1, None)],
        "n int, ids binary",
    )
    expected = [
        (n, library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(sequences)
    ]
    assert_rows(df.select("n", bpe.decode("ids", ours)), [*expected, (-1, "")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(resolve_tokenizer_path(queries.PACKING_TOKENIZER))


def test_round_trip_query_returns_expected_hashes_on_sample(
    spark, sample_folder, sample_texts, library
):
    ids_by_doc = {
        doc_id: encode_with_library(library, text)
        for doc_id, text in sample_texts.items()
    }
    expected = [
        (
            doc_id,
            len(packed_ids) // 4,
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(sample_texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, packed_ids in ids_by_doc.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, sample_folder), expected)
