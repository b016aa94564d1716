"""Tests that sequence packing is valid and space-efficient, and that token IDs match the tokenizers library."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumbline.llm import packing, queries
from plumbline.llm.bin_slack import minimum_slack_patterns
from plumbline.llm.tokenizing import (
    text_encoder,
    token_ids,
    resolve_tokenizer_path,
    word_encoder,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    to_binary_array,
    hypothesis_settings,
)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(resolve_tokenizer_path(queries.PACKING_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return word_encoder(tokenizer_json), text_encoder(tokenizer_json)


def expected_pieces(
    rows, capacity: int, tokenizer_name: str = queries.PACKING_TOKENIZER
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_valid_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@hypothesis_settings
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_contains_longest_remaining_item_and_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for items, num_bins in minimum_slack_patterns(Counter(lengths), 20):
        for _ in range(num_bins):
            *others, longest = sorted(remaining.elements())
            sums = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert longest in items and sum(Counter(items).elements()) == max(
                total for total in sums if total <= 20
            )
            assert Counter(items) <= remaining
            remaining -= Counter(items)
    assert not remaining


def test_minimum_slack_beats_first_fit_decreasing_and_scales_to_large_counts():
    patterns = list(minimum_slack_patterns({3: 2 * 10**12, 2: 4 * 10**12}, 7))
    assert patterns == [({3: 1, 2: 2}, 2 * 10**12)]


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
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encode_by_word, encode_full_text = encoders
    assert encode_by_word(to_binary_array(texts)) == encode_full_text(
        to_binary_array(texts)
    )


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    packed = packing.pack_pieces(
        packing.split_into_pieces(odd_docs, queries.packing_token_ids(), 128), 128
    )
    assert_rows(
        packed.drop("sequence_id", "offset"), expected_pieces(EDGE_CASE_ROWS, 128)
    )
    rows = packed.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert count_valid_sequences(rows, 128) == len(sequences)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert row.offset in sequence.offsets and sequence.ids[
            4 * row.offset :
        ].startswith(row.ids)


def test_packs_pieces_with_skewed_lengths(table, as_if_large):
    pieces = table(
        [(7, "old")] * 3000 + [(n % 19 + 1, "old") for n in range(1000)],
        "length int, offset string",
    )
    rows = packing.pack_pieces(
        pieces.selectExpr("*", "monotonically_increasing_id() % 900 AS rank"), 50
    ).collect()
    patterns = minimum_slack_patterns(Counter(row.length for row in rows), 50)
    assert len(rows) == 4000 and count_valid_sequences(rows, 50) == sum(
        pattern.bins for pattern in patterns
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(odd_docs):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    with pytest.raises(ValueError, match="white space"):
        token_ids("text", path, by_word=True)
    assert_rows(
        packing.split_into_pieces(odd_docs, token_ids("text", path)),
        expected_pieces(EDGE_CASE_ROWS, 2048, queries.BYTE_TOKENIZER),
    )


def test_handles_empty_input_and_rejects_oversized_piece(no_docs, table):
    assert_rows(
        packing.pack_pieces(
            packing.split_into_pieces(no_docs, queries.packing_token_ids())
        ),
        [],
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(table([(9,)], "length int"), 8)


def test_query_packs_sample_with_near_optimal_sequence_count(
    spark, sample_folder, sample_texts
):
    rows = queries.packed_pieces(spark, sample_folder).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(sample_texts.items(), 2048)
    )
    assert (
        count_valid_sequences(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
