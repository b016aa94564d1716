"""Tests for token counts against the tokenizers library's WordPiece model."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from plumbline.llm import queries
from plumbline.llm.token_counts import (
    WordPieceAutomaton,
    Vocabulary,
    count_tokens,
    read_vocabulary,
    build_wordpiece_vocabulary,
)
from plumbline.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, hypothesis_settings


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_vocabulary(resolve_tokenizer_path(queries.COUNTING_VOCABULARY))


def build_wordpiece_model(tokens) -> WordPiece:
    return WordPiece(
        {token: id_ for id_, token in enumerate(["[UNK]", *tokens])},
        max_input_chars_per_word=10**6,
    )


def count_greedy_tokens(word: str, vocabulary: Vocabulary) -> int:
    count = 0
    while word:
        tokens = vocabulary.continuing if count else vocabulary.initial
        length = next(
            (
                length
                for length in range(min(len(word), 40), 0, -1)
                if word[:length] in tokens
            ),
            0,
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


def expected_counts(rows, vocabulary: Vocabulary):
    for doc_id, text in rows:
        counts = [
            count_greedy_tokens(word, vocabulary)
            for word in re.findall(r"[^\x20\x09-\x0d]+", text or "")
        ]
        yield doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)


@hypothesis_settings
@given(
    st.sets(
        st.builds(
            str.__add__,
            st.sampled_from(["", "##"]),
            st.text("abé", min_size=1, max_size=4),
        ),
        max_size=25,
    ),
    st.lists(st.text("aabbé#", min_size=1, max_size=12), max_size=20),
)
def test_automaton_counts_match_tokenizers_library(tokens, words):
    automaton = WordPieceAutomaton(build_wordpiece_vocabulary(tokens))
    model = build_wordpiece_model(tokens)
    for word in words:
        assert automaton.count(word) == sum(
            token.value != "[UNK]" for token in model.tokenize(word)
        )


def test_reads_vocabulary_from_json_and_text_files(tmp_path):
    tokens = ["[UNK]", "un", "##do"]
    Tokenizer(build_wordpiece_model(tokens[1:])).save(str(tmp_path / "pieces.json"))
    (tmp_path / "pieces.txt").write_text("\n".join(tokens))
    for name in ("pieces.json", "pieces.txt"):
        assert read_vocabulary(str(tmp_path / name)) == build_wordpiece_vocabulary(
            tokens
        )
    with pytest.raises(ValueError, match="BPE"):
        read_vocabulary(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


def test_counts_tokens_for_edge_case_rows_and_empty_input(
    odd_docs, no_docs, vocabulary
):
    assert_rows(
        count_tokens(odd_docs, vocabulary), expected_counts(EDGE_CASE_ROWS, vocabulary)
    )
    assert_rows(count_tokens(no_docs, vocabulary), [])


def test_word_piece_counts_query_matches_reference_on_sample(
    spark, sample_folder, sample_texts, vocabulary
):
    assert_rows(
        queries.word_piece_counts(spark, sample_folder),
        expected_counts(sample_texts.items(), vocabulary),
    )
