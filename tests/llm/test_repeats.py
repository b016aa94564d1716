"""Tests for substring deduplication against a brute-force count of every window."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import bwt, fragments, queries, repeats
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    PASSAGE,
    to_binary_array,
    hypothesis_settings,
    generate_text,
)

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=70).map(bytes)


def compute_removal_masks(texts: list[bytes], window: int) -> list[np.ndarray]:
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                mask[start : start + window] = True
    return masks


def expected_rows(rows, window: int):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(
        rows, texts, compute_removal_masks(texts, window)
    ):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        yield doc_id, len(text), boundaries[::2], boundaries[1::2], np.frombuffer(
            text, np.uint8
        )[~mask].tobytes()


def find_repeat_rows(docs_df, *args, **kwargs):
    result_df = repeats.remove_repeated_substrings(docs_df, *args, **kwargs)
    return result_df.select(
        "document.doc_id", "n_bytes", "spans.start", "spans.stop", "kept"
    )


@hypothesis_settings
@given(
    st.lists(small_alphabet_bytes.filter(len), min_size=1, max_size=4),
    st.integers(1, 30),
)
def test_bwt_merge_sorts_rotations_and_computes_common_prefix_lengths(texts, depth):
    shards = [bwt.transform(np.frombuffer(text, np.uint8)) for text in texts]
    prefixes = [
        (text * (depth + 1))[start : start + depth]
        for text, shard in zip(texts, shards)
        for start in shard.positions
    ]
    merged = bwt.merge([shard.bwt for shard in shards], depth)
    ordered = [prefixes[row] for row in merged.rows]
    assert ordered == sorted(prefixes)
    assert merged.common[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]
    shard_ids = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    assert merged.rows[
        np.argsort(shard_ids[merged.rows], kind="stable")
    ].tolist() == list(range(len(prefixes)))


@hypothesis_settings
@given(
    st.lists(small_alphabet_bytes, min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, ngram_size, extra_bytes
):
    window = ngram_size + extra_bytes
    anchors = {}
    covered = []
    splits = fragments.split_fragments(to_binary_array(texts), window, ngram_size)
    for text_idx, offset, length, anchor in zip(
        splits.text, splits.start, splits.length, splits.anchor
    ):
        for start in range(offset, offset + length - window + 1):
            covered.append((text_idx, start))
            assert (
                anchors.setdefault(texts[text_idx][start : start + window], anchor)
                == anchor
            )
    assert covered == [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]
    for content, count in Counter(
        texts[text_idx][start : start + window] for text_idx, start in covered
    ).items():
        assert (
            count == 1 or splits.sightings[splits.anchor == anchors[content]].sum() > 1
        )


def test_finds_duplicates_across_shards_within_bucket():
    texts = [
        f"<{PASSAGE}>",
        *(generate_text(seed, 50) for seed in range(200, 700)),
        f"[[{PASSAGE}]]",
    ]
    assert sum(map(len, texts)) > 2 * bwt.SHARD_BYTES
    spans, _ = fragments.find_duplicate_windows(
        to_binary_array(texts), np.ones(len(texts), int), 200
    )
    size = len(PASSAGE.encode())
    assert list(zip(*spans)) == [(0, 1, 1 + size), (len(texts) - 1, 2, 2 + size)]


def test_removes_only_repeated_bytes_from_edge_case_rows(odd_docs, monkeypatch):
    monkeypatch.setattr(repeats, "PART_WINDOWS", 700)
    assert_rows(find_repeat_rows(odd_docs), expected_rows(EDGE_CASE_ROWS, 200))


def test_resplitting_frequent_passage_preserves_exact_results(table, as_if_large):
    prefix = PASSAGE.encode()[:39].decode()
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {(PASSAGE, prefix, '')[n % 3]}{generate_text(-n - 500, 9)}",
        )
        for n in range(150)
    ]
    docs_df = table(rows, "doc_id long, text string")
    assert_rows(
        find_repeat_rows(docs_df, 40, bucket_bytes=600), expected_rows(rows, 40)
    )


def test_deduplication_preserves_columns_and_utf8_boundaries(table):
    # In UTF-8, "é" and "ê" share their first byte, and "é" and "ũ" share their last byte.
    rows = [
        (1, f"aé{PASSAGE}éb", 1),
        (2, f"cũ{PASSAGE}êd", 2),
        (3, PASSAGE, 3),
        (4, None, 4),
        (5, "", 5),
        (6, "short", 6),
    ]
    deduplicated_df = repeats.deduplicate_substrings(
        table(rows, "doc_id long, text string, spans int")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "spans"]
    assert_rows(deduplicated_df, [(1, "ab", 1), (2, "cd", 2), *rows[3:]])


def test_handles_empty_input_and_rejects_invalid_min_bytes(no_docs):
    assert_rows(find_repeat_rows(no_docs), [])
    with pytest.raises(ValueError, match="min_bytes"):
        repeats.remove_repeated_substrings(no_docs, 0)


def test_substring_removal_query_matches_reference_on_sample(
    spark, sample_folder, sample_texts
):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(starts),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, retained_bytes in expected_rows(
            list(sample_texts.items()), 200
        )
    ]
    assert_rows(queries.repeated_substring_removal(spark, sample_folder), expected)
