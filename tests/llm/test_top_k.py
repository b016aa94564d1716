"""Tests for bit-sliced top-k search against brute-force scoring of all pairs."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import bit_slices, queries, queries_sql, top_k
from tests.compare import assert_rows
from tests.llm.corpus import hypothesis_settings

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


@hypothesis_settings
@given(
    st.integers(1, 150),
    st.integers(1, 9),
    st.sampled_from([0, 1, 3, 700, 2**24]),
    st.integers(1, 12),
)
def test_block_search_returns_top_k_with_exact_scores(num_rows, dim, max_value, k):
    rng = np.random.default_rng([num_rows, dim, k])
    ids = rng.permutation(num_rows)
    vectors = rng.integers(-max_value, max_value + 1, (num_rows, dim))
    results = bit_slices.search(
        bit_slices.build_block(ids, vectors), ids[:4], vectors[:4], k
    )
    for query_id, query, (top_ids, scores) in zip(ids, vectors, results):
        ranking = sorted(
            pair for pair in zip(-vectors @ query, ids) if pair[1] != query_id
        )
        assert sorted(zip(-scores, top_ids)) == ranking[:k]


@pytest.mark.parametrize(
    ("attribute_bits", "weight_bits"), [(1, 1), (2, 12), (12, 2), (7, 5)]
)
def test_results_are_independent_of_quantization_bits(
    monkeypatch, attribute_bits, weight_bits
):
    monkeypatch.setattr(bit_slices, "ATTRIBUTE_BITS", attribute_bits)
    monkeypatch.setattr(bit_slices, "WEIGHT_BITS", weight_bits)
    rng = np.random.default_rng(5)
    near_ties = rng.integers(-900, 900, (40, 3)).repeat(10, axis=0) + rng.integers(
        -2, 3, (400, 3)
    )
    ids = np.arange(len(near_ties))
    results = bit_slices.search(
        bit_slices.build_block(ids, near_ties), ids, near_ties, 6
    )
    for query_id, (top_ids, _) in enumerate(results):
        ranking = np.argsort(-near_ties @ near_ties[query_id], kind="stable")
        assert top_ids.tolist() == ranking[ranking != query_id][:6].tolist()


@hypothesis_settings
@given(
    st.lists(st.integers(0, 63), min_size=1, max_size=130),
    st.integers(1, 20),
    st.integers(0, 63),
)
def test_bit_sliced_ranking_and_comparison_match_integer_results(values, k, threshold):
    sums = np.array(values)
    sum_slices = bit_slices.pack_bitmap(sums >> np.arange(6)[:, None] & 1 == 1)
    assert (
        bit_slices.kth_highest(sum_slices, bit_slices.pack_bitmap(sums >= 0), k)
        == sorted(values + [0] * k)[-k]
    )
    assert (
        bit_slices.unpack_bitmap(bit_slices.at_least(sum_slices, threshold))[
            : len(sums)
        ].tolist()
        == (sums >= threshold).tolist()
    )


@pytest.mark.parametrize(("stretch", "copies"), [(1, 1), (3, 1), (100, 1), (100, 700)])
def test_candidate_set_stays_small_with_large_norms_and_duplicates(
    monkeypatch, stretch, copies
):
    vectors = np.random.default_rng(6).normal(0, 128, (2000, 64)).astype(int)
    ids = np.arange(2000)
    decoded = []
    vectors[-copies:] = stretch * vectors[-1]
    decode_vectors = bit_slices.vectors_of
    monkeypatch.setattr(
        bit_slices,
        "vectors_of",
        lambda block, rows: decoded.append(rows) or decode_vectors(block, rows),
    )
    results = bit_slices.search(
        bit_slices.build_block(ids, vectors), ids[::100], vectors[::100], 10
    )
    for query_id, (top_ids, _) in zip(ids[::100], results):
        ranking = np.argsort(-vectors @ vectors[query_id], kind="stable")
        assert top_ids.tolist() == ranking[ranking != query_id][:10].tolist()
    assert max(map(len, decoded)) < 0.05 * len(ids)


def test_raises_when_scores_overflow_int64():
    vectors = np.array([[2**40], [-(2**40)]])
    with pytest.raises(OverflowError):
        bit_slices.search(
            bit_slices.build_block(np.arange(2), vectors), np.arange(2), vectors, 1
        )


def test_tiled_search_matches_brute_force_on_edge_case_rows(table, as_if_large):
    valid_rows = list(
        enumerate((np.random.default_rng(3).integers(-9, 9, (60, 4)) / 4096).tolist())
    )
    valid_rows += [(n, valid_rows[0][1]) for n in range(60, 90)] + [
        valid_rows[5],
        (-10, []),
        (100, [0.5] * 6),
        (101, [-0.25]),
    ]
    invalid_rows = [
        (None, [1.0] * 4),
        (110, None),
        (120, [1.0, None]),
        (130, [math.nan]),
        (140, [-math.inf, 1.0]),
    ]
    vectors_df = table(valid_rows + invalid_rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS block", "3 AS score", "4 AS vector"
    )
    result_df = top_k.search(
        top_k.build_index(vectors_df, block_values=180),
        vectors_df.filter("vec_id % 5 = 0"),
        7,
        batch_values=100,
    )
    expected = []
    for query_id, query in dict(valid_rows).items():
        scores = [
            (
                -sum(
                    math.floor(1024 * x) * math.floor(1024 * y)
                    for x, y in zip(query, row)
                ),
                id_,
            )
            for id_, row in valid_rows
        ]
        top_matches = (
            sorted(pair for pair in scores if pair[1] != query_id)[:7]
            if query_id % 5 == 0
            else []
        )
        expected += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(top_matches, 1)
        ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(0, [1.0]), (1, [-1.0])], [(0, 1, 1, -(1024**2))])],
)
def test_small_tables_return_fewer_than_k_rows(table, rows, expected):
    vectors_df = table(rows, VECTORS_SCHEMA)
    assert_rows(
        top_k.search(top_k.build_index(vectors_df), vectors_df.filter("vec_id = 0")),
        expected,
    )


def test_top_inner_products_query_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries_sql.TOP_INNER_PRODUCTS).fetchall()
    assert expected
    assert_rows(queries.top_inner_products(spark, sample_folder), expected)
