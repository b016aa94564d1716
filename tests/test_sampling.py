"""Test splits and samples for exact sizes, unbiased selection and independence from input order."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from plumbline.operators import sampling
from plumbline.operators.sampling import (
    Population,
    WeightedPopulation,
    stratified_split,
)
from plumbline.plans import cards, films
from plumbline.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_rows, collect_rows


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(params=["one pass", "several passes"])
def border_passes(request, monkeypatch):
    if request.param == "several passes":
        monkeypatch.setattr(sampling, "BUCKET_DIGITS", 1)
        monkeypatch.setattr(sampling, "MAX_BORDER_ROWS", 3)


@pytest.mark.usefixtures("border_passes")
def test_stratified_split_holds_out_smallest_hashes_per_class(table):
    keys_by_label = {
        "big": range(2000),
        "five": range(-5, 0),
        "one": [5000],
        "unlisted": [5001],
        None: [5002],
    }
    df = table(
        [(key, label) for label, keys in keys_by_label.items() for key in keys],
        "id bigint, label string",
    )
    expected = [
        (key, label, "test" if rank < test_size else "train")
        for label, test_size in {"big": 600, "five": 2, "one": 0}.items()
        for rank, key in enumerate(
            sorted(keys_by_label[label], key=brute_force.md5_draw)
        )
    ]
    assert_rows(
        stratified_split(
            df, "id", "label", ["big", "five", "one", "absent"], Fraction(3, 10), 92
        ),
        expected,
    )


@pytest.mark.usefixtures("border_passes")
def test_sample_without_replacement_is_exact_uniform_and_deterministic(spark):
    df = spark.range(10_000)
    sample = collect_rows(Population(df, "id", 1).without_replacement(3000))
    assert sorted(draw_no for draw_no, _ in sample) == list(range(1, 3001))
    assert len({key for _, key in sample}) == 3000
    assert all(
        abs(count - 300) < 5 * math.sqrt(300)
        for count in Counter(key // 1000 for _, key in sample).values()
    )
    assert (
        collect_rows(Population(df.repartition(3), "id", 1).without_replacement(3000))
        == sample
    )
    assert collect_rows(Population(df, "id", 2).without_replacement(3000)) != sample


def test_sample_is_independent_of_shuffle_partition_count(spark, monkeypatch):
    sample = collect_rows(
        Population(spark.range(500), "id", 1).without_replacement(100)
    )
    monkeypatch.setattr(sampling, "shuffle_partitions", lambda session: 20_000)
    assert (
        collect_rows(Population(spark.range(500), "id", 1).without_replacement(100))
        == sample
    )


def test_sample_larger_than_table_returns_all_rows(spark, odd_folder):
    expected_df = read_table(spark, odd_folder, "card_transactions").select(
        "txn_id", "amount", "fraud_class"
    )
    assert_rows(
        cards.card_fixed_size_sample(spark, odd_folder).drop("draw_no"),
        collect_rows(expected_df),
    )


def test_replicate_overlap_matches_independent_sampling(spark):
    replicates = to_pandas(
        Population(spark.range(10), "id", 3).replicates([5, 11], 200)
    )
    samples = replicates.groupby("replicate_no").id.agg(set).tolist()
    assert set(replicates.sample_size) == {5} and {
        len(sample) for sample in samples
    } == {5}
    assert np.mean([len(a & b) for a, b in zip(samples, samples[1:])]) == pytest.approx(
        2.5, abs=0.3
    )


@pytest.mark.parametrize("sample_size", [0, 1, 150, 390, 400, 1000])
def test_inclusion_probabilities_are_capped_and_sum_to_sample_size(table, sample_size):
    weights = np.r_[np.random.default_rng(2).lognormal(0, 0.7, 399), 1e6, 0, -3]
    population = WeightedPopulation(
        table(enumerate(weights), "id int, weight double"), "weight"
    )
    probabilities_df = population.inclusion_probabilities({"only": sample_size}).select(
        "id", "probability"
    )
    assert_rows(
        probabilities_df,
        enumerate(brute_force.inclusion_probabilities(weights, sample_size)),
    )


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scores(spark, folder):
    scores = (
        to_pandas(read_table(spark, folder, "game_films"))
        .set_index("line_no")
        .critic_score.sort_index()
    )
    return scores[np.isfinite(scores)]


@pytest.fixture(scope="module")
def sizes(scores):
    return {"fixed": 20, "scaled": 20 * len(scores) // 42}


@pytest.fixture(scope="module")
def samples(spark, folder):
    return {
        "with_replacement": to_pandas(films.sample_with_replacement(spark, folder)),
        "systematic": to_pandas(films.systematic_sample(spark, folder)),
    }


def test_sample_with_replacement_has_expected_distinct_count(samples, scores, sizes):
    for design, size in sizes.items():
        sample = samples["with_replacement"].query("design == @design")
        assert sorted(sample.draw_no) == list(range(1, size + 1))
        assert scores[sample.line_no].tolist() == sample.critic_score.tolist()
        expected_distinct = len(scores) * (1 - (1 - 1 / len(scores)) ** size)
        assert abs(sample.line_no.nunique() - expected_distinct) <= math.sqrt(size)


def test_systematic_sample_selects_at_unit_steps_of_cumulative_probability(
    samples, scores, sizes
):
    for design, size in sizes.items():
        sample = samples["systematic"].query("design == @design").sort_values("draw_no")
        (start,) = set(sample.start_point)
        probabilities = brute_force.inclusion_probabilities(scores.to_numpy(), size)
        indices = np.searchsorted(probabilities.cumsum(), start + np.arange(size))
        assert 0 < start < 1 and sample.draw_no.tolist() == list(range(1, size + 1))
        assert sample.line_no.tolist() == scores.index[indices].tolist()
        assert sample.probability.to_numpy() == pytest.approx(probabilities[indices])


def test_method_comparison_and_histograms_match_scaled_samples(
    spark, folder, samples, scores, sizes
):
    size = sizes["scaled"]
    comparison_rows = []
    histogram_rows = []
    probabilities = {
        "with_replacement": np.full(len(scores), size / len(scores)),
        "systematic": brute_force.inclusion_probabilities(scores.to_numpy(), size),
    }
    for method, sample in samples.items():
        sample_scores = sample.query("design == 'scaled'").critic_score
        for score, count in Counter(scores).items():
            observed = int((sample_scores == score).sum())
            expected = probabilities[method][scores == score].sum()
            comparison_rows.append(
                (
                    method,
                    score,
                    count,
                    100 * count / len(scores),
                    expected,
                    observed,
                    100 * observed / size,
                )
            )
        for low in range(0, 100, 10):
            observed = int(
                sample_scores.between(
                    low, low + 10, inclusive="right" if low else "both"
                ).sum()
            )
            histogram_rows.append(
                (
                    method,
                    low,
                    low + 10,
                    observed,
                    observed / 10 / sample_scores.between(0, 100).sum(),
                )
            )
    assert_rows(films.sampling_method_comparison(spark, folder), comparison_rows)
    assert_rows(films.sample_score_histograms(spark, folder), histogram_rows)


def test_central_limit_summary_matches_replicates(spark, folder, scores):
    replicates = to_pandas(films.replicate_sample_means(spark, folder))
    expected = []
    for size, group in replicates.groupby("sample_size"):
        assert (
            sorted(group.replicate_no) == list(range(1, 21))
            and group.line_nos.map(tuple).is_unique
        )
        assert all(
            list(lines) == sorted(set(lines)) and len(lines) == size
            for lines in group.line_nos
        )
        assert group.sample_mean.tolist() == pytest.approx(
            [scores[lines].mean() for lines in group.line_nos]
        )
        means, std_error = group.sample_mean, scores.std() * math.sqrt(
            (1 - size / len(scores)) / size
        )
        assert (
            abs(means.mean() - scores.mean()) <= 1.2 * std_error
            and 0.3 * std_error <= means.std() <= 2 * std_error
        )
        densities = [
            means.between(low, low + 10, "right" if low else "both").sum() / 200
            for low in range(0, 100, 10)
        ]
        expected.append(
            (
                size,
                scores.mean(),
                scores.std(),
                std_error,
                sorted(means),
                means.mean(),
                means.std(),
                densities,
            )
        )
    assert [row[0] for row in expected] == [4, 8, 12]
    assert_rows(films.central_limit_summary(spark, folder), expected)
