"""Compare classifiers and clustering with brute force, including cells small enough to cover every code path."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from plumbline.plans import cards
from plumbline.sources.tables import read_table
from plumbline.studies import fraud
from tests import brute_force
from tests.compare import assert_rows
from tests.made_up import write_tables

FEATURES = list(fraud.FEATURES)
POINTS_SCHEMA = "id bigint, label int, x double, y double, z double"
TIED_AND_ADJACENT_VALUES = [-3, 0, 1, 1 + 2**-52, 2.5, 1e9]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def standardize(pdf: pd.DataFrame, fit_pdf: pd.DataFrame) -> np.ndarray:
    return (
        (pdf[FEATURES] - fit_pdf[FEATURES].mean()) / fit_pdf[FEATURES].std(ddof=0)
    ).to_numpy()


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def measured(spark, folder):
    transactions = to_pandas(read_table(spark, folder, "card_transactions")).set_index(
        "txn_id"
    )
    return transactions[np.isfinite(transactions[FEATURES]).all(axis=1)]


@pytest.fixture(scope="module")
def split(measured):
    """Return the rows with a valid label, followed by their training and test splits."""
    labeled = measured[measured.fraud_class.isin([0, 1])].astype({"fraud_class": int})
    ids_by_class = (
        sorted(group.index, key=brute_force.md5_draw)
        for _, group in labeled.groupby("fraud_class")
    )
    test_ids = [
        txn_id for ids in ids_by_class for txn_id in ids[: (3 * len(ids) + 5) // 10]
    ]
    return labeled, labeled.drop(test_ids), labeled.loc[test_ids]


def brute_force_neighbors(train, test, fit_pdf, k):
    points = standardize(train, fit_pdf)
    return [
        brute_force.nearest_neighbors(points, train.index, query, k)
        for query in standardize(test, fit_pdf)
    ]


def test_logistic_regression_converges_to_optimum(spark, folder, split):
    labeled, train, test = split
    scored = to_pandas(cards.logistic_predictions(spark, folder)).set_index("txn_id")
    expected = brute_force.logistic_probabilities(
        standardize(train, labeled),
        train.fraud_class.to_numpy(),
        standardize(test, labeled),
    )
    assert len(scored) == len(test)
    assert scored.fraud_probability[test.index].to_numpy() == pytest.approx(
        expected, rel=0.005
    )
    assert (scored.predicted_class == (scored.fraud_probability > 0.5)).all()


def test_knn_predictions_match_brute_force(spark, folder, split):
    _, train, test = split
    expected = []
    for (txn_id, label), (indices, distances) in zip(
        test.fraud_class.items(), brute_force_neighbors(train, test, train, 3)
    ):
        votes = int(train.fraud_class.iloc[indices].sum())
        expected.append(
            (
                txn_id,
                label,
                votes,
                int(votes > 1),
                int(train.index[indices[0]]),
                distances[-1],
            )
        )
    assert_rows(cards.knn_predictions(spark, folder), expected)


def test_knn_sweep_reports_accuracy_for_each_k(spark, folder, split):
    labeled, train, test = split
    classes = train.fraud_class.to_numpy()[
        [indices for indices, _ in brute_force_neighbors(train, test, labeled, 9)]
    ]
    correct_counts = [
        int(((2 * classes[:, :k].sum(axis=1) > k) == test.fraud_class).sum())
        for k in range(1, 10)
    ]
    best_k = correct_counts.index(max(correct_counts)) + 1
    expected = [
        (k, len(test), count, count / len(test), k == best_k)
        for k, count in enumerate(correct_counts, 1)
    ]
    assert_rows(cards.knn_accuracy_sweep(spark, folder), expected)


@pytest.fixture
def points(table):
    def make_points(coordinates, labels=None, first_id=0):
        labels = np.zeros(len(coordinates), int) if labels is None else labels
        ids = first_id + np.random.default_rng(0).permutation(len(labels))
        return (
            table(zip(ids, labels, *np.asarray(coordinates, float).T), POINTS_SCHEMA),
            ids,
        )

    return make_points


def test_decision_tree_is_as_accurate_as_exact_tree(spark, folder, split):
    labeled, train, test = split
    result = to_pandas(cards.decision_tree_predictions(spark, folder)).set_index(
        "txn_id"
    )
    assert sorted(result.index) == sorted(labeled.index)
    assert set(result.query("split == 'test'").index) == set(test.index)
    for pdf in (train, test):
        exact = brute_force.decision_tree_predictions(
            train[FEATURES].values, train.fraud_class.values, pdf[FEATURES].values
        )
        accuracy_gap = (exact == pdf.fraud_class).mean() - (
            result.predicted_class[pdf.index] == pdf.fraud_class
        ).mean()
        assert accuracy_gap <= (0 if pdf is train else 1 / np.sqrt(len(pdf)))
    majority_class = result.loc[train.index].groupby("leaf_id").fraud_class.mean() > 0.5
    assert result.predicted_class.tolist() == majority_class[result.leaf_id].tolist()
    assert labeled.join(result.leaf_id).groupby(FEATURES).leaf_id.nunique().max() == 1


@pytest.mark.parametrize("query", [cards.kmeans_clusters, cards.kmeans_sample_clusters])
def test_kmeans_centroids_converge_to_cluster_means(spark, folder, measured, query):
    assignments = to_pandas(query(spark, folder)).set_index("txn_id")
    assert sorted(assignments.index) == sorted(measured.index)
    scaled = standardize(measured.loc[assignments.index], measured)
    assert assignments[["v4_scaled", "v11_scaled"]].to_numpy() == pytest.approx(
        scaled[:, :2]
    )
    means = np.array(
        [
            scaled[assignments.cluster == cluster_id].mean(axis=0)
            for cluster_id in (0, 1)
        ]
    )
    distances = np.linalg.norm(scaled - means[assignments.cluster], axis=1)
    assert np.sqrt(assignments.squared_distance.to_numpy()) == pytest.approx(
        distances, abs=0.021
    )
    assert assignments.squared_distance.sum() <= 1.01 * brute_force.best_inertia(
        scaled, 2
    )


def test_inertia_curve_matches_centroids_and_is_near_optimal(spark, folder, measured):
    scaled = standardize(measured, measured)
    curve = sorted(cards.kmeans_inertia_curve(spark, folder).collect())
    assert [(row.k, len(row.centers), row.row_count) for row in curve] == [
        (k, k, len(scaled)) for k in range(1, 9)
    ]
    for row in curve:
        assert row.inertia == pytest.approx(
            brute_force.squared_distances(scaled, row.centers).min(axis=1).sum()
        )
        assert row.inertia <= 1.05 * brute_force.best_inertia(scaled, row.k)


def test_fixed_size_queries_sample_same_50000_rows(spark, tmp_path):
    values = (
        np.random.default_rng(10).normal(size=(60_000, len(FEATURES)))
        + 9 * (np.arange(60_000) % 2)[:, None]
    )
    rows = [
        {"txn_id": txn_id, **dict(zip(FEATURES, row))}
        for txn_id, row in enumerate(values.tolist())
    ]
    folder = write_tables(tmp_path, {"card_transactions": rows})
    sampled, clustered = (
        to_pandas(query(spark, folder))
        for query in (cards.card_fixed_size_sample, cards.kmeans_sample_clusters)
    )
    assert len(sampled) == sampled.txn_id.nunique() == 50_000 and sorted(
        sampled.txn_id
    ) == sorted(clustered.txn_id)
    assert sampled.txn_id.mean() == pytest.approx(30_000, rel=0.01)
    assert ((clustered.txn_id + clustered.cluster) % 2).nunique() == 1
