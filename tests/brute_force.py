"""Brute-force reference implementations for validating the distributed models."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd


def md5_draw(key: int, seed: int = 92) -> str:
    return hashlib.md5(f"{key}|{seed}".encode()).hexdigest()


def nearest_neighbors(
    train: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of the ``k`` nearest training points."""
    distances = np.sqrt(
        sum(np.square(column - value) for column, value in zip(train.T, query))
    )
    nearest = np.lexsort((ids, distances))[:k]
    return nearest, distances[nearest]


def logistic_probabilities(
    train: np.ndarray, labels: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Predict probabilities after minimizing summed log loss plus half the squared weights with Newton's method."""
    design = np.c_[np.ones(len(train)), train]
    penalty = np.diag([0.0] + [1.0] * train.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (p * (1 - p)) @ design + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ weights)
    return 1 / (1 + np.exp(-weights[0] - queries @ weights[1:]))


def decision_tree_predictions(
    train: np.ndarray, labels: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Predict classes with an unpruned decision tree, built recursively from exact Gini splits."""
    best_split = (np.inf, None, None)
    for feature in range(train.shape[1] if labels.min() < labels.max() else 0):
        order = np.argsort(train[:, feature])
        values = train[order, feature]
        left_pos = labels[order].cumsum()[:-1]
        n_left = np.arange(1, len(values))
        n_right = len(values) - n_left
        right_pos = labels.sum() - left_pos
        impurity = (
            left_pos * (n_left - left_pos) / n_left
            + right_pos * (n_right - right_pos) / n_right
        )
        impurity[values[:-1] == values[1:]] = np.inf
        if impurity.min() < best_split[0]:
            best_split = (
                impurity.min(),
                feature,
                values[impurity.argmin() : impurity.argmin() + 2].mean(),
            )
    predictions = np.full(len(queries), int(2 * labels.sum() > len(labels)))
    if best_split[1] is not None:
        for is_right in (False, True):
            train_mask, query_mask = (
                (points[:, best_split[1]] > best_split[2]) == is_right
                for points in (train, queries)
            )
            predictions[query_mask] = decision_tree_predictions(
                train[train_mask], labels[train_mask], queries[query_mask]
            )
    return predictions


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - np.asarray(centers)).sum(axis=2)


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia of ten converged runs of Lloyd's algorithm, each initialized from random rows."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(10):
        centers, prev_centers = rng.choice(points, k, replace=False), None
        while not np.array_equal(centers, prev_centers):
            assignments = squared_distances(points, centers).argmin(axis=1)
            means = [
                (
                    points[assignments == n].mean(axis=0)
                    if n in assignments
                    else centers[n]
                )
                for n in range(k)
            ]
            centers, prev_centers = np.array(means), centers
        inertias.append(squared_distances(points, centers).min(axis=1).sum())
    return min(inertias)


def inclusion_probabilities(weights: np.ndarray, sample_size: int) -> np.ndarray:
    """Compute weighted inclusion probabilities, capping and rescaling until none exceeds 1."""
    weights = np.maximum(weights, 0)
    if (weights > 0).sum() <= sample_size:
        return (weights > 0).astype(float)
    capped = np.zeros(len(weights), bool)
    while True:
        probabilities = np.where(
            capped, 1, (sample_size - capped.sum()) * weights / weights[~capped].sum()
        )
        if probabilities.max() <= 1:
            return probabilities
        capped = probabilities >= 1


def neighbor_recall(points: pd.DataFrame, results: pd.DataFrame, k: int) -> float:
    """Return the fraction of neighbors in ``results`` that are within the true k-th nearest distance.

    The first column of ``results`` holds the query IDs. Asserts that every point has k distinct neighbors (or all
    other points, if fewer), sorted by distance and with correct distances.
    """
    hits = []
    neighbors_by_id = dict(list(results.groupby(results.columns[0])))
    assert sorted(neighbors_by_id) == sorted(points.index)
    for key, neighbors in neighbors_by_id.items():
        distances = pd.Series(
            np.linalg.norm(points.values - points.loc[key].values, axis=1), points.index
        ).drop(key)
        assert (
            neighbors.neighbor_id.nunique() == len(neighbors) == min(k, len(distances))
            and neighbors.distance.is_monotonic_increasing
        )
        assert np.allclose(
            neighbors.distance, distances[neighbors.neighbor_id], rtol=1e-9, atol=1e-12
        )
        hits += (
            neighbors.distance
            <= np.sort(distances.values)[len(neighbors) - 1] * (1 + 1e-9)
        ).tolist()
    return np.mean(hits)
