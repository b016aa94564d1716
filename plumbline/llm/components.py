"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, least, lit, struct, xxhash64

from plumbline.operators.joins import LookupSpec, lookup
from plumbline.session import scratch_table

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return a component ``label`` for every ``node`` in ``edges``, whose endpoints are columns ``a`` and ``b``.

    Each round labels every node with the lowest-hash member of its neighborhood and contracts nodes with equal labels,
    which shrinks the graph by a constant factor. Once at most ``max_edges_per_task`` edges remain, a single task
    finishes with union-find.
    """
    edges = scratch_table(edges.select("a", "b"), "links")
    round_labels = []
    while not round_labels or edges.count() > max_edges_per_task:
        round_labels.append(
            scratch_table(_min_neighbor_labels(edges, seed=len(round_labels)), "labels")
        )
        edges = scratch_table(_contract_edges(edges, round_labels[-1]), "links")
    components = edges.coalesce(1).mapInArrow(_union_find, "node long, label long")
    for labels in reversed(round_labels):
        component_lookup = LookupSpec.by(
            scratch_table(components.toDF("label", "final"), "labels"), "label"
        )
        components = lookup(labels, component_lookup, spread_by="node").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return components


def _min_neighbor_labels(edges: DataFrame, seed: int) -> DataFrame:
    priorities = (
        struct(xxhash64(col, lit(seed)).alias("hash"), F.col(col).alias("node"))
        for col in "ab"
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*priorities).alias("draw")
    )
    return endpoints.groupBy("node").agg(F.min("draw")["node"].alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    label_lookups = (
        LookupSpec(labels.toDF("node", f"new_{col}"), {"node": col}) for col in "ab"
    )
    contracted = lookup(edges, *label_lookups, spread_by="a, b").filter(
        "new_a != new_b"
    )
    return contracted.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each root to its lowest neighboring root and compress paths until no edge connects two trees."""
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    nodes, edges = np.unique(
        np.concatenate([np.empty((0, 2), np.int64), *edge_arrays]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "label": nodes[parent]})
