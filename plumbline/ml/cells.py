"""Partition points by tree leaf (cell), so that each task processes a bounded region of the feature space."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, broadcast
from pyspark.sql.types import LongType, StructType

from plumbline.ml.splits import SplitTree
from plumbline.operators.grouping import aggregate
from plumbline.session import shuffle_partitions, small_frame


def point_expr(features: Sequence[str]) -> str:
    """Return a SQL expression that combines the features into an array column named ``point``."""
    return f"array({', '.join(f'double({name})' for name in features)}) AS point"


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of points to a matrix with one row per point."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy().reshape(len(points), -1)


def to_list_array(
    list_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists, where ``list_indices`` gives the target list of each value."""
    order = np.argsort(list_indices, kind="stable")
    offsets = np.searchsorted(list_indices[order], np.arange(num_lists + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values.take(order))


def with_cell(df: DataFrame, tree: SplitTree) -> DataFrame:
    """Add a ``cell`` column with the leaf of ``tree`` that contains each row's ``point``.

    The UDF is marked nondeterministic only to keep Spark from re-evaluating it in a join's null check.
    """
    if len(tree.feature) == 1:
        return df.selectExpr("*", "0L AS cell")

    def find_leaves(points: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(to_matrix(points)))

    return df.withColumn(
        "cell", arrow_udf(find_leaves, LongType()).asNondeterministic()("point")
    )


def cogroup_by_cell(
    query_df: DataFrame,
    reference_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    rows_per_lane: int,
    spread_by: str,
) -> DataFrame:
    """Apply ``func`` to the query rows of each ``cell`` together with all of that cell's reference rows.

    A cell has a bounded number of reference rows but any number of query rows. Above ``rows_per_lane``, the query
    rows are salted by ``spread_by`` into subgroups (lanes), and the reference rows are replicated to each lane.
    The lane mapping, one row per cell, is broadcast. Lanes are numbered so that they go to tasks round-robin.
    """
    spark = query_df.sparkSession
    lane_counts = sorted(
        aggregate(
            query_df, ["cell"], f"int(ceil(count(*) / {rows_per_lane}))"
        ).collect()
    )
    *lane_offsets, total_lanes = accumulate(
        (count for _, count in lane_counts), initial=0
    )
    lane_ranges = [(*row, offset) for row, offset in zip(lane_counts, lane_offsets)]
    lanes_df = broadcast(
        small_frame(spark, lane_ranges, "cell bigint, lanes int, first_lane int")
    )
    num_partitions = min(max(total_lanes, 1), 4 * shuffle_partitions(spark))

    def group_by_lane(df: DataFrame, lane_expr: str) -> GroupedData:
        assigned_df = df.join(lanes_df, "cell").selectExpr(
            *df.columns, f"{lane_expr} AS lane"
        )
        return assigned_df.repartitionById(num_partitions, "lane").groupBy("lane")

    salted = group_by_lane(
        query_df, f"first_lane + pmod(hash({spread_by}, 'lane'), lanes)"
    )
    replicated = group_by_lane(
        reference_df, "explode(sequence(first_lane, first_lane + lanes - 1))"
    )
    return salted.cogroup(replicated).applyInArrow(
        lambda query, ref: func(query.drop_columns("lane"), ref), schema
    )
