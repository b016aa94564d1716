"""A prefix trie that finds conversations with the same leading turns and the tokens saved by sharing those prefixes.

Conversations are sorted by path so that every subtree is a contiguous range, then split into shards that fit in task
memory. Each shard computes statistics for its own trie. A node that spans several shards lies on the spine of each,
and only these few rows are merged. This avoids skew: even a first turn or an entire conversation shared by a third of
the dataset is not sent to a single task.

Very long conversations are split into segments. Segments with the same preceding turns form a separate trie, whose
root is the stub node where the preceding segments end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct

from plumbline.llm.conversation_paths import SEGMENT_KEY, split_paths, turn_hash
from plumbline.llm.steps import materialize
from plumbline.llm.texts import SLICE_BYTES, slices, utf8_bytes
from plumbline.llm.trie_shards import SHARD_NODES_SCHEMA, compute_shard_nodes
from plumbline.operators.grouping import aggregate, union_all
from plumbline.operators.joins import LookupSpec, lookup

SEGMENT_TURNS = 1024
NODE_KEY = ("conv_id", "depth")
COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_ZERO_SUBTREE_TOTALS = ("0L AS leaves_below", "0L AS saved_below")


class PrefixTrie(NamedTuple):
    """A trie in which each node is a prefix of turns, and its members are the conversations with that prefix.

    ``nodes`` is keyed by the smallest member ``conv_id`` and ``depth``. It contains ``parent_conv_id``, the member
    count ``n_convs``, ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``.
    ``endings`` uses the same key and lists the members that end at each node. A node may have several such rows,
    whose ``ends`` are ascending when ordered by ``shard``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Column | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    segment_turns: int = SEGMENT_TURNS,
    shard_bytes: int = SLICE_BYTES,
) -> PrefixTrie:
    """Build the prefix trie of all conversations in ``turns``, with the root at depth 0.

    ``conversations`` optionally lists unique ids; those without turns end at the root. Turns are equal if their roles
    and full texts match, treating null as empty. A node saves its last turn's ``tokens`` (by default, the text's UTF-8
    byte length) for all but one of its members. ``tokens`` must be the same for equal turns, and null counts as 0.

    Turns are ordered by turn number, nulls first, with ties broken by a hash of role and text. Duplicate rows count as
    additional turns. Rows with a null id are dropped, other columns are ignored, and there is no root if there are no
    conversations. ``segment_turns`` and ``shard_bytes`` limit per-task memory and do not affect the result.
    """
    weight = coalesce(
        (length(utf8_bytes(text_col)) if tokens is None else tokens).cast("long"),
        lit(0),
    )
    label = turn_hash(role_col, text_col)
    step = struct(
        col(turn_col).alias("turn"), label.alias("label"), weight.alias("weight")
    )

    def select_with_conv_id(df: DataFrame, *columns: Column) -> DataFrame:
        return df.select(col(id_col).cast("long").alias("conv_id"), *columns).filter(
            "conv_id IS NOT NULL"
        )

    conv_ids_df = None if conversations is None else select_with_conv_id(conversations)
    short_df, long_df = split_paths(
        select_with_conv_id(turns, step.alias("step")), conv_ids_df, segment_turns
    )
    segments_df = short_df.selectExpr("*", *_ZERO_SUBTREE_TOTALS)
    if long_df is None:
        return _measured(segments_df, segment_turns, shard_bytes)
    subtries_df = _measured(
        long_df.filter("top > 0").selectExpr("*", *_ZERO_SUBTREE_TOTALS),
        segment_turns,
        shard_bytes,
    ).nodes
    segments_df = segments_df.unionByName(
        _with_subtree_totals(long_df, subtries_df.filter("parent_conv_id IS NULL"))
    )
    nodes_df, endings_df = _measured(segments_df, segment_turns, shard_bytes)
    is_boundary = f"depth > 0 AND depth % {segment_turns} = 0"
    boundary_df = aggregate(
        nodes_df.filter(is_boundary),
        NODE_KEY,
        *(f"max({name}) AS {name}" for name in ("parent_conv_id", *COUNT_COLUMNS)),
    )
    return PrefixTrie(
        nodes_df.filter(f"NOT ({is_boundary})").unionByName(boundary_df), endings_df
    )


def _measured(
    segments_df: DataFrame, segment_turns: int, shard_bytes: int
) -> PrefixTrie:
    """Build a trie per group of segments with the same preceding turns. Stubs and their subtrie roots are not merged."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_slice in slices(batch["path"], shard_bytes):
                yield compute_shard_nodes(
                    batch[shard_slice],
                    batch["place"][shard_slice.start].as_py(),
                    segment_turns,
                )

    sorted_df = segments_df.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    indexed_df = sorted_df.selectExpr("*", "monotonically_increasing_id() AS place")
    shard_nodes_df = materialize(
        indexed_df.mapInArrow(process_partition, SHARD_NODES_SCHEMA), "trie-shards"
    )
    local_df = shard_nodes_df.filter("node IS NULL")
    shared_df = shard_nodes_df.filter("node IS NOT NULL")
    spines_df = materialize(_merge_spine_nodes(shared_df), "trie-spines")

    columns = (*NODE_KEY, "parent_conv_id", *COUNT_COLUMNS)
    nodes_df = union_all([local_df, spines_df])
    parent_lookup = LookupSpec.by(
        spines_df.selectExpr("node AS parent", "conv_id AS parent_conv_id"), "parent"
    )
    resolved_df = lookup(
        nodes_df.filter("parent IS NOT NULL").drop("parent_conv_id"),
        parent_lookup,
        spread_by="conv_id",
    )
    endings_df = union_all(
        [
            local_df,
            shared_df.drop("conv_id").join(spines_df.select("node", "conv_id"), "node"),
        ]
    )
    return PrefixTrie(
        nodes_df.filter("parent IS NULL")
        .select(*columns)
        .union(resolved_df.select(*columns)),
        endings_df.filter("size(ends) > 0").select(*NODE_KEY, "shard", "ends"),
    )


def _merge_spine_nodes(shared_df: DataFrame) -> DataFrame:
    """Merge each spine node's partial rows (at most one per shard) into a single row.

    Only the last shard containing a node counts it as a child and a leaf, and is charged its turn's tokens. In earlier
    shards it is flagged ``continued``. These nodes form a path from the root, so a bottom-up running sum corrects all
    their totals.
    """
    flagged_df = shared_df.drop("ends").selectExpr(
        "*", "int(shard < max(shard) OVER (PARTITION BY node)) AS continued"
    )
    bottom_up_window = "OVER (PARTITION BY shard, continued ORDER BY depth DESC ROWS UNBOUNDED PRECEDING)"
    corrected_df = flagged_df.selectExpr(
        *("node", "parent", *NODE_KEY, "n_convs"),
        f"n_children - continued * int(row_number() {bottom_up_window} > 1) AS n_children",
        f"n_leaves - sum(continued * int(n_children = 0 AND NOT is_stub)) {bottom_up_window} AS n_leaves",
        f"saved_tokens + sum(continued * weight) {bottom_up_window} AS saved_tokens",
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in COUNT_COLUMNS)
    return aggregate(
        corrected_df, ["node", "parent", "depth"], "min(conv_id) AS conv_id", *sum_exprs
    )


def _with_subtree_totals(long_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add to each segment the totals of the deeper subtries whose smallest member is the segment's conversation.

    Summing these over a node's members counts each subtrie below the node exactly once.
    """
    segment_roots_df = long_df.select(SEGMENT_KEY).join(
        roots_df.withColumnRenamed("depth", "top"), SEGMENT_KEY, "left"
    )
    descendants_window = "OVER (PARTITION BY conv_id ORDER BY top DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    totals_df = segment_roots_df.selectExpr(
        *SEGMENT_KEY,
        f"coalesce(sum(n_leaves) {descendants_window}, 0) AS leaves_below",
        f"coalesce(sum(saved_tokens) {descendants_window}, 0) AS saved_below",
    )
    return long_df.join(totals_df, SEGMENT_KEY)
