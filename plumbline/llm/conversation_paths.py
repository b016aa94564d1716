"""Represent conversations as paths of turn hashes, split into segments of bounded length.

Each turn is reduced to a label and a weight on the map side, so text is never shuffled. A segment has a ``conv_id``,
a start depth ``top``, a ``path`` and its ``weights``. The path consists of a zero-weight prefix hash of all earlier
turns, followed by one label per turn. A conversation's last segment is never full.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, sha2, substring, unhex

from plumbline.llm.steps import materialize
from plumbline.llm.texts import utf8_bytes
from plumbline.operators.grouping import aggregate, union_all
from plumbline.operators.joins import LookupSpec, lookup
from plumbline.operators.ordering import number_rows

LABEL_BYTES = 16
SEGMENT_KEY = ["conv_id", "top"]

_ROOT_PREFIX = f"X'{'00' * LABEL_BYTES}'"


class PathSegments(NamedTuple):
    """Segments of single-segment (``short``) and multi-segment (``long``, None if there are none) conversations."""

    short: DataFrame
    long: DataFrame | None


def turn_hash(role_col: str, text_col: str) -> Column:
    """Hash a turn's role and text with SHA-256, truncated to 128 bits. Nulls are treated as empty."""
    payload = concat(unhex(sha2(utf8_bytes(role_col), 256)), utf8_bytes(text_col))
    return unhex(substring(sha2(payload, 256), 1, 2 * LABEL_BYTES))


def split_paths(
    steps: DataFrame, conversations: DataFrame | None, turns_per_segment: int
) -> PathSegments:
    """Group ``steps`` into segments. Rows have a ``conv_id`` and a ``step`` struct (``turn``, ``label``, ``weight``).

    ``conversations`` may supply additional ``conv_id`` values, which are treated as conversations with no turns.
    """
    steps = materialize(
        steps.selectExpr("*", "monotonically_increasing_id() AS serial"), "turn-labels"
    )
    turn_counts = aggregate(steps, ["conv_id"], "count(*) AS turns").filter(
        f"turns >= {turns_per_segment}"
    )
    turn_counts = materialize(turn_counts, "long-conversations")
    long_segments = None
    short_steps = steps if conversations is None else union_all([steps, conversations])
    if not turn_counts.isEmpty():
        long_lookup = LookupSpec.by(turn_counts, "conv_id")
        long_segments = _split_long_conversations(
            lookup(steps, long_lookup, spread_by="serial", how="left_semi"),
            turn_counts,
            turns_per_segment,
        )
        short_steps = lookup(
            short_steps, long_lookup, spread_by="serial", how="left_anti", like=steps
        )
    return PathSegments(
        _prepend_prefix(
            _collect_segments(short_steps.selectExpr("*", "0L AS top")), _ROOT_PREFIX
        ),
        long_segments,
    )


def _collect_segments(steps: DataFrame) -> DataFrame:
    """Aggregate ``steps`` into one row per segment, including segments that only have a null ``step``."""
    sorted_steps = aggregate(
        steps, SEGMENT_KEY, "sort_array(collect_list(step)) AS steps"
    )
    labels_expr = (
        "unhex(array_join(transform(steps.label, label -> hex(label)), '')) AS labels"
    )
    return sorted_steps.selectExpr(*SEGMENT_KEY, labels_expr, "steps.weight AS weights")


def _prepend_prefix(segments: DataFrame, prefix: str) -> DataFrame:
    return segments.selectExpr(
        *SEGMENT_KEY,
        f"concat({prefix}, labels) AS path",
        "concat(array(0L), weights) AS weights",
    )


def _split_long_conversations(
    steps: DataFrame, turn_counts: DataFrame, turns_per_segment: int
) -> DataFrame:
    """Split long conversations into segments.

    Turn numbering is distributed. The task running a conversation's window receives only two hashes per segment.
    """
    numbered = number_rows(steps, ["conv_id", "step", "serial"], "place")
    offset_lookup = LookupSpec.by(
        aggregate(numbered, ["conv_id"], "min(place) AS first_place"), "conv_id"
    )
    indexed = lookup(numbered, offset_lookup, spread_by="place").selectExpr(
        "conv_id", "step", "place - first_place AS turns"
    )
    segmented = union_all([indexed, turn_counts]).selectExpr(
        "*", f"turns - turns % {turns_per_segment} AS top"
    )
    segments = materialize(_collect_segments(segmented), "long-segments")
    preceding_window = "OVER (PARTITION BY conv_id ORDER BY top ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    hashes = segments.selectExpr(
        *SEGMENT_KEY,
        *(f"xxhash64({half}, top, labels) AS half{half}" for half in (0, 1)),
    )
    halves_sql = ", ".join(
        f"lpad(hex(bit_xor(half{half}) {preceding_window}), 16, '0')" for half in (0, 1)
    )
    prefixes = hashes.selectExpr(
        *SEGMENT_KEY, f"coalesce(unhex(concat({halves_sql})), {_ROOT_PREFIX}) AS stem"
    )
    return _prepend_prefix(segments.join(prefixes, SEGMENT_KEY), "stem")
