"""Summary statistics for numeric columns: moments, exact and approximate quartiles, and histograms.

Null, NaN and infinite values are treated as missing. Wide tables are unpivoted to (column, value) pairs
during the scan, so a single small aggregation handles any number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from plumbline.functions.literals import array_literal, literal
from plumbline.functions.numbers import (
    finite_or_null,
    log_scale_bin,
    safe_divide,
    right_closed_bin,
)
from plumbline.operators.grouping import aggregate, count_per_key_by_table, union_all
from plumbline.session import small_frame

QUARTILES = (0.25, 0.5, 0.75)
CELLS_PER_BRACKET = 4096
SKETCH_SIZE = 6000

_CELL_FIGURES = ("count(*) AS size", "min(value) AS low", "max(value) AS high")
_MOMENTS = ("avg(value) AS mean", "var_pop(value) AS variance")


def unpivot_measures(
    rows: DataFrame, measures: Iterable[str], *id_exprs: str
) -> DataFrame:
    """Unpivot to one row per input row and measure, with ``id_exprs``, ``column_no`` and a finite or null ``value``."""
    measures_sql = ", ".join(f"double({measure})" for measure in measures)
    packed = rows.selectExpr(*id_exprs, f"array({measures_sql}) AS _values")
    exploded = packed.selectExpr(
        *packed.columns[:-1], "posexplode(_values) AS (column_no, value)"
    )
    return exploded.selectExpr(
        *exploded.columns[:-1], f"{finite_or_null('value')} AS value"
    )


def _segment_partial_aggregates(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence[int],
    *agg_exprs: str,
) -> DataFrame:
    """Compute ``agg_exprs`` per column and class, emitting each result for the class's ``segment`` and for 'all'.

    This aggregates each value only once. Zero-count rows ensure that every segment and column is present.
    """
    class_no_expr = f"array_position({array_literal(classes)}, {label}) AS class_no"
    values = unpivot_measures(rows, columns, class_no_expr).where("value IS NOT NULL")
    partials = aggregate(
        values, ["class_no", "column_no"], "count(*) AS size", *agg_exprs
    ).selectExpr(
        "*", "explode(array_distinct(array(0, coalesce(class_no, 0)))) AS segment_no"
    )
    empty_partials = rows.sparkSession.range(
        len(classes) + 1, numPartitions=1
    ).selectExpr(
        "id AS segment_no",
        f"explode(sequence(0, {len(columns) - 1})) AS column_no",
        "0L AS size",
    )
    return union_all([partials, empty_partials]).selectExpr(
        f"{array_literal(['all', *map(str, classes)])}[segment_no] AS segment",
        f"{array_literal(columns)}[column_no] AS column_name",
        "*",
    )


def class_moments(
    rows: DataFrame, columns: Sequence[str], label: str, classes: Sequence[int]
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each column, overall and per class."""
    partials = _segment_partial_aggregates(rows, columns, label, classes, *_MOMENTS)
    window = "OVER (PARTITION BY segment, column_name)"
    with_mean = partials.selectExpr(
        "*", f"try_divide(sum(size * mean) {window}, sum(size) {window}) AS center"
    )
    return aggregate(
        with_mean,
        ["segment", "column_name"],
        "sum(size) AS value_count",
        "max(center) AS mean",
        "sqrt(try_divide(sum(size * (variance + (mean - center) * (mean - center))), sum(size) - 1)) AS sd",
    )


def approximate_quartiles(
    rows: DataFrame, columns: Sequence[str], label: str, classes: Sequence[int]
) -> DataFrame:
    """Compute the exact min and max and approximate quartiles, overall and per class, in one pass.

    The KLL sketches have a rank error of about 0.0005. They are randomized, so results may vary between runs.
    """
    sketch_expr = f"kll_sketch_agg_double(value, {SKETCH_SIZE}) AS sketch"
    merged = aggregate(
        _segment_partial_aggregates(
            rows,
            columns,
            label,
            classes,
            "min(value) AS low",
            "max(value) AS high",
            sketch_expr,
        ),
        ["segment", "column_name"],
        "sum(size) AS value_count",
        "min(low) AS min_value",
        f"kll_merge_agg_double(sketch, {SKETCH_SIZE}) AS sketch",
        "max(high) AS max_value",
    )
    quartile_exprs = (
        f"IF(value_count = 0, NULL, kll_sketch_get_quantile_double(sketch, {literal(fraction)})) AS {name}"
        for name, fraction in zip(("q1", "median", "q3"), QUARTILES)
    )
    return merged.selectExpr(
        "segment",
        "column_name",
        "value_count",
        "min_value",
        *quartile_exprs,
        "max_value",
    )


def histogram(
    rows: DataFrame, value: str, low: float, width: float, bins: int
) -> DataFrame:
    """Compute ``row_count`` and ``density`` for each right-closed bin, ignoring out-of-range values."""
    binned = rows.selectExpr(
        f"{right_closed_bin(value, low, width, bins)} AS bin"
    ).where("bin IS NOT NULL")
    all_bins = rows.sparkSession.range(bins, numPartitions=1).selectExpr(
        "int(id) AS bin"
    )
    return count_per_key_by_table({"row_count": binned}, all_bins).selectExpr(
        f"{literal(low)} + bin * {literal(width)} AS bin_low",
        f"{literal(low)} + (bin + 1) * {literal(width)} AS bin_high",
        "row_count",
        f"{safe_divide('row_count', f'{literal(width)} * sum(row_count) OVER ()')} AS density",
    )


class _ValueRange(NamedTuple):
    """An inclusive range from ``low`` to ``high`` that contains ``size`` values of one column."""

    column_no: int
    low: float
    high: float
    size: int


_RankLocation = tuple[_ValueRange, int]


def describe(rows: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles for each named measure.

    The raw values are never sorted or shuffled. The first pass builds a log-scale histogram to find the bin
    containing each target rank. Each later pass splits only those bins into ``CELLS_PER_BRACKET`` sub-bins,
    until each has one distinct value. This takes two passes for a million rows and four for a trillion.
    """
    values = unpivot_measures(rows, measures.values())
    log_bins = _collect_cells(
        aggregate(
            values, ["column_no", log_scale_bin("value")], *_CELL_FIGURES, *_MOMENTS
        )
    )
    row_count = int(log_bins["size"].sum()) // len(measures)
    bins_by_column = dict(iter(log_bins.dropna(subset="low").groupby("column_no")))
    locations = {
        (column_no, rank): _locate_rank(bin_stats, rank)
        for column_no, bin_stats in bins_by_column.items()
        for position in _quartile_positions(bin_stats)
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        value_range
        for value_range, _ in locations.values()
        if value_range.low < value_range.high
    }:
        sub_bins = _subdivide_ranges(values, unresolved)
        locations = {
            target: (
                _locate_rank(sub_bins[value_range], rank)
                if value_range in sub_bins
                else (value_range, rank)
            )
            for target, (value_range, rank) in locations.items()
        }
    summaries = []
    for column_no, name in enumerate(measures):
        if column_no in bins_by_column:
            count = int(bins_by_column[column_no]["size"].sum())
            value_by_rank = {
                rank: value_range.low
                for (i, rank), (value_range, _) in locations.items()
                if i == column_no
            }
            summaries.append(
                (
                    name,
                    count,
                    row_count - count,
                    *_summary_statistics(bins_by_column[column_no], value_by_rank),
                )
            )
        else:
            summaries.append((name, 0, row_count, *[None] * 7))
    schema = (
        "column_name string, value_count bigint, missing_count bigint, mean double, sd double, "
        "min_value double, q1 double, median double, q3 double, max_value double"
    )
    return small_frame(rows.sparkSession, summaries, schema)


def _collect_cells(bin_stats: DataFrame) -> pd.DataFrame:
    return bin_stats.toArrow().to_pandas().sort_values("low")


def _quartile_positions(bin_stats: pd.DataFrame) -> list[float]:
    return [fraction * (int(bin_stats["size"].sum()) - 1) for fraction in QUARTILES]


def _locate_rank(bin_stats: pd.DataFrame, rank: int) -> _RankLocation:
    """Return the range of the bin containing the zero-based ``rank``, and the relative rank within that bin."""
    cumulative_counts = bin_stats["size"].to_numpy().cumsum()
    index = int(np.searchsorted(cumulative_counts, rank, side="right"))
    value_range = _ValueRange(
        *(bin_stats[name].iloc[index].item() for name in _ValueRange._fields)
    )
    return value_range, rank - int(cumulative_counts[index]) + value_range.size


def _subdivide_ranges(
    values: DataFrame, ranges: Collection[_ValueRange]
) -> dict[_ValueRange, pd.DataFrame]:
    """Split each range into finer bins. A column has at most six ranges, two per quartile."""
    range_list = list(ranges)
    bounds = small_frame(
        values.sparkSession,
        [(i, *value_range) for i, value_range in enumerate(range_list)],
        "bracket int, column_no int, start double, stop double, members bigint",
    )
    in_range = values.join(broadcast(bounds), "column_no").where(
        "value >= start AND value <= stop"
    )
    bin_expr = f"IF(members <= {CELLS_PER_BRACKET}, value, floor((value - start) / (stop - start) * {CELLS_PER_BRACKET}))"
    bin_stats = _collect_cells(
        aggregate(in_range, ["bracket", "column_no", bin_expr], *_CELL_FIGURES)
    )
    return {range_list[i]: sub_bins for i, sub_bins in bin_stats.groupby("bracket")}


def _summary_statistics(
    bin_stats: pd.DataFrame, value_by_rank: Mapping[int, float]
) -> tuple[float | None, ...]:
    count = bin_stats["size"].sum()
    low = bin_stats["low"].min()
    high = bin_stats["high"].max()
    mean = (
        np.average(bin_stats["mean"], weights=bin_stats["size"]) if low < high else low
    )
    sum_squares = (
        (
            bin_stats["size"]
            * (bin_stats["variance"] + (bin_stats["mean"] - mean) ** 2)
        ).sum()
        if low < high
        else 0
    )
    quartiles = []
    for position in _quartile_positions(bin_stats):
        lower = value_by_rank[math.floor(position)]
        upper = value_by_rank[math.ceil(position)]
        quartiles.append(lower + (upper - lower) * (position % 1))
    return (
        mean,
        math.sqrt(sum_squares / (count - 1)) if count > 1 else None,
        low,
        *quartiles,
        high,
    )
