"""Global row numbers, running totals and ranks, computed without moving the table into a single partition."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Context, Decimal
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc_nulls_last

from plumbline.functions.literals import numeric_array_literal
from plumbline.operators.buckets import bucket_count, in_buckets
from plumbline.operators.grouping import aggregate
from plumbline.session import checkpoint

Order = Sequence[Column | str]

EXACT_TYPE = "DECIMAL(34, 18)"
_DECIMAL_CONTEXT = Context(prec=38)

# Ranges are hashed to buckets, so several ranges per bucket are needed for an even distribution.
RANGES_PER_BUCKET = 16


def number_rows(rows: DataFrame, order: Order, name: str, after: int = 0) -> DataFrame:
    """Prepend a column ``name`` with consecutive row numbers from ``after + 1``, following a unique ``order``.

    Each task sorts one range partition, and only the partition sizes are collected. The partitions are
    checkpointed, so losing an executor cannot change row numbers that have already been assigned.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges_df = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    range_stats = sorted(
        aggregate(ranges_df, ["_range"], "count(*)", "min(_serial)").collect()
    )
    offsets = [0] * (range_stats[-1][0] + 1 if range_stats else 1)
    for range_id, size, first_serial in range_stats:
        offsets[range_id] = after + 1 - first_serial
        after += size
    return ranges_df.selectExpr(
        f"_serial + {numeric_array_literal(offsets)}[_range] AS {name}", *rows.columns
    )


def number_in_buckets(
    rows: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Like :func:`number_rows`, for wide rows whose ascending ``order`` starts with a nearly unique numeric column.

    The rows are written once as Parquet, bucketed by ranges of that column, instead of being shuffled and
    checkpointed. The remaining columns break ties, so a retried task assigns the same numbers.
    """
    buckets = bucket_count(rows)
    num_ranges = buckets * RANGES_PER_BUCKET
    keyed_df = rows.selectExpr(
        "*", f"coalesce(double({order[0]}), double('-inf')) AS _lead"
    )
    quantiles = keyed_df.approxQuantile(
        "_lead", [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    binned_df = Bucketizer(
        splits=splits, inputCol="_lead", outputCol="_range"
    ).transform(keyed_df)
    ranges_df = in_buckets(
        binned_df.selectExpr(*rows.columns, "int(_range) AS _range"),
        ["_range"],
        buckets,
        order,
    )
    sizes = dict(aggregate(ranges_df, ["_range"], "count(*)").collect())
    offsets = list(
        accumulate(
            (sizes.get(range_id, 0) for range_id in range(len(splits))), initial=after
        )
    )
    order_by = ", ".join(dict.fromkeys([*order, *rows.columns]))
    local_row_num = f"row_number() OVER (PARTITION BY _range ORDER BY {order_by})"
    return ranges_df.selectExpr(
        f"{numeric_array_literal(offsets)}[_range] + {local_row_num} AS {name}",
        *rows.columns,
    )


def running_totals(
    rows: DataFrame, order: Sequence[str], amounts: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Decimal]]:
    """Add a running total of each amount, following a unique ``order``; also return the grand totals.

    ``amounts`` maps new column names to non-null expressions. They are summed as ``EXACT_TYPE``, so the
    totals do not depend on the range partition boundaries.
    """
    casts = [
        f"CAST({amount} AS {EXACT_TYPE}) AS {name}" for name, amount in amounts.items()
    ]
    ranges_df = checkpoint(
        rows.repartitionByRange(*order).selectExpr(
            "*", "spark_partition_id() AS _range", *casts
        )
    )
    sums_df = aggregate(
        ranges_df, ["_range"], *(f"sum({name}) AS {name}" for name in amounts)
    )
    sums = {row["_range"]: row for row in sums_df.collect()}
    num_ranges = max(sums, default=0) + 1
    window = f"PARTITION BY _range ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    total_exprs, totals = [], {}
    for name in amounts:
        subtotals = (
            sums[range_id][name] if range_id in sums else 0
            for range_id in range(num_ranges)
        )
        *offsets, totals[name] = accumulate(
            subtotals, _DECIMAL_CONTEXT.add, initial=Decimal(0)
        )
        local_total = f"CAST(sum({name}) OVER ({window}) AS {EXACT_TYPE})"
        total_exprs.append(
            f"{numeric_array_literal(offsets, EXACT_TYPE)}[_range] + {local_total} AS {name}"
        )
    return (
        ranges_df.repartitionById(num_ranges, "_range").selectExpr(
            *rows.columns, *total_exprs
        ),
        totals,
    )


def rank_by_count(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Rank groups by their row count in ``count_col``, descending. Ties share a rank and leave a gap.

    Only the distinct counts are sorted and broadcast. Counts that sum to N have at most sqrt(2N) + 1
    distinct values, which is 1.4 million for a trillion rows, regardless of the number of groups.
    """
    offset = f"sum(_groups) OVER (ORDER BY {count_col} DESC ROWS UNBOUNDED PRECEDING) - _groups"
    ranks_df = aggregate(df, [count_col], "count(*) AS _groups").selectExpr(
        count_col, f"int({offset} + 1) AS {name}"
    )
    return df.join(broadcast(ranks_df), count_col, "left").selectExpr(*df.columns, name)


def top_ranks_per_group(
    rows: DataFrame, group_by: Sequence[str], measure: str, name: str, max_rank: int
) -> DataFrame:
    """Keep the rows ranked up to ``max_rank`` by descending ``measure`` in each group, including ties.

    Spark applies the rank limit in every task before the shuffle.
    """
    rank_expr = (
        f"rank() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {measure} DESC)"
    )
    return rows.selectExpr("*", f"{rank_expr} AS {name}").filter(
        f"{name} <= {max_rank}"
    )


def top_rows(
    rows: DataFrame, measure: str, tiebreakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows by descending ``measure``, nulls last, numbered in a ``position`` column."""
    top_df = rows.orderBy(desc_nulls_last(measure), *tiebreakers).limit(limit)
    position_expr = f"row_number() OVER (ORDER BY {', '.join([f'{measure} DESC NULLS LAST', *tiebreakers])})"
    return top_df.selectExpr(f"{position_expr} AS position", "*")
