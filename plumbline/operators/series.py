"""Pattern counts, lookback contexts and cumulative products for daily series of '+' and '-' labels.

Rows are first packed into eight-week blocks, stored as bitmaps with one bit per day. This aggregation
deduplicates rows and distributes long or heavily duplicated series across tasks. Later per-series steps
need only one character per calendar day, regardless of the input row count.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from plumbline.functions.literals import literal
from plumbline.operators.grouping import aggregate
from plumbline.session import shuffle_partitions

BLOCK_DAYS = 56
LOOKBACK_DAYS = 7

BLOCK_BIT_AGGREGATES = ("bit_or(day_bits) AS day_bits", "bit_or(up_bits) AS up_bits")


def label_patterns(*lengths: int) -> list[str]:
    """Return all label patterns of the given lengths, in binary order within each length ('+' is 1)."""
    return [
        "".join(labels) for length in lengths for labels in product("-+", repeat=length)
    ]


def non_overlapping_count(labels: str, pattern: str) -> str:
    """Return SQL that counts non-overlapping matches of ``pattern``, scanning left to right."""
    return f"((octet_length({labels}) - octet_length(replace({labels}, {pattern}, ''))) DIV octet_length({pattern}))"


def overlapping_count(labels: str, pattern: str) -> str:
    """Return SQL that counts all matches of ``pattern``, including overlapping ones."""
    return f"bigint(regexp_count({labels}, concat('(?=', replace({pattern}, '+', '[+]'), ')')))"


def pack_days(
    rows: DataFrame,
    series_col: str,
    date_col: str,
    is_up: str,
    origin: date,
    *agg_exprs: str,
) -> DataFrame:
    """Aggregate to one row per series and ``block_start``, with bitmaps of observed days and up days.

    Blocks are aligned to ``origin``, so none straddles that date. ``agg_exprs`` are additional
    aggregates to compute per block.
    """
    offset = f"pmod(datediff({date_col}, {literal(origin)}), {BLOCK_DAYS})"
    days = rows.selectExpr(
        "*",
        f"date_sub({date_col}, {offset}) AS block_start",
        f"shiftleft(1L, {offset}) AS day_bits",
        f"shiftleft(IF({is_up}, 1L, 0L), {offset}) AS up_bits",
    )
    return aggregate(
        days, [series_col, "block_start"], *BLOCK_BIT_AGGREGATES, *agg_exprs
    )


def repartition_blocks(blocks: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` with a fixed partition count, as blocks are so small that Spark would choose too few."""
    return blocks.repartition(shuffle_partitions(blocks.sparkSession), *key)


def _decode_labels(blocks: DataFrame, series_col: str) -> DataFrame:
    day_label_expr = "CASE WHEN getbit(up_bits, day) = 1 THEN '+' WHEN getbit(day_bits, day) = 1 THEN '-' END"
    labels_expr = f"array_join(transform(sequence(0, {BLOCK_DAYS - 1}), day -> {day_label_expr}), '')"
    return repartition_blocks(blocks, series_col).selectExpr(
        "*", f"{labels_expr} AS labels"
    )


def label_history(blocks: DataFrame, series_col: str) -> DataFrame:
    """Return one row per series with its ``labels`` concatenated in date order and its ``last_date``."""
    return aggregate(
        _decode_labels(blocks, series_col),
        [series_col],
        "array_join(sort_array(collect_list(struct(block_start, labels))).labels, '') AS labels",
        "max(date_add(block_start, length(bin(day_bits)) - 1)) AS last_date",
    )


def with_lookback(blocks: DataFrame, series_col: str) -> DataFrame:
    """Add each block's ``labels``, the preceding ``LOOKBACK_DAYS`` labels as ``lead_in``, and ``previous_start``."""
    series_window = f"PARTITION BY {series_col} ORDER BY block_start"
    lookback_window = (
        f"{series_window} ROWS BETWEEN {LOOKBACK_DAYS} PRECEDING AND 1 PRECEDING"
    )
    suffixes_expr = (
        f"collect_list(right(labels, {LOOKBACK_DAYS})) OVER ({lookback_window})"
    )
    return _decode_labels(blocks, series_col).selectExpr(
        "*",
        f"right(array_join({suffixes_expr}, ''), {LOOKBACK_DAYS}) AS lead_in",
        f"lag(block_start) OVER ({series_window}) AS previous_start",
    )


def unpack_days(blocks: DataFrame, date_col: str) -> DataFrame:
    """Explode blocks into one row per observed day, with its ``label`` and its index in the block (``place``).

    Requires ``lead_in`` from :func:`with_lookback`. Use :func:`context_code` on the result to read the
    labels preceding each day.
    """
    encoded = blocks.selectExpr(
        "*",
        "bigint(conv(translate(concat(lead_in, labels), '+-', '10'), 2, 10)) AS _trail",
        "octet_length(labels) AS _days",
        "octet_length(lead_in) AS _lead",
    )
    offsets = f"filter(sequence(0, {BLOCK_DAYS - 1}), day -> getbit(day_bits, day) = 1)"
    return encoded.selectExpr(
        "*", f"posexplode({offsets}) AS (place, _offset)"
    ).selectExpr(
        *blocks.columns,
        "place",
        f"date_add(block_start, _offset) AS {date_col}",
        "IF(getbit(up_bits, _offset) = 1, '+', '-') AS label",
        "shiftright(_trail, _days - place) AS earlier_bits",
        "_lead + place AS earlier_days",
    )


def context_code(length: int, gap: int = 0) -> str:
    """Return SQL that encodes a day's preceding labels as an index into ``label_patterns(length)``.

    The most recent ``gap`` rows are skipped. The result is null if there are too few preceding rows.
    """
    if length + gap > LOOKBACK_DAYS:
        raise ValueError(f"A context reaches back at most {LOOKBACK_DAYS} rows.")
    return f"IF(earlier_days >= {length + gap}, int(shiftright(earlier_bits, {gap}) & {2**length - 1}), NULL)"


def with_cumulative_products(
    days: DataFrame, series_col: str, date_col: str, factors: Mapping[str, str]
) -> DataFrame:
    """Add the per-series cumulative product of each named factor to the unpacked daily rows.

    Products are computed within each block, so the series-wide window processes only one row per block.
    """
    block_keys = [series_col, "block_start"]
    prior_blocks_window = (
        Window.partitionBy(series_col)
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_products = days.groupBy(*block_keys).agg(
        *(F.product(expr(factor)).alias(name) for name, factor in factors.items())
    )
    prior_products = block_products.withColumns(
        {name: F.product(name).over(prior_blocks_window) for name in factors}
    )
    in_block_products = {
        f"_{name}": F.product(expr(factor)).over(in_block_window)
        for name, factor in factors.items()
    }
    joined = days.join(prior_products, block_keys).withColumns(in_block_products)
    return joined.selectExpr(
        *days.columns, *(f"coalesce({name}, 1) * _{name} AS {name}" for name in factors)
    )
