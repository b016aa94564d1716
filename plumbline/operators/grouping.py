"""Aggregations to one row per key. All support partial aggregation, which reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(keys).agg(agg_exprs)`` using SQL expression strings."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the smallest non-null ``order`` for each key. Null keys form a group."""
    return _pick_row_per_key(df, key, "min_by", order)


def last_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the largest non-null ``order`` for each key. Null keys form a group."""
    return _pick_row_per_key(df, key, "max_by", order)


def _pick_row_per_key(
    df: DataFrame, key: Sequence[str], agg_func: str, order: str
) -> DataFrame:
    """Select one row per key using ``agg_func``.

    Spark uses sort-based aggregation for whole rows. A leading hash speeds up the sort for keys with a common prefix.
    """
    fields = ", ".join(name for name in df.columns if name not in key)
    deduped_df = aggregate(
        df,
        [f"xxhash64({', '.join(key)})", *key],
        f"{agg_func}(struct({fields}), {order}) AS _row",
    )
    return deduped_df.selectExpr(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )


def most_frequent(value: str, count: str) -> str:
    """Return an aggregate expression for the mode of pre-counted values: the ``value`` with the largest ``count``.

    Null is treated like any other value. Ties go to the smallest value, nulls last.
    """
    return f"min_by({value}, struct(-({count}), {value} IS NULL, {value}))"


def count_per_key_by_table(
    tables: Mapping[str, DataFrame], spine_df: DataFrame | None = None
) -> DataFrame:
    """Count the rows of several tables per key, with one count column per table and 0 for no rows.

    All tables must consist of the same key columns. Keys in ``spine_df`` appear even if no table has them.
    A union of the tables needs one shuffle, whereas joining their separate counts would need several.
    """
    key = next(iter(tables.values())).columns
    tagged_dfs = [
        df.selectExpr(*key, f"{index} AS _table")
        for index, df in enumerate(tables.values())
    ]
    if spine_df is not None:
        tagged_dfs.append(spine_df.selectExpr(*key, "-1 AS _table"))
    count_exprs = (
        f"count_if(_table = {index}) AS {name}" for index, name in enumerate(tables)
    )
    return aggregate(union_all(tagged_dfs), key, *count_exprs)


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Return ``row_count`` and ``share_pct`` for each non-null value of ``column``."""
    counts_df = aggregate(
        df.filter(f"{column} IS NOT NULL"), [column], "count(*) AS row_count"
    )
    total = counts_df.selectExpr("sum(row_count)").scalar()
    return counts_df.withColumn("share_pct", expr("100D * row_count") / total)
