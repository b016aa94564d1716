"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from plumbline.functions.literals import is_in
from plumbline.operators.buckets import ROW, joined, colocate_by_row_id
from plumbline.session import run_in_parallel, shuffle_partitions

HOT_KEY_SHARE = 0.01
MIN_SALTS = 32


@dataclass(frozen=True)
class LookupSpec:
    """A lookup table with at most one row per key. ``on`` maps each key column to the expression it must equal."""

    table: DataFrame
    on: Mapping[str, str]

    @classmethod
    def by(cls, table: DataFrame, *key: str) -> LookupSpec:
        """Create a spec whose join key columns have the same names on both sides."""
        return cls(table, {name: name for name in key})


def lookup(
    rows: DataFrame,
    *links: LookupSpec,
    spread_by: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup table's non-key columns to ``rows``. Null keys never match, and no row is duplicated.

    A table under the session's broadcast threshold is left for Spark to broadcast. For larger ones, a single scan
    of the join keys finds every key above ``HOT_KEY_SHARE`` of the rows. Rows with those keys are salted by
    ``spread_by``, and the matching lookup row is replicated for every salt. ``like`` is a cheaper DataFrame with
    a similar key distribution to scan instead. It affects only partition balance, never the result.
    """
    hot_keys = _hot_keys_for_shuffle_joins(rows if like is None else like, links)
    for i, spec in enumerate(links):
        rows = _join_lookup(rows, spec, hot_keys.get(i, []), spread_by, how)
    return rows


def lookup_by_row_id(rows: DataFrame, *links: LookupSpec) -> DataFrame:
    """Like :func:`lookup`, for wide rows from ``materialize_with_row_id``.

    Only their row ids and join keys are redistributed to join a large lookup table.
    """
    hot_keys = _hot_keys_for_shuffle_joins(rows, links)
    result = rows

    def find_matches(i: int) -> DataFrame:
        left, right, key = _prepare_join_sides(rows, links[i], hot_keys[i], ROW)
        return colocate_by_row_id(
            joined(left.select(ROW, *key), right, key, "inner").drop(*key), rows
        )

    matches = run_in_parallel(
        rows.sparkSession, {i: partial(find_matches, i) for i in hot_keys}
    )
    for i, spec in enumerate(links):
        result = (
            result.join(matches[i], ROW, "left")
            if i in matches
            else _join_lookup(result, spec, [], ROW, "left")
        )
    return result


def replace_key(
    rows: DataFrame, lookup_df: DataFrame, key_col: str, spread_by: str
) -> DataFrame:
    """Replace ``key_col`` with the columns looked up in ``lookup_df``. Large inputs use a bucketed join."""
    spec = LookupSpec.by(lookup_df, key_col)
    if can_broadcast(lookup_df):
        return _join_lookup(rows, spec, [], spread_by, "left").drop(key_col)
    left, right, key = _prepare_join_sides(
        rows, spec, _find_hot_keys(rows, [spec])[0], spread_by
    )
    return joined(left.drop(key_col), right, key, "left").drop(*key)


def matching(
    rows: DataFrame, keys_df: DataFrame, *key: str, spread_by: str
) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``keys_df`` (a semi join). ``keys_df`` may contain duplicates."""
    return lookup(
        rows,
        LookupSpec.by(keys_df.select(*key).distinct(), *key),
        spread_by=spread_by,
        how="left_semi",
    )


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is close for stored data but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _key_hash(key_exprs: Sequence[str]) -> str:
    """Return an expression that hashes the key parts as strings, so that equal INT and BIGINT keys hash the same."""
    return f"xxhash64({', '.join(f'string({expr})' for expr in key_exprs)})"


def _hot_keys_for_shuffle_joins(
    rows: DataFrame, links: Sequence[LookupSpec]
) -> dict[int, list[int]]:
    """Return the hot key hashes for each lookup that is too large to broadcast, keyed by its index in ``links``."""
    shuffle_indices = [
        i for i, spec in enumerate(links) if not can_broadcast(spec.table)
    ]
    return dict(
        zip(shuffle_indices, _find_hot_keys(rows, [links[i] for i in shuffle_indices]))
    )


def _find_hot_keys(rows: DataFrame, links: Sequence[LookupSpec]) -> Sequence[list[int]]:
    """Return up to ``1 / HOT_KEY_SHARE`` key hashes per lookup: all hot keys, possibly with false positives."""
    if not links:
        return []
    hashes_df = rows.selectExpr(
        *(
            f"{_key_hash(list(spec.on.values()))} AS link{i}"
            for i, spec in enumerate(links)
        )
    )
    return hashes_df.freqItems(hashes_df.columns, HOT_KEY_SHARE).first()


def _join_lookup(
    rows: DataFrame, spec: LookupSpec, hot_keys: Sequence[int], spread_by: str, how: str
) -> DataFrame:
    left, right, key = _prepare_join_sides(rows, spec, hot_keys, spread_by)
    return left.join(right, key, how).drop(*key)


def _prepare_join_sides(
    rows: DataFrame, spec: LookupSpec, hot_keys: Sequence[int], spread_by: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and their temporary join key columns, including a salt if there are ``hot_keys``."""
    key = [f"_key{i}" for i in range(len(spec.on))]
    value_cols = [name for name in spec.table.columns if name not in spec.on]
    left = rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in zip(key, spec.on.values()))
    )
    right = spec.table.selectExpr(
        *value_cols, *(f"{column} AS {name}" for name, column in zip(key, spec.on))
    )
    if hot_keys:
        num_salts = f"IF({is_in(_key_hash(key), hot_keys)}, {max(MIN_SALTS, shuffle_partitions(rows.sparkSession))}, 1)"
        left = left.selectExpr(
            "*", f"int(pmod(xxhash64({spread_by}), {num_salts})) AS _salt"
        )
        right = right.selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS _salt")
        key.append("_salt")
    return left, right, key
