"""Upsert a batch into a target table on a unique key, and build SCD Type 2 history.

As with a SQL unique constraint, a key that contains a null matches no other key, so such rows are always inserted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from plumbline.operators.grouping import aggregate, last_per_key, union_all
from plumbline.session import shuffle_partitions

SALT_COL = "_spread"


def is_complete_key(key: Sequence[str]) -> str:
    """Return a SQL predicate that is true when every ``key`` column is non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in key) + ")"


def get_max_id(df: DataFrame | None, id_col: str) -> int:
    """Return the largest id in use, or 0 if the table is empty or does not exist yet."""
    return 0 if df is None else df.selectExpr(f"coalesce(max({id_col}), 0)").first()[0]


def with_null_key_salt(df: DataFrame, key: Sequence[str], spread_by: str) -> DataFrame:
    """Add ``SALT_COL``, an extra join key that prevents skew from keys with nulls, which may repeat without limit.

    The salt is 0 for a complete key. It uses a bit mask so Spark cannot constant-fold it out of the join keys.
    """
    salt_expr = (
        f"IF({is_complete_key(key)}, 0L, -1L) & xxhash64({spread_by}) AS {SALT_COL}"
    )
    return df if SALT_COL in df.columns else df.selectExpr("*", salt_expr)


def find_new_rows(
    source: DataFrame, target: DataFrame | None, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Return the ``source`` rows whose key is not yet in ``target``.

    A target bucketed by ``key`` and ``SALT_COL`` is not shuffled. Neither is a union of such tables, because Spark
    pushes the semi join down into each branch.
    """
    if target is None:
        return source
    left, right = (with_null_key_salt(df, key, spread_by) for df in (source, target))
    existing_keys = right.select(*key, SALT_COL).join(
        left, [*key, SALT_COL], "left_semi"
    )
    return left.join(existing_keys, [*key, SALT_COL], "left_anti").selectExpr(
        *source.columns
    )


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: Sequence[str],
    updates: Mapping[str, str],
    spread_by: str,
    prepare_inserts: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``target`` with new keys from ``source`` inserted and matched keys updated. Other rows are unchanged.

    Both tables must have at most one row per complete key. ``prepare_inserts`` adds any target columns that new rows
    lack, such as ids. ``updates`` maps a column to its value in a matched row, as an expression over ``old.*``
    and ``new.*``; other columns are unchanged. A target that contains ``SALT_COL`` is assumed to have one bucket per
    shuffle partition. In that case the result has the same partitioning, and no target row is shuffled.
    """
    inserted = prepare_inserts(find_new_rows(source, target, key, spread_by))
    if target is None:
        return inserted
    old = with_null_key_salt(target.selectExpr("*", "struct(*) AS old"), key, spread_by)
    new = with_null_key_salt(source, key, spread_by).selectExpr(
        *key, SALT_COL, "struct(*) AS new"
    )
    set_exprs = {
        name: f"IF(new IS NULL, {name}, {expr}) AS {name}"
        for name, expr in updates.items()
    }
    if SALT_COL in target.columns:
        buckets = shuffle_partitions(target.sparkSession)
        new = new.hint("merge")
        inserted = with_null_key_salt(inserted, key, spread_by).repartition(
            buckets, *key, SALT_COL
        )
    updated = old.join(new, [*key, SALT_COL], "left").selectExpr(
        *(set_exprs.get(name, name) for name in target.columns)
    )
    return updated.unionByName(inserted)


def merge_by_key(
    df: DataFrame, key: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate to one row per ``key``. ``agg_exprs`` maps each output column to its aggregate expression."""
    return aggregate(
        df, key, *(f"{expr} AS {name}" for name, expr in agg_exprs.items())
    )


def merge_versions(
    versions: Sequence[DataFrame],
    key: Sequence[str],
    agg_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply the later ``versions`` to the first one in order. Each must have one row per non-null ``key``.

    The latest row wins, unless ``agg_exprs`` is given to combine rows with :func:`merge_by_key`; with a sum, versions
    hold signed deltas of a count. Base rows whose key appears in no later version are not aggregated.
    """
    base, *changes = versions
    if not changes:
        return base
    changed_keys = union_all(changes).select(*key)
    if agg_exprs:
        changes = [
            merge_by_key(
                union_all([base.join(changed_keys, list(key), "left_semi"), *changes]),
                key,
                agg_exprs,
            )
        ]
    elif len(changes) > 1:
        history = union_all(
            df.selectExpr("*", f"{version} AS _version")
            for version, df in enumerate(changes)
        )
        changes = [last_per_key(history, key, "_version").drop("_version")]
    return (
        base.join(changed_keys, list(key), "left_anti")
        .unionByName(*changes)
        .selectExpr(*base.columns)
    )


def build_scd2_history(
    snapshots: DataFrame, key: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return one row per period in which a key's ``value_col`` was unchanged, with ``version_no`` and validity dates.

    ``snapshots`` has one row per key and date, so the number of dates bounds the size of each window partition.
    """
    window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY {date_col})"
    is_changed = f"row_number() {window} = 1 OR {value_col} IS DISTINCT FROM lag({value_col}) {window}"
    changes = snapshots.selectExpr("*", f"{is_changed} AS _starts").filter("_starts")
    versions = changes.selectExpr(
        *key,
        f"row_number() {window} AS version_no",
        value_col,
        f"{date_col} AS valid_from",
        f"lead({date_col}) {window} AS valid_to",
    )
    return versions.selectExpr("*", "valid_to IS NULL AS is_active")
