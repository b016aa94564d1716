"""Validate primary, unique and foreign key constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from plumbline.operators.buckets import reduce_by_key
from plumbline.operators.grouping import aggregate, union_all
from plumbline.operators.merging import is_complete_key

# A Spark bitmap has 2^15 bit positions.
_BITMAP_BITS = 15


@dataclass(frozen=True)
class TableKeys:
    """A table's key constraints. ``foreign`` maps an id column to the table whose ``primary`` key it references."""

    primary: str | None = None
    unique: tuple[str, ...] = ()
    foreign: Mapping[str, str] = field(default_factory=dict)


def find_key_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, TableKeys]
) -> DataFrame:
    """Return one row per violated constraint: ``table_name``, ``rule``, ``columns`` and a ``breaches`` count.

    ``null_id`` and ``orphan`` count rows; ``duplicate_id`` and ``duplicate_key`` count distinct duplicated
    values. Ids must be integers. Null foreign keys and unique keys that contain a null are not violations.

    A pre-check uses id bitmaps and unique key hashes, which have no false negatives and are cheap to shuffle.
    Exact counts are computed only if it finds a possible violation.
    """
    violation_dfs = [_id_violations(tables, keys)]
    suspects_df = _suspect_id_ranges(tables, keys)
    if any(keys[name].unique for name in tables):
        violation_dfs.append(_unique_violations(tables, keys))
        suspects_df = union_all([suspects_df, _duplicate_key_hashes(tables, keys)])
    summary_df = aggregate(
        union_all(violation_dfs),
        ["table_name", "rule", "columns"],
        "sum(breaches) AS breaches",
    )
    return summary_df if suspects_df.count() else summary_df.limit(0)


def _suspect_id_ranges(
    tables: Mapping[str, DataFrame], keys: Mapping[str, TableKeys]
) -> DataFrame:
    """Return id ranges with a duplicate primary key or orphaned foreign key. Null primary keys form their own range."""
    id_dfs = []
    for name, df in tables.items():
        id_exprs = [
            f"'{parent}', bigint({column}), FALSE"
            for column, parent in keys[name].foreign.items()
        ]
        id_exprs += (
            [f"'{name}', bigint({keys[name].primary}), TRUE"]
            if keys[name].primary
            else []
        )
        if id_exprs:
            id_dfs.append(
                df.selectExpr(
                    f"stack({len(id_exprs)}, {', '.join(id_exprs)}) AS (owner, id, holds)"
                )
            )
    bit_position = f"coalesce(id & {(1 << _BITMAP_BITS) - 1}, 0)"
    bitmaps_df = aggregate(
        union_all(id_dfs).filter("holds OR id IS NOT NULL"),
        [f"shiftright(id, {_BITMAP_BITS}) AS stretch", "owner"],
        "count_if(holds) AS holders",
        f"bitmap_count(bitmap_construct_agg({bit_position}) FILTER (WHERE holds)) AS held",
        f"bitmap_count(bitmap_construct_agg({bit_position})) AS mentioned",
    )
    return bitmaps_df.filter("stretch IS NULL OR holders != held OR mentioned != held")


def _duplicate_key_hashes(
    tables: Mapping[str, DataFrame], keys: Mapping[str, TableKeys]
) -> DataFrame:
    hashes_df = union_all(
        df.filter(is_complete_key(key)).selectExpr(
            f"xxhash64('{name}', {', '.join(key)}) AS hash"
        )
        for name, df in tables.items()
        if (key := keys[name].unique)
    )
    counts_df = reduce_by_key(
        hashes_df, ["hash"], lambda df: aggregate(df, ["hash"], "count(*) AS holders")
    )
    return counts_df.filter("holders > 1")


def _id_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, TableKeys]
) -> DataFrame:
    """Find primary and foreign key violations in a single aggregation instead of one join per foreign key."""
    id_cols = [
        (name, keys[name].primary, name, True) for name in tables if keys[name].primary
    ]
    id_cols += [
        (name, column, parent, False)
        for name in tables
        for column, parent in keys[name].foreign.items()
    ]
    table_names = list(keys)
    structs, count_exprs, checks = {}, [], []
    for index, (name, column, parent, is_primary) in enumerate(id_cols):
        fields = f"{table_names.index(parent)} AS owner, bigint({column}) AS id, {index} AS role, {is_primary} AS holds"
        structs.setdefault(name, []).append(f"struct({fields})")
        count_exprs.append(f"count_if(role = {index}) AS uses{index}")
        rules = {"orphan": f"IF(id IS NOT NULL AND holders = 0, uses{index}, 0)"}
        if is_primary:
            rules = {
                "null_id": f"IF(id IS NULL, uses{index}, 0)",
                "duplicate_id": f"IF(id IS NOT NULL AND uses{index} > 1, 1L, 0)",
            }
        checks += [
            f"'{name}', '{rule}', '{column}', {count}" for rule, count in rules.items()
        ]
    ids_df = union_all(
        tables[name].selectExpr(f"inline(array({', '.join(ids)}))")
        for name, ids in structs.items()
    )
    counts_df = aggregate(
        ids_df, ["owner", "id"], "count_if(holds) AS holders", *count_exprs
    )
    suspects_df = counts_df.filter("holders != IF(id IS NULL, 0, 1)")
    unpivot_expr = f"stack({len(checks)}, {', '.join(checks)}) AS (table_name, rule, columns, breaches)"
    return suspects_df.selectExpr(unpivot_expr).filter("breaches > 0")


def _unique_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, TableKeys]
) -> DataFrame:
    violation_dfs = []
    for name, df in tables.items():
        if key := keys[name].unique:
            duplicates_df = aggregate(
                df.filter(is_complete_key(key)), key, "count(*) AS _holders"
            ).filter("_holders > 1")
            labels = (
                f"'{name}' AS table_name",
                "'duplicate_key' AS rule",
                f"'{', '.join(key)}' AS columns",
            )
            violation_dfs.append(duplicates_df.selectExpr(*labels, "1L AS breaches"))
    return union_all(violation_dfs)
