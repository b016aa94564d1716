"""Convert Python values to Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from numbers import Integral, Real


def literal(value: object) -> str:
    """Render ``value`` as a SQL literal. Integers become BIGINT, and naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, Integral):
        return f"({int(value)}L)"
    if isinstance(value, Decimal):
        return f"({value:f}BD)"
    if isinstance(value, Real):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime):
        aware_datetime = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return f"TIMESTAMP_LTZ '{aware_datetime.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    raise TypeError(f"No SQL literal for {type(value).__name__}.")


def array_literal(values: Iterable[object]) -> str:
    """Render ``values`` as an array literal."""
    return f"array({', '.join(map(literal, values))})"


def numeric_array_literal(
    values: Iterable[object], element_type: str = "BIGINT"
) -> str:
    """Render a non-empty numeric array, encoded as a single string so that thousands of elements parse quickly."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"


def is_in(expression: str, values: Iterable[object]) -> str:
    """Check whether ``expression`` equals any of ``values``."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "FALSE"


def equals_any(column: str, values: Sequence[object]) -> str:
    """Like :func:`is_in`, but build a balanced OR tree so that Parquet checks each value against every page.

    For an IN list, predicate pushdown only checks the list's minimum and maximum.
    """
    if middle := len(values) // 2:
        return f"({equals_any(column, values[:middle])} OR {equals_any(column, values[middle:])})"
    return f"{column} = {literal(values[0])}" if len(values) else "FALSE"


def map_values(
    expression: str, replacements: Mapping[object, object], otherwise: str = "NULL"
) -> str:
    """Map ``expression`` through ``replacements``, falling back to the SQL expression ``otherwise``."""
    when_clauses = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in replacements.items()
    )
    return f"CASE {expression} {when_clauses} ELSE {otherwise} END"
