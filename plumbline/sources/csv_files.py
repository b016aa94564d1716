"""Read CSV exports that have a header row and RFC 4180 quoting.

In multiline mode, Spark reads each file in a single task. Files that are too large for that are read by
:mod:`plumbline.sources.csv_splits` instead, with the same result.

An export with a different schema needs a sidecar file, ``<path>.layout.json``, that maps each nonstandard
column to its source::

    {
        "daily_return": "Return",             a different header name
        "line_no": {"from": "position"},      the 1-based row number across the files, ordered by name
        "ticker": {"from": "file_name"},      the file name up to ".csv"
        "file_date": {"value": "2024-04-10"}  a constant
    }
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from plumbline.functions.literals import literal
from plumbline.session import run_in_parallel
from plumbline.sources.csv_splits import CSV_DIALECT, read_in_splits
from plumbline.sources.files import HadoopFileSystem
from plumbline.sources.tables import SINGLE_LINE_TABLES, SCHEMAS, to_ddl

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "enforceSchema": False,
    "recursiveFileLookup": True,
}
_DERIVED_COLUMNS = {
    "position": "_position",
    "file_name": "substring_index(_name, '.csv', 1)",
}


class MissingColumnsError(ValueError):
    """Raised when an export is missing required columns."""


def snake_case(heading: str) -> str:
    """``Permit Number`` and ``PermitNumber`` both become ``permit_number``."""
    spaced = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", heading)
    return re.sub(r"[\W_]+", "_", spaced).strip("_").lower()


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    multiline: bool = True,
    stream: DataStreamReader | None = None,
    layout: Mapping[str, str | Mapping] | None = None,
) -> DataFrame:
    """Read ``columns`` (a mapping of name to type) from the CSV file or directory at ``path``.

    Columns are matched by snake-cased header, in any order; extra columns are ignored. Empty fields become null and
    all other text is preserved. All files in an export must have the same header and line ending. A mismatch fails
    the read, as does a value of the wrong type.

    Disabling ``multiline`` saves one pass over a large file whose values contain no line breaks. With a ``stream``
    reader, files are read as they arrive; if none exist yet, they must contain exactly ``columns`` and use LF line
    endings. ``layout`` is merged with the export's sidecar layout, if any, and the sidecar takes precedence.
    """
    headers, line_sep = _read_header(spark, path)
    if stream is not None and not headers:
        headers = list(columns)
    names = [snake_case(header) for header in headers]
    layout = {**(layout or {}), **read_layout(spark, path)}
    source_exprs = {
        name: _layout_entry_expr(layout.get(name, name)) for name in columns
    }
    missing = [
        name
        for name in columns
        if isinstance(layout.get(name, name), str) and source_exprs[name] not in names
    ]
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}.")
    casts = [
        _strict_cast(source_exprs[name], data_type, name)
        for name, data_type in columns.items()
    ]
    is_multiline_batch = multiline and stream is None
    if (
        _DERIVED_COLUMNS["position"] in source_exprs.values()
        or is_multiline_batch
        and _has_oversized_file(spark, path)
    ):
        if stream is not None:
            raise ValueError(
                f"The files of the stream {path} must bring their own line numbers."
            )
        return (
            read_in_splits(spark, path, headers, line_sep)
            .toDF(*names, "_position", "_name")
            .selectExpr(*casts)
        )
    schema = to_ddl(dict.fromkeys(headers, "string"))
    reader = (
        (stream or spark.read)
        .schema(schema)
        .options(**_CSV_OPTIONS, lineSep=line_sep, multiLine=multiline)
    )
    df = reader.csv(path).toDF(*names)
    df = (
        df.selectExpr("*", "_metadata.file_name AS _name") if layout else df
    ).selectExpr(*casts)
    # File sizes are not checked for glob paths, so rebalance in case one partition holds most of the rows.
    return (
        df.hint("rebalance")
        if is_multiline_batch and not HadoopFileSystem(spark, path).exists(path)
        else df
    )


def read_table_csv(
    spark: SparkSession, path: str, name: str, stream: DataStreamReader | None = None
) -> DataFrame:
    """Read the raw table ``name`` from the CSV file or directory at ``path``."""
    return read_csv(spark, path, SCHEMAS[name], name not in SINGLE_LINE_TABLES, stream)


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``<folder>/<name>.csv``, which may be a file or a directory."""
    return read_table_csv(spark, f"{folder}/{name}.csv", name)


def read_exports(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several exports, keyed by name. All headers are validated before any export is used."""
    return run_in_parallel(
        spark, {name: partial(read_export, spark, folder, name) for name in names}
    )


def fingerprint_exports(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, str]:
    """Map each named export present in ``folder`` to a digest of its file names, sizes and modification times."""
    fs = HadoopFileSystem(spark, folder)
    paths = {name: f"{folder}/{name}.csv" for name in names}
    return {name: fs.digest(path) for name, path in paths.items() if fs.exists(path)}


def read_column_names(spark: SparkSession, path: str) -> list[str]:
    """Return an export's column names in snake case."""
    return list(map(snake_case, _read_header(spark, path)[0]))


def read_layout(spark: SparkSession, path: str) -> dict:
    """Read the sidecar layout of the export at ``path``, or return an empty dict if there is none."""
    fs = HadoopFileSystem(spark, path)
    layout_path = f"{path.rstrip('/')}.layout.json"
    return fs.read_json(layout_path) if fs.exists(layout_path) else {}


def _strict_cast(expr: str, data_type: str, name: str) -> str:
    """Build a cast that fails on invalid values regardless of ANSI mode.

    Unlike the CSV reader, it accepts ``nan`` and ``inf``.
    """
    if data_type == "string":
        return f"string({expr}) AS {name}"
    error_expr = f"raise_error(concat('Column {name} holds a value that is no {data_type}: ', {expr}))"
    return f"IF({expr} IS NULL, NULL, coalesce(try_cast({expr} AS {data_type}), {error_expr})) AS {name}"


def _has_oversized_file(spark: SparkSession, path: str) -> bool:
    """Check whether any file exceeds twice the split size Spark uses for splittable input. Always False for globs."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    fs = HadoopFileSystem(spark, path)
    if not fs.exists(path):
        return False
    bytes_per_core = fs.size(path) / spark.sparkContext.defaultParallelism
    split_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )
    return any(size > 2 * split_bytes for _, size, _ in fs.listing(path))


def _layout_entry_expr(entry: str | Mapping) -> str:
    """Convert a layout entry to a SQL expression."""
    if isinstance(entry, str):
        return snake_case(entry)
    if "value" in entry:
        return literal(entry["value"])
    if entry.get("from") not in _DERIVED_COLUMNS:
        raise ValueError(
            f"A layout can take a column from {' or '.join(_DERIVED_COLUMNS)}, not from {entry}."
        )
    return _DERIVED_COLUMNS[entry["from"]]


def _read_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the column headers and line separator, taken from the first line of one file."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    first_row = lines_df.filter("_metadata.file_block_start = 0").first()
    if first_row is None:
        return [], "\n"
    header_line = first_row.value.removeprefix("\N{BYTE ORDER MARK}")
    return next(csv.reader([header_line]), []), (
        "\r\n" if header_line.endswith("\r") else "\n"
    )
