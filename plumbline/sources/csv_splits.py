"""Read multiline CSV files in parallel.

Spark can split a file at line feeds, but a task cannot tell whether its first line is inside a quoted field. Under
RFC 4180, that is the case if and only if an odd number of quotes precedes it. The first pass therefore counts the
quotes in each split, and a prefix sum gives each split its initial quote state. The second pass assembles lines into
records for Spark's CSV parser. Only fragments of records that cross a split boundary are shuffled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    expr,
    from_csv,
    inline,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from plumbline.operators.grouping import aggregate
from plumbline.session import scratch_table, small_frame

# Quotes are escaped by doubling, there is no other escape character, and a wrong field count is an error.
CSV_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "mode": "FAILFAST"}

# A longer record indicates a stray quote in an unquoted field, which inverts the quote state from there on.
MAX_RECORD_BYTES = 64 << 20
# Upper bound on the bytes one task reads from a file, regardless of file size and core count.
MAX_SPLIT_BYTES = 32 << 20

# Captures the content of a quoted field (group 1) or an unquoted field (group 2).
_FIELD_PATTERN = r'(?<![^,])(?:"((?:[^"]++|"")*+)"|([^,]++))'
# Outside quotes, from_csv treats this character as the end of its input.
_PARSER_LINE_END = "\uffff"


class UnclosedQuoteError(ValueError):
    """A file ends inside a quoted field."""


class _Split(NamedTuple):
    """An input split read by one task, with its global index and initial parser state."""

    number: int
    file_name: str
    has_header: bool
    starts_quoted: bool


def read_in_splits(
    spark: SparkSession, path: str, headings: Sequence[str], line_end: str
) -> DataFrame:
    """Read a file or directory into one string column per header, plus ``_position`` and the file name in ``_name``.

    Positions are 1-based and run across files in path order, skipping headers and empty lines. Only one row per
    split is collected and broadcast.
    """
    lines_df = _read_lines(spark, path)
    splits = _find_splits(lines_df)
    assembled_df = lines_df.select("split", "toggles", "line").mapInArrow(
        partial(_join_lines, splits, headings),
        "split long, place long, text binary, begins boolean, ends boolean",
    )
    parse = partial(_parse_record, columns=len(headings), line_end=line_end)
    complete = expr("begins AND ends")
    fields = when(complete, parse("text")).alias("fields")
    fragment = when(~complete, col("text")).alias("piece")
    staged_df = scratch_table(
        assembled_df.select("split", "place", "ends", fields, fragment), "csv-records"
    )

    record_counts = dict(aggregate(staged_df, ["split"], "count_if(ends)").collect())
    offsets = accumulate(
        (record_counts.get(split.number, 0) for split in splits.values()), initial=1
    )
    offset_rows = [
        (split.number, split.file_name, offset)
        for split, offset in zip(splits.values(), offsets)
    ]
    df = staged_df.join(
        broadcast(
            small_frame(spark, offset_rows, "split long, _name string, first long")
        ),
        "split",
    )
    df = df.withColumn("_position", expr("first + place"))
    concat_expr = r"array_join(sort_array(collect_list(struct(split, string(piece) AS piece))).piece, '\n') AS text"
    reassembled_df = aggregate(
        df.filter("piece IS NOT NULL"), ["_position", "_name"], concat_expr
    )
    complete_df = df.filter("piece IS NULL").select("fields.*", "_position", "_name")
    return complete_df.union(
        reassembled_df.select(inline(array(parse("text"))), "_position", "_name")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files as lines, using deterministic splits of at most ``MAX_SPLIT_BYTES``.

    Spark recomputes splits for each action from the session config and the cores available at the time. The scan
    therefore uses a cloned session that pins both the split size and the parallelism.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    min_partitions = (
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    scan_session.conf.set("spark.sql.files.minPartitionNum", min_partitions)
    scan_session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        min(sql_conf.filesMaxPartitionBytes(), MAX_SPLIT_BYTES),
    )
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    lines_df = scan_session.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS toggles""",
        *(
            "binary(value) AS line",
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_name",
        ),
    )
    # A union runs in the session of its first input, which avoids starting separate Python workers for each file.
    return small_frame(spark, [], lines_df.schema.toDDL()).union(lines_df)


def _find_splits(lines_df: DataFrame) -> dict[int, _Split]:
    """Return the splits in order, keyed by hash. The quote state is the parity of the preceding quotes in the file."""
    keys = ["file_path", "file_block_start", "file_name", "split"]
    splits = {}
    for path, rows in groupby(
        sorted(aggregate(lines_df, keys, "sum(toggles) % 2 = 1").collect()),
        lambda row: row[0],
    ):
        in_quotes = False
        for _, block_start, file_name, split_id, has_odd_quotes in rows:
            splits[split_id] = _Split(
                len(splits), file_name, block_start == 0, in_quotes
            )
            in_quotes ^= has_odd_quotes
        if in_quotes:
            raise UnclosedQuoteError(f"{path} ends inside a quoted field.")
    return splits


def _join_lines(
    splits: Mapping[int, _Split],
    headings: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.filter(pc.equal(batch["split"], key))
        for batch in batches
        for key in batch["split"].unique()
    )
    for key, group in groupby(chunks, lambda chunk: chunk["split"][0].as_py()):
        yield from _assemble_records(
            splits[key],
            _skip_header(group, headings) if splits[key].has_header else group,
        )


def _skip_header(
    batches: Iterator[pa.RecordBatch], headings: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches)
    actual = next(
        csv.reader([first_batch["line"][0].as_py().decode("utf-8-sig", "replace")]), []
    )
    if list(map(str.lower, actual)) != list(map(str.lower, headings)):
        raise ValueError(
            f"A file's header does not conform to that of the others: {actual} instead of {headings}."
        )
    yield first_batch[1:]
    yield from batches


def _assemble_records(
    split: _Split, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the records that end in this split, then any trailing fragment with the index of the next record."""
    in_quotes, num_emitted, pending = split.starts_quoted, 0, pa.array([], pa.binary())

    def build_batch(texts: pa.Array, ends: bool) -> pa.RecordBatch:
        indices = num_emitted + np.arange(len(texts))
        columns = {
            "split": np.full(len(texts), split.number),
            "place": indices,
            "text": texts,
        }
        return pa.record_batch(
            columns
            | {
                "begins": indices >= split.starts_quoted,
                "ends": np.full(len(texts), ends),
            }
        )

    for batch in filter(len, batches):
        ends_in_quotes = (in_quotes + batch["toggles"].to_numpy().cumsum()) % 2 == 1
        lines = pa.concat_arrays([pending, batch["line"].cast(pa.binary())])
        offsets = np.append(0, len(pending) + np.flatnonzero(~ends_in_quotes) + 1)
        records = _concat_lines(lines, offsets)
        records = records.filter(pc.invert(pc.is_in(records, pa.array([b"", b"\r"]))))
        yield build_batch(records, ends=True)
        in_quotes, num_emitted, pending = (
            ends_in_quotes[-1],
            num_emitted + len(records),
            lines[offsets[-1] :],
        )
        if pending.nbytes > MAX_RECORD_BYTES:
            raise UnclosedQuoteError(
                f"{split.file_name} has a record of over {MAX_RECORD_BYTES} bytes."
            )
    if len(pending):
        yield build_batch(
            _concat_lines(pending, np.array([0, len(pending)])), ends=False
        )


def _concat_lines(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), lines), b"\n"
    )


def _parse_record(record: str, columns: int, line_end: str) -> Column:
    """Parse a record into fields. Lines merged by stray quotes are rejected, even if the field count matches."""
    text = expr(
        f"string({record})"
        if line_end == "\n"
        else rf"trim(TRAILING '\r' FROM string({record}))"
    )
    error_expr = raise_error(
        concat(lit("There is a quote in a field that is not quoted: "), text)
    )
    validated_text = (
        when(
            text.contains("\n")
            & regexp_replace(text, _FIELD_PATTERN, "$2").contains("\n"),
            error_expr,
        )
        .when(
            text.contains(_PARSER_LINE_END),
            regexp_replace(text, _FIELD_PATTERN, '"$1$2"'),
        )
        .otherwise(text)
    )
    schema = ", ".join(f"field{i} string" for i in range(columns))
    return from_csv(validated_text, schema, CSV_DIALECT)
