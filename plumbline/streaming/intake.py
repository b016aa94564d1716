"""Streaming ingestion of the city's raw CSV exports into a Parquet inbox for all downstream streams.

Each export is one large multiline CSV file without line numbers, which a streaming CSV source would read in a single
task. This stream therefore only lists new files, then parses and numbers the records of each one in parallel. Each
file is parsed once, regardless of the number of downstream streams.

Downstream streams consume a Parquet file as soon as it is visible, so files must never be duplicated or partially
written. Each micro-batch writes to a staging directory, records the output in a write-ahead log (``_receipts``), and
only then moves the files into the inbox. After a crash, the batch finds its log entry and moves the remaining files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from plumbline.functions.dates import iso_date
from plumbline.operators.grouping import union_all
from plumbline.session import run_in_parallel, scratch_table, small_frame
from plumbline.sources.csv_files import read_column_names, read_csv, read_layout
from plumbline.sources.files import HadoopFileSystem
from plumbline.sources.store import StoreTransaction
from plumbline.sources.tables import SCHEMAS
from plumbline.streaming.inbox import Inbox
from plumbline.warehouse.staging import PERMITS, PLANS

TABLES = (PERMITS.table, PLANS.table)
# Each micro-batch collects its file paths and parses the files in parallel. Extra files wait for the next batch.
MAX_FILES_PER_BATCH = 16

_DELIVERY_SCHEMA = "table_name string, path string, records bigint, first_line bigint, last_line bigint"


def take_in_exports(inbox: Inbox, output_folder: str) -> list[StreamingQuery]:
    """Parse arriving permit and planning CSV files of any size into a Parquet inbox for downstream streams.

    Column order and line endings may vary between files. Records without a ``line_no`` are numbered consecutively in
    arrival order, continuing from their table's current maximum. A missing ``file_date`` defaults to the yyyy-MM-dd
    date in the file name, or else the file's modification date. The ``deliveries`` table records the line range of
    each file.

    A file with a missing column or an unterminated quoted field fails the stream before any record in its batch is
    published. Fix the file, keeping its name, and restart the stream.
    """
    fs = HadoopFileSystem(inbox.spark, output_folder)

    def process_batch(txn: StoreTransaction, files_df: DataFrame) -> None:
        log_path = f"{output_folder}/_receipts/{txn.version:012d}.json"
        if not fs.exists(log_path):
            staging_dir = f"_pending/{uuid.uuid4().hex}"
            max_line_nos = txn.notes.get("last_lines", {})
            summary = _ingest_files(
                inbox,
                sorted(files_df.collect()),
                max_line_nos,
                f"{output_folder}/{staging_dir}",
            )
            fs.create_json(log_path, {"folder": staging_dir, **summary})
        log_entry = fs.read_json(log_path)
        for table in TABLES:
            for part_file in fs.matching(
                f"{output_folder}/{log_entry['folder']}/{table}/part-*"
            ):
                fs.move_into(part_file, f"{output_folder}/{table}")
        txn.append(
            "deliveries",
            small_frame(inbox.spark, log_entry["deliveries"], _DELIVERY_SCHEMA),
        )
        txn.notes["last_lines"] = log_entry["last_lines"]

    for table in TABLES:
        fs.make_folder(f"{output_folder}/{table}")
    return [
        inbox.merge(
            union_all(_list_inbox_files(inbox, table) for table in TABLES),
            output_folder,
            "intake",
            process_batch,
        )
    ]


def _list_inbox_files(inbox: Inbox, table: str) -> DataFrame:
    """Stream the metadata of a table's incoming files, with the sort keys as the leading columns."""
    date_from_name = iso_date(
        "regexp_extract(path, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$')"
    )
    return inbox.arrivals(table, MAX_FILES_PER_BATCH).selectExpr(
        *(
            "unix_micros(modificationTime) AS written_at",
            "path",
            f"'{table}' AS table_name",
        ),
        f"string(coalesce({date_from_name}, date(modificationTime))) AS file_date",
    )


def _ingest_files(
    inbox: Inbox,
    files: Sequence[Row],
    max_line_nos: Mapping[str, int],
    staging_dir: str,
) -> dict:
    """Write the records in ``files`` to ``<staging_dir>/<table>``.

    Returns each file's record count and line range, and each table's highest line number.
    """
    parsed = run_in_parallel(
        inbox.spark, {file.path: partial(_parse_file, inbox, file) for file in files}
    )
    max_line_nos = dict.fromkeys(TABLES, 0) | dict(max_line_nos)
    deliveries = []
    table_dfs = {}
    for file in files:
        (df, is_positional, (count, first_line, last_line)), table = (
            parsed[file.path],
            file.table_name,
        )
        if count:
            offset = max_line_nos[table] if is_positional else 0
            table_dfs.setdefault(table, []).append(
                df.withColumn("line_no", df["line_no"] + offset)
            )
            first_line = first_line + offset
            last_line = last_line + offset
            max_line_nos[table] = max(max_line_nos[table], last_line)
        deliveries.append((table, file.path, count, first_line, last_line))
    writes = {
        name: partial(union_all(dfs).write.parquet, f"{staging_dir}/{name}")
        for name, dfs in table_dfs.items()
    }
    run_in_parallel(inbox.spark, writes)
    return {"deliveries": deliveries, "last_lines": max_line_nos}


def _parse_file(inbox: Inbox, file: Row) -> tuple[DataFrame, bool, Row]:
    """Return a file's records, whether ``line_no`` is derived from row position, and the row count and line range."""
    glob_escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path)
    default_layout = {
        "line_no": {"from": "position"},
        "file_date": {"value": file.file_date},
    }
    file_columns = read_column_names(inbox.spark, glob_escaped_path)
    layout = {
        name: source
        for name, source in default_layout.items()
        if name not in file_columns
    }
    layout |= read_layout(inbox.spark, f"{inbox.folder}/{file.table_name}")
    df = read_csv(
        inbox.spark, glob_escaped_path, SCHEMAS[file.table_name], layout=layout
    )
    if not (is_positional := layout.get("line_no") == default_layout["line_no"]):
        df = scratch_table(df, "export")
    return (
        df,
        is_positional,
        df.selectExpr("count(*)", "min(line_no)", "max(line_no)").first(),
    )
