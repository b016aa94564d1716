"""Run Plumbline's batch jobs, streaming jobs and predefined queries."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from plumbline.jobs.adaptation_report import report_adaptations
from plumbline.jobs.development_report import ask_warehouse, report_development
from plumbline.jobs.fraud_study import audit_fraud_labels, study_fraud, tune_fraud_model
from plumbline.jobs.return_prediction import predict_returns
from plumbline.jobs.staging_load import load_export_files, load_staging
from plumbline.jobs.warehouse_access import look_up, query_warehouse
from plumbline.jobs.warehouse_load import build_warehouse, refresh_warehouse
from plumbline.plans import cards, films, permits, returns
from plumbline.session import build_session
from plumbline.sources.store import TableStore
from plumbline.streaming.dimensions import (
    keep_applicants,
    keep_contractors,
    keep_locations,
)
from plumbline.streaming.inbox import Inbox
from plumbline.streaming.intake import take_in_exports
from plumbline.streaming.permits import (
    follow_renames,
    keep_current_permits,
    keep_daily_counts,
    stage_permits,
)
from plumbline.streaming.scoring import score_transactions
from plumbline.streaming.signals import keep_signals
from plumbline.streaming.warehouse import keep_warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: func
    for module in (permits, returns, cards, films)
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}

_MAX_DISPLAY_ROWS = 50
_OPTION_TYPES = {
    "str": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Sequence[str]": lambda text: next(csv.reader([text])),
}
_INBOX_OPTIONS = (
    "inbox",
    "interval",
    "files_per_batch",
    "file_format",
    "checkpoint_folder",
)


def run_query(
    spark: SparkSession, name: str, input_folder: str, output_folder: str = ""
) -> DataFrame:
    """Run a predefined query on a folder of raw Parquet tables, optionally writing the result to a new folder."""
    if name not in QUERIES:
        raise SystemExit(f"There is no query {name}; 'list-queries' shows them all.")
    result_df = QUERIES[name](spark, input_folder)
    if not output_folder:
        return result_df
    result_df.write.parquet(output_folder)
    return spark.read.parquet(output_folder)


def list_queries() -> None:
    """List the predefined queries."""
    for name, func in QUERIES.items():
        print(f"{name}: {_docstring_summary(func)}")


def list_tables(spark: SparkSession, folder: str) -> None:
    """List the paths of the published tables in an output folder, followed by any superseded folders."""
    store = TableStore(spark, folder)
    snapshot = store.latest()
    for name in snapshot.names:
        print(name, *snapshot.folders(name), sep="\t")
    for superseded_folder in store.superseded_folders():
        print("(superseded)", superseded_folder, sep="\t")


COMMANDS: dict[str, Callable] = {
    "load-staging": load_staging,
    "load-export-files": load_export_files,
    "build-warehouse": build_warehouse,
    "refresh-warehouse": refresh_warehouse,
    "ask-warehouse": ask_warehouse,
    "query-warehouse": query_warehouse,
    "look-up": look_up,
    "report-development": report_development,
    "predict-returns": predict_returns,
    "study-fraud": study_fraud,
    "tune-fraud-model": tune_fraud_model,
    "audit-fraud-labels": audit_fraud_labels,
    "report-adaptations": report_adaptations,
    "stream-exports": take_in_exports,
    "stream-warehouse": keep_warehouse,
    "stream-staging": stage_permits,
    "stream-applicants": keep_applicants,
    "stream-contractors": keep_contractors,
    "stream-locations": keep_locations,
    "stream-permits": keep_current_permits,
    "stream-renames": follow_renames,
    "stream-daily-counts": keep_daily_counts,
    "stream-signals": keep_signals,
    "stream-fraud-scores": score_transactions,
    "query": run_query,
    "list-queries": list_queries,
    "list-tables": list_tables,
}


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per ``COMMANDS`` entry and an option per string, list, int or date parameter."""
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=_docstring_summary(func), description=_docstring_summary(func)
        )
        for name, parameter in inspect.signature(func).parameters.items():
            if name == "inbox":
                subparser.add_argument(
                    "--inbox",
                    required=True,
                    help="folder with one subfolder per raw table",
                )
                subparser.add_argument(
                    "--interval",
                    help="such as '1 minute'; without it the stream ends when idle",
                )
                subparser.add_argument("--files-per-batch", type=int)
                subparser.add_argument(
                    "--file-format", choices=("parquet", "csv"), default="parquet"
                )
                subparser.add_argument(
                    "--checkpoint-folder",
                    help="default: _checkpoints in the output folder",
                )
            elif (
                type_name := parameter.annotation.partition(" | ")[0]
            ) in _OPTION_TYPES:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=_OPTION_TYPES[type_name],
                    required=required,
                    default=None if required else parameter.default,
                    help=(
                        None
                        if required or not parameter.default
                        else "default: %(default)s"
                    ),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    func = COMMANDS[command]
    if func is list_queries:
        list_queries()
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    spark = build_session(f"plumbline {command}")
    if "inbox" in options:
        inbox = Inbox(spark, *map(options.pop, _INBOX_OPTIONS))
        inbox.wait_for(func(inbox, **options))
    elif (summary := func(spark, **options)) is not None:
        for title, df in (
            summary if isinstance(summary, dict) else {command: summary}
        ).items():
            print(title)
            _sort_for_display(df).show(_MAX_DISPLAY_ROWS, truncate=40)


def _sort_for_display(df: DataFrame) -> DataFrame:
    """Sort ``df`` in ascending order by its position, rank and month columns, if it has any."""
    rank_columns = [name for name in df.columns if name.endswith("_rank")]
    sort_columns = [
        name for name in ("position", *rank_columns, "year_month") if name in df.columns
    ]
    return df.orderBy(sort_columns) if sort_columns else df
