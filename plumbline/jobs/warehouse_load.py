"""Build the star schema from staging, or merge a newer export into it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from plumbline.functions.dates import start_of_day_utc
from plumbline.jobs.staging_load import STAGING_SOURCES, staging_tables
from plumbline.operators.constraints import find_key_violations
from plumbline.operators.grouping import aggregate, union_all
from plumbline.session import run_in_parallel, small_frame
from plumbline.sources.csv_files import fingerprint_exports, read_exports
from plumbline.sources.store import StoreTransaction, StoreSnapshot, TableStore
from plumbline.warehouse import dimensions, facts, lookups
from plumbline.warehouse.answers import build_market_reports
from plumbline.warehouse.calendar import CALENDAR, Calendar
from plumbline.warehouse.dimensions import LoadRun
from plumbline.warehouse.links import StoredLinks
from plumbline.warehouse.schema import TABLE_KEYS, TABLE_LAYOUTS
from plumbline.warehouse.staging import CUTOFF_DATE, PERMITS, PLANS
from plumbline.warehouse.time_tables import (
    MONTHLY,
    extend_calendar,
    rebuild_calendar,
    rebuild_snapshots,
    stored_bridge,
    stored_calendar,
)

_log = logging.getLogger(__name__)

_REFRESHED_TABLES = (
    "applicant_dimension",
    "contractor_dimension",
    "location_dimension",
    "permit_fact",
    "planning_fact",
)


class TableStats(NamedTuple):
    """Audit statistics for one table. A row is unlinked if any of its foreign keys is null."""

    row_count: int
    unlinked_rows: int
    orphan_rows: int
    duplicate_ids: int


class KeyConstraintError(RuntimeError):
    """A load violated a primary, unique or foreign key constraint and was not published."""


def build_warehouse(
    spark: SparkSession, staging_folder: str, warehouse_folder: str, load_date: date
) -> DataFrame:
    """Build all twelve tables from scratch, validate their key constraints and publish them, replacing existing tables.

    Monthly rows with an unparseable month go to ``housing_rejects`` and ``workforce_rejects``. The monthly staging
    tables are retained for when the calendar is extended. Returns the :class:`TableStats` of the twelve tables.
    """
    staging = TableStore(spark, staging_folder).latest()
    warehouse = TableStore(spark, warehouse_folder).draft(from_empty=True)
    permits = staging.read("permit_staging")
    plans = staging.read("planning_staging")
    calendar = CALENDAR.reaching(load_date)

    def build_star_schema() -> None:
        _merge_dimensions(warehouse, permits, plans, LoadRun(load_date))
        _rebuild_facts(warehouse, permits, plans)
        _rebuild_bridges(warehouse, permits, plans, calendar)

    def build_calendar_tables() -> None:
        rebuild_calendar(warehouse, permits, plans, calendar)
        warehouse.replace_all(
            {f"{name}_staging": staging.read(f"{name}_staging") for name in MONTHLY}
        )
        rebuild_snapshots(warehouse, MONTHLY, calendar)

    run_in_parallel(
        spark, {"star": build_star_schema, "calendar": build_calendar_tables}
    )
    table_stats = _audit_and_publish(warehouse, LoadRun(load_date))
    schema = "table_name string, row_count bigint, unlinked_rows bigint, orphan_rows bigint, duplicate_ids bigint"
    return small_frame(
        spark, [(name, *stats) for name, stats in table_stats.items()], schema
    )


def refresh_warehouse(
    spark: SparkSession,
    export_folder: str,
    warehouse_folder: str,
    load_date: date,
    cutoff: date = CUTOFF_DATE,
    on_step: Callable[[str], None] = _log.info,
) -> DataFrame:
    """Stage the exports in a folder, merge them into the warehouse and rebuild the downstream tables.

    Each export overwrites its staging table; staging tables without a new export are unchanged. Applications are merged
    into the dimensions, whose surrogate keys are stable. If the warehouse has had a full build or contains monthly
    data, the bridge and aggregate tables are rebuilt too. If it has both snapshot tables, the two market reports are
    built for ``load_date``.

    The load starts from the last published version and commits atomically, so it is safe to rerun after a failure.
    Rerunning a published load is a no-op, but different files with the same load date raise an error. ``on_step`` is
    called after each step. Returns the row count and number of rows added for the dimension and fact tables.
    """
    store = TableStore(spark, warehouse_folder)
    warehouse = store.draft()
    fingerprints = fingerprint_exports(spark, export_folder, *STAGING_SOURCES.values())
    last_load_date = warehouse.notes.get("load_date", "")
    if "warehouse_stream" in warehouse.notes:
        raise ValueError(
            f"A stream keeps {warehouse_folder}; deliver the exports to its inbox instead."
        )
    if not fingerprints:
        raise FileNotFoundError(f"{export_folder} holds none of the exports.")
    if load_date.isoformat() < last_load_date:
        raise ValueError(
            f"The warehouse already holds the later load of {last_load_date}."
        )
    if load_date.isoformat() > last_load_date:
        load = LoadRun(load_date, warehouse.notes.get("load_no", 0) + 1)
        for step in _run_refresh_steps(
            warehouse, read_exports(spark, export_folder, *fingerprints), load, cutoff
        ):
            on_step(step)
            warehouse.check_current()
        _audit_and_publish(warehouse, load, export_files=fingerprints)
    elif fingerprints != warehouse.notes.get("export_files"):
        raise ValueError(
            f"The load of {last_load_date} was made from other files; give {export_folder} a later load date."
        )
    metadata = store.latest().notes
    row_counts = metadata["row_counts"]
    previous_counts = metadata["previous_row_counts"]
    summary_rows = [
        (
            metadata["load_no"],
            name.removesuffix("_dimension"),
            row_counts[name],
            row_counts[name] - previous_counts.get(name, 0),
        )
        for name in _REFRESHED_TABLES
    ]
    return small_frame(
        spark,
        summary_rows,
        "load_no int, table_name string, row_count bigint, rows_added bigint",
    )


def _run_refresh_steps(
    warehouse: StoreTransaction,
    exports: dict[str, DataFrame],
    load: LoadRun,
    cutoff: date,
) -> Iterator[str]:
    """Write the tables for one refresh, yielding a progress message as each step completes."""
    calendar = CALENDAR.reaching(load.day)
    calendar_changed = stored_calendar(warehouse) not in (None, calendar)
    needs_application_load = (
        PERMITS.table in exports
        or PLANS.table in exports
        or "permit_fact" not in warehouse
    )
    for export in (PERMITS, PLANS):
        if (
            needs_application_load
            and export.table not in exports
            and f"{export.source}_staging" not in warehouse
        ):
            raise FileNotFoundError(
                f"This load needs {export.table}.csv, of which the warehouse holds no earlier copy."
            )
    warehouse.replace_all(staging_tables(exports, cutoff, start_of_day_utc(load.day)))
    yield "staging written"
    if needs_application_load:
        _merge_dimensions(warehouse, *_read_staging_tables(warehouse), load)
        yield "dimensions written"
        _rebuild_facts(warehouse, *_read_staging_tables(warehouse))
        yield "facts written"
    monthly_sources = [name for name in MONTHLY if f"{name}_staging" in warehouse]
    if not monthly_sources and "date_dimension" not in warehouse:
        return
    if needs_application_load or "date_dimension" not in warehouse:
        rebuild_calendar(warehouse, *_read_staging_tables(warehouse), calendar)
        _rebuild_bridges(warehouse, *_read_staging_tables(warehouse), calendar)
    elif calendar_changed:
        extend_calendar(warehouse, calendar)
    rebuild_snapshots(
        warehouse,
        [
            name
            for name in monthly_sources
            if calendar_changed or STAGING_SOURCES[name] in exports
        ],
        calendar,
    )
    yield "calendar tables written"
    if all(f"{name}_snapshot" in warehouse for name in MONTHLY):
        warehouse.replace_all(build_market_reports(warehouse, load.day))


def _read_staging_tables(warehouse: StoreSnapshot) -> tuple[DataFrame, DataFrame]:
    return warehouse.read("permit_staging"), warehouse.read("planning_staging")


def _write(
    warehouse: StoreTransaction, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write tables in parallel using their configured layouts. The location dimension is append-only."""

    def write_table(name: str) -> DataFrame:
        write_fn = (
            warehouse.append if name == "location_dimension" else warehouse.replace
        )
        write_fn(name, builders[name](), **TABLE_LAYOUTS.get(name, {}))
        return warehouse.read(name)

    return run_in_parallel(
        warehouse.store.spark, {name: partial(write_table, name) for name in builders}
    )


def _merge_dimensions(
    warehouse: StoreTransaction, permits: DataFrame, plans: DataFrame, load: LoadRun
) -> None:
    existing_dims = {
        name: warehouse.get_bucketed(f"{name}_dimension")
        for name in ("applicant", "contractor", "location")
    }
    _write(
        warehouse,
        applicant_dimension=partial(
            dimensions.merge_applicants,
            existing_dims["applicant"],
            permits,
            plans,
            load,
        ),
        contractor_dimension=partial(
            dimensions.merge_contractors, existing_dims["contractor"], permits, load
        ),
        location_dimension=partial(
            dimensions.new_locations, existing_dims["location"], permits, load
        ),
    )


def _rebuild_facts(
    warehouse: StoreTransaction, permits: DataFrame, plans: DataFrame
) -> None:
    links = StoredLinks(warehouse)
    dimension_tables = {
        kind.dimension: warehouse.read(kind.dimension)
        for kind in lookups.KINDS.values()
    }
    written_tables = _write(
        warehouse,
        permit_fact=partial(facts.permit_fact, permits, links),
        planning_fact=partial(facts.planning_fact, plans, links),
        entry_index=partial(lookups.entry_index, dimension_tables),
    )
    _write(warehouse, fact_index=partial(lookups.fact_index, written_tables))


def _rebuild_bridges(
    warehouse: StoreTransaction,
    permits: DataFrame,
    plans: DataFrame,
    calendar: Calendar,
) -> None:
    """Rebuild the bridge and aggregate tables that depend on fact ids."""
    permit_fact = warehouse.read("permit_fact")
    planning_fact = warehouse.read("planning_fact")
    locations = warehouse.read("location_dimension").selectExpr(
        "location_id", "line_no", *dimensions.LOCATION_KEY
    )
    _write(
        warehouse,
        permit_date_bridge=partial(
            stored_bridge, PERMITS, permits, permit_fact, calendar
        ),
        planning_date_bridge=partial(
            stored_bridge, PLANS, plans, planning_fact, calendar
        ),
        permits_by_location=partial(
            facts.permits_by_location,
            locations,
            permit_fact,
            planning_fact,
            "location_id",
        ),
    )


def audit(warehouse: StoreSnapshot) -> tuple[dict[str, TableStats], list[Row]]:
    """Return statistics for each stored table and all key constraint violations."""
    tables = {name: warehouse.read(name) for name in TABLE_KEYS if name in warehouse}

    def collect_row_counts() -> list[Row]:
        flags_df = union_all(
            df.selectExpr(
                f"'{name}' AS name",
                " OR ".join(
                    [
                        "FALSE",
                        *(f"{column} IS NULL" for column in TABLE_KEYS[name].foreign),
                    ]
                )
                + " AS unlinked",
            )
            for name, df in tables.items()
        )
        return aggregate(flags_df, ["name"], "count(*)", "count_if(unlinked)").collect()

    results = run_in_parallel(
        warehouse.store.spark,
        {
            "sizes": collect_row_counts,
            "keys": lambda: find_key_violations(tables, TABLE_KEYS).collect(),
        },
    )
    counts = {row[0]: row[1:] for row in results["sizes"]}

    def count_violations(name: str, rule: str) -> int:
        return sum(
            row.breaches
            for row in results["keys"]
            if (row.table_name, row.rule) == (name, rule)
        )

    table_stats = {
        name: TableStats(
            *counts.get(name, (0, 0)),
            count_violations(name, "orphan"),
            count_violations(name, "duplicate_id"),
        )
        for name in tables
    }
    return table_stats, results["keys"]


def _audit_and_publish(
    warehouse: StoreTransaction, load: LoadRun, **metadata: object
) -> dict[str, TableStats]:
    table_stats, violations = audit(warehouse)
    if violations:
        details = "; ".join(
            f"{row.table_name} ({row.columns}): {row.breaches} x {row.rule}"
            for row in violations
        )
        raise KeyConstraintError(f"The load of {load.day} was not published. {details}")
    warehouse.publish(
        load_date=load.day.isoformat(),
        load_no=load.number,
        previous_row_counts=warehouse.notes.get("row_counts", {}),
        row_counts={name: stats.row_count for name, stats in table_stats.items()},
        **metadata,
    )
    return table_stats
