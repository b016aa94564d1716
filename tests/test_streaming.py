"""Streaming tests for late data, duplicates, restarts and batch replay. All test data is synthetic."""

import os
from datetime import date

import pytest

from plumbline.cli import main
from plumbline.jobs.warehouse_load import audit
from plumbline.plans import permits_sql
from plumbline.plans.cards import naive_bayes_predictions
from plumbline.sources.store import TableStore
from plumbline.sources.tables import SCHEMAS, read_table
from plumbline.streaming import permits
from plumbline.warehouse.renames import store_permit_applicants
from plumbline.warehouse.schema import TABLE_KEYS
from plumbline.warehouse.staging import PERMITS
from tests.compare import assert_rows, collect_rows, run_sql
from tests.made_up import write_csv

SITE_FIELDS = {
    "property_owner_name": "Ana",
    "permit_address": "1 Elm St",
    "parcel_number": "01",
}


def make_permit(line_no: int, month: int = 1, **overrides) -> dict:
    return {
        "line_no": line_no,
        "file_date": date(2023, month, 10),
        "processed_date": "1/2/2023",
        **SITE_FIELDS,
        **overrides,
    }


def make_plan(line_no: int, **overrides) -> dict:
    site = {"applicant": "Ana", "address": "1 Elm St"}
    return {
        "line_no": line_no,
        "file_date": date(2023, 1, 10),
        "application_date": "2023-01-02",
        **site,
        **overrides,
    }


def test_cli_streams_csv_with_dedicated_checkpoint(spark, tmp_path):
    (input_folder := tmp_path / "inbox" / PERMITS.table).mkdir(parents=True)
    row = make_permit(1, permit_number='a,"b"\r\n')
    columns = SCHEMAS[PERMITS.table]
    write_csv(
        input_folder / "1.csv",
        map(str.title, reversed(columns)),
        [map(row.get, reversed(columns))],
        "\r\n",
    )
    folder_args = (
        f"--{name}={tmp_path / name}"
        for name in ("inbox", "output-folder", "checkpoint-folder")
    )
    main(["stream-permits", "--file-format=csv", *folder_args])
    current_df = (
        TableStore(spark, tmp_path / "output-folder").latest().read("current_permits")
    )
    assert_rows(
        current_df.select("permit_number", "rows_seen"), [(row["permit_number"], 1)]
    )
    assert (
        tmp_path / "checkpoint-folder" / "current_permits" / "commits" / "0"
    ).exists()


def make_numbered_permit(number: int) -> dict:
    """Build a permit with unique keys in every table. The data is skewed: one contractor has a third of all permits."""
    key_fields = dict.fromkeys(
        (
            "permit_number",
            "property_owner_name",
            "permit_address",
            "contractor_address",
        ),
        str(number),
    )
    return make_permit(
        number,
        **key_fields,
        contractor_name=str(number % 997 if number % 3 else 0),
        application_status="Issued",
    )


def make_numbered_return(number: int) -> dict:
    return {
        "ticker": str(number // 2),
        "trade_date": date(2020, 1, 1 + number % 2),
        "daily_return": 0.1,
    }


def assert_matches_batch_load(tables, folder: str) -> None:
    """Assert that every table matches a batch load and foreign keys resolve to the expected dimension line numbers."""
    ignored_columns = {
        "permit_staging": "update_timestamp",
        "permit_date_bridge": "permit_id",
        "planning_date_bridge": "plan_app_id",
        **{
            name: keys.primary
            for name, keys in TABLE_KEYS.items()
            if keys.unique and name != "date_dimension"
        },
    }
    for name in (*ignored_columns, "permits_by_date", "permits_by_location"):
        exclude_clause = (
            f"EXCLUDE ({ignored_columns[name]})" if name in ignored_columns else ""
        )
        columns, expected_rows = run_sql(
            f"SELECT * {exclude_clause} FROM ({getattr(permits_sql, name.upper())})",
            folder,
        )
        assert_rows(tables.read(name).select(columns), expected_rows)
    for fact in ("permit_fact", "planning_fact"):
        for column, dimension in TABLE_KEYS[fact].foreign.items():
            references = set(
                collect_rows(
                    tables.read(fact).select(column, column.replace("_id", "_line_no"))
                )
            )
            assert references <= {
                (None, None),
                *collect_rows(tables.read(dimension).select(column, "line_no")),
            }
    assert audit(tables)[1] == []
