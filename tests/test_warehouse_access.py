"""Tests for warehouse SQL queries and lookups, including how much data they scan. All test data is synthetic."""

import re

import pytest

from plumbline.cli import main
from plumbline.jobs.warehouse_access import split_statements
from plumbline.sources.tables import SCHEMAS, read_table
from plumbline.warehouse import dimensions
from plumbline.warehouse.staging import PERMITS

ROW_COUNT = 120_000


def make_numbered_permits(ids_df):
    """Build raw permits spanning three years. String columns default to the id; one owner has a third of the rows."""
    overrides = {
        "line_no": "id",
        "processed_date": "concat('1/2/', 2022 + id % 3)",
        "plan_review_type": "'Commercial'",
    }
    overrides["property_owner_name"] = "IF(id % 3 = 2, -1, id)"
    return ids_df.selectExpr(
        *(
            f"CAST({overrides.get(name, 'id' if dtype == 'string' else 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in SCHEMAS[PERMITS.table].items()
        )
    )


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    first = r"""SELECT 'a\';', ";" AS `;` /* ; */"""
    second = "-- it's next;\nSELECT 2"
    assert split_statements(f" {first}; {second}; -- the end;") == [first, second]
