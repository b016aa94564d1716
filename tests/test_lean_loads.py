"""Large loads minimize copying and shuffling. All rows and invalid values here are synthetic test data."""

from pathlib import Path

import pytest
from plumbline.operators import buckets
from plumbline.operators.joins import LookupSpec, lookup_by_row_id
from plumbline.plans.permits import REPORT_DATE
from plumbline.warehouse.dimensions import LoadRun, new_locations
from plumbline.warehouse.facts import permit_date_bridge
from tests.compare import assert_rows, measure_rows_shuffled

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 9000


@pytest.fixture(autouse=True)
def everything_is_bulky(monkeypatch):
    monkeypatch.setattr(buckets, "MIN_SOURCE_BYTES", 0)


@pytest.mark.parametrize("count", [0, ROW_COUNT])
def test_surrogate_keys_follow_line_order_with_minimal_shuffle(spark, count):
    text_columns = (
        "parcel_number",
        "permit_address",
        "commissioner_district",
        "mainstreet_district",
        "neighborhood",
    )
    df = spark.range(count).selectExpr(
        "500 - id * id * id AS line_no",
        *(f"string(id) AS {name}" for name in text_columns),
    )

    def check_surrogate_keys():
        locations_df = new_locations(None, df, LoadRun(REPORT_DATE)).select(
            "location_id", "address"
        )
        assert locations_df.dtypes[0] == ("location_id", "bigint")
        assert_rows(locations_df, [(count - i, str(i)) for i in range(count)])

    assert measure_rows_shuffled(spark, check_surrogate_keys) < ROW_COUNT / 10


def test_lookup_on_materialized_rows_has_minimal_shuffle(spark):
    df = spark.range(ROW_COUNT).selectExpr(
        "id", "string(array(id, 3, NULL)[int(id % 3)]) AS name"
    )
    lookup_spec = LookupSpec.by(
        spark.range(6000).selectExpr("string(id) AS name", "id AS entry"), "name"
    )
    expected = [
        (i, [i if i < 6000 else None, 3, None][i % 3]) for i in range(ROW_COUNT)
    ]

    def check_lookup():
        assert_rows(
            lookup_by_row_id(buckets.materialize_with_row_id(df), lookup_spec).select(
                "id", "entry"
            ),
            expected,
        )

    assert measure_rows_shuffled(spark, check_lookup) < ROW_COUNT / 10


def test_bridge_resolves_fact_keys_with_minimal_shuffle(spark):
    df = spark.range(ROW_COUNT).selectExpr(
        *("id AS line_no", "string(array(id, 3, NULL)[int(id % 3)]) AS permit_number"),
        *("DATE '2023-01-02' AS processed_date", "date(NULL) AS issue_permit_date"),
    )
    fact_df = spark.range(6000).selectExpr(
        "string(id) AS permit_number", "id AS permit_id"
    )
    expected = [
        (i, [i if i < 6000 else None, 3, None][i % 3]) for i in range(ROW_COUNT)
    ]

    def check_bridge():
        assert_rows(
            permit_date_bridge(df, fact_df).select("line_no", "permit_id"), expected
        )

    assert measure_rows_shuffled(spark, check_bridge) < ROW_COUNT / 10
