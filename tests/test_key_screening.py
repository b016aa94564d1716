"""Tests that key constraint checks are cheap for valid keys and detect even a single violation."""

import pytest

from plumbline.operators.constraints import TableKeys, find_key_violations
from tests.compare import assert_rows, measure_bytes_shuffled

KEYS = {
    "owner": TableKeys("id", ("name",)),
    "sale": TableKeys(foreign={"buyer": "owner"}),
}


def test_valid_keys_are_checked_without_shuffling_key_values(spark):
    tables = {
        "owner": spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS name"),
        "sale": spark.range(200_000).selectExpr("nullif(id % 20000, 5) AS buyer"),
    }
    assert (
        measure_bytes_shuffled(
            spark, lambda: assert_rows(find_key_violations(tables, KEYS), [])
        )
        < 20 * 20_000
    )


@pytest.mark.parametrize(
    ("owner", "buyer", "breach"),
    [
        ((None, "c"), 0, ("owner", "null_id", "id", 1)),
        ((-1, "c"), 0, ("owner", "duplicate_id", "id", 1)),
        ((2, "a"), 0, ("owner", "duplicate_key", "name", 1)),
        ((2, "c"), 1, ("sale", "orphan", "buyer", 1)),
        ((2, "c"), 1 << 15, ("sale", "orphan", "buyer", 1)),
    ],
)
def test_detects_single_key_violation(table, owner, buyer, breach):
    owners_df = table([(0, "a"), (-1, "b"), owner], "id int, name string")
    sales_df = table([(buyer,)], "buyer bigint")
    assert_rows(
        find_key_violations({"owner": owners_df, "sale": sales_df}, KEYS), [breach]
    )
