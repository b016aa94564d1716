"""Regression tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from plumbline.cli import QUERIES
from plumbline.plans import cards, permits
from plumbline.sources.tables import read_table
from tests.compare import executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, odd_folder):
    def run_and_get_plan(name: str) -> str:
        result_df = QUERIES[name](spark, odd_folder)
        result_df.collect()
        return executed_plan(result_df)

    return run_and_get_plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("permit_staging", 1, 0),
        ("stratified_split", 1, 0),
        ("naive_bayes_predictions", 1, 0),
        ("inclusion_probabilities", 1, 0),
        ("permits_by_date", 2, 1),
        ("orphan_reference_report", 2, 1),
        ("next_day_predictions", 1, 3),
    ],
)
def test_query_has_expected_scan_and_shuffle_counts(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("- Exchange ")) == (scans, shuffles)


def test_daily_counts_prune_columns_and_parse_date_once(plan_of):
    plan = plan_of("permits_by_date")
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "processed_date:string",
        "application_date:string",
    ]
    assert plan.count("gettimestamp(") == 1


def test_all_three_permit_fact_joins_are_salted(plan_of):
    assert (
        len(re.findall(r"SortMergeJoin \[_key0#\d+, _salt#", plan_of("permit_fact")))
        == 3
    )


@pytest.mark.parametrize(
    ("module", "name", "source", "scans"),
    [
        (permits, "permit_fact", "permit_applications", 2),
        (permits, "ambiguous_dimension_matches", "permit_applications", 1),
        *(
            (cards, f"{model}_predictions", "card_transactions", 3)
            for model in ("logistic", "knn", "decision_tree")
        ),
    ],
)
def test_largest_table_has_expected_scan_count(
    spark, odd_folder, monkeypatch, module, name, source, scans
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_instrumented_table(session, folder: str, table: str):
        df = read_table(session, folder, table)
        return df.mapInArrow(count_rows, df.schema) if table == source else df

    monkeypatch.setattr(module, "read_table", read_instrumented_table)
    QUERIES[name](spark, odd_folder).collect()
    assert rows_read.value == scans * read_table(spark, odd_folder, source).count()
