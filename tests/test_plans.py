"""Check every built-in query that has a single correct result against its reference SQL."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from plumbline.cli import QUERIES
from plumbline.plans import cards_sql, films_sql, permits_sql, returns_sql
from tests.compare import assert_matches_sql, executed_plan

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (permits_sql, returns_sql, cards_sql, films_sql)
    if hasattr(module, name.upper())
}

EMPTY_INPUT_ROW_COUNTS = {
    "permits_by_date": 2192,
    "calendar_activity": 2192,
    "workforce_vs_development": 24,
    "development_market_correlation": 12,
    "warehouse_build": 12,
    "warehouse_answers": 48,
    "warehouse_permit_totals": 1,
    "card_column_profile": 30,
    "card_quartiles_approx": 87,
    "card_class_moments": 87,
    "feature_correlation_matrix": 900,
    "top_correlated_features": 121,
    "knn_accuracy_sweep": 9,
    "fraud_threshold_curve": 99,
    "kmeans_inertia_curve": 8,
    "score_gross_correlation": 3,
    "critic_score_histogram": 10,
    "release_month_counts": 12,
    "sample_score_histograms": 20,
}


def matches_sql(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df, SQL_STATEMENTS[name], folder)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        executed_plan(result_df),
    )


def keeps_its_fixed_rows(spark, name: str, folder: str) -> None:
    assert len(QUERIES[name](spark, folder).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


CHECKS = {"sample": matches_sql, "odd": matches_sql, "empty": keeps_its_fixed_rows}
CASES = [
    (name, tables)
    for tables in CHECKS
    for name in (QUERIES if tables == "empty" else SQL_STATEMENTS)
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases four at a time, since Spark scheduling overhead dominates small queries."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    folders = {
        tables: request.getfixturevalue(f"{tables}_folder")
        for tables in {case["tables"] for case in selected}
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(CHECKS[tables], spark, name, folders[tables])
        for name, tables in CASES
        if {"name": name, "tables": tables} in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_returns_expected_rows(outcomes, name, tables):
    outcomes[name, tables].result()
