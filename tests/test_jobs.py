"""End-to-end tests for the batch jobs, from synthetic CSV exports to published tables."""

import shutil
from datetime import date

import numpy as np
import pandas as pd
import pytest

from plumbline.cli import build_parser, main
from plumbline.jobs.adaptation_report import report_adaptations
from plumbline.jobs.warehouse_load import refresh_warehouse
from plumbline.plans import films_sql, permits_sql, returns_sql
from plumbline.plans.permits import (
    REPORT_DATE,
    applicant_dimension,
    contractor_dimension,
)
from plumbline.sources.store import TableStore
from plumbline.sources.tables import read_table
from plumbline.warehouse import dimensions
from plumbline.warehouse.answers import market_months
from plumbline.warehouse.renames import apply_renames
from plumbline.warehouse.schema import TABLE_KEYS
from tests.compare import assert_rows, collect_rows, run_sql
from tests.made_up import make_edge_case_tables, write_csv_exports, write_tables


def assert_table_matches_sql(snapshot, table_name: str, sql: str, folder: str) -> None:
    """Assert that the stored table matches the result of ``sql``, ignoring any extra columns in the table."""
    columns, rows = run_sql(sql, folder)
    assert_rows(snapshot.read(table_name).selectExpr(*columns), rows)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_csv_exports(
        tmp_path_factory.mktemp("jobs") / "exports",
        make_edge_case_tables(seed=1),
        line_end="\r\n",
    )


def test_incremental_load_adds_surrogate_keys_and_updates_reports(
    spark, exports, odd_folder, tmp_path, capsys
):
    tables = make_edge_case_tables(seed=1)
    store = TableStore(spark, tmp_path / "warehouse")
    first_batch = {
        name: sorted(tables[name], key=lambda row: row["line_no"])[:8]
        for name in ("permit_applications", "planning_applications")
    }
    first_batch |= {
        "housing_months": tables["housing_months"][:20],
        "workforce_months": tables["workforce_months"],
    }
    refresh_warehouse(
        spark,
        write_csv_exports(tmp_path / "early", first_batch),
        store.root,
        date(2023, 4, 10),
    )
    first_snapshot = store.latest()
    second_batch = {
        name: tables[name]
        for name in ("permit_applications", "planning_applications", "housing_months")
    }
    refresh_warehouse(
        spark,
        write_csv_exports(tmp_path / "later", second_batch),
        store.root,
        REPORT_DATE,
    )
    for name in ("applicant", "contractor", "location"):
        keys = TABLE_KEYS[f"{name}_dimension"]
        dimension_dfs = (
            snapshot.read(f"{name}_dimension")
            for snapshot in (first_snapshot, store.latest())
        )
        old_keys, new_keys = (
            set(collect_rows(df.select(keys.primary, *keys.unique)))
            for df in dimension_dfs
        )
        assert old_keys < new_keys and any(
            None not in row for row in new_keys - old_keys
        )
        assert sorted(row[0] for row in new_keys) == list(range(1, len(new_keys) + 1))
    monthly_sql = f"""
        SELECT month_start, homes_for_sale, median_sale_price,
            sum(total_permits)::BIGINT AS month_permits, sum(total_planning_permits)::BIGINT AS month_plans
        FROM (SELECT *, row_number() OVER () AS place FROM ({permits_sql.HOUSING_SNAPSHOT}))
        JOIN ({permits_sql.PERMITS_BY_DATE}) ON date_trunc('month', full_date) = month_start GROUP BY place, 1, 2, 3"""
    columns, rows = run_sql(monthly_sql, odd_folder)
    assert_rows(
        market_months(store.latest()).where("snapshot = 'housing'").select(columns),
        rows,
    )
    for name in (
        "housing_snapshot",
        "workforce_snapshot",
        "housing_vs_permits",
        "workforce_vs_development",
    ):
        assert_table_matches_sql(
            store.latest(), name, getattr(permits_sql, name.upper()), odd_folder
        )

    main(
        [
            "ask-warehouse",
            "--warehouse-folder",
            store.root,
            "--report-date",
            "2024-04-10",
            "--output-folder",
            f"{tmp_path}/answers",
        ]
    )
    report = TableStore(spark, tmp_path / "answers").latest()
    assert len(report.names) == 7 and store.latest().version == 2
    for name in (
        "commercial_neighborhood_rank",
        "housing_vs_permits",
        "days_to_issue_listing",
    ):
        assert_table_matches_sql(
            report, name, getattr(permits_sql, name.upper()), odd_folder
        )
    output_lines = (
        capsys.readouterr().out.partition("days_to_issue_listing")[2].splitlines()
    )
    assert [int(line.split("|")[1]) for line in output_lines[4:54]] == list(
        range(1, 51)
    )
    with pytest.raises(ValueError, match="other files"):
        refresh_warehouse(spark, exports, store.root, REPORT_DATE)


@pytest.mark.parametrize("query", [applicant_dimension, contractor_dimension])
def test_ids_are_positive_and_unique_for_any_line_numbers(spark, tmp_path, query):
    line_numbers = [-(2**63), -1, 0, 2**62, 2**63 - 1]
    base_row = {
        "processed_date": "1/2/2023",
        "application_date": "2023-01-02",
        "application_status": "Issued",
    }
    rows = [
        {"line_no": line_no, "contractor_name": str(line_no), **base_row}
        for line_no in line_numbers
    ]
    folder = write_tables(
        tmp_path, {"permit_applications": rows, "planning_applications": rows}
    )
    ids = [row[0] for row in query(spark, folder).collect()]
    assert len(set(ids)) == len(ids) >= len(line_numbers) and min(ids) > 0


def test_predict_returns_job_runs_from_cli(
    spark, exports, odd_folder, tmp_path, capsys
):
    main(
        ["predict-returns", "--input-folder", exports, "--output-folder", str(tmp_path)]
    )
    assert "final_value" in capsys.readouterr().out
    report = TableStore(spark, tmp_path).latest()
    assert len(report.names) == 6
    for name in report.names:
        assert_table_matches_sql(
            report, name, getattr(returns_sql, name.upper()), odd_folder
        )


def test_cli_parses_dates_and_rejects_missing_options(capsys):
    args = ["build-warehouse", "--staging-folder", "a", "--warehouse-folder", "b"]
    assert (
        build_parser().parse_args([*args, "--load-date", "2024-04-10"]).load_date
        == REPORT_DATE
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(args)
    assert "--load-date" in capsys.readouterr().err


def test_fraud_job_accepts_custom_features_and_k(spark, exports, tmp_path):
    main(
        [
            "study-fraud",
            "--input-file",
            f"{exports}/card_transactions.csv",
            "--output-folder",
            str(tmp_path),
            "--features",
            "v8,amount",
            "--k",
            "7",
        ]
    )
    report = TableStore(spark, tmp_path).latest()
    assert list(report.notes["fraud_model"]["scaler"]["means"]) == ["v8", "amount"]
    assert "amount_scaled" in report.read("clusters").columns
    assert report.read("knn_predictions").where("fraud_votes > 3").count() > 0


def test_adaptation_report_matches_reference_sql(spark, exports, odd_folder, tmp_path):
    findings = {
        row[0]: row[1:]
        for row in report_adaptations(spark, exports, str(tmp_path)).collect()
    }
    expected = {
        "top_film_publisher": "SELECT game_publisher, count(*) FROM game_films WHERE game_publisher IS NOT NULL",
        "top_game_month": f"SELECT month_name, max(game_count) FROM ({films_sql.RELEASE_MONTH_COUNTS})",
        "top_status_by_units": "SELECT movie_status, sum(units_sold) FROM top_games WHERE movie_status IS NOT NULL",
        "score_sd": "SELECT NULL, round(stddev_samp(critic_score), 2) FROM game_films WHERE isfinite(critic_score)",
    }
    assert len(findings) == 9
    for finding, sql in expected.items():
        assert (
            findings[finding]
            == run_sql(f"{sql} GROUP BY 1 ORDER BY 2 DESC, 1", odd_folder)[1][0]
        )
    report = TableStore(spark, tmp_path).latest()
    assert_table_matches_sql(
        report, "gross_bubbles", films_sql.FILM_GROSS_BUBBLES, odd_folder
    )
    assert_table_matches_sql(
        report, "era_summary", films_sql.ERA_GROSS_SUMMARY, odd_folder
    )
