"""The seven business reports, built solely from stored warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from plumbline.operators.buckets import is_large_input
from plumbline.operators.grouping import union_all
from plumbline.operators.joins import LookupSpec, lookup
from plumbline.session import scratch_table
from plumbline.sources.store import StoreSnapshot
from plumbline.warehouse import questions


def build_reports(warehouse: StoreSnapshot, report_date: date) -> dict[str, DataFrame]:
    """Build the five reports covering full calendar years before ``report_date``. Three of them share one join."""
    last_year_bridge = _read_previous_years(
        warehouse, "permit_date_bridge", report_date, 1
    )
    activity = questions.stored_activity(
        warehouse.read("permit_fact"), last_year_bridge, report_date
    )
    if is_large_input(activity):
        activity = scratch_table(activity.drop("permit_id"), "activity")
    locations = warehouse.read("location_dimension")
    return {
        "commercial_neighborhood_rank": questions.rank_neighborhoods(
            activity, locations, questions.COMMERCIAL
        ),
        "residential_neighborhood_rank": questions.rank_neighborhoods(
            activity, locations, questions.RESIDENTIAL
        ),
        "top_contractor_types": questions.top_contractor_types(
            activity, warehouse.read("contractor_dimension")
        ),
        **build_market_reports(warehouse, report_date),
    }


def build_market_reports(
    warehouse: StoreSnapshot, report_date: date
) -> dict[str, DataFrame]:
    """Build the two reports that depend on the monthly housing and workforce snapshots."""
    bridges = (
        _read_previous_years(warehouse, f"{name}_date_bridge", report_date, 2)
        for name in ("permit", "planning")
    )
    development = questions.stored_development(warehouse.read("permit_fact"), *bridges)
    housing = warehouse.read("housing_snapshot")
    workforce = warehouse.read("workforce_snapshot")
    return {
        "housing_vs_permits": questions.housing_vs_permits(
            housing, warehouse.read("permits_by_date"), report_date
        ),
        "workforce_vs_development": questions.workforce_vs_development(
            workforce, development, report_date
        ),
    }


def _read_previous_years(
    warehouse: StoreSnapshot, bridge_name: str, report_date: date, num_years: int
) -> DataFrame:
    """Read the previous ``num_years`` calendar years of a bridge table, using partition pruning on ``year``."""
    return warehouse.read(bridge_name).filter(
        f"year >= {report_date.year - num_years} AND year < {report_date.year}"
    )


def top_planning_applicants(warehouse: StoreSnapshot) -> DataFrame:
    """Return the ten stored applicants with the most planning applications, each with its ``position``."""
    return questions.top_planning_applicants(warehouse.read("applicant_dimension"))


def days_to_issue_listing(warehouse: StoreSnapshot) -> DataFrame:
    """Return every permit bridge row with its ``position`` in ascending order of days to issue."""
    permit_number_lookup = LookupSpec.by(
        warehouse.read("permit_fact").select("permit_id", "permit_number"), "permit_id"
    )
    bridge_rows = lookup(
        warehouse.read("permit_date_bridge"), permit_number_lookup, spread_by="line_no"
    )
    return questions.days_to_issue_listing(
        bridge_rows.withColumnRenamed("issue_date", "issue_permit_date")
    )


def market_months(warehouse: StoreSnapshot) -> DataFrame:
    """Union the housing and workforce snapshots, tagged by ``snapshot``, and add monthly permit and plan counts."""
    snapshots = union_all(
        warehouse.read(f"{name}_snapshot").selectExpr(f"'{name}' AS snapshot", "*")
        for name in ("housing", "workforce")
    )
    with_counts = snapshots.join(
        questions.monthly_counts(warehouse.read("permits_by_date")),
        "month_start",
        "left",
    )
    return with_counts.selectExpr(
        *snapshots.columns,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("month_permits", "month_plans")
        ),
    )
