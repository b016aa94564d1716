"""The permit and planning fact tables, their date bridges, the count aggregates and the monthly snapshots."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, desc_nulls_first, expr

from plumbline.functions.dates import month_number
from plumbline.functions.text import normalize_name
from plumbline.operators.buckets import (
    ROW,
    joined,
    materialize_with_row_id,
    colocate_by_row_id,
    reduce_by_key,
)
from plumbline.operators.grouping import first_per_key, count_per_key_by_table
from plumbline.operators.joins import LookupSpec, lookup_by_row_id, replace_key
from plumbline.operators.ordering import number_rows
from plumbline.session import run_in_parallel
from plumbline.warehouse.calendar import CALENDAR, Calendar
from plumbline.warehouse.links import Links

DAYS_TO_ISSUE = "datediff(issue_permit_date, processed_date)"

PERMIT_COLUMNS = (
    "permit_number",
    "application_type",
    "plan_review_type",
    "project_name",
    "neighborhood",
    "permit_address",
    "square_footage",
    "estimated_cost",
    "application_status",
)
PLAN_COLUMNS = (
    "application_number",
    "applicant",
    "application_name",
    "neighborhood",
    "address",
    "application_status",
    "application_description",
)


def number_permits(permits: DataFrame) -> DataFrame:
    """Assign ``permit_id`` by ascending permit number, nulls last. Expects one row per number."""
    return number_rows(permits, [asc_nulls_last("permit_number")], "permit_id")


def number_plans(plans: DataFrame) -> DataFrame:
    """Assign ``plan_app_id`` by descending application number, nulls first. Expects one row per number."""
    return number_rows(plans, [desc_nulls_first("application_number")], "plan_app_id")


def permit_fact(permits: DataFrame, links: Links) -> DataFrame:
    """Build the permit fact table: the first row per permit number, with location, applicant and contractor keys.

    Owner matching ignores case and surrounding spaces; addresses and contractors must match exactly.
    """
    projected = permits.selectExpr(
        "line_no", *PERMIT_COLUMNS, "property_owner_name", "contractor_name"
    )
    join_keys = (
        "permit_address",
        normalize_name("property_owner_name"),
        "contractor_name",
    )
    fact = _build_fact(
        projected, "permit_number", number_permits, join_keys, links.for_permits
    )
    matched_contractor = expr("IF(contractor_line_no IS NULL, NULL, contractor_name)")
    return fact.withColumn("contractor_name", matched_contractor).drop(
        "property_owner_name"
    )


def planning_fact(plans: DataFrame, links: Links) -> DataFrame:
    """Build the planning fact table: the first row per application number, with location and applicant keys.

    Addresses and applicants must match exactly.
    """
    return _build_fact(
        plans.selectExpr("line_no", *PLAN_COLUMNS),
        "application_number",
        number_plans,
        ("address", "applicant"),
        lambda: (links.location_by_address(), links.applicant_by_name()),
    )


def _build_fact(
    staged: DataFrame,
    natural_key: str,
    add_id: Callable[[DataFrame], DataFrame],
    join_keys: Sequence[str],
    build_lookups: Callable[[], Sequence[DataFrame]],
) -> DataFrame:
    """Keep the first row per ``natural_key``, assign its surrogate key and look up a dimension for each join key.

    The wide rows are materialized once. Deduplication, id assignment and lookups run on narrow projections,
    which are then joined back by row id.
    """

    def deduplicate_and_assign_ids() -> tuple[DataFrame, DataFrame]:
        rows = materialize_with_row_id(staged)
        row_keys = rows.select(natural_key, "line_no", ROW)
        deduplicated = reduce_by_key(
            row_keys,
            [natural_key],
            lambda part: first_per_key(part, [natural_key], "line_no"),
        )
        return rows, add_id(deduplicated.drop("line_no"))

    (rows, keys_with_ids), lookup_tables = run_in_parallel(
        staged.sparkSession,
        {"rows": deduplicate_and_assign_ids, "links": build_lookups},
    ).values()
    enriched = lookup_by_row_id(
        rows,
        *(
            LookupSpec(table, {"matched": join_key})
            for table, join_key in zip(lookup_tables, join_keys)
        ),
    )
    # If all of a natural key's rows have a null line_no, there is no first row to join back to, so carry the key along.
    ids = keys_with_ids.selectExpr(
        keys_with_ids.columns[0],
        ROW,
        f"IF({ROW} IS NULL, {natural_key}, NULL) AS _number",
    )
    fact = colocate_by_row_id(ids, rows).join(enriched, ROW, "left")
    return fact.withColumn(natural_key, coalesce(natural_key, "_number")).drop(
        ROW, "_number"
    )


def permit_date_bridge(
    permits: DataFrame, fact: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Map each staged permit row to its ``permit_id``, its processed and issue date keys and its days to issue."""
    permit_dates = permits.selectExpr(
        "line_no",
        "permit_number",
        "processed_date",
        "issue_permit_date AS issue_date",
        f"{DAYS_TO_ISSUE} AS days_to_issue",
    )
    return _build_date_bridge(
        permit_dates,
        fact,
        "permit_number",
        "permit_id",
        ["processed", "issue"],
        calendar,
        "days_to_issue",
    )


def planning_date_bridge(
    plans: DataFrame, fact: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Map each staged planning row to its ``plan_app_id`` and its application, approval and last action date keys."""
    date_roles = ["application", "approval", "last_action"]
    plan_dates = plans.select(
        "line_no", "application_number", *(f"{role}_date" for role in date_roles)
    )
    return _build_date_bridge(
        plan_dates, fact, "application_number", "plan_app_id", date_roles, calendar
    )


def _build_date_bridge(
    staged: DataFrame,
    fact: DataFrame,
    natural_key: str,
    surrogate_key: str,
    date_roles: Sequence[str],
    calendar: Calendar,
    *measures: str,
) -> DataFrame:
    with_fact_id = replace_key(
        staged,
        fact.selectExpr(natural_key, surrogate_key),
        natural_key,
        spread_by="line_no",
    )
    date_exprs, month_exprs = [], []
    for role in date_roles:
        date_column = f"{role}_date"
        date_exprs += [
            date_column,
            f"{calendar.date_id(date_column)} AS {date_column}_id",
        ]
        month_exprs.append(f"{calendar.year_month(date_column)} AS {role}_year_month")
    return with_fact_id.selectExpr(
        "line_no", surrogate_key, *date_exprs, *measures, *month_exprs
    )


def refresh_bridge_dates(bridge: DataFrame, calendar: Calendar) -> DataFrame:
    """Recompute a stored bridge's date ids and year-month labels against ``calendar``."""
    date_roles = [
        name.removesuffix("_date_id")
        for name in bridge.columns
        if name.endswith("_date_id")
    ]
    return bridge.withColumns(
        {
            f"{role}_date_id": expr(calendar.date_id(f"{role}_date"))
            for role in date_roles
        }
        | {
            f"{role}_year_month": expr(calendar.year_month(f"{role}_date"))
            for role in date_roles
        }
    )


def daily_counts(
    permits: DataFrame,
    plans: DataFrame,
    calendar: Calendar = CALENDAR,
    spine: DataFrame | None = None,
) -> DataFrame:
    """Count permit and planning rows for each calendar day that has activity or appears in the date ``spine``."""
    dates_by_measure = {
        "total_permits": permits.selectExpr("processed_date AS full_date"),
        "total_planning_permits": plans.selectExpr("application_date AS full_date"),
    }
    counts = count_per_key_by_table(
        {
            name: df.filter(calendar.holds("full_date"))
            for name, df in dates_by_measure.items()
        },
        spine,
    )
    return counts.selectExpr(f"{calendar.date_id('full_date')} AS date_id", "*")


def permits_by_location(
    locations: DataFrame, permits: DataFrame, plans: DataFrame, link: str
) -> DataFrame:
    """Count the permit and planning facts referencing each location by the foreign key ``link``, 0 if none."""
    facts = {
        "total_permits": permits.selectExpr(link),
        "total_planning_permits": plans.selectExpr(link),
    }
    return with_location_counts(locations, count_per_key_by_table(facts), link)


def with_location_counts(
    locations: DataFrame, counts: DataFrame, link: str
) -> DataFrame:
    """Left join ``locations`` to ``counts`` on the unique key ``link``, filling missing counts with 0."""
    total_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("total_permits", "total_planning_permits")
    )
    return joined(locations, counts, [link], "left").selectExpr(
        *locations.columns, *total_exprs
    )


def month_snapshot(
    monthly_metrics: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Key monthly metrics by the first day of their month, dropping months outside the calendar."""
    year_expr = f"IF(report_year >= {calendar.first.year} AND report_year <= {calendar.last.year}, report_year, NULL)"
    measures = [
        name
        for name in monthly_metrics.columns
        if name not in ("report_year", "month_name")
    ]
    with_month_start = monthly_metrics.selectExpr(
        f"make_date({year_expr}, {month_number('month_name')}, 1) AS month_start",
        *measures,
    )
    return with_month_start.selectExpr(
        f"{calendar.date_id('month_start')} AS date_id", "*"
    ).filter("date_id IS NOT NULL")
