"""Data quality reports that catch problems in the exports before they silently affect results."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from plumbline.functions.dates import month_number
from plumbline.functions.text import full_match, normalize_name
from plumbline.operators.grouping import aggregate, union_all
from plumbline.operators.joins import LookupSpec, lookup
from plumbline.operators.merging import is_complete_key
from plumbline.session import scratch_table
from plumbline.sources.store import StoreTransaction
from plumbline.warehouse import dimensions
from plumbline.warehouse.calendar import CALENDAR, Calendar
from plumbline.warehouse.staging import PERMITS, PLANS, DatedExport

_log = logging.getLogger(__name__)

# Declared maximum lengths of the warehouse's string columns, in characters.
LENGTH_LIMITS = {
    100: (
        "application_number",
        "application_type",
        "plan_review_type",
        "neighborhood",
        "application_status",
    ),
    255: ("mainstreet_district",),
    500: ("project_name", "application_description"),
    1000: (
        "permit_address",
        "address",
        "contractor_address",
        "parcel_number",
        "parcel_id",
    ),
    2000: (
        "permit_number",
        "property_owner_name",
        "contractor_name",
        "applicant",
        "application_name",
    ),
}

CATEGORY_COLUMNS = ("plan_review_type", "application_status", "application_type")

PERMIT_KEYS = {
    "permit": ("permit_number",),
    "location": ("parcel_number", "permit_address"),
    "applicant": ("property_owner_name", "permit_address", "parcel_number"),
}
PLAN_KEYS = {"application": ("application_number",)}


def category_values(
    permits: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each distinct value of the categorical columns with its row count and first line number."""
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    unpivoted = permits.selectExpr(
        "line_no", f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    return aggregate(
        unpivoted,
        ["column_name", "value"],
        "count(*) AS row_count",
        "min(line_no) AS first_line_no",
    )


def _validation_exprs(raw_df: DataFrame, export: DatedExport) -> dict[str, str]:
    """Map each validated column to a SQL expression giving the violated rule's name, or null if valid."""
    rules = {
        name: f"IF(length({name}) > {limit}, 'too_long', NULL)"
        for limit, names in LENGTH_LIMITS.items()
        for name in names
        if name in raw_df.columns
    }
    for name in export.dates:
        when_null = "'missing_date'" if name == export.deciding_date else "NULL"
        rules[name] = (
            f"CASE WHEN {name} IS NULL THEN {when_null} WHEN {export.parse(name)} IS NULL THEN 'bad_date' END"
        )
    if export is PERMITS:
        is_valid_integer = full_match("trim(commissioner_district)", "[0-9]{0,9}")
        rules["commissioner_district"] = (
            f"IF(NOT {is_valid_integer}, 'bad_integer', NULL)"
        )
    return rules


def find_invalid_rows(raw_df: DataFrame, export: DatedExport) -> DataFrame:
    """Return the raw rows, unchanged, that contain a value violating the warehouse schema."""
    return raw_df.filter(
        f"coalesce({', '.join(_validation_exprs(raw_df, export).values())}) IS NOT NULL"
    )


def value_violations(raw_df: DataFrame, export: DatedExport) -> DataFrame:
    """Return one row per invalid value, with the violated rule and the value's length."""
    checks = ", ".join(
        f"struct('{name}' AS column_name, {rule} AS rule, length({name}) AS value_length)"
        for name, rule in _validation_exprs(raw_df, export).items()
    )
    check_results = raw_df.selectExpr(
        f"'{export.source}' AS source", "line_no", f"inline(array({checks}))"
    )
    return check_results.filter("rule IS NOT NULL")


def find_invalid_months(monthly_df: DataFrame) -> DataFrame:
    """Return the monthly rows excluded from snapshots because ``month_name`` is not a full English month name."""
    return monthly_df.filter(f"{month_number('month_name')} IS NULL")


def report_invalid_months(
    transaction: StoreTransaction, name: str, monthly_df: DataFrame
) -> None:
    """Write the rows from :func:`find_invalid_months` to ``<name>_rejects``, and warn if there are any."""
    rejects_table = f"{name}_rejects"
    if count := transaction.replace(
        rejects_table, find_invalid_months(monthly_df)
    ).count():
        _log.warning(
            "%d %s rows have an unreadable month name; see %s.",
            count,
            name,
            *transaction.folders(rejects_table),
        )


def duplicate_keys(raw_df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return the complete key values that occur in more than one row. Keys may have up to three columns.

    ``version_count`` is 1 if the rows are exact duplicates, and higher if they conflict.
    """
    data_columns = [
        name for name in raw_df.columns if name not in ("line_no", "file_date")
    ]
    versions = aggregate(
        raw_df, data_columns, "count(*) AS copies", "min(line_no) AS line_no"
    )
    parts = ("part_1", "part_2", "part_3")
    key_structs = []
    for name, key in keys.items():
        padded = ", ".join(
            f"{value} AS {part}"
            for part, value in zip(parts, [*key, "string(NULL)", "string(NULL)"])
        )
        key_structs.append(
            f"struct('{name}' AS key_name, {padded}, {is_complete_key(key)} AS is_complete)"
        )
    complete_keys = versions.selectExpr(
        "copies", "line_no", f"inline(array({', '.join(key_structs)}))"
    ).filter("is_complete")
    agg_exprs = (
        "sum(copies) AS row_count",
        "count(*) AS version_count",
        "min(line_no) AS first_line_no",
    )
    return aggregate(complete_keys, ["key_name", *parts], *agg_exprs).filter(
        "row_count > 1"
    )


def orphan_values(
    permits: DataFrame, plans: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the staged contractors, plan addresses and dates that have no matching dimension row.

    Referencing rows and rows that populate the dimensions are aggregated together to avoid a join.
    """

    def reference_expr(name: str, value: str, provides: str = "FALSE") -> str:
        return f"struct('{name}' AS column_name, {value} AS missing_value, ({provides}) IS TRUE AS provides)"

    def explode_references(
        df: DataFrame, export: DatedExport, *extra_refs: str
    ) -> DataFrame:
        date_refs = [
            reference_expr(name, f"IF({calendar.holds(name)}, NULL, string({name}))")
            for name in export.dates
        ]
        return df.selectExpr(
            "line_no", f"inline(array({', '.join([*extra_refs, *date_refs])}))"
        )

    contractor_ref = reference_expr(
        "contractor_name", "contractor_name", provides=dimensions.IS_OPEN
    )
    permit_refs = explode_references(
        permits,
        PERMITS,
        contractor_ref,
        reference_expr("address", "permit_address", provides="TRUE"),
    )
    plan_refs = explode_references(plans, PLANS, reference_expr("address", "address"))
    value_counts = aggregate(
        union_all([permit_refs, plan_refs]).filter("missing_value IS NOT NULL"),
        ["column_name", "missing_value"],
        "count(*) AS row_count",
        "min(line_no) AS first_line_no",
        "max(provides) AS provided",
    )
    return value_counts.filter("NOT provided").drop("provided")


def ambiguous_matches(permits: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the staged permits that match multiple dimension rows, with the fan-out a plain join would cause."""
    location_columns = (
        "permit_address",
        "parcel_number",
        "commissioner_district",
        "mainstreet_district",
        "neighborhood",
    )
    party_columns = (
        "property_owner_name",
        *dimensions.CONTRACTOR_KEY,
        "application_status",
    )
    permits = scratch_table(
        permits.select("line_no", "permit_number", *location_columns, *party_columns),
        "permits",
    )
    applicants = dimensions.deduplicate_applicants(
        permits.selectExpr(
            "'permit' AS source", "line_no", *dimensions.PERMIT_APPLICANT
        ),
        plans.selectExpr("'planning' AS source", "line_no", *dimensions.PLAN_APPLICANT),
    )
    join_specs = {
        "location_matches": (
            dimensions.location_entries(permits),
            "address",
            "permit_address",
        ),
        "applicant_matches": (
            applicants,
            normalize_name("owner_name"),
            normalize_name("property_owner_name"),
        ),
        "contractor_matches": (
            dimensions.open_contractors(permits),
            "contractor_name",
            "contractor_name",
        ),
    }
    lookups = (
        LookupSpec(
            aggregate(dim_df, [f"{dim_key} AS matched"], f"count(*) AS {name}"),
            {"matched": permit_key},
        )
        for name, (dim_df, dim_key, permit_key) in join_specs.items()
    )
    match_counts = lookup(permits, *lookups, spread_by="line_no").selectExpr(
        "line_no",
        "permit_number",
        *(f"coalesce({name}, 0) AS {name}" for name in join_specs),
        " * ".join(f"coalesce({name}, 1)" for name in join_specs) + " AS joined_rows",
    )
    return match_counts.filter("joined_rows > 1")
