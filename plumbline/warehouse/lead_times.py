"""Lead times from plan approval to the first permit, if any, at the same address."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.operators.grouping import aggregate, first_per_key, union_all
from plumbline.operators.joins import LookupSpec, lookup


def plan_lead_times(permits: DataFrame, plans: DataFrame) -> DataFrame:
    """For each approved plan, count the permits at its address on or after the approval date and find the earliest.

    Permits and plans are deduplicated by number, keeping the lowest ``line_no``. To avoid a many-to-many join,
    both are aggregated to one row per address and day, so the date range bounds the window partition size
    even for heavily skewed addresses.
    """
    approved_plans = _deduplicate_by_number(
        plans, "application_number", "address", "approval_date"
    ).filter("approval_date IS NOT NULL")
    unique_permits = _deduplicate_by_number(
        permits, "permit_number", "permit_address AS address", "processed_date AS day"
    )
    events = union_all(
        [unique_permits, approved_plans.selectExpr("address", "approval_date AS day")]
    ).filter("address IS NOT NULL")
    daily_events = aggregate(
        events,
        ["address", "day"],
        "count(line_no) AS permits",
        "min(struct(day, line_no, permit_number)) FILTER (WHERE line_no IS NOT NULL) AS earliest",
        "any(line_no IS NULL) AS asked",
    )
    lookahead_window = (
        "OVER (PARTITION BY address ORDER BY day DESC ROWS UNBOUNDED PRECEDING)"
    )
    subsequent_permits = daily_events.selectExpr(
        "address",
        "day AS approval_date",
        "asked",
        f"sum(permits) {lookahead_window} AS following",
        f"min(earliest) {lookahead_window} AS next",
    )
    return lookup(
        approved_plans,
        LookupSpec.by(subsequent_permits.filter("asked"), "address", "approval_date"),
        spread_by="line_no",
    ).selectExpr(
        "application_number",
        "address",
        "approval_date",
        "coalesce(following, 0) AS following_permits",
        "next.permit_number AS first_permit_number",
        "next.day AS first_permit_date",
        "datediff(next.day, approval_date) AS lead_days",
    )


def _deduplicate_by_number(
    staged: DataFrame, natural_key: str, *columns: str
) -> DataFrame:
    return first_per_key(
        staged.filter(f"{natural_key} IS NOT NULL").selectExpr(
            natural_key, "line_no", *columns
        ),
        [natural_key],
        "line_no",
    )
