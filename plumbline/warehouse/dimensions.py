"""The applicant, contractor and location dimensions.

Each ``merge_*`` or ``new_*`` function takes the stored dimension, or None for the initial load, and the
staged rows of one load. An incomplete key (one with a null column) never matches, so every load inserts
such rows again. Conflicts between staged rows are resolved by keeping the lowest ``line_no``. New rows get
consecutive surrogate keys following the highest stored id, and existing rows keep their ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from plumbline.functions.dates import start_of_day_utc
from plumbline.functions.literals import literal, map_values
from plumbline.functions.text import parse_int
from plumbline.operators.buckets import is_large_input, reduce_by_key
from plumbline.operators.grouping import (
    aggregate,
    first_per_key,
    most_frequent,
    union_all,
)
from plumbline.operators.joins import LookupSpec, can_broadcast, lookup
from plumbline.operators.merging import (
    SALT_COL,
    find_new_rows,
    get_max_id,
    is_complete_key,
    upsert,
    build_scd2_history,
)
from plumbline.operators.ordering import number_in_buckets, number_rows
from plumbline.session import scratch_table

APPLICANT_KEY = ("owner_name", "address", "parcel_number")
CONTRACTOR_KEY = ("contractor_name", "contractor_address")
LOCATION_KEY = ("parcel_number", "address")
SITE_KEY = ("owner_name", "address")

PERMIT_APPLICANT = (
    "property_owner_name AS owner_name",
    "permit_address AS address",
    "parcel_number",
)
PLAN_APPLICANT = ("applicant AS owner_name", "address", "parcel_name AS parcel_number")

# Applicant insertion order, and the discriminators that distinguish rows with incomplete keys.
APPLICANT_ORDER = "struct(source, line_no)"
APPLICANT_VARIANT = f"IF({is_complete_key(APPLICANT_KEY)}, NULL, {APPLICANT_ORDER})"
LOCATION_VARIANT = f"IF({is_complete_key(LOCATION_KEY)}, NULL, struct(commissioner_district, mainstreet_district, neighborhood))"

IS_OPEN = "application_status != 'Closed'"

# Contractor categories that differ from their application type, and the default for unnamed contractors.
CONTRACTOR_CATEGORIES = {
    "Building Permit": "General",
    "Mechanical Permit": "Mechanical",
    "Fire Permit": "Fire",
    "Demolition Permit": "Demolition",
}
UNCATEGORIZED = "Default Type"


@dataclass(frozen=True)
class LoadRun:
    """The date and 1-based sequence number of a dimension load."""

    day: date
    number: int = 1


def applicant_entries(permits: DataFrame, plans: DataFrame | None) -> DataFrame:
    """Build one load's incoming rows for the applicant dimension, each with its ``source`` and ``line_no``.

    Each complete key uses its first permit row, falling back to its first plan row. Rows sourced from plans
    include the plan count for the same applicant and address, regardless of parcel.
    """
    permit_applicants = permits.selectExpr(
        "'permit' AS source",
        "line_no",
        *PERMIT_APPLICANT,
        "plan_review_type AS applicant_type",
        "bigint(NULL) AS curr_plan_permits",
    )
    if plans is None:
        return deduplicate_applicants(permit_applicants)
    plan_applicants = plans.selectExpr(
        "'planning' AS source", "line_no", *PLAN_APPLICANT
    )
    plan_count_lookup = LookupSpec.by(
        aggregate(plan_applicants, SITE_KEY, "count(*) AS plans"), *SITE_KEY
    )
    with_plan_counts = lookup(
        plan_applicants, plan_count_lookup, spread_by="line_no"
    ).selectExpr(*plan_applicants.columns, "coalesce(plans, 0) AS curr_plan_permits")
    return deduplicate_applicants(permit_applicants, with_plan_counts)


def deduplicate_applicants(*dfs: DataFrame) -> DataFrame:
    """Keep the first row per complete key, by ``source`` and ``line_no``, and all rows with incomplete keys."""
    return _deduplicate_entries(
        union_all(dfs), APPLICANT_KEY, APPLICANT_VARIANT, APPLICANT_ORDER
    )


def _deduplicate_entries(
    df: DataFrame, key: Sequence[str], variant_expr: str, order_by: str
) -> DataFrame:
    with_variant = df.selectExpr("*", f"{variant_expr} AS _variant")
    dedup_key = [*key, "_variant"]
    return reduce_by_key(
        with_variant, dedup_key, lambda part: first_per_key(part, dedup_key, order_by)
    ).drop("_variant")


def merge_applicants(
    stored: DataFrame | None, permits: DataFrame, plans: DataFrame | None, load: LoadRun
) -> DataFrame:
    """Upsert a load into the applicant dimension, overwriting matches without keeping history (SCD Type 1).

    Applicants found in permits get the permit's type; those found only in plans get the plan count.
    ``owner_name`` keeps its originally loaded value, while ``applicant_name`` reflects later name edits.
    """
    incoming = applicant_entries(permits, plans).selectExpr(
        "*",
        "TRUE AS is_active",
        f"{literal(start_of_day_utc(load.day))} AS valid_from",
        f"{load.number} AS load_no",
        "owner_name AS applicant_name",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "bigint(NULL) AS change_id",
    )
    updates = {
        "applicant_type": "IF(new.source = 'permit', new.applicant_type, old.applicant_type)",
        "curr_plan_permits": "IF(new.source = 'permit', old.curr_plan_permits, new.curr_plan_permits)",
        "valid_from": "new.valid_from",
    }
    return _upsert_entries(
        stored, incoming, APPLICANT_KEY, updates, "applicant_id", ["line_no", "source"]
    )


def _upsert_entries(
    stored: DataFrame | None,
    entries: DataFrame,
    key: Sequence[str],
    updates: Mapping[str, str],
    id_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    incoming = _materialize_for_joins(entries, stored)
    return upsert(
        stored,
        incoming,
        key,
        updates,
        "line_no",
        lambda new_rows: _assign_surrogate_keys(new_rows, stored, id_column, order_by),
    )


def _assign_surrogate_keys(
    new_rows: DataFrame,
    stored: DataFrame | None,
    id_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    entries = _materialize_for_joins(new_rows, stored)
    add_row_numbers = number_in_buckets if is_large_input(entries) else number_rows
    return add_row_numbers(entries, order_by, id_column, get_max_id(stored, id_column))


def _materialize_for_joins(entries: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Materialize the input or output of a join with the stored dimension, since both are read several times."""
    return entries if stored is None else scratch_table(entries, "entries")


def applicant_type_history(permits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of applicant types per complete key, treating each ``file_date`` as one load."""
    applicants = permits.selectExpr(
        *PERMIT_APPLICANT, "file_date", "line_no", "plan_review_type"
    )
    applicant_types = aggregate(
        applicants.filter(is_complete_key(APPLICANT_KEY)),
        [*APPLICANT_KEY, "file_date"],
        "min_by(plan_review_type, line_no) AS applicant_type",
    )
    return build_scd2_history(
        applicant_types, APPLICANT_KEY, "file_date", "applicant_type"
    )


def contractor_permit_counts(permits: DataFrame) -> DataFrame:
    """Count ``permits`` and ``open_permits`` per contractor name and application type."""
    return aggregate(
        permits.filter("contractor_name IS NOT NULL"),
        ["contractor_name", "application_type"],
        "count(*) AS permits",
        f"count_if({IS_OPEN}) AS open_permits",
    )


def categorize_contractors(permit_counts: DataFrame) -> DataFrame:
    """Derive ``contractor_type`` from each contractor's most frequent application type and sum its ``open_permits``."""
    contractor_stats = aggregate(
        permit_counts,
        ["contractor_name"],
        f"{most_frequent('application_type', 'permits')} AS usual",
        "sum(open_permits) AS open_permits",
    )
    category_expr = map_values("usual", CONTRACTOR_CATEGORIES, otherwise="usual")
    return contractor_stats.selectExpr(
        "contractor_name", f"{category_expr} AS contractor_type", "open_permits"
    )


def open_contractors(permits: DataFrame) -> DataFrame:
    """Return the count and lowest ``line_no`` of open permits per contractor and address. Nulls group as equal."""
    return aggregate(
        permits.filter(IS_OPEN),
        CONTRACTOR_KEY,
        "min(line_no) AS line_no",
        "count(*) AS curr_permits",
    )


def merge_contractors(
    stored: DataFrame | None, permits: DataFrame, load: LoadRun
) -> DataFrame:
    """Upsert a load into the contractor dimension.

    Matched contractors get the load's open-permit count, and ``valid_to`` records the date that count last
    changed. Every contractor named in the load is recategorized across all of its addresses. This shuffles
    stored rows out of their buckets only if the category lookup is too large to broadcast.
    """
    open_permit_counts = open_contractors(permits)
    if stored is None and is_large_input(open_permit_counts):
        open_permit_counts = scratch_table(open_permit_counts, "entries")
    incoming = open_permit_counts.selectExpr(
        "line_no",
        *CONTRACTOR_KEY,
        f"{literal(UNCATEGORIZED)} AS contractor_type",
        "curr_permits",
        "TRUE AS is_active",
        f"{literal(load.day)} AS valid_from",
        "date(NULL) AS valid_to",
        f"{load.number} AS load_no",
    )
    updates = {
        "curr_permits": "new.curr_permits",
        "valid_from": "new.valid_from",
        "valid_to": "IF(new.curr_permits = old.curr_permits, old.valid_to, new.valid_from)",
    }
    merged = _upsert_entries(
        stored, incoming, CONTRACTOR_KEY, updates, "contractor_id", ["line_no"]
    )
    categories = categorize_contractors(contractor_permit_counts(permits)).selectExpr(
        "contractor_name", "struct(contractor_type) AS named"
    )
    if SALT_COL in merged.columns:
        categories = scratch_table(categories, "firms")
        merged = merged if can_broadcast(categories) else merged.drop(SALT_COL)
    enriched = lookup(
        merged,
        LookupSpec.by(categories, "contractor_name"),
        spread_by="contractor_id",
        like=permits,
    )
    category_expr = (
        "IF(named IS NULL, contractor_type, named.contractor_type) AS contractor_type"
    )
    return enriched.selectExpr(
        *(
            category_expr if name == "contractor_type" else name
            for name in merged.columns
        )
    )


def contractor_count_history(permits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of open-permit counts per complete key, treating each ``file_date`` as one load."""
    open_permits = permits.filter(f"{IS_OPEN} AND {is_complete_key(CONTRACTOR_KEY)}")
    counts = aggregate(
        open_permits, [*CONTRACTOR_KEY, "file_date"], "count(*) AS curr_permits"
    )
    return build_scd2_history(counts, CONTRACTOR_KEY, "file_date", "curr_permits")


def extract_locations(permits: DataFrame) -> DataFrame:
    """Select the location columns of each staged permit, parsing the commissioner district as an integer."""
    return permits.selectExpr(
        "line_no",
        "parcel_number",
        "permit_address AS address",
        f"{parse_int('commissioner_district')} AS commissioner_district",
        "mainstreet_district",
        "neighborhood",
    )


def location_entries(permits: DataFrame) -> DataFrame:
    """Keep the first row per parcel and address, or per distinct location if that key is incomplete."""
    return _deduplicate_entries(
        extract_locations(permits), LOCATION_KEY, LOCATION_VARIANT, "line_no"
    )


def new_locations(
    stored: DataFrame | None, permits: DataFrame, load: LoadRun
) -> DataFrame:
    """Return the rows to append to the location dimension, continuing its id sequence without gaps."""
    new_rows = find_new_rows(
        _materialize_for_joins(location_entries(permits), stored),
        stored,
        LOCATION_KEY,
        spread_by="line_no",
    )
    return _assign_surrogate_keys(
        new_rows.selectExpr(f"{load.number} AS load_no", "*"),
        stored,
        "location_id",
        ["line_no"],
    )
