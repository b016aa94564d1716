"""Queries on the city's permits and planning applications, as of the export of 10 April 2024."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.dates import start_of_day_utc
from plumbline.functions.literals import literal
from plumbline.jobs.development_report import list_answers
from plumbline.jobs.staging_load import STAGING_SOURCES, staging_tables
from plumbline.jobs.warehouse_access import look_up, query_warehouse
from plumbline.jobs.warehouse_load import build_warehouse
from plumbline.operators.grouping import (
    first_per_key,
    count_per_key_by_table,
    union_all,
)
from plumbline.session import run_in_parallel, scratch_folder
from plumbline.sources.store import StoreTransaction, TableStore
from plumbline.sources.tables import read_table
from plumbline.warehouse import (
    dimensions,
    facts,
    quality,
    questions,
    renames,
    statements,
)
from plumbline.warehouse.calendar import CALENDAR
from plumbline.warehouse.dimensions import APPLICANT_KEY, LOCATION_KEY, LoadRun
from plumbline.warehouse.lead_times import plan_lead_times
from plumbline.warehouse.links import StagedLinks
from plumbline.warehouse.schema import TABLE_LAYOUTS
from plumbline.warehouse.staging import CUTOFF_DATE, PERMITS, PLANS, with_load_time

REPORT_DATE = date(2024, 4, 10)
NEXT_REPORT_DATE = date(2025, 1, 1)
ONLY_LOAD = LoadRun(REPORT_DATE)
FIRST_LOAD = LoadRun(date(2023, 4, 10), 1)
SECOND_LOAD = LoadRun(REPORT_DATE, 2)

_APPLICANT_COLUMNS = (
    "applicant_id",
    "source",
    "line_no",
    *APPLICANT_KEY,
    "applicant_type",
    "curr_plan_permits",
    "is_active",
    "valid_from",
)


def _read_staged_permits(spark: SparkSession, folder: str) -> DataFrame:
    return PERMITS.stage(read_table(spark, folder, PERMITS.table))


def _read_staged_plans(spark: SparkSession, folder: str) -> DataFrame:
    return PLANS.stage(read_table(spark, folder, PLANS.table))


def _snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return facts.month_snapshot(read_table(spark, folder, f"{name}_months"))


def _filter_to_load(staged_df: DataFrame, load: LoadRun) -> DataFrame:
    """Filter by ``file_date``: on or before the first load's date for the first load, after it for the second."""
    return staged_df.filter(
        f"file_date {'<=' if load == FIRST_LOAD else '>'} {literal(FIRST_LOAD.day)}"
    )


def _apply_both_loads(
    spark: SparkSession,
    name: str,
    apply: Callable[[StoreTransaction, str, LoadRun], None],
) -> DataFrame:
    """Apply and commit each of the two loads in order, then return the stored table ``name``."""
    store = TableStore(spark, scratch_folder(spark, name))
    for load in (FIRST_LOAD, SECOND_LOAD):
        txn = store.draft()
        apply(txn, name, load)
        txn.publish()
    return store.latest().read(name)


def _create_scratch_transaction(spark: SparkSession, purpose: str) -> StoreTransaction:
    return TableStore(spark, scratch_folder(spark, purpose)).draft()


def permit_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage permits processed from 2022 onward, with parsed dates and a load timestamp."""
    return with_load_time(
        _read_staged_permits(spark, folder), start_of_day_utc(REPORT_DATE)
    )


def planning_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage planning applications submitted from 2022 onward, with parsed dates and a load timestamp."""
    return with_load_time(
        _read_staged_plans(spark, folder), start_of_day_utc(REPORT_DATE)
    )


def staged_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """List distinct review types, statuses and application types to find variants that exact-match filters miss."""
    return quality.category_values(_read_staged_permits(spark, folder))


def export_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine exported rows that violate the warehouse column types, and return the invalid values."""
    quarantine_txn = _create_scratch_transaction(spark, "quarantine")
    exports = (PERMITS, PLANS)
    quarantined_dfs = quarantine_txn.replace_all(
        {
            export.table: quality.find_invalid_rows(
                read_table(spark, folder, export.table), export
            )
            for export in exports
        }
    )
    quarantine_txn.publish()
    return union_all(
        quality.value_violations(quarantined_dfs[export.table], export)
        for export in exports
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate business keys in staging, and whether their rows are identical or conflicting."""
    return union_all(
        quality.duplicate_keys(
            export.recent(read_table(spark, folder, export.table)), keys
        )
        for export, keys in ((PERMITS, quality.PERMIT_KEYS), (PLANS, quality.PLAN_KEYS))
    )


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged values that match no dimension row and would therefore be dropped from query results."""
    return quality.orphan_values(
        _read_staged_permits(spark, folder), _read_staged_plans(spark, folder)
    )


def ambiguous_dimension_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return permits whose address, owner or contractor matches more than one dimension row."""
    return quality.ambiguous_matches(
        _read_staged_permits(spark, folder), _read_staged_plans(spark, folder)
    )


def applicant_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the applicant dimension from a single load, with one row per name, address and parcel."""
    applicants = dimensions.merge_applicants(
        None,
        _read_staged_permits(spark, folder),
        _read_staged_plans(spark, folder),
        ONLY_LOAD,
    )
    return applicants.selectExpr(*_APPLICANT_COLUMNS)


def applicant_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the applicant dimension after upserting the 2024 load into the stored 2023 load."""
    permits = _read_staged_permits(spark, folder)
    plans = _read_staged_plans(spark, folder)

    def upsert_applicants(txn: StoreTransaction, name: str, load: LoadRun) -> None:
        staged_dfs = _filter_to_load(permits, load), _filter_to_load(plans, load)
        txn.replace(
            name,
            dimensions.merge_applicants(txn.get_bucketed(name), *staged_dfs, load),
            **TABLE_LAYOUTS[name],
        )

    return _apply_both_loads(
        spark, "applicant_dimension", upsert_applicants
    ).selectExpr(*_APPLICANT_COLUMNS)


def applicant_type_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change history of each applicant's type across the monthly files."""
    return dimensions.applicant_type_history(_read_staged_permits(spark, folder))


def contractor_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the contractor dimension from a single load, with open-permit count and most common work type."""
    return dimensions.merge_contractors(
        None, _read_staged_permits(spark, folder), ONLY_LOAD
    ).drop("load_no")


def contractor_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contractor dimension after upserting the 2024 load into the stored 2023 load."""
    permits = _read_staged_permits(spark, folder)

    def upsert_contractors(txn: StoreTransaction, name: str, load: LoadRun) -> None:
        merged_df = dimensions.merge_contractors(
            txn.get_bucketed(name), _filter_to_load(permits, load), load
        )
        txn.replace(name, merged_df, **TABLE_LAYOUTS[name])

    return _apply_both_loads(spark, "contractor_dimension", upsert_contractors).drop(
        "load_no"
    )


def contractor_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change history of each contractor's open-permit count across the monthly files."""
    return dimensions.contractor_count_history(_read_staged_permits(spark, folder))


def location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the location dimension from a single load, with one row per parcel and address."""
    return dimensions.new_locations(
        None, _read_staged_permits(spark, folder), ONLY_LOAD
    ).drop("load_no")


def location_dimension_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location dimension after appending the 2024 load's new locations to the stored 2023 load."""
    permits = _read_staged_permits(spark, folder)

    def append_locations(txn: StoreTransaction, name: str, load: LoadRun) -> None:
        new_locations = dimensions.new_locations(
            txn.get_bucketed(name), _filter_to_load(permits, load), load
        )
        txn.append(name, new_locations, **TABLE_LAYOUTS[name])

    return _apply_both_loads(spark, "location_dimension", append_locations)


def permit_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per permit, with the source line numbers of its location, applicant and contractor."""
    permits = _read_staged_permits(spark, folder)
    return facts.permit_fact(permits, StagedLinks(permits)).selectExpr(
        "permit_id",
        "permit_number",
        "application_type",
        "plan_review_type",
        "project_name",
        "neighborhood",
        "permit_address",
        "location_line_no",
        "applicant_line_no",
        "applicant_name",
        "contractor_line_no",
        "contractor_name",
        "square_footage",
        "estimated_cost",
        "application_status",
    )


def planning_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per planning application, with the source line numbers of its location and applicant."""
    plans = _read_staged_plans(spark, folder)
    return facts.planning_fact(
        plans, StagedLinks(_read_staged_permits(spark, folder), plans)
    ).selectExpr(
        "plan_app_id",
        "application_number",
        "applicant",
        "applicant_source",
        "applicant_line_no",
        "application_name",
        "location_line_no",
        "neighborhood",
        "address",
        "application_status",
        "application_description",
    )


def permit_date_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Link each staged permit row to its fact row and the date dimension, and compute its days to issue."""
    permits = _read_staged_permits(spark, folder)
    return facts.permit_date_bridge(
        permits, facts.number_permits(permits.select("permit_number").distinct())
    )


def planning_date_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Link each staged planning row to its fact row, and each of its three dates to the date dimension."""
    plans = _read_staged_plans(spark, folder)
    return facts.planning_date_bridge(
        plans, facts.number_plans(plans.select("application_number").distinct())
    )


def permits_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count permit and planning rows for every day in the date dimension."""
    return facts.daily_counts(
        _read_staged_permits(spark, folder),
        _read_staged_plans(spark, folder),
        spine=CALENDAR.dimension(spark),
    )


def calendar_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily counts to the date dimension, for slicing activity by weekday, month or quarter."""
    return CALENDAR.dimension(spark).join(
        permits_by_date(spark, folder), ["date_id", "full_date"]
    )


def permits_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct permits and planning applications per location, assigning each to its address's first location."""
    permits = _read_staged_permits(spark, folder)
    filings_by_metric = {
        "total_permits": permits.selectExpr(
            "permit_number AS number", "permit_address AS matched", "line_no"
        ),
        "total_planning_permits": _read_staged_plans(spark, folder).selectExpr(
            "application_number AS number", "address AS matched", "line_no"
        ),
    }
    address_counts = count_per_key_by_table(
        {
            name: first_per_key(df, ["number"], "line_no").select("matched")
            for name, df in filings_by_metric.items()
        }
    )
    counts = address_counts.join(StagedLinks(permits).location_by_address(), "matched")
    locations = dimensions.location_entries(permits).selectExpr(
        "line_no", *LOCATION_KEY
    )
    return facts.with_location_counts(
        locations, counts.withColumnRenamed("location_line_no", "line_no"), "line_no"
    )


def _build_snapshot_with_rejects(
    spark: SparkSession, folder: str, name: str
) -> DataFrame:
    monthly_df = read_table(spark, folder, f"{name}_months")
    rejects_txn = _create_scratch_transaction(spark, "rejects")
    quality.report_invalid_months(rejects_txn, name, monthly_df)
    rejects_txn.publish()
    return facts.month_snapshot(monthly_df)


def housing_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly housing metrics keyed to the date dimension, and report rows with an unparseable month."""
    return _build_snapshot_with_rejects(spark, folder, "housing")


def workforce_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly workforce metrics keyed to the date dimension, and report rows with an unparseable month."""
    return _build_snapshot_with_rejects(spark, folder, "workforce")


def applicant_rename_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate renames to the stored dimension and fact, and return each permit's old and new applicant name."""
    txn = _create_scratch_transaction(spark, "renames")
    renames.store_permit_applicants(txn, _read_staged_permits(spark, folder), ONLY_LOAD)
    renames.apply_renames(txn, read_table(spark, folder, "applicant_renames"))
    renamed_expr = "old_name IS DISTINCT FROM applicant_name AS renamed"
    fact_df = txn.publish().read("permit_fact")
    return fact_df.selectExpr(
        "line_no", "permit_number", "old_name", "applicant_name", renamed_expr
    )


def _neighborhood_rank(permits: DataFrame, review_types: tuple[str, ...]) -> DataFrame:
    activity = questions.staged_activity(permits, REPORT_DATE)
    return questions.rank_neighborhoods(
        activity, questions.staged_locations(permits), review_types
    )


def commercial_neighborhood_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank neighborhoods by last year's commercial permit applications."""
    return _neighborhood_rank(_read_staged_permits(spark, folder), questions.COMMERCIAL)


def residential_neighborhood_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank neighborhoods by last year's residential permit applications."""
    return _neighborhood_rank(
        _read_staged_permits(spark, folder), questions.RESIDENTIAL
    )


def top_contractor_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return last year's ten most hired contractor types per development type."""
    permits = _read_staged_permits(spark, folder)
    activity = questions.staged_activity(permits, REPORT_DATE)
    return questions.top_contractor_types(
        activity, questions.staged_contractors(permits)
    )


def housing_vs_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare two years of home prices, sales and inventory with permit and planning activity."""
    counts = facts.daily_counts(
        _read_staged_permits(spark, folder), _read_staged_plans(spark, folder)
    )
    return questions.housing_vs_permits(
        _snapshot(spark, folder, "housing"), counts, REPORT_DATE
    )


def workforce_vs_development(spark: SparkSession, folder: str) -> DataFrame:
    """Compare two years of commercial and planning applications with workforce size."""
    development = questions.staged_development(
        _read_staged_permits(spark, folder), _read_staged_plans(spark, folder)
    )
    return questions.workforce_vs_development(
        _snapshot(spark, folder, "workforce"), development, REPORT_DATE
    )


def top_planning_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten applicant records with the most planning applications."""
    applicants = dimensions.applicant_entries(
        _read_staged_permits(spark, folder), _read_staged_plans(spark, folder)
    )
    return questions.top_planning_applicants(applicants)


def days_to_issue_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Number all staged permit rows in ascending order of days to issue."""
    return questions.days_to_issue_listing(_read_staged_permits(spark, folder))


def days_to_issue_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for days to issue, per review type and month."""
    return questions.days_to_issue_spread(_read_staged_permits(spark, folder))


def plan_to_permit_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Match each planning approval to subsequent permits at its address, and compute days to the first permit."""
    return plan_lead_times(
        _read_staged_permits(spark, folder), _read_staged_plans(spark, folder)
    )


def cumulative_neighborhood_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly and cumulative counts per neighborhood, from the cutoff to the end of the date dimension."""
    permits = _read_staged_permits(spark, folder)
    plans = _read_staged_plans(spark, folder)
    return questions.cumulative_neighborhood_activity(
        permits, plans, CUTOFF_DATE, CALENDAR.last
    )


def development_market_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate monthly development activity with housing market and workforce metrics."""
    snapshots = (_snapshot(spark, folder, name) for name in ("housing", "workforce"))
    return questions.market_correlations(
        _read_staged_permits(spark, folder),
        _read_staged_plans(spark, folder),
        *snapshots,
        REPORT_DATE,
    )


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the four city tables, build the full warehouse in a scratch folder, and return its audit report."""
    return _build(spark, folder, scratch_folder(spark, "warehouse"))


def warehouse_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse once and list its query results in order: five for each of two dates, two date-independent."""
    report_dates = (REPORT_DATE, NEXT_REPORT_DATE)
    return list_answers(
        spark,
        _build_scratch_warehouse(spark, folder),
        report_dates,
        scratch_folder(spark, "answers"),
    )


def warehouse_permit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse and aggregate permits, cost and area by quarter, district and contractor type in SQL."""
    script = f"{statements.PERMIT_TOTALS_SQL}; {statements.LISTINGS_SQL}"
    results = query_warehouse(
        spark,
        _build_scratch_warehouse(spark, folder),
        script,
        scratch_folder(spark, "answers"),
    )
    return results["answer_1"]


def warehouse_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse and look up the owners and addresses in ``applicant_renames``, plus each address's contractors."""
    warehouse_folder = _build_scratch_warehouse(spark, folder)
    renames_df = read_table(spark, folder, "applicant_renames")

    def look_up_addresses_and_contractors() -> DataFrame:
        address_matches = look_up(
            spark, warehouse_folder, "address", renames_df.select("address")
        )
        return address_matches.union(
            look_up(
                spark,
                warehouse_folder,
                "contractor",
                address_matches.select("contractor_name"),
            )
        )

    lookups = {
        "owners": lambda: look_up(
            spark, warehouse_folder, "owner", renames_df.select("owner_name")
        ),
        "rest": look_up_addresses_and_contractors,
    }
    return union_all(run_in_parallel(spark, lookups).values()).drop(
        "address", "contractor_name"
    )


def _build_scratch_warehouse(spark: SparkSession, folder: str) -> str:
    warehouse_folder = scratch_folder(spark, "warehouse")
    _build(spark, folder, warehouse_folder)
    return warehouse_folder


def _build(spark: SparkSession, folder: str, warehouse_folder: str) -> DataFrame:
    staging_txn = _create_scratch_transaction(spark, "staging")
    exports = {
        name: read_table(spark, folder, name) for name in STAGING_SOURCES.values()
    }
    staging_txn.replace_all(
        staging_tables(exports, CUTOFF_DATE, start_of_day_utc(REPORT_DATE))
    )
    return build_warehouse(
        spark, staging_txn.publish().store.root, warehouse_folder, REPORT_DATE
    )
