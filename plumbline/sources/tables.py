"""Schemas for the ten raw input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, dict[str, str]] = {
    "permit_applications": {
        "line_no": "bigint",
        "file_date": "date",
        "permit_number": "string",
        "application_type": "string",
        "plan_review_type": "string",
        "project_name": "string",
        "permit_address": "string",
        "parcel_number": "string",
        "parcel_owner_name": "string",
        "property_owner_name": "string",
        "square_footage": "double",
        "neighborhood": "string",
        "contractor_name": "string",
        "contractor": "string",
        "contractor_address": "string",
        "commissioner_district": "string",
        "mainstreet_district": "string",
        "estimated_cost": "double",
        "application_status": "string",
        "processed_date": "string",
        "issue_permit_date": "string",
    },
    "planning_applications": {
        "line_no": "bigint",
        "file_date": "date",
        "application_number": "string",
        "application_name": "string",
        "applicant": "string",
        "address": "string",
        "parcel_id": "string",
        "commissioner_district": "string",
        "mainstreet_district": "string",
        "application_description": "string",
        "neighborhood": "string",
        "application_status": "string",
        "application_date": "string",
        "approval_date": "string",
        "last_action_date": "string",
    },
    "applicant_renames": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "owner_name": "string",
        "address": "string",
        "parcel_number": "string",
        "new_name": "string",
    },
    "housing_months": {
        "report_year": "int",
        "month_name": "string",
        "homes_for_sale": "int",
        "median_sale_price": "decimal(18,2)",
        "num_homes_sold": "int",
    },
    "workforce_months": {
        "report_year": "int",
        "month_name": "string",
        "total_workforce": "int",
    },
    "stock_returns": {
        "ticker": "string",
        "trade_date": "date",
        "trade_year": "int",
        "daily_return": "double",
    },
    "card_transactions": {
        "txn_id": "bigint",
        **{f"v{i}": "double" for i in range(1, 29)},
        "amount": "double",
        "fraud_class": "int",
    },
    "game_films": {
        "line_no": "bigint",
        "title": "string",
        "rel_date": "date",
        "rel_month": "string",
        "world_gross": "double",
        "critic_score": "double",
        "panel_score": "double",
        "distributor": "string",
        "game_publisher": "string",
    },
    "top_games": {
        "list_rank": "int",
        "title": "string",
        "units_sold": "bigint",
        "game_series": "string",
        "platform": "string",
        "rel_date": "string",
        "rel_month": "string",
        "game_developer": "string",
        "game_publisher": "string",
        "movie_status": "string",
    },
    "upcoming_adaptations": {
        "title": "string",
        "adaptation_format": "string",
        "game_publisher": "string",
        "distributor": "string",
        "release_year": "int",
    },
}

# Tables without free-text columns. Their values never contain line breaks, so Spark can split their CSV files natively.
SINGLE_LINE_TABLES = frozenset({"card_transactions", "stock_returns"})


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the raw table at ``<input_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
        f"{input_dir}/{name}.parquet"
    )
