"""Streaming jobs that maintain permit staging, current permits, applicant names and daily counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumbline.operators.grouping import aggregate, union_all
from plumbline.sources.store import StoreTransaction
from plumbline.streaming.inbox import Inbox
from plumbline.warehouse.calendar import CALENDAR, Calendar
from plumbline.warehouse.renames import apply_renames
from plumbline.warehouse.staging import CUTOFF_DATE, PERMITS, PLANS

_PERMIT_VERSION_COLUMNS = (
    "line_no",
    "file_date",
    "plan_review_type",
    "application_status",
    "estimated_cost",
    "processed_date",
    "issue_date",
)


def stage_permits(
    inbox: Inbox, output_folder: str, cutoff: date = CUTOFF_DATE
) -> list[StreamingQuery]:
    """Append recent permit rows to ``permit_staging`` and undated ones, unchanged, to ``permit_quarantine``."""
    raw = inbox.read(PERMITS.table)
    return [
        inbox.append(PERMITS.stage(raw, cutoff), output_folder, "permit_staging"),
        inbox.append(PERMITS.quarantine(raw), output_folder, "permit_quarantine"),
    ]


def keep_current_permits(
    inbox: Inbox, output_folder: str, cutoff: date = CUTOFF_DATE
) -> list[StreamingQuery]:
    """Upsert the latest version and running row count of each permit number into ``current_permits``.

    Versions are ordered by file date, then line number, so a late-arriving older version never overwrites a newer one.
    Versions and counts live in Spark's state store, so a micro-batch writes only its permits and never reads the table.
    """

    def upsert_batch(transaction: StoreTransaction, updates: DataFrame) -> None:
        transaction.upsert(
            "current_permits",
            updates.selectExpr("permit_number", "newest.*", "rows_seen"),
            ["permit_number"],
        )

    staged = PERMITS.stage(inbox.read(PERMITS.table), cutoff).withColumnRenamed(
        "issue_permit_date", "issue_date"
    )
    latest = f"max_by(struct({', '.join(_PERMIT_VERSION_COLUMNS)}), struct(file_date, line_no)) AS newest"
    current = aggregate(
        staged.filter("permit_number IS NOT NULL"),
        ["permit_number"],
        latest,
        "count(*) AS rows_seen",
    )
    return [inbox.merge(current, output_folder, "current_permits", upsert_batch)]


def follow_renames(inbox: Inbox, warehouse_folder: str) -> list[StreamingQuery]:
    """Apply incoming name changes to the applicant dimension and permit fact table of a stored warehouse."""
    return [
        inbox.merge(
            inbox.read("applicant_renames"), warehouse_folder, "renames", apply_renames
        )
    ]


def keep_daily_counts(
    inbox: Inbox,
    output_folder: str,
    cutoff: date = CUTOFF_DATE,
    last_day: date = CALENDAR.last,
) -> list[StreamingQuery]:
    """Maintain ``permits_by_date`` from both exports, with one row per calendar day up to ``last_day``.

    ``counted_days`` also retains later dates, so they appear once the stream runs with a later ``last_day``.
    """
    count_columns = ("total_permits", "total_planning_permits")
    calendar = Calendar(CALENDAR.first, last_day)
    sum_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in count_columns]

    def merge_batch(transaction: StoreTransaction, batch: DataFrame) -> None:
        existing = (
            [transaction.read("counted_days")] if "counted_days" in transaction else []
        )
        totals = transaction.replace(
            "counted_days",
            aggregate(union_all([*existing, batch]), ["full_date"], *sum_exprs),
        )
        padded = union_all(
            [
                calendar.dimension(inbox.spark),
                totals.filter(calendar.holds("full_date")),
            ]
        )
        counts = aggregate(padded, ["full_date"], *sum_exprs)
        transaction.replace(
            "permits_by_date",
            counts.selectExpr(f"{calendar.date_id('full_date')} AS date_id", "*"),
        )

    increments = union_all(
        export.stage(inbox.read(export.table), cutoff).selectExpr(
            f"{export.deciding_date} AS full_date", f"1L AS {count_column}"
        )
        for export, count_column in zip((PERMITS, PLANS), count_columns)
    )
    return [inbox.merge(increments, output_folder, "permits_by_date", merge_batch)]
