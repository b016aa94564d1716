"""Key constraints and file layouts of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from plumbline.operators.constraints import TableKeys
from plumbline.sources.store import StoreSnapshot, TableStore
from plumbline.warehouse.dimensions import APPLICANT_KEY, CONTRACTOR_KEY, LOCATION_KEY


def _date_foreign_keys(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "date_dimension")


_LOCATION_AND_APPLICANT_FKS = {
    "location_id": "location_dimension",
    "applicant_id": "applicant_dimension",
}

TABLE_KEYS = {
    "date_dimension": TableKeys("date_id", ("full_date",)),
    "applicant_dimension": TableKeys("applicant_id", APPLICANT_KEY),
    "contractor_dimension": TableKeys("contractor_id", CONTRACTOR_KEY),
    "location_dimension": TableKeys("location_id", LOCATION_KEY),
    "permit_fact": TableKeys(
        "permit_id",
        ("permit_number",),
        {**_LOCATION_AND_APPLICANT_FKS, "contractor_id": "contractor_dimension"},
    ),
    "planning_fact": TableKeys(
        "plan_app_id", ("application_number",), _LOCATION_AND_APPLICANT_FKS
    ),
    "permit_date_bridge": TableKeys(
        foreign={
            "permit_id": "permit_fact",
            **_date_foreign_keys("processed_date_id", "issue_date_id"),
        }
    ),
    "planning_date_bridge": TableKeys(
        foreign={
            "plan_app_id": "planning_fact",
            **_date_foreign_keys(
                "application_date_id", "approval_date_id", "last_action_date_id"
            ),
        }
    ),
    "permits_by_date": TableKeys("date_id", foreign=_date_foreign_keys("date_id")),
    "permits_by_location": TableKeys(
        "location_id", foreign={"location_id": "location_dimension"}
    ),
    "housing_snapshot": TableKeys("snapshot_id", foreign=_date_foreign_keys("date_id")),
    "workforce_snapshot": TableKeys(
        "snapshot_id", foreign=_date_foreign_keys("date_id")
    ),
}

# Batch loads join dimensions on their keys, renames look up permits by applicant, and queries scan only a few years.
TABLE_LAYOUTS = {
    "applicant_dimension": {"scope": APPLICANT_KEY, "spread_by": "line_no"},
    "contractor_dimension": {"scope": CONTRACTOR_KEY, "spread_by": "line_no"},
    "location_dimension": {"scope": LOCATION_KEY, "spread_by": "line_no"},
    "permit_fact": {"scope": ["applicant_id"], "order": ["permit_id"]},
    "planning_fact": {"scope": ["plan_app_id"]},
    "permit_date_bridge": {"partition_by": "year"},
    "planning_date_bridge": {"partition_by": "year"},
    "entry_index": {"scope": ["kind", "value"]},
    "fact_index": {"scope": ["kind", "entry_id"]},
}


def open_warehouse(spark: SparkSession, path: str) -> StoreSnapshot:
    """Return the latest published snapshot of a batch or streaming warehouse. All twelve tables must exist."""
    warehouse = TableStore(spark, path).latest()
    if missing := [name for name in TABLE_KEYS if name not in warehouse]:
        raise LookupError(
            f"{path} holds no complete warehouse; it lacks {', '.join(missing)}."
        )
    return warehouse


def open_report_store(spark: SparkSession, path: str) -> TableStore:
    """Open the store for report output. Reports overwrite its contents, so it must not contain a warehouse."""
    store = TableStore(spark, path)
    if "permit_fact" in store.latest():
        raise ValueError(f"{path} holds a warehouse, which the answers would replace.")
    return store
