"""Propagate applicant name edits to the stored applicant dimension and permit fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.text import normalize_name
from plumbline.operators.grouping import first_per_key, last_per_key
from plumbline.operators.joins import LookupSpec, lookup
from plumbline.sources.store import StoreTransaction, StoreSnapshot
from plumbline.warehouse.dimensions import APPLICANT_KEY, LoadRun, merge_applicants
from plumbline.warehouse.links import StoredLinks
from plumbline.warehouse.schema import TABLE_LAYOUTS


def apply_applicant_edits(applicants: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the ``edits`` newer than each applicant's last applied edit, and return only the updated rows.

    Edits match on the applicant key as originally loaded, so renames never merge or relink applicants. The
    latest ``changed_at`` wins, with ties going to the highest ``change_id``, so late and duplicate edits are safe.
    """
    version = "struct(changed_at, change_id)"
    latest_edits = last_per_key(edits, APPLICANT_KEY, version).selectExpr(
        *APPLICANT_KEY, "new_name", f"{version} AS edit"
    )
    to_update = applicants.join(latest_edits, list(APPLICANT_KEY)).filter(
        f"change_id IS NULL OR edit > {version}"
    )
    update_exprs = {
        "applicant_name": "new_name",
        "changed_at": "edit.changed_at",
        "change_id": "edit.change_id",
    }
    return to_update.selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in applicants.columns)
    )


def propagate_renames(fact: DataFrame, updated_applicants: DataFrame) -> DataFrame:
    """Return the permit fact rows whose applicant name is stale, updated with the new name."""
    name_lookup = LookupSpec.by(
        updated_applicants.selectExpr("applicant_id", "applicant_name AS new_name"),
        "applicant_id",
    )
    stale = lookup(fact, name_lookup, spread_by="line_no", how="inner").filter(
        "new_name IS DISTINCT FROM applicant_name"
    )
    return stale.selectExpr(
        *(
            f"new_name AS {name}" if name == "applicant_name" else name
            for name in fact.columns
        )
    )


def apply_renames(warehouse: StoreTransaction, edits: DataFrame) -> None:
    """Upsert the applicants and permits changed by ``edits``, leaving all other rows untouched."""
    updates = apply_applicant_edits(
        warehouse.probe("applicant_dimension", edits), edits
    )
    updates = warehouse.upsert("applicant_dimension", updates, ["applicant_id"])
    warehouse.upsert(
        "permit_fact",
        propagate_renames(warehouse.probe("permit_fact", updates), updates),
        ["line_no"],
    )


def permits_with_edits(warehouse: StoreSnapshot) -> DataFrame:
    """Return each stored permit with its applicant's current name and the ID of the edit that set it, if any."""
    edit_lookup = LookupSpec.by(
        warehouse.read("applicant_dimension").selectExpr("applicant_id", "change_id"),
        "applicant_id",
    )
    joined = lookup(warehouse.read("permit_fact"), edit_lookup, spread_by="line_no")
    return joined.selectExpr("line_no", "permit_number", "applicant_name", "change_id")


def store_permit_applicants(
    warehouse: StoreTransaction, permits: DataFrame, load_run: LoadRun
) -> None:
    """Write only the tables affected by renames, for use without a full warehouse.

    These are the applicant dimension built from the permits, and the permit fact with only its applicant
    foreign key. The fact table keeps each originally loaded name in ``old_name``.
    """
    applicants = merge_applicants(None, permits, None, load_run)
    warehouse.replace(
        "applicant_dimension", applicants, **TABLE_LAYOUTS["applicant_dimension"]
    )
    applicant_lookup = LookupSpec(
        StoredLinks(warehouse).applicant_by_name_key(),
        {"matched": normalize_name("property_owner_name")},
    )
    owners = permits.selectExpr("line_no", "permit_number", "property_owner_name")
    fact = lookup(
        first_per_key(owners, ["permit_number"], "line_no"),
        applicant_lookup,
        spread_by="line_no",
        like=permits,
    )
    fact_with_old_name = fact.drop("property_owner_name").selectExpr(
        "*", "applicant_name AS old_name"
    )
    warehouse.replace(
        "permit_fact", fact_with_old_name, scope=TABLE_LAYOUTS["permit_fact"]["scope"]
    )
