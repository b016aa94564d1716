"""Stage raw exports: parse dates, filter by cutoff date and quarantine rows without a valid date."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame

from plumbline.functions.dates import iso_date, us_date
from plumbline.functions.literals import literal

CUTOFF_DATE = date(2022, 1, 1)


@dataclass(frozen=True)
class DatedExport:
    """A source export whose rows are filtered for staging on the ``deciding_date`` column."""

    source: str
    table: str
    parse: Callable[[str], str]
    deciding_date: str
    other_dates: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def dates(self) -> tuple[str, ...]:
        return (self.deciding_date, *self.other_dates)

    @property
    def day(self) -> str:
        """SQL expression that parses ``deciding_date``; null if the value is missing or malformed."""
        return self.parse(self.deciding_date)

    def recent(self, raw_df: DataFrame, cutoff: date = CUTOFF_DATE) -> DataFrame:
        """Return the rows dated on or after ``cutoff``, keeping their raw string values."""
        return raw_df.filter(f"{self.day} >= {literal(cutoff)}")

    def stage(self, raw_df: DataFrame, cutoff: date = CUTOFF_DATE) -> DataFrame:
        """Return the rows dated on or after ``cutoff``, with dates parsed. Malformed ``other_dates`` become null.

        Exploding a single-element array ensures ``deciding_date`` is parsed once per row. With a plain
        projection, Spark would inline the parse expression into every filter that references it.
        """
        filtered = raw_df.selectExpr("*", f"explode(array({self.day})) AS _day").filter(
            f"_day >= {literal(cutoff)}"
        )
        date_exprs = {
            self.deciding_date: "_day",
            **{name: self.parse(name) for name in self.other_dates},
        }
        return filtered.selectExpr(
            *(
                f"{date_exprs.get(name, name)} AS {self.renamed.get(name, name)}"
                for name in raw_df.columns
            )
        )

    def quarantine(self, raw_df: DataFrame) -> DataFrame:
        """Return raw rows without a valid ``deciding_date``, adding a ``reason`` of 'missing_date' or 'bad_date'."""
        reason = f"IF({self.deciding_date} IS NULL, 'missing_date', 'bad_date')"
        return raw_df.filter(f"{self.day} IS NULL").selectExpr(
            "*", f"{reason} AS reason"
        )


PERMITS = DatedExport(
    "permit", "permit_applications", us_date, "processed_date", ("issue_permit_date",)
)
PLANS = DatedExport(
    "planning",
    "planning_applications",
    iso_date,
    "application_date",
    ("approval_date", "last_action_date"),
    renamed={"parcel_id": "parcel_name"},
)


def with_load_time(staged_df: DataFrame, load_time: datetime) -> DataFrame:
    """Prepare staged rows for a full load by replacing ``file_date`` with the load timestamp."""
    return staged_df.drop("file_date").selectExpr(
        "*", f"{literal(load_time)} AS update_timestamp"
    )
