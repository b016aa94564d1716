"""The date dimension. Date ids are derived from the offset from the first day, so resolving one needs no join."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.dates import is_between, year_month
from plumbline.functions.literals import literal


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the warehouse."""

    first: date = date(2019, 1, 1)
    last: date = date(2024, 12, 31)

    def reaching(self, target_date: date) -> Calendar:
        """Return this calendar, extended through the year of ``target_date`` if needed. Existing ids are preserved."""
        return Calendar(self.first, max(self.last, date(target_date.year, 12, 31)))

    def holds(self, date_expr: str) -> str:
        return is_between(date_expr, self.first, self.last)

    def date_id(self, date_expr: str) -> str:
        """Return a SQL expression for the 1-based id of ``date_expr``; null outside the calendar."""
        return f"IF({self.holds(date_expr)}, datediff({date_expr}, {literal(self.first)}) + 1, NULL)"

    def year_month(self, date_expr: str) -> str:
        """Return a SQL expression for the year-month label of ``date_expr``; null outside the calendar."""
        return f"IF({self.holds(date_expr)}, {year_month(date_expr)}, NULL)"

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension: one row per day with its day, month, quarter and year attributes."""
        days = spark.range(
            (self.last - self.first).days + 1, numPartitions=1
        ).selectExpr(
            "int(id) + 1 AS date_id",
            f"date_add({literal(self.first)}, int(id)) AS full_date",
        )
        return days.selectExpr(
            "*",
            "date_format(full_date, 'EEEE') AS day_of_week",
            "day(full_date) AS day_of_month",
            "month(full_date) AS month",
            "date_format(full_date, 'MMMM') AS month_name",
            "quarter(full_date) AS quarter",
            "year(full_date) AS year",
            f"{year_month('full_date')} AS year_month",
            "concat(year(full_date), '-Q', quarter(full_date)) AS year_quarter",
        )


CALENDAR = Calendar()
