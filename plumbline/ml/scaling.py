"""Standardize features by their mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumbline.functions.literals import literal
from plumbline.functions.numbers import finite_or_null
from plumbline.operators.grouping import aggregate
from plumbline.operators.profiling import unpivot_measures


@dataclass(frozen=True)
class Scaler:
    """Per-column means and standard deviations, fitted on one DataFrame and applicable to any other.

    Spark ML's scaler is unsuitable here: it uses the sample standard deviation and cannot skip missing values.
    """

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit on each column's finite values. A constant column gets a standard deviation of 1, so it scales to 0.

        Integer and fractional parts are averaged separately to keep the mean accurate for values far from 0.
        """
        stats_df = aggregate(
            unpivot_measures(df, columns).filter("value IS NOT NULL"),
            ["column_no"],
            "IF(min(value) = max(value), min(value), avg(rint(value)) + avg(value - rint(value))) AS mean",
            "IF(min(value) = max(value), 1D, stddev_pop(value)) AS deviation",
        )
        means = dict.fromkeys(columns, 0.0)
        deviations = dict.fromkeys(columns, 1.0)
        for column_no, mean, deviation in stats_df.collect():
            means[columns[column_no]], deviations[columns[column_no]] = (
                mean,
                deviation or 1.0,
            )
        return cls(means, deviations)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardized values. Non-finite values become null."""
        scaled_exprs = {
            name: f"({finite_or_null(name)} - {literal(mean)}) / {literal(self.deviations[name])} AS {name}"
            for name, mean in self.means.items()
        }
        return df.selectExpr(*(scaled_exprs.get(name, name) for name in df.columns))
