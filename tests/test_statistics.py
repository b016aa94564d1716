"""Tests for exact and approximate summary statistics and correlations, validated against numpy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from plumbline.operators import profiling
from plumbline.plans.cards import card_quartiles_approx
from plumbline.sources.tables import read_table
from tests.compare import assert_rows


@pytest.fixture
def frame(table):
    def make_df(columns: dict):
        return table(
            zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
        ).repartition(5)

    return make_df


@pytest.mark.parametrize("cells_per_bracket", [4096, 16])
def test_quartiles_are_exact_for_skewed_distributions(
    frame, monkeypatch, cells_per_bracket
):
    monkeypatch.setattr(profiling, "CELLS_PER_BRACKET", cells_per_bracket)
    rng, count = np.random.default_rng(0), 6002
    columns = {
        "wide": rng.standard_cauchy(count) * 10.0 ** rng.integers(-30, 30, count),
        "narrow": 1e3 + rng.random(count),
        "nested": 1 + 10.0 ** -rng.uniform(2, 9, count),
        "hot": np.where(rng.random(count) < 0.4, 0.0, rng.normal(size=count)),
        "gaps": rng.choice([1.0, 2.0, np.nan, np.inf], count),
    }
    expected = []
    for name, values in columns.items():
        finite = values[np.isfinite(values)]
        quantiles = np.quantile(finite, [0, 0.25, 0.5, 0.75, 1])
        expected.append(
            (
                name,
                len(finite),
                count - len(finite),
                finite.mean(),
                finite.std(ddof=1),
                *quantiles,
            )
        )
    assert_rows(
        profiling.describe(frame(columns), {name: name for name in columns}), expected
    )


def test_describe_handles_all_missing_single_value_and_constant_columns(frame):
    df = frame(
        {"none": [None, math.nan, None], "one": [None, 3.0, None], "same": [0.1] * 3}
    )
    assert_rows(
        profiling.describe(df, {name: name for name in df.columns}),
        [
            ("none", 0, 3, *[None] * 7),
            ("one", 1, 2, 3.0, None, *[3.0] * 5),
            ("same", 3, 0, 0.1, 0.0, *[0.1] * 5),
        ],
    )


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_approximate_quartiles_are_within_rank_error_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    transactions = read_table(spark, folder, "card_transactions").toArrow().to_pandas()
    summaries = card_quartiles_approx(spark, folder).collect()
    assert len(summaries) == 87
    for segment, column, count, low, *quartiles, high in summaries:
        values = transactions[column][
            (
                (transactions.fraud_class == int(segment))
                if segment != "all"
                else slice(None)
            )
        ]
        values = values[np.isfinite(values)]
        assert (count, low, high) == (
            (len(values), values.min(), values.max())
            if len(values)
            else (0, None, None)
        )
        for quantile, estimate in zip(profiling.QUARTILES, quartiles if count else []):
            assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1
