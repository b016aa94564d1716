"""Test label series across block boundaries, using Python string operations as the reference."""

import random
from datetime import date, timedelta
from itertools import accumulate
from operator import mul

import pytest

from plumbline.operators import series
from plumbline.studies.returns import ReturnStudy, next_day_signals, portfolio_values
from tests.compare import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

RNG = random.Random(5)
LABELS = {
    "noise": "".join(RNG.choices("+-", k=700)),
    "falls": "-" * 130,
    "rises": "+" * 130,
    "echo": "++-" * 60 + "+++-" * 30,
    "short": "+-+",
}
TRADE_DATES = {
    ticker: list(
        accumulate(
            (timedelta(RNG.choice(steps)) for _ in labels), initial=date(1969, 12, 1)
        )
    )
    for (ticker, labels), steps in zip(
        LABELS.items(), [[1] * 20 + [3, 200], [1], [1], [1, 2], [90]]
    )
}


@pytest.fixture
def returns(table):
    rows = [
        (ticker, day, 0.01 if label == "+" else -0.02)
        for ticker in LABELS
        for day, label in zip(TRADE_DATES[ticker], LABELS[ticker])
    ]
    return table(
        RNG.sample(rows * 2, 2 * len(rows)),
        "ticker string, trade_date date, daily_return double",
    )


def test_pattern_counts_match_substring_counts(returns):
    expected = [
        (
            ticker,
            pattern,
            labels.count(pattern),
            sum(labels.startswith(pattern, i) for i in range(len(labels))),
        )
        for ticker, labels in LABELS.items()
        for pattern in series.label_patterns(2, 3, 4, 5)
    ]
    assert_rows(ReturnStudy(returns).pattern_counts(), expected)


def predict_next_label(labels: str, context: str) -> str:
    return "+" if labels.count(context + "+") > labels.count(context + "-") else "-"


def test_predictions_respect_custom_first_test_date(returns):
    first_test_date, expected = date(1970, 1, 15), []
    for ticker, labels in LABELS.items():
        test_indices = [
            i for i in range(len(labels)) if TRADE_DATES[ticker][i] >= first_test_date
        ]
        for i in test_indices:
            predictions = [
                (
                    predict_next_label(labels, labels[i - size - 1 : i - 1])
                    if i > size
                    else None
                )
                for size in (2, 3, 4)
            ]
            predictions.append("+" if predictions[:2] == ["+", "+"] else "-")
            expected.append(
                (
                    ticker,
                    TRADE_DATES[ticker][i],
                    labels[i],
                    *([None] * 4 if i == test_indices[0] else predictions),
                )
            )
    assert_rows(ReturnStudy(returns, first_test_date).predictions(), expected)


def test_buy_and_hold_compounds_returns_after_first_day(returns):
    portfolio_df = portfolio_values(
        ReturnStudy(returns, date(1960, 1, 1)).trading_days()
    ).filter("strategy = 'hold'")
    expected = [
        (ticker, day, value)
        for ticker, labels in LABELS.items()
        for day, value in zip(
            TRADE_DATES[ticker],
            accumulate(map({"+": 1.01, "-": 0.98}.get, labels[1:]), mul, initial=100.0),
        )
    ]
    assert_rows(portfolio_df.select("ticker", "trade_date", "account_value"), expected)


def test_signals_use_latest_labels(returns):
    expected = [
        (
            ticker,
            size,
            TRADE_DATES[ticker][len(labels) - 1],
            labels[-size:],
            predict_next_label(labels, labels[-size:]),
        )
        for ticker, labels in LABELS.items()
        for size in (2, 3, 4)
        if size <= len(labels)
    ]
    signals_df = next_day_signals(ReturnStudy(returns).blocks())
    assert_rows(
        signals_df.select("ticker", "window_size", "last_date", "context", "signal"),
        expected,
    )


def test_context_exceeding_max_lookback_raises():
    with pytest.raises(ValueError, match="at most 7"):
        series.context_code(7, gap=1)
