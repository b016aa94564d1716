"""Predict a stock's next-day direction from its recent up and down days, and backtest the predictions.

A day is labeled up ('+') if its return is at least 0, and down ('-') if it is negative or missing.
Days before the first test date form the training period. Duplicate rows for a day are counted once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, product

from plumbline.functions.literals import array_literal, literal
from plumbline.functions.numbers import finite_or_null, safe_divide
from plumbline.ml.metrics import confusion_counts, rates
from plumbline.operators import series
from plumbline.operators.grouping import aggregate
from plumbline.operators.series import (
    context_code,
    non_overlapping_count,
    overlapping_count,
    label_patterns,
)

FIRST_TEST_DATE = date(2019, 1, 1)
WINDOWS = (2, 3, 4)
STREAK_LENGTHS = (1, 2, 3)
INITIAL_CAPITAL = 100

WINDOW_PREDICTORS = tuple(f"w{size}" for size in WINDOWS)
PREDICTORS = (*WINDOW_PREDICTORS, "ensemble")
STRATEGIES = (*PREDICTORS, "hold")

IS_UP = "daily_return >= 0 AND NOT isnan(daily_return)"
_IS_INVESTED = {
    **{name: f"({name} <=> '+')" for name in PREDICTORS},
    "hold": "(NOT is_first_day)",
}
_GROWTH_FACTORS = {
    name: f"IF({invested}, 1 + gain, 1D)" for name, invested in _IS_INVESTED.items()
}


@dataclass(frozen=True)
class ReturnStudy:
    """Return direction analysis of a DataFrame with ``ticker``, ``trade_date`` and ``daily_return`` columns."""

    returns: DataFrame
    first_test_date: date = FIRST_TEST_DATE

    def blocks(self, condition: str = "TRUE", *agg_exprs: str) -> DataFrame:
        """Pack the labels of the days matching ``condition`` into bitmask blocks."""
        days = self.returns.filter(f"ticker IS NOT NULL AND {condition}")
        return series.pack_days(
            days, "ticker", "trade_date", IS_UP, self.first_test_date, *agg_exprs
        )

    def label_contexts(self) -> DataFrame:
        """Return each day with its period, its label and the labels of the preceding two, three and four rows."""
        return series.unpack_days(
            _redistribute_blocks(series.with_lookback(self.blocks(), "ticker")),
            "trade_date",
        ).selectExpr(
            "ticker",
            "trade_date",
            f"IF({self._is_test('trade_date')}, 'test', 'train') AS period",
            "label",
            *(
                f"get({array_literal(label_patterns(size))}, {context_code(size)}) AS context_{size}"
                for size in WINDOWS
            ),
        )

    def up_day_shares(self) -> DataFrame:
        """Return the count and share of up and down days per ticker in the training period."""
        day_counts = aggregate(
            self._training_blocks(),
            ["ticker"],
            "sum(bit_count(up_bits)) AS up_days",
            "sum(bit_count(day_bits & ~up_bits)) AS down_days",
        )
        share_exprs = (
            f"{safe_divide(f'{direction}_days', 'up_days + down_days')} AS {direction}_share"
            for direction in ("up", "down")
        )
        return day_counts.selectExpr("*", *share_exprs)

    def pattern_counts(self) -> DataFrame:
        """Count non-overlapping and overlapping occurrences of each pattern of two to five labels per ticker."""
        history = series.label_history(self.blocks(), "ticker")
        return history.selectExpr(
            "*", f"explode({array_literal(label_patterns(2, 3, 4, 5))}) AS pattern"
        ).selectExpr(
            "ticker",
            "pattern",
            f"{non_overlapping_count('labels', 'pattern')} AS disjoint_count",
            f"{overlapping_count('labels', 'pattern')} AS overlapping_count",
        )

    def streak_reversals(self) -> DataFrame:
        """Compute how often streaks of one, two or three days reverse in the training period."""
        streak_structs = ", ".join(
            f"struct('{label}' AS streak_label, {length} AS streak_length,"
            f" '{label * length}{opposite}' AS reversal, '{label * length}{label}' AS continuation)"
            for label, opposite in ("+-", "-+")
            for length in STREAK_LENGTHS
        )
        history = series.label_history(self._training_blocks(), "ticker")
        counts = history.selectExpr("*", f"inline(array({streak_structs}))").selectExpr(
            "ticker",
            "streak_label",
            "streak_length",
            *(
                f"{non_overlapping_count('labels', name)} AS {name}_count"
                for name in ("reversal", "continuation")
            ),
        )
        probability = safe_divide(
            "reversal_count", "reversal_count + continuation_count"
        )
        return counts.selectExpr(
            "*", f"coalesce({probability}, 0) AS reversal_probability"
        )

    def predictions(self) -> DataFrame:
        """Return each test day with its actual label and each predictor's prediction.

        A window predictor uses the label sequence ending two rows before the day. It predicts '+' if that
        sequence is followed by '+' more often than by '-', using non-overlapping counts. The ensemble predicts
        '+' only if both shorter windows do. The counts include the test period, which introduces look-ahead
        bias; :meth:`out_of_sample_predictions` avoids it.
        """
        return self._calls(self._ruled_blocks()).selectExpr(
            "ticker", "trade_date", "label", *PREDICTORS
        )

    def trading_days(self) -> DataFrame:
        """Return :meth:`predictions` with the ``is_first_day`` and ``gain`` columns needed for backtesting.

        The query fails on conflicting returns for the same ticker and test day, since either could be correct.
        """
        gains_expr = f"map_from_entries(collect_set(struct(trade_date, {finite_or_null('daily_return')}))) AS gains"
        gains = self.blocks(self._is_test("trade_date"), gains_expr).select(
            "ticker", "block_start", "gains"
        )
        days = self._calls(self._ruled_blocks().join(gains, ["ticker", "block_start"]))
        output_columns = (
            "ticker",
            "block_start",
            "trade_date",
            "label",
            *PREDICTORS,
            "is_first_day",
        )
        return days.selectExpr(
            *output_columns, "coalesce(gains[trade_date], 0) AS gain"
        )

    def out_of_sample_predictions(self) -> DataFrame:
        """Predict each test day from the immediately preceding labels, using training-period frequencies only."""
        up_count, down_count = (
            overlapping_count("labels", f"concat(context, '{label}')") for label in "+-"
        )
        up_probability = (
            f"coalesce({safe_divide('counts.up', 'counts.up + counts.down')}, 0)"
        )
        counts_struct = f"struct({up_count} AS up, {down_count} AS down)"
        context_probabilities = series.label_history(
            self._training_blocks(), "ticker"
        ).selectExpr(
            "ticker",
            *(
                f"transform({_map_contexts(size, counts_struct)}, counts -> {up_probability}) AS odds{size}"
                for size in WINDOWS
            ),
        )
        daily_probabilities = series.unpack_days(
            self._test_blocks(context_probabilities), "trade_date"
        ).selectExpr(
            "ticker",
            "trade_date",
            "label",
            *(
                f"IF(earlier_days >= {size}, coalesce(odds{size}[{context_code(size)}], 0), NULL) AS p{size}"
                for size in WINDOWS
            ),
        )
        up_votes = " + ".join(f"IF(p{size} > 0.5, 1, 0)" for size in WINDOWS)
        return daily_probabilities.selectExpr(
            "*",
            *(
                f"CASE WHEN p{size} > 0.5 THEN '+' WHEN p{size} <= 0.5 THEN '-' END AS w{size}"
                for size in WINDOWS
            ),
            f"IF({up_votes} >= 2, '+', '-') AS ensemble",
        )

    def _is_test(self, date_expr: str) -> str:
        return f"({date_expr} >= {literal(self.first_test_date)})"

    def _training_blocks(self) -> DataFrame:
        return self.blocks(f"NOT {self._is_test('trade_date')}")

    def _test_blocks(self, ticker_lookup: DataFrame) -> DataFrame:
        blocks = series.with_lookback(self.blocks(), "ticker").filter(
            self._is_test("block_start")
        )
        return _redistribute_blocks(blocks.join(ticker_lookup, "ticker", "left"))

    def _ruled_blocks(self) -> DataFrame:
        """Join the test blocks to their ticker's prediction rules, encoded as one character per context code."""
        up_count, down_count = (
            non_overlapping_count("labels", f"concat(context, '{label}')")
            for label in "+-"
        )
        prediction_expr = f"IF({up_count} > {down_count}, '+', '-')"
        rule_exprs = (
            f"array_join({_map_contexts(size, prediction_expr)}, '') AS rule{size}"
            for size in WINDOWS
        )
        return self._test_blocks(
            series.label_history(self.blocks(), "ticker").selectExpr(
                "ticker", *rule_exprs
            )
        )

    def _calls(self, blocks_with_rules: DataFrame) -> DataFrame:
        is_first = f"place = 0 AND {self._is_test('previous_start')} IS NOT TRUE"
        days = series.unpack_days(blocks_with_rules, "trade_date").selectExpr(
            "*", f"{is_first} AS is_first_day"
        )
        prediction_exprs = (
            f"IF(is_first_day, NULL, substr(rule{size}, {context_code(size, gap=1)} + 1, 1)) AS w{size}"
            for size in WINDOWS
        )
        ensemble_expr = "CASE WHEN is_first_day THEN NULL WHEN w2 = '+' AND w3 = '+' THEN '+' ELSE '-' END AS ensemble"
        return days.selectExpr("*", *prediction_exprs).selectExpr("*", ensemble_expr)


def _map_contexts(size: int, expression: str) -> str:
    return f"transform({array_literal(label_patterns(size))}, context -> {expression})"


def _redistribute_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition the packed blocks so that no single task has to unpack a whole ticker."""
    return series.repartition_blocks(blocks, "ticker", "block_start")


def next_day_signals(blocks: DataFrame) -> DataFrame:
    """Predict the direction of the day after the latest observation, per ticker and window size."""
    history = series.label_history(blocks, "ticker").selectExpr(
        "*",
        "bigint(length(labels)) AS day_count",
        f"explode(array({', '.join(map(str, WINDOWS))})) AS window_size",
    )
    contexts = history.filter("window_size <= day_count").selectExpr(
        "*", "right(labels, window_size) AS context"
    )
    up_count, down_count = (
        non_overlapping_count("labels", f"concat(context, '{label}')") for label in "+-"
    )
    counts = contexts.selectExpr(
        "ticker",
        "window_size",
        "day_count",
        "last_date",
        "context",
        f"{up_count} AS up_count",
        f"{down_count} AS down_count",
    )
    return counts.selectExpr("*", "IF(up_count > down_count, '+', '-') AS signal")


def scorecard(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts and rates per ticker and predictor. Null predictions count against accuracy."""
    is_up = "label = '+'"
    confusion_structs = (
        f"struct('{name}' AS predictor, count(*) AS test_days, {', '.join(confusion_counts(is_up, predicts_up))})"
        for name, predicts_up in ((name, f"{name} = '+'") for name in PREDICTORS)
    )
    counts = aggregate(
        predictions, ["ticker"], f"array({', '.join(confusion_structs)}) AS cards"
    )
    return counts.selectExpr("ticker", "inline(cards)").selectExpr(
        "*", *rates("test_days", percent=True)
    )


def portfolio_values(trading_days: DataFrame) -> DataFrame:
    """Compute the daily portfolio value for each strategy.

    Predictor strategies invest on days predicted '+'; 'hold' invests on every day after the first.
    """
    factors = {f"grown_{name}": growth for name, growth in _GROWTH_FACTORS.items()}
    cumulative_growth = series.with_cumulative_products(
        trading_days, "ticker", "trade_date", factors
    )
    value_structs = ", ".join(
        f"struct('{name}' AS strategy, trade_date, {invested} AS invested, {INITIAL_CAPITAL} * grown_{name} AS account_value)"
        for name, invested in _IS_INVESTED.items()
    )
    return cumulative_growth.selectExpr("ticker", f"inline(array({value_structs}))")


def drawdowns(trading_days: DataFrame) -> DataFrame:
    """Compute maximum drawdown, daily volatility, invested days and entry count per ticker and strategy.

    All strategies share one pass over each ticker's partition, which has at most one row per calendar day.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    cumulative_window = ticker_window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_growth = trading_days.withColumns(
        {
            f"grown_{name}": product(expr(_GROWTH_FACTORS[name])).over(
                cumulative_window
            )
            for name in STRATEGIES
        }
        | {
            f"held_{name}": lag(expr(_IS_INVESTED[name]), default=False).over(
                ticker_window
            )
            for name in STRATEGIES
        }
    )
    running_peaks = cumulative_growth.withColumns(
        {
            f"peak_{name}": F.max(f"grown_{name}").over(cumulative_window)
            for name in STRATEGIES
        }
    )
    risk_structs = ", ".join(
        f"""struct('{name}' AS strategy, count_if({invested}) AS invested_days,
            count_if({invested} AND NOT held_{name}) AS entry_count,
            max(100 * (1 - grown_{name} / peak_{name})) AS max_drawdown_pct,
            stddev_samp(IF({invested}, gain, 0)) FILTER (WHERE NOT is_first_day) AS daily_sd)"""
        for name, invested in _IS_INVESTED.items()
    )
    return aggregate(
        running_peaks, ["ticker"], f"array({risk_structs}) AS risks"
    ).selectExpr("ticker", "inline(risks)")


def _aggregate_strategy_results(trading_days: DataFrame) -> DataFrame:
    """Aggregate each ticker's strategy metrics into a ``results`` array in ``STRATEGIES`` order."""
    totals = trading_days.groupBy("ticker").agg(
        expr("count(*) AS test_days"),
        *(expr(f"count_if({name} = label) AS right_{name}") for name in PREDICTORS),
        *(
            product(expr(_GROWTH_FACTORS[name])).alias(f"grown_{name}")
            for name in STRATEGIES
        ),
    )
    accuracy_exprs = {
        name: safe_divide(f"right_{name}", "test_days", 100) for name in PREDICTORS
    }
    result_structs = ", ".join(
        f"struct('{name}' AS strategy, test_days, {accuracy_exprs.get(name, 'double(NULL)')} AS accuracy_pct,"
        f" {INITIAL_CAPITAL} * grown_{name} AS final_value)"
        for name in STRATEGIES
    )
    return totals.selectExpr("ticker", f"array({result_structs}) AS results")


def strategy_results(trading_days: DataFrame) -> DataFrame:
    """Return the accuracy and final portfolio value per ticker and strategy."""
    return _aggregate_strategy_results(trading_days).selectExpr(
        "ticker", "inline(results)"
    )


def best_windows(trading_days: DataFrame) -> DataFrame:
    """Compare each ticker's most accurate window (the shortest on ties) with the ensemble and buy-and-hold."""
    accuracies = f"slice(results.accuracy_pct, 1, {len(WINDOWS)})"
    best_expr = f"element_at(results, int(array_position({accuracies}, array_max({accuracies})))) AS best"
    ensemble_value, hold_value = (
        f"results[{STRATEGIES.index(name)}].final_value"
        for name in ("ensemble", "hold")
    )
    best_results = _aggregate_strategy_results(trading_days).selectExpr("*", best_expr)
    return best_results.selectExpr(
        "ticker",
        "best.strategy AS best_strategy",
        "best.accuracy_pct AS best_accuracy_pct",
        "best.final_value AS best_value",
        f"{ensemble_value} AS ensemble_value",
        f"{hold_value} AS hold_value",
        f"{safe_divide('best.final_value', hold_value)} AS ratio_to_hold",
    )
