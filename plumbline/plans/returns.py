"""Queries on daily stock returns, using data before 2019 for training and the rest for testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.sources.tables import read_table
from plumbline.studies import returns


def _load_study(spark: SparkSession, folder: str) -> returns.ReturnStudy:
    return returns.ReturnStudy(read_table(spark, folder, "stock_returns"))


def return_label_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trading day's up/down label, train/test period and preceding labels."""
    return _load_study(spark, folder).label_contexts()


def up_day_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of up and down days per ticker in the training period."""
    return _load_study(spark, folder).up_day_shares()


def label_pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each short up/down label pattern per ticker."""
    return _load_study(spark, folder).pattern_counts()


def streak_reversal_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each ticker's reversal probability after a streak of one, two or three days."""
    return _load_study(spark, folder).streak_reversals()


def next_day_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test day's direction using three window sizes and their ensemble."""
    return _load_study(spark, folder).predictions()


def predictor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts and classification metrics per ticker and predictor."""
    return returns.scorecard(_load_study(spark, folder).predictions())


def strategy_value_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily value of a $100 initial investment for each predictor and for buy-and-hold."""
    return returns.portfolio_values(_load_study(spark, folder).trading_days())


def strategy_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute maximum drawdown, daily volatility and entry count for each strategy, including buy-and-hold."""
    return returns.drawdowns(_load_study(spark, folder).trading_days())


def best_window_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Select each ticker's most accurate window size and compare its final value with buy-and-hold."""
    return returns.best_windows(_load_study(spark, folder).trading_days())


def out_of_sample_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test day's direction without look-ahead bias, with a two-of-three majority vote ensemble."""
    return _load_study(spark, folder).out_of_sample_predictions()


def out_of_sample_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Score the out-of-sample predictions to measure predictor performance without look-ahead bias."""
    return returns.scorecard(_load_study(spark, folder).out_of_sample_predictions())
