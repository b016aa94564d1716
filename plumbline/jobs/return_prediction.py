"""Generate, evaluate and backtest pattern-based predictions from daily stock return files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.session import checkpoint
from plumbline.sources.csv_files import read_export
from plumbline.sources.store import TableStore
from plumbline.studies import returns
from plumbline.studies.returns import FIRST_TEST_DATE, PREDICTORS, ReturnStudy


def predict_returns(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    first_test_date: date = FIRST_TEST_DATE,
) -> DataFrame:
    """Publish the training statistics, daily predictions, scorecard and portfolio value series.

    Returns the accuracy and final portfolio value for each strategy and ticker.
    """
    study = ReturnStudy(
        checkpoint(read_export(spark, input_folder, "stock_returns")), first_test_date
    )
    trading_days_df = checkpoint(study.trading_days())
    transaction = TableStore(spark, output_folder).draft(from_empty=True)
    transaction.replace_all(
        {
            "up_day_shares": study.up_day_shares,
            "streak_reversal_probabilities": study.streak_reversals,
            "next_day_predictions": lambda: trading_days_df.selectExpr(
                "ticker", "trade_date", "label", *PREDICTORS
            ),
            "predictor_scorecard": lambda: returns.scorecard(trading_days_df),
            "strategy_value_paths": lambda: returns.portfolio_values(trading_days_df),
            "strategy_results": lambda: returns.strategy_results(trading_days_df),
        }
    )
    return transaction.publish(first_test_date=first_test_date.isoformat()).read(
        "strategy_results"
    )
