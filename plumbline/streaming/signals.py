"""Streaming job that maintains each ticker's pattern counts and next-day signal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumbline.operators.grouping import aggregate
from plumbline.sources.store import StoreTransaction
from plumbline.streaming.inbox import Inbox
from plumbline.studies.returns import IS_UP, ReturnStudy, next_day_signals


def keep_signals(inbox: Inbox, output_folder: str) -> list[StreamingQuery]:
    """Update ``signals`` as daily returns arrive.

    A late-arriving day shifts all later pattern matches, so counts cannot be updated incrementally. Spark's state store
    holds each ticker's set of labeled days (bounded by the calendar), and each micro-batch recomputes its tickers.
    """
    labeled_days_expr = (
        f"collect_set(2 * unix_date(trade_date) + IF({IS_UP}, 1, 0)) AS days"
    )
    histories = aggregate(inbox.read("stock_returns"), ["ticker"], labeled_days_expr)
    return [inbox.merge(histories, output_folder, "signals", _recompute_signals)]


def _recompute_signals(tables: StoreTransaction, histories: DataFrame) -> None:
    labeled_days = histories.selectExpr("ticker", "explode(days) AS day").selectExpr(
        "ticker",
        "date_from_unix_date(shiftright(day, 1)) AS trade_date",
        "IF(day & 1 = 1, 1D, -1D) AS daily_return",
    )
    tables.upsert(
        "signals",
        next_day_signals(ReturnStudy(labeled_days).blocks()),
        ["ticker", "window_size"],
    )
