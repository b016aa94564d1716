"""Streaming job that scores incoming card transactions with a saved model."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from plumbline.sources.store import TableStore
from plumbline.streaming.inbox import Inbox
from plumbline.studies.fraud import FraudModel


def score_transactions(
    inbox: Inbox, output_folder: str, model_folder: str
) -> list[StreamingQuery]:
    """Append one row per transaction to ``fraud_scores``. The model is loaded once and never updated."""
    model = FraudModel.load(TableStore(inbox.spark, model_folder).latest())
    return [
        inbox.append(
            model.score(inbox.read("card_transactions")), output_folder, "fraud_scores"
        )
    ]
