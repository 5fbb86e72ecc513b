"""Streaming job that serves prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.predictor import Predictor
from panelcast.plans.serving import REPLY_COLUMNS, FormBook
from panelcast.sources.batch_log import BatchLog
from panelcast.sources.schemas import PREDICTION_RESPONSES, REQUESTS
from panelcast.sources.storage import Location
from panelcast.streaming.runner import StreamJob


class PredictionServingJob(StreamJob):
    """Appends one response per request, identical to the batch job's output.

    The model and player form are fixed when the job is created, so identical requests get identical
    responses in every micro-batch. Restart the job to pick up a new model or new games.
    """

    input_schema = REQUESTS

    def __init__(
        self, spark: SparkSession, target: str, games: DataFrame, model: Predictor
    ):
        super().__init__(
            BatchLog(Location(spark, target), PREDICTION_RESPONSES, ["request_id"])
        )
        self._book, self._model = FormBook(games), model

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(
            batch_id,
            lambda: self._book.replies(batch, self._model).select(*REPLY_COLUMNS),
        )
