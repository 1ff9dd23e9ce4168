"""Configure and start ``foreachBatch`` streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger for a streaming query.

    Without an ``interval``, such as "5 minutes", the query processes all new data and then stops (``availableNow``).
    """

    progress_folder: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            batch_handler(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=self.progress_folder)
        )
