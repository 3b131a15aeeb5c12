"""Log streaming query progress: input rows, state size and dropped late data."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

log = logging.getLogger(__name__)


def late_updates(progress: StreamingQueryProgress) -> int:
    """Return the number of state updates dropped by the watermark in a micro-batch."""
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


class ProgressLogger(StreamingQueryListener):
    """A listener that logs one line per micro-batch, at WARNING level if late data was dropped."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        dropped_count = late_updates(event.progress)
        log.log(
            logging.WARNING if dropped_count else logging.INFO,
            "stream %s, batch %d: read %d rows, remembers %d, dropped %d as late",
            progress.id,
            progress.batchId,
            progress.numInputRows,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            dropped_count,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            log.error("stream %s failed: %s", event.id, event.exception)


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log progress for the session's streaming queries while the context is active."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        spark.streams.removeListener(listener)
