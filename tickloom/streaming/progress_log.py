"""Log one line per micro-batch to surface processing lag and dropped late data."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)


class ProgressLogListener(StreamingQueryListener):
    """Log query progress, with a warning for any batch that drops late data.

    Register with ``spark.streams.addListener``. Spark counts late rows after partial aggregation,
    so a bar with several late ticks counts once.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        num_late_rows = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        log.log(
            logging.WARNING if num_late_rows else logging.INFO,
            "stream %s batch %d: %d rows read in %d ms, %d in state, %d dropped as late",
            progress.id,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            num_late_rows,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("stream %s %s", event.id, "failed" if event.exception else "ended")
