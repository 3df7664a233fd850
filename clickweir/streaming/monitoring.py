"""Record per-batch progress metrics for streaming queries."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from clickweir.files import Location
from clickweir.session import overridden
from clickweir.streaming.consumer import COUNT_STATE_ROWS_SETTING
from clickweir.streaming.event_time import FLOOD_GUARD_SETTING

REPORT_WAIT_SECONDS = 120

_PROGRESS_SCHEMA = (
    "runId string, batchId bigint, timestamp timestamp, batchDuration bigint, "
    "eventTime struct<watermark: timestamp>, "
    "sources array<struct<numInputRows: bigint, inputRowsPerSecond: double>>, "
    "stateOperators array<struct<numRowsTotal: bigint, numRowsRemoved: bigint, "
    "memoryUsedBytes: bigint, numRowsDroppedByWatermark: bigint>>"
)


class _ProgressWriter(StreamingQueryListener):
    """Writes each progress report of the named query to a small JSON file."""

    def __init__(self, folder: Location, query_name: str):
        self.folder = folder
        self.query_name = query_name
        self.run_id = None
        self.stopped = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self.run_id = event.runId
            self.stopped.clear()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name == self.query_name and "addBatch" in progress.durationMs:
            (self.folder / f"{progress.runId}-{progress.batchId}.json").publish_text(
                progress.json
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.stopped.set()


@contextmanager
def recording_progress(
    spark: SparkSession, query_name: str, location: str
) -> Iterator[None]:
    """Record the named query's progress to `location`. It must start and stop inside the block.

    Queries started inside the block track their state row count, which adds a small overhead.
    Unless the session explicitly enables it, map-side deduplication is also turned off so that
    every late message is counted.
    """
    listener = _ProgressWriter(Location(spark, location).make_folder(), query_name)
    dedup_setting = spark.conf.get(FLOOD_GUARD_SETTING, "false")
    spark.streams.addListener(listener)
    try:
        with overridden(
            spark,
            {COUNT_STATE_ROWS_SETTING: "true", FLOOD_GUARD_SETTING: dedup_setting},
        ):
            yield
        # Listener events are asynchronous but ordered: the last report precedes termination.
        if listener.run_id and not listener.stopped.wait(REPORT_WAIT_SECONDS):
            raise TimeoutError(
                f"the last progress reports of {query_name} did not arrive"
            )
    finally:
        spark.streams.removeListener(listener)


def read_progress(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per recorded batch: input rows and rate, duration, state size, late rows."""

    def sum_array(column: str, data_type: str = "bigint") -> Column:
        return F.aggregate(
            column,
            F.lit(0).cast(data_type),
            lambda acc, x: acc + F.coalesce(x, F.lit(0)),
        )

    input_rows = sum_array("sources.numInputRows")
    return spark.read.json(location, _PROGRESS_SCHEMA).select(
        F.col("batchId").alias("batch_no"),
        F.col("timestamp").cast("timestamp_ntz").alias("started_at"),
        F.col("batchDuration").alias("duration_ms"),
        input_rows.alias("input_rows"),
        sum_array("sources.inputRowsPerSecond", "double").alias(
            "input_rows_per_second"
        ),
        F.try_divide(input_rows * 1000, "batchDuration").alias(
            "processed_rows_per_second"
        ),
        F.col("eventTime.watermark").cast("timestamp_ntz").alias("watermark"),
        sum_array("stateOperators.numRowsTotal").alias("state_rows"),
        sum_array("stateOperators.memoryUsedBytes").alias("state_bytes"),
        sum_array("stateOperators.numRowsRemoved").alias("state_rows_removed"),
        sum_array("stateOperators.numRowsDroppedByWatermark").alias(
            "late_rows_dropped"
        ),
    )
