"""Definition, scheduling and execution of streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickweir.files import Location
from clickweir.functions.clock import format_interval
from clickweir.session import overridden
from clickweir.tables.log import Batch

AVAILABLE_NOW = "available_now"
ONCE = "once"
BACK_TO_BACK = timedelta(0)
PRODUCTION_TRIGGER_INTERVAL = timedelta(seconds=20)

SMALL_STATE_PARTITIONS = 2
COUNT_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)

_STREAMING = "org.apache.spark.sql.execution.streaming"

# RocksDB stores state on disk, so state can exceed memory, and changelog checkpointing uploads
# only each batch's changes. Tracking the state row count would add a read to every write.
_LARGE_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    COUNT_STATE_ROWS_SETTING: "false",
}

BatchSink = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class FormatSink:
    """A built-in Spark streaming sink, such as parquet, kafka, console or memory."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming job.

    `trigger` is a processing-time interval, `AVAILABLE_NOW` to process the backlog in batches
    within the source's rate limit and then stop, or `ONCE` to process it in a single batch.

    `state_partitions` is fixed by a checkpoint's first run, so size it for future traffic. The
    default is one per core. `idle_batches` lets Spark run a no-data micro-batch when the
    watermark advances, to finalize windows and evict state.
    """

    checkpoint: str
    trigger: timedelta | str = AVAILABLE_NOW
    state_partitions: int | None = None
    idle_batches: bool = True
    name: str | None = None

    def trigger_options(self) -> dict:
        if isinstance(self.trigger, timedelta):
            return {"processingTime": format_interval(self.trigger)}
        return {AVAILABLE_NOW: {"availableNow": True}, ONCE: {"once": True}}[
            self.trigger
        ]


@dataclass(frozen=True)
class Consumer:
    """A streaming job's transformation and sink, independent of its source.

    `result` reads back the output written so far. `mode` is Spark's output mode. A job with
    `small_state` has a small, fixed set of keys and keeps its state in memory in few partitions.
    `settings` holds the Spark configuration that the job's results depend on.
    """

    transform: Callable[[DataFrame], DataFrame]
    sink: BatchSink | FormatSink
    result: Callable[[], DataFrame] | None = None
    mode: str = "append"
    small_state: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)

    def after(self, preprocess: Callable[[DataFrame], DataFrame]) -> Consumer:
        """Return a copy of this job that applies `preprocess` before its own transformation."""
        return replace(self, transform=lambda df: self.transform(preprocess(df)))

    def start(self, source: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the job, resuming from the schedule's checkpoint if it has saved progress."""
        spark = source.sparkSession
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.mode)
            .option("checkpointLocation", schedule.checkpoint)
            .trigger(**schedule.trigger_options())
        )
        if isinstance(self.sink, FormatSink):
            writer = writer.format(self.sink.format).options(**self.sink.options)
        else:
            writer = writer.foreachBatch(
                self._batch_handler(Location(spark, schedule.checkpoint))
            )
        # A query clones the session on start, so the caller's settings can be restored right away.
        with overridden(spark, self._settings(spark, schedule)):
            return writer.start(queryName=schedule.name)

    def run(self, source: DataFrame, schedule: Schedule) -> None:
        """Run until the backlog is processed, or indefinitely with an interval trigger."""
        query = self.start(source, schedule)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _settings(self, spark: SparkSession, schedule: Schedule) -> dict[str, str]:
        """Merge the job and schedule settings with defaults for keys the session leaves unset."""
        num_partitions = (
            schedule.state_partitions or spark.sparkContext.defaultParallelism
        )
        defaults = _LARGE_STATE_DEFAULTS
        if self.small_state:
            num_partitions, defaults = min(num_partitions, SMALL_STATE_PARTITIONS), {}
        return {
            **{key: spark.conf.get(key, value) for key, value in defaults.items()},
            **self.settings,
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                schedule.idle_batches
            ).lower(),
        }

    def _batch_handler(self, checkpoint: Location) -> Callable[[DataFrame, int], None]:
        # Batch IDs restart with every new checkpoint, so sinks also need the checkpoint ID.
        @cache
        def get_checkpoint_id() -> str:
            return json.loads((checkpoint / "metadata").read_text())["id"]

        uncommitted_batch_id = _find_uncommitted_batch(checkpoint)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == uncommitted_batch_id:
                # A sink may skip a replayed batch, but state is saved only if all rows are read.
                batch_df.write.format("noop").mode("append").save()
            # Stateful queries disable adaptive execution, but a sink's own steps are stateless.
            with overridden(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                self.sink(batch_df, Batch(get_checkpoint_id(), batch_id))

        return process_batch


def _find_uncommitted_batch(checkpoint: Location) -> int | None:
    """Return the ID of the planned but uncommitted batch that Spark will replay, if any."""
    offsets_dir = checkpoint / "offsets"
    file_names = offsets_dir.child_names() if offsets_dir.exists() else []
    last_id = max((int(name) for name in file_names if name.isdigit()), default=None)
    return (
        None
        if last_id is None or (checkpoint / "commits" / str(last_id)).exists()
        else last_id
    )
