"""Replay stored rows as a stream, preserving their original micro-batch boundaries."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame

from clickweir.sources.stored import stream_files
from clickweir.streaming.consumer import BACK_TO_BACK, Consumer, Schedule
from clickweir.tables.log import Batch
from clickweir.workspace import scratch_folder


class Replay:
    """Replays one micro-batch per integer value of `batch_key`, numbering batches from 0.

    Rows are staged in a single pass, with as many files per batch as its size requires. A batch
    is released by moving its directory into the stream's input directory.
    """

    def __init__(self, rows: DataFrame, batch_key: Column):
        spark = rows.sparkSession
        scratch_dir = scratch_folder(spark)
        self._waiting = scratch_dir / "waiting"
        self._inbox = (scratch_dir / "inbox").make_folder()
        self._arrived = 0
        self._finished = 0
        staged_df = rows.withColumn("arrival", batch_key.cast("long"))
        staged_df.write.partitionBy("arrival").parquet(self._waiting.path)
        partition_dirs = [
            name for name in self._waiting.child_names() if name.startswith("arrival=")
        ]
        self._folders = sorted(
            partition_dirs, key=lambda name: int(name.removeprefix("arrival="))
        )
        self.stream = stream_files(spark, self._inbox.path, rows.schema.toDDL())

    @property
    def batches(self) -> int:
        return len(self._folders)

    def arrive(self, batches: int) -> None:
        """Release the first `batches` batches to the stream, skipping any already released."""
        while self._arrived < min(batches, self.batches):
            (self._waiting / self._folders[self._arrived]).move_to(
                self._inbox / str(self._arrived)
            )
            self._arrived += 1

    def feed(
        self, consumer: Consumer, schedule: Schedule, batches: int | None = None
    ) -> None:
        """Run a consumer with a batch sink through the first `batches` batches (default: all).

        Each batch is released right after the sink writes the previous one, while the stream is
        not polling for input, so batches are never merged. A later call resumes from the
        checkpoint, including after a failure.
        """
        max_batches = self.batches if batches is None else batches

        def write_and_release_next(batch_df: DataFrame, batch: Batch) -> None:
            consumer.sink(batch_df, batch)
            self._finished = batch.number + 1
            self.arrive(min(self._finished + 1, max_batches))

        self.arrive(min(self._finished + 1, max_batches))
        replay_schedule = replace(schedule, trigger=BACK_TO_BACK, idle_batches=False)
        query = replace(consumer, sink=write_and_release_next).start(
            self.stream, replay_schedule
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()


def stream_in_batches(rows: DataFrame, max_batch_rows: int) -> DataFrame:
    """Stream all rows as a backlog, with at most `max_batch_rows` rows per micro-batch."""
    spark = rows.sparkSession
    files_per_batch = min(spark.sparkContext.defaultParallelism, max_batch_rows)
    path = (scratch_folder(spark) / "backlog").path
    rows.write.option("maxRecordsPerFile", max_batch_rows // files_per_batch).parquet(
        path
    )
    return stream_files(spark, path, rows.schema.toDDL(), files_per_batch)
