"""Restart, crash and trigger scenarios that demonstrate exactly-once processing."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.events import traced_events
from clickweir.plans.run import Run
from clickweir.schemas import EVENT_WITH_OFFSET_SCHEMA
from clickweir.sources.replay import Replay, stream_in_batches
from clickweir.streaming.consumer import (
    AVAILABLE_NOW,
    ONCE,
    BatchSink,
    Consumer,
    Schedule,
)
from clickweir.streaming.feeds import archive_messages
from clickweir.streaming.sinks import BatchFolders
from clickweir.streaming.tallies import log_batch_sizes, log_partition_progress
from clickweir.tables.log import Batch
from clickweir.tables.versioned import VersionedTable

BATCH_MESSAGES = 10_000_000

_OBSERVATIONS_SCHEMA = (
    "sink string, batch_no long, moment string, row_count long, user_count long"
)


class PlannedCrash(RuntimeError):
    """Raised deliberately to simulate a crash in a recovery scenario."""


def _run_until_crash(replay: Replay, consumer: Consumer, schedule: Schedule) -> bool:
    """Feed the consumer, and tell whether it came to its planned crash."""
    try:
        replay.feed(consumer, schedule)
    except StreamingQueryException as exc:
        if PlannedCrash.__name__ not in str(exc):
            raise
        return True
    return False


def checkpointed_batch_counts(
    spark: SparkSession, data_dir: str, stop_after: int = 4
) -> DataFrame:
    """Stop a consumer after `stop_after` batches, restart it, and return its log.

    The log lists each batch once, with its customer event count and the run that processed it.
    """
    run = Run(spark, data_dir, "checkpointed_batch_counts")
    replay = run.arrivals()
    replay.feed(log_batch_sizes(spark, run.output), run.schedule(), batches=stop_after)
    restarted_consumer = log_batch_sizes(spark, run.output)
    replay.feed(restarted_consumer, run.schedule())
    return restarted_consumer.result()


def idempotent_append(
    spark: SparkSession, data_dir: str, crash_batch: int = 2
) -> DataFrame:
    """Archive every message to plain files, recovering from one injected crash.

    The crash occurs after `crash_batch` is written but before it is committed to the checkpoint,
    so the restarted job reprocesses that batch. Each message must still be stored exactly once.
    """
    run = Run(spark, data_dir, "idempotent_append")
    replay = run.arrivals()
    archiver = archive_messages(spark, run.output)

    def write_then_crash(batch_df: DataFrame, batch: Batch) -> None:
        archiver.sink(batch_df, batch)
        if batch.number == crash_batch:
            raise PlannedCrash(
                f"batch {batch.number} is written, but progress is not saved"
            )

    if _run_until_crash(
        replay, replace(archiver, sink=write_then_crash), run.schedule()
    ):
        replay.feed(archiver, run.schedule())
    return archiver.result()


def object_store_commits(
    spark: SparkSession, data_dir: str, crash_batch: int = 2
) -> DataFrame:
    """Interrupt a write to the versioned `table` and `archive` sinks, and log what readers see.

    Both sinks stage a batch at its final path and commit it by writing one small file, because
    object stores do not support atomic directory renames. Each sink crashes between staging and
    committing `crash_batch`, then restarts. A new reader counts the rows after the crash and after
    every commit, with `moment` set to `interrupted` or `committed` respectively.
    """
    run = Run(spark, data_dir, "object_store_commits")
    observations = VersionedTable.create(spark, run.output, _OBSERVATIONS_SCHEMA)

    def run_crash_scenario(
        name: str, open_sink: Callable, stage_batch: BatchSink
    ) -> None:
        def record_visible_counts(batch_no: int, phase: str) -> None:
            count_exprs = [
                "count(*) AS row_count",
                "count(DISTINCT user_id) AS user_count",
            ]
            labels = {
                "sink": F.lit(name),
                "batch_no": F.lit(batch_no),
                "moment": F.lit(phase),
            }
            observations.append(
                open_sink().read().selectExpr(*count_exprs).withColumns(labels)
            )

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            open_sink().append(batch_df, batch)
            record_visible_counts(batch.number, "committed")

        def write_until_crash(batch_df: DataFrame, batch: Batch) -> None:
            if batch.number == crash_batch:
                stage_batch(batch_df, batch)
                raise PlannedCrash(f"batch {batch.number} is stored, but not published")
            write_batch(batch_df, batch)

        replay = run.arrivals()
        schedule = run.schedule(checkpoint=f"{run.checkpoint}/{name}")
        if _run_until_crash(
            replay, Consumer(traced_events, write_until_crash), schedule
        ):
            record_visible_counts(crash_batch, "interrupted")
            replay.feed(Consumer(traced_events, write_batch), schedule)

    def open_table() -> VersionedTable:
        return VersionedTable.create(spark, run.path("table"), EVENT_WITH_OFFSET_SCHEMA)

    def open_archive() -> BatchFolders:
        return BatchFolders(spark, run.path("archive"), EVENT_WITH_OFFSET_SCHEMA)

    run_crash_scenario(
        "table", open_table, lambda batch_df, _batch: open_table().stage(batch_df)
    )
    run_crash_scenario("archive", open_archive, open_archive().stage)
    return observations.read()


def backlog_drain(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_MESSAGES
) -> DataFrame:
    """Process the topic's backlog and stop, as a scheduled job would.

    Two triggers are compared: `once` uses a single batch, and `available_now` uses batches of at
    most `batch_size` messages. Both must read the same messages from every partition.
    """
    run = Run(spark, data_dir, "backlog_drain")
    backlog = stream_in_batches(run.messages(), batch_size)

    def run_with_trigger(trigger: str) -> DataFrame:
        consumer = log_partition_progress(spark, f"{run.output}/{trigger}")
        schedule = run.schedule(
            checkpoint=f"{run.checkpoint}/{trigger}", trigger=trigger
        )
        consumer.run(backlog, schedule)
        return consumer.result().select(F.lit(trigger).alias("run_mode"), "*")

    return run_with_trigger(ONCE).union(run_with_trigger(AVAILABLE_NOW))
