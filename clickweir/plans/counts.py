"""Streaming and backfill plans for the main window count job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.analytics.counts import query_counts_table
from clickweir.batch.topic import apply_corrections, find_undercounts, write_corrections
from clickweir.functions.clock import timestamp_literal
from clickweir.plans.run import Run
from clickweir.schemas import VIEW
from clickweir.sources.replay import Replay
from clickweir.streaming.monitoring import read_progress, recording_progress
from clickweir.streaming.window_counts import (
    backfill,
    continue_backfill,
    count_clicks,
    read_count_state,
)
from clickweir.tables.results import bootstrap_result_table
from clickweir.tables.versioned import VersionedTable

RESTART_AT = datetime(2025, 3, 31, 1, 5)


def _cast_ids_to_int(counts: DataFrame) -> DataFrame:
    """Cast IDs to int. The table uses 64-bit IDs for the archive, but topic IDs fit in 32 bits."""
    return counts.withColumns(
        {name: F.col(name).cast("int") for name in ("user_id", "product_id")}
    )


def window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job over the topic's backlog and return its result table.

    Each row counts the deduplicated events of one user, product and action in one ten-minute
    window. Only messages without an event time are dropped. Null IDs and actions form their own
    groups, and products missing from the catalogue have a null name.
    """
    run = Run(spark, data_dir, "window_counts_job")
    return _cast_ids_to_int(run.drain(count_clicks(run.read("products"), run.output)))


def window_counts_job_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job one micro-batch at a time, as in production.

    Counts are upserted as batches arrive. To keep state bounded, the watermark drops events that
    are ten minutes or more behind the maximum event time as of two batches earlier.
    """
    run = Run(spark, data_dir, "window_counts_job_late")
    return _cast_ids_to_int(run.replay(count_clicks(run.read("products"), run.output)))


def window_counts_job_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Restart the main job while a window is open to demonstrate checkpoint recovery.

    The first run processes messages with a broker timestamp before `restart_at`. A new job instance
    processes the rest, restoring its offsets, deduplication state, open window counts and watermark
    from the checkpoint alone.
    """
    run = Run(spark, data_dir, "window_counts_job_restart")
    replay = Replay(run.messages(), F.col("broker_ts") >= timestamp_literal(restart_at))
    for run_number in (1, 2):
        replay.arrive(run_number)
        job = count_clicks(run.read("products"), run.output)
        job.run(replay.stream, run.schedule(idle_batches=run_number == 1))
    return _cast_ids_to_int(job.result())


def result_table_live_sql(
    spark: SparkSession,
    data_dir: str,
    name: str = "live_click_counts",
    user_id: int = 18,
    product_id: int = 44,
    action: str = VIEW,
) -> DataFrame:
    """Run the whole deployment: the main job merges into a named table that analysts query in SQL.

    The table is bootstrapped from the stored counts, one row per key, and later queried by name.
    `question` identifies the query: the `lookup` of one user, product and action, or the
    `leaderboard` of all customers. Within a query, rows with equal counts share a `count_rank`.
    """
    run = Run(spark, data_dir, "result_table_live_sql")
    bootstrap_result_table(run.read("window_counts"), run.output, name)
    run.drain(count_clicks(run.read("products"), run.output))
    return query_counts_table(spark, name, user_id, product_id, action)


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job batch by batch and return the progress metrics for each batch.

    They show whether the job keeps up with its input, whether its state stays bounded, and how many
    messages, including duplicates, are dropped by the watermark.
    """
    run = Run(spark, data_dir, "stream_progress_metrics")
    job = count_clicks(run.read("products"), run.output)
    schedule = run.schedule(name=run.folder.name)
    with recording_progress(spark, schedule.name, run.path("progress")):
        run.arrivals().feed(job, schedule)
    return read_progress(spark, run.path("progress"))


def open_window_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the counts of open windows from the main job's checkpoint.

    The watermark has not passed these windows, so their counts can still change. All other rows of
    the result table are final.
    """
    run = Run(spark, data_dir, "open_window_state")
    run.drain(count_clicks(run.read("products"), run.output), close_windows=True)
    return read_count_state(spark, run.checkpoint)


def counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a result table from the whole archive, for an initial load or failure recovery.

    This uses the same transformation as the streaming job, but drops no late events. Rerunning it
    overwrites the table.
    """
    run = Run(spark, data_dir, "counts_backfill")
    return backfill(run.read("event_log"), run.read("products"), run.output).read()


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the archive, then continue streaming into the same table.

    The end of the archive overlaps the start of the topic. Events in both are deduplicated, and a
    window with events from both holds their combined count. No events are dropped as late.
    """
    run = Run(spark, data_dir, "backfill_then_stream")
    archive = run.read("event_log")
    products = run.read("products")
    backfill(archive, products, run.output)
    return run.drain(continue_backfill(archive, products, run.output))


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrections from the stored topic for late events that the streaming job dropped.

    There is one row for each key whose `live_count` is less than its `full_count`. The full counts
    are written in a form that can be merged into the result table.
    """
    run = Run(spark, data_dir, "late_event_corrections")
    corrections = write_corrections(find_undercounts(run.messages()), run.output)
    return corrections.withColumnRenamed("count", "full_count")


def counts_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming count, then merge the corrections for late events.

    The result is the same as if no event had been late, without the extra state that a longer
    watermark delay would require.
    """
    run = Run(spark, data_dir, "counts_after_corrections")
    products = run.read("products")
    run.replay(count_clicks(products, run.output))
    table = VersionedTable(spark, run.output)
    corrections = write_corrections(
        find_undercounts(run.messages()), run.path("corrections")
    )
    apply_corrections(table, corrections, products)
    return _cast_ids_to_int(table.read())
