"""The main job: aggregate click messages into ten-minute counts per user, product and action."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickweir.events import timed_events
from clickweir.functions.clock import TimeRangeSet, period_index
from clickweir.operators.lookup import narrowed_to, with_product_names
from clickweir.schemas import EVENT_COLUMNS, WATERMARK_DELAY, WINDOW, event_schema
from clickweir.sizing import scaled_parallelism
from clickweir.sources.time_index import TimeIndex
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.event_time import (
    count_windows,
    watermark_and_deduplicate,
    with_window_bounds,
)
from clickweir.streaming.following import sync_new_versions, last_synced_version
from clickweir.streaming.sinks import with_batch_cache, with_repartitioning, table_sink
from clickweir.tables.catalog import merge_named_table
from clickweir.tables.log import Batch, joint_spans
from clickweir.tables.results import result_table
from clickweir.tables.versioned import VersionedTable

_GROUP_KEYS = ("user_id", "product_id", "action")


def count_events(events: DataFrame, limit: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Count distinct events per user, product, action and window, including null keys."""
    return count_windows(watermark_and_deduplicate(events, limit), _GROUP_KEYS)


def named_counts(
    messages: DataFrame, products: DataFrame, limit: timedelta
) -> DataFrame:
    """Compute windowed counts with product names from batch or streaming messages."""
    return with_product_names(count_events(timed_events(messages), limit), products)


def count_clicks(
    products: DataFrame,
    location: str,
    limit: timedelta = WATERMARK_DELAY,
    name: str | None = None,
) -> Consumer:
    """Upsert click counts into the result table at `location`, creating it if needed.

    Each batch emits the new totals of its updated keys, which are merged as one version. The
    watermark delay `limit` bounds the state: older events are dropped and their windows evicted.
    If `name` is given, each committed batch can be queried through a SQL view with that name.
    """
    table = result_table(products.sparkSession, location, name)
    transform = partial(named_counts, products=products, limit=limit)
    return Consumer(
        transform, with_repartitioning(table_sink(table)), table.read, mode="update"
    )


def count_clicks_into_catalog(
    products: DataFrame, name: str, limit: timedelta = WATERMARK_DELAY
) -> Consumer:
    """Like `count_clicks`, but upsert into an existing catalog table that supports MERGE INTO."""
    transform = partial(named_counts, products=products, limit=limit)
    sink = with_batch_cache(lambda updates, _batch: merge_named_table(updates, name))
    return Consumer(
        transform, sink, lambda: products.sparkSession.table(name), mode="update"
    )


def read_count_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the counts for open windows from the state store of a `count_clicks` job."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    count_operator = operators.filter("operatorName = 'stateStoreSave'").first()
    if count_operator is None:
        raise LookupError(f"{checkpoint} holds no counts")
    state = spark.read.format("statestore").load(
        checkpoint, operatorId=count_operator.operatorId
    )
    counts = with_window_bounds(state.select("key.*", "value.count"))
    return counts.select(*_GROUP_KEYS, "window_start", "window_end", "count")


def backfill(archive: DataFrame, products: DataFrame, location: str) -> VersionedTable:
    """Overwrite the result table with counts of archived events in a single batch run.

    Parallelism scales with the archive's row count, overriding the session's shuffle partitions.
    """
    table = result_table(archive.sparkSession, location)
    with scaled_parallelism(archive.sparkSession, archive.count()):
        table.replace(with_product_names(count_events(archive), products))
    return table


def continue_backfill(
    archive: DataFrame, products: DataFrame, location: str
) -> Consumer:
    """Add streaming events to a backfilled result table without double counting.

    Late events are never dropped, so Spark's state would be unbounded. Instead, streaming events
    are stored in a table alongside the counts. Each batch recounts its affected keys from that
    table and the archive, scanning only the files that cover the batch's hours.
    """
    spark = archive.sparkSession
    time_column = "event_timestamp"
    counts_table = result_table(spark, location)
    events_table = VersionedTable.create(
        spark,
        f"{location}/streamed_events",
        event_schema("bigint"),
        time_column=time_column,
    )
    archive_index = TimeIndex(archive, time_column)

    def read_window_events(time_ranges: TimeRangeSet) -> DataFrame:
        window_ranges = time_ranges.in_whole(WINDOW)
        archived_events = archive_index.read_during(window_ranges).select(
            *EVENT_COLUMNS
        )
        return archived_events.union(events_table.read_during(window_ranges))

    def recompute_counts(new_events: DataFrame, time_ranges: TimeRangeSet) -> DataFrame:
        affected_events = narrowed_to(
            read_window_events(time_ranges),
            new_events,
            [*_GROUP_KEYS, period_index(time_column, WINDOW)],
        )
        return with_product_names(count_events(affected_events), products)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        table_sink(events_table)(events, batch)
        unsynced_folders = events_table.log.added(
            range(last_synced_version(counts_table) + 1, events_table.version + 1)
        )
        with scaled_parallelism(
            spark, read_window_events(joint_spans(unsynced_folders)).count()
        ):
            sync_new_versions(counts_table, events_table, recompute_counts)

    return Consumer(timed_events, process_batch, counts_table.read)
