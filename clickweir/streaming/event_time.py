"""Watermarking, deduplication and windowing for both streaming and batch queries."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.clock import (
    to_instant,
    format_interval,
    period_index,
    timestamp_literal,
)
from clickweir.schemas import EVENT_COLUMNS, WINDOW

WATERMARK_COLUMN = "event_clock"
FLOOD_GUARD_SETTING = "spark.clickweir.floodGuard"

_MIN_WATERMARK_TIME = datetime(1970, 1, 1, microsecond=1)


def with_event_watermark(events: DataFrame, limit: timedelta) -> DataFrame:
    """Drop events with a null timestamp and set a watermark for late data and state eviction.

    An event in micro-batch n is late if it is at least `limit` older than the latest event in
    batches up to n-2. In a batch query, no event is late.

    Spark's watermark starts at the Unix epoch and would drop timestamps at or before it, even in
    the first batch. It is therefore set on an extra column, `event_clock`, clamped to be later.
    """
    clamped_time = to_instant(
        F.greatest("event_timestamp", timestamp_literal(_MIN_WATERMARK_TIME))
    )
    timestamped_df = events.filter(F.col("event_timestamp").isNotNull()).withColumn(
        WATERMARK_COLUMN, clamped_time
    )
    return timestamped_df.withWatermark(WATERMARK_COLUMN, format_interval(limit))


def fewer_copies(events: DataFrame) -> DataFrame:
    """Deduplicate a stream within each Arrow record batch, without a shuffle.

    Spark applies map-side deduplication in batch queries, but not in streaming ones. Without it,
    a producer stuck resending one event would skew all its messages onto a single task.

    This does not change results, but it hides duplicates from Spark's late-row count. Disable it
    with FLOOD_GUARD_SETTING when that count must be exact.
    """
    is_enabled = events.sparkSession.conf.get(FLOOD_GUARD_SETTING, "true") == "true"
    if not (events.isStreaming and is_enabled):
        return events

    def deduplicate_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return events.mapInArrow(deduplicate_record_batches, events.schema)


def drop_duplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events. Apply `with_event_watermark` first."""
    return events.dropDuplicates([*EVENT_COLUMNS, WATERMARK_COLUMN])


def watermark_and_deduplicate(events: DataFrame, limit: timedelta) -> DataFrame:
    """Drop late and duplicate events. Each event stays in state until the watermark passes it."""
    return drop_duplicate_events(
        with_event_watermark(fewer_copies(events.select(*EVENT_COLUMNS)), limit)
    )


def aggregate_windows(
    events: DataFrame,
    keys: Sequence[str],
    aggregations: Sequence[Column],
    duration: timedelta = WINDOW,
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate by key and [`window_start`, `window_end`). Apply `with_event_watermark` first."""
    slide = slide or duration
    window = F.window(
        WATERMARK_COLUMN, format_interval(duration), format_interval(slide)
    )
    # Shifts the windows of clamped pre-1970 timestamps back to their true bounds; otherwise zero.
    slide_offset = F.least(period_index("event_timestamp", slide), F.lit(0))
    groups = events.withColumn("slides_back", slide_offset).groupBy(
        *keys, window, "slides_back"
    )
    return with_window_bounds(groups.agg(*aggregations), slide)


def with_window_bounds(
    aggregated_df: DataFrame, slide: timedelta = WINDOW
) -> DataFrame:
    """Convert the grouping columns of `aggregate_windows` to `window_start` and `window_end`."""
    shift = F.col("slides_back") * F.lit(slide)
    bounds = {
        f"window_{bound}": F.col(f"window.{bound}").cast("timestamp_ntz") + shift
        for bound in ("start", "end")
    }
    return aggregated_df.withColumns(bounds).drop("window", "slides_back")


def count_windows(
    events: DataFrame,
    keys: Sequence[str],
    duration: timedelta = WINDOW,
    slide: timedelta | None = None,
) -> DataFrame:
    return aggregate_windows(
        events, keys, [F.count("*").alias("count")], duration, slide
    )
