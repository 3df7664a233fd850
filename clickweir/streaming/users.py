"""Per-user sessionization and burst detection over a stream of decoded events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.events import filter_complete_events
from clickweir.functions.clock import MICROSECOND, TimeRangeSet
from clickweir.operators.lookup import narrowed_to
from clickweir.schemas import WATERMARK_DELAY, PURCHASE, SLIDE, SESSION_GAP, WINDOW
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.event_time import (
    aggregate_windows,
    count_windows,
    watermark_and_deduplicate,
)
from clickweir.streaming.following import sync_new_versions
from clickweir.streaming.sinks import with_repartitioning
from clickweir.tables.log import Batch, joint_spans
from clickweir.tables.versioned import VersionedTable

BURST_EVENTS = 20


def _deduplicate_complete_events(events: DataFrame, limit: timedelta) -> DataFrame:
    return watermark_and_deduplicate(filter_complete_events(events), limit)


def track_sessions(
    spark: SparkSession,
    location: str,
    gap: timedelta = SESSION_GAP,
    limit: timedelta = WATERMARK_DELAY,
) -> Consumer:
    """Group each user's events into sessions that end after more than `gap` of inactivity.

    A session window would shuffle all of a crawler's events to one task, and could not emit a
    session until it closes. Instead, the stream keeps one aggregate per user and period of length
    `gap`, which can never span two sessions. After each batch, the affected users' aggregates are
    merged into the sessions at `location`, including open ones.

    That table has one row per period with the session's running totals, and hides rows whose
    session continues into a later period. A batch can therefore resume from the period before its
    earliest update without scanning a long session's history.
    """
    time_column = "window_start"
    table_options = {"key": ["user_id", time_column], "time_column": time_column}
    schema = (
        f"user_id bigint, {time_column} timestamp_ntz, session_start timestamp_ntz, "
        "session_end timestamp_ntz, event_count bigint, purchases bigint"
    )
    periods_table = VersionedTable.create(
        spark, f"{location}/periods", schema, **table_options
    )
    sessions_table = VersionedTable.create(
        spark,
        location,
        f"{schema}, goes_on boolean",
        hidden_if="goes_on",
        **table_options,
    )

    def aggregate_periods(events: DataFrame) -> DataFrame:
        aggregations = [
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("action") == PURCHASE).alias("purchases"),
        ]
        period_stats = aggregate_windows(
            _deduplicate_complete_events(events, limit), ["user_id"], aggregations, gap
        )
        return period_stats.drop("window_end")

    def recompute_sessions(updates: DataFrame, time_ranges: TimeRangeSet) -> DataFrame:
        start_us = time_ranges[0].first
        end_us = joint_spans(periods_table.log.head().folders)[-1].last
        lookback_range = TimeRangeSet([(start_us - gap // MICROSECOND, start_us - 1)])
        recent_periods = periods_table.read_during(TimeRangeSet([(start_us, end_us)]))
        periods = (
            sessions_table.read_during(lookback_range)
            .drop("goes_on")
            .unionByName(recent_periods)
        )
        return _merge_periods_into_sessions(
            narrowed_to(periods, updates, ["user_id"]), gap
        )

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        periods_table.merge(updates, batch)
        sync_new_versions(sessions_table, periods_table, recompute_sessions)

    return Consumer(
        aggregate_periods,
        with_repartitioning(process_batch),
        lambda: sessions_table.read().drop(time_column),
        "update",
    )


def _merge_periods_into_sessions(periods: DataFrame, gap: timedelta) -> DataFrame:
    """Assign periods to sessions and compute each session's running totals.

    The input has at most one row per user and period, regardless of event volume.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    user_window = Window.partitionBy("user_id").orderBy("window_start")
    session_window = Window.partitionBy("user_id", "session_start").orderBy(
        "window_start"
    )
    new_session_start = F.when(
        start <= F.lag(end).over(user_window) + gap, None
    ).otherwise(start)
    session_continues = (F.lead(start).over(user_window) <= end + gap).eqNullSafe(True)
    return (
        periods.withColumns(
            {"session_start": new_session_start, "goes_on": session_continues}
        )
        .withColumn("session_start", F.max(start).over(user_window))
        .withColumns(
            {
                name: F.sum(name).over(session_window)
                for name in ("event_count", "purchases")
            }
        )
    )


def flag_bursts(
    spark: SparkSession,
    location: str,
    threshold: int = BURST_EVENTS,
    limit: timedelta = WATERMARK_DELAY,
) -> Consumer:
    """Write users with at least `threshold` events in a sliding window to the `flags` table.

    A streaming aggregation cannot count distinct products exactly without collecting them. Instead,
    the job stores counts per user, product and five-minute step in the `steps` table, and after
    each batch recomputes the affected users' windows from that table.

    A window can only reach the threshold if one of its steps has at least
    `threshold / steps_per_window` events. Such steps are rare, so they are found first, and
    product-level rows are shuffled only for their windows.
    """
    steps_table = VersionedTable.create(
        spark,
        f"{location}/steps",
        "user_id bigint, product_id bigint, step_start timestamp_ntz, count bigint",
        key=["user_id", "product_id", "step_start"],
        time_column="step_start",
    )
    flags_table = VersionedTable.create(
        spark,
        f"{location}/flags",
        "user_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
        "event_count bigint, product_count bigint",
        key=["user_id", "window_start"],
    )
    step_start = F.col("step_start")
    window_start = F.col("window_start")
    overlap = WINDOW - SLIDE
    steps_per_window = WINDOW // SLIDE
    user_step_keys = ["user_id", "step_start"]

    def count_per_step(events: DataFrame) -> DataFrame:
        counts = count_windows(
            _deduplicate_complete_events(events, limit),
            ["user_id", "product_id"],
            SLIDE,
        )
        return counts.select(
            "user_id", "product_id", window_start.alias("step_start"), "count"
        )

    def explode_windows(df: DataFrame, start_ranges: TimeRangeSet) -> DataFrame:
        window_starts = F.explode(
            F.array(
                *[step_start - SLIDE * offset for offset in range(steps_per_window)]
            )
        )
        return df.withColumn("window_start", window_starts).filter(
            start_ranges.covers("window_start")
        )

    def detect_bursts(updates: DataFrame, time_ranges: TimeRangeSet) -> DataFrame:
        start_ranges = time_ranges.widened(before=overlap)
        step_counts = steps_table.read_during(start_ranges.widened(after=overlap))
        candidate_steps = (
            narrowed_to(step_counts, updates, ["user_id"])
            .groupBy(*user_step_keys)
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") * steps_per_window >= threshold)
        )
        return (
            narrowed_to(
                explode_windows(step_counts, start_ranges),
                explode_windows(candidate_steps, start_ranges),
                flags_table.key,
            )
            .groupBy("user_id", "window_start")
            .agg(
                F.sum("count").alias("event_count"),
                F.count_distinct("product_id").alias("product_count"),
            )
            .filter(F.col("event_count") >= threshold)
            .withColumn("window_end", window_start + WINDOW)
        )

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        steps_table.merge(updates, batch)
        sync_new_versions(flags_table, steps_table, detect_bursts)

    return Consumer(
        count_per_step,
        with_repartitioning(process_batch, by=user_step_keys),
        flags_table.read,
        mode="update",
    )
