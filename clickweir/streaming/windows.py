"""Streaming jobs that aggregate products, actions and metrics in event-time windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.events import customer_events
from clickweir.operators.ranking import rank_rows, sort_descending
from clickweir.schemas import WATERMARK_DELAY, SLIDE, WINDOW
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.event_time import (
    aggregate_windows,
    count_windows,
    with_event_watermark,
)
from clickweir.streaming.sinks import (
    with_batch_cache,
    with_repartitioning,
    table_sink,
    build_file_consumer,
)
from clickweir.tables.log import Batch
from clickweir.tables.versioned import VersionedTable

RANKING_WATERMARK_DELAY = timedelta(minutes=5)

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_BITS = 14

_WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz"
_PRODUCT_COUNT_SCHEMA = f"product_id int, action string, {_WINDOW_SCHEMA}, count bigint"


def _create_window_table(
    spark: SparkSession, location: str, schema: str, *keys: str
) -> VersionedTable:
    time_column = "window_start"
    return VersionedTable.create(
        spark, location, schema, key=[*keys, time_column], time_column=time_column
    )


def product_counts(
    messages: DataFrame, limit: timedelta, slide: timedelta = WINDOW
) -> DataFrame:
    """Count customer messages per product, action and window, with watermark delay `limit`."""
    events = with_event_watermark(customer_events(messages), limit)
    return count_windows(events, ["product_id", "action"], WINDOW, slide)


def rank_sliding_windows(
    spark: SparkSession, location: str, limit: timedelta = WATERMARK_DELAY
) -> Consumer:
    """Rank by count, then product ID, in ten-minute windows that slide every five minutes."""
    return _build_ranking_consumer(
        spark, location, limit, SLIDE, ["count", "product_id"]
    )


def rank_tumbling_windows(
    spark: SparkSession, location: str, limit: timedelta = RANKING_WATERMARK_DELAY
) -> Consumer:
    """Rank by count in ten-minute tumbling windows, accepting late events until a window closes."""
    return _build_ranking_consumer(spark, location, limit, WINDOW, ["count"])


def _build_ranking_consumer(
    spark: SparkSession,
    location: str,
    limit: timedelta,
    slide: timedelta,
    order_by: Sequence[str],
) -> Consumer:
    """Build a consumer that commits each batch's updated counts as one version, sorted descending."""
    table = _create_window_table(
        spark, location, _PRODUCT_COUNT_SCHEMA, "product_id", "action"
    )

    def write_batch(updates: DataFrame, batch: Batch) -> None:
        table_sink(table)(sort_descending(updates, order_by), batch)

    return Consumer(
        lambda messages: product_counts(messages, limit, slide),
        with_batch_cache(write_batch),
        lambda: rank_rows(table.read(), order_by, "ranking"),
        mode="update",
    )


def append_closed_windows(
    spark: SparkSession, location: str, limit: timedelta = WATERMARK_DELAY
) -> Consumer:
    """Append each product count when its window closes. Open windows stay in checkpointed state."""
    return build_file_consumer(
        spark,
        lambda messages: product_counts(messages, limit),
        location,
        _PRODUCT_COUNT_SCHEMA,
    )


def estimate_unique_users(
    spark: SparkSession, location: str, limit: timedelta = WATERMARK_DELAY
) -> Consumer:
    """Estimate distinct users per action and window, keeping one fixed-size HLL sketch per group."""
    schema = f"action string, {_WINDOW_SCHEMA}, messages bigint, approx_users bigint"
    table = _create_window_table(spark, location, schema, "action")

    def compute_estimates(messages: DataFrame) -> DataFrame:
        approx_users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
        aggregations = [
            F.count("*").alias("messages"),
            approx_users.alias("approx_users"),
        ]
        events = with_event_watermark(customer_events(messages), limit)
        return aggregate_windows(events, ["action"], aggregations)

    return Consumer(
        compute_estimates,
        with_repartitioning(table_sink(table)),
        table.read,
        mode="update",
    )


def summarize_values(
    spark: SparkSession, location: str, limit: timedelta = WATERMARK_DELAY
) -> Consumer:
    """Compute the sum, mean, min and max of finite `value`s per `event_type` and `ts` window."""
    schema = (
        f"event_type string, {_WINDOW_SCHEMA}, event_count bigint, value_count bigint, "
        "value_sum double, value_mean double, value_min double, value_max double"
    )
    table = _create_window_table(spark, location, schema, "event_type")

    def compute_statistics(df: DataFrame) -> DataFrame:
        # Spark orders NaN above infinity, so this one comparison excludes both.
        finite_value = F.when(F.abs("value") < float("inf"), F.col("value"))
        aggregations = [
            F.count("*").alias("event_count"),
            F.count(finite_value).alias("value_count"),
            F.sum(finite_value).alias("value_sum"),
            F.avg(finite_value).alias("value_mean"),
            F.min(finite_value).alias("value_min"),
            F.max(finite_value).alias("value_max"),
        ]
        events = with_event_watermark(
            df.withColumnRenamed("ts", "event_timestamp"), limit
        )
        return aggregate_windows(events, ["event_type"], aggregations)

    return Consumer(
        compute_statistics,
        with_repartitioning(table_sink(table)),
        table.read,
        mode="update",
    )
