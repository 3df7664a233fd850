"""Streaming jobs for per-batch counts and running totals, without event-time windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.events import clocked_events, customer_events, decode, is_customer
from clickweir.functions.clock import DAY, HOUR, TimeRangeSet, floor_time, period_index
from clickweir.schemas import ADD_TO_CART, COUNT_KEY, PURCHASE, VIEW
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.following import sync_new_versions
from clickweir.streaming.sinks import table_sink, with_batch_no
from clickweir.tables.log import Batch
from clickweir.tables.versioned import VersionedTable


def _action_totals() -> list[Column]:
    actions = {"views": VIEW, "carts": ADD_TO_CART, "purchases": PURCHASE}
    counts = [
        F.count_if(F.col("action") == action.upper()).alias(name)
        for name, action in actions.items()
    ]
    return [*counts, F.count("*").alias("total")]


def count_actions_per_batch(spark: SparkSession, location: str) -> Consumer:
    """Append each batch's view, cart and purchase counts, computed in a single pass."""
    schema = (
        "batch_no bigint, views bigint, carts bigint, purchases bigint, total bigint"
    )
    report_table = VersionedTable.create(spark, location, schema)

    def append_action_counts(events: DataFrame, batch: Batch) -> None:
        with_batch_no(table_sink(report_table))(events.agg(*_action_totals()), batch)

    return Consumer(customer_events, append_action_counts, report_table.read)


def log_batch_sizes(spark: SparkSession, location: str) -> Consumer:
    """Log the customer event count of each batch. Each new consumer gets the next run number."""
    log_table = VersionedTable.create(
        spark, location, "batch_no bigint, run_no int, row_count bigint"
    )
    run_no = (log_table.read().agg(F.max("run_no")).first()[0] or 0) + 1

    def append_batch_size(events: DataFrame, batch: Batch) -> None:
        batch_stats = events.agg(
            F.lit(run_no).alias("run_no"), F.count("*").alias("row_count")
        )
        with_batch_no(table_sink(log_table))(batch_stats, batch)

    return Consumer(customer_events, append_batch_size, log_table.read)


def log_partition_progress(spark: SparkSession, location: str) -> Consumer:
    """Log message counts and offsets per batch and partition. The result aggregates by partition."""
    log_table = VersionedTable.create(
        spark,
        location,
        "batch_no bigint, partition_no int, messages bigint, kept bigint, "
        "first_offset bigint, last_offset bigint",
    )

    def append_partition_stats(messages: DataFrame, batch: Batch) -> None:
        partition_stats = messages.groupBy("partition_no").agg(
            F.count("*").alias("messages"),
            F.count_if(is_customer()).alias("kept"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        with_batch_no(table_sink(log_table))(partition_stats, batch)

    def summarize_partitions() -> DataFrame:
        return (
            log_table.read()
            .groupBy("partition_no")
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("kept").alias("kept"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                F.count("*").alias("batches"),
            )
        )

    return Consumer(
        lambda messages: decode(messages).select(
            "partition_no", "msg_offset", "user_id"
        ),
        append_partition_stats,
        summarize_partitions,
    )


def _minute_counts(messages: DataFrame) -> DataFrame:
    return clocked_events(messages).groupBy("minute").count()


def emit_changed_minute_counts(spark: SparkSession, location: str) -> Consumer:
    """Maintain running counts per minute of the hour, appending those updated by each batch."""
    table = VersionedTable.create(
        spark, location, "batch_no bigint, minute int, count bigint"
    )
    sink = with_batch_no(table_sink(table))
    return Consumer(_minute_counts, sink, table.read, mode="update", small_state=True)


def publish_minute_counts(spark: SparkSession, location: str) -> Consumer:
    """Maintain running counts per minute of the hour, overwriting the table after each batch."""
    table = VersionedTable.create(spark, location, "minute int, count bigint")
    return Consumer(
        _minute_counts, table.replace, table.read, mode="complete", small_state=True
    )


def total_per_user(spark: SparkSession, location: str) -> Consumer:
    """Maintain per-user totals in a queryable table instead of Spark's state store.

    Each batch is aggregated by user and added to the stored totals by the table's merge rules.
    """
    sum_columns = ("views", "carts", "purchases", "total")
    totals_table = VersionedTable.create(
        spark,
        location,
        "user_id int, views bigint, carts bigint, purchases bigint, total bigint, "
        "first_event timestamp_ntz, last_event timestamp_ntz",
        key=["user_id"],
        rules={
            **dict.fromkeys(sum_columns, "sum"),
            "first_event": "min",
            "last_event": "max",
        },
    )

    def merge_user_totals(events: DataFrame, batch: Batch) -> None:
        user_totals = events.groupBy("user_id").agg(
            *_action_totals(),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
        table_sink(totals_table)(user_totals, batch)

    return Consumer(customer_events, merge_user_totals, totals_table.read)


def total_per_hour(initial_counts: DataFrame, location: str) -> Consumer:
    """Maintain hourly totals per action from a stream of count updates.

    An update is a key's new total rather than a delta, so updates are not additive. The job upserts
    each key's latest count into `counts`, and after each batch recomputes the affected hours in
    `totals`. Both tables are seeded from `initial_counts`, partitioned by day so that a batch can
    skip unaffected days.
    """
    spark = initial_counts.sparkSession
    counts_table = VersionedTable.create(
        spark,
        f"{location}/counts",
        "user_id bigint, product_id bigint, action string, window_start timestamp_ntz, "
        "count bigint",
        key=COUNT_KEY,
        time_column="window_start",
    )
    totals_table = VersionedTable.create(
        spark,
        f"{location}/totals",
        "hour_start timestamp_ntz, action string, key_count bigint, event_count bigint",
        key=["hour_start", "action"],
        time_column="hour_start",
    )

    def compute_hourly_totals(
        _updates: DataFrame, time_ranges: TimeRangeSet
    ) -> DataFrame:
        return (
            counts_table.read_during(time_ranges.in_whole(HOUR))
            .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "action")
            .agg(F.count("*").alias("key_count"), F.sum("count").alias("event_count"))
        )

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        latest_count = F.max_by("count", "batch_id").alias("count")
        counts_table.merge(updates.groupBy(*COUNT_KEY).agg(latest_count), batch)
        sync_new_versions(totals_table, counts_table, compute_hourly_totals)

    if counts_table.version < 0:
        seed_counts = initial_counts.groupBy(*COUNT_KEY).agg(
            F.max("count").alias("count")
        )
        seed_counts = seed_counts.orderBy(*reversed(COUNT_KEY))
        counts_table.publish(
            "merge",
            counts_table.stage(seed_counts, part=period_index("window_start", DAY)),
        )
    sync_new_versions(totals_table, counts_table, compute_hourly_totals)
    return Consumer(
        lambda df: df.select("batch_id", *COUNT_KEY, "count"),
        process_batch,
        totals_table.read,
    )
