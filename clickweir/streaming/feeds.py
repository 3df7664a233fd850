"""Streaming jobs that emit one row per message or event."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.events import (
    clocked_events,
    customer_events,
    decode,
    timed_events,
    traced_events,
)
from clickweir.files import Location, ManagedFolder
from clickweir.functions.clock import timestamp_literal
from clickweir.functions.names import name_based_uuid
from clickweir.functions.payload import encode_event
from clickweir.operators.lookup import join_lookup, with_product_names
from clickweir.schemas import (
    ACTIONS,
    EVENT_COLUMNS,
    WATERMARK_DELAY,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    PURCHASE,
    EVENT_WITH_OFFSET_SCHEMA,
    event_schema,
)
from clickweir.sources.kafka import KafkaTopic, as_records
from clickweir.sources.stored import read_files
from clickweir.streaming.consumer import Consumer, FormatSink
from clickweir.streaming.event_time import watermark_and_deduplicate
from clickweir.streaming.sinks import (
    BatchFolders,
    with_batch_cache,
    with_repartitioning,
    table_sink,
    build_file_consumer,
    with_batch_no,
)
from clickweir.tables.log import Batch
from clickweir.tables.versioned import VersionedTable

EVENT_WITH_TIME_PARTS_SCHEMA = f"{EVENT_WITH_OFFSET_SCHEMA}, minute int, second int"


def transform_events(spark: SparkSession, location: str) -> Consumer:
    """Decode messages, filter out the test account, uppercase the action and add time parts."""
    return build_file_consumer(
        spark, clocked_events, location, EVENT_WITH_TIME_PARTS_SCHEMA
    )


def enrich_events(products: DataFrame, location: str) -> Consumer:
    """Add product names to the transformed events. Unmatched events are kept with a null name."""

    def enrich(messages: DataFrame) -> DataFrame:
        return with_product_names(clocked_events(messages), products)

    schema = f"{EVENT_WITH_TIME_PARTS_SCHEMA}, product_name string"
    return build_file_consumer(products.sparkSession, enrich, location, schema)


def keep_catalogued_events(products: DataFrame, location: str) -> Consumer:
    """Keep only events whose product is in the catalogue, and add the product name."""

    def join_products(messages: DataFrame) -> DataFrame:
        return with_product_names(customer_events(messages), products, "inner")

    schema = f"{EVENT_WITH_OFFSET_SCHEMA}, product_name string"
    return build_file_consumer(products.sparkSession, join_products, location, schema)


def ingest_events(spark: SparkSession, location: str) -> Consumer:
    """Append the transformed events to a versioned table, one version per batch.

    The job commits no other versions. Compaction runs separately and preserves each row's batch
    number.
    """
    table = VersionedTable.create(spark, location, EVENT_WITH_TIME_PARTS_SCHEMA)
    return Consumer(clocked_events, table_sink(table), table.read)


def archive_messages(spark: SparkSession, location: str) -> Consumer:
    """Write each message's event to plain files exactly once, even if it is malformed."""
    archive = BatchFolders(spark, location, EVENT_WITH_OFFSET_SCHEMA)
    return Consumer(
        traced_events,
        archive.append,
        lambda: archive.read().select(*MESSAGE_ID, "batch_no", *EVENT_COLUMNS),
    )


def deduplicate_events(
    spark: SparkSession, location: str, limit: timedelta = WATERMARK_DELAY
) -> Consumer:
    """Deduplicate events, recording the batch each first appeared in. `limit` bounds the state."""
    table = VersionedTable.create(spark, location, f"{event_schema()}, batch_no bigint")

    def deduplicate(messages: DataFrame) -> DataFrame:
        return watermark_and_deduplicate(timed_events(messages), limit).select(
            *EVENT_COLUMNS
        )

    return Consumer(
        deduplicate, with_repartitioning(with_batch_no(table_sink(table))), table.read
    )


def announce_new_actions(spark: SparkSession, location: str) -> Consumer:
    """Emit one event per action, in the first batch that contains that action.

    Deduplicating by action would shuffle every view event to a single task. Instead, a partial
    aggregation picks one event per action before the shuffle, and the output table tracks which
    actions have been seen across batches and restarts.
    """
    schema = "action string, batch_no bigint, user_id int, product_id int, event_timestamp timestamp_ntz"
    table = VersionedTable.create(spark, location, schema)
    # `first` keeps nulls, so all three values come from the same row.
    first_values = [
        F.first(name).alias(name) for name in EVENT_COLUMNS if name != "action"
    ]

    def write_new_actions(events: DataFrame, batch: Batch) -> None:
        seen_df = table.read().select(F.col("action").alias("seen"))
        first_events = events.groupBy("action").agg(*first_values)
        new_df = first_events.join(
            seen_df, F.col("action").eqNullSafe(F.col("seen")), "left_anti"
        )
        with_batch_no(table_sink(table))(new_df, batch)

    return Consumer(customer_events, write_new_actions, table.read)


def rejection_reason() -> Column:
    """Return the first validation rule that a decoded message fails, or null if it is valid."""

    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    return (
        F.when(is_false_or_null(F.octet_length("msg_value") > 0), "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(is_false_or_null(F.col("user_id") >= 1), "bad_user_id")
        .when(is_false_or_null(F.col("product_id") >= 1), "bad_product_id")
        .when(is_false_or_null(F.col("action").isin(*ACTIONS)), "bad_action")
        .when(F.col("event_timestamp").isNull(), "bad_event_time")
    )


def quarantine_messages(spark: SparkSession, location: str) -> Consumer:
    """Write valid events to `accepted`, and invalid messages with raw payloads to `quarantine`."""
    accepted = VersionedTable.create(
        spark, f"{location}/accepted", EVENT_WITH_OFFSET_SCHEMA
    )
    quarantine = VersionedTable.create(
        spark,
        f"{location}/quarantine",
        "partition_no int, msg_offset bigint, reason string, msg_value binary",
    )
    is_rejected = F.col("reason").isNotNull()

    def validate(messages: DataFrame) -> DataFrame:
        raw_payload = F.when(is_rejected, F.col("msg_value")).alias("msg_value")
        validated_df = decode(messages).withColumn("reason", rejection_reason())
        return validated_df.select(*MESSAGE_ID, *EVENT_COLUMNS, "reason", raw_payload)

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        table_sink(accepted)(
            batch_df.filter(~is_rejected).select(*MESSAGE_ID, *EVENT_COLUMNS), batch
        )
        with_repartitioning(table_sink(quarantine))(
            batch_df.filter(is_rejected).drop(*EVENT_COLUMNS), batch
        )

    return Consumer(validate, with_batch_cache(route_batch), quarantine.read)


def fan_out(spark: SparkSession, location: str) -> Consumer:
    """Write to the `events`, `purchases` and `counts` tables from a single read of each batch.

    Each table tracks its last committed batch, so if the job stops between writes, the replay
    writes only what is missing. The result holds message counts per table and action.
    """
    events = VersionedTable.create(
        spark, f"{location}/events", EVENT_WITH_OFFSET_SCHEMA
    )
    purchases = VersionedTable.create(
        spark, f"{location}/purchases", EVENT_WITH_OFFSET_SCHEMA
    )
    counts = VersionedTable.create(
        spark, f"{location}/counts", "batch_no bigint, action string, count bigint"
    )

    def write_all(batch_df: DataFrame, batch: Batch) -> None:
        table_sink(events)(batch_df, batch)
        table_sink(purchases)(
            batch_df.filter(F.col("action") == PURCHASE.upper()), batch
        )
        with_batch_no(table_sink(counts))(batch_df.groupBy("action").count(), batch)

    def count_by_action(
        sink_name: str, table: VersionedTable, messages: Column
    ) -> DataFrame:
        action_counts = table.read().groupBy("action").agg(messages.alias("messages"))
        return action_counts.select(
            F.lit(sink_name).alias("sink"), "action", "messages"
        )

    def read_sink_counts() -> DataFrame:
        return (
            count_by_action("events", events, F.count("*"))
            .union(count_by_action("purchases", purchases, F.count("*")))
            .union(count_by_action("counts", counts, F.sum("count")))
        )

    return Consumer(customer_events, with_batch_cache(write_all), read_sink_counts)


def outgoing_messages(messages: DataFrame) -> DataFrame:
    """Serialize customer events as strict JSON, with keys that are stable across resends."""
    key = name_based_uuid(*MESSAGE_ID).alias("out_key")
    return customer_events(messages).select(
        *MESSAGE_ID, key, encode_event().alias("out_value")
    )


def republish_events(spark: SparkSession, target: KafkaTopic | str) -> Consumer:
    """Publish customer events to a downstream topic, or to a directory used in its place."""
    if isinstance(target, KafkaTopic):
        return Consumer(
            lambda messages: as_records(
                outgoing_messages(messages), "out_key", "out_value"
            ),
            FormatSink("kafka", target.writer_options()),
        )
    schema = "partition_no int, msg_offset bigint, out_key string, out_value string"
    return build_file_consumer(spark, outgoing_messages, target, schema)


def forward_messages(spark: SparkSession, target: KafkaTopic | str) -> Consumer:
    """Forward messages unchanged to a topic, or to a directory used in its place."""
    if isinstance(target, KafkaTopic):
        return Consumer(as_records, FormatSink("kafka", target.writer_options()))
    return build_file_consumer(spark, lambda messages: messages, target, MESSAGE_SCHEMA)


def attach_consumer(
    backlog: DataFrame,
    location: str,
    checkpoint: str,
    start: str = "latest",
    attached_at: datetime | None = None,
) -> Consumer:
    """Decode a stored topic, starting from its `earliest` or `latest` offsets.

    A partition's latest offset is its highest offset in `backlog` with a broker timestamp before
    `attached_at` (default: no cutoff). Starting offsets are saved in the checkpoint when the
    consumer first attaches; after that, `start` has no effect, as with Kafka.
    """
    if start not in ("latest", "earliest"):
        raise ValueError(f"start must be 'latest' or 'earliest', not {start!r}")
    spark = backlog.sparkSession
    pointer_file = Location(spark, checkpoint) / "start_positions"
    if not pointer_file.exists():
        skipped_df = backlog.filter(F.lit(start == "latest"))
        if attached_at:
            skipped_df = skipped_df.filter(
                F.col("broker_ts") < timestamp_literal(attached_at)
            )
        output_dir = ManagedFolder(pointer_file.parent, "start_positions-")
        max_offsets = skipped_df.groupBy("partition_no").agg(
            F.max("msg_offset").alias("last_skipped")
        )
        max_offsets.write.parquet(output_dir.path)
        pointer_file.publish_text(output_dir.name)
    offsets_dir = pointer_file.parent / pointer_file.read_text()
    offsets_df = read_files(
        spark, offsets_dir.path, "partition_no int, last_skipped bigint"
    )

    def decode_new_messages(messages: DataFrame) -> DataFrame:
        is_new = F.col("last_skipped").isNull() | (
            F.col("msg_offset") > F.col("last_skipped")
        )
        new_messages = join_lookup(messages, offsets_df, ["partition_no"]).filter(
            is_new
        )
        return decode(new_messages).select(*MESSAGE_ID, "broker_ts", *EVENT_COLUMNS)

    schema = f"partition_no int, msg_offset bigint, broker_ts timestamp_ntz, {event_schema()}"
    return build_file_consumer(spark, decode_new_messages, location, schema)
