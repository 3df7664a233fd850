"""Batch jobs over a stored copy of the topic."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.events import decode
from clickweir.functions.clock import QUARTER_HOUR, floor_time, period_index
from clickweir.functions.payload import parse_all_fields, decode_payload, json_type
from clickweir.operators.lookup import join_lookup, with_product_names
from clickweir.operators.sequence import bucket_rows, with_lead_structs
from clickweir.schemas import EVENT_COLUMNS, WATERMARK_DELAY, MESSAGE_ID, WINDOW
from clickweir.tables.versioned import VersionedTable
from clickweir.workspace import materialize


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first/last seen times per top-level field and JSON type."""
    fields = F.explode(parse_all_fields(decode_payload(F.col("msg_value")))).alias(
        "field_name", "value"
    )
    return (
        messages.select(fields, "broker_ts")
        .groupBy("field_name", json_type(F.col("value")).alias("value_kind"))
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field_name").isin(*EVENT_COLUMNS))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the timestamps of the adjacent messages."""
    with_next_df = with_lead_structs(
        messages.select("topic", *MESSAGE_ID, "broker_ts"),
        keys=["topic", "partition_no"],
        order=["msg_offset"],
        bucket=F.floor(F.col("msg_offset") / bucket_rows(messages.count())),
        columns=["msg_offset", "broker_ts"],
    )
    offset = F.col("msg_offset")
    next_offset = F.col("next_1.msg_offset")
    return with_next_df.filter(next_offset - 1 > offset).select(
        "topic",
        "partition_no",
        (offset + 1).alias("gap_start"),
        (next_offset - 1).alias("gap_end"),
        (next_offset - offset - 1).alias("missing"),
        F.col("broker_ts").alias("before_ts"),
        F.col("next_1.broker_ts").alias("after_ts"),
    )


def append_decoded(
    table: VersionedTable,
    messages: DataFrame,
    extra_fields: Mapping[str, str] | None = None,
) -> None:
    """Append decoded events. Extra fields evolve the schema without rewriting existing rows."""
    events = decode(messages, extra_fields=extra_fields)
    table.append(
        events.select(*MESSAGE_ID, *EVENT_COLUMNS, *(extra_fields or {})), widen=True
    )


def find_undercounts(
    messages: DataFrame,
    batch_interval: timedelta = QUARTER_HOUR,
    limit: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return live and full counts for groups that a streaming job undercounted due to late data.

    Assumes one micro-batch per `batch_interval` and a watermark delay of `limit`. The watermark
    only advances, so an event was counted if its first message arrived on time.
    """
    arrivals = materialize(
        decode(messages).select(
            *EVENT_COLUMNS, period_index("broker_ts", batch_interval).alias("period")
        )
    )
    # One row per batch. Each batch's watermark uses the max event time as of two batches earlier.
    lagged_window = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -2)
    max_event_time = F.date_trunc(
        "millisecond", F.max("latest").over(lagged_window)
    ).cast("timestamp_ntz")
    watermarks = (
        arrivals.groupBy("period")
        .agg(F.max("event_timestamp").alias("latest"))
        .select("period", (max_event_time - limit).alias("cutoff"))
    )
    event_time = F.col("event_timestamp")
    on_time = F.col("cutoff").isNull() | (event_time > F.col("cutoff"))
    window_start = floor_time(event_time, WINDOW)
    return (
        join_lookup(arrivals.filter(event_time.isNotNull()), watermarks, ["period"])
        .groupBy(*EVENT_COLUMNS)
        .agg(F.bool_or(on_time).alias("counted"))
        .groupBy(
            "user_id",
            "product_id",
            "action",
            window_start.alias("window_start"),
            (window_start + WINDOW).alias("window_end"),
        )
        .agg(
            F.count_if("counted").alias("live_count"), F.count("*").alias("full_count")
        )
        .filter(F.col("live_count") < F.col("full_count"))
    )


def write_corrections(undercounts: DataFrame, path: str) -> DataFrame:
    """Write the output of `find_undercounts` as a correction batch and read it back.

    The full count is stored as `count`, so the rows can be merged into the result table after
    dropping `live_count`, which is kept for auditing.
    """
    corrections = undercounts.withColumnRenamed("full_count", "count")
    corrections.write.parquet(path)
    return undercounts.sparkSession.read.schema(corrections.schema).parquet(path)


def apply_corrections(
    table: VersionedTable, corrections: DataFrame, products: DataFrame
) -> None:
    """Upsert stored corrections into the result table, adding product names for new keys."""
    table.merge(with_product_names(corrections.drop("live_count"), products))
