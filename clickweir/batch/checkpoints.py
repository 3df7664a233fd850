"""Parse the checkpoint directories of the topic's consumers into DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.operators.lookup import join_lookup
from clickweir.operators.sequence import bucket_rows, with_running_totals
from clickweir.workspace import materialize

LOG_FILE_PATTERN = r"\Acheckpoints/([^/]+)/(offsets|commits)/(0|[1-9][0-9]{0,17})\z"

_BATCH_KEY = ["checkpoint_name", "batch_id"]
_PARTITION_KEY = ["topic", "partition_no"]
_CONTENT_SCHEMA = (
    "header struct<batchTimestampMs: bigint, batchWatermarkMs: bigint>, "
    "offsets map<string, map<string, bigint>>, whole boolean, damaged string"
)


def parse_planned_batches(files: DataFrame) -> DataFrame:
    """Return one row per offset log file, with its batch key, `committed` and `readable` flags.

    `content` holds the parsed file, or null if it is unreadable.
    """
    checkpoint_name, log_type, batch_id = (
        F.regexp_extract("file_path", LOG_FILE_PATTERN, n) for n in (1, 2, 3)
    )
    logs = files.filter(F.col("file_path").rlike(LOG_FILE_PATTERN)).select(
        checkpoint_name.alias("checkpoint_name"),
        batch_id.try_cast("bigint").alias("batch_id"),
        F.when(log_type == "offsets", F.col("file_text")).alias("text"),
        (log_type == "commits").alias("committed"),
    )
    batches = (
        logs.groupBy(*_BATCH_KEY)
        .agg(F.max("text").alias("text"), F.bool_or("committed").alias("committed"))
        .filter(F.col("text").isNotNull())
        .select(
            *_BATCH_KEY,
            "committed",
            F.explode(F.array(_parse_offset_log(F.col("text")))).alias("content"),
        )
    )
    content = F.col("content")
    is_readable = F.coalesce(_is_complete(content), F.lit(False))
    return batches.withColumns(
        {"readable": is_readable, "content": F.when(is_readable, content)}
    )


def _parse_offset_log(text: Column) -> Column:
    """Parse both JSON lines as one object, so trailing text after either is detected."""
    lines = F.split(text, "\n")
    document = F.format_string(
        '{"header": %s, "offsets": %s, "whole": true}', F.get(lines, 1), F.get(lines, 2)
    )
    v1_document = F.when((F.size(lines) == 3) & (F.get(lines, 0) == "v1"), document)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(
        v1_document,
        _CONTENT_SCHEMA,
        {**strict_options, "columnNameOfCorruptRecord": "damaged"},
    )


def _is_complete(content: Column) -> Column:
    def is_valid_offset_entry(entry: Column) -> Column:
        return entry["key"].try_cast("int").isNotNull() & entry["value"].isNotNull()

    return (
        content["whole"]
        & content["damaged"].isNull()
        & content["header"]["batchTimestampMs"].isNotNull()
        & content["header"]["batchWatermarkMs"].isNotNull()
        & F.forall(
            F.map_values(content["offsets"]),
            lambda partitions: F.forall(
                F.map_entries(partitions), is_valid_offset_entry
            ),
        )
    )


def build_batch_log(files: DataFrame) -> DataFrame:
    """Return each planned batch's timestamp, watermark, input offset count and commit status."""

    def header_timestamp(field: str) -> Column:
        millis = F.nullif(F.col(f"content.header.{field}"), F.lit(0))
        return F.timestamp_millis(millis).cast("timestamp_ntz")

    def sum_map_values(map_col: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            F.map_values(map_col), zero, lambda acc, x: acc + F.coalesce(x, zero)
        )

    def offset_delta(_topic: Column, current: Column, previous: Column) -> Column:
        return sum_map_values(
            F.map_zip_with(
                current, previous, lambda _partition, end, start: end - start
            )
        )

    batches = materialize(parse_planned_batches(files))
    previous_batches = batches.select(
        "checkpoint_name",
        (F.col("batch_id") + 1).alias("batch_id"),
        F.col("content.offsets").alias("earlier_offsets"),
    )
    return batches.join(previous_batches, _BATCH_KEY, "left").select(
        *_BATCH_KEY,
        "committed",
        "readable",
        header_timestamp("batchTimestampMs").alias("batch_time"),
        header_timestamp("batchWatermarkMs").alias("watermark"),
        sum_map_values(
            F.map_zip_with("content.offsets", "earlier_offsets", offset_delta)
        ).alias("input_offsets"),
    )


def get_resume_offsets(files: DataFrame) -> DataFrame:
    """Return per-partition resume offsets from each checkpoint's last committed, readable batch."""
    return (
        parse_planned_batches(files)
        .filter(F.col("committed") & F.col("readable"))
        .groupBy("checkpoint_name")
        .agg(
            F.max("batch_id").alias("batch_id"),
            F.max_by("content.offsets", "batch_id").alias("offsets"),
        )
        .select(*_BATCH_KEY, F.explode("offsets").alias("topic", "partitions"))
        .select(
            *_BATCH_KEY,
            "topic",
            F.explode("partitions").alias("partition_no", "resume_offset"),
        )
        .withColumn("partition_no", F.col("partition_no").cast("int"))
    )


def compute_consumer_lag(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the pending message count and oldest pending timestamp per consumer and partition.

    To avoid joining consumers to messages, resume offsets are unioned with message offsets, and
    one reverse running total per partition gives the lag for all consumers. Offset blocks that
    contain no resume offset are pre-aggregated to a single row before the shuffle.
    """
    block_bits = bucket_rows(messages.count()).bit_length() - 1

    def block_id(offset_col: str) -> Column:
        return F.shiftright(offset_col, block_bits)

    resume_offsets = materialize(get_resume_offsets(files))
    consumer_blocks = resume_offsets.select(
        *_PARTITION_KEY,
        block_id("resume_offset").alias("block"),
        F.lit(True).alias("occupied"),
    ).distinct()
    messages_with_block = messages.select(
        *_PARTITION_KEY,
        "msg_offset",
        "broker_ts",
        block_id("msg_offset").alias("block"),
    )
    block_start = F.shiftleft("block", block_bits)
    position = F.when(F.col("occupied"), F.col("msg_offset")).otherwise(block_start)
    message_stats = (
        join_lookup(messages_with_block, consumer_blocks, [*_PARTITION_KEY, "block"])
        .groupBy(*_PARTITION_KEY, position.alias("position"))
        .agg(F.count("*").alias("messages"), F.min("broker_ts").alias("oldest"))
    )
    markers = resume_offsets.withColumns(
        {"position": F.col("resume_offset"), "messages": F.lit(0)}
    )
    running_totals = with_running_totals(
        markers.unionByName(message_stats, allowMissingColumns=True),
        keys=_PARTITION_KEY,
        order=["position", "messages"],
        bucket=block_id("position"),
        from_here={
            "pending_messages": (F.sum, F.col("messages")),
            "oldest_pending": (F.min, F.col("oldest")),
        },
    )
    return running_totals.filter(F.col("checkpoint_name").isNotNull()).select(
        "checkpoint_name",
        *_PARTITION_KEY,
        "batch_id",
        "resume_offset",
        "pending_messages",
        "oldest_pending",
    )
