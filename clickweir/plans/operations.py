"""Operational reports on the topic, its consumers and the archive."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.batch import archive, checkpoints, topic
from clickweir.batch.catalogue import build_product_table
from clickweir.plans.run import Run
from clickweir.sources.stored import read_table, read_topic


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields in message payloads to detect schema drift.

    Return one row per field and value type, with its first and last occurrence. `in_schema` marks
    the four fields that consumers decode. Malformed messages are ignored.
    """
    return topic.profile_payload_fields(read_topic(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges between stored messages in each partition of every topic.

    Consumers are configured not to fail on data loss, so lost messages are only visible in this
    report.
    """
    return topic.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def checkpoint_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse consumer checkpoint files into one row per planned batch.

    `committed` indicates whether the batch finished, and `input_offsets` is the offset delta from
    the previous batch. A corrupt file yields a row with `readable` set to false and no metrics.
    """
    return checkpoints.build_batch_log(read_table(spark, data_dir, "checkpoint_files"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag from its checkpointed offsets.

    Offsets come from the last readable committed batch. For each partition in that batch, return
    the number of stored messages at or after the offset and the timestamp of the oldest one.
    """
    files = read_table(spark, data_dir, "checkpoint_files")
    return checkpoints.compute_consumer_lag(
        files, read_table(spark, data_dir, "topic_messages")
    )


def event_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the archive by arrival date.

    `stored_rows` exceeds `records` when there are duplicate rows. A record is `resent` if an
    earlier record contains the same event, and `incomplete` if a field is null. A record can fail
    multiple checks.
    """
    products = read_table(spark, data_dir, "products")
    return archive.compute_daily_quality_metrics(
        read_table(spark, data_dir, "event_log"), products
    )


def lateness_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily late-record rates for watermark delays of 5, 10, 30 and 60 minutes.

    A record is late if its event time trails the maximum event time of earlier arrivals by at
    least the delay. A longer delay drops fewer events but requires more state.
    """
    return archive.compute_late_record_rates(read_table(spark, data_dir, "event_log"))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90, p95 and p99 of archive ingestion latency, in seconds.

    Each record is counted once. A producer clock that runs ahead can cause negative latency.
    """
    return archive.compute_delay_percentiles(read_table(spark, data_dir, "event_log"))


def product_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product dimension table covering every product in the catalogue or the archive.

    Products that are unlisted or have a null name get a fallback name based on their ID. `listed`
    indicates whether the product is in the catalogue.
    """
    run = Run(spark, data_dir, "product_dimension_build")
    return build_product_table(
        run.read("products"), run.read("event_log"), run.output
    ).read()
