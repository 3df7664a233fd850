"""Synthetic clickstream data for trying out consumers and for load testing."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.clock import timestamp_literal
from clickweir.functions.names import name_based_uuid, default_product_name
from clickweir.functions.payload import encode_event
from clickweir.schemas import ACTIONS, TOPIC
from clickweir.session import use_utc

# Default traffic profile: user and product counts, and the frequency and delay of late events.
USERS = 100
PRODUCTS = 100
LATE_ONE_IN = 20
LATE_BY = timedelta(minutes=30)

PARTITIONS = 6
MESSAGES_PER_SECOND = 1000
SEND_INTERVAL = timedelta(seconds=1)


def generate_messages(
    spark: SparkSession,
    messages: int,
    start: datetime,
    per_second: int = MESSAGES_PER_SECOND,
    **traffic_options: int,
) -> DataFrame:
    """Generate `messages` topic messages, timestamped at a constant rate from `start`."""
    use_utc(spark)
    sent_at = (
        timestamp_literal(start)
        + F.col("id") * F.lit(timedelta(seconds=1)) / per_second
    )
    return _build_click_messages(
        spark.range(messages), F.col("id"), sent_at, **traffic_options
    )


def generate_stream(
    spark: SparkSession, per_second: int = MESSAGES_PER_SECOND, **traffic_options: int
) -> DataFrame:
    """Generate an unbounded stream of messages timestamped with the current time."""
    use_utc(spark)
    rate_df = spark.readStream.load(format="rate", rowsPerSecond=per_second)
    sent_at = F.col("timestamp").cast("timestamp_ntz")
    return _build_click_messages(rate_df, F.col("value"), sent_at, **traffic_options)


def generate_products(spark: SparkSession, products: int = PRODUCTS) -> DataFrame:
    """Generate the product catalogue that matches the synthetic traffic."""
    product_ids = spark.range(1, products + 1).toDF("product_id")
    return product_ids.withColumn("product_name", default_product_name())


def _build_click_messages(
    df: DataFrame,
    sequence_no: Column,
    sent_at: Column,
    users: int = USERS,
    products: int = PRODUCTS,
    seed: int = 0,
) -> DataFrame:
    """Build messages from hashes of the sequence number, so task retries are deterministic."""

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return (
            F.pmod(F.xxhash64(sequence_no, F.lit(salt), F.lit(seed)), num_buckets) + 1
        ).cast("int")

    is_late = hash_bucket("lateness", LATE_ONE_IN) == 1
    events = df.withColumns(
        {
            "user_id": hash_bucket("user", users),
            "product_id": hash_bucket("product", products),
            "action": F.element_at(
                F.lit(list(ACTIONS)), hash_bucket("action", len(ACTIONS))
            ),
            "event_timestamp": F.when(is_late, sent_at - LATE_BY).otherwise(sent_at),
        }
    )
    return events.select(
        name_based_uuid(F.lit(seed), sequence_no, sent_at)
        .cast("binary")
        .alias("msg_key"),
        encode_event().cast("binary").alias("msg_value"),
        F.lit(TOPIC).alias("topic"),
        (sequence_no % PARTITIONS).cast("int").alias("partition_no"),
        F.floor(sequence_no / PARTITIONS).alias("msg_offset"),
        sent_at.alias("broker_ts"),
        F.lit(1).alias("timestamp_type"),
    )
