"""Data quality and late-arrival metrics for the event archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.clock import MINUTE, to_epoch_micros, period_index
from clickweir.operators.sequence import with_running_totals
from clickweir.schemas import ACTIONS, EVENT_COLUMNS

CANDIDATE_LIMIT_MINUTES = (5, 10, 30, 60)
PERCENTILES = (50, 90, 95, 99)

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_daily_quality_metrics(archive: DataFrame, products: DataFrame) -> DataFrame:
    """Compute data quality metrics per arrival day.

    Covers duplicate rows, resent events, incomplete records, invalid actions and unknown products.
    Each distinct event has exactly one first record, so a day's resent count is its record count
    minus the number of events that first arrived that day.
    """
    day = F.to_date("received_at").alias("day")
    is_incomplete = F.greatest(*[F.col(name).isNull() for name in EVENT_COLUMNS])
    product_metrics = (
        archive.groupBy(*archive.columns)
        .count()
        .groupBy(day, "product_id")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("records"),
            F.count_if(is_incomplete).alias("incomplete"),
            F.count_if(~F.col("action").isin(*ACTIONS)).alias("odd_action"),
        )
        .join(
            products.select("product_id", F.lit(True).alias("listed")),
            "product_id",
            "left",
        )
    )
    first_arrivals = (
        archive.groupBy(*EVENT_COLUMNS)
        .agg(F.min("received_at").alias("received_at"))
        .select(day, F.lit(1).alias("first_arrival"))
    )
    is_unlisted = F.col("product_id").isNotNull() & F.col("listed").isNull()
    return (
        product_metrics.unionByName(first_arrivals, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("records").alias("records"),
            (F.sum("records") - F.count("first_arrival")).alias("resent"),
            F.sum("incomplete").alias("incomplete"),
            F.sum("odd_action").alias("odd_action"),
            F.sum(F.when(is_unlisted, F.col("records")).otherwise(0)).alias(
                "unlisted_product"
            ),
        )
    )


def _get_record_timestamps(archive: DataFrame) -> DataFrame:
    timestamped = archive.filter(F.col("event_timestamp").isNotNull())
    return (
        timestamped.select("record_id", "event_timestamp", "received_at")
        .distinct()
        .drop("record_id")
    )


def compute_late_record_rates(
    archive: DataFrame, limit_minutes: Sequence[int] = CANDIDATE_LIMIT_MINUTES
) -> DataFrame:
    """Compute the count and share of late records per arrival day and lateness limit.

    A record is late if it trails the maximum event time seen so far by at least the limit.
    Records with the same arrival time are ordered by event time, so none makes another look late.
    """
    records = with_running_totals(
        _get_record_timestamps(archive)
        .groupBy("received_at", "event_timestamp")
        .count(),
        keys=[],
        order=["received_at", "event_timestamp"],
        bucket=period_index("received_at", MINUTE),
        so_far={"front": (F.max, F.col("event_timestamp"))},
    )
    is_late = F.col("front") - F.col("event_timestamp") >= F.col(
        "limit_minutes"
    ) * F.lit(MINUTE)
    return (
        records.withColumn("limit_minutes", F.explode(F.lit(list(limit_minutes))))
        .groupBy(F.to_date("received_at").alias("day"), "limit_minutes")
        .agg(
            F.sum("count").alias("records"),
            F.sum(F.when(is_late, F.col("count")).otherwise(0)).alias("late_records"),
        )
        .withColumn("late_share", F.col("late_records") / F.col("records"))
    )


def compute_delay_percentiles(
    archive: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of event-to-arrival delay, in seconds, per arrival day."""
    delay_seconds = (
        to_epoch_micros("received_at") - to_epoch_micros("event_timestamp")
    ) / 1e6
    quantiles = [percentile / 100 for percentile in percentiles]
    daily_delays = (
        _get_record_timestamps(archive)
        .groupBy(F.to_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.percentile_approx(delay_seconds, quantiles, QUANTILE_ACCURACY).alias(
                "delay_seconds"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    return daily_delays.select(
        "day", "records", F.inline(F.arrays_zip("percentile", "delay_seconds"))
    ).select("day", "percentile", "records", "delay_seconds")
