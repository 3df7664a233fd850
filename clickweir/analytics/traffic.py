"""Detect traffic spikes, outages and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.events import deduplicate_events
from clickweir.functions.clock import period_index, period_start
from clickweir.schemas import WINDOW
from clickweir.workspace import materialize_with_metric

BASELINE_WINDOWS = 36
HEAVY_HITTER_THRESHOLD = 0.01
SKETCH_GROUPS = 512


def compute_anomaly_scores(
    events: DataFrame, baseline_windows: int = BASELINE_WINDOWS
) -> DataFrame:
    """Compute a z-score for each action's count per window against the preceding windows.

    Each count is exploded into the later windows whose baseline includes it. This fills in the
    relevant empty windows without a time spine, which one outlier timestamp in 1970 would make
    huge. Sums are exact, so a constant baseline has a standard deviation of exactly zero.
    """
    counts, latest_window = materialize_with_metric(
        deduplicate_events(events)
        .groupBy("action", period_index("event_timestamp", WINDOW).alias("window"))
        .count(),
        F.max("window"),
    )
    current_count = F.when(F.col("ahead") == 0, F.col("count")).otherwise(0)
    baseline_count = (F.col("count") - current_count).cast("decimal(15, 0)")
    sums = (
        counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_windows)))
        )
        .withColumn("window", F.col("window") + F.col("ahead"))
        .filter(F.col("window") <= F.lit(latest_window))
        .groupBy("action", "window")
        .agg(
            F.sum(current_count).alias("count"),
            F.sum(baseline_count).alias("total"),
            F.sum(baseline_count * baseline_count).alias("squares"),
        )
    )
    scaled_variance = baseline_windows * F.col("squares") - F.col("total") * F.col(
        "total"
    )
    mean = F.col("total").cast("double") / baseline_windows
    stddev = F.sqrt(scaled_variance) / baseline_windows
    return sums.select(
        "action",
        period_start(F.col("window"), WINDOW).alias("window_start"),
        "count",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        F.try_divide(F.col("count") - mean, stddev).alias("z_score"),
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find users and products that account for at least `min_share` of all rows, in a single pass.

    Each task keeps a fixed-size frequent-items sketch, and only sketches are shuffled. They are
    merged in groups first, so no single task receives a sketch from every other task. They track
    enough IDs to keep the estimation error below 5% of the threshold.
    """
    dimensions = {"user": "user_id", "product": "product_id"}
    top_k = int(2 / min_share)
    max_tracked = int(50 / min_share)
    # Spark cannot combine an empty set of sketches, so always include one row with null IDs.
    null_row = events.sparkSession.sql("SELECT NULL, NULL")
    sketches = [
        F.expr(
            f"struct(approx_top_k_accumulate({id_col}, {max_tracked}) AS sketch, count({id_col}) AS rows)"
        )
        for id_col in dimensions.values()
    ]
    summaries = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}.sketch, {max_tracked}), {top_k})"
            ).alias("top"),
            F.sum(f"{name}.rows").alias("total_rows"),
        )
        for name in dimensions
    ]
    return (
        events.select(*dimensions.values())
        .union(null_row)
        .groupBy(F.spark_partition_id() % SKETCH_GROUPS)
        .agg(*[sketch.alias(name) for name, sketch in zip(dimensions, sketches)])
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("dimension", F.inline("top").alias("id", "approx_rows"), "total_rows")
        .filter(F.col("id").isNotNull())
        .filter(F.col("approx_rows") >= 0.95 * min_share * F.col("total_rows"))
    )
