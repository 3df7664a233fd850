"""Product popularity, trend and reach metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.events import filter_complete_events, deduplicate_events
from clickweir.functions.clock import format_interval
from clickweir.operators.lookup import with_product_names
from clickweir.operators.ranking import get_top_n_per_group
from clickweir.schemas import SLIDE, VIEW, WINDOW
from clickweir.sizing import materialize_if_large
from clickweir.tables.versioned import VersionedTable

# 2**13 registers: at most 8 KB per sketch, and a standard error of about 1%.
REACH_SKETCH_BITS = 13


def get_top_products_per_window(
    events: DataFrame, products: DataFrame, places: int = 5
) -> DataFrame:
    """Return the top products by event count for each action and sliding window."""
    window = F.window(
        "event_timestamp", format_interval(WINDOW), format_interval(SLIDE)
    )
    counts = (
        deduplicate_events(events)
        .select(window["start"].alias("window_start"), "action", "product_id")
        .groupBy("window_start", "action", "product_id")
        .count()
    )
    counts = materialize_if_large(counts, events.count() * (WINDOW // SLIDE))
    top_products = get_top_n_per_group(
        counts, ["window_start", "action"], ["count", "product_id"], places
    )
    return with_product_names(top_products, products).select(
        "window_start",
        (F.col("window_start") + WINDOW).alias("window_end"),
        "action",
        "place",
        "product_id",
        "product_name",
        "count",
    )


def get_trending_products(
    events: DataFrame, products: DataFrame, places: int = 10
) -> DataFrame:
    """Return each day's top products by day-over-day increase in distinct viewers."""
    previous_day_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-1, -1)
    )
    gains = (
        filter_complete_events(events, VIEW)
        .groupBy(F.to_date("event_timestamp").alias("day"), "product_id")
        .agg(F.count_distinct("user_id").alias("viewers"))
        .withColumn(
            "previous_viewers",
            F.coalesce(F.max("viewers").over(previous_day_window), F.lit(0)),
        )
        .withColumn("gain", F.col("viewers") - F.col("previous_viewers"))
        .filter(F.col("gain") > 0)
    )
    top_products = get_top_n_per_group(gains, ["day"], ["gain", "product_id"], places)
    return with_product_names(top_products, products).select(
        "day", "place", "product_id", "product_name", "viewers", "previous_viewers"
    )


def store_viewer_sketches(events: DataFrame, location: str) -> VersionedTable:
    """Upsert a HyperLogLog sketch of viewers for each product and day.

    `events` must cover complete days: existing sketches for the same product and day are
    overwritten. All others are preserved.
    """
    sketches = (
        filter_complete_events(events, VIEW)
        .groupBy("product_id", F.to_date("event_timestamp").alias("day"))
        .agg(F.hll_sketch_agg("user_id", REACH_SKETCH_BITS).alias("viewers"))
    )
    schema = "product_id bigint, day date, viewers binary"
    table = VersionedTable.create(
        events.sparkSession, location, schema, key=["product_id", "day"]
    )
    table.merge(sketches)
    return table


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct viewers per product and week. A null `week_start` marks all-time totals."""
    week_start = F.date_sub("day", F.weekday("day"))
    return (
        sketches.withColumn("week_start", F.explode(F.array(week_start, F.lit(None))))
        .groupBy("product_id", "week_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("approx_viewers"))
    )
