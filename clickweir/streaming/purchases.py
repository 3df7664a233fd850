"""Streaming jobs that match product views and add-to-cart events to subsequent purchases."""

import json
from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.analytics.purchases import compute_cart_outcomes
from clickweir.events import filter_complete_events, decode
from clickweir.files import Location
from clickweir.functions.clock import (
    MICROSECOND,
    TimeRange,
    TimeRangeSet,
    period_index,
    get_time_range,
)
from clickweir.operators.lookup import SALT, HotKeys, with_product_names
from clickweir.schemas import (
    ADD_TO_CART,
    WATERMARK_DELAY,
    PURCHASE,
    PURCHASE_TIMEOUT,
    VIEW,
    event_schema,
)
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.event_time import (
    WATERMARK_COLUMN,
    fewer_copies,
    with_event_watermark,
    drop_duplicate_events,
)
from clickweir.streaming.sinks import with_batch_cache, table_sink, build_file_consumer
from clickweir.tables.log import Batch, joint_spans
from clickweir.tables.maintenance import purge_writes_until
from clickweir.tables.versioned import VersionedTable

_JOIN_KEYS = ("user_id", "product_id")

# Views and purchases share a topic, so the watermark can advance even when no purchases arrive.
_MAX_WATERMARK_SETTINGS = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}


def view_purchase_pairs(
    messages: DataFrame,
    wait: timedelta = PURCHASE_TIMEOUT,
    limit: timedelta = WATERMARK_DELAY,
    salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Match views to purchases within `wait`, using a stream-stream join on user and product.

    The join key includes the view's time bucket, and each purchase is exploded into the two
    buckets it can match, so rows far apart in time are never compared. The range condition on the
    watermark columns lets Spark evict state on both sides. `salts`, from `compute_hot_key_salts`,
    salts the views of hot keys and replicates only their purchases. It must not change between
    runs that share a checkpoint.
    """

    def prepare_join_side(action: str, prefix: str) -> DataFrame:
        events = fewer_copies(_decode_action_events(messages, action))
        renames = {
            "event_timestamp": f"{prefix}_time",
            WATERMARK_COLUMN: f"{prefix}_clock",
        }
        return drop_duplicate_events(
            with_event_watermark(events, limit)
        ).withColumnsRenamed(renames)

    view_time = F.col("view_time")
    purchase_time = F.col("purchase_time")
    views = prepare_join_side(VIEW, "view").withColumn(
        "period", period_index(view_time, wait)
    )
    periods = F.array(
        period_index(purchase_time, wait) - 1, period_index(purchase_time, wait)
    )
    purchases = prepare_join_side(PURCHASE, "purchase").withColumn(
        "period", F.explode(periods)
    )
    hot_keys = HotKeys(views, _JOIN_KEYS, salts or {})
    join_conditions = [
        *[
            F.col(f"v.{name}") == F.col(f"p.{name}")
            for name in (*_JOIN_KEYS, "period", SALT)
        ],
        F.col("purchase_clock") >= F.col("view_clock"),
        F.col("purchase_clock") <= F.col("view_clock") + wait,
        purchase_time.between(view_time, view_time + wait),
    ]
    pairs = (
        hot_keys.spread(views)
        .alias("v")
        .join(hot_keys.copy(purchases).alias("p"), join_conditions)
    )
    return pairs.select("v.user_id", "v.product_id", view_time, purchase_time)


def compute_hot_key_salts(messages: DataFrame) -> dict[int, int]:
    """Compute salts for (user, product) keys with more than one task's share of stored views."""
    return HotKeys(_decode_action_events(messages, VIEW), _JOIN_KEYS).salts


def join_views_to_purchases(
    spark: SparkSession, location: str, recent: DataFrame | None = None
) -> Consumer:
    """Append every view-purchase pair whose purchase falls within the purchase timeout.

    The first run detects hot keys in the `recent` messages and saves their salts with the output.
    """
    salts_file = Location(spark, location).make_folder() / "_busy_pairs.json"
    if not salts_file.exists():
        salts_file.publish_text(
            json.dumps(
                [] if recent is None else list(compute_hot_key_salts(recent).items())
            )
        )
    transform = partial(
        view_purchase_pairs, salts=dict(json.loads(salts_file.read_text()))
    )
    schema = "user_id int, product_id int, view_time timestamp_ntz, purchase_time timestamp_ntz"
    return replace(
        build_file_consumer(spark, transform, location, schema),
        settings=_MAX_WATERMARK_SETTINGS,
    )


def _decode_action_events(messages: DataFrame, action: str) -> DataFrame:
    """Decode the complete events for `action`.

    Payloads containing neither the literal action nor an escape sequence cannot match, so they are
    filtered out before decoding.
    """
    payload = F.col("msg_value")
    may_match = F.contains(payload, F.lit(action.encode())) | F.contains(
        payload, F.lit(b"\\")
    )
    return filter_complete_events(decode(messages.filter(may_match)), action)


def alert_abandoned_carts(
    products: DataFrame,
    location: str,
    checkpoint: str,
    wait: timedelta = PURCHASE_TIMEOUT,
    limit: timedelta = WATERMARK_DELAY,
) -> Consumer:
    """Emit one alert for each add-to-cart event with no purchase within `wait`.

    A cart is finalized once the latest event is more than `wait` plus `limit` after it. A
    stream-stream outer join would first build every cart-purchase pair, and would only have
    millisecond precision. Instead, the job buffers carts and purchases in a table under its
    checkpoint and purges them when they expire. Each alert batch uses its cutoff time as the batch
    number, so no cart is finalized twice.
    """
    spark = products.sparkSession
    alerts_table = VersionedTable.create(
        spark,
        location,
        "user_id int, product_id int, cart_time timestamp_ntz, product_name string",
    )
    pending_table = VersionedTable.create(
        spark, f"{checkpoint}/undecided", event_schema(), time_column="event_timestamp"
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        batch_range = get_time_range(events, "event_timestamp")
        carts_and_purchases = events.filter(F.col("action").isin(ADD_TO_CART, PURCHASE))
        pending_table.append(carts_and_purchases.distinct(), batch)
        pending_ranges = joint_spans(pending_table.log.head().folders)
        if not batch_range or not pending_ranges:
            return
        last_cutoff = alerts_table.last_batch(
            "decided_until", pending_ranges[0].first - 1
        )
        due_range = TimeRange(
            last_cutoff + 1, batch_range.last - (wait + limit) // MICROSECOND - 1
        )
        if due_range.first <= due_range.last:
            outcomes = compute_cart_outcomes(
                pending_table.read_during(
                    TimeRangeSet([due_range]).widened(after=wait)
                ),
                wait,
            )
            abandoned_carts = outcomes.filter(
                due_range.covers("cart_time") & ~F.col("purchased")
            )
            alerts = with_product_names(abandoned_carts.drop("purchased"), products)
            table_sink(alerts_table)(alerts, Batch("decided_until", due_range.last))
            purge_writes_until(pending_table, due_range.last)

    return Consumer(
        lambda messages: filter_complete_events(decode(messages)),
        with_batch_cache(process_batch),
        alerts_table.read,
    )
