"""Plans for streaming counts, rankings, joins and alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.plans.run import Run
from clickweir.sources.replay import Replay
from clickweir.streaming import purchases, tallies, users, windows


def batch_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer views, cart additions and purchases in each micro-batch.

    Actions are matched case-insensitively. `total` also includes all other actions, and a batch
    with no customer events reports zeros.
    """
    run = Run(spark, data_dir, "batch_action_counts")
    return run.replay(tallies.count_actions_per_batch(spark, run.output))


def minute_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer messages by minute of the hour in update mode and return all emitted rows.

    Each batch emits running totals only for the minutes it changed, which suits consumers that
    apply updates. Messages without a timestamp are grouped under a null minute.
    """
    run = Run(spark, data_dir, "minute_counts_update")
    return run.replay(tallies.emit_changed_minute_counts(spark, run.output))


def minute_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer messages by minute of the hour in complete mode and return the last snapshot.

    Each batch overwrites the whole output, which suits consumers that cannot apply updates.
    Messages without a timestamp are grouped under a null minute.
    """
    run = Run(spark, data_dir, "minute_counts_complete")
    return run.drain(tallies.publish_minute_counts(spark, run.output))


def user_running_totals(
    spark: SparkSession, data_dir: str, period: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Merge each micro-batch into a table of per-customer totals and first and last events.

    The totals are stored in a regular table instead of Spark's state store, so other jobs can read
    them. The result does not depend on batch boundaries.
    """
    run = Run(spark, data_dir, "user_running_totals")
    return run.replay(tallies.total_per_user(spark, run.output), period)


def hourly_totals_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per hour and action from the stream of count updates.

    An update holds a key's new total, so it replaces the previous one and may lower the hour's
    `event_count`. `key_count` is the number of keys in the hour.
    """
    run = Run(spark, data_dir, "hourly_totals_from_updates")
    consumer = tallies.total_per_hour(run.read("window_counts"), run.output)
    updates = Replay(run.read("count_updates"), F.col("batch_id"))
    updates.feed(consumer, run.schedule("count_updates"))
    return consumer.result()


def sliding_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer messages per product and action in sliding windows, and rank the counts.

    Ten-minute windows slide every five minutes, so a peak is not split by a window boundary.
    `ranking` is global, by descending count and product, and ties get the same rank.
    """
    run = Run(spark, data_dir, "sliding_product_ranking")
    return run.drain(windows.rank_sliding_windows(spark, run.output))


def watermarked_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count customer messages per product, action and window, and rank the counts.

    A ten-minute window accepts late events until the five-minute watermark passes its end, when its
    state is evicted. `ranking` is global, by descending count, and ties get the same rank.
    """
    run = Run(spark, data_dir, "watermarked_product_ranking")
    return run.replay(windows.rank_tumbling_windows(spark, run.output))


def closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the final count of customer messages per product, action and window.

    A window is written once the ten-minute watermark passes its end, so rows are never updated.
    Open windows remain in the checkpoint and emit no rows.
    """
    run = Run(spark, data_dir, "closed_window_counts")
    return run.drain(
        windows.append_closed_windows(spark, run.output), close_windows=True
    )


def window_unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per action and ten-minute window.

    `messages` is exact. `approx_users` has a standard error below one percent, in exchange for a
    state size that is independent of the number of users.
    """
    run = Run(spark, data_dir, "window_unique_users_approx")
    return run.drain(windows.estimate_unique_users(spark, run.output))


def window_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a stream of measurements per event type and ten-minute window.

    `event_count` counts every row with a timestamp. All other statistics exclude null, NaN and
    infinite values.
    """
    run = Run(spark, data_dir, "window_value_stats")
    return run.drain(windows.summarize_values(spark, run.output), "events")


def view_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each view to the same customer's purchases of that product in the next thirty minutes.

    Both bounds are inclusive, and either event may arrive first. Duplicate messages add no pairs,
    and unmatched events produce no rows.
    """
    run = Run(spark, data_dir, "view_purchase_join")
    return run.drain(
        purchases.join_views_to_purchases(spark, run.output, run.messages())
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts with no purchase within thirty minutes, so that a reminder can be sent.

    A cart is evaluated only once event time is more than forty minutes past it, to allow for a
    late-arriving purchase. More recent carts remain in the checkpoint.
    """
    run = Run(spark, data_dir, "abandoned_carts")
    products = run.read("products")
    return run.drain(
        purchases.alert_abandoned_carts(products, run.output, run.checkpoint)
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's deduplicated events.

    Only a gap of more than thirty minutes starts a new session, so sessions can span midnight.
    Sessions that are still open are included.
    """
    run = Run(spark, data_dir, "user_sessions")
    return run.drain(users.track_sessions(spark, run.output), "event_log")


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who send twenty or more distinct events within ten minutes.

    Windows slide every five minutes. The exact `product_count` helps distinguish a crawler, which
    covers many products, from spam on a single product.
    """
    run = Run(spark, data_dir, "burst_users")
    return run.drain(users.flag_bursts(spark, run.output), "event_log")
