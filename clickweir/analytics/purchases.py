"""Cart outcomes, conversion funnels, purchase attribution and market basket analysis."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.events import filter_complete_events, deduplicate_events
from clickweir.functions.clock import HOUR, MINUTE, WEEK, period_index
from clickweir.operators.lookup import narrowed_to, salted_join, with_product_names
from clickweir.operators.pairs import count_cooccurrences
from clickweir.operators.sequence import time_bucket, with_running_totals
from clickweir.schemas import ACTIONS, ADD_TO_CART, PURCHASE, PURCHASE_TIMEOUT, VIEW
from clickweir.workspace import materialize

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def _action_timestamp(action: str) -> Column:
    return F.when(F.col("action") == action, F.col("event_timestamp"))


def compute_cart_outcomes(
    events: DataFrame, timeout: timedelta = PURCHASE_TIMEOUT
) -> DataFrame:
    """Flag each distinct cart addition by whether its user bought the product within `timeout`."""
    # On a timestamp tie, the cart addition sorts before the purchase and so counts as converted.
    timeline = with_running_totals(
        deduplicate_events(events, ADD_TO_CART, PURCHASE),
        keys=_USER_PRODUCT_KEY,
        order=["event_timestamp", "action"],
        bucket=period_index("event_timestamp", MINUTE),
        from_here={"next_purchase": (F.min, _action_timestamp(PURCHASE))},
    )
    is_within_timeout = F.col("next_purchase") <= F.col("event_timestamp") + timeout
    return timeline.filter(F.col("action") == ADD_TO_CART).select(
        *_USER_PRODUCT_KEY,
        F.col("event_timestamp").alias("cart_time"),
        F.coalesce(is_within_timeout, F.lit(False)).alias("purchased"),
    )


def build_conversion_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count users per product at each ordered funnel stage: view, add to cart, purchase.

    A user completes the funnel if and only if a cart addition falls between their first view
    and their last purchase, so the events do not need to be sorted.
    """
    journeys = materialize(
        filter_complete_events(events, *ACTIONS)
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            F.min(_action_timestamp(VIEW)).alias("first_view"),
            (
                F.max(_action_timestamp(ADD_TO_CART)) >= F.min(_action_timestamp(VIEW))
            ).alias("carted"),
            F.max(_action_timestamp(PURCHASE)).alias("last_purchase"),
        )
        .filter(F.col("first_view").isNotNull())
    )
    first_view = F.col("first_view")
    last_purchase = F.col("last_purchase")
    candidates = journeys.filter(F.col("carted") & (first_view <= last_purchase))
    buyers = (
        salted_join(
            deduplicate_events(events, ADD_TO_CART),
            candidates,
            _USER_PRODUCT_KEY,
            "inner",
        )
        .filter(F.col("event_timestamp").between(first_view, last_purchase))
        .select(*_USER_PRODUCT_KEY, F.lit(True).alias("bought"))
        .distinct()
    )
    stage_counts = (
        journeys.unionByName(buyers, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.count("first_view").alias("viewers"),
            F.count_if("carted").alias("carters"),
            F.count("bought").alias("buyers"),
        )
    )
    conversion_rate = (F.col("buyers") / F.col("viewers")).alias("conversion")
    return with_product_names(stage_counts, products).select(
        "product_id", "product_name", "viewers", "carters", "buyers", conversion_rate
    )


def attribute_purchases(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Return the view count and first and last view times in each purchase's `lookback` window.

    To avoid joining purchases to views, each purchase adds start and end markers to the view
    timeline. Its view count is the difference between the running totals at the two markers.
    """
    start_marker, view_row, end_marker = -1, 0, 1
    event_time = F.col("event_timestamp")
    row_type = F.col("kind")
    row_types = F.when(F.col("action") == VIEW, F.lit([view_row])).otherwise(
        F.lit([start_marker, end_marker])
    )
    purchases = filter_complete_events(events, PURCHASE)
    timeline = (
        narrowed_to(
            filter_complete_events(events, VIEW, PURCHASE), purchases, _USER_PRODUCT_KEY
        )
        .distinct()
        .select(*_USER_PRODUCT_KEY, event_time, F.explode(row_types).alias("kind"))
        .withColumn(
            "at",
            F.when(row_type == start_marker, event_time - lookback).otherwise(
                event_time
            ),
        )
    )
    view_time = F.when(row_type == view_row, event_time)
    markers = with_running_totals(
        timeline,
        keys=_USER_PRODUCT_KEY,
        order=["at", "kind"],
        bucket=time_bucket(events.select(event_time.alias("at")), "at", HOUR),
        so_far={
            "seen": (F.sum, (row_type == view_row).cast("long")),
            "last_view": (F.max, view_time),
        },
        from_here={"first_view": (F.min, view_time)},
    ).filter(row_type != view_row)
    view_count = F.sum(row_type * F.col("seen"))
    return markers.groupBy(*_USER_PRODUCT_KEY, event_time.alias("purchase_time")).agg(
        view_count.alias("views"),
        F.when(view_count > 0, F.min("first_view")).alias("first_view"),
        F.when(view_count > 0, F.max("last_view")).alias("last_view"),
    )


def find_basket_pairs(events: DataFrame) -> DataFrame:
    """Return product pairs bought by the same user on the same day, with their lift."""
    basket_key = ["user_id", "day"]
    basket_items = materialize(
        filter_complete_events(events, PURCHASE)
        .select("user_id", F.to_date("event_timestamp").alias("day"), "product_id")
        .distinct()
    )
    total_baskets = basket_items.agg(F.count_distinct(*basket_key)).scalar()
    product_counts = basket_items.groupBy("product_id").count()
    lift = F.col("baskets") / F.col("baskets_a") * total_baskets / F.col("baskets_b")
    return (
        count_cooccurrences(basket_items, basket_key, "product_id")
        .toDF("product_a", "product_b", "baskets")
        .join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )
