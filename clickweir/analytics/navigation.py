"""Path analysis of user transitions between actions and between products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.events import deduplicate_events, is_customer
from clickweir.functions.clock import DAY
from clickweir.operators.components import find_connected_components
from clickweir.operators.linear import solve_fixed_point
from clickweir.operators.lookup import join_lookup
from clickweir.operators.sequence import (
    exceeds_bucket_size,
    time_bucket,
    with_lead_structs,
)
from clickweir.schemas import ACTIONS, PURCHASE, VIEW, SESSION_GAP
from clickweir.workspace import materialize

DAMPING = 0.85


def _with_next_events(
    events: DataFrame, actions: Sequence[str], steps: int = 1
) -> DataFrame:
    """Deduplicate events of the given actions and add each user's next `steps` events.

    Timestamp ties follow the order of `actions`. Deduplication and lead share one shuffle and sort.
    Only skewed users are bucketed by time, as nearly all other events would be on a bucket boundary.
    """
    user_key = ["user_id"]
    order = ["event_timestamp", "action_rank", "product_id"]
    is_skewed = exceeds_bucket_size(events.filter(is_customer()), user_key)
    bucket = time_bucket(
        events.filter(is_skewed), "event_timestamp", DAY, period=SESSION_GAP
    )
    rank = F.array_position(F.lit(list(actions)), F.col("action"))
    # Non-skewed users get bucket 0. With no skewed users, a literal would cause a second shuffle.
    derived = {"action_rank": rank, "bucket": bucket * is_skewed.cast("int")}
    return with_lead_structs(
        deduplicate_events(
            events, *actions, derived=derived, by=[*user_key, "bucket"], order=order
        ),
        keys=user_key,
        order=order,
        bucket=F.col("bucket"),
        columns=["event_timestamp", "action", "product_id"],
        steps=steps,
        is_cut=is_skewed,
    ).drop("bucket")


def _is_same_session(
    earlier_col: str = "event_timestamp", later_col: str = "next_1.event_timestamp"
) -> Column:
    return F.col(later_col) <= F.col(earlier_col) + SESSION_GAP


def count_three_step_paths(events: DataFrame) -> DataFrame:
    """Count occurrences and distinct users for each three-action sequence within a session."""
    return (
        _with_next_events(events, ACTIONS, steps=2)
        .filter(
            _is_same_session()
            & _is_same_session("next_1.event_timestamp", "next_2.event_timestamp")
        )
        .groupBy(
            F.col("action").alias("first_action"),
            F.col("next_1.action").alias("second_action"),
            F.col("next_2.action").alias("third_action"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def product_moves(events: DataFrame) -> DataFrame:
    """Count each product's views by `destination`, the next product viewed in the session.

    The destination is null if the session has no further view or the same product is viewed next.
    """
    next_product = F.col("next_1.product_id")
    destination = F.when(
        _is_same_session() & (next_product != F.col("product_id")), next_product
    )
    views = _with_next_events(events, [VIEW])
    return materialize(
        views.groupBy("product_id", destination.alias("destination")).count()
    )


def compute_pagerank(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute each viewed product's PageRank in the product transition graph.

    Teleportation, including from dangling nodes, is uniform across products. It only scales the
    solution, so the equations omit its probability and the scores are normalised at the end.
    """
    view_counts = product_moves(events)
    transitions = view_counts.filter(F.col("destination").isNotNull())
    out_degrees = transitions.groupBy("product_id").agg(
        F.sum("count").alias("moves_out")
    )
    weighted_edges = join_lookup(transitions, out_degrees, ["product_id"]).select(
        F.col("destination").alias("node"),
        F.col("product_id").alias("source"),
        (damping * F.col("count") / F.col("moves_out")).alias("weight"),
    )
    teleport_terms = view_counts.select(
        F.col("product_id").alias("node"), F.lit(1.0).alias("weight")
    ).distinct()
    raw_scores = solve_fixed_point(
        weighted_edges.unionByName(teleport_terms, allowMissingColumns=True)
    )
    in_degrees = transitions.groupBy(F.col("destination").alias("node")).agg(
        F.sum("count").alias("moves")
    )
    return raw_scores.join(in_degrees, "node", "left").select(
        F.col("node").alias("product_id"),
        F.coalesce("moves", F.lit(0)).alias("moves_in"),
        (F.col("value") / raw_scores.agg(F.sum("value")).scalar()).alias("score"),
    )


def cluster_products(events: DataFrame) -> DataFrame:
    """Link each product to its most frequent destination and return the connected components."""
    is_transition = F.col("destination").isNotNull()
    sort_key = F.when(
        is_transition, F.struct((-F.col("count")).alias("rarity"), "destination")
    )
    edges = (
        product_moves(events)
        .groupBy("product_id")
        .agg(F.coalesce(F.min(sort_key)["destination"], "product_id").alias("link"))
        .withColumnRenamed("product_id", "node")
    )
    return find_connected_components(edges).toDF(
        "product_id", "family_id", "family_size"
    )


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability that a session on each product's page leads to any purchase.

    Sessions are modelled as a Markov chain with purchase and exit as absorbing states. Self-loops
    (repeat views of a product) do not affect absorption probabilities, so they are excluded.
    """
    next_event = F.when(_is_same_session(), F.col("next_1"))
    transitions = materialize(
        _with_next_events(events, [VIEW, PURCHASE])
        .filter(F.col("action") == VIEW)
        .groupBy(
            F.col("product_id").alias("node"),
            F.when(next_event["action"] == VIEW, next_event["product_id"]).alias(
                "source"
            ),
            next_event.isNotNull().alias("goes_on"),
        )
        .count()
    )
    is_page_exit = ~F.col("node").eqNullSafe(F.col("source"))
    page_stats = transitions.groupBy("node").agg(
        F.sum("count").alias("views"),
        F.sum(F.when(is_page_exit, F.col("count"))).alias("exits"),
    )
    transition_prob = F.when(
        F.col("goes_on"), F.col("count") / F.col("exits")
    ).otherwise(0.0)
    terms = join_lookup(transitions.filter(is_page_exit), page_stats, ["node"])
    probabilities = solve_fixed_point(
        terms.select("node", "source", transition_prob.alias("weight"))
    )
    return page_stats.join(probabilities, "node").select(
        F.col("node").alias("product_id"),
        "views",
        F.least("value", F.lit(1.0)).alias("probability"),
    )
