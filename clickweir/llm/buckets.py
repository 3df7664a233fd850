"""Candidate generation for tensored LSH banding, as star graphs around leaders, not all pairs.

A table key is a pair of half keys, and sets with the same table key form a bucket. Keys can collide
only if both halves do, so half keys are counted first and most sets are pruned before any table key
is built.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.llm.rows import with_ordered_ids
from clickweir.operators.lookup import join_lookup
from clickweir.workspace import materialize

_COMMON_KEY_FRACTION = 0.9


def select_candidate_nodes(distinct_sets: DataFrame) -> DataFrame:
    """Assign a `node` id to each set with at least two shared half keys, keeping only those keys.

    Sets with the most collisions get the smallest ids, so the most central member of a cluster
    tends to be the leader of its buckets.
    """
    numbered_sets = distinct_sets.withColumn("row_no", F.col("first.row_no"))
    half_keys = numbered_sets.select("row_no", F.explode("half_keys").alias("half"))
    shared_keys = materialize(
        half_keys.groupBy("half").count().filter(F.col("count") > 1)
    )
    nodes = (
        join_lookup(half_keys, shared_keys, ["half"], "inner")
        .groupBy("row_no")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            F.sum("count").alias("company"),
        )
        .filter(F.size("halves") > 1)
        .join(numbered_sets.select("row_no", "digest", "first").hint("merge"), "row_no")
    )
    return with_ordered_ids(nodes, "node", [F.desc("company"), "digest"])


def build_candidate_stars(nodes: DataFrame) -> DataFrame:
    """Return (`leader`, `node`) edges such that every bucket is contained in one leader's star.

    A cluster of near-duplicates would otherwise be regrouped in every hash table. When nearly all
    nodes with a half key share one anchor (`home`), all nodes with that key are attached to the
    anchor's star, which then covers every bucket of that half key. Table keys are built from the
    remaining half keys.
    """
    half_keys = _with_anchor_nodes(
        nodes.select("node", F.explode("halves").alias("half"))
    )
    dominant_anchors = (
        half_keys.groupBy("half", "home")
        .count()
        .groupBy("half")
        .agg(
            F.max_by("home", "count").alias("leader"),
            F.expr("max(count) / sum(count) AS share"),
        )
        .filter(F.col("share") >= _COMMON_KEY_FRACTION)
        .drop("share")
    )
    with_leaders = join_lookup(half_keys, materialize(dominant_anchors), ["half"])
    stars = _build_bucket_stars(with_leaders.filter(F.isnull("leader"))).union(
        with_leaders.select("leader", "node")
    )
    return materialize(stars.filter(F.col("node") != F.col("leader")).distinct())


def _with_anchor_nodes(half_keys: DataFrame) -> DataFrame:
    """Add each node's anchor as `home`, defaulting to the node itself.

    The anchor is the smallest node id that is the minimum for at least two of the node's half keys.
    """
    min_nodes = materialize(half_keys.groupBy("half").agg(F.min("node").alias("first")))
    node_window = Window.partitionBy("node")
    min_node = F.col("first")
    repeated_min = F.when(
        min_node == F.lag(min_node).over(node_window.orderBy(min_node)), min_node
    )
    anchor = F.coalesce(F.min(repeated_min).over(node_window), "node").alias("home")
    return materialize(
        join_lookup(half_keys, min_nodes, ["half"], "inner").select(
            "node", "half", anchor
        )
    )


def _build_bucket_stars(half_keys: DataFrame) -> DataFrame:
    """Bucket nodes by each pair of their half keys, using the smallest node as the `leader`."""
    keys_by_node = half_keys.groupBy("node").agg(
        F.sort_array(F.collect_list("half")).alias("halves")
    )
    later_halves = F.slice("halves", F.col("pos") + 2, F.size("halves"))
    entries = (
        materialize(keys_by_node)
        .select("node", "halves", F.posexplode("halves").alias("pos", "half"))
        .select("node", "half", F.explode(later_halves).alias("later_half"))
        .select("node", F.xxhash64("half", "later_half").alias("bucket"))
    )
    leaders = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .drop("size")
    )
    return join_lookup(entries, materialize(leaders), ["bucket"], "inner").select(
        "leader", "node"
    )
