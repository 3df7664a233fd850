"""Test the skew-resistant operators against their plain equivalents."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickweir.functions.clock import HOUR
from clickweir.operators.components import find_connected_components
from clickweir.operators.linear import solve_fixed_point
from clickweir.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    SALT,
    HotKeys,
    join_lookup,
    narrowed_to,
)
from clickweir.operators.pairs import count_cooccurrences
from clickweir.operators.ranking import rank_rows, rank_low_cardinality_rows
from clickweir.operators.sequence import (
    MIN_BUCKET_ROWS,
    exceeds_bucket_size,
    time_bucket,
    with_lead_structs,
    with_running_totals,
)
from clickweir.session import overridden, get_shuffle_parallelism
from tests.support import as_multiset, make_df, physical_plan

NO_BROADCAST = {BROADCAST_LIMIT_SETTING: "0"}
TERMS_SCHEMA = "node bigint, source bigint, weight double"


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(1)
    data = [
        (
            rng.choice([7, 7, 7, 1, 2, 3, None]),
            position,
            rng.choice([None, *range(-3, 9)]),
        )
        for position in rng.sample(range(-500, 500), 400)
    ]
    return make_df(spark, data, "key int, position int, amount int")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_over_broadcast_limit_uses_shuffle_join(spark, rows, how):
    lookup_df = make_df(
        spark, [(7, "hot"), (1, None), (9, "unused")], "key bigint, name string"
    )
    broadcast_df = join_lookup(rows, lookup_df, ["key"], how)
    with overridden(spark, NO_BROADCAST):
        shuffled_df = join_lookup(rows, lookup_df, ["key"], how)
    assert "BroadcastHashJoin [cast(key" in physical_plan(broadcast_df)
    assert "SortMergeJoin [cast(key" in physical_plan(shuffled_df)
    assert (
        as_multiset(broadcast_df)
        == as_multiset(shuffled_df)
        == as_multiset(rows.join(lookup_df, "key", how))
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn("key", F.lit(7))
    lookup_df = make_df(spark, [(7, "hot")], "key int, name string")
    with overridden(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            join_lookup(skewed_df, lookup_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(row["count"] for row in partition_sizes.collect()) < 10_000


def test_salting_replicates_only_hot_keys(spark):
    df = spark.range(30_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    hot_keys = HotKeys(df, ["key"])
    lookup_df = df.select("key").distinct()
    [(key, num_salts)] = (
        hot_keys.copy(lookup_df).groupBy("key").count().filter("count > 1").collect()
    )
    assert key is None and num_salts == math.ceil(get_shuffle_parallelism(spark) / 3)
    rows_per_salt = hot_keys.spread(df).groupBy("key", SALT).count()
    assert rows_per_salt.agg(F.max("count")).first()[0] < 1.2 * 10_000 / num_salts


def test_key_filter_keeps_requested_null_keys(spark, rows):
    keys_df = make_df(spark, [(None,), (2,), (2,), (9,)], "key int")
    assert as_multiset(narrowed_to(rows, keys_df, ["key"])) == as_multiset(
        rows.filter("key IS NULL OR key = 2")
    )


@pytest.mark.parametrize(
    ("settings", "most_strangers"), [({}, 20), (NO_BROADCAST, 200)]
)
def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, settings, most_strangers
):
    with overridden(spark, settings):
        filtered_df = narrowed_to(
            spark.range(200_000), spark.range(0, 200_000, 4), ["id"]
        )
    match_counts = dict(filtered_df.groupBy(F.col("id") % 4 == 0).count().collect())
    assert match_counts[True] == 50_000 and match_counts.get(False, 0) <= most_strangers


def test_low_cardinality_ranking_preserves_duplicates(spark):
    df = spark.range(150_000).select(
        F.least(F.col("id") % 50_000, F.lit(2)).alias("count")
    )
    actual = rank_low_cardinality_rows(
        df.withColumn("name", F.lit("a")), "count", "rank"
    ).collect()
    assert (
        actual
        == [(2, "a", 1)] * 149_994 + [(1, "a", 149_995)] * 3 + [(0, "a", 149_998)] * 3
    )


@pytest.mark.parametrize(("events", "buckets"), [(1_000, 1), (100_000, 25)])
def test_time_buckets_shrink_as_traffic_grows(spark, events, buckets):
    df = spark.range(events).select(
        F.timestamp_seconds(F.col("id") * 3600 / events).alias("at")
    )
    bucket_sizes = df.groupBy(time_bucket(df, "at", HOUR)).count().collect()
    assert (
        len(bucket_sizes) == buckets
        and max(size for _, size in bucket_sizes) <= MIN_BUCKET_ROWS
    )


@pytest.mark.parametrize("bucket_bits", [0, 3, 12])
def test_lead_structs_match_window_lead_across_buckets(rows, bucket_bits):
    bucket = F.shiftright("position", bucket_bits)
    actual = with_lead_structs(
        rows, ["key"], ["position"], bucket, ["position", "amount"], steps=2
    )
    window = Window.partitionBy("key").orderBy("position")
    expected_cols = [
        F.lead(F.struct("position", "amount"), offset).over(window) for offset in (1, 2)
    ]
    assert as_multiset(actual) == as_multiset(rows.select("*", *expected_cols))


def test_lead_structs_match_window_lead_when_only_some_keys_are_bucketed(rows):
    is_bucketed = F.col("key").eqNullSafe(7)
    bucket = F.when(is_bucketed, F.shiftright("position", 3))
    actual = with_lead_structs(
        rows, ["key"], ["position"], bucket, ["amount"], is_cut=is_bucketed
    )
    expected_col = F.lead(F.struct("amount")).over(
        Window.partitionBy("key").orderBy("position")
    )
    assert as_multiset(actual) == as_multiset(rows.select("*", expected_col))


def test_exceeds_bucket_size_flags_only_oversized_keys(spark):
    key_expr = (
        f"CASE WHEN id < {MIN_BUCKET_ROWS} THEN 1 WHEN id % 2 = 0 THEN 7 END AS key"
    )
    df = spark.range(4 * MIN_BUCKET_ROWS).selectExpr(key_expr)
    assert as_multiset(
        df.filter(exceeds_bucket_size(df, ["key"])).distinct()
    ) == as_multiset([(7,), (None,)])


@pytest.mark.parametrize("bucket_bits", [0, 3, 12])
def test_running_totals_carry_across_buckets(rows, bucket_bits):
    amount = F.col("amount")
    actual = with_running_totals(
        rows,
        ["key"],
        ["position"],
        F.shiftright("position", bucket_bits),
        so_far={"total": (F.sum, amount), "greatest": (F.max, amount)},
        from_here={"least_to_come": (F.min, amount)},
    )
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order("position"))
        for order in (F.asc, F.desc)
    )
    expected_cols = (
        F.sum(amount).over(asc_window),
        F.max(amount).over(asc_window),
        F.min(amount).over(desc_window),
    )
    assert as_multiset(actual) == as_multiset(rows.select("*", *expected_cols))


@pytest.mark.parametrize("by", [["amount"], ["amount", "key"], ["spread"]])
def test_rank_rows_gives_ties_equal_rank_and_sorts_output(rows, by):
    scored_df = rows.withColumn("spread", F.col("position") * 37)
    actual = rank_rows(scored_df, by, "rank").collect()
    expected = scored_df.withColumn(
        "rank", F.rank().over(Window.orderBy(*map(F.desc, by)))
    )
    assert as_multiset(actual) == as_multiset(expected)
    assert [row.rank for row in actual] == sorted(row.rank for row in actual)


@pytest.mark.parametrize("block_items", [1, 4, 256])
def test_cooccurrence_counts_are_independent_of_block_size(spark, block_items):
    rng = Random(2)
    baskets = [
        range(30),
        [5],
        *(sorted(rng.sample(range(30), 3)) for _ in range(40)),
    ] * 2
    data = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    basket_items_df = make_df(spark, data, "basket int, item int")
    actual = count_cooccurrences(basket_items_df, ["basket"], "item", block_items)
    assert as_multiset(actual) == as_multiset(
        (*pair, count) for pair, count in pair_counts.items()
    )


def test_connected_components_span_long_chains_and_cycles(spark):
    rng = Random(3)
    nodes = rng.sample(range(-200, 200), 330)
    chain = nodes[:100]
    cycle = nodes[100:137]
    random_nodes = nodes[137:329]
    isolated_node = nodes[329]
    edges = {
        **dict(zip(chain, [*chain[1:], chain[-2]])),
        **dict(zip(cycle, [*cycle[1:], cycle[0]])),
        **{node: rng.choice(random_nodes) for node in random_nodes},
        isolated_node: isolated_node,
    }
    components = {node: {node} for node in edges}
    for node, target in edges.items():
        merged = components[node] | components[target]
        components |= dict.fromkeys(merged, merged)
    actual = find_connected_components(
        make_df(spark, edges.items(), "node bigint, link bigint")
    )
    assert as_multiset(actual) == as_multiset(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_fixed_point_solver_handles_slowly_converging_system(spark):
    # Naive fixed-point iteration would need about 250,000 steps for nodes 0 and 1.
    weights = {(0, 1): 0.9999, (1, 0): 0.9999, (2, 2): 0.5, (2, 0): 0.25, (3, 4): 0.9}
    constants = [0.0001, 0.0, 0.1, 0.0, 0.0]
    terms = [(*edge, weight) for edge, weight in weights.items()]
    terms += [(0, None, 0.0001), (2, None, 0.1), (4, None, 0.0)]
    matrix = np.eye(5)
    for edge, weight in weights.items():
        matrix[edge] -= weight
    actual = dict(solve_fixed_point(make_df(spark, terms, TERMS_SCHEMA)).collect())
    expected = dict(enumerate(np.linalg.solve(matrix, constants)))
    assert actual == pytest.approx(expected, rel=1e-6, abs=0)
