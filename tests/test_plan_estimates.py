"""Test sketch estimates and iterative solutions against exact brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweir.analytics.audiences import find_similar_products
from clickweir.analytics.traffic import find_heavy_hitters
from clickweir.functions.clock import timestamp_literal
from tests.support import (
    START,
    assert_no_rows,
    assert_same_rows,
    parametrize_plans,
    value,
)


def assert_close_counts(db, approx_sql: str, exact_sql: str) -> None:
    """Assert that counts match within tolerance. Both queries return key columns, then a count."""
    actual, expected = (
        {row[:-1]: row[-1] for row in db.sql(query).fetchall()}
        for query in (approx_sql, exact_sql)
    )
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


@parametrize_plans("window_unique_users_approx")
def test_unique_users_per_window(db):
    key_cols = "action, window_start, window_end"
    grouping_sql = "FROM customer_events WHERE event_timestamp IS NOT NULL GROUP BY ALL"
    assert_same_rows(
        db,
        f"SELECT {key_cols}, messages FROM result",
        f"SELECT {key_cols}, count(*) {grouping_sql}",
    )
    exact_sql = f"SELECT {key_cols}, count(DISTINCT user_id) {grouping_sql}"
    assert_close_counts(db, f"SELECT {key_cols}, approx_users FROM result", exact_sql)


@parametrize_plans("product_reach_approx")
def test_reach_per_week_and_overall(db):
    exact_sql = """
        SELECT product_id, date_trunc('week', day)::DATE AS week, count(DISTINCT user_id)
        FROM archived_events WHERE action = 'view'
        GROUP BY GROUPING SETS ((product_id, week), (product_id))"""
    assert_close_counts(db, "FROM result", exact_sql)


@parametrize_plans("arrival_delay_quantiles")
def test_delay_percentiles_are_within_rank_error_bound(db):
    delays_sql = """
        SELECT received_at::DATE AS day,
               (epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6 AS delay
        FROM (SELECT DISTINCT * FROM event_log WHERE event_timestamp IS NOT NULL)"""
    counts_sql = f"SELECT day, unnest([50, 90, 95, 99]), count(*) FROM ({delays_sql}) GROUP BY day"
    assert_same_rows(db, "SELECT day, percentile, records FROM result", counts_sql)
    violations_sql = f"""
        SELECT day, percentile, records FROM result JOIN ({delays_sql}) USING (day) GROUP BY ALL
        HAVING count(*) FILTER (delay <= delay_seconds) < (percentile / 100 - 0.001) * records - 1
            OR count(*) FILTER (delay < delay_seconds) > (percentile / 100 + 0.001) * records + 1"""
    assert_no_rows(db, violations_sql)


@parametrize_plans("heavy_hitters_approx")
def test_heavy_hitters_are_complete_and_within_error_bound(db):
    comparison_sql = """
        SELECT * FROM (
            SELECT dimension, id, count(*) AS n, sum(n) OVER (PARTITION BY dimension) AS total
            FROM (SELECT unnest(['user', 'product']) AS dimension,
                         unnest([user_id, product_id]) AS id
                  FROM event_log)
            WHERE id IS NOT NULL GROUP BY dimension, id
        ) FULL JOIN result USING (dimension, id)"""
    assert_no_rows(
        db,
        f"{comparison_sql} WHERE n IS NULL OR (approx_rows IS NULL AND n >= 0.01 * total)",
    )
    assert_no_rows(
        db, f"{comparison_sql} WHERE approx_rows IS NOT NULL AND n < 0.009 * total"
    )
    assert_no_rows(
        db,
        f"{comparison_sql} WHERE total_rows <> total OR abs(approx_rows - n) > 0.001 * total",
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 1000 < 10 THEN -1 WHEN id % 1000 < 18 THEN -2 ELSE id END AS user_id"
    events = spark.range(1_000_000).selectExpr(
        user_id_expr, "nullif(id, 0) AS product_id"
    )
    [actual] = find_heavy_hitters(events).collect()
    assert actual == ("user", -1, pytest.approx(10_000, abs=500), 1_000_000)


@parametrize_plans("similar_audiences_approx")
def test_audience_similarity_approximates_exact_jaccard(db):
    exact_sql = """
        WITH viewers AS (
            SELECT *, count(*) OVER (PARTITION BY product_id) AS size
            FROM (SELECT DISTINCT product_id, user_id FROM archived_events WHERE action = 'view')
            QUALIFY size >= 10)
        SELECT a.product_id, b.product_id, a.size, b.size, count(*) / (a.size + b.size - count(*))
        FROM viewers a JOIN viewers b USING (user_id) WHERE a.product_id < b.product_id
        GROUP BY 1, 2, 3, 4 HAVING count(*) / (a.size + b.size - count(*)) >= 0.15"""
    actual, expected = (
        {row[:-1]: row[-1] for row in db.sql(query).fetchall()}
        for query in ("FROM result", exact_sql)
    )
    assert len(actual) == value(db, "SELECT count(*) FROM result")
    assert actual == pytest.approx(
        {pair: expected.get(pair) for pair in actual}, abs=0.03
    )
    expected_pairs = {
        pair for pair, similarity in expected.items() if similarity >= 0.2
    }
    assert len(expected_pairs & actual.keys()) >= int(0.95 * len(expected_pairs))


def test_similarity_is_accurate_when_audiences_exceed_sketch_capacity(spark):
    # Each product's viewers are a range of user IDs, offset slightly from the previous product's.
    num_products, size, offset = 20, 30_000, 1_500
    views = spark.range(num_products * size).selectExpr(
        f"2 + id % {size} + {offset} * (id div {size}) AS user_id",
        f"id div {size} AS product_id",
    )
    events = views.withColumns(
        {"action": F.lit("view"), "event_timestamp": timestamp_literal(START)}
    )
    actual = {
        row[:2]: row.approx_similarity
        for row in find_similar_products(events).collect()
    }
    expected = {
        (a, b): (size - offset * (b - a)) / (size + offset * (b - a))
        for b in range(num_products)
        for a in range(b)
    }
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=0.03)
    expected_pairs = {
        pair for pair, similarity in expected.items() if similarity >= 0.2
    }
    assert len(expected_pairs & actual.keys()) >= 0.95 * len(expected_pairs)


@parametrize_plans("product_navigation_rank")
def test_navigation_rank_matches_pagerank_power_iteration(db):
    inbound_sql = """
        SELECT viewed, coalesce(sum(moves), 0)
        FROM (SELECT DISTINCT product_id AS viewed FROM archived_events WHERE action = 'view')
        LEFT JOIN product_moves ON destination = viewed GROUP BY viewed"""
    assert_same_rows(db, "SELECT product_id, moves_in FROM result", inbound_sql)
    result = db.sql("FROM result ORDER BY product_id").fetchnumpy()
    transitions = db.sql("FROM product_moves").fetchnumpy()
    product_ids = result["product_id"]
    if not len(product_ids):
        return
    source = np.searchsorted(product_ids, transitions["product_id"])
    target = np.searchsorted(product_ids, transitions["destination"])
    transition_probs = (
        transitions["moves"]
        / np.bincount(source, transitions["moves"], len(product_ids))[source]
    )
    scores = np.full(len(product_ids), 1 / len(product_ids))
    for _ in range(300):
        scores = 0.85 * np.bincount(
            target, scores[source] * transition_probs, len(product_ids)
        )
        scores += (1 - scores.sum()) / len(product_ids)
    np.testing.assert_allclose(result["score"], scores, rtol=1e-9)


@parametrize_plans("purchase_reach_probability")
def test_purchase_probabilities_match_fixed_point_iteration(db):
    counts_sql = "SELECT product_id, count(*) FROM archived_events WHERE action = 'view' GROUP BY ALL"
    assert_same_rows(db, "SELECT product_id, views FROM result", counts_sql)
    views = db.sql("""
        SELECT product_id, coalesce(lead(product_id) OVER visit, 0) AS next_product,
               CASE WHEN lead(event_timestamp) OVER visit <= event_timestamp + INTERVAL 30 MINUTES
                    THEN lead(action) OVER visit ELSE 'leave' END AS outcome
        FROM archived_events WHERE action IN ('view', 'purchase')
        WINDOW visit AS (PARTITION BY user_id ORDER BY event_timestamp, action DESC, product_id)
        QUALIFY action = 'view'""").fetchnumpy()
    result = db.sql("FROM result ORDER BY product_id").fetchnumpy()
    product_ids = result["product_id"]
    source = np.searchsorted(product_ids, views["product_id"])
    target = np.searchsorted(product_ids, views["next_product"])
    next_is_purchase = views["outcome"] == "purchase"
    next_is_view = views["outcome"] == "view"
    prev_probs = None
    probs = np.zeros(len(product_ids))
    while not np.array_equal(prev_probs, probs):
        per_view_probs = next_is_purchase + next_is_view * probs[target * next_is_view]
        prev_probs = probs
        probs = np.bincount(source, per_view_probs, len(product_ids)) / result["views"]
    np.testing.assert_allclose(result["probability"], probs, rtol=0, atol=1e-9)
    assert not result["probability"][probs == 0].any()
