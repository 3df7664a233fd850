"""Tests that models return the expected rows on any input and beat baselines on large datasets."""

import numpy as np
import pytest

from clickweir.models.segments import segment_users
from clickweir.schemas import event_schema
from tests.support import (
    assert_no_rows,
    assert_same_rows,
    at,
    parametrize_plans,
    make_df,
    value,
)

HOLDOUT_START_SQL = "TIMESTAMP '2025-03-24'"
TRAINING_PAIRS_SQL = f"SELECT DISTINCT user_id, product_id FROM archived_events WHERE day < {HOLDOUT_START_SQL}"

on_large_tables = pytest.mark.parametrize("runs", ["sf0.1"], indirect=True)


def carts(events_table: str) -> str:
    return f"""
        SELECT user_id, product_id, event_timestamp AS cart_time, EXISTS (
            FROM {events_table} p
            WHERE p.action = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
              AND p.event_timestamp - c.event_timestamp
                  BETWEEN INTERVAL 0 DAYS AND INTERVAL 30 MINUTES
        ) AS purchased
        FROM {events_table} c WHERE action = 'add_to_cart'"""


def area_under_roc(db, predictions: str) -> float:
    ranked_sql = f"""
        SELECT purchased,
               rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS place
        FROM {predictions}"""
    rank_sums_sql = f"SELECT count(*), sum(place) FROM ({ranked_sql}) GROUP BY purchased ORDER BY purchased"
    (n_negative, _), (n_positive, positive_rank_sum) = db.sql(rank_sums_sql).fetchall()
    return (positive_rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@parametrize_plans("cart_purchase_model")
def test_every_holdout_cart_is_labelled_and_scored(db):
    holdout_sql = (
        f"FROM ({carts('archived_events')}) WHERE cart_time >= {HOLDOUT_START_SQL}"
    )
    assert_same_rows(db, "SELECT * EXCLUDE (score) FROM result", holdout_sql)
    assert_no_rows(db, "FROM result WHERE score IS NULL OR score NOT BETWEEN 0 AND 1")


@on_large_tables
@parametrize_plans("cart_purchase_model")
def test_cart_scores_meet_auc_threshold_and_are_calibrated(db):
    assert area_under_roc(db, "result") >= 0.60
    assert value(db, "SELECT abs(avg(score) - avg(purchased::INT)) FROM result") <= 0.05


@parametrize_plans("live_cart_scoring")
def test_every_streamed_cart_is_scored_once(db):
    expected_sql = f"SELECT * EXCLUDE (purchased) FROM ({carts('streamed_events')})"
    assert_same_rows(db, "SELECT * EXCLUDE (score) FROM result", expected_sql)
    assert_no_rows(db, "FROM result WHERE score IS NULL OR score NOT BETWEEN 0 AND 1")


@on_large_tables
@parametrize_plans("live_cart_scoring")
def test_streamed_cart_scores_meet_auc_threshold(db):
    labelled_sql = f"result JOIN ({carts('streamed_events')}) USING (user_id, product_id, cart_time)"
    assert area_under_roc(db, labelled_sql) >= 0.57


@parametrize_plans("product_recommendations")
def test_recommends_top_ten_unseen_products_per_user_in_score_order(db):
    expected_ranks_sql = f"""
        SELECT user_id, unnest(generate_series(1, least(10, products - touched))) FROM (
            SELECT user_id, count(*) AS touched,
                   (SELECT count(DISTINCT product_id) FROM ({TRAINING_PAIRS_SQL})) AS products
            FROM ({TRAINING_PAIRS_SQL}) GROUP BY user_id)"""
    assert_same_rows(db, "SELECT user_id, place FROM result", expected_ranks_sql)
    assert_no_rows(
        db, f"FROM result SEMI JOIN ({TRAINING_PAIRS_SQL}) USING (user_id, product_id)"
    )
    assert_no_rows(
        db, f"FROM result ANTI JOIN ({TRAINING_PAIRS_SQL}) USING (product_id)"
    )
    assert_no_rows(
        db, "SELECT user_id, product_id FROM result GROUP BY ALL HAVING count(*) > 1"
    )
    score_increases = "score > lag(score) OVER (PARTITION BY user_id ORDER BY place)"
    assert_no_rows(db, f"FROM result QUALIFY {score_increases}")


@on_large_tables
@parametrize_plans("product_recommendations")
def test_recommendations_beat_popularity_baseline(db):
    popularity_sql = f"SELECT product_id FROM ({TRAINING_PAIRS_SQL}) GROUP BY 1 ORDER BY count(*) DESC, 1"
    popular = [product for (product,) in db.sql(popularity_sql).fetchall()]
    baseline = set()
    history_sql = (
        f"SELECT user_id, list(product_id) FROM ({TRAINING_PAIRS_SQL}) GROUP BY ALL"
    )
    for user, history in db.sql(history_sql).fetchall():
        seen = set(history)
        unseen = [
            product for product in popular[: len(seen) + 10] if product not in seen
        ]
        baseline |= {(user, product) for product in unseen[:10]}
    holdout_sql = f"SELECT user_id, product_id FROM archived_events WHERE day >= {HOLDOUT_START_SQL}"
    holdout_pairs = set(db.sql(holdout_sql).fetchall())
    recommended = set(db.sql("SELECT user_id, product_id FROM result").fetchall())
    assert len(recommended & holdout_pairs) >= 1.2 * len(baseline & holdout_pairs)


@parametrize_plans("user_segments")
def test_every_user_has_a_profile_and_a_segment(db):
    profiles_sql = """
        SELECT user_id, count(*) FILTER (action = 'view'), count(*) FILTER (action = 'add_to_cart'),
               count(*) FILTER (action = 'purchase'), count(DISTINCT day)
        FROM archived_events GROUP BY user_id"""
    assert_same_rows(db, "SELECT * EXCLUDE (segment) FROM result", profiles_sql)
    assert_no_rows(
        db, "FROM result WHERE segment IS NULL OR segment NOT BETWEEN 0 AND 4"
    )


@pytest.mark.parametrize("users", [1, 2])
def test_assigns_distinct_segments_when_fewer_users_than_segments(spark, output, users):
    views = [
        (user + 2, 10, "view", at(n)) for user in range(users) for n in range(user + 1)
    ]
    segmented = segment_users(make_df(spark, views, event_schema("bigint")), output)
    assert sorted(row.segment for row in segmented.collect()) == list(range(users))
    assert spark.read.parquet(output).count() == users


@on_large_tables
@parametrize_plans("user_segments")
def test_segments_have_low_within_cluster_variance(db):
    rows = np.array(db.sql("SELECT * EXCLUDE (user_id) FROM result").fetchall())
    features = np.log1p(rows[:, :4])
    segments = rows[:, 4]
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[segments]) ** 2).sum() <= 0.25 * total_sum_of_squares


@parametrize_plans("traffic_forecast")
def test_forecast_covers_every_hour_of_holdout_week(db):
    hourly_counts_sql = f"""
        SELECT hours.*, count(user_id)
        FROM (SELECT unnest(['view', 'add_to_cart', 'purchase']) AS action, range AS hour
              FROM range({HOLDOUT_START_SQL}, {HOLDOUT_START_SQL} + INTERVAL 7 DAYS, INTERVAL 1 HOUR)) hours
        LEFT JOIN archived_events e
               ON e.action = hours.action AND date_trunc('hour', event_timestamp) = hour
        GROUP BY ALL"""
    assert_same_rows(db, "SELECT * EXCLUDE (forecast) FROM result", hourly_counts_sql)
    assert_no_rows(
        db,
        "FROM result WHERE NOT coalesce(isfinite(forecast) AND forecast >= 0, false)",
    )


@on_large_tables
@parametrize_plans("traffic_forecast")
def test_forecast_beats_mean_baseline(db):
    error_ratio_sql = f"""
        SELECT sum(abs(forecast - actual)) / sum(abs(mean - actual))
        FROM result JOIN (
            SELECT action, count(*) / 504 AS mean FROM archived_events
            WHERE day >= {HOLDOUT_START_SQL} - INTERVAL 21 DAYS AND day < {HOLDOUT_START_SQL} GROUP BY action
        ) USING (action)"""
    assert value(db, error_ratio_sql) <= 0.8
