"""Plans for training models on the archive and evaluating them on its last week."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.analytics.purchases import compute_cart_outcomes
from clickweir.functions.clock import WEEK, timestamp_literal
from clickweir.models import cart_purchase, forecast, recommendations
from clickweir.models.report import report_metrics
from clickweir.models.segments import segment_users
from clickweir.plans.run import Run
from clickweir.streaming.scoring import score_carts
from clickweir.workspace import materialize

HOLDOUT_START = datetime(2025, 3, 24)
FORECAST_TRAINING_WEEKS = 3


def _split_by_time(events: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    before_cutoff = F.col("event_timestamp") < timestamp_literal(cutoff)
    return events.filter(before_cutoff), events.filter(~before_cutoff)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def cart_purchase_model(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Train and evaluate a model that predicts whether a cart addition converts within 30 minutes.

    Training uses only events before `held_out_from`. Each holdout cart addition is returned with
    its outcome and `score`. The model and its evaluation metrics are saved.
    """
    run = Run(spark, data_dir, "cart_purchase_model")
    train_df, holdout_df = _split_by_time(run.read("event_log"), held_out_from)
    model = cart_purchase.PurchaseModel.train(train_df, run.path("model"))
    scored_df = _write_and_reload(
        model.score(compute_cart_outcomes(holdout_df)), run.output
    )
    report_metrics(
        spark, run.folder.path, cart_purchase.evaluate_predictions(scored_df)
    )
    return scored_df


def live_cart_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the purchase model on the whole archive, then score carts as they arrive on the topic.

    The stream loads the saved model and emits each distinct cart addition once. Unseen users and
    products fall back to average values.
    """
    run = Run(spark, data_dir, "live_cart_scoring")
    cart_purchase.PurchaseModel.train(run.read("event_log"), run.path("model"))
    return run.drain(score_carts(spark, run.path("model"), run.output))


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Recommend ten unseen products per customer using collaborative filtering.

    Training uses only events before `held_out_from`. Hits on the holdout set are reported
    alongside those of a most-popular baseline.
    """
    run = Run(spark, data_dir, "product_recommendations")
    train_df, holdout_df = _split_by_time(run.read("event_log"), held_out_from)
    train_interactions = materialize(
        recommendations.get_user_product_interactions(train_df)
    )
    holdout_interactions = recommendations.get_user_product_interactions(holdout_df)
    recommended_df = _write_and_reload(
        recommendations.recommend(train_interactions), run.output
    )
    metrics = {
        "hits": recommendations.count_hits(recommended_df, holdout_interactions),
        "baseline_hits": recommendations.count_hits(
            recommendations.recommend_most_popular(train_interactions),
            holdout_interactions,
        ),
    }
    report_metrics(spark, run.folder.path, metrics)
    return recommended_df


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by views, cart additions, purchases and active days.

    Segment IDs are arbitrary; use the saved centroids to interpret each segment.
    """
    run = Run(spark, data_dir, "user_segments")
    return segment_users(run.read("event_log"), run.path("centres"))


def traffic_forecast(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast one week of hourly traffic per action for streaming capacity planning.

    Training uses the three weeks before `held_out_from`. `actual` is the observed count for each
    hour of the following week.
    """
    run = Run(spark, data_dir, "traffic_forecast")
    train_start = held_out_from - FORECAST_TRAINING_WEEKS * WEEK
    events = run.read("event_log")
    forecast_df = forecast.forecast_hourly_counts(
        events, train_start, held_out_from, held_out_from + WEEK
    )
    saved_df = _write_and_reload(forecast_df, run.output)
    report_metrics(spark, run.folder.path, forecast.evaluate_forecast(saved_df))
    return saved_df.drop("baseline")
