"""Forecast hourly traffic from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.events import deduplicate_events
from clickweir.functions.clock import HOUR, floor_time, timestamp_literal
from clickweir.schemas import ACTIONS


def forecast_hourly_counts(
    events: DataFrame,
    train_start: datetime,
    forecast_start: datetime,
    forecast_end: datetime,
) -> DataFrame:
    """Return `actual`, `forecast` and a constant `baseline` per action and forecast hour.

    The forecast is the action's mean level times hour-of-day and day-of-week seasonal factors.
    The factors are pooled across actions, so rare actions benefit from frequent ones. Training
    uses only hours before `forecast_start` and works best on whole weeks. Event counting is
    distributed, and all later steps operate on one row per action and hour.
    """
    start = timestamp_literal(train_start)
    end = timestamp_literal(forecast_end)
    event_time = F.col("event_timestamp")
    hour = F.col("hour_start")
    event_hours = (
        deduplicate_events(
            events.filter((event_time >= start) & (event_time < end)), *ACTIONS
        )
        .select("action", floor_time(event_time, HOUR).alias("hour_start"))
        .withColumn("events", F.lit(1))
    )
    calendar = events.sparkSession.range(
        (forecast_end - train_start) // HOUR, numPartitions=1
    ).select(
        F.explode(F.lit(list(ACTIONS))), start + F.col("id") * F.lit(HOUR), F.lit(0)
    )
    hourly_counts = (
        event_hours.union(calendar)
        .groupBy("action", "hour_start")
        .agg(F.sum("events").alias("actual"))
    )

    is_train = hour < timestamp_literal(forecast_start)

    def train_mean(*keys: Column | str) -> Column:
        return F.avg(F.when(is_train, F.col("actual"))).over(Window.partitionBy(*keys))

    def seasonal_factor(key: Column) -> Column:
        return F.coalesce(F.try_divide(train_mean(key), train_mean()), F.lit(1.0))

    level = F.coalesce(train_mean("action"), F.lit(0.0))
    return hourly_counts.withColumns(
        {
            "forecast": level
            * seasonal_factor(F.hour(hour))
            * seasonal_factor(F.weekday(hour)),
            "baseline": level,
        }
    ).filter(~is_train)


def evaluate_forecast(forecast: DataFrame) -> dict:
    """Return the total absolute error of the forecast and of the baseline."""
    errors = [
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return forecast.agg(*errors).first().asDict()
