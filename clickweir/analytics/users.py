"""Active user and cohort retention metrics.

Events are first deduplicated to one row per user and day, so each user's window partition is
bounded by the number of days, regardless of their event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.events import filter_complete_events

DAYS_PER_WEEK = 7


def _get_active_user_days(events: DataFrame) -> DataFrame:
    day = F.to_date("event_timestamp").alias("day")
    return filter_complete_events(events).select("user_id", day).distinct()


def count_daily_active_users(events: DataFrame) -> DataFrame:
    """Count daily active, new and rolling seven-day active users for each day with events.

    Each active day starts an interval that lasts until the user's next active day, capped at a
    week. A user's intervals never overlap, so the rolling distinct count reduces to a sum.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = F.datediff(F.lead("day").over(user_window), "day")
    intervals = (
        _get_active_user_days(events)
        .select(
            "day",
            F.lag("day").over(user_window).isNull().alias("is_new"),
            F.least(days_until_next, F.lit(DAYS_PER_WEEK)).alias("days"),
        )
        .groupBy("day", "is_new", "days")
        .agg(F.count("*").alias("users"))
    )
    daily_users = F.when(F.col("age") == 0, F.col("users")).otherwise(0)
    return (
        intervals.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("day", F.col("age")).alias("day"))
        .agg(
            F.sum(daily_users).alias("daily_users"),
            F.sum(F.when(F.col("is_new"), daily_users).otherwise(0)).alias("new_users"),
            F.sum("users").alias("weekly_users"),
        )
        .filter(F.col("daily_users") > 0)
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute daily retention rates for cohorts of users first seen on the same day."""
    cohort_day = F.min("day").over(Window.partitionBy("user_id"))
    # Every user in a cohort is active on its first day, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return (
        _get_active_user_days(events)
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_since"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_day", "days_since", cohort_size.alias("cohort_size"), "active_users"
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )
