"""Queries on the result table of ten-minute window counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.events import is_customer
from clickweir.operators.ranking import rank_rows, rank_low_cardinality_rows
from clickweir.schemas import COUNT_KEY, TEST_ACCOUNT

LOOKUP_SQL = """
    SELECT * FROM IDENTIFIER(:name)
    WHERE user_id = :user_id AND product_id = :product_id AND action = :action"""
LEADERBOARD_SQL = f"SELECT * FROM IDENTIFIER(:name) WHERE user_id != {TEST_ACCOUNT}"


def lookup(counts: DataFrame, user_id: int, product_id: int, action: str) -> DataFrame:
    """Return the windows for the given user, product and action, ranked by descending count."""
    matches = counts.filter(
        (F.col("user_id") == user_id)
        & (F.col("product_id") == product_id)
        & (F.col("action") == action)
    )
    return rank_low_cardinality_rows(matches, "count", "count_rank")


def build_leaderboard(counts: DataFrame) -> DataFrame:
    """Rank all customer counts in descending order."""
    return rank_rows(counts.filter(is_customer()), ["count"], "count_rank")


def query_counts_table(
    spark: SparkSession, table_name: str, user_id: int, product_id: int, action: str
) -> DataFrame:
    """Run `lookup` and `build_leaderboard` as SQL on a table, labelling results by `question`."""
    params = {
        "name": table_name,
        "user_id": user_id,
        "product_id": product_id,
        "action": action,
    }
    results = {
        "lookup": rank_low_cardinality_rows(
            spark.sql(LOOKUP_SQL, params), "count", "count_rank"
        ),
        "leaderboard": rank_rows(
            spark.sql(LEADERBOARD_SQL, {"name": table_name}), ["count"], "count_rank"
        ),
    }
    labelled = [
        df.select(F.lit(label).alias("question"), "*") for label, df in results.items()
    ]
    return labelled[0].union(labelled[1])


def build_daily_rollup(counts: DataFrame) -> DataFrame:
    """Roll up customer event and user counts by day, action and product, labelled by `grain`."""
    per_user = (
        counts.filter(is_customer())
        .groupBy(*COUNT_KEY)
        .agg(F.max("count").alias("count"))
        .withColumn("day", F.to_date("window_start"))
    )
    grain = (
        F.when(F.grouping("day") == 1, "all")
        .when(F.grouping("action") == 1, "day")
        .when(F.grouping("product_id") == 1, "action")
        .otherwise("product")
    )
    return (
        per_user.rollup("day", "action", "product_id")
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .select("grain", "day", "action", "product_id", "event_count", "user_count")
    )
