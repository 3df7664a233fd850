"""User segmentation by views, cart additions, purchases and active days."""

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.events import deduplicate_events
from clickweir.schemas import ADD_TO_CART, PURCHASE, VIEW
from clickweir.workspace import materialize_with_metric

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("views", "carts", "purchases", "active_days")


def build_user_profiles(events: DataFrame) -> DataFrame:
    action = F.col("action")
    return (
        deduplicate_events(events)
        .groupBy("user_id")
        .agg(
            F.count_if(action == VIEW).alias("views"),
            F.count_if(action == ADD_TO_CART).alias("carts"),
            F.count_if(action == PURCHASE).alias("purchases"),
            F.count_distinct(F.to_date("event_timestamp")).alias("active_days"),
        )
    )


def segment_users(
    events: DataFrame,
    centroids_path: str,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Assign each user profile a k-means `segment` and write the centroids to a new directory.

    Features are log1p-transformed so that a few very active users do not form their own clusters.
    The centroids are saved on the same log scale.
    """
    profiles, user_count = materialize_with_metric(
        build_user_profiles(events), F.count("*")
    )
    if not user_count:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS)))
    )
    # Spark's default, the block solver, can fail when there are fewer points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    )
    model = kmeans.fit(features_df)
    centroids = [
        {"segment": segment, **dict(zip(FEATURE_COLUMNS, centroid.tolist()))}
        for segment, centroid in enumerate(model.clusterCenters())
    ]
    centroids_df = events.sparkSession.createDataFrame(pa.Table.from_pylist(centroids))
    centroids_df.write.parquet(centroids_path)
    return model.transform(features_df).drop("features")
