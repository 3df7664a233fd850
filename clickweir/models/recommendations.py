"""Recommend products that similar users have interacted with."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.events import filter_complete_events
from clickweir.operators.lookup import join_lookup
from clickweir.workspace import materialize, materialize_with_metric

TOP_K = 10
NUM_CLUSTERS = 48
ITERATIONS = 8

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_GLOBAL_CLUSTER_ID = -1


def get_user_product_interactions(events: DataFrame) -> DataFrame:
    return filter_complete_events(events).select(*_USER_PRODUCT_KEY).distinct()


def recommend(
    interactions: DataFrame,
    top_k: int = TOP_K,
    num_clusters: int = NUM_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Return the `top_k` products for each user, excluding those they have interacted with.

    Users are clustered by spherical k-means on IDF-weighted product vectors. A product's score is
    the number of users in the same cluster who interacted with it, plus a fraction that breaks
    ties by global popularity.
    """
    users = _cluster_users(interactions, num_clusters, seed)
    cluster_counts = (
        join_lookup(interactions, users.select("user_id", "taste"), ["user_id"])
        .withColumn("taste", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER_ID))))
        .groupBy("taste", "product_id")
        .count()
    )
    global_count = F.max("count").over(Window.partitionBy("product_id"))
    cluster_score = F.when(F.col("taste") == _GLOBAL_CLUSTER_ID, 0).otherwise(
        F.col("count")
    )
    scores = cluster_counts.withColumn(
        "score", cluster_score + global_count / (global_count + 1)
    )
    user_clusters = users.withColumn(
        "taste", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER_ID)))
    )
    return _get_top_unseen_products(scores, user_clusters, interactions, top_k)


def recommend_most_popular(interactions: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return a popularity baseline: each user's top unseen products, ranked by user count."""
    global_cluster = F.lit(_GLOBAL_CLUSTER_ID).alias("taste")
    scores = interactions.groupBy(global_cluster, "product_id").agg(
        F.count("*").cast("double").alias("score")
    )
    user_clusters = interactions.groupBy(global_cluster, "user_id").agg(
        F.count("*").alias("touched")
    )
    return _get_top_unseen_products(scores, user_clusters, interactions, top_k)


def count_hits(recommendations: DataFrame, future_interactions: DataFrame) -> int:
    """Count the recommendations that the user later interacted with."""
    return recommendations.join(
        future_interactions, _USER_PRODUCT_KEY, "left_semi"
    ).count()


def _cluster_users(interactions: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Return each `user_id` with its cluster id (`taste`) and product count (`touched`)."""
    products = F.collect_list(F.col("product_id").cast("string")).alias("products")
    histories, num_users = materialize_with_metric(
        interactions.groupBy("user_id").agg(products, F.count("*").alias("touched")),
        F.count("*"),
    )
    if not num_users:
        return histories.select("user_id", F.lit(0).alias("taste"), "touched")
    # One feature per product, so vector size scales with the catalogue rather than with traffic.
    num_products = interactions.select("product_id").distinct().count()
    vectorizer = CountVectorizer(
        inputCol="products", outputCol="has", vocabSize=num_products
    )
    vectors = vectorizer.fit(histories).transform(histories)
    # Keep products common to all users nonzero: cosine distance is undefined for a zero vector.
    idf_weights = IDF(inputCol="has").fit(vectors).idf + 0.1
    scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="has", outputCol="features"
    )
    features = scaler.transform(vectors)
    kmeans = KMeans(
        k=num_clusters,
        maxIter=ITERATIONS,
        initMode="random",
        distanceMeasure="cosine",
        seed=seed,
        predictionCol="taste",
    )
    return materialize(
        kmeans.fit(features).transform(features).select("user_id", "taste", "touched")
    )


def _get_top_unseen_products(
    scores: DataFrame, user_clusters: DataFrame, interactions: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's `top_k` unseen products from the rankings of their clusters.

    A user with n interactions needs only the first n + `top_k` entries of each ranking, so the
    result is exact and the cost scales with the interactions rather than users times products.
    """
    sort_keys = [F.desc("score"), "product_id"]
    position = F.row_number().over(Window.partitionBy("taste").orderBy(*sort_keys))
    rankings = materialize(
        scores.select("taste", position.alias("position"), "product_id", "score")
    )
    max_position = (F.col("touched") + top_k).cast("int")
    candidate_positions = user_clusters.select(
        "user_id",
        "taste",
        F.explode(F.sequence(F.lit(1), max_position)).alias("position"),
    )
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(*sort_keys))
    return (
        join_lookup(candidate_positions, rankings, ["taste", "position"], "inner")
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.max("score").alias("score"))
        .join(interactions, _USER_PRODUCT_KEY, "left_anti")
        .select("user_id", rank.alias("place"), "product_id", "score")
        .filter(F.col("place") <= top_k)
    )
