"""Find products with similar audiences, using MinHash LSH to avoid an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.events import filter_complete_events
from clickweir.operators.lookup import join_lookup
from clickweir.operators.pairs import count_cooccurrences
from clickweir.schemas import VIEW
from clickweir.session import get_shuffle_parallelism
from clickweir.workspace import materialize, materialize_with_metric

MIN_AUDIENCE = 10
MIN_SIMILARITY = 0.2
NUM_BANDS = 128

# Keeps the probability that a given slot in a product's signature is empty below 1%.
DRAWS_PER_SLOT = 5

# Sketches are exact for audiences of up to 2**12 users. For larger ones, a similarity near the
# threshold has a standard error of about 0.006, so pairs slightly below it are also accepted.
SKETCH_BITS = 12
ESTIMATE_MARGIN = 0.01

# Approximate number of sketches shuffled together in one block (at most 8 MiB).
SKETCHES_PER_BLOCK = 128

_USER_BITS = 48


def find_similar_products(
    events: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_audience: int = MIN_AUDIENCE,
    num_bands: int = NUM_BANDS,
) -> DataFrame:
    """Return product pairs with an audience Jaccard similarity of about `min_similarity` or more.

    Candidates are products that match on a band of two MinHash values, which happens with a
    probability of about their similarity squared. With the defaults, recall at the threshold is
    98%. Each candidate's similarity is then estimated with bounded-size theta sketches.
    """
    num_partitions = get_shuffle_parallelism(events.sparkSession)
    views = filter_complete_events(events, VIEW).select("product_id", "user_id")
    viewers = materialize(
        views.repartition(num_partitions, "product_id", "user_id").distinct()
    )
    audiences, num_products = materialize_with_metric(
        viewers.groupBy("product_id")
        .agg(
            F.count("*").alias("viewers"),
            F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
        .filter(F.col("viewers") >= min_audience),
        F.count("*"),
    )
    viewers_with_size = join_lookup(
        viewers, audiences.drop("sketch"), ["product_id"], "inner"
    )
    candidates = count_cooccurrences(
        _assign_lsh_buckets(viewers_with_size, num_bands), ["bucket"], "product_id"
    )
    pairs = _join_sketches(
        candidates, audiences, blocks=num_products // SKETCHES_PER_BLOCK + 1
    )

    # Both estimates come from the same sample of users, so its error cancels in their ratio.
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_BITS + 2)
    )
    similarity = intersection_size / union_size
    return pairs.select(
        "product_a",
        "product_b",
        "viewers_a",
        "viewers_b",
        similarity.alias("approx_similarity"),
    ).filter(F.col("approx_similarity") >= min_similarity - ESTIMATE_MARGIN)


def _join_sketches(
    candidates: DataFrame, audiences: DataFrame, blocks: int
) -> DataFrame:
    """Add both products' `viewers_*` and `sketch_*` columns to each pair after its last shuffle.

    A product's sketch is shuffled once per block containing its candidates, not once per candidate.
    """
    num_partitions = get_shuffle_parallelism(candidates.sparkSession)

    def block_id(product_col: str) -> Column:
        return F.pmod(F.xxhash64(product_col), F.lit(blocks)).alias("block")

    candidates_by_block = materialize(
        candidates.select(
            F.col("item_a").alias("product_a"), block_id("item_b"), "item_b"
        )
        .repartition(num_partitions, "product_a", "block")
        .groupBy("product_a", "block")
        .agg(F.collect_list("item_b").alias("partners"))
    )
    entry = F.struct("product_id", F.struct("viewers", "sketch"))
    sketch_maps = audiences.groupBy(block_id("product_id")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("shelf")
    )
    audiences_a = audiences.toDF("product_a", "viewers_a", "sketch_a")
    audience_b = F.col("shelf")[F.col("product_b")]
    return (
        join_lookup(
            join_lookup(candidates_by_block, audiences_a, ["product_a"]),
            materialize(sketch_maps),
            ["block"],
        )
        .withColumn("product_b", F.explode("partners"))
        .withColumns(
            {"viewers_b": audience_b["viewers"], "sketch_b": audience_b["sketch"]}
        )
    )


def _assign_lsh_buckets(viewers: DataFrame, num_bands: int) -> DataFrame:
    """Assign each product one LSH `bucket` per band, given its viewers and audience size.

    Each user hashes to the same unbounded sequence of slots for all products, and each slot keeps
    the viewer with the earliest draw (Dahlgaard, Knudsen and Thorup, 2017). A large audience fills
    its slots on the first draw, so the cost is about one row per viewer regardless of band count.
    Bands filled by a single user are dropped, as a crawler would put every product in one bucket.
    """
    num_slots = 2 * num_bands
    num_draws = F.ceil(DRAWS_PER_SLOT * num_slots / F.col("viewers"))
    slot = F.pmod(F.xxhash64("user_id", "draw"), F.lit(num_slots))
    user_hash = F.shiftrightunsigned(F.xxhash64("user_id"), 64 - _USER_BITS)
    hash_value = F.shiftleft("draw", _USER_BITS) + user_hash
    left, right = (
        F.min(F.when(slot % 2 == parity, hash_value)) % 2**_USER_BITS
        for parity in (0, 1)
    )
    return (
        viewers.withColumn("draw", F.explode(F.sequence(F.lit(1), num_draws)))
        .groupBy("product_id", F.shiftright(slot, 1).alias("band"))
        .agg(left.alias("left"), right.alias("right"))
        .filter(F.col("left") != F.col("right"))
        .select("product_id", F.xxhash64("band", "left", "right").alias("bucket"))
    )
