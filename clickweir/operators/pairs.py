"""Co-occurrence counts for pairs of items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.session import get_shuffle_parallelism

BLOCK_ITEMS = 256


def count_cooccurrences(
    memberships: DataFrame,
    group_keys: Sequence[str],
    item_column: str,
    block_size: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return pairs `item_a` < `item_b` with `shared`, the number of groups containing both.

    `memberships` must contain each item at most once per group. Each group is split into blocks of
    consecutive items, and each pair of blocks forms a tile that any task can process. Identical
    tiles are deduplicated and counted before being exploded. One row therefore yields at most
    `block_size` squared pairs regardless of group size, and these are aggregated before the shuffle.
    """
    group_window = Window.partitionBy(*group_keys)
    position = F.row_number().over(group_window.orderBy(item_column)) - 1
    blocks = (
        memberships.select(
            *group_keys,
            item_column,
            F.floor(position / block_size).alias("block"),
            F.count("*").over(group_window).alias("size"),
        )
        .filter(F.col("size") > 1)
        .groupBy(*group_keys, "size", "block")
        .agg(F.sort_array(F.collect_list(item_column)).alias("items"))
    )
    last_block = F.floor((F.col("size") - 1) / block_size)
    tiles = (
        blocks.withColumn("partner", F.explode(F.sequence(F.lit(0), last_block)))
        .groupBy(
            *group_keys, F.least("block", "partner"), F.greatest("block", "partner")
        )
        .agg(
            F.min_by("items", "block").alias("lower"),
            F.max_by("items", "block").alias("upper"),
        )
        .groupBy("lower", "upper")
        .agg(F.count("*").alias("copies"))
    )
    # Tiles are small until exploded; a fixed partition count stops Spark from coalescing them.
    return (
        tiles.repartition(
            get_shuffle_parallelism(memberships.sparkSession), "lower", "upper"
        )
        .withColumn("item_a", F.explode("lower"))
        .select("item_a", F.explode("upper").alias("item_b"), "copies")
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("shared"))
    )
