"""Exact Jaccard verification of all candidate pairs in each star, without enumerating the pairs.

A star is a leader and its candidate duplicates. Each node's full shingle set is first compared
with its best leader's only, which is linear in the star size, and the verified edges are merged
into connected components. Members of a star that are in different components may still match.
Those sharing too few shingles with other components are pruned, and the rest are compared in
tiles of bounded size, which emit only edges that merge components.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.blocks import sizes_to_offsets
from clickweir.llm.components import replace_with_root, connected_components
from clickweir.operators.lookup import SALT, HotKeys, join_lookup
from clickweir.session import get_shuffle_parallelism
from clickweir.workspace import materialize

TILE_SHINGLES = 2**18

# Fixed weight added to each set's shingle count, which bounds the number of sets per tile.
_SET_OVERHEAD = 64
_SIDES = ("left", "right")
_TILES_PER_TASK = 8


def find_verified_components(
    stars: DataFrame, shingle_sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return each `node` and its component `root`, given (`leader`, `node`) pairs and shingles."""
    first_pass_pairs = materialize(
        stars.groupBy("node").agg(F.min("leader").alias("leader"))
    )
    hot_keys = HotKeys(first_pass_pairs, ["leader"])
    leader_sets = hot_keys.copy(shingle_sets.toDF("leader", "leader_shingles"))
    overlap = F.size(F.array_intersect("shingles", "leader_shingles")).cast("long")
    size_sum = (F.size("shingles") + F.size("leader_shingles")).cast("long")
    roots = connected_components(
        hot_keys.spread(first_pass_pairs)
        .join(shingle_sets.hint("merge"), "node")
        .join(leader_sets.hint("merge"), ["leader", SALT])
        .filter(_is_similar(overlap, size_sum, threshold))
        .select(F.col("node").alias("one"), F.col("leader").alias("other"))
    )

    # A leader needs a second pass only if some of its nodes were compared with a different leader.
    unchecked_pairs = stars.join(
        first_pass_pairs.hint("merge"), ["node", "leader"], "left_anti"
    )
    leaders = unchecked_pairs.select("leader", F.col("leader").alias("node")).distinct()
    members = stars.unionByName(leaders).withColumn("component", F.col("node"))
    members = _filter_multi_component_stars(
        replace_with_root(members, roots, "component")
    )
    if members.isEmpty():
        return roots
    linkable_nodes = _filter_linkable_nodes(members, shingle_sets, threshold)
    members = _filter_multi_component_stars(
        join_lookup(members, linkable_nodes, ["node"], "inner")
    )
    if members.isEmpty():
        return roots
    edges = (
        _assign_tiles(members, tile_shingles)
        .join(shingle_sets.hint("merge"), "node")
        .groupBy("leader", "left", "right")
        .applyInArrow(
            lambda tile: _find_tile_links(tile, threshold), "one long, other long"
        )
    )
    return connected_components(edges, roots)


def _is_similar(overlap, size_sum, threshold: Fraction):
    """Check that Jaccard overlap / (size_sum - overlap) >= threshold, on Columns or arrays."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= size_sum * numerator


def _filter_multi_component_stars(members: DataFrame) -> DataFrame:
    """Return the members of stars that span multiple components."""
    return materialize(_filter_multi_value_keys(members, "leader", "component"))


def _filter_multi_value_keys(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the rows whose key has more than one distinct value."""
    keys = (
        df.groupBy(key)
        .agg((F.min(value) < F.max(value)).alias("mixed"))
        .filter("mixed")
    )
    return join_lookup(df, materialize(keys.select(key)), [key], "left_semi")


def _filter_linkable_nodes(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `node` and `weight` for sets that overlap enough with the union of other components.

    This prunes, in linear time, documents that only have a passage in common.
    """
    shingles = (
        members.select("node", "component")
        .distinct()
        .join(shingle_sets.hint("merge"), "node")
        .select(
            "node", "component", F.size("shingles").alias("size"), F.explode("shingles")
        )
    )
    return materialize(
        _filter_multi_value_keys(shingles, "col", "component")
        .groupBy("node", "size")
        .count()
        .filter(_is_similar(F.col("count"), F.col("count") + F.col("size"), threshold))
        .select("node", (F.col("size") + _SET_OVERHEAD).alias("weight"))
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition each star's members into blocks and replicate them to tiles (block pairs).

    The last blocks are reserved for the heaviest component and need no comparison with each other.
    A block holds about `tile_shingles` shingles, or fewer if needed to give the tasks enough tiles.
    """
    total_weight = members.agg(F.sum("weight")).first()[0]
    target_tiles = _TILES_PER_TASK * get_shuffle_parallelism(members.sparkSession)
    block_weight = min(tile_shingles, total_weight / math.sqrt(2 * target_tiles))

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_weight)

    layouts = (
        members.groupBy("leader", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("main"),
            count_blocks(F.max("weight")).alias("main_blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
        )
    )
    in_main = F.col("component") == F.col("main")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(in_main, other_blocks + F.pmod(node_hash, main_blocks))
    num_partners = other_blocks + F.when(in_main, 0).otherwise(main_blocks)
    return (
        join_lookup(members, materialize(layouts), ["leader"], "inner")
        .withColumn("block", block.otherwise(F.pmod(node_hash, other_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .select("leader", "left", "right", "block", "node", "component")
    )


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare the left and right blocks' shingle sets and return edges that merge components."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingles = sets.flatten().dictionary_encode().indices.to_numpy()
    offsets = sizes_to_offsets(sizes)
    on_left, on_right = (
        tile["block"].to_numpy() == tile[side][0].as_py() for side in _SIDES
    )
    right_shingles = shingles[np.repeat(on_right, sizes)].astype(np.intp)
    right_starts = sizes_to_offsets(sizes[on_right])[:-1]

    components = tile["component"].to_numpy().copy()
    edges = []
    shingle_mask = np.zeros(len(shingles), np.int32)
    for row in np.flatnonzero(on_left):
        component = components[row]
        if (components[on_right] == component).all():
            continue
        shingle_mask[shingles[offsets[row] : offsets[row + 1]]] = 1
        overlap = np.add.reduceat(
            shingle_mask[right_shingles], right_starts, dtype=np.int32
        )
        shingle_mask[shingles[offsets[row] : offsets[row + 1]]] = 0
        is_match = _is_similar(
            overlap.astype(np.int64), sizes[row] + sizes[on_right], threshold
        )
        matched_components = np.setdiff1d(components[on_right][is_match], component)
        edges += [(component, matched) for matched in matched_components]
        components[np.isin(components, matched_components)] = component
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})
