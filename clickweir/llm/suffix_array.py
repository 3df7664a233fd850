"""Distributed suffix array construction and repeat detection over integer sequences.

Input sequences are materialized rows with a unique `seq` and non-negative `symbols`. A suffix is
identified by (`seq`, `pos`) and extends to the end of its sequence. One suffix is earlier than
another if its (`seq`, `pos`) pair is smaller.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.llm.blocks import prepare_workers
from clickweir.llm.rows import with_ordered_ids
from clickweir.operators.lookup import join_lookup
from clickweir.operators.sequence import with_lead_structs
from clickweir.workspace import materialize

BLOCK_BITS = 16

_END_SENTINEL = -1
_SCAN_COLUMNS = ("first", "place", "seq", "pos", "lcp", "match")
_SCAN_SCHEMA = ", ".join(f"{name} long" for name in _SCAN_COLUMNS) + ", open boolean"


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes by prefix doubling.

    `place` increases in sort order, with ties broken by (`seq`, `pos`). Each pass doubles the depth
    by ranking the distinct pairs of ranks at `pos` and `pos + depth`. Duplicate pairs are ranked
    only once, and a sequence is skipped once the depth reaches its length.

    Each suffix carries its `ranks` at depths 1, 2, 4, ... up to the first depth that covers it, its
    `first` symbol, and the preceding symbol in `before`.
    """
    max_length = sequences.agg(F.max(F.size("symbols"))).first()[0] or 0
    ranked = _explode_positions(
        sequences.select("seq", F.col("symbols").alias("ranks")), depth=1
    )
    levels = [ranked.withColumn("before", F.get("ranks", F.col("pos") - 1))]
    depth = 1
    while depth < max_length:
        next_rank = F.coalesce(
            F.get("ranks", F.col("pos") + depth), F.lit(_END_SENTINEL)
        ).alias("onward")
        pairs = ranked.filter(F.size("ranks") > depth).select(
            "seq", "pos", "rank", next_rank
        )
        pair_cols = ["rank", "onward"]
        new_ranks = with_ordered_ids(
            pairs.select(*pair_cols).distinct(), "new_rank", pair_cols
        )
        by_sequence = join_lookup(pairs, new_ranks, pair_cols, "inner").groupBy("seq")
        ranked = _explode_positions(
            materialize(by_sequence.agg(_collect_ordered_ranks("pos", "new_rank"))),
            2 * depth,
        )
        levels.append(ranked.filter(F.size("ranks") - F.col("pos") > depth))
        depth *= 2
    suffixes = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels)
        .groupBy("seq", "pos")
        .agg(_collect_ordered_ranks("depth", "rank"), F.max("before").alias("before"))
        .withColumn("first", F.col("ranks")[0])
    )
    return with_ordered_ids(suffixes, "place", ["first", "ranks", "seq", "pos"])


def build_lcp_array(sequences: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return the suffix array with `lcp`, each suffix's longest common prefix length with the next.

    If both suffixes have the same preceding symbol, the LCP is one less than at the previous
    position. Only the remaining pairs are compared, up to the bound implied by their ranks, for
    O(n log n) total work (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array",
    2009).
    """
    blocks = (
        build_suffix_array(sequences)
        .withColumn("block", F.shiftright("place", block_bits))
        .repartitionByRange("first", "block")
    )
    lead_cols = ["seq", "pos", "before", "ranks"]
    neighbours = materialize(
        with_lead_structs(
            blocks, ["first"], ["place"], F.col("block"), lead_cols
        ).select(
            "first",
            "place",
            "seq",
            "pos",
            F.col("next_1.seq").alias("next_seq"),
            F.col("next_1.pos").alias("next_pos"),
            F.coalesce(F.col("before") == F.col("next_1.before"), F.lit(False)).alias(
                "inherits"
            ),
            F.pow(2, _common_prefix_length("ranks", "next_1.ranks"))
            .cast("int")
            .alias("bound"),
        )
    )
    needs_comparison = F.col("next_seq").isNotNull() & ~F.col("inherits")
    pairs = neighbours.filter(needs_comparison)
    for side in ("", "next_"):
        symbols = sequences.select(F.col("seq").alias(f"{side}seq"), "symbols").hint(
            "merge"
        )
        prefix = F.slice("symbols", F.col(f"{side}pos") + 1, F.col("bound"))
        pairs = pairs.join(symbols, f"{side}seq")
        pairs = pairs.withColumn(f"{side}prefix", prefix).drop("symbols")

    irreducible_lcp = F.coalesce(
        _common_prefix_length("prefix", "next_prefix"), F.lit(0)
    )
    match_end = F.when(~F.col("inherits"), F.col("pos") + irreducible_lcp)
    lcp = F.max(match_end).over(Window.partitionBy("seq").orderBy("pos")) - F.col("pos")
    return (
        pairs.unionByName(
            neighbours.filter(~needs_comparison), allowMissingColumns=True
        )
        .repartition("seq")
        .select("first", "place", "seq", "pos", lcp.alias("lcp"))
    )


def find_longest_earlier_matches(
    sequences: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return suffixes that share a prefix with an earlier suffix, with the longest length in `match`.

    Suffixes with a common prefix form an LCP interval, in which every occurrence but the earliest
    is a duplicate. Intervals are resolved in blocks of 2**`block_bits` `place` values. For intervals
    that cross a block boundary, only the earliest suffixes are passed to the cross-block merge.
    """
    prepare_workers(sequences.sparkSession)
    block_matches = materialize(
        build_lcp_array(sequences, block_bits)
        .withColumn("match", F.lit(0))
        .groupBy(F.shiftright("place", block_bits))
        .applyInArrow(_resolve_intervals, _SCAN_SCHEMA)
    )
    cross_block_groups = block_matches.filter("open").groupBy("first")
    return (
        block_matches.filter(~F.col("open"))
        .unionByName(cross_block_groups.applyInArrow(_resolve_intervals, _SCAN_SCHEMA))
        .filter(F.col("match") > 0)
        .select("seq", F.col("pos").cast("int"), F.col("match").cast("int"))
    )


def _explode_positions(ranked: DataFrame, depth: int) -> DataFrame:
    positions = F.posexplode("ranks").alias("pos", "rank")
    return ranked.select("*", positions, F.lit(depth).alias("depth"))


def _collect_ordered_ranks(order_col: str, rank_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, rank_col)))[rank_col].alias(
        "ranks"
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _resolve_intervals(suffixes: pa.Table) -> pa.Table:
    """Merge the LCP intervals in a slice of the suffix array, bottom-up.

    Each merge compares the earliest suffix of both intervals and records a match for the later one.
    Rows are marked `open` if their interval may extend beyond the slice; their `lcp` is then
    relative to the next open row.
    """
    suffixes = suffixes.sort_by("place")
    columns = {
        name: suffixes[name].to_numpy().astype(np.int64) for name in _SCAN_COLUMNS
    }
    position_ranks = np.argsort(np.lexsort((columns["pos"], columns["seq"]))).tolist()
    match_lengths = columns["match"]
    is_open = np.zeros(len(suffixes), bool)
    stack, at_left_boundary = [], True
    for earliest, lcp in enumerate(columns["lcp"].tolist()):
        while stack and stack[-1][0] >= lcp:
            depth, candidate = stack.pop()
            if position_ranks[candidate] < position_ranks[earliest]:
                earliest, candidate = candidate, earliest
            match_lengths[candidate] = max(match_lengths[candidate], depth)
        if at_left_boundary and not stack:
            is_open[earliest] = True
        if lcp:
            stack.append((lcp, earliest))
        else:
            at_left_boundary = False
    is_open[[row for _, row in stack]] = True
    columns["lcp"][is_open] = np.minimum.reduceat(
        columns["lcp"], np.flatnonzero(is_open)
    )
    return pa.table({**columns, "open": is_open}).filter(is_open | (match_lengths > 0))
