"""Global ranking and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.operators.lookup import join_lookup
from clickweir.operators.sequence import with_running_totals
from clickweir.workspace import materialize

_BUCKET_BITS = 10
_DUPLICATE_BATCH_SIZE = 2**16


def rank_rows(rows: DataFrame, by: Sequence[str], rank_column: str) -> DataFrame:
    """Sort descending by the integer columns in `by` and add a rank. Ties get the same rank.

    Null is the smallest value. Ranks are computed from a histogram of `by`, which avoids moving
    all rows to a single partition as an unpartitioned window would.
    """
    *leading_columns, last_column = by
    scored = rows.withColumn("_score", F.struct(*by))
    histogram = rows.groupBy(*by).agg(F.count("*").alias("_ties"))
    bucket = F.struct(
        *leading_columns, F.shiftright(last_column, _BUCKET_BITS).alias(last_column)
    )
    ranks = with_running_totals(
        histogram, [], by, bucket, from_here={"_at_least": (F.sum, F.col("_ties"))}
    ).select(
        F.struct(*by).alias("_score"),
        (F.col("_at_least") - F.col("_ties") + 1).alias(rank_column),
    )
    ranked = join_lookup(scored, materialize(ranks), ["_score"], "inner")
    return sort_descending(ranked.select(*rows.columns, rank_column), by)


def rank_low_cardinality_rows(rows: DataFrame, by: str, rank_column: str) -> DataFrame:
    """Rank like `rank_rows` in one scan, for data with few distinct rows such as one key's windows.

    Only distinct rows are moved to a single partition. Duplicates are counted before the shuffle
    and regenerated in batches once the sort has distributed those batches across tasks.
    """
    duplicate_count = F.col("_copies")
    descending_window = Window.orderBy(F.desc(by))
    preceding_count = F.sum(duplicate_count).over(descending_window) - F.sum(
        duplicate_count
    ).over(Window.partitionBy(by))
    batch_starts = F.sequence(F.lit(1), duplicate_count, F.lit(_DUPLICATE_BATCH_SIZE))
    batch_indices = F.sequence(
        "_first", F.least(duplicate_count, F.col("_first") + _DUPLICATE_BATCH_SIZE - 1)
    )
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(rank_column, preceding_count + 1)
        .withColumn("_first", F.explode(batch_starts))
        .orderBy(F.desc(by), "_first")
        .withColumn("_copy", F.explode(batch_indices))
        .select(*rows.columns, rank_column)
    )


def sort_descending(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort descending by the given columns.

    Ties are broken by row hash and then by source partition ID. This spreads a frequent value, or
    even many duplicates of one row, across tasks in a way that is deterministic across retries.
    """
    return rows.orderBy(
        *map(F.desc, by), F.xxhash64(*rows.columns), F.spark_partition_id()
    )


def get_top_n_per_group(
    rows: DataFrame, group_keys: Sequence[str], by: Sequence[str], n: int
) -> DataFrame:
    """Return each group's top `n` rows in descending order of `by`, numbered from 1 as `place`.

    Spark also applies the limit before the shuffle, so even a large group shuffles few rows.
    """
    window = Window.partitionBy(*group_keys).orderBy(*map(F.desc, by))
    return rows.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )
