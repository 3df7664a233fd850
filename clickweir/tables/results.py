"""The result table: ten-minute counts per user, product and action.

The table is defined in one place so that the streaming job, backfills, repairs and update merges
can all write to it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.schemas import COUNT_KEY, count_schema
from clickweir.sizing import scaled_parallelism
from clickweir.tables.versioned import VersionedTable


def result_table(
    spark: SparkSession, location: str, name: str | None = None
) -> VersionedTable:
    """Open or create the result table. Merging an existing key updates only its count.

    If `name` is given, the table is registered in the Spark catalog for SQL access.
    """
    table = VersionedTable.create(
        spark,
        location,
        count_schema("bigint"),
        by_action=True,
        key=COUNT_KEY,
        rules={"product_name": "keep", "window_end": "keep"},
        time_column="window_start",
    )
    if name:
        table.give_name(name)
    return table


def deduplicate_counts(counts_df: DataFrame) -> DataFrame:
    """Deduplicate counts by key, reporting the number of input rows per key in `stored_rows`.

    Counts are cumulative and never decrease, so this takes the maximum rather than the sum.
    """
    max_aggs = [
        F.max(name).alias(name) for name in counts_df.columns if name not in COUNT_KEY
    ]
    return (
        counts_df.groupBy(*COUNT_KEY)
        .agg(*max_aggs, F.count("*").alias("stored_rows"))
        .select(*counts_df.columns, "stored_rows")
    )


def bootstrap_result_table(
    counts_df: DataFrame, location: str, name: str | None = None
) -> VersionedTable:
    """Open the result table at `location`, seeding a new table with `counts_df` as version 0."""
    table = result_table(counts_df.sparkSession, location, name)
    if table.version < 0:
        with scaled_parallelism(counts_df.sparkSession, counts_df.count()):
            table.merge(deduplicate_counts(counts_df).drop("stored_rows"))
    return table


def load_raw_counts(counts_df: DataFrame, location: str, name: str) -> VersionedTable:
    """Load counts, including duplicate keys, into table `name` for inspection before a repair.

    The table has the result table's schema and partitioning but no key, so it rejects merges.
    """
    table = VersionedTable.create(
        counts_df.sparkSession, location, count_schema("bigint"), True
    )
    table.give_name(name)
    table.replace(counts_df)
    return table


def merge_updates(
    table: VersionedTable, updates_df: DataFrame, writer: str = "updates"
) -> None:
    """Upsert counts in `batch_id` order, one version per batch, skipping batches already merged."""
    if not table.key:
        raise TypeError("a table without a key takes appends, not merges")
    with scaled_parallelism(updates_df.sparkSession, updates_df.count()):
        table.load_batches(updates_df.distinct(), F.col("batch_id"), writer)
