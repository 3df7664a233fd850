"""Plans for creating, upserting into, querying and maintaining the result table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.analytics import counts
from clickweir.batch.catalogue import repair_counts
from clickweir.plans.run import Run
from clickweir.schemas import COUNT_KEY, VIEW
from clickweir.sources.stored import read_table
from clickweir.streaming.consumer import Schedule
from clickweir.streaming.following import emit_count_changes
from clickweir.tables.audit import record_merge_history
from clickweir.tables.maintenance import compact, expire_versions
from clickweir.tables.results import (
    bootstrap_result_table,
    load_raw_counts,
    merge_updates,
)
from clickweir.tables.versioned import VersionedTable


def _merged(run: Run) -> VersionedTable:
    table = bootstrap_result_table(run.read("window_counts"), run.output)
    merge_updates(table, run.read("count_updates"))
    return table


def result_table_create(
    spark: SparkSession, data_dir: str, name: str = "click_counts"
) -> DataFrame:
    """Register the result table in the Spark catalog as `name` and load the stored counts as is.

    Any existing definition with that name is dropped. The per-action summary is read through the
    catalog to show that partitioning preserves null, empty and nonstandard action values.
    """
    run = Run(spark, data_dir, "result_table_create")
    load_raw_counts(run.read("window_counts"), run.output, name)
    return (
        spark.table(name)
        .groupBy("action")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count("product_name").alias("named_rows"),
            F.sum("count").alias("event_count"),
            F.min("window_start").alias("first_start"),
            F.max("window_end").alias("last_end"),
        )
    )


def count_lookup(
    spark: SparkSession,
    data_dir: str,
    user_id: int = 18,
    product_id: int = 44,
    action: str = VIEW,
) -> DataFrame:
    """Return the stored counts for one user, product and action in descending order.

    All three must match exactly. Rows with equal counts share a `count_rank`.
    """
    return counts.lookup(
        read_table(spark, data_dir, "window_counts"), user_id, product_id, action
    )


def count_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored customer counts in descending order.

    The test account and null user IDs are excluded, and no row limit is applied. Rows with equal
    counts share a `count_rank`.
    """
    return counts.build_leaderboard(read_table(spark, data_dir, "window_counts"))


def counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored customer counts into daily totals for a dashboard.

    `grain` distinguishes product-level rows from action subtotals, daily subtotals and the grand
    total. Rows are deduplicated by key, keeping the maximum count.
    """
    return counts.build_daily_rollup(read_table(spark, data_dir, "window_counts"))


def merge_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending count updates into the stored counts in ascending `batch_id` order.

    The stored counts are first deduplicated by key. Matched rows take the new count, even if it is
    lower, and keep their product name. Unmatched updates are inserted with all their columns.
    """
    return _merged(Run(spark, data_dir, "merge_count_updates")).read()


def counts_as_of_version(
    spark: SparkSession, data_dir: str, version: int = 2
) -> DataFrame:
    """Merge all pending updates, then read the table as of `version`.

    The initial load is version 0, and each batch adds a version. `latest_count` is each key's
    current count, which helps reconcile old reports with new ones.
    """
    table = _merged(Run(spark, data_dir, "counts_as_of_version"))
    as_of_df = table.read(min(version, table.version))
    latest_df = table.read()
    join_condition = [as_of_df[key].eqNullSafe(latest_df[key]) for key in COUNT_KEY]
    return as_of_df.join(latest_df, join_condition).select(
        as_of_df["*"], latest_df["count"].alias("latest_count")
    )


def counts_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending updates and report the number of keys inserted and updated per version.

    A matched key counts as updated even if its count is unchanged. The history is stored with the
    table.
    """
    return record_merge_history(_merged(Run(spark, data_dir, "counts_merge_history")))


def counts_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending updates and stream the table's change data feed.

    Each version emits one row per inserted or changed key, with the old and new counts. The
    initial load is version 0. Updates that leave the count unchanged are omitted.
    """
    run = Run(spark, data_dir, "counts_change_feed")
    table = VersionedTable(spark, _merged(run).location.path)
    consumer = emit_count_changes(table, run.path("changes"))
    consumer.run(table.log.stream(), Schedule(run.checkpoint))
    return consumer.result()


def result_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the stored counts without the duplicate keys left by faulty merges.

    Each key keeps its maximum count, since counts are cumulative, and gets the current product
    name. `stored_rows` is the key's row count before deduplication.
    """
    run = Run(spark, data_dir, "result_table_repair")
    return repair_counts(run.read("window_counts"), run.read("products"), run.output)


def expire_old_versions(
    spark: SparkSession, data_dir: str, retention: timedelta = timedelta(0)
) -> DataFrame:
    """Merge and compact the result table, then expire files that no retained version references.

    Return one row per data file with its status. The table is newly created, so `retention`
    defaults to zero, which keeps only the latest version.
    """
    table = _merged(Run(spark, data_dir, "expire_old_versions"))
    compact(table)
    return expire_versions(table, retention)
