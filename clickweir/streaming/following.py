"""Jobs that incrementally sync a target table from new versions of a source table.

The target records the last synced version in the same commit as the rows derived from it, so a
job resumes correctly no matter where it stopped. Versions that only compact or delete rows
produce no output. The source table must retain each version until that version has been
synced.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.clock import TimeRangeSet
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.sinks import table_sink
from clickweir.tables.definition import ADDED_IN, FROM_BATCH
from clickweir.tables.log import Batch, joint_spans
from clickweir.tables.versioned import StagedWrite, VersionedTable

VERSIONS_PER_STEP = 500

_WRITER = "followed_version"

# Takes the rows added by a range of versions, with lineage columns, and the time ranges they cover.
IncrementalTransform = Callable[[DataFrame, TimeRangeSet], DataFrame]


def sync_new_versions(
    target: VersionedTable,
    source: VersionedTable,
    transform: IncrementalTransform,
    end_version: int | None = None,
) -> None:
    """Apply `transform` to the unsynced versions of `source` in order, and write to `target`."""
    end_version = source.version if end_version is None else end_version
    while (synced_version := last_synced_version(target)) < end_version:
        step_end = min(synced_version + VERSIONS_PER_STEP, end_version)
        additions = source.log.added(range(synced_version + 1, step_end + 1))
        if (
            skip_to_version := additions[0].added_in - 1 if additions else step_end
        ) > synced_version:
            target.publish("skip", StagedWrite(), Batch(_WRITER, skip_to_version))
        if additions:
            added_df = source.written_rows(source.log.at(step_end), additions)
            table_sink(target)(
                transform(added_df, joint_spans(additions)), Batch(_WRITER, step_end)
            )


def last_synced_version(target: VersionedTable) -> int:
    return target.last_batch(_WRITER, -1)


def build_sync_consumer(
    source: VersionedTable, target: VersionedTable, transform: IncrementalTransform
) -> Consumer:
    """Build a consumer of `source.log.stream()` that syncs a range of new versions per batch."""

    def sync_batch(log_entries: DataFrame, _batch: Batch) -> None:
        latest_version = log_entries.agg(
            F.coalesce(F.max("version"), F.lit(-1))
        ).first()[0]
        sync_new_versions(target, source, transform, latest_version)

    return Consumer(
        lambda log_entries: log_entries.select("version"), sync_batch, target.read
    )


def copy_new_rows(source: VersionedTable, location: str, run_no: int = 1) -> Consumer:
    """Append each row written to `source` exactly once, with its source `version` and `run_no`."""
    source_schema = source.read().schema
    schema = f"{source_schema.toDDL()}, version bigint, run_no int"

    def add_lineage(df: DataFrame, _time_ranges: TimeRangeSet) -> DataFrame:
        return df.withColumnRenamed(ADDED_IN, "version").select(
            *source_schema.names, "version", F.lit(run_no).alias("run_no")
        )

    return build_sync_consumer(
        source, VersionedTable.create(source.spark, location, schema), add_lineage
    )


def emit_count_changes(counts: VersionedTable, location: str) -> Consumer:
    """Append a change feed row whenever a version of `counts` inserts a key or changes its count.

    Previous counts are read only for the time ranges affected by the new versions.
    """
    schema = (
        "version bigint, user_id bigint, product_id bigint, action string, "
        "window_start timestamp_ntz, change_type string, old_count bigint, new_count bigint"
    )
    change_feed = VersionedTable.create(counts.spark, location, schema)
    old_count = F.lag("count").over(Window.partitionBy(*counts.key).orderBy(ADDED_IN))
    change_type = F.when(F.col("old_count").isNull(), "insert").otherwise("update")

    def compute_changes(df: DataFrame, time_ranges: TimeRangeSet) -> DataFrame:
        synced_version = last_synced_version(change_feed)
        df = df.drop(FROM_BATCH)
        if synced_version >= 0:
            previous_counts = counts.read_during(time_ranges, synced_version)
            df = df.unionByName(
                previous_counts.withColumn(ADDED_IN, F.lit(synced_version))
            )
        return (
            df.select(*counts.key, ADDED_IN, "count", old_count.alias("old_count"))
            .filter(
                (F.col(ADDED_IN) > synced_version)
                & ~F.col("old_count").eqNullSafe(F.col("count"))
            )
            .withColumn("change_type", change_type)
            .withColumnsRenamed({ADDED_IN: "version", "count": "new_count"})
        )

    return build_sync_consumer(counts, change_feed, compute_changes)
