"""Plans for ingesting, querying and maintaining event tables."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.batch.erasure import erase_users
from clickweir.batch.topic import append_decoded
from clickweir.functions.clock import DAY, period_index, timestamp_literal
from clickweir.plans.run import Run
from clickweir.schemas import TABLE_SCHEMAS, EVENT_WITH_OFFSET_SCHEMA
from clickweir.sources.stored import table_path
from clickweir.streaming.consumer import Schedule
from clickweir.streaming.feeds import ingest_events
from clickweir.streaming.following import copy_new_rows
from clickweir.tables.audit import batches_by_version, summarize_versions
from clickweir.tables.clustering import cluster
from clickweir.tables.definition import ADDED_IN, FROM_BATCH
from clickweir.tables.log import Batch
from clickweir.tables.maintenance import TARGET_FILE_BYTES, compact, start_compaction
from clickweir.tables.results import bootstrap_result_table
from clickweir.tables.versioned import VersionedTable

FOLLOWER_STOPS_AT = datetime(2025, 3, 17)
NEW_FIELDS = {"channel": "string", "quantity": "int"}
NEW_FIELDS_FROM = datetime(2025, 3, 31, 1)


def _open_output_table(run: Run) -> VersionedTable:
    run.arrivals().feed(ingest_events(run.spark, run.output), run.schedule())
    return VersionedTable(run.spark, run.output)


def _load_by_day(run: Run, records: DataFrame) -> VersionedTable:
    table = VersionedTable.create(run.spark, run.output, TABLE_SCHEMAS["event_log"])
    table.load_batches(records, period_index("received_at", DAY), "daily_load")
    return table


def event_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer events into an append-only table and read it back by path.

    Each batch is committed atomically as one version, so the table supports reads during writes.
    `version` is the version that added the row.
    """
    table = _open_output_table(Run(spark, data_dir, "event_table_ingest"))
    head = table.log.head()
    events_df = table.written_rows(head, head.folders)
    return events_df.drop(FROM_BATCH).withColumnRenamed(ADDED_IN, "version")


def event_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer events in micro-batches and return the table's commit history.

    Each version lists its timestamp, the rows added and the resulting table size. A batch with no
    customer events still creates a version.
    """
    return _open_output_table(Run(spark, data_dir, "event_table_history")).history()


def event_table_as_of(
    spark: SparkSession, data_dir: str, version: int = 2
) -> DataFrame:
    """Ingest customer events, then compare the row count at `version` with the latest row count.

    `version` is capped at the latest version. The reported version is null if no batch was
    committed.
    """
    table = _open_output_table(Run(spark, data_dir, "event_table_as_of"))
    latest_version = table.version
    as_of_version = min(version, latest_version) if latest_version >= 0 else None
    return (
        table.read(as_of_version)
        .agg(F.count("*").alias("row_count"))
        .select(
            F.lit(as_of_version).cast("bigint").alias("version"),
            "row_count",
            table.read().agg(F.count("*")).scalar().alias("latest_row_count"),
        )
    )


def event_table_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Load the archive in daily batches, then compact the resulting small files.

    Each version is then recounted from its data files to show that compaction changes the file
    count without affecting the rows or any earlier version.
    """
    run = Run(spark, data_dir, "event_table_compaction")
    table = _load_by_day(run, run.read("event_log"))
    compact(table, target_bytes)
    return summarize_versions(table, ["record_id"]).select(
        "version",
        "operation",
        F.col("rows").alias("row_count"),
        F.col("keys").alias("records"),
        F.col("files").alias("data_files"),
    )


def compaction_during_ingest(
    spark: SparkSession, data_dir: str, start_after: int = 3, commit_after: int = 5
) -> DataFrame:
    """Compact the event table during streaming ingestion and count rows per version and batch.

    Compaction runs as a concurrent writer. It rewrites the snapshot as of batch `start_after` and
    commits after batch `commit_after`, both capped at the last batch. Batches appended in between
    are preserved, and every row keeps its `batch_no`.
    """
    run = Run(spark, data_dir, "compaction_during_ingest")
    replay = run.arrivals()
    consumer = ingest_events(spark, run.output)
    last_batch, futures = replay.batches - 1, []

    with ThreadPoolExecutor(max_workers=1) as executor:

        def append_with_compaction(events: DataFrame, batch: Batch) -> None:
            consumer.sink(events, batch)
            if batch.number == min(start_after, last_batch):
                table = VersionedTable(spark, run.output)
                futures.append(
                    executor.submit(start_compaction, table, version=table.version)
                )
            if batch.number == min(commit_after, last_batch):
                futures.pop().result().commit()

        replay.feed(replace(consumer, sink=append_with_compaction), run.schedule())
    return batches_by_version(VersionedTable(spark, run.output))


def event_table_follow(
    spark: SparkSession, data_dir: str, stop_at: datetime = FOLLOWER_STOPS_AT
) -> DataFrame:
    """Stream from the event table across a restart and a compaction, and return the delivered rows.

    The archive is loaded as one version per day. The consumer's first run reads the data received
    before `stop_at`. The rest is then loaded, the table is compacted, and a second run catches up.
    Each row is delivered exactly once, with the `version` that appended it.
    """
    run = Run(spark, data_dir, "event_table_follow")
    archive = run.read("event_log")
    before_stop = F.col("received_at") < timestamp_literal(stop_at)

    def run_consumer(run_no: int) -> DataFrame:
        source = VersionedTable(spark, run.output)
        consumer = copy_new_rows(source, run.path("delivered"), run_no)
        consumer.run(source.log.stream(), Schedule(run.checkpoint))
        return consumer.result()

    _load_by_day(run, archive.filter(before_stop))
    run_consumer(run_no=1)
    compact(_load_by_day(run, archive.filter(~before_stop)))
    return run_consumer(run_no=2)


def user_erasure(
    spark: SparkSession, data_dir: str, users: Sequence[int] = (1, 18)
) -> DataFrame:
    """Load the event and count tables, then erase `users` from both, including past versions.

    For each table and each action originally present, return the number of erased rows and the
    number of remaining rows and users.
    """
    run = Run(spark, data_dir, "user_erasure")
    events = VersionedTable.create(
        spark, run.path("events"), TABLE_SCHEMAS["event_log"]
    )
    events.append(run.read("event_log"))
    counts = bootstrap_result_table(run.read("window_counts"), run.path("counts"))
    tables = {"events": events, "counts": counts}
    events_report, counts_report = (
        erase_users(table, users).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return events_report.union(counts_report)


def event_schema_evolution(
    spark: SparkSession, data_dir: str, widen_at: datetime = NEW_FIELDS_FROM
) -> DataFrame:
    """Evolve the schema of a populated table by adding the `channel` and `quantity` columns.

    Messages with a broker timestamp before `widen_at` are written with the old schema. Their files
    are never rewritten, and the new columns read as null for those rows.
    """
    run = Run(spark, data_dir, "event_schema_evolution")
    table = VersionedTable.create(spark, run.output, EVENT_WITH_OFFSET_SCHEMA)
    uses_old_schema = F.col("broker_ts") < timestamp_literal(widen_at)
    append_decoded(table, run.messages().filter(uses_old_schema))
    append_decoded(table, run.messages().filter(~uses_old_schema), NEW_FIELDS)
    return table.read()


def event_table_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive into files clustered by both user and product.

    A lookup by user or by product then scans only about sqrt(n) of the n files. All rows are
    returned unchanged, each with its `file_no`.
    """
    run = Run(spark, data_dir, "event_table_clustering")
    source_path = table_path(data_dir, "event_log")
    return cluster(spark, source_path, run.output, "user_id", "product_id").read()
