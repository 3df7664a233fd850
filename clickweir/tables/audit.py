"""Per-version table statistics, derived from the transaction log and data files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.operators.lookup import join_lookup
from clickweir.sizing import deduplicate_rows
from clickweir.tables.definition import FOLDER_NAME, FROM_BATCH
from clickweir.tables.log import Batch
from clickweir.tables.maintenance import data_files, folder_version_ranges
from clickweir.tables.versioned import VersionedTable
from clickweir.workspace import materialize

_MERGE_HISTORY_SCHEMA = "version bigint, batch_id bigint, inserted_rows bigint, updated_rows bigint, total_rows bigint"


def summarize_versions(
    table: VersionedTable, key_columns: Sequence[str], after: int = -1
) -> DataFrame:
    """Return one summary row per readable version later than `after`.

    Each row has the `version`, its `operation` and `batch_id`, the table's total `rows`, `keys` and
    `files` at that version, and their deltas as `new_rows`, `new_keys` and `new_files`. The number
    of scans per folder does not depend on how many versions reference it.
    """
    head = table.log.head()
    start_version = max(after, head.oldest_readable)
    version_ranges = materialize(
        folder_version_ranges(table)
        .filter((F.col("until") >= start_version) & (F.col("since") <= head.version))
        .withColumn("since", F.greatest("since", F.lit(start_version)))
    )
    rows = join_lookup(
        _rows_by_folder(table, version_ranges).select("folder", *key_columns),
        version_ranges,
        ["folder"],
    )
    # Trim overlapping version ranges so that a key in several folders counts once per version.
    preceding_window = (
        Window.partitionBy(*key_columns)
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keys = (
        deduplicate_rows(rows.select(*key_columns, "since", "until"), *key_columns)
        .withColumn(
            "since", F.greatest("since", F.max("until").over(preceding_window) + 1)
        )
        .filter(F.col("since") <= F.col("until"))
    )
    files = join_lookup(data_files(table), version_ranges, ["folder"], "inner")

    metric_dfs = {"rows": rows, "keys": keys, "files": files}
    # Pre-aggregate before the union: aggregating the log's string column sorts the entire input.
    deltas = [
        df.selectExpr(f"stack(2, since, 1, until + 1, -1) AS (version, new_{name})")
        .groupBy("version")
        .agg(F.sum(f"new_{name}").alias(f"new_{name}"))
        for name, df in metric_dfs.items()
    ]
    log_entries = table.log.entries().select("version", "operation", "batch_no")
    # This unpartitioned window only processes one row per version.
    cumulative_window = Window.orderBy("version")
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            deltas,
            log_entries,
        )
        .groupBy("version")
        .agg(
            F.max("operation").alias("operation"),
            F.max("batch_no").alias("batch_id"),
            *[
                F.coalesce(F.sum(f"new_{name}"), F.lit(0)).alias(f"new_{name}")
                for name in metric_dfs
            ],
        )
        .withColumns(
            {name: F.sum(f"new_{name}").over(cumulative_window) for name in metric_dfs}
        )
        .filter(F.col("version").between(max(start_version, after + 1), head.version))
    )


def batches_by_version(table: VersionedTable) -> DataFrame:
    """Return the `row_count` per `batch_no` for each readable `version` and its `operation`."""
    readable_entries = table.log.entries().filter(
        F.col("version") >= table.log.head().oldest_readable
    )
    version_folders = readable_entries.select(
        "version", "operation", F.inline("folders")
    ).select("version", "operation", F.col("name").alias("folder"), "batch_no")
    folder_counts = (
        _rows_by_folder(table, version_folders).groupBy("folder", FROM_BATCH).count()
    )
    return (
        version_folders.join(folder_counts, "folder")
        .groupBy(
            "version", "operation", F.coalesce(FROM_BATCH, "batch_no").alias("batch_no")
        )
        .agg(F.sum("count").alias("row_count"))
    )


def record_merge_history(table: VersionedTable) -> DataFrame:
    """Update a keyed table's stored merge history and return the full history.

    The history records how many keys each merge inserted and updated. It is stored under the
    table's location and outlives the versions it describes, so run this before they expire.
    """
    history_table = VersionedTable.create(
        table.spark, (table.location / "merge_history").path, _MERGE_HISTORY_SCHEMA
    )
    last_recorded_version = history_table.last_batch("audit", -1)
    latest_version = table.version
    if latest_version > last_recorded_version:
        merges = summarize_versions(
            table, table.key, after=last_recorded_version
        ).filter((F.col("operation") == "merge") & (F.col("version") <= latest_version))
        entries = merges.select(
            "version",
            "batch_id",
            F.col("new_keys").alias("inserted_rows"),
            (F.col("new_rows") - F.col("new_keys")).alias("updated_rows"),
            F.col("keys").alias("total_rows"),
        )
        history_table.append(entries, Batch("audit", latest_version))
    return history_table.read()


def _rows_by_folder(table: VersionedTable, folders: DataFrame) -> DataFrame:
    """Read the rows in `folders`, tagged with their `folder`. Only folder names are collected."""
    folder_names = [name for (name,) in folders.select("folder").distinct().collect()]
    return table.files(table.log.head(), folder_names).withColumn(
        "folder", F.expr(FOLDER_NAME)
    )
