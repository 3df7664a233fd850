"""Versioned table maintenance: compaction, version expiration and row purging.

All operations can run concurrently with a streaming writer. Rewritten rows keep their lineage
(the version and batch that added them).
"""

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.files import ManagedFolder
from clickweir.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    to_epoch_micros,
    period_index,
)
from clickweir.sizing import rows_per_task
from clickweir.tables.definition import ADDED_IN, FOLDER_NAME
from clickweir.tables.layout import action_folder
from clickweir.tables.log import Folder, joint_spans
from clickweir.tables.versioned import StagedWrite, VersionedTable

TARGET_FILE_BYTES = 128 * 2**20

# Keys within this period of the table's latest timestamp are open: they may still receive merges.
OPEN_PERIOD = HOUR

# Rewritten rows are partitioned by day. The partition for open keys sorts after all days.
_OPEN_PART = 2**32


@dataclass(frozen=True)
class StagedRewrite:
    """An uncommitted rewrite. Abandoning it leaves the table unchanged."""

    table: VersionedTable
    folders: Sequence[Folder]
    staged: StagedWrite

    def commit(self, operation: str = "compact") -> None:
        """Replace the original folders with the staged ones, preserving concurrent commits."""
        self.table.publish(operation, self.staged, instead_of=self.folders)


def data_files(
    table: VersionedTable, folders: Sequence[Folder] | None = None
) -> DataFrame:
    """List `folder`, `file`, `bytes` and `modified_ms` for files in `folders` (default: all)."""
    roots = (
        [table.data]
        if folders is None
        else [table.data / folder.name for folder in folders]
    )
    relative_path = F.regexp_extract("path", ".*/(write=.*)", 1)
    reader = table.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.load([root.path for root in roots]).select(
        F.substring_index(relative_path, "/", 2).alias("folder"),
        relative_path.alias("file"),
        F.col("length").alias("bytes"),
        F.unix_millis("modificationTime").alias("modified_ms"),
    )


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Commit a version with the same rows in fewer files of about `target_bytes` each.

    In an append-only table, folders whose files are already large enough are skipped. In a keyed
    table, all merges are applied, so each key is stored once and reads need no shuffle. Tables
    with a key, a time column or action partitioning are sorted during the rewrite, so their files
    are also capped at the per-task row limit.
    """
    start_compaction(table, target_bytes).commit()


def start_compaction(
    table: VersionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    version: int | None = None,
) -> StagedRewrite:
    """Stage a compaction of `version` (default: latest) without committing it; see `compact`."""
    folders = table.log.at(version).folders
    if not table.key:
        if _is_sorted(table):
            folders = _find_underfilled_folders(table, folders)
        small_file_folders = _find_small_file_folders(
            data_files(table, folders), target_bytes
        )
        folders = [folder for folder in folders if folder.name in small_file_folders]
    return _stage_rewrite(table, folders, target_bytes)


def compact_recent(
    table: VersionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    open_period: timedelta = OPEN_PERIOD,
) -> None:
    """Compact data written since the last compaction. Run this frequently alongside a stream.

    The output is marked as settled and skipped by later runs, except for keys within `open_period`
    of the latest timestamp, which may still receive merges. Each closed time range is therefore
    compacted once and then read without a shuffle. In a keyed table without a time column, all
    keys stay open.
    """
    newest_first = reversed(table.log.head().folders)
    recent_folders = list(takewhile(lambda folder: not folder.settled, newest_first))[
        ::-1
    ]
    if len(recent_folders) < 2:
        return
    is_open = None
    if table.key:
        is_open = F.lit(True)
        if spans := joint_spans(recent_folders):
            latest_micros = min(spans[-1].last, time.time_ns() // 1000)
            is_open = (
                to_epoch_micros(table.definition.time_column)
                >= latest_micros - open_period // MICROSECOND
            )
    _stage_rewrite(table, recent_folders, target_bytes, is_open).commit()


def purge_rows(table: VersionedTable, condition: Column) -> DataFrame:
    """Delete rows matching `condition` in one commit, then expire all earlier versions.

    In a keyed table, `condition` must depend only on the key. Only folders with matching rows are
    rewritten, plus, in a keyed table, the folders between them to preserve merge order. Returns
    the `expire_versions` report. The rows are physically removed once the files it marks as
    `retired` are deleted.
    """
    head = table.log.head()
    raw_df = table.files(head, [folder.name for folder in head.folders])
    matched_folders_df = raw_df.filter(condition).selectExpr(FOLDER_NAME).distinct()
    matched_names = {name for (name,) in matched_folders_df.collect()}
    if indices := [
        i for i, folder in enumerate(head.folders) if folder.name in matched_names
    ]:
        indices = range(indices[0], indices[-1] + 1) if table.key else indices
        folders = [head.folders[i] for i in indices]
        keep_condition = ~condition.eqNullSafe(True)
        _stage_rewrite(table, folders, TARGET_FILE_BYTES, wanted=keep_condition).commit(
            "erase"
        )
    return expire_versions(table, timedelta(0))


def purge_writes_until(table: VersionedTable, cutoff_micros: int) -> None:
    """Permanently drop writes whose latest timestamp is at or before the cutoff (epoch micros)."""
    expired_folders = [
        f
        for f in table.log.head().folders
        if f.spans and f.spans[-1].last <= cutoff_micros
    ]
    if expired_folders:
        table.publish("discard", StagedWrite(), instead_of=expired_folders)
        table.forget_before(table.version)
        for folder in expired_folders:
            table.remove_own(folder.name)


def expire_versions(table: VersionedTable, retention: timedelta) -> DataFrame:
    """Expire versions that were superseded at least `retention` ago, and retire their files.

    Returns a report with `file`, `bytes`, `added_in` and `status` for every data file, and saves
    it under `retired` in the table's folder. The status is `kept`, `removed` (written by this
    table instance and now deleted) or `retired` (safe for the storage owner to delete).
    Uncommitted files are retired once they are as old as `retention`, so it must exceed the
    duration of any in-flight write.
    """
    head = table.log.head()
    version_col = F.col("version")
    if head.version < 0:
        raise LookupError(f"{table.location.path} has no versions")
    cutoff_ms = (time.time() - retention.total_seconds()) * 1000
    old_commits_df = table.log.entries().filter(F.col("committed_ms") <= cutoff_ms)
    min_version = max(
        old_commits_df.agg(F.max(version_col)).first()[0] or 0, head.oldest_readable
    )
    table.forget_before(min_version)

    # List files before reading the log so a committed file is never mistaken for an orphan.
    files_df = data_files(table)
    ranges_df = folder_version_ranges(table).select(
        "folder", F.col("since").alias(ADDED_IN), "until"
    )
    is_retained = F.coalesce(
        F.col("until") >= min_version, F.col("modified_ms") > cutoff_ms
    )
    is_own_write = F.substring_index("folder", "/", 1).isin(table.own_writes())
    status = (
        F.when(is_retained, "kept")
        .when(is_own_write, "removed")
        .otherwise("retired")
        .alias("status")
    )
    status_df = files_df.join(ranges_df, "folder", "left").select(
        "file", "bytes", ADDED_IN, status
    )
    report_path = ManagedFolder(
        table.location / "retired", f"before-{min_version}-"
    ).path
    status_df.write.parquet(report_path)

    report_df = table.spark.read.schema(status_df.schema).parquet(report_path)
    removed_df = report_df.filter(F.col("status") == "removed").select(
        F.substring_index("file", "/", 2)
    )
    for (folder_name,) in removed_df.distinct().collect():
        table.remove_own(folder_name)
    return report_df


def folder_version_ranges(table: VersionedTable) -> DataFrame:
    """Return the first (`since`) and last (`until`) version that references each `folder`."""
    references_df = table.log.entries().select(
        "version", F.explode("folders.name").alias("folder")
    )
    version_bounds = F.min("version").alias("since"), F.max("version").alias("until")
    return references_df.groupBy("folder").agg(*version_bounds)


def _is_sorted(table: VersionedTable) -> bool:
    return bool(table.key or table.definition.by_action or table.definition.time_column)


def _find_underfilled_folders(
    table: VersionedTable, folders: Sequence[Folder]
) -> list[Folder]:
    """Return folders whose files average at most half the row limit for a sorted file."""
    file_counts = dict(data_files(table, folders).groupBy("folder").count().collect())
    row_threshold = rows_per_task(table.spark) / 2
    return [
        folder
        for folder in folders
        if folder.rows <= file_counts[folder.name] * row_threshold
    ]


def _find_small_file_folders(files_df: DataFrame, target_bytes: int) -> set[str]:
    """Return the names of folders whose files average at most half of `target_bytes`.

    If these contain fewer than two files in total, fall back to the folders of the two smallest
    files, provided their combined size is within `target_bytes`.
    """
    stats_df = files_df.groupBy("folder").agg(
        F.avg("bytes").alias("mean"), F.count("*").alias("n")
    )
    candidates = stats_df.filter(F.col("mean") <= target_bytes / 2).collect()
    if sum(folder.n for folder in candidates) < 2:
        candidates = files_df.orderBy("bytes").take(2)
        if len(candidates) < 2 or sum(file.bytes for file in candidates) > target_bytes:
            return set()
    return {row.folder for row in candidates}


def _stage_rewrite(
    table: VersionedTable,
    folders: Sequence[Folder],
    target_bytes: int,
    is_open: Column | None = None,
    wanted: Column | None = None,
) -> StagedRewrite:
    num_input_files, total_bytes = (
        data_files(table, folders).agg(F.count("*"), F.sum("bytes")).first()
    )
    num_output_files = max(
        1, min(math.ceil((total_bytes or 0) / target_bytes), num_input_files - 1)
    )
    df = table.content(table.log.head(), folders)
    definition = table.definition
    if wanted is not None:
        df = df.filter(wanted)
    day_cols = []
    if definition.time_column:
        day_cols = [F.coalesce(period_index(definition.time_column, DAY), F.lit(0))]
    if _is_sorted(table):
        # Each task sorts all the rows it writes, and compressed size is a poor proxy for row count.
        total_rows = sum(folder.rows for folder in folders)
        num_partitions = max(
            num_output_files, math.ceil(total_rows / rows_per_task(table.spark))
        )
        # Range partitioning lets reads prune folders by day and files by key range.
        action_cols = [action_folder()] if definition.by_action else []
        df = df.repartitionByRange(
            num_partitions, *day_cols, *action_cols, *(definition.key or df.columns)
        )
    else:
        df = df.coalesce(num_output_files)
    part_col = day_cols[0] if day_cols else None
    if is_open is not None:
        part_col = F.when(is_open, _OPEN_PART).otherwise(part_col)
    staged_parts = table.stage(df, part_col, definition.key).folders.items()
    new_folders = {
        part: replace(folder, settled=part != _OPEN_PART)
        for part, folder in staged_parts
    }
    return StagedRewrite(table, folders, StagedWrite(new_folders))
