"""A versioned Parquet table with atomic batch commits and time travel.

    definition.json            schema, partitioning and merge key
    name                       the table's name in the Spark catalog, if registered
    log/<version>.json         the folders that make up the table at that version
    data/write=<id>/part=<n>   data files from one write; never moved or modified

Spark writes each new folder directly to its final location, then a small log entry commits it.
Readers resolve folders through the log, so they never see uncommitted data. Writers use optimistic
concurrency: on a version conflict, the commit is retried with the next version.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.files import Location, ManagedFolder
from clickweir.functions.clock import (
    HOUR,
    MICROSECOND,
    TimeRangeSet,
    period_index,
    time_range_aggregates,
)
from clickweir.session import overridden, use_utc
from clickweir.tables import catalog
from clickweir.tables.definition import LINEAGE_COLUMNS, TableDefinition
from clickweir.tables.layout import ACTION_FOLDER, action_folder, is_long_action
from clickweir.tables.log import Batch, Commit, CommitLog, Folder

# Only Spark's V2 Parquet source can compute counts from file footers (aggregate pushdown).
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class WriteConflict(RuntimeError):
    """Raised when a concurrent writer has already replaced the rows being rewritten."""


@dataclass(frozen=True)
class StagedWrite:
    """Written but uncommitted folders, keyed by part number."""

    folders: dict[int, Folder] = field(default_factory=dict)
    wider_schema: dict | None = None


class VersionedTable:
    """Reads and writes the versioned table at a given location."""

    def __init__(self, spark: SparkSession, location: str):
        use_utc(spark)
        self.spark = spark
        self.location = Location(spark, location)
        self.data = self.location / "data"
        self.definition = TableDefinition(
            **json.loads((self.location / "definition.json").read_text())
        )
        self.key = self.definition.key
        self.log = CommitLog(self.location / "log", Commit(self.definition.schema))
        self._own_writes: dict[str, ManagedFolder] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: str,
        by_action: bool = False,
        key: Sequence[str] = (),
        rules: Mapping[str, str] | None = None,
        time_column: str | None = None,
        hidden_if: str | None = None,
    ) -> VersionedTable:
        """Open the table, creating it if it does not exist.

        A table with a `key` supports merges instead of appends. Key comparison is null-safe.
        `rules` maps columns to entries of `MERGE_RULES`; unlisted columns are overwritten.
        The log records the hours of `time_column` covered by each write, for data skipping.
        `hidden_if` names a boolean column: `read` drops it and excludes rows where it is true.
        """
        schema_json = StructType.fromDDL(schema).jsonValue()
        definition = TableDefinition(
            schema_json, by_action, [*key], {**(rules or {})}, time_column, hidden_if
        )
        definition_file = Location(spark, location) / "definition.json"
        if not definition_file.exists():
            (definition_file.parent / "log").make_folder()
            (definition_file.parent / "data").make_folder()
            definition_file.publish_text(json.dumps(asdict(definition)))
        table = cls(spark, location)
        if table.definition != definition:
            raise ValueError(f"{location} holds a table with another definition")
        return table

    @property
    def version(self) -> int:
        """The latest version, or -1 before the first write."""
        return self.log.head().version

    def last_batch(self, writer: str, default: int | None = None) -> int | None:
        return self.log.head().last_batches.get(writer, default)

    def history(self) -> DataFrame:
        """Return one row per version. In a keyed table, `total_rows` counts a key once per merge."""
        total_rows = F.aggregate(
            "folders.rows", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return self.log.entries().select(
            "version",
            "operation",
            "added_rows",
            total_rows.alias("total_rows"),
            F.timestamp_millis("committed_ms")
            .cast("timestamp_ntz")
            .alias("committed_at"),
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table snapshot at `version` (default: latest)."""
        commit = self.log.at(version)
        raw_df = self.files(commit, [folder.name for folder in commit.folders])
        return self.spark.sql(self._visible_sql(commit, "{files}"), files=raw_df)

    def read_during(self, spans: TimeRangeSet, version: int | None = None) -> DataFrame:
        """Read rows within `spans`, including hidden rows, skipping non-overlapping writes."""
        commit = self.log.at(version)
        folders = [folder for folder in commit.folders if folder.spans.overlaps(spans)]
        df = self.content(commit, folders).drop(*LINEAGE_COLUMNS)
        return df.filter(spans.covers(self.definition.time_column))

    def content(self, commit: Commit, folders: Sequence[Folder]) -> DataFrame:
        """Read `folders` with merge rules applied, keeping the lineage of each row's last update."""
        source_sql = self.definition.written_sql(
            _column_names(commit), folders, "{files}"
        )
        merged_sql = self.definition.content_sql(
            [*_column_names(commit), *LINEAGE_COLUMNS], folders, source_sql
        )
        return self.spark.sql(
            merged_sql, files=self.files(commit, [f.name for f in folders])
        )

    def written_rows(self, commit: Commit, folders: Sequence[Folder]) -> DataFrame:
        """Read the unmerged rows in `folders`, with `added_in` and `from_batch`."""
        source_sql = self.definition.written_sql(
            _column_names(commit), folders, "{files}"
        )
        raw_df = self.files(commit, [folder.name for folder in folders])
        return self.spark.sql(source_sql, files=raw_df).drop("folder")

    def files(self, commit: Commit, folder_names: Sequence[str]) -> DataFrame:
        """Read the raw Parquet data in the given folders, including partition columns."""
        reader = self.spark.read.schema(self._file_schema(commit)).options(
            basePath=self.data.path
        )
        return reader.parquet(*[(self.data / name).path for name in folder_names])

    def append(
        self, rows: DataFrame, batch: Batch | None = None, widen: bool = False
    ) -> None:
        """Append rows in one commit. `widen` adds new columns to the schema, null in old rows."""
        if self.key:
            raise TypeError("a table with a key takes merges, not appends")
        self._write("append", rows, batch, widen)

    def merge(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Upsert `rows` in one commit. Keys must be unique within `rows`.

        Uses merge-on-read: only `rows` is written, regardless of table size.
        """
        if not self.key:
            raise TypeError("a table without a key takes appends, not merges")
        self._write("merge", rows, batch)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with `rows` as a new version."""
        self._write("replace", rows, batch)

    def load_batches(self, rows: DataFrame, batch_id: Column, writer: str) -> None:
        """Append or merge multiple batches, committing one version per `batch_id`.

        All batches are written in a single pass, then committed in ascending order. Batches
        already committed by `writer` are skipped, so an interrupted load resumes where it stopped.
        """
        last_id = self.last_batch(writer)
        staged = self.stage(
            rows if last_id is None else rows.filter(batch_id > last_id), part=batch_id
        )
        for part, folder in sorted(staged.folders.items()):
            operation = "merge" if self.key else "append"
            self.publish(operation, StagedWrite({part: folder}), Batch(writer, part))

    def stage(
        self,
        rows: DataFrame,
        part: Column | None = None,
        order: Sequence[str] = (),
        widen: bool = False,
    ) -> StagedWrite:
        """Write rows to their final location without committing them.

        Creates one folder per integer value of `part`, with each file sorted by `order`.
        """
        head = self.log.head()
        target = ManagedFolder(self.data, "write=w")
        self._own_writes[target.name] = target
        schema = StructType.fromJson(head.schema)
        for column in rows.schema if widen else ():
            if column.name not in schema.names:
                schema.add(column.name, column.dataType)
        head = replace(head, schema=schema.jsonValue())
        metadata_cols = {
            name: F.lit(None) for name in LINEAGE_COLUMNS if name not in rows.columns
        }
        metadata_cols |= {
            "part": F.lit(0) if part is None else part,
            "write": F.lit(target.name),
        }
        partition_cols = [] if part is None else ["part"]
        if self.definition.by_action:
            metadata_cols[ACTION_FOLDER] = action_folder()
            partition_cols.append(ACTION_FOLDER)
        output_df = (
            rows.withColumns(metadata_cols).to(self._file_schema(head)).drop("write")
        )
        if order:
            output_df = output_df.sortWithinPartitions(*partition_cols, *order)

        if part is None:
            observation = Observation()
            writer = output_df.drop("part").observe(observation, *self._summary()).write
            writer.partitionBy(partition_cols).parquet((target / "part=0").path)
            part_stats = [{**observation.get, "part": 0}]
        else:
            output_df.write.partitionBy(partition_cols).parquet(target.path)
            part_stats = self._part_summaries(head, target.name)
        folders = {
            stats["part"]: _folder_from_stats(target, stats)
            for stats in part_stats
            if stats["rows"]
        }
        if not folders:
            target.remove()
        return StagedWrite(folders, head.schema if widen else None)

    def publish(
        self,
        operation: str,
        staged: StagedWrite,
        batch: Batch | None = None,
        instead_of: Collection[Folder] = (),
    ) -> None:
        """Commit the staged folders as a new version, appending them or replacing existing ones."""

        def try_commit(head: Commit) -> None:
            if batch and head.holds(batch):
                return
            replaced = set(head.folders if operation == "replace" else instead_of)
            if not replaced <= set(head.folders):
                raise WriteConflict(
                    f"{self.location.path} was rewritten in the meantime"
                )
            retained = [folder for folder in head.folders if folder not in replaced]
            insert_at = next(
                (i for i, f in enumerate(head.folders) if f in replaced), len(retained)
            )
            lineage = {"added_in": head.version + 1, "batch_no": batch and batch.number}
            added = [
                replace(folder, **lineage)
                for _, folder in sorted(staged.folders.items())
            ]
            self.log.add(
                head,
                operation,
                batch,
                sum(folder.rows for folder in added),
                folders=(*retained[:insert_at], *added, *retained[insert_at:]),
                schema=staged.wider_schema or head.schema,
            )

        self._commit(try_commit)

    def forget_before(self, version: int) -> None:
        """Disable time travel to versions before `version`."""
        self._commit(
            lambda head: self.log.add(
                head, "expire", oldest_readable=self.log.at(version).version
            )
        )

    def own_writes(self) -> list[str]:
        """Return the names of this instance's writes, the only folders it may delete."""
        return list(self._own_writes)

    def remove_own(self, folder_name: str) -> None:
        """Delete a folder if this instance wrote it. No readable version may still reference it."""
        write_name, _, part = folder_name.partition("/")
        if write_folder := self._own_writes.get(write_name):
            write_folder.remove(part)
            if not any(
                child.startswith("part=") for child in write_folder.child_names()
            ):
                self._own_writes.pop(write_name).remove()

    def give_name(self, name: str) -> None:
        """Register the table in the Spark catalog as `name`, replacing any existing relation.

        The catalog entry is a view of the latest version, refreshed by every writer on commit.
        """
        name_file = self.location / "name"
        if name_file.exists() and name_file.read_text() != name:
            raise ValueError(
                f"{self.location.path} is already named {name_file.read_text()}"
            )
        catalog.drop_conflicting_relation(self.spark, name, self.location.qualified())
        if not name_file.exists():
            name_file.publish_text(name)
        self._renew_name()

    def _write(
        self, operation: str, rows: DataFrame, batch: Batch | None, widen: bool = False
    ) -> None:
        head = self.log.head()
        if not widen and (
            unknown_cols := [c for c in rows.columns if c not in _column_names(head)]
        ):
            raise ValueError(f"{self.location.path} has no column {unknown_cols[0]}")
        is_replay = batch and head.holds(batch)
        self.publish(
            operation,
            StagedWrite() if is_replay else self.stage(rows, widen=widen),
            batch,
        )

    def _commit(self, try_commit: Callable[[Commit], object]) -> None:
        while True:
            try:
                try_commit(self.log.head())
                break
            except FileExistsError:
                continue
        self._renew_name()

    def _renew_name(self) -> None:
        name_file = self.location / "name"
        view_version = None
        # Recheck the log head after each refresh so a slow writer cannot leave a stale view.
        while name_file.exists() and (head := self.log.head()).version != view_version:
            folder_names = [folder.name for folder in head.folders]
            relation = catalog.files_sql(
                self.data.qualified(), folder_names, self._file_schema(head)
            )
            query = self._visible_sql(head, relation)
            catalog.register_view(
                self.spark, name_file.read_text(), self.location.qualified(), query
            )
            view_version = head.version

    def _visible_sql(self, commit: Commit, relation: str) -> str:
        source_sql = self.definition.written_sql(
            _column_names(commit), commit.folders, relation
        )
        merged_sql = self.definition.content_sql(
            _column_names(commit), commit.folders, source_sql
        )
        hidden_col = self.definition.hidden_if
        return (
            f"SELECT * EXCEPT ({hidden_col}) FROM ({merged_sql}) WHERE NOT {hidden_col}"
            if hidden_col
            else merged_sql
        )

    def _file_schema(self, commit: Commit) -> StructType:
        schema = StructType.fromJson(commit.schema)
        for name in LINEAGE_COLUMNS:
            schema.add(name, "long")
        schema.add("write", "string").add("part", "long")
        return (
            schema.add(ACTION_FOLDER, "string") if self.definition.by_action else schema
        )

    def _part_summaries(self, commit: Commit, write_name: str) -> list[dict]:
        """Return statistics for each part of a write. If only counts are needed, no rows are read."""
        count_only = not (self.definition.by_action or self.definition.time_column)
        with overridden(self.spark, _COUNT_FROM_FOOTERS if count_only else {}):
            # Aggregate pushdown only applies when grouping by all partition columns.
            stats_df = (
                self.files(commit, [write_name])
                .groupBy("write", "part")
                .agg(*self._summary())
            )
            return [row.asDict() for row in stats_df.collect()]

    def _summary(self) -> list[Column]:
        aggs = [F.count("*").alias("rows")]
        if self.definition.by_action:
            aggs.append(F.count_if(is_long_action()).alias("long_actions"))
        if time_col := self.definition.time_column:
            hours = F.collect_set(period_index(time_col, HOUR)).alias("hours")
            aggs += [
                F.count(time_col).alias("timed_rows"),
                hours,
                *time_range_aggregates(time_col),
            ]
        return aggs


def _column_names(commit: Commit) -> list[str]:
    return [column["name"] for column in commit.schema["fields"]]


def _folder_from_stats(write_folder: ManagedFolder, stats: Mapping) -> Folder:
    hour_micros = HOUR // MICROSECOND
    spans = TimeRangeSet(
        (
            max(hour * hour_micros, stats["first"]),
            min((hour + 1) * hour_micros - 1, stats["last"]),
        )
        for hour in stats.get("hours", ())
    )
    return Folder(
        f"{write_folder.name}/part={stats['part']}",
        stats["rows"],
        spans,
        untimed_rows=stats["rows"] - stats.get("timed_rows", 0),
        long_actions=stats.get("long_actions", 0),
    )
