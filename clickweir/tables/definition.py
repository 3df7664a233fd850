"""Versioned table definition and the SQL that reads the table from its data files.

The read logic is SQL so that a Spark catalog view returns exactly what the library reads.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from clickweir.functions.clock import TimeRange, TimeRangeSet
from clickweir.tables.layout import ACTION_FOLDER, ACTION_FROM_FOLDER, LONG_ACTIONS
from clickweir.tables.log import Folder

# The version and batch that added a row. For a new folder these come from the commit log; they are
# persisted in the data files when rows are rewritten.
ADDED_IN, FROM_BATCH = "added_in", "from_batch"
LINEAGE_COLUMNS = (ADDED_IN, FROM_BATCH)

FOLDER_NAME = "concat('write=', write, '/part=', part)"

# How a merge combines a key's stored value with a new one.
MERGE_RULES = {
    "keep": f"min_by({{}}, {ADDED_IN})",
    "overwrite": f"max_by({{}}, {ADDED_IN})",
    "sum": "sum({})",
    "min": "min({})",
    "max": "max({})",
}


@dataclass(frozen=True)
class TableDefinition:
    """Immutable table metadata; see `VersionedTable.create`."""

    schema: dict
    by_action: bool
    key: list[str]
    rules: dict[str, str]
    time_column: str | None
    hidden_if: str | None

    def __post_init__(self):
        if unknown_rules := set(self.rules.values()) - set(MERGE_RULES):
            raise ValueError(f"unknown merge rules: {sorted(unknown_rules)}")
        if self.key and self.time_column and self.time_column not in self.key:
            raise ValueError(
                f"the time column {self.time_column} must be part of the key"
            )

    def written_sql(
        self, columns: Sequence[str], folders: Sequence[Folder], relation: str
    ) -> str:
        """Build SQL selecting the unmerged rows of `relation`, with lineage columns and `folder`."""

        def build_select(action_expr: str, condition: str) -> str:
            projection = [
                f"{action_expr} AS action" if name == "action" else f"`{name}`"
                for name in columns
            ]
            return (
                f"SELECT {', '.join(projection)}, {FOLDER_NAME} AS folder, "
                f"coalesce({ADDED_IN}, {_folder_lookup_sql(folders, 'added_in')}) AS {ADDED_IN}, "
                f"coalesce({FROM_BATCH}, {_folder_lookup_sql(folders, 'batch_no')}) AS {FROM_BATCH} "
                f"FROM {relation} WHERE {condition}"
            )

        if not self.by_action:
            return build_select("action", "true")
        if not any(folder.long_actions for folder in folders):
            return build_select(ACTION_FROM_FOLDER, "true")
        is_long = f"{ACTION_FOLDER} <=> '{LONG_ACTIONS}'"
        short_actions_sql = build_select(ACTION_FROM_FOLDER, f"NOT {is_long}")
        return f"{short_actions_sql} UNION ALL {build_select('action', is_long)}"

    def content_sql(
        self, columns: Sequence[str], folders: Sequence[Folder], source_sql: str
    ) -> str:
        """Build SQL selecting `columns` from `source_sql`, applying merge rules across `folders`.

        The time column is part of the key, so two folders can share a key only where their time
        ranges overlap. Only those rows are shuffled and merged; the rest pass through unchanged.
        """
        overlaps = _find_overlaps(span for folder in folders for span in folder.spans)
        merge_null_times = sum(folder.untimed_rows > 0 for folder in folders) > 1
        base_sql = f"WITH written AS ({source_sql}) SELECT {_column_list_sql(columns)} FROM written"
        if not self.key or not (overlaps or merge_null_times):
            return base_sql

        needs_merge, is_passthrough = "true", "false"
        if time_col := self.time_column:
            needs_merge = overlaps.condition(time_col)
            is_passthrough = f"NOT ({overlaps.condition(time_col)})"
            if merge_null_times:
                needs_merge += f" OR `{time_col}` IS NULL"
            else:
                is_passthrough += f" OR `{time_col}` IS NULL"
        merge_folders = [
            f for f in folders if f.untimed_rows or overlaps.overlaps(f.spans)
        ]
        passthrough_folders = [
            f for f in folders if f.untimed_rows or not overlaps.contains(f.spans)
        ]
        return (
            f"{base_sql} WHERE {_folder_filter_sql(passthrough_folders)} AND ({is_passthrough}) "
            f"UNION ALL SELECT {', '.join(map(self._merged, columns))} FROM written "
            f"WHERE {_folder_filter_sql(merge_folders)} AND ({needs_merge}) GROUP BY {_column_list_sql(self.key)}"
        )

    def _merged(self, column: str) -> str:
        template = (
            "{}"
            if column in self.key
            else MERGE_RULES[self.rules.get(column, "overwrite")]
        )
        return template.format(f"`{column}`")


def _find_overlaps(spans: Iterable[TimeRange]) -> TimeRangeSet:
    overlaps, max_end = [], float("-inf")
    for start, end in sorted(spans):
        if start <= max_end:
            overlaps.append((start, min(end, max_end)))
        max_end = max(max_end, end)
    return TimeRangeSet(overlaps)


def _column_list_sql(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)


def _folder_filter_sql(folders: Sequence[Folder]) -> str:
    names = ", ".join(f"'{folder.name}'" for folder in folders)
    return f"folder IN ({names})" if names else "false"


def _folder_lookup_sql(folders: Sequence[Folder], attr: str) -> str:
    folders_with_value = [
        folder for folder in folders if getattr(folder, attr) is not None
    ]
    entries = ", ".join(f"'{f.name}', {getattr(f, attr)}L" for f in folders_with_value)
    return f"map({entries})[{FOLDER_NAME}]" if folders_with_value else "NULL"
