"""Commands that query and maintain stored tables, or run a plan over them."""

import re
from argparse import ArgumentParser, Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.batch.checkpoints import build_batch_log
from clickweir.cli.arguments import add_command, name_and_value, trigger
from clickweir.plans.registry import PLANS
from clickweir.sources.stored import read_checkpoint_folders
from clickweir.streaming import following
from clickweir.streaming.consumer import PRODUCTION_TRIGGER_INTERVAL, Schedule
from clickweir.streaming.monitoring import read_progress
from clickweir.tables import maintenance
from clickweir.tables.versioned import VersionedTable

DEFAULT_RETENTION_HOURS = 168


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a job or report end to end on a directory of stored tables."""
    _write_or_show(PLANS[options.plan](spark, options.data), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Query versioned tables with SQL, at the latest or a specified version."""
    for view_name, table_spec in options.table:
        path, version = re.fullmatch(r"(.*?)(?:@(\d+))?", table_spec).groups()
        table = VersionedTable(spark, path)
        table.read(int(version) if version else None).createOrReplaceTempView(view_name)
    _write_or_show(spark.sql(options.query), options)


def history(spark: SparkSession, options: Namespace) -> None:
    """List a table's versions, newest first."""
    versions = VersionedTable(spark, options.table).history()
    _write_or_show(versions.orderBy("version", ascending=False), options)


def follow(spark: SparkSession, options: Namespace) -> None:
    """Stream new rows or count changes from a versioned table."""
    table = VersionedTable(spark, options.table)
    job = following.emit_count_changes if options.changes else following.copy_new_rows
    schedule = Schedule(options.checkpoint, options.trigger)
    job(table, options.output).run(table.log.stream(), schedule)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the given tables. Safe to run while streams are writing."""
    compact_fn = maintenance.compact_recent if options.recent else maintenance.compact
    for path in options.table:
        compact_fn(VersionedTable(spark, path), options.file_bytes)


def expire(spark: SparkSession, options: Namespace) -> None:
    """Expire a table's old versions and list the files that can be deleted."""
    retention = timedelta(hours=options.retention_hours)
    _write_or_show(
        maintenance.expire_versions(VersionedTable(spark, options.table), retention),
        options,
    )


def erase(spark: SparkSession, options: Namespace) -> None:
    """Purge users from all versions of a table and list the old files that must be deleted."""
    purge_condition = F.col("user_id").isin(options.user)
    files = maintenance.purge_rows(
        VersionedTable(spark, options.table), purge_condition
    )
    _write_or_show(files.filter(F.col("status") == "retired"), options)


def progress(spark: SparkSession, options: Namespace) -> None:
    """Show the metrics that a consumer recorded, newest batch first."""
    _write_or_show(
        read_progress(spark, options.folder).orderBy("started_at", ascending=False),
        options,
    )


def checkpoints(spark: SparkSession, options: Namespace) -> None:
    """List the batches recorded in a directory of Kafka consumer checkpoints."""
    batches = build_batch_log(read_checkpoint_folders(spark, options.folder))
    _write_or_show(batches.orderBy("checkpoint_name", "batch_id"), options)


def add_commands(subparsers) -> None:
    parser = _add_report_command(subparsers, run)
    parser.add_argument("plan", choices=PLANS, metavar="PLAN", help=", ".join(PLANS))
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )

    parser = _add_report_command(subparsers, sql)
    parser.add_argument("query")
    parser.add_argument(
        "--table",
        type=name_and_value,
        action="append",
        default=[],
        metavar="NAME=FOLDER[@VERSION]",
        help="a table that the query can name; may be repeated",
    )

    _add_report_command(subparsers, history).add_argument("table")

    parser = add_command(subparsers, follow, "output", "checkpoint")
    parser.add_argument("table")
    parser.add_argument(
        "--changes", action="store_true", help="each count before and after"
    )
    parser.add_argument("--trigger", type=trigger, default=PRODUCTION_TRIGGER_INTERVAL)

    parser = add_command(subparsers, compact)
    parser.add_argument("table", nargs="+")
    parser.add_argument(
        "--recent", action="store_true", help="only what is new since last time"
    )
    parser.add_argument("--file-bytes", type=int, default=maintenance.TARGET_FILE_BYTES)

    parser = _add_report_command(subparsers, expire)
    parser.add_argument("table")
    parser.add_argument(
        "--retention-hours", type=float, default=DEFAULT_RETENTION_HOURS
    )

    parser = _add_report_command(subparsers, erase)
    parser.add_argument("table")
    parser.add_argument(
        "--user", type=int, action="append", required=True, help="may be repeated"
    )

    _add_report_command(subparsers, progress).add_argument("folder")
    _add_report_command(subparsers, checkpoints).add_argument("folder")


def _add_report_command(subparsers, handler) -> ArgumentParser:
    parser = add_command(subparsers, handler)
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    return parser


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
