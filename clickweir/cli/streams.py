"""Commands that consume from or publish to the topic, and related setup commands."""

from argparse import ArgumentParser, Namespace
from contextlib import nullcontext
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clickweir.batch import publishing
from clickweir.cli.arguments import (
    LOCATION_ARGUMENTS,
    TOPIC_HELP,
    add_command,
    topic_or_folder,
    trigger,
)
from clickweir.events import clocked_events, decode
from clickweir.models.cart_purchase import PurchaseModel
from clickweir.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from clickweir.sources import generator
from clickweir.sources.kafka import KafkaTopic
from clickweir.sources.stored import filter_by_topic, read_files, stream_files
from clickweir.streaming import (
    feeds,
    purchases,
    scoring,
    tallies,
    users,
    window_counts,
    windows,
)
from clickweir.streaming.consumer import PRODUCTION_TRIGGER_INTERVAL, Consumer, Schedule
from clickweir.streaming.database import Database, export_events
from clickweir.streaming.monitoring import recording_progress
from clickweir.streaming.sinks import CONSOLE

# Consumers that only require an output location.
SIMPLE_JOBS = {
    "transform": feeds.transform_events,
    "ingest": feeds.ingest_events,
    "archive": feeds.archive_messages,
    "deduplicate": feeds.deduplicate_events,
    "quarantine": feeds.quarantine_messages,
    "fan-out": feeds.fan_out,
    "new-actions": feeds.announce_new_actions,
    "republish": lambda spark, output: feeds.republish_events(
        spark, topic_or_folder(output)
    ),
    "batch-actions": tallies.count_actions_per_batch,
    "batch-sizes": tallies.log_batch_sizes,
    "changed-minutes": tallies.emit_changed_minute_counts,
    "all-minutes": tallies.publish_minute_counts,
    "user-totals": tallies.total_per_user,
    "sliding-ranking": windows.rank_sliding_windows,
    "tumbling-ranking": windows.rank_tumbling_windows,
    "closed-windows": windows.append_closed_windows,
    "unique-users": windows.estimate_unique_users,
    "sessions": lambda spark, output: users.track_sessions(spark, output).after(decode),
    "bursts": lambda spark, output: users.flag_bursts(spark, output).after(decode),
}


def count(spark: SparkSession, options: Namespace) -> None:
    """Run the main job: maintain ten-minute window counts per user, product and action."""
    products = _read_products(spark, options)
    if options.table:
        job = window_counts.count_clicks(products, options.table, name=options.name)
    else:
        job = window_counts.count_clicks_into_catalog(products, options.catalog_table)
    _run_consumer(spark, job, options)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a result table from the archive, overwriting its contents."""
    window_counts.backfill(
        _read_archive(spark, options), _read_products(spark, options), options.table
    )


def extend(spark: SparkSession, options: Namespace) -> None:
    """Stream from the topic into a backfilled result table without double-counting events."""
    archive = _read_archive(spark, options)
    products = _read_products(spark, options)
    _run_consumer(
        spark,
        window_counts.continue_backfill(archive, products, options.table),
        options,
    )


def consume(spark: SparkSession, options: Namespace) -> None:
    """Run one of the other consumers of the topic."""
    _run_consumer(spark, SIMPLE_JOBS[options.job](spark, options.output), options)


def enrich(spark: SparkSession, options: Namespace) -> None:
    """Add product names to the stream of events."""
    job = feeds.keep_catalogued_events if options.listed_only else feeds.enrich_events
    _run_consumer(spark, job(_read_products(spark, options), options.output), options)


def pair(spark: SparkSession, options: Namespace) -> None:
    """Join each view to the purchases that follow it."""
    recent_messages = options.recent and filter_by_topic(
        read_files(spark, options.recent, MESSAGE_SCHEMA)
    )
    _run_consumer(
        spark,
        purchases.join_views_to_purchases(spark, options.output, recent_messages),
        options,
    )


def alert(spark: SparkSession, options: Namespace) -> None:
    """Raise an alert for each abandoned cart."""
    products = _read_products(spark, options)
    job = purchases.alert_abandoned_carts(products, options.output, options.checkpoint)
    _run_consumer(spark, job, options)


def train(spark: SparkSession, options: Namespace) -> None:
    """Train the cart purchase model on archived events."""
    PurchaseModel.train(_read_archive(spark, options), options.model)


def score(spark: SparkSession, options: Namespace) -> None:
    """Score each add-to-cart event on the topic with a trained model."""
    _run_consumer(
        spark, scoring.score_carts(spark, options.model, options.output), options
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Write the stream of events to a relational database."""
    database = Database.from_environment(
        options.url, options.database_table, options.connections
    )
    _run_consumer(spark, export_events(spark, database), options)


def peek(spark: SparkSession, options: Namespace) -> None:
    """Print the first events of every micro-batch."""
    _run_consumer(spark, Consumer(clocked_events, CONSOLE), options)


def generate(spark: SparkSession, options: Namespace) -> None:
    """Publish synthetic click events, continuously or as a fixed number of messages."""
    generator_kwargs = {
        "users": options.users,
        "products": options.product_count,
        "seed": options.seed,
    }
    rate = options.per_second
    if options.products:
        generator.generate_products(spark, options.product_count).write.parquet(
            options.products
        )
    if options.checkpoint:
        messages = generator.generate_stream(spark, rate, **generator_kwargs)
        schedule = Schedule(options.checkpoint, generator.SEND_INTERVAL)
        feeds.forward_messages(spark, options.target).run(messages, schedule)
    else:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        messages = generator.generate_messages(
            spark, options.messages, now, rate, **generator_kwargs
        )
        publishing.publish(messages, options.target)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Replay archived events onto the topic."""
    publishing.publish(
        publishing.convert_archive_to_messages(_read_archive(spark, options)),
        options.target,
    )


def add_commands(subparsers) -> None:
    parser = _add_consumer_command(subparsers, count, "products")
    parser.add_argument(
        "--name", help="also show --table under this name in Spark's catalogue"
    )
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--table", help=LOCATION_ARGUMENTS["table"])
    target_group.add_argument(
        "--catalog-table", help="an existing named table that supports MERGE INTO"
    )

    add_command(subparsers, backfill, "archive", "products", "table")
    _add_consumer_command(subparsers, extend, "archive", "products", "table")
    _add_consumer_command(subparsers, consume, "output").add_argument(
        "job", choices=SIMPLE_JOBS
    )

    parser = _add_consumer_command(subparsers, enrich, "products", "output")
    parser.add_argument(
        "--listed-only", action="store_true", help="drop unlisted products"
    )

    parser = _add_consumer_command(subparsers, pair, "output")
    parser.add_argument(
        "--recent", help="stored messages in which the first run finds busy users"
    )

    _add_consumer_command(subparsers, alert, "products", "output")
    add_command(subparsers, train, "archive", "model")
    _add_consumer_command(subparsers, score, "model", "output")

    parser = _add_consumer_command(subparsers, export)
    parser.add_argument("--url", required=True, help="a JDBC address")
    parser.add_argument("--database-table", default=Database.table)
    parser.add_argument("--connections", type=int, default=Database.connections)

    _add_consumer_command(subparsers, peek)

    parser = add_command(subparsers, generate)
    parser.add_argument(
        "--target", type=topic_or_folder, required=True, help=TOPIC_HELP
    )
    mode_group = parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--messages", type=int, help="send this many at once and stop"
    )
    mode_group.add_argument(
        "--checkpoint", help="send without end, saving progress in this folder"
    )
    parser.add_argument(
        "--products", help="a new folder for a catalogue of the made-up products"
    )
    parser.add_argument("--per-second", type=int, default=generator.MESSAGES_PER_SECOND)
    parser.add_argument("--users", type=int, default=generator.USERS)
    parser.add_argument("--product-count", type=int, default=generator.PRODUCTS)
    parser.add_argument("--seed", type=int, default=0)

    parser = add_command(subparsers, publish, "archive")
    parser.add_argument(
        "--target", type=topic_or_folder, required=True, help=TOPIC_HELP
    )


def _add_consumer_command(subparsers, handler, *location_args: str) -> ArgumentParser:
    parser = add_command(subparsers, handler, "checkpoint", *location_args)
    parser.add_argument(
        "--source", type=topic_or_folder, required=True, help=TOPIC_HELP
    )
    parser.add_argument(
        "--trigger",
        type=trigger,
        default=PRODUCTION_TRIGGER_INTERVAL,
        help="seconds between batches (default 20), or available_now or once to stop when done",
    )
    parser.add_argument(
        "--start",
        choices=("latest", "earliest"),
        default="latest",
        help="where a new checkpoint begins in a Kafka topic; a folder is always read whole",
    )
    parser.add_argument("--group", help="a fixed Kafka consumer group")
    parser.add_argument(
        "--batch-size", type=int, help="most Kafka messages, or files, per batch"
    )
    parser.add_argument(
        "--state-partitions", type=int, help="fixed by a checkpoint's first run"
    )
    parser.add_argument(
        "--progress", help="a folder in which to record each batch's metrics"
    )
    return parser


def _read_archive(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_files(spark, options.archive, TABLE_SCHEMAS["event_log"])


def _read_products(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_files(spark, options.products, TABLE_SCHEMAS["products"])


def _run_consumer(spark: SparkSession, consumer: Consumer, options: Namespace) -> None:
    if isinstance(options.source, KafkaTopic):
        source = options.source.stream(
            spark, options.start, options.group, options.batch_size
        )
    else:
        source = filter_by_topic(
            stream_files(spark, options.source, MESSAGE_SCHEMA, options.batch_size)
        )
    query_name = options.command.__name__
    schedule = Schedule(
        options.checkpoint, options.trigger, options.state_partitions, name=query_name
    )
    with (
        recording_progress(spark, query_name, options.progress)
        if options.progress
        else nullcontext()
    ):
        consumer.run(source, schedule)
