"""Shared execution context for plans: input tables, output paths and helpers to run consumers."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickweir.files import Location
from clickweir.functions.clock import QUARTER_HOUR, period_index
from clickweir.schemas import MESSAGE_ID
from clickweir.sources.replay import Replay
from clickweir.sources.stored import (
    filter_by_topic,
    read_table,
    read_topic,
    stream_table,
    table_path,
)
from clickweir.streaming.consumer import Consumer, Schedule
from clickweir.workspace import job_folder

log = logging.getLogger(__name__)

TOPIC_TABLE = "topic_messages"
INPUT_BYTES_PER_STATE_PARTITION = 512 * 2**20

_CONSUMED_COLUMNS = (*MESSAGE_ID, "broker_ts", "msg_value")


class Run:
    """Execution context for a single run of a plan."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = job_folder(spark, name)
        self.output = self.path("output")
        self.checkpoint = self.path("checkpoint")
        log.info("%s writes to %s", name, self.folder.path)

    def path(self, name: str) -> str:
        return (self.folder / name).path

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def messages(self) -> DataFrame:
        """Read the stored topic, selecting only the columns that consumers use."""
        return read_topic(self.spark, self.data_dir).select(*_CONSUMED_COLUMNS)

    def stream(self, table: str = TOPIC_TABLE) -> DataFrame:
        """Stream a table's existing rows, filtering the topic table to clickstream messages."""
        df = stream_table(self.spark, self.data_dir, table)
        return (
            filter_by_topic(df).select(*_CONSUMED_COLUMNS)
            if table == TOPIC_TABLE
            else df
        )

    def schedule(self, table: str = TOPIC_TABLE, **overrides) -> Schedule:
        """Build a schedule with state partitions scaled to input size, at least one per core."""
        input_bytes = Location(self.spark, table_path(self.data_dir, table)).size()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = max(num_cores, input_bytes // INPUT_BYTES_PER_STATE_PARTITION)
        return replace(
            Schedule(self.checkpoint, state_partitions=num_partitions), **overrides
        )

    def drain(
        self, consumer: Consumer, table: str = TOPIC_TABLE, close_windows: bool = False
    ) -> DataFrame:
        """Stream a whole table through the consumer as one batch, and return its result.

        `close_windows` adds a final no-data micro-batch so that the watermark takes effect.
        """
        consumer.run(
            self.stream(table), self.schedule(table, idle_batches=close_windows)
        )
        return consumer.result()

    def arrivals(self, period: timedelta = QUARTER_HOUR) -> Replay:
        """Build a replay of the topic with one batch per non-empty `period` of broker time."""
        return Replay(self.messages(), period_index("broker_ts", period))

    def replay(self, consumer: Consumer, period: timedelta = QUARTER_HOUR) -> DataFrame:
        """Replay the topic through the consumer batch by batch, and return its result."""
        self.arrivals(period).feed(consumer, self.schedule())
        return consumer.result()
