"""Idempotent micro-batch sinks: replaying a batch leaves the output unchanged."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.files import Location, ManagedFolder
from clickweir.session import use_utc
from clickweir.sources.stored import read_files
from clickweir.streaming.consumer import BatchSink, Consumer, FormatSink
from clickweir.tables.log import Batch
from clickweir.tables.versioned import VersionedTable

CONSOLE = FormatSink("console", {"truncate": "false"})

# Keeps all output in driver memory, as a view named after the schedule. For debugging only.
MEMORY = FormatSink("memory")


def build_file_consumer(
    spark: SparkSession,
    transform: Callable[[DataFrame], DataFrame],
    location: str,
    schema: str,
) -> Consumer:
    """Build a consumer that appends via Spark's file sink, which logs each batch's files on commit."""
    sink = FormatSink("parquet", {"path": location})
    return Consumer(transform, sink, lambda: read_files(spark, location, schema))


def table_sink(table: VersionedTable) -> BatchSink:
    """Return a sink that commits each batch as one version, merging if keyed and appending if not."""
    return table.merge if table.key else table.append


def with_repartitioning(sink: BatchSink, by: Sequence[str] = ()) -> BatchSink:
    """Rebalance each batch by data size. Otherwise every state partition writes its own files.

    Rows with equal values in the `by` columns share a file, unless they exceed one task's size.
    """
    return lambda df, batch: sink(df.hint("rebalance", *by), batch)


def with_batch_no(sink: BatchSink) -> BatchSink:
    """Wrap a sink to add the batch number as a `batch_no` column."""
    return lambda df, batch: sink(df.withColumn("batch_no", F.lit(batch.number)), batch)


def with_batch_cache(sink: BatchSink) -> BatchSink:
    """Cache each batch to avoid recomputation in a sink that reads it several times."""

    def write_batch(df: DataFrame, batch: Batch) -> None:
        df.persist()
        try:
            sink(df, batch)
        finally:
            df.unpersist()

    return write_batch


class BatchFolders:
    """A plain Parquet sink with one directory and one commit marker per batch.

        batch_no=<n>/attempt=<id>   data files of one write attempt; never moved
        _published/<n>              commit marker holding the committed attempt's path

    Any tool can read the directories the markers reference. The rest are from failed attempts.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str):
        use_utc(spark)
        self.location = Location(spark, location)
        self.schema = f"{schema}, batch_no bigint, attempt string"
        self._markers = (self.location / "_published").make_folder()

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Write a batch atomically, skipping it if already committed."""
        self._claim(batch.writer)
        marker = self._markers / str(batch.number)
        if not marker.exists():
            marker.publish_text(self.stage(df, batch))

    def stage(self, df: DataFrame, batch: Batch) -> str:
        """Write a batch to an uncommitted attempt directory and return its relative path."""
        attempt_dir = ManagedFolder(self.location, f"batch_no={batch.number}/attempt=")
        df.write.parquet(attempt_dir.path)
        return attempt_dir.name

    def read(self) -> DataFrame:
        spark = self.location.spark
        committed_attempts = spark.read.text(self._markers.path).collect()
        reader = spark.read.schema(self.schema).option("basePath", self.location.path)
        paths = [(self.location / name).path for (name,) in committed_attempts]
        return reader.parquet(*paths).drop("attempt")

    def _claim(self, writer_id: str) -> None:
        """Register the writer and reject other checkpoints, whose batches would look like replays."""
        marker = self.location / "_writer"
        if not marker.exists():
            marker.publish_text(writer_id)
        elif marker.read_text() != writer_id:
            raise ValueError(
                f"{self.location.path} was written from another checkpoint"
            )
