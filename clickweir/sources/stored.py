"""Batch and streaming readers for Parquet tables with a known schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.files import Location
from clickweir.schemas import TABLE_SCHEMAS, TOPIC
from clickweir.session import use_utc


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a single file or a directory."""
    return read_files(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files under a directory recursively, in arrival order."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a stored table as a stream, with all rows available from the start."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return stream_files(
        spark, table_path(data_dir, f"{{{table}}}"), TABLE_SCHEMAS[table]
    )


def filter_by_topic(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def read_topic(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Read the stored messages of one topic."""
    return filter_by_topic(read_table(spark, data_dir, "topic_messages"), topic)


def read_checkpoint_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the checkpoint offset and commit logs under `root` as a `checkpoint_files` table."""
    use_utc(spark)
    log_glob = Location(spark, root) / "*" / "{offsets,commits}"
    return (
        spark.read.format("binaryFile")
        .load(log_glob.path)
        .select(
            F.concat(F.lit("checkpoints/"), F.substring_index("path", "/", -3)).alias(
                "file_path"
            ),
            F.col("content").cast("string").alias("file_text"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )
    )
