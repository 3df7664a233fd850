"""Partition sizing helpers that bound the number of rows per task regardless of input size.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions.
Click and count rows take a few bytes on disk but hundreds in a sort or hash table, so stages that
hold nearly every row are sized by row count instead.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.session import overridden, get_shuffle_parallelism
from clickweir.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.clickweir.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

_BUCKETS = 1024


def rows_per_task(spark: SparkSession) -> int:
    """Return the soft limit on the number of rows that one task should sort or aggregate."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def scaled_parallelism(spark: SparkSession, row_count: int) -> AbstractContextManager:
    """Return a context manager that scales scan and shuffle parallelism to `row_count`."""
    if row_count <= rows_per_task(spark):
        return nullcontext()
    num_tasks = str(_task_count(spark, row_count))
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overridden(spark, settings)


def deduplicate_rows(rows: DataFrame, *by: str, order: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate rows, repartitioning large inputs on the `by` columns (default: all).

    The input is counted first, so materialize it if it is expensive to compute. Rows are counted
    per hash bucket to detect skew from heavily duplicated rows. Skewed buckets are deduplicated
    before repartitioning so that no single task receives all the duplicates.

    Passing `order` enables sort-based deduplication. Within each `by` group, only exact duplicates
    may tie on `order`. A downstream window with the same `by` and `order` reuses both the shuffle
    and the sort.
    """
    if rows.isStreaming:
        return rows.distinct()
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    max_task_rows = rows_per_task(spark)
    # Use a lower threshold for sorts: they buffer every duplicate, while a hash table keeps one.
    skew_threshold = max_task_rows / 10 if order else max_task_rows
    if skewed_buckets := [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > total_rows / _BUCKETS + skew_threshold
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        rows = rows.filter(~is_skewed).union(rows.filter(is_skewed).distinct())
    if total_rows > max_task_rows:
        # Avoid reducing the parallelism of a downstream window that reuses this shuffle.
        num_tasks = max(
            _task_count(spark, total_rows),
            get_shuffle_parallelism(spark) if order else 1,
        )
        rows = rows.repartition(num_tasks, *(by or rows.columns))
    return _drop_sorted_duplicates(rows, by, order) if order else rows.distinct()


def materialize_if_large(rows: DataFrame, row_count: int) -> DataFrame:
    """Materialize `rows` under `scaled_parallelism`, unless `row_count` rows fit in one task."""
    if row_count <= rows_per_task(rows.sparkSession):
        return rows
    with scaled_parallelism(rows.sparkSession, row_count):
        return materialize(rows)


def _drop_sorted_duplicates(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window_spec = Window.partitionBy(*by).orderBy(*order)
    is_first = F.row_number().over(window_spec) == F.rank().over(window_spec)
    return rows.withColumn("_first", is_first).filter("_first").drop("_first")


def _task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for `row_count` rows, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(row_count / (num_cores * rows_per_task(spark)))
