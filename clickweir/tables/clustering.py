"""Clustered file layout that enables data skipping for lookups on either of two id columns."""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.files import Location
from clickweir.tables.maintenance import TARGET_FILE_BYTES

FILE_NO = "file_no"
MIN_FILES = 16

_CUTS_PER_BAND = 4
_QUANTILE_ERROR = 1e-4


def cluster(
    spark: SparkSession,
    source: str,
    location: str,
    first_col: str,
    second_col: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> "ClusteredTable":
    """Rewrite the Parquet data at `source`, clustered by two integer columns.

    Uses sort-tile-recursive packing. For F files, rows are split into about sqrt(F) equal-sized
    bands by `first_col`, and each band is split into files by `second_col`. A value of either
    column then falls within the min/max range of about sqrt(F) files. Boundaries are based on
    quantiles, so file sizes stay balanced even on skewed data.
    """
    df = spark.read.parquet(source)
    num_files = max(MIN_FILES, math.ceil(Location(spark, source).size() / target_bytes))
    band = _band(df, first_col, math.isqrt(num_files))
    # Reverse the sort order in odd bands so a file spanning two bands keeps a narrow range.
    sort_key = F.when(F.col("_band") % 2 == 0, F.col(second_col)).otherwise(
        F.bitwise_not(second_col)
    )
    # Break ties by source file and row index, which are deterministic across retries.
    tiebreaker = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    clustered_df = (
        df.withColumns({"_band": band, "_origin": tiebreaker})
        .repartitionByRange(num_files, "_band", sort_key, "_origin")
        .select(*df.columns, F.spark_partition_id().alias(FILE_NO))
    )
    root = Location(spark, location)
    clustered_df.sortWithinPartitions(FILE_NO, first_col, second_col).write.partitionBy(
        FILE_NO
    ).parquet((root / "data").path)
    (root / "schema.ddl").publish_text(clustered_df.schema.toDDL())
    table = ClusteredTable(spark, location)
    min_max_aggs = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in (first_col, second_col)
        for agg_func in (F.min, F.max)
    ]
    index_df = (
        table.read()
        .groupBy(FILE_NO)
        .agg(F.count("*").alias("row_count"), *min_max_aggs)
    )
    index_df.write.parquet((root / "index").path)
    return table


def _band(df: DataFrame, column: str, num_bands: int) -> Column:
    """Return the zero-based quantile band of `column`. Nulls and each hot key get their own band."""
    num_buckets = num_bands * _CUTS_PER_BAND
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = [
        _clamp_to_long(value)
        for value in df.approxQuantile(column, probabilities, _QUANTILE_ERROR)
    ]
    lower_bounds = set(quantiles[_CUTS_PER_BAND - 1 :: _CUTS_PER_BAND])
    for value, count in Counter(quantiles).items():
        if count >= _CUTS_PER_BAND:
            lower_bounds |= {value, _clamp_to_long(value + 1)}

    def build_binary_search(bounds: list[int], offset: int) -> Column:
        if not bounds:
            return F.lit(offset)
        mid = len(bounds) // 2
        left = build_binary_search(bounds[:mid], offset)
        right = build_binary_search(bounds[mid + 1 :], offset + mid + 1)
        return F.when(F.col(column) < bounds[mid], left).otherwise(right)

    return F.when(F.col(column).isNull(), 0).otherwise(
        build_binary_search(sorted(lower_bounds), 1)
    )


def _clamp_to_long(value: float) -> int:
    return min(int(value), 2**63 - 1)


class ClusteredTable:
    """Reader for a table written by `cluster`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location)

    def read(self) -> DataFrame:
        """Return all rows, each with its file number."""
        schema = (self.location / "schema.ddl").read_text()
        return self.spark.read.schema(schema).parquet((self.location / "data").path)

    def index(self) -> DataFrame:
        """Return per-file row counts and min/max statistics for both clustering columns."""
        return self.spark.read.parquet((self.location / "index").path)

    def files_covering(self, column: str, value: int) -> list[int]:
        in_range = F.lit(value).between(F.col(f"min_{column}"), F.col(f"max_{column}"))
        return sorted(row[FILE_NO] for row in self.index().filter(in_range).collect())

    def lookup(self, column: str, value: int) -> DataFrame:
        """Return rows where `column` equals `value`, pruning files by their min/max range."""
        file_numbers = self.files_covering(column, value)
        return self.read().filter(
            F.col(FILE_NO).isin(file_numbers) & (F.col(column) == value)
        )
