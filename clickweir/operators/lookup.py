"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per key."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from clickweir.session import get_shuffle_parallelism

BROADCAST_LIMIT_SETTING = "spark.clickweir.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20
MIN_ROWS_PER_SALT = 100
MIN_BLOOM_FILTER_SLOTS = 2**16
SALT, MAYBE = "_salt", "_maybe"

_BITS_PER_KEY = 3
_BYTES_PER_SLOT = 32
_HASHED_TYPES = (NumericType, StringType, TimestampType, TimestampNTZType)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join batch or streaming `rows` to `lookup` with a left, inner or semi join.

    The lookup's size is measured first, so materialize it if it is expensive to compute. A lookup
    within the broadcast limit is broadcast to avoid shuffling `rows`; otherwise hot keys are salted.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates only those keys' lookup rows.

    The keys of `rows` are counted first, so materialize it if it is expensive to compute. A stream
    cannot be counted and is joined without salting; join per micro-batch if keys may be skewed.
    """
    # Without the hint, Spark would estimate the lookup's size from its compressed files.
    if rows.isStreaming:
        return rows.join(lookup.hint("merge"), list(on), how)
    hot_keys = HotKeys(rows, on)
    return (
        hot_keys.spread(rows)
        .join(hot_keys.copy(lookup).hint("merge"), [*on, SALT], how)
        .drop(SALT)
    )


class HotKeys:
    """Detects and salts keys that exceed the average number of rows per task.

    Each hot key gets one salt per task's worth of rows. There are fewer hot keys than tasks, and
    at most two salts per task in total. `salts` maps each key's hash to its number of salts, and
    is computed from `rows` unless provided.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], salts: Mapping[int, int] | None = None
    ):
        self._hash = F.xxhash64(
            *[F.col(name).try_cast(rows.schema[name].dataType) for name in on]
        )
        if salts is None:
            key_counts = rows.groupBy(self._hash.alias("hash")).count()
            rows_per_task = key_counts.agg(
                F.sum("count")
            ).scalar() / get_shuffle_parallelism(rows.sparkSession)
            num_salts = F.ceil(
                F.col("count") / F.greatest(rows_per_task, F.lit(MIN_ROWS_PER_SALT))
            )
            salts = (
                key_counts.select("hash", num_salts.alias("salts"))
                .filter("salts > 1")
                .collect()
            )
        self.salts = dict(salts)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt. Batch input also hashes the partition ID to spread duplicates."""
        hash_columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, _HASHED_TYPES)
        ]
        partition_id = [] if rows.isStreaming else [F.spark_partition_id()]
        return self._salted(
            rows, F.pmod(F.xxhash64(F.lit(0), *partition_id, *hash_columns), "_salts")
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        return self._salted(
            lookup, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if not self.salts:
            return rows.withColumn(SALT, F.lit(0))
        salt_counts = pa.table(
            {"_hot": list(self.salts), "_salts": list(self.salts.values())}
        )
        hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(salt_counts))
        return (
            rows.join(hot_keys_df, self._hash == F.col("_hot"), "left")
            .withColumn("_salts", F.coalesce("_salts", F.lit(1)))
            .withColumn(SALT, salt)
            .drop("_hot", "_salts")
        )


def narrowed_to(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[Column | str]
) -> DataFrame:
    """Prefilter `rows` to the keys in `keys_df` without shuffling them, to reduce downstream work.

    Null keys match, and an occasional false-positive key keeps all its rows; see
    `with_bloom_filter_flag`.
    """
    return with_bloom_filter_flag(rows, keys_df, key).filter(MAYBE).drop(MAYBE)


def with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[Column | str]
) -> DataFrame:
    """Add the MAYBE flag, true for every row whose `key` is in `keys_df` and for false positives.

    The key must have the same types on both sides. The Bloom filter is sized to the broadcast
    limit regardless of the number of keys. More keys only raise the false positive rate: about 5%
    for ten million keys at the default limit.
    """
    key_hash = F.xxhash64(*key)
    num_slots = max(_broadcast_limit(rows) // _BYTES_PER_SLOT, MIN_BLOOM_FILTER_SLOTS)
    slot = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_slots
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ],
    )
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return (
        rows.join(F.broadcast(bloom_filter), slot == F.col("_slot"), "left")
        .withColumn(MAYBE, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask))
        .drop("_slot", "_bits")
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of `rows` is within the broadcast limit.

    The data is scanned because file sizes can understate the uncompressed size.
    """
    row_bytes = F.lit(8 * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= _broadcast_limit(rows)


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def with_product_names(
    rows: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Append `product_name`. With `how="inner"`, rows with no matching product are dropped."""
    product_names = products.select("product_id", "product_name")
    return join_lookup(rows, product_names, ["product_id"], how).select(
        *rows.columns, "product_name"
    )
