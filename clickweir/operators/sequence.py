"""Skew-tolerant window functions that avoid sorting all rows of a key in one task.

A crawler can account for a third of all events, and a topic partition for a third of all messages.
These operators split each key's rows into buckets of consecutive rows, such as ten minutes or an
offset range, and compute within each bucket. Only a few rows per bucket are combined to propagate
results across buckets.

`bucket` must be non-decreasing in the sort order.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.clock import MICROSECOND, to_epoch_micros, period_index

MIN_BUCKET_ROWS = 4096
MAX_LISTED_KEYS = 10_000

AggregateSpec = tuple[Callable[[str], Column], Column]


def bucket_rows(total_rows: int) -> int:
    """Return the target bucket size, balancing rows per bucket against buckets per key."""
    return max(math.isqrt(total_rows), MIN_BUCKET_ROWS)


def time_bucket(
    rows: DataFrame,
    time_column: str,
    max_duration: timedelta,
    period: timedelta | None = None,
) -> Column:
    """Return a time bucket index, sized so that the busiest bucket has about `bucket_rows` rows.

    Peak traffic is measured per `period`, which defaults to `max_duration`, the longest bucket.
    """
    period = period or max_duration
    period_counts = rows.groupBy(period_index(time_column, period)).agg(
        F.count(time_column).alias("rows")
    )
    total_rows, peak_rows = (
        period_counts.agg(F.sum("rows"), F.max("rows")).fillna(0).first()
    )
    num_splits = peak_rows * (max_duration / period) // bucket_rows(total_rows) + 1
    return F.floor(
        to_epoch_micros(time_column)
        / math.ceil(max_duration / MICROSECOND / num_splits)
    )


def exceeds_bucket_size(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys with more than `bucket_rows` rows.

    It matches all keys if more than MAX_LISTED_KEYS exceed that size.
    """
    key_counts = rows.groupBy(*keys).count()
    key_hash = F.xxhash64(*keys)
    bucket_size = F.greatest(
        F.sqrt(key_counts.agg(F.sum("count")).scalar()), F.lit(MIN_BUCKET_ROWS)
    )
    hot_keys = (
        key_counts.filter(F.col("count") > bucket_size)
        .select(key_hash)
        .take(MAX_LISTED_KEYS + 1)
    )
    return (
        key_hash.isin([key for (key,) in hot_keys])
        if len(hot_keys) <= MAX_LISTED_KEYS
        else F.lit(True)
    )


def with_lead_structs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    columns: Sequence[str],
    steps: int = 1,
    is_cut: Column | None = None,
) -> DataFrame:
    """Add `next_1` to `next_<steps>`: structs of `columns` from the key's following rows.

    A struct is null where the key has no such row. `order` must be a total ordering within a key.

    `is_cut` is a non-null per-key flag that may be false only if the key lies in a single bucket.
    Those keys skip the cross-bucket step, which avoids a second shuffle of their rows.
    """

    def build_lead_columns(*partition_keys: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return {
            f"next_{step}": F.lead(F.struct(*columns), step).over(window)
            for step in range(1, steps + 1)
        }

    position = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    bucketed = (
        rows.withColumn("_bucket", bucket)
        .withColumns(
            {**build_lead_columns(*keys, "_bucket"), "_opens": position <= steps}
        )
        .withColumn("_closes", F.col(f"next_{steps}").isNull())
    )
    split_key_rows = bucketed if is_cut is None else bucketed.filter(is_cut)
    # The lead values for a bucket's last rows come from the first rows of later buckets.
    bucket_tails = (
        split_key_rows.filter(F.col("_opens") | F.col("_closes"))
        .withColumns(build_lead_columns(*keys))
        .filter("_closes")
    )
    result = split_key_rows.filter(~F.col("_closes")).unionByName(bucket_tails)
    if is_cut is not None:
        result = result.unionByName(bucketed.filter(~is_cut))
    return result.drop("_bucket", "_opens", "_closes")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    so_far: Mapping[str, AggregateSpec] | None = None,
    from_here: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add running aggregates per key, each given as (`F.sum`, `F.min` or `F.max`, value).

    Aggregates in `so_far` cover the current and all preceding rows; those in `from_here` cover the
    current and all following rows. Ties in `order` are broken arbitrarily.
    """
    so_far, from_here = so_far or {}, from_here or {}
    aggregates = {**so_far, **from_here}

    def build_running_columns(
        partition_keys, order_prefix, order_columns, frame_end
    ) -> dict[str, Column]:
        columns = {}
        for direction, specs in ((F.asc, so_far), (F.desc, from_here)):
            window = (
                Window.partitionBy(*partition_keys)
                .orderBy(*order_prefix, *map(direction, order_columns))
                .rowsBetween(Window.unboundedPreceding, frame_end)
            )
            columns |= {
                name: agg_fn(name).over(window) for name, (agg_fn, _) in specs.items()
            }
        return columns

    bucketed = rows.withColumns(
        {"_bucket": bucket, **{name: value for name, (_, value) in aggregates.items()}}
    )
    # One extra row per bucket, sorted first, seeds it with the totals of the other buckets.
    seed_rows = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()])
        .withColumns(
            {
                **build_running_columns(keys, [], ["_bucket"], -1),
                "_carried": F.lit(True),
            }
        )
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            build_running_columns(
                [*keys, "_bucket"], [F.desc("_carried")], order, Window.currentRow
            )
        )
        .filter(F.col("_carried").isNull())
        .drop("_bucket", "_carried")
    )
