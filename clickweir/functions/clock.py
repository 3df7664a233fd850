"""Arithmetic on timezone-naive timestamps interpreted as UTC. The session time zone must be UTC."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

MAX_TIME_RANGES = 16


def to_whole_seconds(duration: timedelta) -> int:
    seconds, remainder = divmod(duration, timedelta(seconds=1))
    if remainder:
        raise ValueError(f"{duration} is not a whole number of seconds")
    return seconds


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_whole_seconds(duration)} seconds"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the Python process's time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def to_instant(timestamp: Column | str) -> Column:
    """Cast to TIMESTAMP, the only type that watermarks accept."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast(
        "timestamp"
    )


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.unix_micros(to_instant(timestamp))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing `timestamp`, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(to_instant(timestamp)) / to_whole_seconds(period))


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period at `index`."""
    return F.timestamp_seconds(index * to_whole_seconds(period)).cast("timestamp_ntz")


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Round `timestamp` down to the start of its period."""
    return period_start(period_index(timestamp, period), period)


class TimeRange(NamedTuple):
    """A time range from `first` to `last`, inclusive.

    Bounds are epoch microseconds because messages can contain years outside `datetime`'s range.
    """

    first: int
    last: int

    def condition(self, column: str) -> str:
        """Return a SQL predicate with constant bounds that is independent of session settings."""
        first, last = (
            f"timestampadd(MICROSECOND, {bound}L, TIMESTAMP_NTZ '1970')"
            for bound in self
        )
        return f"`{column}` >= {first} AND `{column}` <= {last}"

    def covers(self, column: str) -> Column:
        """Return the range predicate as a Column. `column` may be a qualified name."""
        first, last = (
            F.timestamp_micros(F.lit(bound)).cast("timestamp_ntz") for bound in self
        )
        return F.col(column).between(first, last)

    def overlaps(self, other: TimeRange) -> bool:
        return self.first <= other.last and other.first <= self.last

    def widened(
        self, before: timedelta = timedelta(0), after: timedelta = timedelta(0)
    ) -> TimeRange:
        return TimeRange(
            self.first - before // MICROSECOND, self.last + after // MICROSECOND
        )

    def in_whole(self, period: timedelta) -> TimeRange:
        """Return the range expanded at both ends to align with period boundaries."""
        step = period // MICROSECOND
        return TimeRange(self.first // step * step, (self.last // step + 1) * step - 1)


class TimeRangeSet(tuple[TimeRange, ...]):
    """Sorted, disjoint time ranges, so that an outlier does not stretch one range across years.

    Above MAX_TIME_RANGES, the ranges with the smallest gaps are merged; coverage is never lost.
    """

    def __new__(cls, spans: Iterable[tuple[int, int]] = ()) -> TimeRangeSet:
        disjoint: list[TimeRange] = []
        for first, last in sorted(map(tuple, spans)):
            if disjoint and first <= disjoint[-1].last + 1:
                disjoint[-1] = TimeRange(
                    disjoint[-1].first, max(last, disjoint[-1].last)
                )
            else:
                disjoint.append(TimeRange(first, last))
        indices_by_gap = sorted(
            range(1, len(disjoint)),
            key=lambda i: disjoint[i - 1].last - disjoint[i].first,
        )
        splits = sorted({0, *indices_by_gap[: MAX_TIME_RANGES - 1], len(disjoint)})
        merged = (
            TimeRange(disjoint[start].first, disjoint[end - 1].last)
            for start, end in pairwise(splits)
        )
        return super().__new__(cls, merged)

    def condition(self, column: str) -> str:
        return (
            " OR ".join(time_range.condition(column) for time_range in self) or "false"
        )

    def covers(self, column: str) -> Column:
        return F.expr(self.condition(column))

    def overlaps(self, others: Iterable[TimeRange]) -> bool:
        return any(
            time_range.overlaps(other) for other in others for time_range in self
        )

    def contains(self, others: Iterable[TimeRange]) -> bool:
        return all(
            any(start <= first and last <= end for start, end in self)
            for first, last in others
        )

    def widened(
        self, before: timedelta = timedelta(0), after: timedelta = timedelta(0)
    ) -> TimeRangeSet:
        return TimeRangeSet(time_range.widened(before, after) for time_range in self)

    def in_whole(self, period: timedelta) -> TimeRangeSet:
        return TimeRangeSet(time_range.in_whole(period) for time_range in self)


def time_range_aggregates(column: str) -> list[Column]:
    """Return the min (`first`) and max (`last`) aggregates that define a column's `TimeRange`."""
    return [
        to_epoch_micros(F.min(column)).alias("first"),
        to_epoch_micros(F.max(column)).alias("last"),
    ]


def get_time_range(df: DataFrame, column: str) -> TimeRange | None:
    """Return the min-to-max range of a timestamp column, or None if it has no non-null values."""
    bounds = df.agg(*time_range_aggregates(column)).first()
    return None if bounds["first"] is None else TimeRange(*bounds)
