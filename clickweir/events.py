"""Transform raw messages into click events. Supports both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions import payload
from clickweir.schemas import EVENT_COLUMNS, MESSAGE_ID, TEST_ACCOUNT
from clickweir.sizing import deduplicate_rows


def decode(
    messages: DataFrame,
    value: str = "msg_value",
    id_type: str = "int",
    extra_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each payload into event columns. Malformed messages are kept and never fail the job.

    Adds the four event columns, `event_time_text`, `well_formed`, and one column per name and
    type in `extra_fields`. A missing or invalid field is null without affecting the others; if
    the payload is not a single JSON object, all fields are null.
    """
    field_types = {
        "user_id": id_type,
        "product_id": id_type,
        "action": "string",
        "event_timestamp": "string",
        **(extra_fields or {}),
    }
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    parse_expr = payload.parse_fields(payload.decode_payload(F.col(value)), schema)
    # The generator blocks predicate pushdown, so downstream filters share one parse per message.
    valid_payload = F.explode_outer(
        F.filter(F.array(parse_expr), payload.is_well_formed)
    )
    parsed = F.col("_parsed")
    columns = {name: parsed[name] for name in field_types} | {
        "event_time_text": parsed["event_timestamp"],
        "event_timestamp": payload.parse_event_time(parsed["event_timestamp"]),
        "well_formed": parsed.isNotNull(),
    }
    return (
        messages.withColumn("_parsed", valid_payload)
        .withColumns(columns)
        .drop("_parsed")
    )


def is_customer() -> Column:
    """Return a predicate matching rows whose `user_id` is non-null and not the test account."""
    return F.col("user_id") != TEST_ACCOUNT


def traced_events(messages: DataFrame) -> DataFrame:
    """Return the message ID and event columns for every message, including malformed ones."""
    return decode(messages).select(*MESSAGE_ID, *EVENT_COLUMNS)


def timed_events(messages: DataFrame) -> DataFrame:
    """Return decoded events that have an event timestamp, without further cleaning."""
    return (
        decode(messages)
        .select(*EVENT_COLUMNS)
        .filter(F.col("event_timestamp").isNotNull())
    )


def customer_events(messages: DataFrame) -> DataFrame:
    """Return customer events with their message ID and an uppercased action."""
    return (
        decode(messages)
        .filter(is_customer())
        .withColumn("action", F.upper("action"))
        .select(*MESSAGE_ID, *EVENT_COLUMNS)
    )


def clocked_events(messages: DataFrame) -> DataFrame:
    """Return customer events with `minute` and `second` extracted from the event timestamp."""
    return customer_events(messages).withColumns(
        {"minute": F.minute("event_timestamp"), "second": F.second("event_timestamp")}
    )


def filter_complete_events(events: DataFrame, *actions: str) -> DataFrame:
    """Return customer events with no null fields, limited to `actions` if given. Keeps duplicates."""
    condition = is_customer()
    for name in EVENT_COLUMNS:
        condition &= F.col(name).isNotNull()
    if actions:
        condition &= F.col("action").isin(*actions)
    return events.filter(condition).select(*EVENT_COLUMNS)


def deduplicate_events(
    events: DataFrame,
    *actions: str,
    derived: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `filter_complete_events` and remove duplicates.

    `derived` adds columns computed from the event columns. `by` and `order` partition and sort the
    events for a window function and may reference derived columns; see `deduplicate_rows`.
    """
    complete_df = filter_complete_events(events, *actions).withColumns(
        {**(derived or {})}
    )
    return deduplicate_rows(complete_df, *by, order=order)
