"""Tests for message decoding, including edge cases. The malformed messages are synthetic."""

from datetime import datetime

import pytest

from clickweir.events import clocked_events, decode
from clickweir.schemas import EVENT_COLUMNS
from clickweir.streaming.feeds import rejection_reason
from tests.support import as_multiset, click, make_df, physical_plan

NOON = datetime(2025, 3, 31, 12)
NULL_EVENT = (None, None, None, None)
INPUT_SCHEMA = "partition_no int, msg_offset bigint, msg_value binary"


def make_payload(
    user="2", product="3", action="'view'", time="2025-03-31T12:00:00"
) -> bytes:
    ids = f"'user_id': {user}, 'product_id': {product}"
    return f"{{{ids}, 'action': {action}, 'event_timestamp': '{time}'}}".encode()


# Each case is (payload, expected event, expected rejection reason).
CASES = [
    (make_payload(), (2, 3, "view", NOON), None),
    (make_payload().replace(b"'", b'"'), (2, 3, "view", NOON), None),
    (b"\n " + make_payload().replace(b" ", b"\t") + b" ", (2, 3, "view", NOON), None),
    (
        make_payload(action="'view', 'context': {'user_id': 9}"),
        (2, 3, "view", NOON),
        None,
    ),
    (make_payload(user="2147483647"), (2**31 - 1, 3, "view", NOON), None),
    (make_payload(user="2147483648"), (None, 3, "view", NOON), "bad_user_id"),
    (make_payload(user="9" * 30), (None, 3, "view", NOON), "bad_user_id"),
    (make_payload(user="'2'"), (None, 3, "view", NOON), "bad_user_id"),
    (make_payload(user="''"), (None, 3, "view", NOON), "bad_user_id"),
    (make_payload(user="true"), (None, 3, "view", NOON), "bad_user_id"),
    (make_payload(user="[2, {'action': 'x'}]"), (None, 3, "view", NOON), "bad_user_id"),
    (make_payload(user="{'product_id': 8}"), (None, 3, "view", NOON), "bad_user_id"),
    (
        make_payload().replace(b"user_id", b"User_ID"),
        (None, 3, "view", NOON),
        "bad_user_id",
    ),
    (make_payload(product="3.5"), (2, None, "view", NOON), "bad_product_id"),
    (make_payload(product="-3"), (2, -3, "view", NOON), "bad_product_id"),
    (make_payload(action="null"), (2, 3, None, NOON), "bad_action"),
    (make_payload(action="''"), (2, 3, "", NOON), "bad_action"),
    (make_payload(action='"it\'s \\u00e9"'), (2, 3, "it's é", NOON), "bad_action"),
    (make_payload(time="2025-03-31 12:00:00Z"), (2, 3, "view", NOON), None),
    (make_payload(time="2025-03-31T17:30:00+05:30"), (2, 3, "view", NOON), None),
    (make_payload(time="2025-03-31T04:00:00.000-08:00"), (2, 3, "view", NOON), None),
    (
        make_payload(time="2025-03-31T12:00:00.5"),
        (2, 3, "view", NOON.replace(microsecond=500000)),
        None,
    ),
    (make_payload(time="2025-02-30T12:00:00"), (2, 3, "view", None), "bad_event_time"),
    (make_payload(time="2025-03-31T25:00:00"), (2, 3, "view", None), "bad_event_time"),
    (make_payload(time="2099"), (2, 3, "view", None), "bad_event_time"),
    (make_payload(time="now"), (2, 3, "view", None), "bad_event_time"),
    (make_payload(time=""), (2, 3, "view", None), "bad_event_time"),
    (b"{}", NULL_EVENT, "bad_user_id"),
    (make_payload(action="None"), NULL_EVENT, "malformed"),
    (make_payload(user="'2'", action="None"), NULL_EVENT, "malformed"),
    (make_payload(action="'view', 'extra': NaN"), NULL_EVENT, "malformed"),
    (make_payload(user="02"), NULL_EVENT, "malformed"),
    (make_payload()[:-1], NULL_EVENT, "malformed"),
    (make_payload()[:-9], NULL_EVENT, "malformed"),
    (make_payload().replace(b"view", b"vi\xffw"), NULL_EVENT, "malformed"),
    (b"[" + make_payload() + b"]", NULL_EVENT, "malformed"),
    (b"[]", NULL_EVENT, "malformed"),
    (b"null", NULL_EVENT, "malformed"),
    (b"17", NULL_EVENT, "malformed"),
    (b"  ", NULL_EVENT, "malformed"),
    (b"", NULL_EVENT, "empty"),
    (None, NULL_EVENT, "empty"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, offset, payload) for offset, (payload, _, _) in enumerate(CASES)]
    decoded_df = decode(make_df(spark, rows, INPUT_SCHEMA)).withColumn(
        "reason", rejection_reason()
    )
    return decoded_df.orderBy("msg_offset").collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_message_is_decoded_and_validated(decoded, number):
    payload, event, reason = CASES[number]
    row = decoded[number]
    assert (tuple(row[name] for name in EVENT_COLUMNS), row.reason) == (
        event,
        reason,
    ), payload


def test_customer_actions_are_uppercased_without_trimming(spark):
    event_time = datetime(2025, 3, 31, 12, 34, 56, 999999)
    payloads = [click(user, 3, " größe", event_time) for user in (2, 1, None)]
    messages = make_df(
        spark,
        [(0, offset, payload) for offset, payload in enumerate(payloads)],
        INPUT_SCHEMA,
    )
    assert as_multiset(clocked_events(messages)) == as_multiset(
        [(0, 0, 2, 3, " GRÖSSE", event_time, 34, 56)]
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, output):
    make_df(spark, [(0, 0, make_payload())], INPUT_SCHEMA).write.parquet(output)
    events = clocked_events(spark.read.parquet(output)).filter(
        "minute = 0 AND action = 'VIEW'"
    )
    assert physical_plan(events).count("from_json(StructField") == 1
