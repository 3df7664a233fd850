"""Small synthetic test tables with an even mix of edge cases and ordinary rows.

User and product IDs have low cardinality and timestamps cluster on whole minutes, so ties, exact
window boundaries and exact 30-minute gaps are common. User 7 is a hot key with about a third of
the rows.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from clickweir.schemas import TABLE_SCHEMAS, TOPIC, WINDOW
from tests.support import START, arrow_table, at, click

USERS = [7] * 6 + [1, 2, 3, 4, 5, 18, 18, 0, -3, 2**31 - 1, None]
PRODUCTS = [44] * 6 + [*range(1, 13), -5, 999, None]
ACTIONS = ["view"] * 8 + ["add_to_cart", "purchase"] * 4
ACTIONS += ["View", " view", "a/b", "", "other", None]
TIMESTAMP_JITTER = [timedelta(microseconds=n) for n in (0, 0, 0, 0, 1, -1, 999, 1001)]
NEAR_EPOCH_TIMES = [
    datetime(1970, 1, 1),
    datetime(1970, 1, 1, 0, 7),
    datetime(1969, 12, 31, 23, 53, 1),
]

# Synthetic payloads that are intentionally malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"[{'user_id': 2}]",
    b"{'user_id': 2, 'product_id': 3, 'act",
    b"{'user_id': None, 'product_id': 3}",
    b"\xff\xfe\x00",
    b'{"user_id": "5", "product_id": 1.5, "action": "view", "event_timestamp": "soon"}',
    b'{"user_id": 2, "product_id": 3000000000, "event_timestamp": "2025-02-30T00:00:00"}',
    b'{"user_id": 2, "product_id": 3, "action": "view", "context": {"user_id": 9}, "tags": []}',
    b'{"user_id": 3, "channel": "app", "quantity": 2, "gift": true, "note": null}',
    b'{"user_id": 3, "channel": "", "quantity": "2"}',
]


def write(folder: Path, empty: bool = False) -> None:
    generators = {
        "topic_messages": _topic_messages,
        "event_log": _event_log,
        "products": _products,
        "window_counts": _window_counts,
        "count_updates": _count_updates,
        "checkpoint_files": _checkpoint_files,
        "events": _measurements,
    }
    for name, generate in generators.items():
        rows = [] if empty else generate(Random(name))
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )


def _random_event_key(random: Random) -> tuple:
    return random.choice(USERS), random.choice(PRODUCTS), random.choice(ACTIONS)


def _event_time(random: Random, arrival_time: datetime) -> datetime:
    if random.random() < 0.02:
        return random.choice(NEAR_EPOCH_TIMES)
    delay = timedelta(minutes=random.choice([0] * 6 + [-2, 10, 25, 30, 40, 200]))
    return arrival_time - delay + random.choice(TIMESTAMP_JITTER)


def _topic_messages(random: Random) -> list[tuple]:
    # Two 15-minute intervals are empty, and the one starting at 00:45 has no customer messages.
    minutes = [*range(0, 30), *range(60, 90), *range(105, 120)]
    messages = []
    for _ in range(600):
        arrival_time = at(random.choice(minutes))
        value = click(*_random_event_key(random), _event_time(random, arrival_time))
        messages.append(
            (
                arrival_time,
                value.replace(b'"', b"'") if random.random() < 0.5 else value,
            )
        )
    messages += [
        (at(random.choice(minutes)), value) for _, value in random.sample(messages, 60)
    ]
    messages += [
        (at(minute), value) for minute in (3, 70) for value in MALFORMED_PAYLOADS
    ]
    messages += [(at(45), click(1, 44, "view", at(45))), (at(59), b"stray bytes")]
    messages += [(at(20), click(7, 44, "view", at(20)))] * 100

    rows, offsets = [], {}
    for arrival_time, value in sorted(
        messages, key=lambda msg: msg[0] + random.random() * WINDOW / 5
    ):
        topic = random.choice([TOPIC] * 20 + ["clickstream_staging", "Clickstream"])
        partition = random.choice([0, 0, 1, 2] + [3] * (arrival_time > at(62)))
        offset = offsets.get((topic, partition), 4090) + random.choice(
            [1] * 12 + [2, 9000]
        )
        offsets[topic, partition] = offset
        rows.append(
            (
                random.choice([b"key", None]),
                value,
                topic,
                partition,
                offset,
                arrival_time,
                1,
            )
        )
    return rows


def _event_log(random: Random) -> list[tuple]:
    records = []
    for _ in range(1500):
        day = START - timedelta(days=random.choice([1, 2, 7, 8, 9, 14, 27, 28]))
        received_at = day + timedelta(minutes=5 * random.randrange(40))
        event_time = (
            _event_time(random, received_at) if random.random() < 0.98 else None
        )
        user, product, action = _random_event_key(random)
        user = random.randrange(20, 50) if random.random() < 0.2 else user
        records.append((user, product, action, event_time, received_at))
    records.append((2**40, 2**41, "view", at(-60), at(-60)))
    records.append((7, 44, "view", at(20), at(-1)))
    records.append((7, 44, "view", at(21.5), at(-1)))
    for *event, received_at in random.sample(records, 80):
        records.append((*event, received_at + timedelta(days=random.choice([0, 0, 1]))))
    rows = [(record_id, *record) for record_id, record in enumerate(records)]
    return rows + random.sample(rows, 60) + rows[:1] * 50


def _products(_: Random) -> list[tuple]:
    names = [
        None,
        "",
        " padded ",
        "Twin",
        "Twin",
        "чайник",
        'say "hi"\nagain',
        "x" * 1500,
    ]
    return [*enumerate(names, start=1), (44, "Kettle"), (500, "Never seen")]


def _count_row(random: Random, window_offsets: list[int]) -> tuple:
    user, product, action = random.choice(
        [(18, 44, "view"), _random_event_key(random), _random_event_key(random)]
    )
    start = START - random.choice(window_offsets) * WINDOW
    name = random.choice([None, "", "Kettle", "kettle", "Ärmel"])
    return (
        user,
        product,
        name,
        action,
        start,
        start + WINDOW,
        random.choice([1, 1, 2, 3, 5000]),
    )


def _window_counts(random: Random) -> list[tuple]:
    rows = [_count_row(random, [1, 2, 3, 6, 7, 150, 300]) for _ in range(500)]
    return rows + rows[:20]


def _count_updates(random: Random) -> list[tuple]:
    rows = []
    for batch_id in (-1, 9, 10, 100):
        sampled_rows = [_count_row(random, [0, 1, 2, 7]) for _ in range(40)]
        rows_by_key = {(row[0], row[1], row[3], row[4]): row for row in sampled_rows}
        rows += [(batch_id, *row) for row in rows_by_key.values()] * (
            2 if batch_id == 9 else 1
        )
    return rows


def _checkpoint_files(random: Random) -> list[tuple]:
    files = {
        "checkpoints/a/metadata": "{}",
        "checkpoints/a/offsets/.3.tmp": "",
        "notes.txt": "",
    }
    for name in ("a", "b c", "offsets", "never_committed"):
        for batch in (0, 1, 2, 8, 9, 10, 11):
            header = {
                "batchWatermarkMs": batch * 1000,
                "batchTimestampMs": 1743379200000 + batch,
            }
            partitions = random.sample(range(5), random.randrange(4))
            offsets = {
                str(partition): 4090 + batch**2 * random.randrange(900)
                for partition in partitions
            }
            text = f"v1\n{json.dumps(header)}\n{json.dumps({TOPIC: offsets, 'gone': {'0': batch}})}"
            corrupted = ["", text[:-3], text + "\n", text.replace("v1", "v2")]
            files[f"checkpoints/{name}/offsets/{batch}"] = random.choice(
                [text] * 12 + corrupted
            )
            if name != "never_committed" and batch != 11:
                files[f"checkpoints/{name}/commits/{batch}"] = "v1\n{}"
        files[f"checkpoints/{name}/offsets/012"] = text
        files[f"checkpoints/{name}/commits/50"] = "v1\n{}"
    return [(path, text, START) for path, text in files.items()]


def _measurements(random: Random) -> list[tuple]:
    values = [None, float("nan"), float("inf"), float("-inf"), 0.0, -2.5, 7.25, 1e9]
    times = [None, *NEAR_EPOCH_TIMES, *(at(minutes) for minutes in range(0, 40, 5))]
    return [
        (
            i % 150,
            random.choice(times),
            7,
            random.choice(ACTIONS),
            random.choice(values),
            None,
        )
        for i in range(200)
    ]
