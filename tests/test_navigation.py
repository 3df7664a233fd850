"""Tests that path counting is correct with or without skew and shuffles each event about once."""

import re
from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest

from clickweir.analytics.navigation import count_three_step_paths
from clickweir.operators import sequence
from clickweir.plans.sql import load_statement
from clickweir.schemas import ACTIONS, event_schema
from clickweir.session import overridden
from clickweir.sizing import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING
from clickweir.sources.stored import read_files
from tests.support import (
    arrow_table,
    at,
    as_multiset,
    collect_plan_metric,
    physical_plan,
)

SCHEMA = event_schema("bigint")
REGULAR_USER_EVENTS = [
    (user, 10, "view", at(20 * n)) for user in range(3, 103) for n in range(30)
]
CRAWLER_EVENTS = [
    (2, n, "view", at(n / 20)) for n in range(2 * sequence.MIN_BUCKET_ROWS)
]


@pytest.fixture(autouse=True, params=[DEFAULT_ROWS_PER_TASK, 500])
def rows_per_task(request, spark):
    with overridden(spark, {ROWS_PER_TASK_SETTING: str(request.param)}):
        yield


@pytest.fixture
def paths_in(spark, output):
    def count_paths(events):
        pq.write_table(arrow_table(events, SCHEMA), output)
        return count_three_step_paths(read_files(spark, output, SCHEMA))

    return count_paths


def test_unskewed_events_are_shuffled_and_sorted_once(paths_in):
    paths = paths_in(REGULAR_USER_EVENTS)
    assert len(re.findall(r"\bSort \[", physical_plan(paths))) == 1
    assert sum(collect_plan_metric(paths, "Exchange", "recordsRead")) < 1.1 * len(
        REGULAR_USER_EVENTS
    )
    assert as_multiset(paths) == as_multiset([("view", "view", "view", 2800, 100)])


def test_hot_key_shuffles_only_bucket_boundary_rows_to_one_task(paths_in):
    paths = paths_in(REGULAR_USER_EVENTS + CRAWLER_EVENTS)
    assert re.search(r"hashpartitioning\(user_id#\d+L, \d+\)", physical_plan(paths))
    assert sum(
        collect_plan_metric(paths, "Exchange", "shuffleRecordsWritten")
    ) < 1.1 * len(REGULAR_USER_EVENTS + CRAWLER_EVENTS)
    assert as_multiset(paths) == as_multiset(
        [("view", "view", "view", 2800 + len(CRAWLER_EVENTS) - 2, 101)]
    )


@pytest.mark.parametrize(("bucket_rows", "listed_keys"), [(4096, 10), (1, 10), (1, 0)])
def test_paths_match_sql_with_ties_duplicates_and_nulls(
    paths_in, monkeypatch, bucket_rows, listed_keys
):
    monkeypatch.setattr(sequence, "MIN_BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(sequence, "MAX_LISTED_KEYS", listed_keys)
    random = Random(1)
    column_values = (
        [None, 1, *[2, 3] * 10, *range(4, 60)],
        [None, 10, 11, 12],
        [None, "", "VIEW", *ACTIONS * 3],
        [None, *(at(15 * n) for n in range(40) if n % 9 < 7)],
    )
    events = [tuple(map(random.choice, column_values)) for _ in range(2000)]
    events += events[:300] + [(2, 10, "view", at(30))] * 200
    db = duckdb.connect().register("event_log", arrow_table(events, SCHEMA))
    expected = db.sql(load_statement("action_paths")).fetchall()
    assert expected and as_multiset(paths_in(events)) == as_multiset(expected)


def test_empty_input_returns_no_paths(paths_in):
    assert paths_in([]).isEmpty()
