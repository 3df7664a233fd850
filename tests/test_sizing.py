"""Test that sorts and aggregations limit rows per task, regardless of the shuffle partition setting."""

import re

import pytest
from pyspark.sql import functions as F

from clickweir import sizing
from clickweir.analytics.products import get_top_products_per_window
from clickweir.batch.erasure import erase_users
from clickweir.events import deduplicate_events
from clickweir.schemas import count_schema, event_schema
from clickweir.session import overridden
from clickweir.streaming import window_counts
from clickweir.tables.audit import summarize_versions
from clickweir.tables.maintenance import compact
from clickweir.tables.results import bootstrap_result_table, merge_updates, result_table
from clickweir.tables.versioned import VersionedTable
from tests.support import (
    at,
    as_multiset,
    count_row,
    make_counts_df,
    make_df,
    collect_plan_metric,
    physical_plan,
)

ROWS_PER_TASK = 50
USERS = range(2, 802)
STORED_COUNT_ROWS = [count_row(user, 0, 1) for user in USERS]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with overridden(spark, {sizing.ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}):
        yield


def most_rows_written_by_a_task(table: VersionedTable) -> int:
    head = table.log.head()
    df = table.files(head, [folder.name for folder in head.folders])
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)-", 1)
    return max(as_multiset(df.select("write", task_id)).values())


def stored_counts(spark):
    return make_df(spark, STORED_COUNT_ROWS, count_schema("bigint"))


def make_view_events(spark, *minutes: float):
    events = [(user, 10, "view", at(minute)) for user in USERS for minute in minutes]
    return make_df(spark, events, event_schema("bigint"))


def test_compaction_limits_rows_per_task_for_small_files(spark, output):
    table = result_table(spark, output)
    table.merge(stored_counts(spark))
    table.merge(make_counts_df(spark, count_row(2, 0, 7)))
    compact(table)
    assert as_multiset(table.read()) == as_multiset(
        [count_row(2, 0, 7), *STORED_COUNT_ROWS[1:]]
    )
    assert most_rows_written_by_a_task(table) <= 2 * ROWS_PER_TASK


def test_compaction_skips_sorted_files_at_target_row_count(spark, output):
    schema = event_schema("bigint")
    table = VersionedTable.create(spark, output, schema, time_column="event_timestamp")
    table.append(make_view_events(spark, 0).repartition(40))
    compact(table)
    files = set(table.read().inputFiles())
    assert len(files) == len(USERS) / ROWS_PER_TASK
    compact(table)
    assert set(table.read().inputFiles()) == files


def test_merge_and_audit_distribute_keys_without_sorting_individual_changes(
    spark, output
):
    table = result_table(spark, output)
    batch_id = F.explode(F.array(F.lit(0), F.lit(1)))
    merge_updates(table, stored_counts(spark).withColumn("batch_id", batch_id))
    assert most_rows_written_by_a_task(table) <= 2 * ROWS_PER_TASK
    summary_df = summarize_versions(table, table.key).select(
        "version", "operation", "rows", "keys"
    )
    assert not re.search(
        r"partial_sum\(new_rows#\d+\).*\n.*- Sort ", physical_plan(summary_df)
    )
    assert as_multiset(summary_df) == as_multiset(
        [(0, "merge", 800, 800), (1, "merge", 1600, 800)]
    )
    assert (
        max(collect_plan_metric(summary_df, "Exchange", "numPartitions"))
        >= 1600 / ROWS_PER_TASK
    )


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    df = spark.range(20_000, numPartitions=4).selectExpr("if(id < 500, id, NULL) AS id")
    deduplicated_df = sizing.deduplicate_rows(df)
    assert (
        sum(collect_plan_metric(deduplicated_df, "Exchange", "shuffleRecordsWritten"))
        < 600
    )
    assert as_multiset(deduplicated_df) == as_multiset(
        (row_id,) for row_id in [*range(500), None]
    )


def test_duplicates_at_task_row_limit_are_removed_before_sort(spark):
    df = spark.range(ROWS_PER_TASK, numPartitions=2).selectExpr(
        "id % 2 AS key", "id * 0 AS position"
    )
    deduplicated_df = sizing.deduplicate_rows(df, "key", order=["position"])
    assert (
        sum(collect_plan_metric(deduplicated_df, "Exchange", "shuffleRecordsWritten"))
        < 10
    )
    assert as_multiset(deduplicated_df) == as_multiset([(0, 0), (1, 0)])


def test_bootstrap_and_erasure_limit_rows_per_task(spark, output):
    table = bootstrap_result_table(stored_counts(spark), output)
    assert most_rows_written_by_a_task(table) <= 2 * ROWS_PER_TASK
    assert as_multiset(erase_users(table, [2])) == as_multiset([("view", 1, 799, 799)])
    assert as_multiset(table.read()) == as_multiset(STORED_COUNT_ROWS[1:])
    assert most_rows_written_by_a_task(table) <= 2 * ROWS_PER_TASK


def test_backfill_limits_rows_per_task_and_restores_session_config(
    spark, products, output
):
    original_conf = spark.conf.getAll
    for _ in range(2):
        table = window_counts.backfill(make_view_events(spark, 1, 1), products, output)
    assert as_multiset(table.read()) == as_multiset(STORED_COUNT_ROWS)
    assert most_rows_written_by_a_task(table) <= 2 * ROWS_PER_TASK
    assert spark.conf.getAll == original_conf


def test_event_deduplication_limits_rows_per_task(spark):
    events = deduplicate_events(make_view_events(spark, 1, 1, 2))
    assert as_multiset(events) == as_multiset(make_view_events(spark, 1, 2))
    assert (
        max(as_multiset(events.select(F.spark_partition_id())).values())
        <= 2 * ROWS_PER_TASK
    )


def test_top_products_aggregation_sizes_partitions_by_row_count(
    spark, products, monkeypatch
):
    plans = []
    original_materialize = sizing.materialize
    monkeypatch.setattr(
        sizing,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or original_materialize(df),
    )
    events = [(2, product, "view", at(1)) for product in range(400)] + [
        (3, 10, "view", at(1))
    ] * 2
    top_df = get_top_products_per_window(
        make_df(spark, events, event_schema("bigint")), products, places=2
    )
    [aggregation_plan] = plans
    assert (
        min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", aggregation_plan)))
        > 400 / ROWS_PER_TASK
    )
    full_plan = aggregation_plan + physical_plan(top_df)
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow|InPandas", full_plan
    )
    assert len(re.findall(r"\bExchange ", full_plan)) <= 3
    assert as_multiset(top_df) == as_multiset(
        (at(start), at(start + 10), "view", *ranked_product)
        for start in (-5, 0)
        for ranked_product in [(1, 10, "Kettle", 2), (2, 399, None, 1)]
    )
