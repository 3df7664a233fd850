"""Test that all jobs can share one result table and that it is queryable by its catalog name."""

import pytest
from pyspark.errors import PySparkException

from clickweir.batch.catalogue import repair_counts
from clickweir.schemas import TABLE_SCHEMAS, count_schema, event_schema
from clickweir.streaming import window_counts
from clickweir.streaming.consumer import BACK_TO_BACK, Schedule
from clickweir.tables import catalog
from clickweir.tables.maintenance import compact
from clickweir.tables.results import load_raw_counts, merge_updates, result_table
from tests.support import (
    at,
    as_multiset,
    count_row,
    make_counts_df,
    make_df,
    collect_plan_metric,
    view,
)

COLUMNS = [column.split()[0] for column in count_schema().split(", ")]
EDGE_CASE_ACTIONS = [
    *(
        None,
        "",
        " view",
        "View",
        "view\n",
        "a/b",
        "007",
        "null",
        "~long",
        "~76",
        "%41",
        "ü" * 50,
    ),
    *("__HIVE_DEFAULT_PARTITION__", "x" * 101, "y" * 3_000),
]


def test_actions_round_trip_and_action_filter_prunes_partitions(spark, tmp_path):
    rows = [
        count_row(2, 0, 1, action=action)
        for action in ("view", "purchase", *EDGE_CASE_ACTIONS)
    ]
    table = result_table(spark, str(tmp_path / "it's a table"), "odd_actions")
    for _ in range(2):
        table.merge(make_counts_df(spark, *rows))
    assert len(list(tmp_path.rglob("action_folder=*"))) == 2 * (len(rows) - 1)
    for df in (table.read(), spark.newSession().sql("SELECT * FROM odd_actions")):
        assert df.columns == COLUMNS and as_multiset(df) == as_multiset(rows)
        # Two files are scanned per merge: one for this action and one shared by overlong actions.
        assert (
            sum(collect_plan_metric(df.filter("action = 'view'"), "Scan", "numFiles"))
            == 4
        )
        assert as_multiset(
            df.filter("action = 'a/b' OR action IS NULL")
        ) == as_multiset([rows[2], rows[7]])


@pytest.mark.parametrize("action", [None, "true", "infinity"])
def test_catalog_table_with_single_action_keeps_string_type(spark, output, action):
    load_raw_counts(
        make_counts_df(spark, count_row(2, 0, 1, action=action)), output, "lone_action"
    )
    df = spark.table("lone_action")
    assert dict(df.dtypes)["action"] == "string" and df.first().action == action


def test_all_jobs_can_write_to_same_table(spark, topic, products, output):
    archived_events = [(2, 10, "view", at(-60)), (None, 10, "", at(-60))]
    table = window_counts.backfill(
        make_df(spark, archived_events, event_schema("bigint")), products, output
    )
    table.give_name("every_job")
    repaired_df = repair_counts(table.read().union(table.read()), products, output)
    assert [row.stored_rows for row in repaired_df.collect()] == [2, 2]
    topic.send(view(1), view(2))
    topic.run(window_counts.count_clicks(products, output), idle_batches=False)
    updates = [count_row(None, -60, 7, action=""), count_row(2, 0, 8)]
    merge_updates(
        table, make_counts_df(spark, *updates).selectExpr("1 AS batch_id", "*")
    )
    expected = [count_row(2, -60, 1), *updates]
    assert (
        as_multiset(table.read())
        == as_multiset(spark.table("every_job"))
        == as_multiset(expected)
    )


def test_catalog_table_shows_committed_batches_while_stream_runs(
    spark, topic, products, output
):
    job = window_counts.count_clicks(products, output, name="live_counts")
    reader_session = spark.newSession()
    concurrent_writer = result_table(spark, output)
    assert reader_session.table("live_counts").columns == COLUMNS
    query = job.start(
        topic.stream(), Schedule(topic.checkpoint, BACK_TO_BACK, 2, False)
    )
    try:
        for num_sent in (1, 2):
            topic.send(view(num_sent))
            query.processAllAvailable()
            concurrent_writer.stage(make_counts_df(spark, count_row(2, 0, 99)))
            assert as_multiset(
                reader_session.sql("SELECT * FROM live_counts")
            ) == as_multiset([count_row(2, 0, num_sent)])
            compact(concurrent_writer)
    finally:
        query.stop()


def test_reassigning_catalog_name_keeps_old_table_files(spark, tmp_path):
    rows = [count_row(2, 0, 1, action="")] * 2
    old_table = load_raw_counts(
        make_counts_df(spark, rows[0]), str(tmp_path / "earlier"), "as_stored"
    )
    load_raw_counts(make_counts_df(spark, *rows), str(tmp_path / "later"), "as_stored")
    old_table.append(make_counts_df(spark, count_row(3, 0, 1)))
    assert (
        as_multiset(spark.table("as_stored")) == as_multiset(rows)
        and old_table.read().count() == 2
    )
    with pytest.raises(TypeError, match="without a key"):
        merge_updates(
            old_table, make_df(spark, [(1, *rows[0])], TABLE_SCHEMAS["count_updates"])
        )


def test_plain_managed_table_cannot_be_replaced_or_merged_into(spark, output):
    make_counts_df(spark).write.saveAsTable("plain_counts")
    with pytest.raises(ValueError, match="managed table"):
        result_table(spark, output, "plain_counts")
    with pytest.raises(PySparkException, match="MERGE INTO TABLE"):
        catalog.merge_named_table(
            make_counts_df(spark, count_row(2, 0, 1)), "default.plain_counts"
        )
