"""Tests for job guarantees beyond final output: reports, exact metrics, recovery and efficiency."""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickweir.cli.streams import SIMPLE_JOBS
from clickweir.models.cart_purchase import PurchaseModel
from clickweir.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS, event_schema
from clickweir.session import overridden
from clickweir.sources.replay import Replay
from clickweir.sources.stored import read_files
from clickweir.streaming import (
    feeds,
    following,
    scoring,
    tallies,
    users,
    window_counts,
    windows,
)
from clickweir.streaming.consumer import Schedule
from clickweir.streaming.monitoring import read_progress, recording_progress
from clickweir.tables.maintenance import compact, compact_recent, expire_versions
from clickweir.tables.results import result_table
from clickweir.tables.versioned import VersionedTable
from tests.support import (
    at,
    as_multiset,
    cart,
    count_row,
    make_counts_df,
    crash_after_writing,
    with_injected_failure,
    make_df,
    view,
)

DAY = 24 * 60
UNIX_EPOCH = datetime(1970, 1, 1)


def stored_messages(topic):
    return read_files(topic.spark, str(topic.path), MESSAGE_SCHEMA)


@pytest.fixture
def merged(monkeypatch):
    """Capture every DataFrame passed to `VersionedTable.merge`, in call order."""
    merged_dfs = []
    original_merge = VersionedTable.merge

    def recording_merge(table, rows, batch=None):
        merged_dfs.append(rows)
        original_merge(table, rows, batch)

    monkeypatch.setattr(VersionedTable, "merge", recording_merge)
    return merged_dfs


@pytest.mark.parametrize(
    ("arrow_rows", "tasks"), [(3, 1), (10_000, 1), (3, 4), (10_000, 4)]
)
def test_late_row_count_is_independent_of_partitioning_and_arrow_batch_size(
    spark, topic, products, output, arrow_rows, tasks
):
    topic.send(view(60), view(61), *[view(1)] * 20, view(50), view(51), view(51))
    replay = Replay(
        stored_messages(topic).repartition(tasks), F.least("msg_offset", F.lit(2))
    )
    schedule = Schedule(topic.checkpoint, state_partitions=2, name="late")
    with (
        overridden(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(arrow_rows)}
        ),
        recording_progress(spark, "late", f"{output}/progress"),
    ):
        replay.feed(window_counts.count_clicks(products, f"{output}/counts"), schedule)
    late_counts = read_progress(spark, f"{output}/progress").select(
        "batch_no", "late_rows_dropped"
    )
    assert as_multiset(late_counts) == as_multiset([(0, 0), (1, 0), (2, 21)])


def test_batch_ids_are_preserved_across_midstream_reads_and_compaction(
    spark, topic, output
):
    topic.send(*map(view, range(70)))
    ingest = SIMPLE_JOBS["ingest"](spark, output)
    snapshots = []
    table = VersionedTable(spark, output)

    def compacting_sink(events, batch):
        ingest.sink(events, batch)
        if batch.number in (65, 68):
            snapshots.append((table.version, table.read().count()))
            compact_recent(table)

    replay = Replay(stored_messages(topic), F.col("msg_offset"))
    replay.feed(replace(ingest, sink=compacting_sink), Schedule(topic.checkpoint))
    head = table.log.head()
    assert snapshots == [(65, 66), (69, 69)] and len(head.folders) == 3
    rows = table.written_rows(head, head.folders).select("msg_offset", "from_batch")
    assert as_multiset(rows) == as_multiset((n, n) for n in range(70))


@pytest.mark.parametrize(
    ("job", "order", "windows_per_event"),
    [
        (windows.rank_sliding_windows, ["count", "product_id"], 2),
        (windows.rank_tumbling_windows, ["count"], 1),
    ],
)
def test_ranking_writes_batch_updates_in_descending_order_after_restart(
    spark, topic, output, job, order, windows_per_event
):
    topic.send(
        *[view(1, product=product) for product in range(20) for _ in range(product % 4)]
    )
    crash_after_writing(topic, job(spark, output))
    topic.send(*[view(2, product=product) for product in range(12)])
    topic.run(job(spark, output), idle_batches=False)

    table = VersionedTable(spark, output)
    files = sorted(
        table.written_rows(table.log.head(), table.log.added(range(1, 2))).inputFiles()
    )
    report = [
        row for file in files for row in pq.read_table(file).select(order).to_pylist()
    ]
    expected_updates = sorted(
        [(product % 4 + 1, product) for product in range(12)] * windows_per_event
    )
    assert report == [dict(zip(order, row)) for row in reversed(expected_updates)]


def test_deduplication_state_survives_restart(spark, topic, output):
    topic.send(view(1), view(1))
    crash_after_writing(topic, feeds.deduplicate_events(spark, output))
    topic.send(view(1), view(2))
    job = feeds.deduplicate_events(spark, output)
    topic.run(job, idle_batches=False)
    assert as_multiset(job.result()) == as_multiset(
        [(2, 10, "view", at(1), 0), (2, 10, "view", at(2), 1)]
    )


def test_hourly_totals_update_per_batch_and_ignore_replayed_batches(
    spark, topic, output
):
    def make_job():
        return tallies.total_per_hour(
            make_counts_df(spark, count_row(2, 0, 5), count_row(3, 0, 1)), output
        )

    update_rows = [
        (1, *count_row(2, 0, 7)),
        (2, *count_row(2, 0, 4)),
        (2, *count_row(4, 10, 10)),
    ]
    updates = make_df(spark, update_rows, TABLE_SCHEMAS["count_updates"])
    replay = Replay(updates, F.col("batch_id"))
    processed_batches = []
    with pytest.raises(StreamingQueryException, match="planned crash"):
        replay.feed(with_injected_failure(make_job()), Schedule(topic.checkpoint))
    resumed_job = make_job()
    assert as_multiset(resumed_job.result()) == as_multiset([(at(0), "view", 2, 8)])
    sink = resumed_job.sink
    recording_job = replace(
        resumed_job,
        sink=lambda df, batch: processed_batches.append(batch) or sink(df, batch),
    )
    replay.feed(recording_job, Schedule(topic.checkpoint))
    resumed_job.sink(updates.filter("batch_id = 1"), processed_batches[0])
    assert [batch.number for batch in processed_batches] == [0, 1]
    assert as_multiset(make_job().result()) == as_multiset([(at(0), "view", 3, 15)])


@pytest.fixture(scope="module")
def model_location(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("scoring") / "model")
    carts = [(user, 10, "add_to_cart", at(0)) for user in range(2, 2_000)]
    PurchaseModel.train(make_df(spark, carts, event_schema("bigint")), location)
    return location


def test_carts_are_scored_exactly_once_across_restart(
    spark, topic, output, model_location
):
    topic.send(cart(1), cart(1))
    crash_after_writing(topic, scoring.score_carts(spark, model_location, output))
    topic.send(cart(1), cart(2))
    job = scoring.score_carts(spark, model_location, output)
    topic.run(job, idle_batches=False)
    assert as_multiset(job.result().drop("score")) == as_multiset(
        [(2, 10, at(1)), (2, 10, at(2))]
    )


def test_change_feed_emits_exactly_once_across_crash_and_compaction(
    spark, tmp_path, output
):
    table = result_table(spark, output)
    schedule = Schedule(str(tmp_path / "checkpoint"))

    def make_change_feed():
        return following.emit_count_changes(
            result_table(spark, output), str(tmp_path / "changes")
        )

    table.merge(make_counts_df(spark, count_row(2, 0, 5), count_row(None, 0, 1)))
    with pytest.raises(StreamingQueryException, match="planned crash"):
        with_injected_failure(make_change_feed()).run(table.log.stream(), schedule)
    table.stage(make_counts_df(spark, count_row(2, 0, 99)))
    table.merge(make_counts_df(spark, count_row(2, 0, 5), count_row(None, 0, 2)))
    compact(table)
    table.merge(make_counts_df(spark, count_row(2, 0, 4)))
    for _ in range(2):
        make_change_feed().run(table.log.stream(), schedule)
    changes = (
        make_change_feed()
        .result()
        .select("version", "user_id", "old_count", "new_count")
    )
    assert as_multiset(changes) == as_multiset(
        [(0, 2, None, 5), (0, None, None, 1), (1, None, 1, 2), (3, 2, 5, 4)]
    )


def test_change_feed_skips_expired_compactions_but_fails_on_expired_data(
    spark, tmp_path, output
):
    table = result_table(spark, output)
    schedule = Schedule(str(tmp_path / "checkpoint"))
    change_feed = following.emit_count_changes(table, str(tmp_path / "changes"))
    for count in (1, 2, 3):
        table.merge(make_counts_df(spark, count_row(2, 0, count)))
        if count < 3:
            change_feed.run(table.log.stream(), schedule)
        compact(table)
        expire_versions(table, timedelta(0))
    with pytest.raises(StreamingQueryException, match="has expired"):
        change_feed.run(table.log.stream(), schedule)
    assert as_multiset(
        change_feed.result().select("old_count", "new_count")
    ) == as_multiset([(None, 1), (1, 2)])
