"""Tests for streaming consumers across micro-batches, restarts and failures."""

import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickweir.events import customer_events, decode
from clickweir.functions.clock import MICROSECOND
from clickweir.operators.lookup import BROADCAST_LIMIT_SETTING
from clickweir.schemas import MESSAGE_SCHEMA, event_schema
from clickweir.session import overridden
from clickweir.sources.stored import read_files, stream_files
from clickweir.streaming import feeds, purchases, tallies, users, window_counts, windows
from clickweir.streaming.consumer import Consumer, Schedule
from clickweir.streaming.event_time import fewer_copies
from clickweir.streaming.monitoring import read_progress, recording_progress
from clickweir.streaming.sinks import MEMORY
from clickweir.tables.versioned import VersionedTable
from tests.support import (
    at,
    as_multiset,
    cart,
    click,
    crash_after_writing,
    make_df,
    purchase,
    view,
)


def test_counts_recover_from_crash_between_merge_and_checkpoint_commit(
    spark, topic, products, output
):
    def make_job():
        return window_counts.count_clicks(products, output)

    topic.send(view(1), view(2), view(2))
    crash_after_writing(topic, make_job())
    topic.send(view(2), view(3), view(25))
    topic.run(make_job())
    topic.send(view(4), view(15), view(15.5))
    topic.run(make_job())

    result_df = make_job().result().select("product_name", "window_start", "count")
    assert as_multiset(result_df) == as_multiset(
        [("Kettle", at(0), 3), ("Kettle", at(10), 1), ("Kettle", at(20), 1)]
    )
    open_windows_df = window_counts.read_count_state(spark, topic.checkpoint).select(
        "window_start"
    )
    assert as_multiset(open_windows_df) == as_multiset([(at(10),), (at(20),)])


def test_job_preserves_caller_spark_conf(spark, topic, products, output):
    topic.send(view(1))
    conf_before = spark.conf.getAll
    topic.run(window_counts.count_clicks(products, output), idle_batches=False)
    assert spark.conf.getAll == conf_before
    assert list(Path(topic.checkpoint, "state").rglob("*.changelog"))


def test_events_are_partially_deduplicated_before_shuffle(spark, topic):
    topic.send(*[view(1)] * 25_000, view(1, user=None), view(1, user=None))

    def pre_deduplicate(messages_df):
        return fewer_copies(
            decode(messages_df).select("user_id", "action", "event_timestamp")
        )

    topic.run(Consumer(pre_deduplicate, MEMORY), name="thinned")
    output_rows = as_multiset(spark.table("thinned"))
    assert set(output_rows) == {(2, "view", at(1)), (None, "view", at(1))}
    assert output_rows.total() < 10


def test_stream_continues_backfill_with_arbitrarily_late_events(
    spark, topic, products, output
):
    archived_rows = [(2, 10, "view", at(minute)) for minute in (-500, 1, 2)] + [
        (None, 10, "", at(1))
    ]
    archive_df = make_df(spark, archived_rows, event_schema("bigint"))
    window_counts.backfill(archive_df, products, output)

    def make_job():
        return window_counts.continue_backfill(archive_df, products, output)

    topic.send(view(2), view(3), view(300), click(None, 10, "", at(1)))
    crash_after_writing(topic, make_job())
    topic.send(view(3), view(4), view(-499))
    topic.run(make_job())
    result_df = make_job().result().select("user_id", "window_start", "count")
    assert as_multiset(result_df) == as_multiset(
        [(2, at(-500), 2), (2, at(0), 4), (2, at(300), 1), (None, at(0), 1)]
    )


def test_enriches_stream_when_catalogue_exceeds_broadcast_limit(
    spark, topic, products, output
):
    topic.send(view(1), view(1, product=11), view(1, product=None))
    job = feeds.enrich_events(products, output)
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        topic.run(job)
    enriched_df = job.result().select("product_id", "product_name")
    assert as_multiset(enriched_df) == as_multiset(
        [(10, "Kettle"), (11, None), (None, None)]
    )


def test_open_windows_stay_in_state_until_closed(spark, topic, output):
    job = windows.append_closed_windows(spark, output)
    topic.send(view(1), view(19))
    topic.run(job)
    assert job.result().isEmpty()
    topic.send(view(2), view(20))
    topic.run(job)
    assert as_multiset(job.result()) == as_multiset([(10, "VIEW", at(0), at(10), 2)])


def test_joins_views_to_purchases_regardless_of_arrival_order(spark, topic, output):
    job = purchases.join_views_to_purchases(spark, output)
    topic.send(view(0), purchase(8, user=3))
    topic.run(job)
    out_of_range_purchase = click(2, 10, "purchase", at(30) + MICROSECOND)
    topic.send(view(0), view(7, user=3), purchase(30), out_of_range_purchase)
    topic.run(job)
    assert as_multiset(job.result()) == as_multiset(
        [(2, 10, at(0), at(30)), (3, 10, at(7), at(8))]
    )


def test_join_evicts_expired_events_from_state(spark, topic, output, tmp_path):
    topic.send(*[view(minute) for minute in range(5)], purchase(6), view(500))
    progress_path = str(tmp_path / "progress")
    with recording_progress(spark, "join", progress_path):
        topic.run(purchases.join_views_to_purchases(spark, output), name="join")
    first_batch, last_batch = (
        read_progress(spark, progress_path).orderBy("batch_no").collect()
    )
    # Only the latest view remains: one row in deduplication state and one in join state.
    assert first_batch.state_rows > 10 and last_batch.state_rows == 2


def test_salted_join_replicates_purchases_only_for_hot_keys(
    spark, topic, output, tmp_path
):
    hot_key_views = [view(n / 100) for n in range(1_600)]
    escaped_purchase = purchase(20, user=3).replace(b"purchase", b"\\u0070urchase")
    topic.send(*hot_key_views, purchase(20), view(1, user=3), escaped_purchase)
    recent_df = read_files(spark, str(topic.path), MESSAGE_SCHEMA)
    progress_path = str(tmp_path / "progress")
    [num_salts] = purchases.compute_hot_key_salts(recent_df).values()
    with recording_progress(spark, "salted", progress_path):
        job = purchases.join_views_to_purchases(spark, output, recent_df)
        topic.run(job, name="salted", idle_batches=False)
    # Deduplication state holds every event; join state holds each view once and each purchase in two time buckets per salt.
    assert num_salts > 1 and read_progress(spark, progress_path).first().state_rows == (
        1_603 + 1_601 + 2 * num_salts + 2
    )
    topic.send(purchase(21))
    topic.run(purchases.join_views_to_purchases(spark, output), idle_batches=False)
    assert dict(job.result().groupBy("user_id").count().collect()) == {2: 3_200, 3: 1}


def test_each_join_side_filters_by_action_before_python_deduplication(
    spark, topic, monkeypatch
):
    topic.send(view(1), cart(2), purchase(3), click(2, 10, "preview purchase", at(4)))
    dedup_inputs = []
    monkeypatch.setattr(
        purchases, "fewer_copies", lambda df: dedup_inputs.append(df) or df
    )
    purchases.view_purchase_pairs(read_files(spark, str(topic.path), MESSAGE_SCHEMA))
    assert [[row.action for row in df.collect()] for df in dedup_inputs] == [
        ["view"],
        ["purchase"],
    ]


def test_cart_abandonment_is_evaluated_once_after_timeout(topic, products, output):
    def make_job():
        return purchases.alert_abandoned_carts(products, output, topic.checkpoint)

    topic.send(
        cart(0), cart(0), cart(1, user=3), cart(2, user=3), cart(20, user=4), view(40)
    )
    topic.run(make_job())
    assert make_job().result().isEmpty()
    topic.send(purchase(31, user=3), view(45))
    crash_after_writing(topic, make_job())
    topic.send(cart(0), view(100))
    topic.run(make_job())
    assert as_multiset(make_job().result()) == as_multiset(
        [(2, 10, at(0), "Kettle"), (4, 10, at(20), "Kettle")]
    )
    pending_table = VersionedTable(topic.spark, f"{topic.checkpoint}/undecided")
    assert pending_table.read().isEmpty()


def test_detects_bursts_spanning_multiple_batches(spark, topic, output):
    job = users.flag_bursts(spark, output, threshold=3).after(decode)
    topic.send(view(4), view(4), view(6), view(6, user=3))
    topic.run(job, idle_batches=False)
    assert job.result().isEmpty()
    topic.send(view(9, product=11), view(14))
    crash_after_writing(topic, job)
    topic.run(job, idle_batches=False)
    assert as_multiset(job.result()) == as_multiset(
        [(2, at(0), at(10), 3, 2), (2, at(5), at(15), 3, 2)]
    )


def test_late_event_merges_two_stored_sessions(spark, topic, output):
    job = users.track_sessions(spark, output, limit=timedelta(hours=1)).after(decode)
    sessions_table = VersionedTable(spark, output)
    topic.send(view(0), purchase(60), view(1, user=3))
    topic.run(job, idle_batches=False)
    assert sessions_table.read().count() == 3
    topic.send(view(30), view(0))
    crash_after_writing(topic, job)
    other_user_session = (3, at(1), at(1), 1, 0)
    assert as_multiset(job.result()) == as_multiset(
        [(2, at(0), at(60), 3, 1), other_user_session]
    )
    topic.send(view(90), view(121))
    topic.run(job, idle_batches=False)
    expected = [
        (2, at(0), at(90), 4, 1),
        (2, at(121), at(121), 1, 0),
        other_user_session,
    ]
    assert as_multiset(sessions_table.read().drop("window_start")) == as_multiset(
        expected
    )


def test_running_totals_are_idempotent_on_batch_replay(spark, topic, output):
    topic.send(view(5), cart(6))
    crash_after_writing(topic, tallies.total_per_user(spark, output))
    topic.send(view(1), purchase(7))
    job = tallies.total_per_user(spark, output)
    topic.run(job)
    assert as_multiset(job.result()) == as_multiset([(2, 2, 1, 1, 4, at(1), at(7))])


def test_publishes_complete_minute_counts_after_each_batch(spark, topic, output):
    for minutes in ([1, 2], [62]):
        topic.send(*map(view, minutes))
        topic.run(tallies.publish_minute_counts(spark, output))
    table = VersionedTable(spark, output)
    assert [dict(table.read(version).collect()) for version in (0, 1)] == [
        {1: 1, 2: 1},
        {1: 1, 2: 2},
    ]


def test_seen_actions_persist_across_restarts(spark, topic, output):
    for actions in (["view", None], ["VIEW", None, ""]):
        topic.send(*[click(2, 10, action, at(0)) for action in actions])
        job = feeds.announce_new_actions(spark, output)
        topic.run(job)
    assert as_multiset(job.result().select("action", "batch_no")) == as_multiset(
        [("VIEW", 0), (None, 0), ("", 1)]
    )


def test_sinks_are_consistent_after_recovery_from_partial_write(
    spark, topic, output, monkeypatch
):
    original_append = VersionedTable.append

    def fail_on_purchases_append(table, rows, batch):
        if table.location.path.endswith("purchases"):
            raise OSError("planned crash")
        original_append(table, rows, batch)

    topic.send(view(1), purchase(2))
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "append", fail_on_purchases_append)
        crash_after_writing(topic, feeds.fan_out(spark, output))
    job = feeds.fan_out(spark, output)
    assert {row.sink for row in job.result().collect()} == {"events"}
    topic.run(job)
    event_and_count_rows = [
        (sink, action, 1)
        for sink in ("events", "counts")
        for action in ("VIEW", "PURCHASE")
    ]
    assert as_multiset(job.result()) == as_multiset(
        [*event_and_count_rows, ("purchases", "PURCHASE", 1)]
    )


def test_messages_are_accepted_or_quarantined_with_raw_payload(spark, topic, output):
    # The second message is intentionally malformed.
    topic.send(view(1, user=1), b"\xff{")
    job = feeds.quarantine_messages(spark, output)
    topic.run(job)
    assert as_multiset(job.result()) == as_multiset([(0, 1, "malformed", b"\xff{")])
    accepted_df = VersionedTable(spark, f"{output}/accepted").read()
    assert as_multiset(accepted_df) == as_multiset([(0, 0, 1, 10, "view", at(1))])


@pytest.mark.parametrize(
    ("start", "offsets"), [("latest", [1, 2]), ("earliest", [0, 1, 2])]
)
def test_checkpoint_overrides_starting_offsets(spark, topic, output, start, offsets):
    def make_consumer(start_position):
        backlog_df = read_files(spark, str(topic.path), MESSAGE_SCHEMA)
        return feeds.attach_consumer(
            backlog_df, output, topic.checkpoint, start_position
        )

    topic.send(view(0))
    job = make_consumer(start)
    topic.send(view(1))
    topic.run(job)
    topic.send(view(2))
    topic.run(make_consumer("latest"))
    assert sorted(row.msg_offset for row in job.result().collect()) == offsets


def test_rerun_does_not_reprocess_messages(spark, topic, output):
    topic.send(view(1), None)
    for trigger in ("once", "available_now"):
        job = tallies.log_partition_progress(spark, output)
        topic.run(job, trigger=trigger)
    assert as_multiset(job.result()) == as_multiset([(0, 2, 1, 0, 1, 1)])


def test_batch_directory_sink_rejects_different_checkpoint(
    spark, topic, output, tmp_path
):
    topic.send(view(1))
    job = feeds.archive_messages(spark, output)
    topic.run(job)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.run(topic.stream(), Schedule(str(tmp_path / "second")))


def test_job_output_supports_batch_and_streaming_reads(spark, topic, output, tmp_path):
    topic.send(view(1), cart(2))
    upstream = feeds.transform_events(spark, output)
    topic.run(upstream)
    events_df = stream_files(spark, output, feeds.EVENT_WITH_TIME_PARTS_SCHEMA)
    downstream = Consumer(lambda df: df, MEMORY)
    downstream.run(events_df, Schedule(str(tmp_path / "second"), name="downstream"))
    assert as_multiset(spark.table("downstream")) == as_multiset(upstream.result())
    messages_df = read_files(spark, str(topic.path), MESSAGE_SCHEMA)
    assert as_multiset(customer_events(messages_df)) == as_multiset(
        upstream.result().drop("minute", "second")
    )
