"""Test partly nondeterministic plans: compare deterministic columns, check invariants on the rest."""

import json
import re
import uuid

from pyspark.sql import functions as F

from clickweir.plans.recovery import backlog_drain
from clickweir.schemas import EVENT_COLUMNS
from tests.support import (
    assert_no_rows,
    assert_same_rows,
    parametrize_plans,
    fixture_data_dir,
    value,
)

EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)


def assert_strict_json(db, column: str) -> None:
    for payload, *event in db.sql(
        f"SELECT {column}, {EVENT_COLUMNS_SQL} FROM result"
    ).fetchall():
        event[-1] = event[-1] and event[-1].isoformat(timespec="microseconds")
        expected = {
            name: field
            for name, field in zip(EVENT_COLUMNS, event)
            if field is not None
        }
        assert json.loads(payload) == expected


@parametrize_plans("event_table_history")
def test_history_has_one_version_per_batch(db):
    expected_sql = """
        SELECT batch_no, 'append', count(*) FILTER (user_id <> 1) AS added,
               sum(added) OVER (ORDER BY batch_no)
        FROM decoded GROUP BY batch_no"""
    assert_same_rows(db, "SELECT * EXCLUDE (committed_at) FROM result", expected_sql)
    commit_times = db.sql("SELECT committed_at FROM result ORDER BY version").fetchall()
    assert (None,) not in commit_times and commit_times == sorted(commit_times)


@parametrize_plans("event_table_compaction")
def test_compaction_preserves_rows_in_single_file(db):
    expected_sql = """
        WITH days AS (SELECT DISTINCT received_at::DATE AS day FROM event_log)
        SELECT rank() OVER (ORDER BY day) - 1, 'append', count(*), count(DISTINCT record_id)
        FROM days JOIN event_log ON received_at::DATE <= day GROUP BY day
        UNION ALL
        SELECT count(DISTINCT received_at::DATE), 'compact', count(*), count(DISTINCT record_id)
        FROM event_log"""
    assert_same_rows(db, "SELECT * EXCLUDE (data_files) FROM result", expected_sql)
    assert_no_rows(
        db, "FROM result WHERE operation = 'append' AND data_files <= version"
    )
    assert_no_rows(
        db, "FROM result WHERE operation = 'compact' AND data_files <> sign(row_count)"
    )


@parametrize_plans("backlog_drain")
def test_both_triggers_read_every_message_once(db):
    expected_sql = """
        SELECT unnest(['once', 'available_now']), partition_no, count(*),
               count(*) FILTER (user_id <> 1), min(msg_offset), max(msg_offset)
        FROM decoded GROUP BY partition_no"""
    assert_same_rows(db, "SELECT * EXCLUDE (batches) FROM result", expected_sql)
    assert_no_rows(db, "FROM result WHERE run_mode = 'once' AND batches <> 1")


def test_only_available_now_trigger_respects_batch_size(spark):
    result_df = backlog_drain(spark, str(fixture_data_dir("sf0.001")), batch_size=400)
    totals_df = result_df.groupBy("run_mode").agg(F.max("batches"), F.sum("messages"))
    (_, available_now_batches, num_messages), (_, once_batches, _) = totals_df.orderBy(
        "run_mode"
    ).collect()
    assert once_batches == 1 < num_messages / 400 <= available_now_batches


@parametrize_plans("stream_progress_metrics")
def test_progress_is_recorded_for_every_batch(db):
    expected_sql = """
        SELECT batch_no, count(*), count(*) FILTER (event_timestamp <= front - INTERVAL 10 MINUTES)
        FROM decoded JOIN (
            SELECT batch_no, date_trunc('millisecond', max(max(event_timestamp)) OVER (
                ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)) AS front
            FROM decoded GROUP BY batch_no
        ) USING (batch_no)
        GROUP BY batch_no"""
    assert_same_rows(
        db, "SELECT batch_no, input_rows, late_rows_dropped FROM result", expected_sql
    )
    assert_no_rows(db, "FROM result WHERE duration_ms <= 0 OR state_rows <= 0")
    assert value(db, "SELECT count(*) = 0 OR sum(late_rows_dropped) > 0 FROM result")


@parametrize_plans("event_table_clustering")
def test_clustered_files_have_balanced_sizes_and_narrow_key_ranges(db):
    assert_same_rows(db, "SELECT * EXCLUDE (file_no) FROM result", "FROM event_log")
    [(num_rows, num_files)] = db.sql(
        "SELECT count(*), max(file_no) + 1 FROM result"
    ).fetchall()
    if num_rows < 10_000:
        return
    assert num_files >= 16
    max_file_rows = value(
        db, "SELECT max(n) FROM (SELECT count(*) n FROM result GROUP BY file_no)"
    )
    assert max_file_rows <= 2 * num_rows / num_files
    for column in ("user_id", "product_id"):
        files_per_id_sql = f"""
            SELECT count(*) / count(DISTINCT id)
            FROM (SELECT DISTINCT {column} AS id FROM result)
            JOIN (SELECT min({column}) AS low, max({column}) AS high FROM result GROUP BY file_no)
              ON id BETWEEN low AND high"""
        assert value(db, files_per_id_sql) <= 2 * num_files**0.5


@parametrize_plans("expire_old_versions")
def test_version_expiry_keeps_only_compacted_files(db):
    is_latest_version = "added_in = (SELECT max(added_in) FROM result)"
    assert_no_rows(
        db, f"FROM result WHERE status <> if({is_latest_version}, 'kept', 'removed')"
    )
    merge_count_sql = (
        "SELECT count(DISTINCT batch_id) + sign(count(*)) FROM count_updates"
    )
    assert_same_rows(
        db,
        "SELECT count(DISTINCT added_in) FROM result WHERE status = 'removed'",
        merge_count_sql,
    )
    for (file,) in db.sql("SELECT file FROM result").fetchall():
        assert re.fullmatch(r"write=\w+/part=-?\d+/.*\.parquet", file)
