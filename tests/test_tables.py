"""Tests for versioning, merges and maintenance of job output tables."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickweir.batch.erasure import erase_users
from clickweir.functions.clock import MAX_TIME_RANGES, TimeRangeSet
from clickweir.schemas import TABLE_SCHEMAS
from clickweir.session import overridden
from clickweir.tables import maintenance
from clickweir.tables.audit import record_merge_history, summarize_versions
from clickweir.tables.clustering import cluster
from clickweir.tables.results import merge_updates, result_table
from clickweir.tables.versioned import VersionedTable, WriteConflict
from tests.support import (
    as_multiset,
    count_row,
    make_counts_df,
    make_df,
    collect_plan_metric,
    physical_plan,
    spans,
)

DAY = 24 * 60


def parquet_files(table_path) -> set[Path]:
    return set(Path(table_path, "data").rglob("*.parquet"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def numbers(spark, output):
    return VersionedTable.create(spark, output, "id bigint")


@pytest.fixture
def results(spark, output):
    return result_table(spark, output)


def test_new_table_has_schema_and_no_rows(results):
    assert results.version == -1
    assert results.read().columns[:3] == ["user_id", "product_id", "product_name"]
    assert results.read().isEmpty()


def test_create_rejects_conflicting_schema(spark, numbers, output):
    with pytest.raises(ValueError, match="another definition"):
        VersionedTable.create(spark, output, "id string")


def test_all_versions_are_readable_from_new_session(spark, numbers, output):
    for df in (spark.range(2), spark.range(0), spark.range(2, 5)):
        numbers.append(df)
    reopened_table = VersionedTable(spark.newSession(), output)
    assert [ids(reopened_table.read(version)) for version in range(3)] == [
        [0, 1],
        [0, 1],
        [0, 1, 2, 3, 4],
    ]
    history_df = reopened_table.history().drop("committed_at")
    assert as_multiset(history_df) == as_multiset(
        [(0, "append", 2, 2), (1, "append", 0, 2), (2, "append", 3, 5)]
    )
    with pytest.raises(LookupError):
        reopened_table.read(3)


def test_failed_write_leaves_table_unchanged(spark, numbers):
    numbers.append(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        numbers.replace(failing_df)
    assert (numbers.version, ids(numbers.read())) == (0, [0, 1, 2])
    numbers.append(spark.range(3, 4))
    assert ids(numbers.read()) == [0, 1, 2, 3]


def test_concurrent_writers_cannot_commit_same_version(spark, numbers, output):
    stale_head = numbers.log.head()
    VersionedTable(spark, output).append(spark.range(1))
    with pytest.raises(FileExistsError):
        numbers.log.add(stale_head, "append")


def test_publish_commits_staged_files_in_place(spark, numbers, output):
    staged = numbers.stage(spark.range(4), part=F.col("id") % 2)
    staged_files = parquet_files(output)
    assert staged_files and numbers.read().isEmpty()
    numbers.publish("append", staged)
    assert parquet_files(output) == staged_files and ids(numbers.read()) == [0, 1, 2, 3]


def test_load_batches_counts_rows_with_aggregate_pushdown(spark, numbers, monkeypatch):
    df = spark.range(100, numPartitions=3)
    conf_before = spark.conf.getAll
    collected_dfs = []
    original_collect = type(df).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(df),
            "collect",
            lambda self: collected_dfs.append(self) or original_collect(self),
        )
        numbers.load_batches(df, F.floor(F.sqrt("id")) - 5, "load")
    [counts_df] = collected_dfs
    assert "PushedAggregation: [COUNT(*)]" in physical_plan(counts_df)
    history_df = numbers.history().select("version", "added_rows")
    assert as_multiset(history_df) == as_multiset((n, 2 * n + 1) for n in range(10))
    assert ids(numbers.read()) == ids(df) and spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    "parts", [[], [None], [3, None, 3, 4], [-(2**63), 2**63 - 1], [7] * 5000]
)
def test_partition_row_counts_are_exact_for_empty_null_and_duplicate_input(
    spark, numbers, parts
):
    df = make_df(
        spark, [(None, partition) for partition in parts], "id bigint, number bigint"
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        folders = numbers.stage(df, part=F.col("number")).folders
    assert {
        (partition,): folder.rows for partition, folder in folders.items()
    } == as_multiset(df.select("number"))


def test_schema_evolution_is_opt_in_and_does_not_rewrite_files(spark, numbers, output):
    numbers.append(spark.range(1))
    files_before = parquet_files(output)
    evolved_df = spark.range(1, 2).withColumn("channel", F.lit("app"))
    with pytest.raises(ValueError, match="no column channel"):
        numbers.append(evolved_df)
    numbers.append(evolved_df, widen=True)
    assert as_multiset(numbers.read()) == as_multiset([(0, None), (1, "app")])
    assert numbers.read(0).columns == ["id"] and files_before < parquet_files(output)


def test_merge_updates_only_count_for_existing_keys(spark, results):
    unchanged_row = count_row(3, 0, 1)
    new_row = count_row(4, 0, 1)
    results.merge(
        make_counts_df(
            spark, count_row(2, 0, 5, None), count_row(None, 0, 5), unchanged_row
        )
    )
    results.merge(
        make_counts_df(
            spark, count_row(2, 0, 4, "Renamed"), count_row(None, 0, 6), new_row
        )
    )
    expected = [count_row(2, 0, 4, None), count_row(None, 0, 6), unchanged_row, new_row]
    assert as_multiset(results.read()) == as_multiset(expected)


def test_read_shuffles_only_overlapping_merge_time_ranges(spark, results):
    rows_by_day = [
        [count_row(2, day * DAY + minute, 1) for minute in (0, 10, 20)]
        for day in range(3)
    ]
    for rows in rows_by_day:
        results.merge(make_counts_df(spark, *rows))
    assert "Exchange" not in physical_plan(results.read())
    rows_by_day[1][1], outlier_row = count_row(2, DAY + 10, 9), count_row(
        2, -20_000 * DAY, 1
    )
    results.merge(make_counts_df(spark, rows_by_day[1][1], outlier_row))
    assert as_multiset(results.read()) == as_multiset(
        [*sum(rows_by_day, []), outlier_row]
    )
    assert (
        sum(collect_plan_metric(results.read(), "Exchange", "shuffleRecordsWritten"))
        <= 3
    )


def test_merges_with_random_and_null_timestamps_match_dict_upserts(spark, results):
    rng, expected = Random(1), {}
    for count in range(8):
        hours = rng.sample(range(200), 40)
        rows = [count_row(2, hour * 60, count, f"{count}") for hour in hours]
        rows += [(3, 10, f"{count}", "view", None, None, count)] * (count % 3 == 0)
        results.merge(make_counts_df(spark, *rows))
        for row in rows:
            expected[row[4]] = (*expected.get(row[4], row)[:-1], count)
        if count in (2, 5):
            maintenance.compact_recent(results, open_period=timedelta(hours=50))
        assert as_multiset(results.read()) == as_multiset(expected.values())


def test_time_ranges_over_limit_are_merged_at_smallest_gaps():
    input_ranges = [(n * n, n * n) for n in range(2, 40)]
    merged_ranges = TimeRangeSet([*input_ranges, (1521, 1530), (1531, 1531)])
    assert len(merged_ranges) == MAX_TIME_RANGES and merged_ranges.contains(
        input_ranges
    )
    assert (merged_ranges[0], merged_ranges[-1]) == ((4, 576), (1521, 1531))


def test_read_prunes_files_outside_time_range(spark, results):
    for minutes in ([0], [30, 40], [-DAY, DAY]):
        results.merge(
            make_counts_df(spark, *(count_row(2, minute, 1) for minute in minutes))
        )
    in_range_df = results.read_during(spans((10, 30)))
    assert (
        as_multiset(in_range_df) == as_multiset([count_row(2, 30, 1)])
        and len(in_range_df.inputFiles()) == 1
    )


def test_interrupted_load_resumes_from_first_missing_batch(spark, results):
    update_rows = [
        (batch_id, *count_row(2, 0, batch_id)) for batch_id in (9, 10, 10, 11)
    ]
    updates_df = make_df(spark, update_rows, TABLE_SCHEMAS["count_updates"])
    merge_updates(results, updates_df.filter("batch_id < 11"))
    assert as_multiset(record_merge_history(results)) == as_multiset(
        [(0, 9, 1, 0, 1), (1, 10, 0, 1, 1)]
    )
    merge_updates(results, updates_df)
    merge_updates(results, updates_df)
    assert as_multiset(results.read()) == as_multiset([count_row(2, 0, 11)])
    assert record_merge_history(results).count() == results.version + 1 == 3


def test_compaction_skips_large_files(spark, numbers):
    numbers.append(
        spark.range(20_000, numPartitions=1).select(F.xxhash64("id").alias("id"))
    )
    [large_file] = numbers.read().inputFiles()
    for _ in range(2):
        numbers.append(spark.range(8, numPartitions=4))
    ids_before = ids(numbers.read())
    maintenance.compact(numbers, target_bytes=200_000)
    files = numbers.read().inputFiles()
    assert len(files) == 2 and large_file in files
    assert ids(numbers.read()) == ids(numbers.read(2)) == ids_before


def test_closed_periods_are_compacted_once_and_read_without_shuffle(spark, results):
    closed_folders = []
    for hour in range(1, 7):
        update_rows = [
            count_row(2, (hour - hours_ago) * 60, hour, f"At {hour}")
            for hours_ago in (0, 1)
        ]
        results.merge(make_counts_df(spark, *update_rows))
        if hour % 2 == 0:
            maintenance.compact_recent(results)
            *earlier_folders, newly_closed_folder, _ = results.log.head().folders
            assert (
                earlier_folders == closed_folders
                and "Exchange" not in physical_plan(results.read())
            )
            closed_folders.append(newly_closed_folder)
    expected = [
        count_row(2, n * 60, min(n + 1, 6), f"At {max(n, 1)}") for n in range(7)
    ]
    assert as_multiset(results.read()) == as_multiset(expected)


def test_merge_during_compaction_takes_precedence(spark, results, output):
    for count in (1, 2):
        results.merge(make_counts_df(spark, count_row(2, 0, count, f"Was {count}")))
    compaction, conflicting_compaction = (
        maintenance.start_compaction(VersionedTable(spark, output)) for _ in range(2)
    )
    results.merge(make_counts_df(spark, count_row(2, 0, 3)))
    compaction.commit()
    with pytest.raises(WriteConflict):
        conflicting_compaction.commit()
    assert (results.version, as_multiset(results.read())) == (
        3,
        as_multiset([count_row(2, 0, 3, "Was 1")]),
    )
    summary_df = summarize_versions(results, results.key).select(
        "version", "rows", "keys"
    )
    assert as_multiset(summary_df) == as_multiset(
        [(0, 1, 1), (1, 2, 1), (2, 3, 1), (3, 2, 1)]
    )


def test_erasure_purges_users_from_all_versions_and_files(spark, results, output):
    batches = [
        (0, 4, "Old"),
        (1, 2, "A"),
        (1, 3, "B"),
        (2, 3, "C"),
        (2, None, "D"),
        (3, 2, "E"),
    ]
    update_rows = [
        (batch_id, *count_row(user_id, 0, batch_id, name))
        for batch_id, user_id, name in batches
    ]
    merge_updates(results, make_df(spark, update_rows, TABLE_SCHEMAS["count_updates"]))
    results.stage(make_counts_df(spark, count_row(2, 0, 9)))
    unaffected_folder = results.log.head().folders[0]

    assert as_multiset(erase_users(results, [2, 99])) == as_multiset(
        [("view", 1, 3, 2)]
    )
    expected = [
        count_row(4, 0, 0, "Old"),
        count_row(3, 0, 2, "B"),
        count_row(None, 0, 2, "D"),
    ]
    assert (
        as_multiset(results.read()) == as_multiset(expected)
        and unaffected_folder in results.log.head().folders
    )
    assert (
        spark.read.parquet(*map(str, parquet_files(output)))
        .filter("user_id = 2")
        .isEmpty()
    )
    with pytest.raises(LookupError):
        results.read(3)
    assert as_multiset(erase_users(results, [2])) == as_multiset([("view", 0, 3, 2)])


def test_expiry_keeps_versions_within_retention_period(spark, numbers):
    for num_rows in (1, 2):
        numbers.replace(spark.range(num_rows, numPartitions=1))
    report_df = maintenance.expire_versions(numbers, timedelta(hours=1))
    assert {row.status for row in report_df.collect()} == {"kept"} and ids(
        numbers.read(0)
    ) == [0]


def test_expiry_deletes_only_files_written_by_same_table_instance(
    spark, numbers, output
):
    VersionedTable(spark, output).append(spark.range(1, numPartitions=1))
    other_writer_files = parquet_files(output)
    for num_rows in (2, 3):
        numbers.replace(spark.range(num_rows, numPartitions=1))
    report_df = maintenance.expire_versions(numbers, timedelta(0)).select(
        "added_in", "status"
    )
    assert as_multiset(report_df) == as_multiset(
        [(0, "retired"), (1, "removed"), (2, "kept")]
    )
    assert (
        other_writer_files < parquet_files(output) and len(parquet_files(output)) == 2
    )
    assert ids(numbers.read()) == [0, 1, 2]
    with pytest.raises(LookupError):
        numbers.read(1)


def test_clustering_balances_files_with_skewed_user_ids(spark, tmp_path, output):
    def hash_bucket(seed):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(3000))

    skewed_user_id = F.when(hash_bucket(0) < 1000, 7).when(
        hash_bucket(0) < 2950, hash_bucket(1)
    )
    source_df = spark.range(30_000).select(
        skewed_user_id.alias("user_id"), hash_bucket(2).alias("product_id")
    )
    source_df.write.parquet(str(tmp_path / "source"))
    table = cluster(spark, str(tmp_path / "source"), output, "user_id", "product_id")
    row_counts = [row.row_count for row in table.index().collect()]
    assert len(row_counts) == 16 and max(row_counts) < 2 * 30_000 / 16
    for column in source_df.columns:
        assert len(table.files_covering(column, 1234)) <= 8
        matched_df = table.lookup(column, 1234).drop("file_no")
        assert as_multiset(matched_df) == as_multiset(
            source_df.filter(F.col(column) == 1234)
        )
