"""End-to-end CLI tests, from synthetic traffic generation to table maintenance."""

import re
from datetime import timedelta

import pytest

from clickweir.cli import build_parser, main
from clickweir.cli.streams import SIMPLE_JOBS
from clickweir.schemas import TABLE_SCHEMAS
from clickweir.sources.kafka import KafkaTopic
from clickweir.tables.versioned import VersionedTable
from tests.support import at, click, make_df, fixture_data_dir


def test_count_defaults_to_twenty_second_trigger_and_latest_offsets():
    path_args = "--products p --table t --checkpoint c".split()
    options = build_parser().parse_args(
        ["count", "--source", "kafka://a:1,b:2/clicks", *path_args]
    )
    assert options.source == KafkaTopic("a:1,b:2", "clicks")
    assert (options.trigger, options.start) == (timedelta(seconds=20), "latest")


def test_generate_count_query_and_maintain(spark, tmp_path, capsys):
    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    topic = tmp_path / "topic"
    table = tmp_path / "counts"
    progress = tmp_path / "progress"
    path_args = [
        "--source",
        topic,
        "--table",
        table,
        "--checkpoint",
        tmp_path / "checkpoint",
    ]
    path_args += ["--products", tmp_path / "products", "--progress", progress]
    run(
        "generate",
        "--target",
        topic,
        "--messages",
        777,
        "--products",
        tmp_path / "products",
    )
    run(
        "count",
        *path_args,
        "--trigger",
        "available_now",
        "--state-partitions",
        2,
        "--name",
        "cli",
    )
    run("compact", table)
    follow_args = [
        "--output",
        tmp_path / "changes",
        "--checkpoint",
        tmp_path / "follower",
    ]
    run("follow", table, "--changes", *follow_args, "--trigger", "available_now")
    assert "777" in run(
        "sql", "SELECT sum(new_count) FROM feed", "--table", f"feed={follow_args[1]}"
    )
    assert "777" in run("sql", "SELECT sum(count) FROM cli")
    explain_sql = "EXPLAIN SELECT * FROM counts WHERE action = 'view'"
    plan = run("sql", explain_sql, "--table", f"counts={table}")
    assert re.search(r"PartitionFilters: \[[^]]*action_folder", plan)

    total_sql = (
        "SELECT sum(count) FROM counts WHERE product_name = 'Product ' || product_id"
    )
    assert "777" in run("sql", total_sql, "--table", f"counts={table}@0")
    assert "compact" in run("history", table)
    assert "777" in run("progress", progress)
    assert "retired" in run("expire", table, "--retention-hours", 0)
    assert "777" in run("sql", total_sql, "--table", f"counts={table}")
    assert not spark.table("cli").filter("user_id = 5").isEmpty()
    assert "retired" in run("erase", table, "--user", 5)
    assert spark.table("cli").filter("user_id = 5").isEmpty()


@pytest.fixture
def archive(spark, tmp_path):
    path = str(tmp_path / "archive")
    cart = (0, 2, 10, "add_to_cart", at(1), at(1))
    make_df(spark, [cart], TABLE_SCHEMAS["event_log"]).write.parquet(path)
    return path


def trigger_once_args(topic) -> list[str]:
    return [
        "--source",
        str(topic.path),
        "--checkpoint",
        topic.checkpoint,
        "--trigger",
        "once",
    ]


def test_extend_updates_backfilled_table_from_topic(spark, archive, topic, output):
    products = str(fixture_data_dir("sf0.001") / "products.parquet")
    path_args = ["--archive", archive, "--products", products, "--table", output]
    topic.send(*[click(2, 10, "add_to_cart", at(minute)) for minute in (1, 2)])
    main(["backfill", *path_args])
    main(["extend", *path_args, *trigger_once_args(topic)])
    table = VersionedTable(spark, output)
    assert [table.read(version).first()["count"] for version in (0, 1)] == [1, 2]


def test_trained_model_scores_carts_for_unseen_users(
    spark, archive, topic, output, tmp_path
):
    model_args = ["--model", str(tmp_path / "model")]
    topic.send(click(3, 11, "add_to_cart", at(5)))
    main(["train", "--archive", archive, *model_args])
    main(["score", *model_args, "--output", output, *trigger_once_args(topic)])
    [cart] = VersionedTable(spark, output).read().collect()
    assert 0 < cart.score < 0.5


def test_published_archive_can_be_consumed(spark, tmp_path, output):
    archive = str(fixture_data_dir("sf0.001") / "event_log.parquet")
    topic = str(tmp_path / "topic")
    main(["publish", "--archive", archive, "--target", topic])
    path_args = [
        "--source",
        topic,
        "--output",
        output,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    main(["consume", "archive", *path_args, "--trigger", "once"])
    assert spark.read.parquet(output).count() == spark.read.parquet(archive).count()


@pytest.mark.parametrize("job", SIMPLE_JOBS)
def test_registered_consumers_accept_topic_messages(spark, topic, output, job):
    topic.send(click(2, 10, "view", at(0)))
    assert SIMPLE_JOBS[job](spark, output).transform(topic.stream()).isStreaming
