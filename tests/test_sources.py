"""Test Kafka options, generated traffic, checkpoint reading and the shared working directory."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickweir.batch.checkpoints import build_batch_log
from clickweir.events import decode
from clickweir.schemas import ACTIONS, MESSAGE_SCHEMA
from clickweir.sources import kafka
from clickweir.sources.generator import generate_messages, generate_stream
from clickweir.sources.stored import read_checkpoint_folders
from clickweir.workspace import materialize, shared_folder
from tests.support import START, as_multiset, make_df

# Dummy credentials used only in tests.
CREDENTIALS_ENV = {
    kafka.USERNAME_VARIABLE: "someone",
    kafka.PASSWORD_VARIABLE: 'not"real',
}


def test_kafka_credentials_load_from_environment_and_repr_hides_password():
    topic = kafka.KafkaTopic.from_environment(
        "broker.invalid:9092", environment=CREDENTIALS_ENV
    )
    options = topic.reader_options(group="counts", batch_size=500)
    jaas_config = options.pop("kafka.sasl.jaas.config")
    assert jaas_config.endswith('username="someone" password="not\\"real";')
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.group.id": "counts",
        "subscribe": "clickstream",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    assert "real" not in repr(topic)


def test_incomplete_kafka_credentials_are_rejected():
    with pytest.raises(ValueError, match="both"):
        kafka.KafkaTopic("broker.invalid:9092", username="someone")


def test_kafka_records_round_trip_through_message_schema(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    record = (b"k", b"v", "clickstream", 3, 99, START, 1)
    messages = kafka.to_message_columns(make_df(spark, [record], schema))
    assert messages.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert as_multiset(messages) == as_multiset([record])
    assert kafka.as_records(messages).first().asDict() == {"key": b"k", "value": b"v"}


def test_generated_traffic_has_expected_schema_and_distribution(spark):
    messages = generate_messages(spark, 20_000, START)
    reference_df = make_df(spark, [], MESSAGE_SCHEMA)
    assert messages.dtypes == generate_stream(spark).dtypes == reference_df.dtypes
    events = decode(messages).withColumn(
        "delay", F.col("broker_ts") - F.col("event_timestamp")
    )
    rows = events.collect()
    assert (
        {row.user_id for row in rows}
        == {row.product_id for row in rows}
        == set(range(1, 101))
    )
    assert {row.action for row in rows} == set(ACTIONS)
    assert len({row.msg_key for row in rows}) == len(rows)
    assert {row.delay for row in rows} == {timedelta(0), timedelta(minutes=30)}
    assert sum(bool(row.delay) for row in rows) == pytest.approx(1000, rel=0.15)


def test_checkpoint_directories_are_read_as_table(spark, tmp_path):
    header = '{"batchWatermarkMs": 0, "batchTimestampMs": 1000}'
    offset_files = {
        f"offsets/{n}": f'v1\n{header}\n{{"clickstream": {{"0": {5 * n}}}}}'
        for n in (0, 1)
    }
    for name, text in {**offset_files, "commits/0": "v1\n{}", "metadata": "{}"}.items():
        path = tmp_path / "counts" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    batch_log = build_batch_log(read_checkpoint_folders(spark, str(tmp_path)))
    actual = batch_log.select(
        "checkpoint_name", "batch_id", "committed", "input_offsets"
    )
    assert as_multiset(actual) == as_multiset(
        [("counts", 0, True, None), ("counts", 1, False, 5)]
    )


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_checkpoint_directory_is_rejected():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
