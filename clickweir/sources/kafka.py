"""Kafka source and sink support. Requires Spark's `spark-sql-kafka-0-10` package."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.schemas import TOPIC
from clickweir.session import use_utc

USERNAME_VARIABLE = "CLICKWEIR_KAFKA_USERNAME"
PASSWORD_VARIABLE = "CLICKWEIR_KAFKA_PASSWORD"

_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings for a topic. Uses TLS and SASL/PLAIN when a username is set."""

    servers: str
    name: str = TOPIC
    username: str | None = None
    password: str | None = field(default=None, repr=False)

    def __post_init__(self):
        if bool(self.username) != bool(self.password):
            raise ValueError("a Kafka login needs both a username and a password")

    @classmethod
    def from_environment(
        cls,
        servers: str,
        name: str = TOPIC,
        environment: Mapping[str, str] = os.environ,
    ) -> KafkaTopic:
        """Build the settings with credentials from environment variables, if they are set."""
        credentials = environment.get(USERNAME_VARIABLE), environment.get(
            PASSWORD_VARIABLE
        )
        return cls(servers, name, *credentials)

    def reader_options(
        self,
        starting_offsets: str = "latest",
        group: str | None = None,
        batch_size: int | None = None,
    ) -> dict[str, str]:
        """Return source options that skip offsets the broker no longer retains."""
        options = {
            **self._connection_options(),
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
        }
        if group:
            options["kafka.group.id"] = group
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return options

    def writer_options(self) -> dict[str, str]:
        return {**self._connection_options(), "topic": self.name}

    def stream(
        self,
        spark: SparkSession,
        starting_offsets: str = "latest",
        group: str | None = None,
        batch_size: int | None = None,
    ) -> DataFrame:
        """Read the topic as a message stream. Hot partitions are split across multiple tasks."""
        use_utc(spark)
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        options = self.reader_options(starting_offsets, group, batch_size)
        return to_message_columns(reader.load(format="kafka", **options))

    def _connection_options(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                f"{_LOGIN_MODULE} required {credentials};"
            )
        return options


def to_message_columns(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the stored-topic schema that every job expects."""
    return records.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
        F.col("timestampType").alias("timestamp_type"),
    )


def as_records(
    messages: DataFrame, key: str = "msg_key", value: str = "msg_value"
) -> DataFrame:
    """Select the `key` and `value` columns that the Kafka sink writes."""
    return messages.select(F.col(key).alias("key"), F.col(value).alias("value"))


def _quote_jaas_value(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
