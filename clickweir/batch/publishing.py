"""Producer that replays archived events to the Kafka topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.names import name_based_uuid
from clickweir.functions.payload import encode_event
from clickweir.schemas import TOPIC
from clickweir.sources.kafka import KafkaTopic, as_records


def convert_archive_to_messages(archive: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Convert each archived row to a message with a key derived from its `record_id`."""
    return archive.select(
        "record_id",
        F.lit(topic).alias("topic"),
        name_based_uuid(F.lit(topic), "record_id").alias("msg_key"),
        encode_event().alias("msg_value"),
    )


def publish(messages: DataFrame, target: KafkaTopic | str) -> None:
    """Publish messages to a Kafka topic, or append them to a Parquet directory that emulates it."""
    if isinstance(target, KafkaTopic):
        as_records(messages).write.save(format="kafka", **target.writer_options())
    else:
        messages.write.mode("append").parquet(target)
