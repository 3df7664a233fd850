"""Streaming job that scores add-to-cart events with a saved purchase model."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.events import filter_complete_events, decode
from clickweir.models.cart_purchase import PurchaseModel
from clickweir.schemas import ADD_TO_CART, WATERMARK_DELAY
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.event_time import watermark_and_deduplicate
from clickweir.streaming.sinks import with_batch_cache
from clickweir.tables.log import Batch
from clickweir.tables.versioned import VersionedTable


def score_carts(
    spark: SparkSession,
    model_location: str,
    location: str,
    limit: timedelta = WATERMARK_DELAY,
) -> Consumer:
    """Append deduplicated add-to-cart events with their predicted purchase probability.

    Each micro-batch is scored using only the history of the users and products it contains.
    """
    model = PurchaseModel.load(spark, model_location)
    schema = "user_id int, product_id int, cart_time timestamp_ntz, score double"
    scores_table = VersionedTable.create(spark, location, schema)

    def extract_cart_events(messages: DataFrame) -> DataFrame:
        events = watermark_and_deduplicate(
            filter_complete_events(decode(messages), ADD_TO_CART), limit
        )
        return events.select(
            "user_id", "product_id", F.col("event_timestamp").alias("cart_time")
        )

    def score_batch(new_carts: DataFrame, batch: Batch) -> None:
        scores_table.append(model.narrowed_to(new_carts).score(new_carts), batch)

    return Consumer(
        extract_cart_events, with_batch_cache(score_batch), scores_table.read
    )
