"""Reporting of model evaluation metrics on held-out events."""

import json
import logging

from pyspark.sql import SparkSession

from clickweir.files import Location

log = logging.getLogger(__name__)


def report_metrics(spark: SparkSession, location: str, metrics: dict) -> None:
    """Log the metrics and write them to `quality.json` under `location`."""
    metrics_json = json.dumps(metrics)
    (Location(spark, location) / "quality.json").publish_text(metrics_json)
    log.info("quality of %s: %s", location, metrics_json)
