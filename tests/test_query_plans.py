"""Test the physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from clickweir.operators.ranking import sort_descending
from clickweir.plans.registry import PLANS
from clickweir.session import overridden
from tests.support import fixture_data_dir, physical_plan


def explain_plan(spark, name: str) -> str:
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return physical_plan(PLANS[name](spark, str(fixture_data_dir("sf0.001"))))


def test_lookup_scans_source_once(spark):
    assert explain_plan(spark, "count_lookup").count("FileScan") == 1


def test_top_products_applies_group_limit_before_shuffle(spark):
    assert re.search(
        "WindowGroupLimit .* Partial", explain_plan(spark, "top_products_per_window")
    )


@pytest.mark.parametrize(("different_rows", "source_tasks"), [(1, 8), (80_000, 2)])
def test_sort_spreads_tied_rows_across_partitions(spark, different_rows, source_tasks):
    df = spark.range(80_000, numPartitions=source_tasks).select(
        (F.col("id") % different_rows).alias("user_id"),
        (F.col("id") * 0).alias("count"),
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = sort_descending(df, ["count"]).rdd.glom().map(len).collect()
    assert max(partition_sizes) <= 20_000
