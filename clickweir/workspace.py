"""Working folders on the shared storage that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickweir.files import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Location:
    """Return a folder that all executors can access and that survives executor loss.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickweir-"))
        path = sc.getCheckpointDir()
    return Location(spark, path) / "clickweir"


def job_folder(spark: SparkSession, job_name: str) -> ManagedFolder:
    """Return a new persistent folder for the tables, models and checkpoints of one run."""
    return ManagedFolder(shared_folder(spark), f"{job_name}-")


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new folder for intermediate files that is deleted when the application exits."""
    folder = ManagedFolder(shared_folder(spark), "scratch-")
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    path = (scratch_folder(spark) / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, metrics: Sequence[Column]
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute named aggregate metrics in the same pass."""
    observation = Observation()
    return materialize(rows.observe(observation, *metrics)), observation.get


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize `rows` and compute a single aggregate metric in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, [metric.alias("measure")])
    return materialized_df, metrics["measure"]
