"""Spark catalog integration for querying tables with SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.functions.clock import get_time_range
from clickweir.schemas import COUNT_KEY

# View property that stores the location of the underlying table.
_LOCATION_PROPERTY = "clickweir.location"


def drop_conflicting_relation(spark: SparkSession, name: str, location: str) -> None:
    """Drop the table or view `name` unless it is registered to `location`. No files are deleted.

    Raises ValueError for a managed table, because dropping it would delete its files.
    """
    if (
        not spark.catalog.tableExists(name)
        or _get_registered_location(spark, name) == location
    ):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table; drop it yourself if its data may go"
        )
    spark.sql(
        f"DROP {'TABLE' if table_type == 'EXTERNAL' else 'VIEW'} IDENTIFIER({_quote_sql_string(name)})"
    )


def register_view(spark: SparkSession, name: str, location: str, query: str) -> None:
    """Create or replace the view `name` if the name is unused or registered to `location`."""
    if (
        not spark.catalog.tableExists(name)
        or _get_registered_location(spark, name) == location
    ):
        spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER({_quote_sql_string(name)}) "
            f"TBLPROPERTIES ('{_LOCATION_PROPERTY}' = {_quote_sql_string(location)}) AS {query}"
        )


def files_sql(base_path: str, folder_names: Sequence[str], schema: StructType) -> str:
    """Build a SQL relation over the Parquet files in the given partitions under `base_path`."""
    if not folder_names:
        null_columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
        return f"(SELECT {', '.join(null_columns)} WHERE false)"
    path_glob = f"{base_path}/{{{','.join(folder_names)}}}".replace("`", "``")
    return f"parquet.`{path_glob}` WITH (basePath = {_quote_sql_string(base_path)})"


def merge_named_table(counts: DataFrame, name: str) -> None:
    """Upsert counts into a catalog table using MERGE INTO.

    Requires a table format such as Delta Lake or Apache Iceberg. Keys are compared with null-safe
    equality, and a range predicate on the incoming windows avoids scanning older ones.
    """
    time_range = get_time_range(counts, "window_start")
    if time_range is None:
        return
    target_name = name.rpartition(".")[2]
    merge_condition = time_range.covers(f"{target_name}.window_start")
    for column in COUNT_KEY:
        merge_condition &= F.col(f"{target_name}.{column}").eqNullSafe(
            F.col(f"changed.{column}")
        )
    merge_writer = counts.alias("changed").mergeInto(name, merge_condition)
    merge_writer.whenMatched().update({"count": F.col("changed.count")})
    merge_writer.whenNotMatched().insertAll().merge()


def _get_registered_location(spark: SparkSession, name: str) -> str | None:
    properties = spark.sql(f"SHOW TBLPROPERTIES IDENTIFIER({_quote_sql_string(name)})")
    return dict(properties.collect()).get(_LOCATION_PROPERTY)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
