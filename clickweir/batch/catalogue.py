"""Jobs that reconcile stored tables with the product catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.names import default_product_name
from clickweir.operators.lookup import join_lookup, with_product_names
from clickweir.schemas import COUNT_KEY
from clickweir.sizing import scaled_parallelism
from clickweir.tables.results import deduplicate_counts, result_table
from clickweir.tables.versioned import VersionedTable
from clickweir.workspace import materialize


def build_product_table(
    products: DataFrame, events: DataFrame, location: str
) -> VersionedTable:
    """Write a dimension table with every product found in the catalogue or the events.

    Products without a catalogue name get a default based on their ID, such as 'Product 44'.
    """
    event_product_ids = (
        events.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    )
    product_dim = (
        products.withColumn("listed", F.lit(True))
        .join(event_product_ids, "product_id", "full")
        .select(
            "product_id",
            F.coalesce("product_name", default_product_name()).alias("product_name"),
            F.col("listed").isNotNull().alias("listed"),
        )
    )
    schema = "product_id bigint, product_name string, listed boolean"
    table = VersionedTable.create(products.sparkSession, location, schema)
    table.replace(product_dim)
    return table


def repair_counts(counts: DataFrame, products: DataFrame, location: str) -> DataFrame:
    """Overwrite the result table with deduplicated counts and current product names.

    Duplicate keys are recorded in the `repeated_keys` table under `location`. Returns the result
    table's rows with `stored_rows`, the row count for each key before deduplication.
    """
    spark = counts.sparkSession
    with scaled_parallelism(spark, counts.count()):
        deduplicated = materialize(deduplicate_counts(counts.drop("product_name")))
    table = result_table(spark, location)
    schema = f"{table.read().select(*COUNT_KEY).schema.toDDL()}, stored_rows bigint"
    duplicates_table = VersionedTable.create(spark, f"{location}/repeated_keys", schema)
    duplicates_table.replace(
        deduplicated.filter("stored_rows > 1").select(*COUNT_KEY, "stored_rows")
    )
    table.replace(with_product_names(deduplicated.drop("stored_rows"), products))

    composite_key = F.struct(*COUNT_KEY).alias("key")
    duplicate_counts = duplicates_table.read().select(composite_key, "stored_rows")
    result = join_lookup(
        table.read().select("*", composite_key), duplicate_counts, ["key"]
    )
    return result.drop("key").fillna({"stored_rows": 1})
