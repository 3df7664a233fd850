"""Column expressions for default names and deterministic IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_product_name() -> Column:
    """Build a default product name from `product_id`, such as 'Product 44'."""
    return F.concat(F.lit("Product "), F.col("product_id"))


def name_based_uuid(*columns: Column | str) -> Column:
    """Build a deterministic version 3 UUID from `columns`, so retried tasks emit the same keys."""
    digest = F.md5(F.concat_ws("/", *columns))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
