"""Helpers for building document keys and joining operator findings back to the source rows.

Text is by far the widest column, so operators work on narrow rows and only rejoin the text at the
end. This avoids shuffling documents that have no findings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.operators.lookup import (
    MAYBE,
    fits_broadcast,
    salted_join,
    with_bloom_filter_flag,
)
from clickweir.workspace import materialize


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a non-null join `key`, shared only by rows with the same id and text hash."""
    return F.struct(document_id(), F.xxhash64("text").alias("text_hash")).alias("key")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each document into a `key` and a `row` struct to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unpack_documents(
    packed_docs: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, replacing columns of the same name."""
    row = F.col("row")
    for name, column in (result_columns or {}).items():
        row = row.withField(name, column)
    return packed_docs.select(row.alias("row")).select("row.*")


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Pack the documents and left- or inner-join them to materialized `findings` on `key`."""
    packed_docs = pack_documents(docs)
    if fits_broadcast(findings):
        return packed_docs.join(F.broadcast(findings), "key", how)
    flagged = with_bloom_filter_flag(packed_docs, findings, ["key"])
    joined = salted_join(flagged.filter(MAYBE), findings, ["key"], how)
    if how == "left":
        joined = joined.unionByName(
            flagged.filter(~F.col(MAYBE)), allowMissingColumns=True
        )
    return joined.drop(MAYBE)


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows marked `kept`, given one decision per row.

    For each `key`, either all rows, one row or no rows are retained.
    """
    keys_with_drops = materialize(
        decisions.groupBy("key")
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
    )
    unaffected = join_findings(docs, keys_with_drops).filter(
        F.col("one_stays").isNull()
    )
    deduplicated = join_findings(
        docs, keys_with_drops.filter("one_stays"), "inner"
    ).dropDuplicates(["key"])
    return unpack_documents(unaffected.unionByName(deduplicated))


def with_ordered_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Add unique ids that increase with `order_by` but are not necessarily consecutive.

    The result is materialized before it is read, so task retries cannot change the ids.
    """
    df = df.orderBy(*order_by) if order_by else df
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
