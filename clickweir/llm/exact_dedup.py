"""Exact text deduplication by progressive refinement.

Texts are grouped by length, then by prefix hash, and only those that still collide are re-read and
hashed in full. Text is never shuffled, and every aggregation is a count or a minimum, so even a
very large duplicate group is reduced map-side before the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.rows import (
    document_id,
    document_key,
    filter_kept_rows,
    with_ordered_ids,
    unpack_documents,
    sanitized_text,
)
from clickweir.operators.lookup import MAYBE, join_lookup, with_bloom_filter_flag
from clickweir.workspace import materialize

PREFIX_CHARS = 64

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in `text` to one space, treating null as empty."""
    return F.regexp_replace(sanitized_text(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, the `carry` expressions, `keep_id`, `group_size` and `kept` for each row.

    Rows with the same normalised text form a group, and only the row with the smallest id is kept.
    Null ids sort last, and ties are broken arbitrarily. Null and empty texts are equal, and texts
    of any length are compared in full. Other columns are ignored, and an output column overwrites
    a `carry` column of the same name. Empty input produces empty output.
    """
    passthrough = F.struct(
        document_id(), *[value.alias(name) for name, value in (carry or {}).items()]
    )
    df = docs.select(document_id(), "text", passthrough.alias("row"))
    flagged = with_bloom_filter_flag(
        df, find_duplicate_candidates(docs, prefix_chars), ["doc_id"]
    )
    digest = F.when(F.col(MAYBE), F.unhex(F.sha2(normalised_text(), 256)))
    numbered = with_ordered_ids(
        flagged.select("doc_id", "row", digest.alias("digest")), "row_no"
    )

    candidates = numbered.filter(F.col("digest").isNotNull())
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_no")
    duplicate_groups = (
        candidates.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    df = join_lookup(candidates, materialize(duplicate_groups), ["digest"]).unionByName(
        numbered.filter(F.col("digest").isNull()), allowMissingColumns=True
    )
    return unpack_documents(
        df,
        {
            "keep_id": F.coalesce("first.doc_id", "doc_id"),
            "group_size": F.coalesce("size", F.lit(1)),
            "kept": F.coalesce("first.row_no", "row_no") == F.col("row_no"),
        },
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, unchanged."""
    return filter_kept_rows(
        docs, find_exact_duplicates(docs, prefix_chars, {"key": document_key()})
    )


def find_duplicate_candidates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the `doc_id` of each row whose text length and prefix hash match another row's."""
    candidates = materialize(
        docs.select(document_id(), normalised_text().alias("text")).select(
            "doc_id",
            F.octet_length("text").alias("length"),
            F.xxhash64(F.left("text", F.lit(prefix_chars))).alias("prefix_hash"),
        )
    )
    for key_columns in (["length"], ["length", "prefix_hash"]):
        duplicate_keys = (
            candidates.groupBy(*key_columns)
            .count()
            .filter(F.col("count") > 1)
            .select(*key_columns)
        )
        candidates = join_lookup(
            candidates, materialize(duplicate_keys), key_columns, "left_semi"
        )
    return candidates.select("doc_id")
