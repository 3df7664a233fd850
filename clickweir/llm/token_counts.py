"""Corpus token statistics computed from an exact histogram of document lengths.

A corpus of t tokens has at most sqrt(2t) + 1 distinct lengths, so the histogram is small and is
partially aggregated in each task before the shuffle. Its suffix sums then give totals, quantiles
and the tokens retained under any context limit, without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.blocks import make_text_udf
from clickweir.llm.rows import sanitized_text
from clickweir.llm.tokenizer import SharedTokenizer
from clickweir.operators.sequence import with_running_totals
from clickweir.workspace import materialize

_LENGTH_BUCKET_BITS = 8


def with_token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full text (0 if null or empty)."""
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        packed_bytes = pc.binary_length(tokenizer.codec().encode(texts))
        return pc.divide(packed_bytes, tokenizer.id_type.itemsize)

    count_tokens_udf = make_text_udf(docs.sparkSession, count_tokens, "long")
    return docs.withColumn("n_tokens", count_tokens_udf(sanitized_text()))


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return a materialized histogram of the row count (`n_docs`) per token count (`n_tokens`).

    Texts are neither truncated nor deduplicated; null and empty texts have length 0.
    Only the `text` column is read. Empty input produces an empty histogram.
    """
    lengths = with_token_counts(docs.select("text"), tokenizer_path)
    return materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def compute_length_profile(histogram: DataFrame) -> DataFrame:
    """Add cumulative statistics for each length in a histogram.

    - `docs_at_least` and `tokens_at_least`: suffix sums over this length and all greater ones;
    - `total_docs` and `total_tokens`: corpus totals;
    - `quantile`: the fraction of documents of this length or shorter;
    - `truncated_docs` and `truncated_total`: the number of documents truncated and of tokens
      retained with this length as the context limit.
    """
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    running_totals = with_running_totals(
        histogram.select("n_tokens", "n_docs"),
        [],
        ["n_tokens"],
        F.shiftright(length, _LENGTH_BUCKET_BITS),
        so_far={
            "docs_up_to": (F.sum, n_docs),
            "tokens_up_to": (F.sum, n_docs * length),
        },
        from_here={
            "docs_at_least": (F.sum, n_docs),
            "tokens_at_least": (F.sum, n_docs * length),
        },
    )
    longer_docs = F.col("docs_at_least") - n_docs
    longer_tokens = F.col("tokens_at_least") - n_docs * length
    total_docs = F.col("docs_up_to") + longer_docs
    return running_totals.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        total_docs.alias("total_docs"),
        (F.col("tokens_up_to") + longer_tokens).alias("total_tokens"),
        F.try_divide("docs_up_to", total_docs).alias("quantile"),
        longer_docs.alias("truncated_docs"),
        (F.col("tokens_up_to") + longer_docs * length).alias("truncated_total"),
    )


def compute_truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `total_tokens`, `truncated_docs` and `truncated_total` for each `context_limit`."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    limits_df = histogram.sparkSession.tvf.explode(
        F.lit(list(limits)).cast("array<long>")
    )
    with_limits = (
        histogram.select("n_tokens", "n_docs")
        .union(limits_df.withColumn("n_docs", F.lit(0)))
        .groupBy("n_tokens")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    return (
        compute_length_profile(with_limits)
        .filter(F.col("n_tokens").isin(list(limits)))
        .withColumnRenamed("n_tokens", "context_limit")
        .select("context_limit", "total_tokens", "truncated_docs", "truncated_total")
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each `share`, return the smallest `n_tokens` that covers that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares lie between 0 and 1")
    exact_probs = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    cumulative_docs = F.col("total_docs") - F.col("truncated_docs")
    return (
        compute_length_profile(histogram)
        .withColumn("share", F.explode(exact_probs))
        .filter(cumulative_docs >= F.col("share") * F.col("total_docs"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
