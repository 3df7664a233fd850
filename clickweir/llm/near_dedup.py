"""Near-duplicate detection using MinHash LSH with tensored banding and exact Jaccard verification.

Documents with identical shingle sets collapse into one node, so exact duplicates add no downstream
cost. `minhash` computes signatures, `buckets` generates candidates, and `verification` checks them
against the full shingle sets and builds connected components.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.blocks import make_text_udf
from clickweir.llm.buckets import select_candidate_nodes, build_candidate_stars
from clickweir.llm.components import replace_with_root
from clickweir.llm.minhash import (
    SIGNATURE_TYPE,
    Banding,
    compute_shingle_sets,
    compute_signatures,
)
from clickweir.llm.rows import (
    document_key,
    filter_kept_rows,
    with_ordered_ids,
    sanitized_text,
    join_findings,
)
from clickweir.llm.verification import TILE_SHINGLES, find_verified_components
from clickweir.operators.lookup import join_lookup
from clickweir.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
BANDING = Banding()
MAX_FALSE_NEGATIVE_RATE = 1e-4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    banding: Banding = BANDING,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Texts of any length are split on ASCII whitespace, with A-Z lowercased, and represented as sets
    of `shingle_words`-word shingles. A shorter text forms a single shingle. Two documents share an
    edge if their Jaccard similarity is at least `similarity`. There are no false positives. With
    the defaults, the false negative rate is 8e-6 at the threshold and far lower above it.

    `component_id` is the smallest id in the connected component, and exactly one row with that id
    is kept. Null ids sort last, and ties are broken arbitrarily. Null, empty and blank texts have
    no shingles and never match. Other columns are ignored, and empty input gives an empty result.
    """
    decisions = _compute_dedup_decisions(
        docs, shingle_words, similarity, banding, tile_shingles
    )
    return decisions.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    banding: Banding = BANDING,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, unchanged."""
    return filter_kept_rows(
        docs,
        _compute_dedup_decisions(
            docs, shingle_words, similarity, banding, TILE_SHINGLES
        ),
    )


def _compute_dedup_decisions(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    banding: Banding,
    tile_shingles: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity lies above 0 and at most at 1"
        )
    if banding.miss_chance(similarity) > MAX_FALSE_NEGATIVE_RATE:
        raise ValueError(f"{banding} would miss links of similarity {similarity}")
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    signature_udf = make_text_udf(
        spark,
        lambda block: compute_signatures(block, shingle_words, banding),
        SIGNATURE_TYPE,
    )
    signatures = texts.select(
        document_key(), signature_udf(sanitized_text()).alias("signature")
    )
    signatures = with_ordered_ids(signatures.select("key", "signature.*"), "row_no")

    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "row_no")
    distinct_sets = materialize(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "half_keys")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    )
    nodes = select_candidate_nodes(distinct_sets)
    shingle_udf = make_text_udf(
        spark, lambda block: compute_shingle_sets(block, shingle_words), "array<long>"
    )
    shingle_sets = materialize(
        join_findings(texts, nodes.select("first.key", "node"), "inner")
        .select("node", "row.text")
        .distinct()
        .select("node", shingle_udf(sanitized_text()).alias("shingles"))
    )
    threshold = Fraction(str(similarity))
    roots = find_verified_components(
        build_candidate_stars(nodes), shingle_sets, threshold, tile_shingles
    )

    component_members = replace_with_root(
        nodes.select("digest", "first", "node"), roots, "node"
    )
    representatives = materialize(
        component_members.groupBy("node").agg(F.min("first").alias("winner"))
    )
    representatives_by_digest = materialize(
        join_lookup(component_members, representatives, ["node"])
        .select("digest", F.col("winner").alias("first"))
        .unionByName(
            distinct_sets.filter(F.col("copies") > 1).select("digest", "first")
        )
        .groupBy("digest")
        .agg(F.min("first").alias("first"))
    )
    representative = F.coalesce("first", sort_key)
    return join_lookup(
        signatures.drop("half_keys"), representatives_by_digest, ["digest"]
    ).select(
        "key",
        "n_shingles",
        representative["key"]["doc_id"].alias("component_id"),
        (representative["row_no"] == F.col("row_no")).alias("kept"),
    )
