"""Detect benchmark contamination in training documents and remove the passages or documents.

A window is a word n-gram from a benchmark item. All window hashes are broadcast, every document
position is checked against them, and the few hits are verified by comparing words. Only hits are
shuffled, and everything runs in the JVM. If the hashes exceed the broadcast limit, a Bloom filter
is used instead, which leaves more candidates to verify.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.rows import (
    document_key,
    unpack_documents,
    sanitized_text,
    join_findings,
)
from clickweir.llm.words import (
    SEPARATOR_PATTERN,
    WORD_PATTERN,
    filter_outside_spans,
    word_count,
    extract_words,
)
from clickweir.operators.lookup import fits_broadcast, join_lookup, narrowed_to
from clickweir.workspace import materialize

WINDOW_WORDS = 10

# First words are hashed into this many slots to bound the lookup table size for any benchmark.
_FIRST_WORD_FILTER_SLOTS = 2**18


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each document with its overlap with the `benchmark` items (`item_id`, `text`).

    - `n_words`, and `n_hit`: the number of words covered by a matching window;
    - `spans`: the maximal runs of matched words, as zero-based `start` and exclusive `end`;
    - `item_ids`: the sorted ids of items with a matching window;
    - `contaminated`, and `clean_text`: the text without the spans and their trailing separators.

    An item shorter than `window_words` forms a single window. Null and empty texts have no words
    and never match; texts of any length are scanned in full. Items with the same id count as one,
    and an item with a null id can match but is not listed. All rows are returned, including those
    with a null or duplicate `doc_id`. Other columns are preserved unless an output column has the
    same name. Empty input produces empty output, and an empty benchmark produces no matches.
    """
    joined = join_findings(docs, _find_benchmark_matches(docs, benchmark, window_words))
    text = F.col("row.text").cast("string")
    is_contaminated = F.col("n_hit").isNotNull()
    return unpack_documents(
        joined,
        {
            "n_words": word_count(text),
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "spans": F.coalesce("spans", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": is_contaminated,
            "clean_text": F.when(
                is_contaminated, _remove_spans(text, F.col("spans"))
            ).otherwise(text),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    matches = _find_benchmark_matches(docs, benchmark, window_words).select(
        "key", "n_hit"
    )
    return unpack_documents(
        join_findings(docs, matches).filter(F.col("n_hit").isNull())
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct `window` (an array of words) with the `item_ids` that contain it."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        benchmark.select("item_id", extract_words(sanitized_text()).alias("words"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("window")
        )
        .filter(F.size("window") > 0)
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    hashes = windows.select(F.xxhash64("window").alias("hash"))
    doc_windows = _build_document_windows(docs, windows)
    if fits_broadcast(hashes):
        candidates = doc_windows.join(F.broadcast(hashes), "hash", "left_semi")
    else:
        candidates = narrowed_to(doc_windows, hashes, ["hash"])
    matches = join_lookup(
        materialize(candidates.drop("hash")), windows, ["window"], "inner"
    )

    positions = F.sequence("start", F.col("start") + F.size("window") - 1)
    covered = F.col("covered")
    starts = F.filter(
        covered, lambda pos, i: ~F.get(covered, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        covered, lambda pos, i: ~F.get(covered, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    return materialize(
        matches.groupBy("key")
        .agg(
            _collect_array_union(positions).alias("covered"),
            _collect_array_union(F.col("item_ids")).alias("item_ids"),
        )
        .withColumns({"n_hit": F.size(covered).cast("long"), "spans": spans})
        .drop("covered")
    )


def _build_document_windows(docs: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Return the document n-grams whose length and first-word slot match a benchmark window."""

    def hash_to_slot(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(_FIRST_WORD_FILTER_SLOTS))

    lengths_by_slot = benchmark_windows.groupBy(
        hash_to_slot(F.col("window")[0]).alias("slot")
    ).agg(F.collect_set(F.size("window")).alias("lengths"))
    # Use outer explodes so Spark does not infer a filter that would split each text a second time.
    return (
        docs.select(document_key(), extract_words(sanitized_text()).alias("words"))
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(
            F.broadcast(lengths_by_slot), hash_to_slot(F.col("word")) == F.col("slot")
        )
        .withColumn("length", F.explode_outer("lengths"))
        .filter(F.col("start") + F.col("length") <= F.size("words"))
        .withColumn("window", F.slice("words", F.col("start") + 1, F.col("length")))
        .select("key", "start", "window", F.xxhash64("window").alias("hash"))
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _remove_spans(text: Column, spans: Column) -> Column:
    remaining_words = filter_outside_spans(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN + SEPARATOR_PATTERN), 0), spans
    )
    return F.concat(
        F.regexp_extract(text, f"^{SEPARATOR_PATTERN}", 0),
        F.array_join(remaining_words, ""),
    )
