"""Plans that run each corpus operator on stored tables with its production parameters.

A plan takes a SparkSession and a directory containing `documents`, `benchmark` and `labels`, and
returns a report. Wide outputs such as token ids are reduced to digests so runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.bpe import encode_documents
from clickweir.llm.decontamination import find_contamination
from clickweir.llm.exact_dedup import find_exact_duplicates, normalised_text
from clickweir.llm.language_id import train_language_model, with_language
from clickweir.llm.licenses import scan_licenses
from clickweir.llm.line_dedup import remove_repeated_lines
from clickweir.llm.near_dedup import find_near_duplicates
from clickweir.llm.token_counts import compute_length_histogram, compute_length_profile
from clickweir.llm.token_files import write_token_files
from clickweir.llm.toxicity import train_toxicity_model, with_toxicity
from clickweir.sources.stored import table_path
from clickweir.workspace import job_folder


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_sha256(item_ids).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's token ids and decoded text."""
    return encode_documents(
        read_corpus_table(spark, data_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _list_sha256(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused",
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each token length's document count, quantile and retention as a context limit."""
    return compute_length_profile(
        compute_length_histogram(read_corpus_table(spark, data_dir))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with the labels of one of five folds `held_out` of training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = with_toxicity(docs, train_toxicity_model(docs, train_labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's verbatim (base) and fuzzy license matches."""
    verbatim_matches = F.col("places")
    base_labels = F.sort_array(F.array_distinct(verbatim_matches["label"]))
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(verbatim_matches).cast("long").alias("n_base"),
        F.array_min(verbatim_matches["start"]).alias("first_word"),
        F.array_max(verbatim_matches["start"]).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component and `kept` flag, using 4-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir), shingle_words=4)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and report each document's offset, length and checksum."""
    path = (job_folder(spark, "token_files") / "output").path
    token_files = write_token_files(read_corpus_table(spark, data_dir), path)
    return token_files.read(as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of three folds `held_out` of training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = with_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the id kept from each document's duplicate group, after whitespace normalisation."""
    groups = find_exact_duplicates(
        read_corpus_table(spark, data_dir),
        carry={"text_sha256": F.sha2(normalised_text(), 256)},
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and report each document's text and removed runs."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_removed_lines", "removed_runs", "text"
    )


PLANS = {
    plan.__name__: plan
    for plan in (
        benchmark_contamination,
        bpe_round_trip,
        token_length_profile,
        toxicity_scores,
        license_labels,
        near_duplicate_components,
        token_file_round_trip,
        language_predictions,
        exact_duplicate_groups,
        texts_without_repeated_lines,
    )
}


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold` among `of` deterministic folds; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _list_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
