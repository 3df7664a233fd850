"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the input data folder. Results
are written to Parquet and read back between stages, so losing an executor recomputes at most part
of one stage. Every stage except the last preserves its input columns.

All stages process texts without truncation, return empty output for empty input, and accept
nullable extra columns with any name. Where the smallest id is kept, null ids sort last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.bpe import encode_documents
from clickweir.llm.decontamination import drop_contaminated
from clickweir.llm.line_dedup import remove_repeated_lines
from clickweir.llm.near_dedup import drop_near_duplicates
from clickweir.llm.plans import read_corpus_table
from clickweir.llm.rows import unpack_documents
from clickweir.llm.toxicity import drop_toxic, train_toxicity_model
from clickweir.session import build_session
from clickweir.workspace import job_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `labels` and drop the documents it flags.

    Null and empty texts score the same as a text with no predictive words, and duplicate rows get
    the same result. If there are no toxic labels, all rows are kept.
    """
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    return drop_toxic(docs, train_toxicity_model(docs, labels_df))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    Texts that were already null or blank are kept, as are rows that duplicate another row's id
    and text. If present, `n_chars` is recomputed for modified texts.
    """
    cleaned_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_modified = F.size("removed_runs") > 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_modified, text_length).otherwise(
            F.col("row.n_chars")
        )
    return unpack_documents(
        cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S")), updates
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Uses five-word shingles. Identical rows are reduced to one, but null and blank texts are
    always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`, including all their duplicates.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, the BPE `ids` and `decoded_sha256` for every row.

    The digest is computed from the decoded ids, so the round trip can be verified against the
    original text. Null and empty texts produce no ids and decode to an empty string.
    """
    return encode_documents(docs, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared folder."""
    folder = job_folder(spark, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = (folder / name).path
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
