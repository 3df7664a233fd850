"""Line-level deduplication, using a suffix array to find runs of lines seen earlier in the corpus.

Every line that occurs more than once is assigned an id. A unique line cannot be part of a repeat,
so it only terminates a sequence of ids, and the suffix array covers just the repeated lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.llm.rows import (
    document_key,
    with_ordered_ids,
    unpack_documents,
    sanitized_text,
    join_findings,
)
from clickweir.llm.suffix_array import find_longest_earlier_matches
from clickweir.llm.words import filter_outside_spans
from clickweir.operators.lookup import join_lookup
from clickweir.workspace import materialize

_TRIM_CHARS = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, min_run_chars: int = 0) -> DataFrame:
    """Remove from `text` every run of lines that also occurs earlier in the corpus.

    Earlier means a smaller `doc_id` or a preceding position in the same document, so the first
    occurrence of every line is kept. All later ones are removed, except runs whose lines total
    fewer than `min_run_chars` characters. Lines are compared after trimming ASCII whitespace.
    Blank lines are ignored when matching and are removed only inside a removed run.

    Adds or replaces `n_lines`, `n_removed_lines`, and `removed_runs`: the maximal repeated runs as
    zero-based `start` and exclusive `end` line numbers, which may overlap. Null and empty texts
    have no lines and are unchanged. All rows are returned, even if their text becomes empty. Null
    ids sort last, and different texts with the same id are ordered by hash. Rows with the same id
    and text are treated as one document and get the same result. Other columns are preserved.
    Empty input produces empty output.
    """
    runs = (
        find_repeated_runs(docs, min_run_chars)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )
    text = F.col("row.text").cast("string")
    lines = F.split(text, "\n")
    n_lines = F.when(text != "", F.size(lines)).otherwise(0).cast("long")
    joined = join_findings(docs, materialize(runs)).withColumn(
        "rest",
        F.when(F.col("runs").isNotNull(), filter_outside_spans(lines, F.col("runs"))),
    )
    return unpack_documents(
        joined,
        {
            "text": F.coalesce(F.array_join("rest", "\n"), text),
            "n_lines": n_lines,
            "n_removed_lines": F.coalesce(n_lines - F.array_size("rest"), F.lit(0)),
            "removed_runs": F.coalesce("runs", F.array()),
        },
    )


def find_repeated_runs(docs: DataFrame, min_run_chars: int = 0) -> DataFrame:
    """Return later occurrences of maximal repeated runs as document `key`, `start` and `end` line."""
    sequences = _build_line_sequences(docs)
    prev_match_length = F.lag("match", default=0).over(
        Window.partitionBy("seq").orderBy("pos")
    )
    first_line = F.get("lines", F.col("pos"))
    last_line = F.get("lines", F.col("pos") + F.col("match") - 1)
    return (
        find_longest_earlier_matches(sequences)
        .withColumn("maximal", F.col("match") >= prev_match_length)
        .filter("maximal")
        .join(sequences.hint("merge"), "seq")
        .filter(
            last_line["chars_so_far"] - first_line["chars_so_far"] + first_line["chars"]
            >= min_run_chars
        )
        .select(
            "key",
            first_line["line_no"].alias("start"),
            (last_line["line_no"] + 1).alias("end"),
        )
    )


def _build_line_sequences(docs: DataFrame) -> DataFrame:
    """Group consecutive repeated lines into `symbols` and `lines`, with `seq` in corpus order."""
    numbered_lines = F.transform(
        F.split(sanitized_text(), "\n"),
        lambda line, i: F.struct(
            i.alias("line_no"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("text")
        ),
    )
    non_blank_lines = F.filter(numbered_lines, lambda line: line["text"] != "")
    lines = materialize(
        docs.select(document_key(), "text")
        .select("key", F.posexplode(non_blank_lines).alias("pos", "line"))
        .select(
            "key",
            "pos",
            "line.line_no",
            F.length("line.text").alias("chars"),
            F.unhex(F.md5("line.text")).alias("digest"),
        )
    )
    duplicate_digests = (
        lines.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    doc_window = Window.partitionBy("key").orderBy("pos")
    sequences = (
        join_lookup(
            lines, with_ordered_ids(duplicate_digests, "symbol"), ["digest"], "inner"
        )
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("pos", "line_no", "chars", "symbol")).alias("lines")
        )
        .select("key", F.inline("lines"))
        .withColumn("stretch", F.col("pos") - F.row_number().over(doc_window))
        .withColumn("chars_so_far", F.sum("chars").over(doc_window))
        .groupBy("key", "stretch")
        .agg(
            F.collect_list(
                F.struct("line_no", "symbol", "chars", "chars_so_far")
            ).alias("lines")
        )
        .withColumn("lines", F.sort_array("lines"))
        .withColumn("symbols", F.col("lines.symbol"))
    )
    return with_ordered_ids(
        sequences, "seq", [F.asc_nulls_last("key.doc_id"), "key.text_hash", "stretch"]
    )
