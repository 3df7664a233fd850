"""Test each corpus pipeline stage with injected test cases. All texts are synthetic."""

from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickweir.workspace import shared_folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    library_ids,
    random_text,
    with_clashing_columns,
)
from tests.support import as_multiset, make_df

PASSAGE = random_text("passage", 60)
QUESTION = random_text("question", 20)
CLEAN = [(n, random_text(n, 30)) for n in range(100, 300)]
TOXIC = [(n, f"{random_text(n, 30)} you nincompoop") for n in range(300, 360)]
PLANTED = [
    (10, f"{random_text(10, 200)}\n{PASSAGE}"),
    (11, f"{PASSAGE}\n{random_text(11, 50)}"),
    (12, random_text(12, 200)),
    (13, random_text(12, 200)),
    (14, random_text(12, 200) + " again"),
    (15, f"{random_text(15, 90)} {QUESTION.upper()}"),
]


def write_tables(spark, data_dir, rows):
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "n_chars", F.length("text")
    )
    label_rows = [(n, int(n >= 300)) for n, _ in CLEAN + TOXIC if n % 5 and rows]
    tables = {
        "documents": docs,
        "labels": make_df(spark, label_rows, "doc_id long, toxic int"),
        "benchmark": make_df(
            spark, [(1, QUESTION)] if rows else [], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return docs


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline and return its input and each stage's output, keyed by name."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = write_tables(spark, data_dir, CLEAN + TOXIC + PLANTED + EDGE_CASE_ROWS)
    run_name = (
        Path(corpus_pipeline.run(spark, str(data_dir)).inputFiles()[0]).parents[1].name
    )
    run_dir = shared_folder(spark) / run_name
    stage_outputs = {
        name: spark.read.parquet((run_dir / name).path)
        for name, _ in corpus_pipeline.STAGES
    }
    return {"input": docs, **stage_outputs}


def diff_stage_outputs(outputs, previous_stage, stage):
    old_rows, new_rows = (
        as_multiset(outputs[name].select("doc_id", "text"))
        for name in (previous_stage, stage)
    )
    assert outputs[stage].dtypes == outputs["input"].dtypes
    assert (
        outputs[stage].filter(~F.length("text").eqNullSafe(F.col("n_chars"))).isEmpty()
    )
    return old_rows - new_rows, new_rows - old_rows


def test_drops_toxic_documents_including_unlabelled(outputs):
    assert diff_stage_outputs(outputs, "input", "toxicity") == (
        as_multiset(TOXIC),
        as_multiset([]),
    )


def test_removes_duplicate_lines_and_drops_emptied_documents(outputs):
    removed = as_multiset([PLANTED[1], PLANTED[3]])
    updated = as_multiset([(11, random_text(11, 50))])
    assert diff_stage_outputs(outputs, "toxicity", "line_dedup") == (removed, updated)


def test_removes_duplicate_short_footers(spark, tmp_path):
    rows = [(1, "First\nRead more"), (2, "Second\nRead more"), (3, "Read more")]
    result = corpus_pipeline.deduplicate_lines(
        spark, make_documents(spark, rows), str(tmp_path)
    )
    assert as_multiset(result) == as_multiset([rows[0], (2, "Second")])


def test_keeps_one_row_per_group_of_near_or_exact_duplicates(outputs):
    assert diff_stage_outputs(outputs, "line_dedup", "near_dedup") == (
        as_multiset([PLANTED[4], EDGE_CASE_ROWS[5]]),
        as_multiset([]),
    )


def test_drops_contaminated_documents(outputs):
    assert diff_stage_outputs(outputs, "near_dedup", "decontamination") == (
        as_multiset([PLANTED[5]]),
        as_multiset([]),
    )


def test_encodes_all_remaining_documents(outputs):
    expected = [
        (row.doc_id, library_ids(row.text))
        for row in outputs["decontamination"].collect()
    ]
    actual = [(row.doc_id, row.n_tokens, *row.ids) for row in outputs["bpe"].collect()]
    assert as_multiset(actual) == as_multiset(
        (doc_id, len(ids), *ids) for doc_id, ids in expected
    )


def test_token_ids_decode_to_remaining_texts(outputs):
    remaining_rows = outputs["decontamination"].collect()
    assert as_multiset(
        outputs["bpe"].select("doc_id", "decoded_sha256")
    ) == as_multiset(
        (row.doc_id, sha256((row.text or "").encode()).hexdigest())
        for row in remaining_rows
    )


def test_handles_empty_inputs(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "n_tokens",
        "ids",
        "decoded_sha256",
    ]
