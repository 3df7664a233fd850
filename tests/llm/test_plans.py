"""Test the corpus plans on fixture data against reference SQL, the tokenizer or held-out labels."""

import re
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from clickweir.llm import plans, sql
from clickweir.llm.__main__ import main
from tests.llm.support import library_ids
from tests.support import (
    assert_no_rows,
    assert_same_rows,
    fixture_data_dir,
    physical_plan,
    value,
)


@pytest.fixture
def run(spark):
    def load_plan_result(plan, scale="sf0.001"):
        connection = duckdb.connect()
        data_dir = fixture_data_dir(scale)
        for table in ("documents", "benchmark", "labels"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        return connection.register("result", plan(spark, str(data_dir)).toArrow())

    return load_plan_result


def texts(db):
    return db.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    ).fetchall()


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (plans.license_labels, sql.LICENSE_LABELS),
        (plans.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
        (plans.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "licenses", "near", "exact"],
)
def test_plan_matches_reference_sql(run, plan, statement):
    assert_same_rows(run(plan), "FROM result", statement)


def test_token_digests_match_library(run):
    db = run(plans.bpe_round_trip)
    encoded = [(doc_id, library_ids(text), text) for doc_id, text in texts(db)]
    actual = db.sql(
        "SELECT doc_id, n_tokens, ids_sha256, decoded_sha256 FROM result ORDER BY 1"
    )
    assert actual.fetchall() == [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    ]
    assert value(db, "SELECT sum(n_reused) FROM result") > 0


def test_length_profile_counts_every_token(run):
    db = run(plans.token_length_profile)
    total_tokens = sum(len(library_ids(text)) for _, text in texts(db))
    aggregates = "sum(n_tokens * n_docs), max(truncated_total), min(total_tokens), max(total_tokens)"
    assert db.sql(f"SELECT {aggregates} FROM result").fetchall() == [
        (total_tokens,) * 4
    ]


def test_token_file_ids_match_library(run):
    db = run(plans.token_file_round_trip)
    expected = []
    offset = 0
    for doc_id, text in texts(db):
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert db.sql("FROM result ORDER BY doc_id").fetchall() == expected


def test_keeps_each_line_once_in_its_first_document(run):
    db = run(plans.texts_without_repeated_lines)
    lines_sql = (
        "(SELECT doc_id, trim(unnest(string_split(text, chr(10)))) AS line FROM {})"
    )
    first_doc_sql = (
        f"SELECT line, min(doc_id) FROM {lines_sql} WHERE line != '' GROUP BY line"
    )
    assert_same_rows(
        db, first_doc_sql.format("result"), first_doc_sql.format("documents")
    )
    assert_no_rows(db, f"{first_doc_sql.format('result')} HAVING count(*) > 1")
    assert_same_rows(db, "SELECT doc_id FROM result", "SELECT doc_id FROM documents")


def assert_fold(db, fold, of):
    actual = db.sql("SELECT doc_id, held_out FROM result ORDER BY doc_id").fetchall()
    assert actual == [
        (doc_id, crc32(str(doc_id).encode()) % of == fold) for doc_id, _ in texts(db)
    ]


def test_toxicity_recall_and_false_positive_rate_on_held_out_fold(run):
    db = run(plans.toxicity_scores, "sf0.1")
    positive_rate_sql = (
        "FROM result JOIN labels USING (doc_id) SELECT avg(predicted) WHERE held_out"
    )
    assert value(db, f"{positive_rate_sql} AND toxic = 1") > 0.85
    assert value(db, f"{positive_rate_sql} AND toxic = 0") < 0.01
    assert_fold(db, 0, of=5)


def test_language_id_accuracy_on_held_out_fold(run):
    db = run(plans.language_predictions, "sf0.01")
    accuracy_sql = (
        "avg((lang_pred = lang)::INT) FROM result JOIN documents USING (doc_id)"
    )
    assert value(db, f"SELECT {accuracy_sql} WHERE held_out") > 0.97
    assert value(db, "SELECT avg(rejected::INT) FROM result WHERE held_out") < 0.03
    assert_fold(db, 1, of=3)


def test_cli_writes_plan_result(spark, output):
    main(
        [
            "exact_duplicate_groups",
            "--data",
            str(fixture_data_dir("sf0.001")),
            "--output",
            output,
        ]
    )
    documents = plans.read_corpus_table(spark, str(fixture_data_dir("sf0.001")))
    assert spark.read.parquet(output).count() == documents.count()


@pytest.mark.parametrize("plan", [plans.benchmark_contamination, plans.license_labels])
def test_scans_avoid_python_operators_and_expensive_joins(spark, plan, monkeypatch):
    physical_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        physical_plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    physical_plans.append(physical_plan(plan(spark, str(fixture_data_dir("sf0.001")))))
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop|SortMerge",
        "".join(physical_plans),
    )
