"""Tests for token file round trips, document ordering and single-document reads."""

from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clickweir.llm.token_files import MAGIC, TokenFiles, write_token_files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    library_ids,
    random_text,
    with_clashing_columns,
)
from tests.support import as_multiset


@pytest.fixture(scope="module")
def short_rows():
    random = Random(11)
    phrases = [random_text(n, 4) for n in range(40)]
    return [
        (n, " ".join(random.sample(phrases, 5))) for n in random.sample(range(600), 600)
    ]


@pytest.fixture(scope="module")
def files(spark, short_rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with a blank"
    return write_token_files(make_documents(spark, short_rows), str(path), shards=3)


def test_round_trip_preserves_document_order_and_start_offsets(files, short_rows):
    token_ids = [library_ids(text) + [0] for _, text in sorted(short_rows)]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (n, start, len(ids), ids)
        for n, (start, ids) in enumerate(zip(starts, token_ids))
    ]
    assert sorted(map(tuple, files.read().collect())) == expected
    index_rows = files.index().orderBy("shard", "offset").collect()
    assert [row.doc_id for row in index_rows] == list(range(600))
    assert len({row.shard for row in index_rows}) == 3


def test_frames_support_random_access_and_dictionary_compression(files, short_rows):
    ids = np.array(library_ids(dict(short_rows)[321]) + [0], "<u2")
    entry = files.index().filter("doc_id = 321").first()
    shard_bytes = Path(files.folder.path, "shards", entry.shard).read_bytes()
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(files.dictionary)
    )
    assert (
        decompressor.decompress(shard_bytes[entry.offset :][: entry.size])
        == ids.tobytes()
    )
    assert entry.size < len(zstandard.compress(ids.tobytes())) / 2
    subset = (
        files.read(F.col("doc_id").isin(5, 321, 323), as_bytes=True)
        .orderBy("doc_id")
        .collect()
    )
    assert len(subset) == 3 and subset[1].ids == ids.astype("<u4").tobytes()


def test_handles_edge_case_rows_and_column_name_collisions(spark, output):
    files = write_token_files(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)),
        output,
        end_id=50_256,
    )
    # Simulate an orphaned shard left by a lost task.
    Path(output, "shards", "00000000-lost.bin").write_bytes(MAGIC)
    actual = files.read().orderBy("start").collect()
    expected = [
        (doc_id, (*library_ids(text), 50_256)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert as_multiset((row.doc_id, tuple(row.ids)) for row in actual) == as_multiset(
        expected
    )
    assert [row.doc_id for row in actual] == [
        -6,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        7,
        2**62,
        None,
        None,
    ]
    assert [row.start for row in actual[1:]] == list(
        accumulate(row.n_tokens for row in actual)
    )[:-1]


def test_read_fails_on_dictionary_mismatch(spark, output):
    files = write_token_files(make_documents(spark, [(1, "some text")]), output)
    files.dictionary += b"changed"
    with pytest.raises(PythonException, match="not written with this dictionary"):
        files.read().collect()


def test_write_accepts_empty_input_and_rejects_existing_directory(spark, output):
    write_token_files(make_documents(spark, []), output)
    assert TokenFiles(spark, output).read().isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, []), output)
