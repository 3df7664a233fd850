"""Test that token IDs and decoded texts match the tokenizers library regardless of chunking."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweir.llm import piece_memory
from clickweir.llm.blocks import flatten_binary_array
from clickweir.llm.bpe import find_chunk_boundaries, decode_documents, encode_documents
from clickweir.llm.tokenizer import Codec, SharedTokenizer
from clickweir.session import overridden
from tests.llm.support import (
    NO_BROADCAST,
    EDGE_CASE_ROWS,
    make_documents,
    library_ids,
    library_tokenizer,
    random_text,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import as_multiset, make_df

# Synthetic fragments that exercise the boundaries of the pre-tokenization rules.
EDGE_CASE_FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\r", "\x1c", "\x85", " ", " ", " ", "　", "\x00"),
    *(
        "'s",
        "'",
        "ll",
        "the",
        "ing",
        "7",
        "...",
        "é",
        "я",
        "ก",
        "語",
        "🙂",
        "<|endoftext|>",
        "<|",
    ),
]


@pytest.fixture(scope="module")
def codec():
    return Codec(tokenizer_file().read_text(encoding="utf-8"), id_limit=50_257)


def collect_encodings(df):
    return as_multiset(
        (row.doc_id, tuple(row.ids), row.decoded) for row in df.collect()
    )


def reference_encodings(rows):
    return as_multiset(
        (doc_id, tuple(library_ids(text)), text or "") for doc_id, text in rows
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_library_and_round_trips(codec, texts):
    ids = codec.unpack(codec.encode(pa.array(texts, pa.string())))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(ids).to_pylist() == texts


def test_piece_cache_handles_slot_collisions(monkeypatch):
    monkeypatch.setattr(piece_memory, "SLOT_BITS", 2)
    small_cache_codec = Codec(
        tokenizer_file().read_text(encoding="utf-8"), id_limit=50_257
    )
    for text in [random_text(n % 3, 20) + " a\x00 a a\x00\x00" for n in range(9)]:
        assert small_cache_codec.unpack(
            small_cache_codec.encode(pa.array([text]))
        ).to_pylist() == [library_ids(text)]


@pytest.mark.parametrize(("chunk_bytes", "choices"), [(32, {}), (100, NO_BROADCAST)])
def test_chunk_boundary_repair_matches_library(spark, chunk_bytes, choices):
    rng = Random(9)
    passages = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=300)) for _ in range(6)] + [
        "a" * 900,
        " " * 900,
    ]
    texts = [random_text(n, n % 7).join(rng.sample(passages, 3)) for n in range(80)]
    rows = list(enumerate(texts + [passages[0]] * 300))
    with overridden(spark, choices):
        result = encode_documents(
            make_documents(spark, rows), chunk_bytes=chunk_bytes, with_decoded=True
        )
        assert collect_encodings(result) == reference_encodings(rows)


def test_reuses_shared_passage_chunks_at_any_offset(spark):
    passage = random_text("shared", 3_000)
    rows = enumerate(
        [
            f"{random_text(1, 11)} {passage}",
            f"é{passage} {random_text(2, 5)}",
            random_text(3, 3_000),
        ]
    )
    *overlapping_rows, unique_row = (
        encode_documents(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (
        all(row.n_reused >= row.n_chunks - 4 > 20 for row in overlapping_rows)
        and unique_row.n_reused == 0
    )


def test_chunk_boundaries_are_independent_of_preceding_text_in_block():
    text = random_text("cut", 500)
    expected = find_chunk_boundaries(*flatten_binary_array(pa.array([text])), 64)
    for preceding_text in (random_text(n, n) for n in range(1, 60)):
        boundaries = find_chunk_boundaries(
            *flatten_binary_array(pa.array([preceding_text, text])), 64
        ) - len(preceding_text)
        assert np.array_equal(boundaries[boundaries >= 0], expected)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    result = encode_documents(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)), with_decoded=True
    )
    assert collect_encodings(result) == reference_encodings(EDGE_CASE_ROWS)


def test_encodes_invalid_utf8_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_encodings(
        encode_documents(docs, with_decoded=True)
    ) == reference_encodings([(1, "a�b")])


def test_decoding_arbitrary_ids_matches_library(spark):
    rng = Random(10)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=n % 9) for n in range(300)
    ]
    ids_df = make_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    )
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert [row.text for row in decode_documents(ids_df).collect()] == [
        *expected,
        "",
        "",
    ]


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert encode_documents(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        SharedTokenizer(spark, str(tokenizer_file("word_bpe_49k.json")))
