"""Test benchmark n-gram matching against a brute-force search."""

from random import Random

import pytest

from clickweir.llm.decontamination import drop_contaminated, find_contamination
from clickweir.session import overridden
from tests.llm.support import (
    LONG_TEXT,
    NO_BROADCAST,
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    make_documents,
    scan_words,
    with_clashing_columns,
)
from tests.support import as_multiset, make_df


def items(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def reference_contamination(text, benchmark, window_words):
    words = scan_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = scan_words(item_text)
        size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size])
            for n in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        bool(hit_positions),
    )


def collect_contamination(df):
    rows = df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated").collect()
    return as_multiset((row[0], row[1], row[2], tuple(row[3]), row[4]) for row in rows)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_contamination_matches_brute_force_search(spark, settings):
    rng = Random(1)

    def make_text(word_limit):
        words = rng.choices(["a", "B", "é", "É"], k=rng.randrange(word_limit))
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    benchmark = [(n, make_text(9)) for n in range(4)] + [
        (n, "a " + make_text(12) + "é b") for n in range(9)
    ]
    rows = [(n, make_text(25)) for n in range(200)]
    with overridden(spark, settings):
        result = find_contamination(
            make_documents(spark, rows), items(spark, benchmark), window_words=4
        )
        assert collect_contamination(result) == as_multiset(
            (n, *reference_contamination(text, benchmark, 4)) for n, text in rows
        )


def test_merges_spans_and_removes_them_from_text(spark):
    benchmark_df = items(spark, [(1, "one two three four"), (2, "End")])
    docs = make_documents(
        spark, [(1, " (Keep: ONE two,\nthree four! Keep too. end"), (2, "one two")]
    )
    contaminated, clean = (
        find_contamination(docs, benchmark_df, window_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, contaminated.spans)) == [(1, 5), (7, 8)]
    assert (contaminated.clean_text, clean.clean_text, clean.spans) == (
        " (Keep: Keep too. ",
        "one two",
        [],
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    benchmark = [
        (1, LONG_TEXT[-140:]),
        (None, "with two"),
        (3, None),
        (4, "!"),
        (5, "same row"),
    ]
    benchmark += benchmark
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    benchmark_df = with_clashing_columns(items(spark, benchmark))
    expected = [
        (n, *reference_contamination(text, benchmark, 10)) for n, text in EDGE_CASE_ROWS
    ]
    result = find_contamination(docs, benchmark_df)
    assert collect_contamination(result) == as_multiset(expected)
    assert_keeps_other_columns(result, replaced=["n_words", "n_hit", "spans"])
    decontaminated = drop_contaminated(docs, benchmark_df)
    clean_rows = [
        row
        for row, expected_row in zip(EDGE_CASE_ROWS, expected)
        if not expected_row[-1]
    ]
    assert decontaminated.columns == docs.columns and as_multiset(
        decontaminated.select("doc_id", "text")
    ) == as_multiset(clean_rows)


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_documents(spark, []), items(spark, [(1, "a")])
    ).isEmpty()
    result = find_contamination(make_documents(spark, [(1, "a b")]), items(spark, []))
    assert collect_contamination(result) == as_multiset([(1, 2, 0, (), False)])
