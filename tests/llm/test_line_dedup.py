"""Test the suffix array, LCP array and line deduplication against brute-force references."""

from itertools import pairwise
from os.path import commonprefix
from random import Random

import pytest

from clickweir.llm.line_dedup import remove_repeated_lines
from clickweir.llm.suffix_array import build_lcp_array, find_longest_earlier_matches
from clickweir.session import overridden
from clickweir.workspace import materialize
from tests.llm.support import (
    LONG_TEXT,
    NO_BROADCAST,
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    make_documents,
    with_clashing_columns,
)
from tests.support import as_multiset, make_df


@pytest.fixture(scope="module")
def sequences():
    rng = Random(7)
    random_sequences = [
        rng.choices([0, 0, 1, 2], k=rng.randint(1, 14)) for _ in range(50)
    ]
    return list(
        enumerate([*random_sequences, *random_sequences[:5], [0] * 16, [1, 2] * 7, [9]])
    )


def materialize_sequences(spark, sequences):
    return materialize(make_df(spark, sequences, "seq long, symbols array<long>"))


def suffixes(sequences):
    return [
        (symbols[pos:], seq, pos)
        for seq, symbols in sequences
        for pos in range(len(symbols))
    ]


def earlier_matches(sequences):
    all_suffixes = suffixes(sequences)
    for n, (suffix, seq, pos) in enumerate(all_suffixes):
        lcp_lengths = [
            len(commonprefix([suffix, earlier_suffix]))
            for earlier_suffix, _, _ in all_suffixes[:n]
        ]
        if any(lcp_lengths):
            yield seq, pos, max(lcp_lengths)


def test_suffix_order_and_lcp_match_naive_sort(spark, sequences):
    expected = [
        (seq, pos, len(commonprefix([suffix, next_suffix])))
        for (suffix, seq, pos), (next_suffix, *_) in pairwise(
            [*sorted(suffixes(sequences)), [[]]]
        )
    ]
    result = build_lcp_array(
        materialize_sequences(spark, sequences), block_bits=3
    ).orderBy("place")
    assert list(map(tuple, result.select("seq", "pos", "lcp").collect())) == expected


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_finds_matches_across_blocks_of_any_size(spark, sequences, block_bits):
    result = find_longest_earlier_matches(
        materialize_sequences(spark, sequences), block_bits
    )
    assert as_multiset(result) == as_multiset(earlier_matches(sequences))


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_removes_only_duplicate_runs_meeting_min_length(spark, settings):
    rng = Random(8)
    line_pool = ["a", "bb", " bb\r", "cccc", "d" * 9, "", " "]
    doc_lines = [
        [
            rng.choice([*line_pool, f"own {rng.random()}"])
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(90)
    ] + [["d" * 9]] * 150
    line_numbers = [
        [n for n, line in enumerate(lines) if line.strip()] for lines in doc_lines
    ]
    nonblank_lines = [
        [line.strip() for line in lines if line.strip()] for lines in doc_lines
    ]
    removed_lines = {
        (doc_id, line_no)
        for doc_id, pos, match_len in earlier_matches(enumerate(nonblank_lines))
        if len("".join(nonblank_lines[doc_id][pos : pos + match_len])) >= 7
        for line_no in range(
            line_numbers[doc_id][pos], line_numbers[doc_id][pos + match_len - 1] + 1
        )
    }
    remaining_lines = [
        [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in removed_lines
        ]
        for doc_id, lines in enumerate(doc_lines)
    ]
    docs = make_documents(
        spark,
        [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(doc_lines)][::-1],
    )
    with overridden(spark, settings):
        result = remove_repeated_lines(docs, 7).select(
            "doc_id", "text", "n_removed_lines"
        )
        assert as_multiset(result) == as_multiset(
            (n, "\n".join(lines), len(doc_lines[n]) - len(lines))
            for n, lines in enumerate(remaining_lines)
        )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_keeps_short_header_and_footer_only_in_first_document(spark, settings):
    # These pages are synthetic.
    rows = [(n, f"Advertisement\nStory {n}\nRead more") for n in range(60)]
    with overridden(spark, settings):
        result = remove_repeated_lines(make_documents(spark, rows[::-1]))
        assert as_multiset(
            result.select("doc_id", "text", "n_removed_lines")
        ) == as_multiset([(*rows[0], 0), *((n, f"Story {n}", 2) for n in range(1, 60))])


def test_removes_single_character_duplicate_lines(spark):
    result = remove_repeated_lines(
        make_documents(spark, [(1, "a\nb\n\nc\nb"), (2, "d\n\n a\ne")])
    )
    assert as_multiset(result.select("doc_id", "text")) == as_multiset(
        [(1, "a\nb\n\nc"), (2, "d\n\ne")]
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    duplicate_passage = "\n".join(LONG_TEXT.split("\n")[-6:])
    rows = [
        *EDGE_CASE_ROWS,
        (None, f"Before\n{duplicate_passage}\nAfter"),
        (9, EDGE_CASE_ROWS[5][1]),
    ]
    result = remove_repeated_lines(with_clashing_columns(make_documents(spark, rows)))
    assert as_multiset(result.select("doc_id", "text")) == as_multiset(
        [*EDGE_CASE_ROWS, (None, "Before\nAfter"), (9, "")]
    )
    removed_runs = result.selectExpr("doc_id", "n_lines", "inline(removed_runs)")
    assert as_multiset(removed_runs) == as_multiset([(None, 8, 1, 7), (9, 1, 0, 1)])
    assert_keeps_other_columns(result)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()
