"""Test that statistics from the token length histogram match those from the raw lengths."""

import pytest

from clickweir.llm.token_counts import (
    compute_length_histogram,
    compute_length_profile,
    compute_length_quantiles,
    compute_truncated_totals,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    library_ids,
    random_text,
    with_clashing_columns,
)
from tests.support import as_multiset

ROWS = [*EDGE_CASE_ROWS, *((n, random_text(n % 60, n % 60 * 5)) for n in range(88))]


@pytest.fixture(scope="module")
def lengths():
    return sorted(len(library_ids(text)) for _, text in ROWS)


@pytest.fixture(scope="module")
def histogram(spark):
    return compute_length_histogram(with_clashing_columns(make_documents(spark, ROWS)))


def cut_at(limit, lengths):
    return sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths)


def test_length_profile_matches_reference(histogram, lengths):
    def build_expected_row(length):
        tail_lengths = [n for n in lengths if n >= length]
        totals = len(tail_lengths), sum(tail_lengths), len(lengths), sum(lengths)
        quantile = sum(n <= length for n in lengths) / len(lengths)
        return (
            length,
            lengths.count(length),
            *totals,
            quantile,
            *cut_at(length, lengths),
        )

    assert as_multiset(compute_length_profile(histogram)) == as_multiset(
        map(build_expected_row, set(lengths))
    )


def test_truncated_totals_support_arbitrary_limits(histogram, lengths):
    limits = {0, 1, 255, 256, lengths[50], 10**7}
    expected = [(limit, sum(lengths), *cut_at(limit, lengths)) for limit in limits]
    assert as_multiset(
        compute_truncated_totals(histogram, [*limits, 1])
    ) == as_multiset(expected)


def test_quantiles_are_exact(histogram, lengths):
    index_by_quantile = {0.0: 0, 0.07: 6, 0.5: 49, 0.555: 55, 1.0: 99}
    result = compute_length_quantiles(histogram, list(index_by_quantile))
    assert dict(result.collect()) == {
        quantile: lengths[index] for quantile, index in index_by_quantile.items()
    }


def test_handles_empty_input(spark):
    histogram = compute_length_histogram(make_documents(spark, []))
    assert (
        compute_length_profile(histogram).isEmpty()
        and compute_length_quantiles(histogram, [0.5]).isEmpty()
    )
    assert as_multiset(compute_truncated_totals(histogram, [8])) == as_multiset(
        [(8, 0, 0, 0)]
    )
