"""Test that progressive refinement finds the same duplicate groups as full-text comparison."""

import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from clickweir.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_candidates,
)
from clickweir.session import overridden
from tests.llm.support import (
    LONG_TEXT,
    NO_BROADCAST,
    EDGE_CASE_ROWS,
    make_documents,
    with_clashing_columns,
)
from tests.support import as_multiset


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from ((doc_id, ids[0], len(ids), n == 0) for n, doc_id in enumerate(ids))


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_groups_match_full_text_comparison_on_skewed_data(spark, settings):
    rng = Random(3)
    fragments = [
        "a",
        "A",
        "é",
        " ",
        "  ",
        "\t",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(1_000)]
    rows = list(zip(rng.sample(range(9_999), 1_500), texts + ["the same"] * 500))
    with overridden(spark, settings):
        result = find_exact_duplicates(make_documents(spark, rows), prefix_chars=2)
        assert as_multiset(result) == as_multiset(reference_exact_dedup(rows))


def test_candidates_require_matching_length_and_prefix(spark):
    rows = [
        (1, "a length of its own"),
        (2, "abcd"),
        (3, "xbcd"),
        (4, "abce"),
        (5, "ab\n\tc"),
    ]
    assert as_multiset(
        find_duplicate_candidates(make_documents(spark, rows), 2)
    ) == as_multiset([(2,), (4,), (5,)])


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT.replace("\n", " \n")),
        (9, LONG_TEXT[:-1] + "!"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    result = find_exact_duplicates(
        docs, carry={"digest": F.col("digest"), "kept": F.col("kept")}
    )
    assert as_multiset(
        result.select("doc_id", "keep_id", "group_size", "kept")
    ) == as_multiset(reference_exact_dedup(rows))
    assert {row.digest for row in result.collect()} == {"own digest"}
    deduplicated = drop_exact_duplicates(docs)
    duplicates = {(2, ""), (None, None), EDGE_CASE_ROWS[-1]}
    assert deduplicated.columns == docs.columns
    assert as_multiset(deduplicated.select("doc_id", "text")) == as_multiset(
        set(rows) - duplicates
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
