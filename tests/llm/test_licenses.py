"""Test that the filtered join finds the same license matches as a brute-force block comparison."""

from random import Random

import pytest

from clickweir.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from clickweir.llm.licenses import MIN_BLOCK_STEP, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    scan_words,
    with_clashing_columns,
)
from tests.support import as_multiset


@pytest.mark.parametrize("containment", [0.5, 0.7, 1.0])
def test_filtered_join_matches_brute_force_search(spark, containment):
    rng = Random(2)
    vocabulary = [f"w{n}" for n in range(150)]
    weights = [1 / (n + 3) for n in range(150)]
    templates = [
        LicenseTemplate(f"t{size}", " ".join(rng.choices(vocabulary, weights, k=size)))
        for size in range(1, 21)
    ]
    rows = [(n, " ".join(rng.choices(vocabulary, weights, k=n * 3))) for n in range(60)]
    expected, step = [], MIN_BLOCK_STEP
    for doc_id, text in rows:
        words = text.split()
        for start in range(0, max(len(words) - step, 1), step):
            for label, template_text, _ in templates:
                tokens = set(template_text.split())
                score = len(tokens & set(words[start : start + 2 * step])) / len(tokens)
                expected += [(doc_id, start, label, score)] * (score >= containment)
    result = scan_licenses(make_documents(spark, rows), templates, containment)
    assert expected and as_multiset(
        result.selectExpr("doc_id", "inline(matches)")
    ) == as_multiset(expected)


def test_reports_verbatim_phrase_once_across_block_boundaries(spark):
    rows = [
        (n, f"{random_text(n, n)} Under the\nMIT-license. {random_text(-n, n % 40)}")
        for n in range(140)
    ]
    result = scan_licenses(make_documents(spark, rows)).selectExpr(
        "doc_id", "inline(places)"
    )
    assert as_multiset(result) == as_multiset((n, n, "mit") for n, _ in rows)


def test_reports_every_occurrence_of_repeated_notice(spark):
    [row] = scan_licenses(make_documents(spark, [(1, "cc by nc " * 50_000)])).collect()
    assert [occurrence.start for occurrence in row.places] == list(range(0, 150_000, 3))


def test_matches_reworded_notice_but_not_scrambled_verbatim_phrase(spark):
    notice = next(
        template.wording for template in LICENSE_TEMPLATES if template.label == "bsd"
    )
    rows = [
        (1, notice.replace("permitted", "allowed")),
        (2, "license the MIT under, nc by cc"),
    ]
    reworded, scrambled = (
        scan_licenses(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (
        reworded.labels == ["bsd"]
        and 0.85 < reworded.score < 1
        and reworded.places == []
    )
    assert (scrambled.labels, scrambled.score) == ([], 0)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    licensed_rows = [(None, "cc by nc CC BY NC")] * 2 + [
        (5, f"{LONG_TEXT} Apache License, Version 2")
    ]
    result = scan_licenses(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS + licensed_rows))
    )
    expected = [(n, len(scan_words(text)), 0, 0.0) for n, text in EDGE_CASE_ROWS]
    expected += [(None, 6, 2, 1.0)] * 2 + [(5, 120_004, 1, 1.0)]
    assert as_multiset(
        result.selectExpr("doc_id", "n_words", "size(places)", "score")
    ) == as_multiset(expected)


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(make_documents(spark, []), [LicenseTemplate("none", "!")])
