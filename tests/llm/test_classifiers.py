"""Test toxicity and language ID on small corpora. All texts, including insults, are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickweir.llm.language_id import train_language_model, with_language
from clickweir.llm.sampling import SampleBound, sample_texts
from clickweir.llm.subword_model import SubwordSettings, Subwords, fit_model
from clickweir.llm.toxicity import drop_toxic, train_toxicity_model, with_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import as_multiset, make_df

INSULTS = ["blockhead", "nincompoop", "scoundrel"]
SYLLABLES = {
    "aa": "ka lo mi ta ne su",
    "bb": "sch ung ei ver ach ne",
    "cc": "é ou ai eux ment ta",
}


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


def make_language_text(lang, seed, num_words):
    rng = Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (n, f"{random_text(n, 30)} {INSULTS[n % 3] if n % 4 == 0 else ''}")
        for n in range(100, 500)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n, _ in rows]
    edge_case_labels = [
        (100, 0),
        (100, 1),
        (101, None),
        (None, 1),
        (1, 0),
        (4, 0),
        (999, 1),
    ]
    docs = with_clashing_columns(make_documents(spark, rows + EDGE_CASE_ROWS))
    return train_toxicity_model(
        docs, with_clashing_columns(labels(spark, label_rows + edge_case_labels))
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (make_language_text(lang, n, 40), lang)
        for lang in SYLLABLES
        for n in range(150)
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        (make_language_text("aa", "unlabelled", 9), None),
    ]
    return train_language_model(
        with_clashing_columns(make_df(spark, rows, "text string, lang string"))
    )


def test_toxicity_generalizes_to_unseen_misspellings(spark, toxicity):
    toxic_words = [*INSULTS, "BLOCKHEADS!", "nincompooop", "scoundrell"]
    rows = [
        (n, f"{random_text(-n, 25)} {word}")
        for n, word in enumerate(toxic_words + ["friend"] * 50)
    ]
    flagged = with_toxicity(make_documents(spark, rows), toxicity).filter(
        "predicted = 1"
    )
    assert sorted(row.doc_id for row in flagged.collect()) == list(
        range(len(toxic_words))
    )


def test_detects_toxicity_at_end_of_long_text(spark, toxicity):
    rows = [
        (1, random_text(1, 30_000)),
        (2, random_text(1, 30_000) + " scoundrel" * 1_000),
    ]
    assert [
        row.doc_id
        for row in drop_toxic(make_documents(spark, rows), toxicity).collect()
    ] == [1]


def test_toxicity_handles_edge_case_rows_and_clashing_columns(spark, toxicity):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    scored = with_toxicity(docs, toxicity)
    assert as_multiset(
        scored.filter("score BETWEEN 0 AND 0.5").select("doc_id", "text")
    ) == as_multiset(EDGE_CASE_ROWS)
    assert_keeps_other_columns(scored, replaced=["score", "predicted"])
    assert_keeps_other_columns(drop_toxic(docs, toxicity))


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity_model(make_documents(spark, []), labels(spark, []))
    assert with_toxicity(make_documents(spark, []), model).isEmpty()
    assert as_multiset(
        with_toxicity(make_documents(spark, [(1, "a")]), model)
    ) == as_multiset([(1, "a", 0.0, 0)])


def test_language_id_has_high_precision_and_rejects_low_confidence(spark, languages):
    rows = [
        (make_language_text(lang, -n, 1 + n % 9), lang)
        for lang in SYLLABLES
        for n in range(1, 300)
    ]
    low_confidence_rows = [("ne", "?"), ("ta", "?"), ("совсем другой язык", "?")]
    result = with_language(
        make_df(spark, rows + low_confidence_rows, "text string, lang string"),
        languages,
    )
    accepted = [row for row in result.collect() if not row.rejected]
    assert len(accepted) > 0.9 * len(rows)
    assert np.mean([row.lang_pred == row.lang for row in accepted]) >= 0.98
    unseen_lang_row = result.filter(F.col("text") == low_confidence_rows[-1][0]).first()
    assert unseen_lang_row.rejected and unseen_lang_row.lang_pred in SYLLABLES


def test_language_id_handles_edge_case_rows_and_clashing_columns(spark, languages):
    result = with_language(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)), languages
    )
    undetermined = result.filter("lang_pred = 'und'").select(
        "doc_id", "score", "rejected"
    )
    assert as_multiset(undetermined) == as_multiset(
        (doc_id, 0.0, True) for doc_id in (1, 2, 3, None, 7)
    )
    assert result.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert_keeps_other_columns(result, replaced=["score"])


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_df = make_df(spark, [], "text string, lang string")
    model = train_language_model(empty_df)
    assert with_language(empty_df, model).isEmpty()
    assert with_language(make_documents(spark, [(1, "a")]), model).first() == (
        1,
        "a",
        "und",
        0,
        True,
    )


def test_sampling_respects_bounds_regardless_of_partitioning(spark):
    rows = [(n % 2, random_text(n, 1 + n % 2 * 20)) for n in range(900)] + [
        (0, "copied")
    ] * 450
    labelled = make_df(spark, [*rows, (None, "unlabelled")], "label int, text string")
    bound = SampleBound(rows=100, bytes=4_000)
    sample = sample_texts(labelled, bound)
    assert sample == sample_texts(labelled.repartition(3), bound)
    assert [(len(set(texts)), row_count) for texts, row_count in sample.values()] == [
        (50, 900),
        (13, 450),
    ]


def test_blockwise_logits_match_mean_embedding_logits():
    settings = SubwordSettings(sizes=range(1, 4), min_steps=200)
    model = fit_model(
        [[make_language_text(lang, n, 9) for n in range(9)] for lang in SYLLABLES],
        settings,
    )
    subwords = Subwords(
        pa.array(["ab", "", "Ka, ka-LO!", random_text(0, 20_000), " ! "]), settings
    )
    # The n-grams of the first text: a, b; _a, ab, b_; _ab, ab_.
    assert subwords.totals(model.rows, model.vectors)[0][[0, 1, 4]].tolist() == [
        7,
        0,
        0,
    ]
    mean_embeddings = [
        counts @ model.vectors[model.rows[buckets]] / (counts.sum() + settings.padding)
        for buckets, counts in subwords.bags()
    ]
    assert np.allclose(
        model.logits(subwords), mean_embeddings @ model.weights + model.bias, atol=1e-4
    )
