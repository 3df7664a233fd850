"""Language identification with a bag-of-subwords model that rejects low-confidence predictions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.blocks import make_text_udf
from clickweir.llm.rows import unpack_documents, sanitized_text
from clickweir.llm.sampling import SampleBound, sample_texts
from clickweir.llm.subword_model import (
    SubwordSettings,
    SubwordModel,
    Subwords,
    fit_model,
    iter_subword_blocks,
    softmax,
)

UNDETERMINED = "und"
TARGET_PRECISION = 0.99
MIN_SCORE = 0.8
TRAINING_SAMPLE = SampleBound(rows=4_000, bytes=8 * 2**20)
SETTINGS = SubwordSettings(
    sizes=range(1, 6), dimensions=16, min_vectors=4_096, padding=40, epochs=3
)

_CALIBRATION_STRIDE = 5
_EXCERPT_WORDS = (1, 2, 4, 8, 16, 32)
_TEMPERATURES = np.geomspace(0.25, 16, 49)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier calibrated with `temperature` scaling and log priors (`log_shares`)."""

    languages: list[str]
    classifier: SubwordModel
    log_shares: np.ndarray
    temperature: float
    min_score: float

    def predict(self, texts: pa.Array) -> pa.Array:
        logits = self.classifier.logits(Subwords(texts, self.classifier.settings))
        probs = softmax(logits / self.temperature + self.log_shares)
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            False
        ) & bool(self.languages)
        label_indices = np.where(
            is_classifiable, probs.argmax(axis=1), len(self.languages)
        )
        score = probs.max(axis=1) * is_classifiable
        return pa.StructArray.from_arrays(
            [
                pa.array([*self.languages, UNDETERMINED]).take(label_indices),
                score,
                score < self.min_score,
            ],
            ["lang_pred", "score", "rejected"],
        )


def train_language_model(
    docs: DataFrame,
    precision: float = TARGET_PRECISION,
    min_score: float = MIN_SCORE,
    sample: SampleBound = TRAINING_SAMPLE,
    settings: SubwordSettings = SETTINGS,
) -> LanguageModel:
    """Fit a model on a `sample` of full texts with a non-null `lang`.

    Every fifth sampled text is held out to calibrate the scores and to find the lowest threshold
    at which accepted documents still reach `precision`. Predictions below that threshold are
    rejected, as are those below `min_score`; without this floor, the many easy texts would mask
    the errors of low-confidence predictions. Each text is augmented with a short excerpt, because
    only short texts are hard to classify. If every language has fewer than five texts, calibration
    is not possible and all predictions are marked as rejected.
    """
    labelled = docs.select(F.col("lang").cast("string").alias("label"), "text")
    strata = sample_texts(labelled, sample)
    training, held_out = [], []
    for texts, _ in strata.values():
        train_texts = [
            text for i, text in enumerate(texts, 1) if i % _CALIBRATION_STRIDE
        ]
        training.append(_with_excerpts(train_texts))
        held_out.append(
            _with_excerpts(texts[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE])
        )
    classifier = fit_model(training or [[]], settings)
    class_counts = np.array([count for _, count in strata.values()] or [1])
    log_priors = np.log(class_counts / class_counts.sum())
    temperature, threshold = _calibrate(classifier, held_out, log_priors, precision)
    return LanguageModel(
        list(strata), classifier, log_priors, temperature, max(threshold, min_score)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, its calibrated probability `score`, and the `rejected` flag.

    Prediction uses only the text, without truncation. `lang_pred` is the most probable trained
    language, even when rejected, with ties broken by name. It is `und`, with score 0 and rejected,
    if the text is null or has no letters, or if the model was trained on no languages. All rows
    and other columns are preserved. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "struct<lang_pred string, score double, rejected boolean>",
    )
    predictions = docs.select(
        F.struct("*").alias("row"), predict_udf(sanitized_text()).alias("answer")
    )
    return unpack_documents(
        predictions,
        {name: predictions.answer[name] for name in ("lang_pred", "score", "rejected")},
    )


def _with_excerpts(texts: Sequence[str]) -> list[str]:
    excerpts = []
    for i, text in enumerate(texts):
        words = text.split()
        size = _EXCERPT_WORDS[i % len(_EXCERPT_WORDS)]
        excerpts.append(" ".join(words[len(words) // 2 :][:size]))
    return [*texts, *excerpts]


def _calibrate(
    classifier: SubwordModel,
    texts_by_label: Sequence[Sequence[str]],
    log_priors: np.ndarray,
    precision: float,
) -> tuple[float, float]:
    """Return the temperature minimising cross-entropy and the lowest score meeting `precision`."""
    texts = [text for label_texts in texts_by_label for text in label_texts]
    if not texts:
        return 1.0, np.inf
    sizes = np.array([len(label_texts) for label_texts in texts_by_label])
    labels = np.repeat(np.arange(len(sizes)), sizes)
    weights = np.exp(log_priors[labels]) / sizes[labels]
    logits = np.vstack(
        list(map(classifier.logits, iter_subword_blocks(texts, classifier.settings)))
    )

    def loss(temperature: float) -> float:
        true_label_probs = softmax(logits / temperature + log_priors)[
            np.arange(len(labels)), labels
        ]
        return -weights @ np.log(true_label_probs + 1e-12)

    temperature = min(_TEMPERATURES, key=loss)
    probs = softmax(logits / temperature + log_priors)
    scores = probs.max(axis=1)
    is_correct = probs.argmax(axis=1) == labels
    # The precision target applies to documents, so exclude the excerpts (each label's second half).
    doc_weights = weights * np.concatenate(
        [np.arange(size) < size / 2 for size in sizes]
    )
    order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(
        (doc_weights * is_correct)[order]
    ) >= precision * np.cumsum(doc_weights[order])
    return float(temperature), float(scores[order][meets_precision].min(initial=np.inf))
