"""A linear softmax text classifier over mean-pooled, hashed character n-gram embeddings.

The embeddings and output layer are trained jointly with SGD on a bounded sample. Out-of-vocabulary
words, such as misspellings, still share most of their n-grams with words seen in training.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweir.llm.blocks import (
    sizes_to_offsets,
    flatten_binary_array,
    release_memory,
    slices_by_size,
)

MAX_BUCKET_BITS = 22
MAX_VECTOR_VALUES = 2**22

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHAR_BATCH_SIZE = 2**16

NgramBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters.

    `MAX_BUCKET_BITS` and `MAX_VECTOR_VALUES` limit the model size to about 32 MiB.

    N-grams of `sizes` characters, including word boundaries, are hashed into 2**`bucket_bits`
    buckets. A bucket gets a nonzero embedding only if it is over `enrichment` times as frequent in
    one label as in the others, with a G statistic of at least `evidence`; other buckets would only
    fit noise. The embedding count is clamped between `min_vectors` and `max_vectors`. The mean
    includes `padding` extra zero vectors so that one word cannot dominate a very short text.
    """

    sizes: range
    dimensions: int = 8
    bucket_bits: int = 21
    enrichment: float = 2.0
    evidence: float = 12.0
    min_vectors: int = 256
    max_vectors: int = 2**16
    padding: int = 1
    epochs: int = 5
    min_steps: int = 4_000
    learning_rate: float = 0.1
    seed: int = 0

    def __post_init__(self):
        too_many_values = self.max_vectors * self.dimensions > MAX_VECTOR_VALUES
        if self.bucket_bits > MAX_BUCKET_BITS or too_many_values:
            raise ValueError("this model would be too large to broadcast")


class Subwords:
    """Hashed n-gram features for a block of texts, computed once per distinct token."""

    def __init__(self, texts: pa.Array, settings: SubwordSettings):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten().dictionary_encode()
        self._tokens = tokens.indices.to_numpy()
        self._text_edges = sizes_to_offsets(token_lists.value_lengths().to_numpy())

        vocabulary = pc.utf8_lower(tokens.dictionary.cast(pa.string()))
        padded_tokens = pc.binary_join_element_wise(
            "", pc.replace_substring_regex(vocabulary, _NON_WORD_PATTERN, " "), "", " "
        )
        self._token_edges = sizes_to_offsets(pc.utf8_length(padded_tokens).to_numpy())
        utf32_bytes = (
            flatten_binary_array(padded_tokens)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le")
        )
        self._signs = np.frombuffer(utf32_bytes, "<u4")
        self._settings = settings

    def totals(
        self, bucket_to_row: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram count and the sum of n-gram embeddings for each text."""
        token_totals = np.zeros((1 + vectors.shape[1], len(self._token_edges) - 1))
        for start in range(0, len(self._signs), _CHAR_BATCH_SIZE):
            end = min(start + _CHAR_BATCH_SIZE, len(self._signs))
            code_points = self._signs[start : end + max(self._settings.sizes)]
            buckets = _hash_ngrams(code_points, self._settings)[:, : end - start]
            row_indices = bucket_to_row.take(buckets).astype(np.intp)
            first, last = np.searchsorted(self._token_edges, [start + 1, end]) - [1, 0]
            offsets = np.clip(self._token_edges[first : last + 1], start, end) - start
            features = chain(
                [buckets > 0], (column.take(row_indices) for column in vectors.T)
            )
            for sums, values in zip(token_totals, features):
                sums[first:last] += _sum_segments(
                    values.sum(axis=0, dtype=np.float32), offsets
                )
        counts, *sums = (
            _sum_segments(values.take(self._tokens), self._text_edges)
            for values in token_totals
        )
        return counts, np.column_stack(sums)

    def bags(self, repeats: bool = True) -> Iterator[NgramBag]:
        """Yield each text's buckets and counts, deduplicating its tokens if `repeats` is false."""
        all_buckets = _hash_ngrams(self._signs, self._settings)
        for tokens in np.split(self._tokens, self._text_edges[1:-1]):
            tokens = tokens if repeats else np.unique(tokens)
            starts = self._token_edges[tokens]
            sizes = self._token_edges[tokens + 1] - starts
            char_indices = np.repeat(
                starts - sizes_to_offsets(sizes)[:-1], sizes
            ) + np.arange(sizes.sum())
            buckets = all_buckets[:, char_indices]
            yield np.unique(buckets[buckets > 0], return_counts=True)


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier. `rows` maps buckets to rows of `vectors`; row 0 is the zero vector."""

    settings: SubwordSettings
    rows: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, subwords: Subwords) -> np.ndarray:
        """Return logits with one row per text and one column per label."""
        vectors, weights = self.vectors, self.weights
        if weights.shape[1] < weights.shape[0]:
            # The model is linear, so with few labels it is cheaper to project before averaging.
            vectors = vectors @ weights
            weights = np.eye(weights.shape[1])
        counts, sums = subwords.totals(self.rows, vectors)
        return sums / (counts + self.settings.padding)[:, None] @ weights + self.bias


def fit_model(
    texts_by_label: Sequence[Sequence[str]], settings: SubwordSettings
) -> SubwordModel:
    """Train a classifier on texts from one or more labels, sampling labels uniformly."""
    bucket_to_row = _select_informative_buckets(texts_by_label, settings)
    release_memory()
    examples = [
        [
            _to_training_example(bag, bucket_to_row, settings)
            for bag in _iter_ngram_bags(texts, settings)
        ]
        for texts in texts_by_label
    ]
    return SubwordModel(
        settings,
        bucket_to_row,
        *_train_adagrad(examples, int(bucket_to_row.max()) + 1, settings),
    )


def iter_subword_blocks(
    texts: Sequence[str], settings: SubwordSettings
) -> Iterator[Subwords]:
    for block_slice in slices_by_size(list(map(len, texts))):
        yield Subwords(pa.array(texts[block_slice], pa.string()), settings)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1], dtype=np.float64)
    return np.where(np.diff(offsets) > 0, sums, 0)


def _hash_ngrams(code_points: np.ndarray, settings: SubwordSettings) -> np.ndarray:
    """Return the bucket for each n-gram size and start position, or 0 if it crosses a word boundary."""
    n_chars = len(code_points)
    max_size = max(settings.sizes)
    code_points = np.append(code_points, np.full(max_size, ord(" "), np.uint32))
    in_word = code_points != ord(" ")
    hashes = np.zeros(n_chars, np.uint32)
    is_valid = in_word[:n_chars]
    buckets = []
    for size in range(1, max_size + 1):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[size - 1 : size - 1 + n_chars]
        ) * _HASH_MULTIPLIER
        if size == 2:
            is_valid = is_valid | in_word[1 : 1 + n_chars]
        elif size > 2:
            is_valid = is_valid & in_word[size - 2 : size - 2 + n_chars]
        if size in settings.sizes:
            buckets.append((hashes >> (32 - settings.bucket_bits)) * is_valid)
    return np.stack(buckets)


def _iter_ngram_bags(
    texts: Sequence[str], settings: SubwordSettings, repeats: bool = True
) -> Iterator[NgramBag]:
    return (
        bag
        for subwords in iter_subword_blocks(texts, settings)
        for bag in subwords.bags(repeats)
    )


def _select_informative_buckets(
    texts_by_label: Sequence[Sequence[str]], settings: SubwordSettings
) -> np.ndarray:
    """Map informative buckets to embedding rows starting at 1, and all others to 0.

    Each token is counted once per text, so repetition does not inflate the G statistic.
    """
    total_counts = np.zeros(2**settings.bucket_bits, np.int32)
    counts_by_label = []
    for texts in texts_by_label:
        label_counts = np.zeros_like(total_counts)
        for buckets, counts in _iter_ngram_bags(texts, settings, repeats=False):
            label_counts[buckets] += counts
        total_counts += label_counts
        counts_by_label.append(
            (
                np.flatnonzero(label_counts).astype(np.int32),
                label_counts[label_counts > 0],
            )
        )

    release_memory()
    g_scores = np.zeros(len(total_counts), np.float32)
    for buckets, counts in counts_by_label:
        weight = settings.enrichment * counts.sum()
        expected_rate = weight / (weight + total_counts.sum() - counts.sum() + 1)
        is_enriched = counts > total_counts[buckets] * expected_rate
        buckets = buckets[is_enriched]
        counts = counts[is_enriched]
        np.maximum.at(
            g_scores,
            buckets,
            _g_statistic(counts, total_counts[buckets], expected_rate),
        )
    n_significant = np.count_nonzero(g_scores >= settings.evidence)
    top_k = min(max(n_significant, settings.min_vectors), settings.max_vectors)
    enriched = np.flatnonzero(g_scores)
    selected = enriched[np.argsort(-g_scores[enriched], kind="stable")[:top_k]]
    bucket_to_row = np.zeros(len(total_counts), np.int32)
    bucket_to_row[selected] = np.arange(1, len(selected) + 1)
    return bucket_to_row


def _g_statistic(
    successes: np.ndarray, trials: np.ndarray, expected_rate: float
) -> np.ndarray:
    """Return the binomial G-test statistic for the observed successes against `expected_rate`."""
    failures = trials - successes
    log_likelihood_ratio = successes * np.log(successes / (trials * expected_rate))
    log_likelihood_ratio += failures * np.log(
        np.maximum(failures, 1) / (trials * (1 - expected_rate))
    )
    return 2 * log_likelihood_ratio.astype(np.float32)


def _to_training_example(
    bag: NgramBag, bucket_to_row: np.ndarray, settings: SubwordSettings
) -> NgramBag:
    """Return a text's embedding row indices and their relative frequencies for mean pooling."""
    buckets, counts = bag
    freqs = (counts / (counts.sum() + settings.padding)).astype(np.float32)
    has_vector = bucket_to_row[buckets] > 0
    return bucket_to_row[buckets[has_vector]], freqs[has_vector]


def _train_adagrad(
    examples: Sequence[Sequence[NgramBag]], n_vectors: int, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy loss with AdaGrad, using one example per step."""
    rng = np.random.default_rng(settings.seed)
    vectors = np.zeros((n_vectors, settings.dimensions), np.float32)
    weights = rng.normal(
        0, 1 / settings.dimensions, (settings.dimensions, len(examples))
    )
    weights, bias = weights.astype(np.float32), np.zeros(len(examples), np.float32)
    vector_accum, weight_accum, bias_accum = (
        np.full(shape, 1e-12, np.float32)
        for shape in (n_vectors, weights.shape, bias.shape)
    )
    labels = [label for label, label_examples in enumerate(examples) if label_examples]
    if not labels:
        return vectors, weights, bias
    # When fewer n-grams have embeddings, those embeddings need larger norms to affect the mean.
    coverage = np.mean(
        [freqs.sum() for label_examples in examples for _, freqs in label_examples]
    )
    lr = settings.learning_rate
    vector_lr = settings.learning_rate / max(coverage, 1e-6)

    n_steps = max(settings.min_steps, settings.epochs * sum(map(len, examples)))
    for label, random_int in zip(
        rng.choice(labels, n_steps), rng.integers(2**62, size=n_steps)
    ):
        rows, freqs = examples[label][random_int % len(examples[label])]
        example_vectors = vectors[rows]
        pooled = freqs @ example_vectors
        logit_grad = softmax(pooled @ weights + bias)
        logit_grad[label] -= 1
        pooled_grad = weights @ logit_grad
        weight_grad = np.outer(pooled, logit_grad)

        vector_accum[rows] = row_accum = vector_accum[rows] + freqs**2 * (
            pooled_grad @ pooled_grad
        ) / len(pooled_grad)
        weight_accum += weight_grad**2
        bias_accum += logit_grad**2
        vectors[rows] = example_vectors - np.outer(
            vector_lr * freqs / np.sqrt(row_accum), pooled_grad
        )
        weights -= lr * weight_grad / np.sqrt(weight_accum)
        bias -= lr * logit_grad / np.sqrt(bias_accum)
    return vectors, weights, bias
