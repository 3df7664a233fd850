"""Text shingling and MinHash signatures for LSH with tensored banding."""

from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from clickweir.llm.blocks import sizes_to_offsets

SIGNATURE_TYPE = "struct<n_shingles long, digest binary, half_keys array<long>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Banding:
    """Tensored LSH banding scheme.

    Each collection of minhashes produces a half key, and each pair of collections defines a hash
    table. Hashing cost therefore grows with the square root of the table count: by default, 112
    minhashes yield 378 tables with eight minhashes per key.
    """

    collections: int = 28
    hashes_per_collection: int = 4
    seed: int = 0

    @property
    def tables(self) -> int:
        return comb(self.collections, 2)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in no table."""
        match_prob = similarity**self.hashes_per_collection
        return (1 - match_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * match_prob
        )

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return 64-bit half keys, with one row per shingle set and one column per collection."""
        multipliers, offsets = self._permutations
        minhashes = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(minhashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                permuted += offsets
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return _combine_hashes(np.split(minhashes, self.hashes_per_collection, axis=1))

    @cached_property
    def _permutations(self) -> np.ndarray:
        shape = (2, self.collections * self.hashes_per_collection, 1)
        return (
            np.random.default_rng(self.seed).integers(
                2**64, size=shape, dtype=np.uint64
            )
            | 1
        )


def compute_signatures(
    texts: pa.Array, shingle_words: int, banding: Banding
) -> pa.Array:
    """Return the size, 128-bit digest and half keys of each text's shingle set."""
    shingle_sets = _shingle_texts(texts, shingle_words)
    half_keys = banding.half_keys(shingle_sets).view(np.int64)
    return pa.StructArray.from_arrays(
        [
            pa.array(list(map(len, shingle_sets)), pa.int64()),
            pa.array(list(map(xxhash.xxh3_128_digest, shingle_sets)), pa.binary()),
            _to_list_array(
                half_keys.ravel(), [banding.collections] * len(shingle_sets)
            ),
        ],
        ["n_shingles", "digest", "half_keys"],
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the 64-bit hashes of each text's distinct shingles."""
    shingle_sets = _shingle_texts(texts, shingle_words)
    values = np.concatenate([np.empty(0, np.uint64), *shingle_sets]).view(np.int64)
    return _to_list_array(values, list(map(len, shingle_sets)))


def _shingle_texts(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [
        _hash_shingles(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    # On bytes, lower() and split() only handle A-Z and ASCII whitespace.
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    width = min(shingle_words, len(word_hashes))
    hashes = np.sort(
        _combine_hashes(
            [word_hashes[i : len(word_hashes) - width + i + 1] for i in range(width)]
        )
    )
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def _combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine hash arrays of the same shape element-wise. The result is order-sensitive."""
    combined = np.zeros_like(hash_arrays[0])
    for hashes in hash_arrays:
        combined = (combined ^ (combined >> 32) ^ hashes) * _HASH_MULTIPLIER
    return combined


def _to_list_array(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
