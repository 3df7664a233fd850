"""Fixed-size, per-worker cache of token ids for short text pieces."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from clickweir.llm.blocks import (
    build_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
)

SLOT_BITS = 20

_PIECE_BYTES = 16
_IDS_PER_SLOT = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PieceCache:
    """Direct-mapped cache of `encode` results. A slot collision evicts the existing entry.

    Each slot stores the full piece with its packed ids, so collisions cannot cause false hits.
    With 16-bit ids, the table takes 32 MiB.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], id_type: np.dtype):
        self._encode = encode
        self._id_bytes = _IDS_PER_SLOT * id_type.itemsize
        self._table = np.zeros((2**SLOT_BITS, _PIECE_BYTES + self._id_bytes), np.uint8)

    def encode(self, pieces: pa.Array) -> pa.Array:
        keys, key_fits = _pad_binaries(pieces, _PIECE_BYTES)
        head, tail = keys.view(np.uint64).T
        head_hash = head * _HASH_MULTIPLIER
        slots = (
            (head_hash ^ (head_hash >> 32) ^ tail) * _HASH_MULTIPLIER
            >> (64 - SLOT_BITS)
        ).astype(np.intp)
        cached = self._table.take(slots, axis=0)
        cached_head, cached_tail = cached.view(np.uint64).T[:2]
        is_hit = key_fits & (cached_head == head) & (cached_tail == tail)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        encoded = self._encode(pieces.take(misses))
        values, value_fits = _pad_binaries(encoded, self._id_bytes)
        is_cacheable = key_fits[misses] & value_fits
        self._table[slots[misses[is_cacheable]]] = np.hstack(
            [keys[misses[is_cacheable]], values[is_cacheable]]
        )

        order = np.empty(len(pieces), np.intp)
        order[np.concatenate([hits, misses])] = np.arange(len(pieces))
        return pa.concat_arrays(
            [_unpad_binaries(cached[hits, _PIECE_BYTES:]), encoded]
        ).take(order)


def _pad_binaries(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad binary values to rows of `width` bytes, storing the length in the last byte.

    Return the rows and a mask of the values that fit without truncation.
    """
    data, offsets = flatten_binary_array(values)
    sizes = np.minimum(np.diff(offsets), width).astype(np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    rows = windows[offsets[:-1]] * _length_mask(sizes, width)
    rows[:, -1] = sizes
    return rows, sizes < width


def _unpad_binaries(rows: np.ndarray) -> pa.Array:
    sizes = rows[:, -1]
    return build_binary_array(
        rows[_length_mask(sizes, rows.shape[1])], sizes_to_offsets(sizes)
    )


def _length_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool).take(sizes, axis=0)
