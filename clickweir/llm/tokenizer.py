"""Batch tokenization with a byte-level BPE tokenizer file.

These tokenizers never merge across a boundary where a space or line feed follows a visible
character. Texts are split into pieces at those boundaries, the `tokenizers` library encodes each
distinct piece, and each worker keeps a bounded cache of the results. The ids are identical to the
library's output for the full texts with `add_special_tokens=False`.

"Packed ids" are a text's token ids serialized as one binary value of little-endian integers.
"""

import hashlib
import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickweir.llm.blocks import (
    build_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    concat_binary_groups,
)
from clickweir.llm.piece_memory import PieceCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 * 2**20

_PIECES_PER_SEQUENCE = 32

_worker_codecs: dict[str, "Codec"] = {}


class SharedTokenizer:
    """A broadcast tokenizer definition, loaded once per Python worker.

    `path` defaults to DEFAULT_TOKENIZER in the directory given by $TOKENIZER_DIR.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{file} is too large for a tokenizer")
        definition = file.read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        self.sha256 = hashlib.sha256(definition.encode()).hexdigest()
        added_ids = (token["id"] for token in config["added_tokens"])
        self._id_limit = max(chain(config["model"]["vocab"].values(), added_ids)) + 1
        self.id_type = _token_id_dtype(self._id_limit)
        self._definition = spark.sparkContext.broadcast(definition)

    def codec(self) -> "Codec":
        if self.sha256 not in _worker_codecs:
            _worker_codecs.clear()
            _worker_codecs[self.sha256] = Codec(self._definition.value, self._id_limit)
        return _worker_codecs[self.sha256]


class Codec:
    """Process-local token encoder and decoder. All ids are less than `id_limit`."""

    def __init__(self, definition: str, id_limit: int):
        # Spark allocates one core per task, so disable the library's own multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = _token_id_dtype(id_limit)
        self._spellings = pa.array(
            _spellings(self._tokenizer, id_limit), pa.large_binary()
        )
        self._token_sizes = np.diff(flatten_binary_array(self._spellings)[1])
        self._memory = PieceCache(self._encode_pieces, self.id_type)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed ids."""
        data, text_offsets = flatten_binary_array(texts)
        offsets = find_piece_boundaries(data, text_offsets)
        pieces = build_binary_array(data, offsets).dictionary_encode()
        encoded = self._memory.encode(pieces.dictionary)
        return concat_binary_groups(
            encoded.take(pieces.indices), np.searchsorted(offsets, text_offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        texts = concat_binary_groups(
            tokens, sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def unpack(self, packed: pa.Array) -> pa.ListArray:
        data, byte_offsets = flatten_binary_array(packed)
        token_offsets = (byte_offsets // self.id_type.itemsize).astype(np.int32)
        return pa.ListArray.from_arrays(
            token_offsets, data.view(self.id_type).astype(np.int32)
        )

    def cut_at(self, ids: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
        """Split and pack `ids` at the text's `byte_offsets`, which must be token boundaries."""
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]), byte_offsets
        )
        return build_binary_array(
            ids.view(np.uint8), token_offsets * self.id_type.itemsize
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        # Encoding a few pieces per sequence is faster; join them only where the library splits.
        data, offsets = flatten_binary_array(pieces)
        is_break = ~_split_point_mask(data)[offsets]
        is_break[::_PIECES_PER_SEQUENCE] = True
        sequences = (
            build_binary_array(data, offsets[is_break])
            .view(pa.large_string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(
            sequences, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )
        return self.cut_at(ids, offsets)


def find_piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text and piece boundaries."""
    is_boundary = _split_point_mask(data)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """Flag each offset in [0, len(data)] where a space or line feed follows a visible character."""
    ends_visible = (data > 0x20) & (data < 0x7F)
    # Multi-byte UTF-8 whitespace only uses the lead bytes C2, E1, E2 and E3.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    ends_visible[2:] |= (data[:-2] == 0xE0) | ((data[:-2] >= 0xE4) & (data[:-2] < 0xF0))
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ends_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return mask


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and _build_char_to_byte_map().keys() <= model["vocab"].keys()
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map BPE characters to bytes: visible bytes keep their code point, others start at U+0100."""
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped)
    }


def _spellings(tokenizer: Tokenizer, id_limit: int) -> list[bytes]:
    """Return the bytes for each token id, plus a trailing empty entry for unknown ids."""
    byte_map = _build_char_to_byte_map()
    added = tokenizer.get_added_tokens_decoder()
    tokens = ((i, tokenizer.id_to_token(i) or "") for i in range(id_limit + 1))
    return [
        token.encode() if i in added else bytes(map(byte_map.get, token))
        for i, token in tokens
    ]


def _token_id_dtype(id_limit: int) -> np.dtype:
    return np.dtype("<u2" if id_limit <= 2**16 else "<u4")
