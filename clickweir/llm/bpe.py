"""BPE encoding and decoding, with chunks shared across documents encoded only once.

Texts are split by content-defined chunking with a rolling hash, so a passage gets the same chunk
boundaries regardless of its offset. Chunks that occur more than once in the corpus are encoded once
and joined back to their texts; the rest are encoded in place. A chunk boundary may split a token,
so the text around each boundary is re-encoded, expanding outwards until the new token ids match
those of the chunks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.blocks import (
    build_binary_array,
    flatten_binary_array,
    concat_binary_groups,
    map_blocks,
    prepare_workers,
    make_text_udf,
)
from clickweir.llm.rows import document_id, document_key, sanitized_text, join_findings
from clickweir.llm.tokenizer import Codec, SharedTokenizer, find_piece_boundaries
from clickweir.operators.lookup import (
    MAYBE,
    SALT,
    HotKeys,
    join_lookup,
    salted_join,
    with_bloom_filter_flag,
)
from clickweir.session import get_shuffle_parallelism
from clickweir.workspace import materialize

CHUNK_BYTES = 512

# Rolling hash window in bytes. Also the minimum chunk size, except for the last chunk of a text.
_HASH_WINDOW = 32
_BYTE_HASHES = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row and return `doc_id`, token `ids`, `n_chunks` and `n_reused` chunks.

    The ids match the `tokenizers` library with `add_special_tokens=False` and no truncation or
    padding, for any text length and any mean chunk size `chunk_bytes`. `with_decoded` adds
    `decoded`, the text decoded from the ids. Null and empty texts produce no ids. All rows are
    returned, including those with a null or duplicate `doc_id`; other columns are ignored. Empty
    input produces empty output.
    """
    if chunk_bytes < _HASH_WINDOW:
        raise ValueError(f"chunks need at least {_HASH_WINDOW} bytes")
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(document_id(), sanitized_text().alias("text"))

    def encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        codec = tokenizer.codec()
        columns = {
            "doc_id": block["doc_id"],
            **_assemble_token_ids(codec, block, chunk_bytes),
        }
        if with_decoded:
            columns["decoded"] = codec.decode(columns["ids"])
        return pa.record_batch(columns)

    schema = "doc_id long, ids array<int>, n_chunks long, n_reused long"
    return map_blocks(
        _with_shared_chunks(texts, tokenizer, chunk_bytes),
        encode_block,
        f"{schema}, decoded string" if with_decoded else schema,
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add or replace `text` by decoding `ids`, including special tokens.

    Null and unknown ids produce no text, and invalid UTF-8 bytes become U+FFFD.
    """
    prepare_workers(encoded.sparkSession)
    tokenizer = SharedTokenizer(encoded.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.codec().decode(ids)

    return encoded.withColumn("text", decode("ids"))


def find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the text offsets plus character starts where the rolling hash is below a threshold."""
    rolling_hash = _BYTE_HASHES[data]
    for shift in (1, 2, 4, 8, 16):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    cut_points = np.flatnonzero(rolling_hash < 2**32 // chunk_bytes)
    text_starts = text_offsets[np.searchsorted(text_offsets, cut_points, "right") - 1]
    cut_points = cut_points[
        (cut_points - text_starts >= _HASH_WINDOW) & (data[cut_points] & 0xC0 != 0x80)
    ]
    return np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= _HASH_WINDOW], text_offsets
    )


def _with_shared_chunks(
    texts: DataFrame, tokenizer: SharedTokenizer, chunk_bytes: int
) -> DataFrame:
    """Add `shared`: the digest and packed ids of each text's chunks that repeat in the corpus."""
    chunk_udf = make_text_udf(
        texts.sparkSession,
        lambda block: _describe_chunks(block, chunk_bytes),
        "array<struct<digest binary, start int, size int>>",
    )
    chunked = materialize(
        texts.select(document_key(), chunk_udf(F.col("text")).alias("chunks"))
    )
    chunks = chunked.select("key", F.inline("chunks"))
    duplicate_digests = (
        chunks.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    occurrences = materialize(
        join_lookup(chunks, materialize(duplicate_digests), ["digest"], "left_semi")
    )

    # Duplicate texts share one chunk list, which is replicated only for hot keys.
    hot_keys = HotKeys(chunked.select("key.text_hash"), ["text_hash"])
    required_chunks = materialize(
        occurrences.select("key.text_hash", "digest").distinct()
    )
    chunk_lists = (
        hot_keys.copy(
            salted_join(
                required_chunks,
                _encode_shared_chunks(texts, occurrences, tokenizer),
                ["digest"],
                "inner",
            )
        )
        .repartition(get_shuffle_parallelism(texts.sparkSession), "text_hash", SALT)
        .groupBy("text_hash", SALT)
        .agg(F.collect_list(F.struct("digest", "packed")).alias("shared"))
    )
    flagged = with_bloom_filter_flag(
        texts.withColumn("text_hash", F.xxhash64("text")),
        required_chunks,
        ["text_hash"],
    )
    return (
        hot_keys.spread(flagged.filter(MAYBE))
        .join(chunk_lists.hint("merge"), ["text_hash", SALT], "left")
        .unionByName(flagged.filter(~F.col(MAYBE)), allowMissingColumns=True)
        .select("doc_id", "text", "shared")
    )


def _encode_shared_chunks(
    texts: DataFrame, occurrences: DataFrame, tokenizer: SharedTokenizer
) -> DataFrame:
    """Extract each shared chunk from one text that contains it, and encode it."""
    sources = (
        occurrences.groupBy("digest")
        .agg(F.min(F.struct("key", "start", "size")).alias("source"))
        .select("digest", "source.*")
    )
    chunks_by_text = sources.groupBy("key").agg(
        F.collect_list(F.struct("digest", "start", "size")).alias("chunks")
    )
    content = F.substring("bytes", F.col("start") + 1, F.col("size"))
    contents = (
        join_findings(texts, materialize(chunks_by_text), "inner")
        .select(F.col("row.text").cast("binary").alias("bytes"), "chunks")
        .select("bytes", F.inline("chunks"))
        .select("digest", content.alias("content"))
        .distinct()
    )
    encode_udf = make_text_udf(
        texts.sparkSession,
        lambda block: tokenizer.codec().encode(block).cast(pa.binary()),
        "binary",
    )
    return contents.select("digest", encode_udf(F.col("content")).alias("packed"))


def _hash_chunks(chunks: pa.Array) -> pa.Array:
    contents = chunks.to_numpy(zero_copy_only=False)
    return pa.array(list(map(xxhash.xxh3_128_digest, contents)), pa.binary())


def _describe_chunks(texts: pa.Array, chunk_bytes: int) -> pa.Array:
    data, text_offsets = flatten_binary_array(texts)
    chunk_offsets = find_chunk_boundaries(data, text_offsets, chunk_bytes)
    first_chunk_indices = np.searchsorted(chunk_offsets, text_offsets)
    starts = chunk_offsets[:-1] - np.repeat(
        text_offsets[:-1], np.diff(first_chunk_indices)
    )
    chunks = pa.StructArray.from_arrays(
        [
            _hash_chunks(build_binary_array(data, chunk_offsets)),
            *np.array([starts, np.diff(chunk_offsets)], np.int32),
        ],
        ["digest", "start", "size"],
    )
    return pa.ListArray.from_arrays(first_chunk_indices.astype(np.int32), chunks)


def _assemble_token_ids(codec: Codec, block: pa.RecordBatch, chunk_bytes: int) -> dict:
    data, text_offsets = flatten_binary_array(block["text"])
    chunk_offsets = find_chunk_boundaries(data, text_offsets, chunk_bytes)
    chunks = build_binary_array(data, chunk_offsets)
    shared = block["shared"].flatten()
    precomputed = shared.field("packed").take(
        pc.index_in(_hash_chunks(chunks), shared.field("digest"))
    )
    needs_encoding = precomputed.is_null()
    packed = pc.replace_with_mask(
        precomputed.cast(pa.large_binary()),
        needs_encoding,
        codec.encode(chunks.filter(needs_encoding)),
    )
    ids = flatten_binary_array(packed)[0].view(codec.id_type)
    first_chunk_indices = np.searchsorted(chunk_offsets, text_offsets)
    reused_indices = np.flatnonzero(~needs_encoding.to_numpy(zero_copy_only=False))
    cut_points = np.setdiff1d(chunk_offsets, text_offsets)
    return {
        "ids": codec.unpack(
            _reencode_chunk_boundaries(codec, data, text_offsets, ids, cut_points)
        ),
        "n_chunks": np.diff(first_chunk_indices),
        "n_reused": np.diff(np.searchsorted(reused_indices, first_chunk_indices)),
    }


def _reencode_chunk_boundaries(
    codec: Codec,
    data: np.ndarray,
    text_offsets: np.ndarray,
    ids: np.ndarray,
    cut_points: np.ndarray,
) -> pa.Array:
    """Re-encode the piece at each cut point, expanding to its neighbours until no ids change."""
    piece_offsets = find_piece_boundaries(data, text_offsets)
    pieces = build_binary_array(data, piece_offsets)
    packed = codec.cut_at(ids, piece_offsets)
    checked, pending = np.zeros((2, len(pieces)), bool)
    pending[np.searchsorted(piece_offsets, cut_points, "right") - 1] = True
    while pending.any():
        mask = pa.array(pending)
        reencoded = codec.encode(pieces.filter(mask))
        changed = np.zeros_like(pending)
        changed[pending] = pc.not_equal(reencoded, packed.filter(mask)).to_numpy(
            zero_copy_only=False
        )
        if changed.any():
            packed = pc.replace_with_mask(packed, mask, reencoded)
        checked |= pending
        pending = (np.roll(changed, 1) | np.roll(changed, -1)) & ~checked
    return concat_binary_groups(packed, np.searchsorted(piece_offsets, text_offsets))
