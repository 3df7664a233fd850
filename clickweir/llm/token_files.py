"""Binary token id files with random access to individual documents.

Each document is a separate zstandard frame. Short frames compress poorly on their own, so all
frames share a dictionary trained on a sample of the serialized ids. An output folder contains:

- `shards/*.bin`: MAGIC, the dictionary's SHA-256, and frames in ascending `doc_id` order;
- `index/`: Parquet rows of `doc_id`, `shard`, the frame's `offset` and `size`, `n_tokens`, and
  `start`, the number of ids in all preceding documents;
- `dictionary.zstd`, and `manifest.json`, which is written last as the commit marker.

Each task attempt writes uniquely named shards, and only shards from successful attempts are
indexed, so a lost executor leaves at worst an orphaned file. Executors access the shards
through pyarrow, on mounted disks, HDFS, S3, GCS or Azure.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.files import Location
from clickweir.llm.blocks import (
    BLOCK_BYTES,
    build_binary_array,
    sizes_to_offsets,
    split_into_blocks,
    prepare_workers,
)
from clickweir.llm.rows import document_id, sanitized_text
from clickweir.llm.sampling import SampleBound, sample_texts
from clickweir.llm.tokenizer import SharedTokenizer
from clickweir.operators.lookup import join_lookup
from clickweir.session import get_shuffle_parallelism
from clickweir.workspace import materialize

MAGIC = b"CWTOKEN1"
DICTIONARY_BYTES = 112 * 2**10
DICTIONARY_SAMPLE = SampleBound(rows=2_000, bytes=4 * 2**20)
COMPRESSION_LEVEL = 3

_FRAME_SCHEMA = (
    "doc_id long, shard string, offset long, size long, n_tokens long, start long"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shards: int | None = None,
    sample_bound: SampleBound = DICTIONARY_SAMPLE,
) -> "TokenFiles":
    """Tokenize each full text, append `end_id`, and write the ids to `path`, which must not exist.

    Writes at most `shards` shards, by default one per shuffle partition. A null or empty text is
    stored as just `end_id`. Duplicate rows are kept; null `doc_id`s sort last, and ties are
    ordered by text hash. Other columns are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    folder = Location(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    serializer = _Serializer(tokenizer, np.array(end_id, tokenizer.id_type).tobytes())
    texts = docs.select(document_id(), sanitized_text().alias("text"))

    strata = sample_texts(texts.withColumn("label", F.lit(0)), sample_bound).values()
    sampled_texts = pa.array(
        [text for stratum in strata for text in stratum.texts], pa.string()
    )
    dictionary = _train_dictionary(serializer.packed_ids(sampled_texts))
    (folder.make_folder() / "dictionary.zstd").publish_bytes(dictionary)

    prepare_workers(spark)
    shard_folder = (folder / "shards").make_folder().qualified()
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    frames = materialize(
        texts.repartitionByRange(
            shards or get_shuffle_parallelism(spark), *sort_keys, F.spark_partition_id()
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shard, shard_folder, dictionary, serializer), _FRAME_SCHEMA
        )
    )
    # The unpartitioned window has only one row per shard, and shard names sort in document order.
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_totals = frames.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    index = join_lookup(
        frames, shard_totals.select("shard", shard_start.alias("before")), ["shard"]
    )
    index = index.withColumn("start", F.col("start") + F.col("before")).select(
        *frames.columns
    )
    index.write.parquet((folder / "index").path)

    manifest = {
        "id_type": tokenizer.id_type.str,
        "end_id": end_id,
        "tokenizer_sha256": tokenizer.sha256,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    (folder / "manifest.json").publish_text(json.dumps(manifest))
    return TokenFiles(spark, path)


class TokenFiles:
    """Reader for a folder committed by `write_token_files`."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)
        self.manifest = json.loads((self.folder / "manifest.json").read_text())
        self.dictionary = (self.folder / "dictionary.zstd").read_bytes()
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"{path} holds another dictionary than it was written with"
            )

    def index(self) -> DataFrame:
        return self.folder.spark.read.schema(_FRAME_SCHEMA).parquet(
            (self.folder / "index").path
        )

    def read(
        self, condition: Column | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` for each document.

        `condition` filters the index, and only the matching frames are read. With `as_bytes`,
        `ids` is a binary value of little-endian 32-bit integers instead of an array.
        """
        spark = self.folder.spark
        prepare_workers(spark)
        frames = self.index() if condition is None else self.index().filter(condition)
        read_frames = partial(
            _read_frames,
            (self.folder / "shards").qualified(),
            self.dictionary,
            np.dtype(self.manifest["id_type"]),
            as_bytes,
        )
        ids_sql_type = "binary" if as_bytes else "array<int>"
        return (
            frames.repartitionByRange(get_shuffle_parallelism(spark), "start")
            .sortWithinPartitions("start")
            .mapInArrow(
                read_frames,
                f"doc_id long, start long, n_tokens long, ids {ids_sql_type}",
            )
        )


class _Serializer(NamedTuple):
    tokenizer: SharedTokenizer
    packed_end: bytes

    def packed_ids(self, texts: pa.Array) -> list[bytes]:
        return [
            ids + self.packed_end
            for ids in self.tokenizer.codec().encode(texts).to_pylist()
        ]


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return MAGIC + b"".join(samples)[:DICTIONARY_BYTES]


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _file_system(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_shard(
    folder: str,
    dictionary: bytes,
    serializer: _Serializer,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one shard and yield its index rows, with shard-relative `start`."""
    blocks = split_into_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
    fs, root = _file_system(folder)
    with fs.open_output_stream(f"{root}/{shard_name}") as shard:
        offset, start = shard.write(_build_header(dictionary)), 0
        id_bytes = serializer.tokenizer.id_type.itemsize
        for block in chain([first_block], blocks):
            documents = serializer.packed_ids(block["text"])
            frames = list(map(compressor.compress, documents))
            offsets = offset + sizes_to_offsets([len(frame) for frame in frames])
            starts = start + sizes_to_offsets(
                [len(document) // id_bytes for document in documents]
            )
            shard.write(b"".join(frames))
            offset, start = offsets[-1], starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "shard": pa.repeat(shard_name, len(block)),
                    "offset": offsets[:-1],
                    "size": np.diff(offsets),
                    "n_tokens": np.diff(starts),
                    "start": starts[:-1],
                }
            )


def _read_frames(
    folder: str,
    dictionary: bytes,
    id_type: np.dtype,
    as_bytes: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    header, (fs, root) = _build_header(dictionary), _file_system(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard_name, shard_entries in groupby(entries, itemgetter("shard")):
        with fs.open_input_file(f"{root}/{shard_name}") as shard:
            if shard.read(len(header)) != header:
                raise ValueError(
                    f"shard {shard_name} was not written with this dictionary"
                )
            for group in _group_adjacent_frames(shard_entries):
                reader = pa.BufferReader(
                    shard.read_at(
                        sum(entry["size"] for entry in group), group[0]["offset"]
                    )
                )
                documents = [decompress(reader.read(entry["size"])) for entry in group]
                ids = np.frombuffer(b"".join(documents), id_type).astype("<i4")
                offsets = sizes_to_offsets(
                    [len(document) // id_type.itemsize for document in documents]
                )
                if as_bytes:
                    ids_column = build_binary_array(
                        ids.view(np.uint8), offsets * ids.itemsize
                    ).cast(pa.binary())
                else:
                    ids_column = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            [entry["doc_id"] for entry in group], pa.int64()
                        ),
                        "start": pa.array(
                            [entry["start"] for entry in group], pa.int64()
                        ),
                        "n_tokens": np.diff(offsets),
                        "ids": ids_column,
                    }
                )


def _group_adjacent_frames(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Coalesce a shard's contiguous frames into read requests of up to about BLOCK_BYTES."""
    group = []
    for entry in entries:
        if group and (
            entry["offset"] != group[-1]["offset"] + group[-1]["size"]
            or entry["offset"] - group[0]["offset"] >= BLOCK_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    yield group
