"""Binary token files that store token ids as compressed bit or byte planes with a chunk index.

An output folder contains `data`, which holds the files, and `manifest`, a Parquet table that maps
each `file` to its `start` offset in the global token stream. Documents never span files:

| Section | Content |
|---|---|
| header | `IDPLANES`, then five big-endian 64-bit integers; see `TokenFileHeader` |
| document index | per document: id (int64), id validity flag (byte), token count (uint32) |
| chunk index | the file offset (uint64) of each plane of each chunk, plus the end offset |
| planes | one Zstandard frame each, least significant first, with a line feed after the last |

Indexes are little-endian. A chunk is `chunk_ids` unsigned 32-bit ids; the last may be shorter.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import BinaryIO, Literal, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from pitchside.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    slice_batches,
    chunk_ranges,
)
from pitchside.llm.byte_level import build_text_encoder
from pitchside.llm.steps import broadcast_if_small, scratch, select_texts
from pitchside.llm.word_cache import broadcast_model

_MAGIC = b"IDPLANES"
_HEADER_FORMAT = ">8s5q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("named", "?"), ("n_tokens", "<u4")])
_IDS_PER_BATCH = 1 << 19


class TokenFileHeader(NamedTuple):
    """Token file metadata. `order` is the file's sort key; a plane stores `plane_bits` per id."""

    order: int
    n_documents: int
    n_ids: int
    chunk_ids: int
    plane_bits: int


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    plane_bits: Literal[1, 8] = 8,
    chunk_ids: int = 1 << 16,
    file_ids: int = 1 << 23,
) -> None:
    """Tokenise every text, append `eos_id`, and write the token ids in ascending `doc_id` order.

    `tokenizer_path` points to a `tokenizers` library file; the tokenizer adds no special tokens.
    Files roll over soon after reaching `file_ids` ids. `folder` must be new. Spark commits the
    files, so task retries leave no partial output, and the manifest is written last.

    A null text is treated as empty and produces only `eos_id`. Null document ids sort last, ties
    are ordered by text, and duplicate rows are kept. Empty input produces a folder with no tokens.
    """
    if plane_bits not in (1, 8):
        raise ValueError("A plane holds 1 or 8 bits of each id.")
    spark = docs.sparkSession
    model = broadcast_model(spark, tokenizer_path)

    def serialize_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _encode_batches(
            batches, build_text_encoder(model.value.decode()), eos_id, file_ids
        )
        for order, group in enumerate(groups, TaskContext.get().partitionId() << 32):
            writer = _TokenFileWriter(order, chunk_ids, plane_bits)
            writer.add(*group)
            while writer.header.n_ids < file_ids and (group := next(groups, None)):
                writer.add(*group)
            yield pa.record_batch([pa.array([writer.content()])], ["content"])

    doc_id_order = asc_nulls_last("doc_id")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(doc_id_order)
        .sortWithinPartitions(doc_id_order, "text")
    )
    with scratch(spark):
        # The text sink writes each value's bytes unchanged and appends a line feed.
        contents = sorted_docs.mapInArrow(serialize_files, "content binary").selectExpr(
            "string(content)"
        )
        contents.write.option("maxRecordsPerFile", 1).text(
            f"{folder}/data", compression="none"
        )
        _build_manifest(_read_files(spark, folder)).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `token_ids`.

    `token_ids` is an array or, if `packed`, a binary value of little-endian uint32 ids.
    """

    def deserialize_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(*batch.columns):
                yield from _documents(
                    io.BytesIO(content.as_py()), start.as_py(), packed
                )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    files = _read_files(spark, folder).join(
        broadcast_if_small(manifest, manifest.count()), "file"
    )
    ids_type = "binary" if packed else "array<bigint>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}"
    return files.select("content", "start").mapInArrow(deserialize_files, schema)


def read_header(file: BinaryIO) -> TokenFileHeader:
    file.seek(0)
    magic, *fields = struct.unpack(_HEADER_FORMAT, file.read(_HEADER_BYTES))
    if magic != _MAGIC:
        raise ValueError("This is not a file of token ids.")
    return TokenFileHeader(*fields)


def read_ids(file: BinaryIO, start: int, stop: int) -> np.ndarray:
    """Return the token ids in `[start, stop)` of an open file, reading only the chunks needed."""
    header = read_header(file)
    if not 0 <= start <= stop <= header.n_ids:
        raise IndexError(f"The file has {header.n_ids} ids.")
    n_planes = 32 // header.plane_bits
    chunk_size = header.chunk_ids
    chunk_index_offset = (
        _HEADER_BYTES + header.n_documents * _INDEX_ENTRY_DTYPE.itemsize
    )
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [np.empty(0, "<u4")]
    for chunk_idx in range(start // chunk_size, -(-stop // chunk_size)):
        file.seek(chunk_index_offset + 8 * chunk_idx * n_planes)
        offsets = np.frombuffer(file.read(8 * (n_planes + 1)), "<u8").tolist()
        file.seek(offsets[0])
        plane_bytes = b"".join(
            decompress(file.read(high - low)) for low, high in pairwise(offsets)
        )
        planes = np.frombuffer(plane_bytes, np.uint8).reshape(n_planes, -1)
        if header.plane_bits == 1:
            bits = np.unpackbits(
                planes,
                axis=1,
                count=min(chunk_size, header.n_ids - chunk_idx * chunk_size),
            )
            planes = np.packbits(bits, axis=0, bitorder="little")
        chunks.append(np.stack(planes, axis=1).view("<u4").ravel())
    return np.concatenate(chunks)[start % chunk_size :][: stop - start]


class _TokenFileWriter:
    """Builds one token file in memory, compressing chunks as they fill to limit buffered ids."""

    def __init__(self, order: int, chunk_ids: int, plane_bits: int) -> None:
        self.header = TokenFileHeader(order, 0, 0, chunk_ids, plane_bits)
        self._documents: list[bytes] = []
        self._frames: list[bytes] = []
        self._waiting = np.empty(0, "<u4")
        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress

    def add(self, index_entries: np.ndarray, ids: np.ndarray) -> None:
        order, n_documents, n_ids, chunk_size, plane_bits = self.header
        self.header = TokenFileHeader(
            order,
            n_documents + len(index_entries),
            n_ids + len(ids),
            chunk_size,
            plane_bits,
        )
        self._documents.append(index_entries.tobytes())
        ids = np.concatenate([self._waiting, ids])
        *chunks, self._waiting = np.split(ids, range(chunk_size, len(ids), chunk_size))
        self._frames += [frame for chunk in chunks for frame in self._planes(chunk)]

    def content(self) -> bytes:
        frames = [*self._frames, *self._planes(self._waiting)]
        metadata = struct.pack(_HEADER_FORMAT, _MAGIC, *self.header) + b"".join(
            self._documents
        )
        offsets = (
            len(metadata)
            + 8 * (len(frames) + 1)
            + sizes_to_offsets([len(frame) for frame in frames])
        )
        return b"".join([metadata, offsets.astype("<u8").tobytes(), *frames])

    def _planes(self, chunk: np.ndarray) -> list[bytes]:
        planes = chunk.view(np.uint8).reshape(-1, 4).T.copy()
        if self.header.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return [self._compress(plane) for plane in planes]


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    eos_id: int,
    max_ids: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index entries and token ids for each group of consecutive documents."""
    for batch in slice_batches(batches):
        encoded = encode(batch["text"])
        sizes = encoded.value_lengths().to_numpy()
        index = np.empty(len(batch), _INDEX_ENTRY_DTYPE)
        index["doc_id"], index["named"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        index["n_tokens"] = sizes + 1
        for start, stop in chunk_ranges(sizes + 1, max_ids):
            ids = encoded[start:stop].flatten().to_numpy().view("<u4")
            yield index[start:stop], np.insert(
                ids, np.cumsum(sizes[start:stop]), eos_id
            )


def _documents(
    file: BinaryIO, stream_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    index = np.frombuffer(
        file.read(read_header(file).n_documents * _INDEX_ENTRY_DTYPE.itemsize),
        _INDEX_ENTRY_DTYPE,
    )
    doc_offsets = sizes_to_offsets(index["n_tokens"])
    for start, stop in chunk_ranges(index["n_tokens"], _IDS_PER_BATCH):
        entries = index[start:stop]
        offsets = doc_offsets[start : stop + 1] - doc_offsets[start]
        ids = read_ids(file, doc_offsets[start], doc_offsets[stop])
        columns = {
            "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["named"]),
            "start": stream_offset + doc_offsets[start:stop],
            "n_tokens": np.diff(offsets),
            "token_ids": (
                to_binary_array(ids, offsets)
                if packed
                else to_list_array(ids.astype(np.int64), offsets)
            ),
        }
        yield pa.record_batch(columns)


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/data")
    return files.filter("length > 0").selectExpr(
        "_metadata.file_name AS file", "content"
    )


def _build_manifest(files: DataFrame) -> DataFrame:
    """Return each file's header and `start` offset. The window sees only one narrow row per file."""
    header_exprs = [
        f"bigint(conv(hex(substring(content, {9 + 8 * i}, 8)), 16, 10)) AS `{name}`"
        for i, name in enumerate(TokenFileHeader._fields)
    ]
    start = F.sum("n_ids").over(Window.orderBy("order")) - col("n_ids")
    return files.selectExpr("file", *header_exprs).withColumn("start", start)
