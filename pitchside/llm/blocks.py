"""Batched corpus-wide lookups for each document's shingles or windows.

A corpus has about as many shingles as words, far too many to shuffle as rows and join back.
Instead, documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates
its keys and sends one request of fixed-width records to each shard of the key space. A shard
processes all its records at once and responds in the same order, without keys. A key that occurs
in every document therefore costs its shard only one record per block.

Text is shuffled once, into its blocks; Spark reuses that exchange for every pass over them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from pitchside.llm.arrays import to_binary_array, sizes_to_offsets, to_bytes_and_offsets

BLOCK_BYTES = 4 << 20
SHARD_MESSAGE_SCHEMA = "block int, shard int, records binary"


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into `count` blocks. Duplicate rows are merged and counted in `copies`."""

    rows: DataFrame
    count: int
    documents: int
    text_bytes: int

    @classmethod
    def of(cls, texts: DataFrame, block_bytes: int) -> DocumentBlocks:
        stats_per_id = texts.groupBy("doc_id").agg(
            F.count("*").alias("rows"), F.sum(octet_length("text") + 1).alias("size")
        )
        totals = stats_per_id.agg(F.sum("rows"), F.max("rows"), F.sum("size")).first()
        num_docs, max_rows_per_id, text_bytes = (total or 0 for total in totals)
        if max_rows_per_id > 1:
            texts = texts.groupBy(*texts.columns).agg(F.count("*").alias("copies"))
        else:
            texts = texts.withColumn("copies", lit(1).cast("bigint"))
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(text_bytes // block_bytes + 1, parallelism)
        block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
        return cls(
            texts.withColumn("block", block_id), num_blocks, num_docs, text_bytes
        )

    def each(
        self, func: Callable[[pa.RecordBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block. Row order is deterministic across passes and retries."""
        blocks = self.rows.groupBy("block")
        return blocks.applyInArrow(lambda rows: func(_sort_rows(rows)), schema)

    def each_with(
        self,
        responses: DataFrame,
        dtype: DTypeLike,
        func: Callable[[pa.RecordBatch, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and its `responses`, which are passed in request order."""

        def apply_to_block(rows, messages):
            values, _ = _unpack_records(messages.sort_by("shard")["records"], dtype)
            return func(_sort_rows(rows), values)

        responses = responses.toDF("asker", "shard", "records").groupBy("asker")
        return (
            self.rows.groupBy("block")
            .cogroup(responses)
            .applyInArrow(apply_to_block, schema)
        )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into `num_shards` equal ranges and return their shard ids."""
    return (hashes >> 32) * num_shards >> 32


def build_shard_requests(
    block: pa.RecordBatch, shards: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack a block's `records` into one request per shard. `shards` must be sorted ascending."""
    starts = np.flatnonzero(np.diff(shards.astype(np.int32), prepend=-1))
    sizes = np.diff(starts, append=len(shards))
    block_ids = pa.repeat(block["block"][0], len(starts))
    columns = [
        block_ids,
        shards[starts].astype(np.int32),
        _pack_records(records, sizes),
    ]
    return pa.table(columns, ["block", "shard", "records"])


def process_shard_requests(
    requests: DataFrame, dtype: DTypeLike, handler: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace each request record with its response. `handler` receives a whole shard at once."""

    def process_shard(shard):
        records, sizes = _unpack_records(shard["records"], dtype)
        return shard.set_column(2, "records", _pack_records(handler(records), sizes))

    return requests.groupBy("shard").applyInArrow(process_shard, SHARD_MESSAGE_SCHEMA)


def _sort_rows(rows: pa.Table) -> pa.RecordBatch:
    sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
    return rows.sort_by(sort_keys).combine_chunks().to_batches()[0]


def _planes(sizes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the buffer positions of each byte plane, for messages with `sizes` records each.

    A message stores the first byte of every record, then every second byte, and so on. The high
    bytes of sorted keys and small counts then form runs that compress well in the shuffle.
    """
    positions = np.arange(sizes.sum()) + np.repeat(
        sizes_to_offsets(sizes)[:-1] * (width - 1), sizes
    )
    strides = np.repeat(sizes, sizes)
    for _ in range(width):
        yield positions
        positions += strides


def _pack_records(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    width = records.itemsize
    record_bytes = np.frombuffer(records, np.uint8).reshape(-1, width)
    packed = np.empty(record_bytes.size, np.uint8)
    for byte_index, positions in enumerate(_planes(sizes, width)):
        packed[positions] = record_bytes[:, byte_index]
    return to_binary_array(packed, sizes_to_offsets(sizes) * width)


def _unpack_records(
    messages: pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    width = np.dtype(dtype).itemsize
    packed, offsets = to_bytes_and_offsets(messages.combine_chunks())
    sizes = np.diff(offsets) // width
    record_bytes = np.empty((sizes.sum(), width), np.uint8)
    for byte_index, positions in enumerate(_planes(sizes, width)):
        record_bytes[:, byte_index] = packed[positions]
    return record_bytes.ravel().view(dtype), sizes
