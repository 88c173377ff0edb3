"""Pack documents into training sequences without splitting any that fit in a single sequence.

Implements best-fit packing (Ding et al., 2024). `chunk_documents` splits documents into pieces,
`pack_pieces` assigns each a sequence and offset, `assemble_sequences` concatenates their token ids,
and `pad_sequences` builds fixed-length arrays for training.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from pitchside.core.ordering import add_row_numbers
from pitchside.core.scratch import checkpointed
from pitchside.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    sizes_to_parent_indices,
    slice_batches,
)
from pitchside.llm.byte_level import build_text_encoder
from pitchside.llm.steps import broadcast_if_small, scratch, select_texts
from pitchside.llm.word_cache import broadcast_model

_IDS_PER_SLICE = 1 << 19


class Placement(NamedTuple):
    """An assignment of `count` pieces of one `length`, from `first_rank`, to consecutive sequences.

    The sequences start at `first_sequence`. Every one is already filled up to `offset` and receives
    `each` pieces.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int
    each: int


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into the fewest pieces that fit `capacity`.

    Only a document's first piece can be shorter than `capacity`. Each row has the `doc_id`, the
    zero-based `piece` index, its `start` in the document, its `length`, and its `token_ids` as
    little-endian unsigned 32-bit integers. `tokenizer_path` points to a `tokenizers` library file.
    The tokenizer adds no special tokens.

    A null text is treated as empty and produces only `eos_id`. Each row is a separate document
    regardless of its id, and needs about 20 times its text size in memory. Empty input produces
    empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    model = broadcast_model(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(model.value.decode())
        for batch in slice_batches(batches):
            yield _pieces(batch["doc_id"], encode(batch["text"]), eos_id, capacity)

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return select_texts(docs).mapInArrow(tokenize_and_chunk, schema)


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add a zero-based `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Uses best-fit decreasing over the whole corpus rather than per partition. The packing depends
    only on the histogram of piece lengths, so it is planned from at most `capacity` counts. Pieces
    are then ranked within each length, in a random order set by `seed`, and joined to the plan.
    Ranking for a common length is spread across many tasks.

    Existing `sequence_id` and `offset` columns are overwritten, and all others are preserved.
    Duplicate rows and rows with null ids are treated as regular pieces. Raises `ValueError` if a
    length is null or outside 1 to `capacity`. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    with scratch(spark) as stage:
        staged_pieces = stage(
            pieces.select(
                expr(
                    f"if(length BETWEEN 1 AND {capacity}, bigint(length), NULL) AS length"
                ),
                xxhash64(lit(seed), "doc_id", "piece").alias("luck"),
                monotonically_increasing_id().alias("number"),
                struct("*").alias("row"),
            )
        )
        length_counts = dict(staged_pieces.groupBy("length").count().collect())
        if None in length_counts:
            raise ValueError(
                f"{length_counts[None]} pieces do not have 1 to {capacity} ids."
            )
        plan = [
            placement._asdict() for placement in plan_best_fit(length_counts, capacity)
        ]
        schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
        placements = spark.createDataFrame(pa.Table.from_pylist(plan, schema))
        ranked = add_row_numbers(staged_pieces, ["length"], ["luck", "number"], "rank")
        output_row = (
            col("row")
            .withField("sequence_id", expr("first_sequence + turn DIV each"))
            .withField("offset", expr("offset + turn % each * length"))
        )
        return checkpointed(
            ranked.join(broadcast_if_small(placements, len(plan)), "length")
            .withColumn("turn", expr("rank - 1 - first_rank"))
            .filter("turn >= 0 AND turn < count")
            .select(output_row.alias("row"))
            .select("row.*")
        )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `n_tokens` and unpadded `token_ids`.

    `segments` lists the `offset`, `length`, `doc_id` and `piece` index of each piece, which a
    trainer uses to build the attention mask.
    """
    return packed_pieces.groupBy("sequence_id").agg(
        expr("sum(length) AS n_tokens"),
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset) AS token_ids"),
        expr(
            "sort_array(collect_list(struct(offset, length, doc_id, piece))) AS segments"
        ),
    )


def pad_sequences(sequences: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return each `sequence_id` from `assemble_sequences` with three arrays of length `capacity`.

    `input_ids` holds the token ids, right-padded with `pad_id`. `position_ids` restart at 0 for
    each piece, and `segment_ids` number the pieces from 1, so attention can be restricted to each
    piece. Both are 0 for padding, which identifies it even if `pad_id` is also a real token.

    Each row is padded independently of its id, and other columns are ignored. A row with null token
    ids and segments is all padding, and a row longer than `capacity` raises an error. Empty input
    produces empty output.
    """
    rows_per_slice = _IDS_PER_SLICE // capacity + 1

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_slice):
                yield _pad_batch(batch.slice(start, rows_per_slice), capacity, pad_id)

    array_fields = ", ".join(
        f"{name}_ids array<int>" for name in ("input", "position", "segment")
    )
    return sequences.selectExpr(
        "bigint(sequence_id) AS sequence_id",
        "coalesce(token_ids, X'') AS token_ids",
        "coalesce(segments.length, array()) AS lengths",
    ).mapInArrow(pad_batches, f"sequence_id bigint, {array_fields}")


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute best-fit decreasing placements from the number of pieces of each length.

    The best-fitting sequence for a piece remains the best fit until no more pieces of that length
    fit, and its equally full neighbours come next. One search therefore places a whole run of
    pieces, and each length splits at most two runs of sequences. As a result, the plan size depends
    only on `capacity`.
    """
    open_sequences = _OpenSequences(capacity)
    plan = []
    open_sequences.put(capacity, range(sum(length_counts.values())))
    for length in sorted(length_counts, reverse=True):
        num_placed = 0
        while num_remaining := length_counts[length] - num_placed:
            free_space, run = open_sequences.take_tightest(length)
            per_sequence = min(free_space // length, num_remaining)
            num_sequences = min(len(run), num_remaining // per_sequence)
            plan.append(
                Placement(
                    length,
                    num_placed,
                    num_sequences * per_sequence,
                    run.start,
                    capacity - free_space,
                    per_sequence,
                )
            )
            open_sequences.put(free_space - per_sequence * length, run[:num_sequences])
            open_sequences.put(free_space, run[num_sequences:])
            num_placed += num_sequences * per_sequence
    return plan


class _OpenSequences:
    """Runs of consecutive sequences, indexed by free space in a segment tree.

    Leaf `r` stores `r` if some run has that much free space, and 0 otherwise. Each internal node
    stores the maximum of its subtree, so a single descent finds the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, run: range) -> None:
        if free_space and run:
            self._runs[free_space].append(run)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        run = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, run

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        encoded.flatten().to_numpy().view("<u4"), np.cumsum(token_counts), eos_id
    )
    piece_counts = token_counts // capacity + 1
    first_lengths = token_counts % capacity + 1
    doc_indices = sizes_to_parent_indices(piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    lengths = np.where(piece_indices == 0, first_lengths[doc_indices], capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": first_lengths[doc_indices] + piece_indices * capacity - lengths,
            "length": lengths,
            "token_ids": to_binary_array(token_ids, sizes_to_offsets(lengths)),
        }
    )


def _pad_batch(batch: pa.RecordBatch, capacity: int, pad_id: int) -> pa.RecordBatch:
    token_bytes, byte_offsets = to_bytes_and_offsets(batch["token_ids"])
    token_counts = np.diff(byte_offsets) // 4
    if token_counts.max() > capacity:
        raise ValueError(
            f"A sequence of {token_counts.max()} ids does not fit into {capacity}."
        )
    is_token = np.arange(capacity) < token_counts[:, None]

    def pad(values: np.ndarray, pad_value: int) -> pa.ListArray:
        padded = np.full(is_token.shape, pad_value, np.int32)
        padded[is_token] = values
        return to_list_array(padded.ravel(), capacity * np.arange(len(batch) + 1))

    piece_counts = batch["lengths"].value_lengths().to_numpy()
    lengths = batch["lengths"].flatten().to_numpy()
    piece_indices = sizes_to_parent_indices(lengths)
    segment_ids = (
        1
        + np.arange(len(lengths))
        - sizes_to_offsets(piece_counts)[sizes_to_parent_indices(piece_counts)]
    )
    return pa.record_batch(
        {
            "sequence_id": batch["sequence_id"],
            "input_ids": pad(token_bytes.view("<i4"), pad_id),
            "position_ids": pad(
                np.arange(len(piece_indices))
                - sizes_to_offsets(lengths)[piece_indices],
                0,
            ),
            "segment_ids": pad(segment_ids[piece_indices], 0),
        }
    )
