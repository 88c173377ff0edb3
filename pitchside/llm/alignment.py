"""Align the tokens that two tokenizers, A and B, produce for the same text.

Model distillation and token label transfer both require knowing which tokens cover the same bytes.
A **group** ends wherever an A token and a B token end at the same byte offset. Within a group,
every A token has a **link** to every B token.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from sentencepiece import SentencePieceProcessor

from pitchside.core.scratch import checkpointed
from pitchside.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    objects,
    sizes_to_parent_indices,
    slice_batches,
    chunk_ranges,
    count_terms,
)
from pitchside.llm.byte_level import build_text_encoder, token_bytes
from pitchside.llm.steps import scratch, select_texts
from pitchside.llm.word_cache import WordCache, broadcast_model

_LIST_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
# Two token ids and a row index within a slice fit into one 64-bit key.
_TOKEN_ID_BITS = 21
_TOKEN_ID_MASK = (1 << _TOKEN_ID_BITS) - 1
_PACK_PAIR_SQL = f"shiftleft(bigint(a_id), {_TOKEN_ID_BITS}) + b_id AS pair"
_UNPACK_PAIR_SQL = (
    f"int(shiftright(pair, {_TOKEN_ID_BITS})) AS a_id",
    f"int(pair & {_TOKEN_ID_MASK}) AS b_id",
)
_TOKENS_PER_SLICE = 1 << 16


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, packed: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, token ids (`a_ids`, `b_ids`) and token counts per group.

    The counts are in `a_sizes` and `b_sizes`. If `packed`, each list is encoded as a binary value of
    little-endian 32-bit integers, which Spark transfers several times faster. The functions below
    accept either format.

    Each path points to a byte-level `tokenizers` file or a SentencePiece model. SentencePiece
    prepends a space to the text, so one is also prepended for byte-level tokenizers. No special
    tokens are added, and special token strings in the input are treated as plain text.

    Each token points to the last token it overlaps on the other side. These pointers lead to the
    end of the group, which pointer doubling reaches in a logarithmic number of steps.

    All four lists are empty if the text is null or empty, or if either side's tokens do not decode
    back to its exact bytes. Rows are aligned independently, regardless of id, and each needs memory
    of about sixty times its text size. Empty input produces empty output.
    """
    models = [broadcast_model(docs.sparkSession, path) for path in (a_path, b_path)]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = (_AlignmentTokenizer(model.value) for model in models)
        for batch in slice_batches(batches):
            texts = pc.binary_join_element_wise("", batch["text"], " ")
            a_ids, b_ids = a.encode(texts), b.encode(texts)
            for start, stop in chunk_ranges(
                _list_lengths(a_ids) + 1, _TOKENS_PER_SLICE
            ):
                aligned = _align_texts(
                    texts[start:stop], a, a_ids[start:stop], b, b_ids[start:stop]
                )
                columns = map(_pack_lists, aligned) if packed else aligned
                yield pa.record_batch(
                    [batch["doc_id"][start:stop], *columns], ["doc_id", *_LIST_COLUMNS]
                )

    column_type = "binary" if packed else "array<int>"
    schema = ", ".join(
        ["doc_id bigint", *(f"{name} {column_type}" for name in _LIST_COLUMNS)]
    )
    return select_texts(docs).mapInArrow(align_partition, schema)


def explode_token_groups(alignments: DataFrame, a_path: str) -> DataFrame:
    """Return one row per group, with its `doc_id`, zero-based `group_number` and spans.

    `a_ids` and `b_ids` are the group's tokens, at token offsets `a_start` and `b_start` in the
    document. Both sides decode to the same `bytes`, which begin at `byte_start` in the
    space-prefixed text and may be a partial character. `a_path` must be the tokenizer passed to
    `align_tokens` as A.

    Rows without tokens produce no groups. Rows are exploded independently, regardless of id, and
    without a shuffle. Other columns are ignored. Empty input produces empty output.
    """
    model = broadcast_model(alignments.sparkSession, a_path)

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        a = _AlignmentTokenizer(model.value)
        return (
            _compute_group_spans(batch, a) for batch in _slice_by_token_count(batches)
        )

    schema = (
        "doc_id bigint, group_number bigint, a_start bigint, a_ids array<int>, b_start bigint, "
        "b_ids array<int>, byte_start bigint, bytes binary"
    )
    return alignments.select("doc_id", *_LIST_COLUMNS).mapInArrow(
        explode_partition, schema
    )


def count_links(alignments: DataFrame) -> DataFrame:
    """Return the document frequency (`documents`) and `is_best` for each linked (`a_id`, `b_id`).

    `is_best` marks the most frequent pair for each `a_id`, including ties. Duplicate rows count as
    separate documents. Counts are pre-aggregated map-side, and the number of pairs per id is bounded
    by the other vocabulary's size, so frequent ids do not cause skew.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_by_token_count(batches):
            links = _extract_links(batch)
            keys = np.sort(links.pairs << _TOKEN_ID_BITS | links.rows)
            doc_pairs = keys[np.diff(keys, prepend=-1) > 0] >> _TOKEN_ID_BITS
            yield pa.record_batch(
                [*np.unique(doc_pairs, return_counts=True)], ["pair", "documents"]
            )

    partial_counts = alignments.select(*_LIST_COLUMNS).mapInArrow(
        count_partition, "pair bigint, documents bigint"
    )
    return (
        partial_counts.groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .selectExpr(*_UNPACK_PAIR_SQL, "documents")
        .selectExpr(
            "*", "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
        )
    )


def describe_alignments(
    alignments: DataFrame, max_broadcast_pairs: int = 500_000
) -> DataFrame:
    """Summarize each row's alignment size and the corpus-wide frequency of its links.

    Returns `doc_id`, `n_a`, `n_b`, `n_groups` and `n_links`; `n_best`, the number of links whose
    pair is best in `count_links`; `count_sum`, the sum of `documents` over all links; and
    `groups_sha256`, a digest of the ids serialized as `a1,a2|b1;a3|b2,b3`. Rows without tokens get
    zeros and an empty digest.

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast. The remaining links go
    through a sort-merge join, which then has no hot keys.
    """
    spark = alignments.sparkSession
    with scratch(spark, wide_rows=True) as stage:
        alignments = stage(alignments.select("doc_id", *_LIST_COLUMNS))
        counts = stage(
            count_links(alignments).selectExpr(_PACK_PAIR_SQL, "documents", "is_best")
        )
        broadcast_pairs = spark.sparkContext.broadcast(
            _select_frequent_pairs(counts, max_broadcast_pairs).toArrow()
        )

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frequent_pairs = broadcast_pairs.value.to_pandas().set_index("pair")
            return (
                _summarize_batch(batch, frequent_pairs)
                for batch in _slice_by_token_count(batches)
            )

        base_columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
        schema = ", ".join(
            f"{name} bigint" for name in [*base_columns, "n_best", "count_sum"]
        )
        schema += (
            ", groups_sha256 string, rare array<struct<pair bigint, links bigint>>"
        )
        summaries = alignments.mapInArrow(summarize_partition, schema)
        summaries = stage(summaries.withColumn("number", monotonically_increasing_id()))
        rare_totals = (
            summaries.selectExpr("number", "inline(rare)")
            .join(counts.hint("merge"), "pair")
            .groupBy("number")
            .agg(
                expr("sum(if(is_best, links, 0)) AS rare_best"),
                expr("sum(documents * links) AS rare_sum"),
            )
        )
        return checkpointed(
            summaries.join(rare_totals.hint("merge"), "number", "left").selectExpr(
                *base_columns,
                "n_best + coalesce(rare_best, 0) AS n_best",
                "count_sum + coalesce(rare_sum, 0) AS count_sum",
                "groups_sha256",
            )
        )


def compute_group_labels(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each token with the index of its group's last A token, given the end byte offsets."""
    n_a = len(a_ends)
    to_b = np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    # Tokens that end at the same offset would form a cycle, so the A token points to itself.
    from_a = np.where(b_ends[to_b] == a_ends, np.arange(n_a), n_a + to_b)
    successors = np.concatenate([from_a, to_a])
    while ((doubled := successors[successors]) != successors).any():
        successors = doubled
    return successors[:n_a], successors[n_a:]


class _AlignmentTokenizer:
    """Task-local tokenizer wrapper. Input texts must already have a leading space."""

    def __init__(self, model: bytes) -> None:
        if model.startswith(b"{"):
            vocab_bytes = token_bytes(model.decode())
            self.encode = build_text_encoder(model.decode(), special_as_text=True)
        else:
            processor = SentencePieceProcessor(model_proto=model)
            vocab_bytes = [
                _piece_bytes(processor, token_id) for token_id in range(len(processor))
            ]

            def encode(texts: list[str]) -> pa.ListArray:
                ids = processor.encode([text[1:] for text in texts], num_threads=1)
                return pa.array(ids, pa.list_(pa.int32()))

            if any(b" " in token.lstrip(b" ") for token in vocab_bytes):
                self.encode = lambda texts: encode(objects(texts))
            else:
                self.encode = WordCache(_find_word_starts, encode).encode
        if len(vocab_bytes) > _TOKEN_ID_MASK:
            raise ValueError(f"A vocabulary may have {_TOKEN_ID_MASK} entries.")
        self._surfaces = pa.array(vocab_bytes, pa.binary())
        self._widths = pc.binary_length(self._surfaces).to_numpy()

    def spelling(self, ids: pa.ListArray) -> pa.Array:
        tokens = to_list_array(
            self._surfaces.take(ids.flatten()), sizes_to_offsets(_list_lengths(ids))
        )
        return pc.binary_join(tokens, b"")

    def spells(self, ids: pa.ListArray, texts: pa.Array) -> pa.Array:
        return pc.equal(self.spelling(ids), texts.cast(pa.binary()))

    def ends(self, ids: pa.ListArray) -> np.ndarray:
        return np.cumsum(self._widths[_flatten_values(ids)], dtype=np.int64)


class _TokenLinks(NamedTuple):
    """Distinct token id pairs per group, with their row indices and link counts."""

    rows: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray


def _piece_bytes(processor: SentencePieceProcessor, token_id: int) -> bytes:
    piece = processor.id_to_piece(token_id)
    if processor.is_byte(token_id):
        return bytes.fromhex(piece[3:-1])
    return piece.replace("▁", " ").encode()


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask marking the first space in each run of spaces."""
    return np.diff(data == ord(" "), prepend=False) & (data == ord(" "))


def _pack_lists(column: pa.ListArray) -> pa.Array:
    return to_binary_array(
        _flatten_values(column), sizes_to_offsets(_list_lengths(column))
    )


def _unpack_lists(column: pa.Array) -> pa.Array:
    if not pa.types.is_binary(column.type):
        return column
    data, offsets = to_bytes_and_offsets(column)
    return to_list_array(data.view("<i4"), offsets // 4)


def _flatten_values(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy()


def _list_lengths(column: pa.ListArray) -> np.ndarray:
    return column.value_lengths().to_numpy().astype(np.int64)


def _align_texts(
    texts: pa.Array,
    a: _AlignmentTokenizer,
    a_ids: pa.ListArray,
    b: _AlignmentTokenizer,
    b_ids: pa.ListArray,
) -> list[pa.ListArray]:
    """Align the texts as one sequence, which is safe as both sides end each text at the same byte."""
    round_trips = pc.and_(a.spells(a_ids, texts), b.spells(b_ids, texts))
    is_valid = pc.and_(round_trips, pc.not_equal(texts, ""))
    empty_list = pa.scalar([], a_ids.type)
    a_ids, b_ids = (pc.if_else(is_valid, ids, empty_list) for ids in (a_ids, b_ids))
    labels = compute_group_labels(a.ends(a_ids), b.ends(b_ids))
    group_ends = np.flatnonzero(labels[0] == np.arange(len(labels[0])))
    offsets = np.searchsorted(group_ends, sizes_to_offsets(_list_lengths(a_ids)))
    sizes = (np.bincount(side)[group_ends].astype(np.int32) for side in labels)
    return [a_ids, b_ids, *(to_list_array(side, offsets) for side in sizes)]


def _slice_by_token_count(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = pa.record_batch(
            [*map(_unpack_lists, batch.columns)], batch.column_names
        )
        for start, stop in chunk_ranges(
            _list_lengths(batch["a_ids"]) + 1, _TOKENS_PER_SLICE
        ):
            yield batch.slice(start, stop - start)


def _compute_group_spans(
    batch: pa.RecordBatch, a: _AlignmentTokenizer
) -> pa.RecordBatch:
    group_counts = _list_lengths(batch["a_sizes"])
    rows = sizes_to_parent_indices(group_counts)
    first_groups = sizes_to_offsets(group_counts)[rows]

    def get_start_offsets(sizes: np.ndarray) -> np.ndarray:
        offsets = sizes_to_offsets(sizes)
        return offsets[:-1] - offsets[first_groups]

    spans = {
        "doc_id": batch["doc_id"].take(rows),
        "group_number": np.arange(len(rows)) - first_groups,
    }
    for side in "ab":
        ids, sizes = _flatten_values(batch[f"{side}_ids"]), _flatten_values(
            batch[f"{side}_sizes"]
        )
        spans |= {
            f"{side}_start": get_start_offsets(sizes),
            f"{side}_ids": to_list_array(ids, sizes_to_offsets(sizes)),
        }
    decoded = a.spelling(spans["a_ids"])
    byte_lengths = pc.binary_length(decoded).to_numpy()
    return pa.record_batch(
        spans | {"byte_start": get_start_offsets(byte_lengths), "bytes": decoded}
    )


def _extract_links(batch: pa.RecordBatch) -> _TokenLinks:
    """Extract links, deduplicating ids per group since a repeated character can form a huge group."""
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
        count_terms(
            sizes_to_parent_indices(_flatten_values(batch[f"{side}_sizes"])),
            _flatten_values(batch[f"{side}_ids"]),
        )
        for side in "ab"
    )
    b_offsets = sizes_to_offsets(np.bincount(b_groups))
    fanout = np.diff(b_offsets)[a_groups]
    a_idx = sizes_to_parent_indices(fanout)
    b_idx = (
        np.arange(len(a_idx))
        + (b_offsets[a_groups] - sizes_to_offsets(fanout)[:-1])[a_idx]
    )
    rows = sizes_to_parent_indices(_list_lengths(batch["a_sizes"]))[a_groups[a_idx]]
    return _TokenLinks(
        rows,
        a_ids[a_idx] << _TOKEN_ID_BITS | b_ids[b_idx],
        a_counts[a_idx] * b_counts[b_idx],
    )


def _select_frequent_pairs(counts: DataFrame, max_pairs: int) -> DataFrame:
    """Apply the lowest document frequency threshold (2, 4, 8, ...) that keeps at most `max_pairs`."""
    bit_length = expr("length(bin(documents)) AS level")
    histogram = dict(counts.groupBy(bit_length).count().collect())
    min_bits = 2
    while (
        sum(count for bits, count in histogram.items() if bits >= min_bits) > max_pairs
    ):
        min_bits += 1
    return counts.where(col("documents") >= 1 << min_bits - 1)


def _summarize_batch(
    batch: pa.RecordBatch, frequent_pairs: pd.DataFrame
) -> pa.RecordBatch:
    """Aggregate each row's links found in `frequent_pairs`, and list the others in `rare`."""
    links = _extract_links(batch)
    pair_indices = frequent_pairs.index.get_indexer(links.pairs)
    row_indices = np.arange(len(batch) + 1)
    is_rare = pair_indices < 0
    link_offsets = np.searchsorted(links.rows, row_indices)

    def sum_per_row(column: str) -> np.ndarray:
        factors = np.zeros(len(pair_indices), np.int64)
        factors[~is_rare] = frequent_pairs[column].to_numpy()[pair_indices[~is_rare]]
        return np.diff(sizes_to_offsets(links.weights * factors)[link_offsets])

    rare_links = pa.StructArray.from_arrays(
        [links.pairs[is_rare], links.weights[is_rare]], ["pair", "links"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_a": _list_lengths(batch["a_ids"]),
            "n_b": _list_lengths(batch["b_ids"]),
            "n_groups": _list_lengths(batch["a_sizes"]),
            "n_links": np.diff(sizes_to_offsets(links.weights)[link_offsets]),
            "n_best": sum_per_row("is_best"),
            "count_sum": sum_per_row("documents"),
            "groups_sha256": pa.array(_digests(batch), pa.string()),
            "rare": to_list_array(
                rare_links, np.searchsorted(links.rows[is_rare], row_indices)
            ),
        }
    )


def _digests(batch: pa.RecordBatch) -> list[str]:
    a_ids, b_ids, a_sizes, b_sizes = (
        _flatten_values(batch[name]) for name in _LIST_COLUMNS
    )
    # Each side of a group is a run of ids. "|" (A) or ";" (B) follows the last id, "," the others.
    run_lengths = np.column_stack([a_sizes, b_sizes]).ravel()
    sides = np.tile([0, 1], len(a_sizes))
    from_b = np.repeat(sides.astype(bool), run_lengths)
    codes = np.empty(len(from_b), np.int32)
    codes[~from_b], codes[from_b] = 3 * a_ids, 3 * b_ids
    codes[np.cumsum(run_lengths) - 1] += 1 + sides
    encoded = pa.array(codes).dictionary_encode()
    fragments = [
        b"%d%c" % (code // 3, b",|;"[code % 3]) for code in objects(encoded.dictionary)
    ]
    serialized, token_offsets = to_bytes_and_offsets(
        pa.array(fragments, pa.binary()).take(encoded.indices)
    )
    row_offsets = token_offsets[
        sizes_to_offsets(_list_lengths(batch["a_ids"]) + _list_lengths(batch["b_ids"]))
    ]
    return [
        sha256(serialized[start : stop - 1]).hexdigest() if start < stop else ""
        for start, stop in pairwise(row_offsets)
    ]
