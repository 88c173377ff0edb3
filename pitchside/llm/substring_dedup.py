"""Cross-document substring deduplication with a count-min sketch prefilter."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from pitchside.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    objects,
    sizes_to_parent_indices,
    splitmix64,
    span_hashes,
    split_words,
    window_starts,
)
from pitchside.llm.blocks import (
    BLOCK_BYTES,
    SHARD_MESSAGE_SCHEMA,
    DocumentBlocks,
    process_shard_requests,
    build_shard_requests,
    assign_shards,
)
from pitchside.llm.steps import select_texts

_COUNTER_DTYPE = np.dtype([("cell", "<u4"), ("count", "u1")])
_OCCURRENCE_DTYPE = np.dtype(
    [("digest", "<u8", 2), ("doc_id", "<i8"), ("word", "<i4"), ("beaten", "?")]
)
_MAX_DOC_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word: bigint, n_words: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    sketch_rows: int = 2,
    counters_per_byte: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages from each document's `text` that also appear in an earlier document.

    Words are split on ASCII whitespace. A word is removed if it is part of `window` consecutive
    words that also occur in the original text of a document with a smaller id. Repeats within a
    single document are kept. Whitespace after a removed word is also removed; all other whitespace
    is preserved. The result also has `doc_id`, `n_words`, `n_removed` and the zero-based `removed`
    spans.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are not
    deduplicated against each other. Rows with the same id and text count as one document. Empty
    input returns an empty DataFrame.

    First, each block of documents builds a count-min sketch of its windows. The sketches are merged
    per shard, so the merged sketch can scale with the corpus, at `counters_per_byte` in each of its
    `sketch_rows`. A sketch never underestimates, so a window with a count of one is unique. Only
    the remaining candidate windows are then grouped by a 128-bit digest of their words. The sketch
    size affects the number of candidates but never the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    blocks = DocumentBlocks.of(select_texts(docs), block_bytes)
    shard_width = int(blocks.text_bytes * counters_per_byte / blocks.count) + 1
    passes = _DedupPasses(window, sketch_rows, blocks.count, shard_width)
    merged_sketch_df = process_shard_requests(
        blocks.each(passes.sketch, SHARD_MESSAGE_SCHEMA),
        _COUNTER_DTYPE,
        _has_repeated_cell,
    )
    candidates_df = blocks.each_with(
        merged_sketch_df, bool, passes.suspects, SHARD_MESSAGE_SCHEMA
    )
    duplicates_df = process_shard_requests(
        candidates_df, _OCCURRENCE_DTYPE, _find_duplicate_starts
    )
    return blocks.each_with(duplicates_df, np.int32, passes.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _DedupPasses:
    """The three deduplication passes over a block. Each sketch row has `shards * width` counters."""

    window: int
    rows: int
    shards: int
    width: int

    def sketch(self, block: pa.RecordBatch) -> pa.Table:
        """Emit the non-zero counters of the block's local sketch. Counts saturate at two."""
        words, _, starts = self._windows(block)
        cells, counts = np.unique(self._cells(words, starts), return_counts=True)
        counters = np.empty(len(cells), _COUNTER_DTYPE)
        shard_ids = cells // self.width
        counters["cell"], counters["count"] = (
            cells - shard_ids * self.width,
            np.minimum(counts, 2),
        )
        return build_shard_requests(block, shard_ids, counters)

    def suspects(self, block: pa.RecordBatch, is_repeated_cell: np.ndarray) -> pa.Table:
        """Emit candidate windows: those counted at least twice in every merged sketch row."""
        words, doc_indices, starts = self._windows(block)
        _, counter_indices = np.unique(self._cells(words, starts), return_inverse=True)
        is_candidate = (
            is_repeated_cell[counter_indices]
            .reshape(self.rows, len(starts))
            .all(axis=0)
        )
        candidates = np.empty(is_candidate.sum(), _OCCURRENCE_DTYPE)
        candidates["word"] = starts[is_candidate]
        candidates["doc_id"] = (
            block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[doc_indices[is_candidate]]
        )
        candidates["digest"] = self._digests(words, starts[is_candidate])
        candidates["beaten"] = is_local_duplicate = _has_earlier_occurrence(candidates)
        # A window found in an earlier document of this block is already a confirmed duplicate.
        # Any shard can handle it, so spread these evenly to avoid skew from very common passages.
        candidates["digest"][is_local_duplicate] = 0
        shard_ids = assign_shards(candidates["digest"][:, 0], self.shards).astype(
            np.int64
        )
        shard_ids[is_local_duplicate] = (
            np.arange(is_local_duplicate.sum())
            * self.shards
            // max(is_local_duplicate.sum(), 1)
        )
        order = np.argsort(shard_ids, kind="stable")
        return build_shard_requests(block, shard_ids[order], candidates[order])

    def cut(self, block: pa.RecordBatch, duplicate_starts: np.ndarray) -> pa.Table:
        """Remove the block's windows that begin at the word indices in `duplicate_starts`."""
        _, doc_offsets = split_words(block["text"])
        starts = np.sort(duplicate_starts[duplicate_starts >= 0]).astype(np.int64)
        doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
        is_span_start = (np.diff(starts, prepend=0) > self.window) | (
            np.diff(doc_indices, prepend=-1) > 0
        )
        span_starts = (starts - doc_offsets[doc_indices])[is_span_start]
        span_lengths = (
            starts[np.roll(is_span_start, -1)] + self.window - starts[is_span_start]
        )
        span_offsets = np.searchsorted(
            doc_indices[is_span_start], np.arange(len(block) + 1)
        )
        texts = [
            (
                _remove_spans(text, span_starts[low:high], span_lengths[low:high])
                if low < high
                else text
            )
            for text, (low, high) in zip(
                objects(block["text"].cast(pa.binary())), pairwise(span_offsets)
            )
        ]
        removed_spans = pa.StructArray.from_arrays(
            [span_starts, span_lengths], ["first_word", "n_words"]
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": np.diff(doc_offsets),
                "n_removed": np.diff(sizes_to_offsets(span_lengths)[span_offsets]),
                "removed": to_list_array(removed_spans, span_offsets),
            }
        )

    def _windows(
        self, block: pa.RecordBatch
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the block's words, plus the document index and first word index of each window."""
        words, doc_offsets = split_words(block["text"])
        window_counts = np.maximum(np.diff(doc_offsets) - self.window + 1, 0)
        return (
            words,
            sizes_to_parent_indices(window_counts),
            window_starts(doc_offsets, window_counts),
        )

    def _cells(self, words: pa.Array, starts: np.ndarray) -> np.ndarray:
        hashes = span_hashes(words, starts, starts + self.window)
        row_width = self.shards * self.width
        return np.concatenate(
            [
                splitmix64(hashes + row) % row_width + row * row_width
                for row in range(self.rows)
            ]
        )

    def _digests(self, words: pa.Array, starts: np.ndarray) -> np.ndarray:
        joined_words = pc.binary_join(
            to_list_array(words, np.array([0, len(words)])), b" "
        )[0].as_py()
        byte_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
        spans = zip(
            byte_offsets[starts].tolist(),
            (byte_offsets[starts + self.window] - 1).tolist(),
        )
        digests = bytearray()
        for start, stop in spans:
            digests += xxhash.xxh3_128_digest(joined_words[start:stop])
        return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _has_repeated_cell(counters: np.ndarray) -> np.ndarray:
    return (np.bincount(counters["cell"], counters["count"]) >= 2)[counters["cell"]]


def _has_earlier_occurrence(occurrences: np.ndarray) -> np.ndarray:
    """Return a mask of occurrences whose digest also appears in a document with a smaller id."""
    digest_buffer = pa.py_buffer(occurrences["digest"].tobytes())
    dict_encoded = pa.Array.from_buffers(
        pa.binary(16), len(occurrences), [None, digest_buffer]
    ).dictionary_encode()
    group_ids = dict_encoded.indices.to_numpy()
    doc_ids = occurrences["doc_id"].copy()
    min_doc_ids = np.full(len(dict_encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids] < doc_ids


def _find_duplicate_starts(occurrences: np.ndarray) -> np.ndarray:
    """Return each occurrence's first word index if it appears in an earlier document, else -1."""
    return np.where(
        occurrences["beaten"] | _has_earlier_occurrence(occurrences),
        occurrences["word"],
        -1,
    )


def _remove_spans(
    text: bytes, span_starts: np.ndarray, span_lengths: np.ndarray
) -> bytes:
    data = np.frombuffer(text, np.uint8)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    byte_offsets = np.append(
        np.flatnonzero(np.diff(is_word_byte, prepend=False))[::2], len(text)
    )
    retained_ranges = zip(
        [0, *byte_offsets[span_starts + span_lengths]],
        [*byte_offsets[span_starts], len(text)],
    )
    return b"".join(text[start:stop] for start, stop in retained_ranges)
