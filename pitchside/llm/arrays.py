"""Vectorized Arrow and NumPy helpers for processing batches of text within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment `sizes` to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment `sizes`."""
    return np.repeat(np.arange(len(sizes)), sizes)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split segments into index ranges of total size at most `limit`, excluding each one's last."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice `batches` by the byte size of their `text` column to bound memory usage."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data = values.buffers()
    start = np.frombuffer(offsets_buffer, np.int32)[values.offset]
    return np.frombuffer(data, np.uint8, offsets[-1], start), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`, given in elements rather than bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def objects(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace; return the flattened words and each text's offsets into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def build_vocabulary(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, their 64-bit hashes, and each input word's vocabulary index."""
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, objects(encoded.dictionary)), np.uint64
    )
    return encoded.dictionary, hashes, encoded.indices.to_numpy()


def count_terms(
    text_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, term id) pairs and their counts."""
    pairs, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def window_starts(offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the indices of the first `counts` words of each text."""
    return np.arange(counts.sum()) + np.repeat(
        (offsets - sizes_to_offsets(counts))[:-1], counts
    )


def span_hashes(words: pa.Array, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit rolling hash of the words in each [start, stop) span."""
    _, hashes, vocab_indices = build_vocabulary(words)
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(len(words), base, np.uint64))
    inverses = np.cumprod(np.full(len(words) + 1, pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(hashes[vocab_indices] * powers, out=prefix_sums[1:])
    return splitmix64((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
