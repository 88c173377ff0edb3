"""TF-IDF weighted word shingle profiles and weighted MinHash (consistent weighted sampling)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from pitchside.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    splitmix64,
    span_hashes,
    split_words,
    count_terms,
    window_starts,
)
from pitchside.llm.blocks import (
    SHARD_MESSAGE_SCHEMA,
    DocumentBlocks,
    process_shard_requests,
    build_shard_requests,
    assign_shards,
)
from pitchside.llm.steps import KEY_TYPE, row_key, select_texts

_DOC_FREQUENCY_DTYPE = np.dtype([("shingle", "<u8"), ("documents", "<u4")])
_SHINGLE_BATCH_SIZE = 96
_NUM_QUANTILES = 1 << 16


def build_shingle_profiles(
    docs: DataFrame, shingle_size: int, threshold: float, block_bytes: int
) -> DataFrame:
    """Build a shingle profile for each distinct row, with its `key` and number of `copies`.

    A shingle's weight is `1 + ln(term frequency)` times `1 + ln((1 + rows) / (1 + doc frequency))`.
    Sublinear term frequency stops a heavily repeated line from dominating the rest of its text.

    `own` is the total weight of the shingles unique to the row. `shared` is that of the rest, which
    are stored in `shingles` (ascending 64-bit hashes) and `weights` (32-bit floats). `n_own` and
    `n_shared` are the corresponding counts. `content` is a digest of all shingles and their counts.

    Weighted similarity is at most `shared / (shared + own)`, and unweighted similarity at most the
    same ratio of counts. If both are below `threshold`, `content` is null and the lists are empty.
    """
    blocks = DocumentBlocks.of(select_texts(docs, row_key(docs)), block_bytes)
    profiler = _ShingleProfiler(shingle_size, threshold, blocks.count, blocks.documents)
    doc_freqs = process_shard_requests(
        blocks.each(profiler.count, SHARD_MESSAGE_SCHEMA), _DOC_FREQUENCY_DTYPE, _totals
    )
    schema = (
        f"key {KEY_TYPE}, copies bigint, content binary, own double, shared double, "
        "n_own bigint, n_shared bigint, shingles binary, weights binary"
    )
    return blocks.each_with(doc_freqs, np.float32, profiler.profile, schema)


def can_reach_threshold(
    threshold: float, shared: np.ndarray | float, unique: np.ndarray | float
):
    """Check whether a text's similarity can reach `threshold`; its `unique` part never matches."""
    return shared >= threshold * (shared + unique)


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010), in `bands` LSH bands of `rows` samples.

    Two weighted sets give the same sample with a probability equal to their weighted Jaccard
    similarity. The three random variables for each (shingle, sample) pair derive from one hash, so
    they are consistent across documents. Each is discretised to 65,536 quantiles.
    """

    def __init__(self, bands: int, rows: int) -> None:
        self._bands = bands
        self._seeds = splitmix64(np.arange(1, bands * rows + 1, dtype=np.uint64))
        grid = np.linspace(0, 20, 1 << 18)
        probabilities = (np.arange(_NUM_QUANTILES) + 0.5) / _NUM_QUANTILES
        gamma = np.interp(probabilities, 1 - (1 + grid) * np.exp(-grid), grid)
        self._gamma = gamma.astype(np.float32)
        self._log_gamma = np.log(gamma).astype(np.float32)

    def band_keys(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sample_idx = np.arange(len(self._seeds))
        min_cost = np.full(len(sample_idx), np.inf, np.float32)
        signature = np.zeros(len(sample_idx), np.int64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            bits = splitmix64(self._seeds[:, None] + shingles[batch]).view(np.uint16)
            r = self._gamma.take(bits[:, 0::4])
            beta = bits[:, 1::4] / np.float32(_NUM_QUANTILES)
            level = np.floor(np.log(weights[batch]) / r + beta)
            cost = self._log_gamma.take(bits[:, 2::4]) - r * (level - beta + 1)
            best = cost.argmin(axis=1)
            sample = shingles[batch][best].view(np.int64) + level[
                sample_idx, best
            ].astype(np.int64)
            signature = np.where(cost[sample_idx, best] < min_cost, sample, signature)
            min_cost = np.minimum(cost[sample_idx, best], min_cost)
        return self._keys(signature.view(np.uint64))

    def plain_band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the band keys for unweighted MinHash, where each sample is the minimum hash."""
        signature = np.full(len(self._seeds), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = splitmix64(
                self._seeds[:, None] + shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            signature = np.minimum(hashes.min(axis=1), signature)
        return self._keys(signature)

    def _keys(self, signature: np.ndarray) -> np.ndarray:
        hashes = splitmix64(signature ^ self._seeds)
        return hashes.reshape(self._bands, -1).sum(axis=1).view(np.int64)


@dataclass(frozen=True)
class _ShingleProfiler:
    size: int
    threshold: float
    shards: int
    documents: int

    def count(self, block: pa.RecordBatch) -> pa.Table:
        """Compute each shingle's document frequency within the block."""
        shingles, doc_idx, term_idx, _ = self._shingles(block)
        doc_freqs = np.empty(len(shingles), _DOC_FREQUENCY_DTYPE)
        doc_freqs["shingle"] = shingles
        doc_freqs["documents"] = np.bincount(
            term_idx, block["copies"].to_numpy()[doc_idx]
        )
        return build_shard_requests(
            block, assign_shards(shingles, self.shards), doc_freqs
        )

    def profile(self, block: pa.RecordBatch, doc_freqs: np.ndarray) -> pa.Table:
        shingles, doc_idx, term_idx, counts = self._shingles(block)
        idf = 1 + np.log((1 + self.documents) / (1 + doc_freqs.astype(np.float64)))
        weights = ((1 + np.log(counts)) * idf[term_idx]).astype(np.float32)
        shingles, is_shared = shingles[term_idx], doc_freqs[term_idx] > 1
        shared = np.bincount(doc_idx, weights * is_shared)
        unique = np.bincount(doc_idx, weights * ~is_shared)
        n_shared = np.bincount(doc_idx[is_shared], minlength=len(block))
        n_unique = np.bincount(doc_idx[~is_shared], minlength=len(block))
        is_candidate = can_reach_threshold(self.threshold, shared, unique)
        is_candidate |= can_reach_threshold(self.threshold, n_shared, n_unique)
        digests = [
            (
                xxhash.xxh3_128_digest(
                    shingles[start:stop].tobytes() + counts[start:stop].tobytes()
                )
                if needs_digest
                else None
            )
            for needs_digest, (start, stop) in zip(
                is_candidate, pairwise(sizes_to_offsets(np.bincount(doc_idx)))
            )
        ]
        output_mask = is_shared & is_candidate[doc_idx]
        offsets = sizes_to_offsets(
            np.bincount(doc_idx[output_mask], minlength=len(block))
        )
        return pa.table(
            {
                "key": pa.StructArray.from_arrays(
                    block["key"].flatten(), block["key"].type.names
                ),
                "copies": block["copies"],
                "content": pa.array(digests, pa.binary()),
                "own": unique,
                "shared": shared,
                "n_own": n_unique,
                "n_shared": n_shared,
                "shingles": to_binary_array(shingles[output_mask], offsets),
                "weights": to_binary_array(weights[output_mask], offsets),
            }
        )

    def _shingles(self, block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return the block's distinct shingles and its sparse (document, term, count) arrays."""
        words, offsets = split_words(pc.utf8_lower(block["text"]))
        n_shingles = np.maximum(np.diff(offsets) - self.size + 1, 1)
        doc_idx = sizes_to_parent_indices(n_shingles)
        starts = window_starts(offsets, n_shingles)
        hashes = span_hashes(
            words, starts, np.minimum(starts + self.size, offsets[doc_idx + 1])
        )
        shingles, term_idx = np.unique(hashes, return_inverse=True)
        return shingles, *count_terms(doc_idx, term_idx)


def _totals(found: np.ndarray) -> np.ndarray:
    _, term_idx = np.unique(found["shingle"], return_inverse=True)
    return np.bincount(term_idx, found["documents"]).astype(np.float32)[term_idx]
