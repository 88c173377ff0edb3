"""Word-level cache for tokenising each distinct word once per task."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from pitchside.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    objects,
)

MAX_MODEL_BYTES = 256 << 20
_MAX_CACHE_BYTES = 32 << 20


def broadcast_model(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Read a tokenizer file on the driver and broadcast it to the executors."""
    if os.path.getsize(path) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer.")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class WordCache:
    """Encodes texts word by word, using a size-bounded cache of token ids.

    `find_boundaries` marks the bytes before which a token always ends. `encode_words` returns the
    token ids of the words between those boundaries, and is only called for cache misses.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], pa.ListArray],
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.append(self._find_cuts(data), True)
        # A boundary before a text's last byte may depend on the first byte of the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache_idx = self._places(to_binary_array(data, word_offsets))
        ids = self._ids.take(cache_idx)
        token_offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        return to_list_array(
            ids.flatten(), token_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any missing words."""
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_miss = cache_idx < 0
        if is_miss.any():
            new_words = words.filter(is_miss).dictionary_encode()
            cache_idx[is_miss] = new_words.indices.to_numpy() + len(self._words)
            ids = self._encode_words(objects(new_words.dictionary.cast(pa.string())))
            self._words = pa.concat_arrays([self._words, new_words.dictionary])
            self._ids = pa.concat_arrays([self._ids, ids])
        return cache_idx

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
