"""SentencePiece encoding, using Viterbi search with shared prefixes, and decoding."""

from __future__ import annotations

import io
from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import pairwise
from math import inf
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from pitchside.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    to_list_array,
    objects,
    slice_batches,
    chunk_ranges,
)
from pitchside.llm.steps import select_texts
from pitchside.llm.word_cache import WordCache, broadcast_model

_WORD_BOUNDARY_MARKER = "▁"
# SentencePiece scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_SIZE = 1 << 18
# Protobuf field numbers and enum values used in the model file.
_PIECE, _TRAINER_SPEC, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5

# (score, id of the last piece, length of the last piece)
_ViterbiStep = tuple[float, int, int]
_NO_PIECE = -1


def encode_pieces(
    docs: DataFrame, model_path: str, carried: Sequence[str] = (), check: bool = True
) -> DataFrame:
    """Tokenize each row and return `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

    Token ids match SentencePiece's output for unigram and BPE models. Models with user-defined
    symbols or pieces that span words are rejected. `round_trip` indicates whether the ids decode
    to the original text, and is null if `check` is disabled. The round trip fails if normalisation
    changes the text, or if the text contains the marker U+2581, which decodes as a space. The
    `carried` columns are passed through at the end of each row.

    Null and empty texts produce no tokens. Rows are encoded independently, regardless of id, and
    each needs about 20 times its text size in memory. Empty input returns an empty DataFrame.

    Each task sorts its uncached words, which is equivalent to visiting the leaves of their trie
    from left to right. It keeps the best segmentation of every prefix on the current path, so only
    the characters after the prefix shared with the previous word need to be processed.
    """
    model = broadcast_model(docs.sparkSession, model_path)
    is_bpe = _is_bpe(model.value)
    texts_df = select_texts(docs, *map(col, carried))
    base_ddl = (
        "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean"
    )
    schema = StructType([*StructType.fromDDL(base_ddl), *texts_df.schema[2:]])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(model.value)
        word_cache = WordCache(
            vocabulary.cuts, _ViterbiSegmenter(vocabulary, is_bpe).encode
        )
        for batch in slice_batches(batches):
            doc_ids, texts, *passthrough = batch.columns
            ids = word_cache.encode(vocabulary.marked(texts))
            round_trip = pc.equal(
                vocabulary.decode(ids) if check else pa.scalar(None, texts.type), texts
            )
            columns = [
                doc_ids,
                ids,
                ids.value_lengths().cast(pa.int64()),
                round_trip,
                *passthrough,
            ]
            yield pa.record_batch(columns, schema.names)

    return texts_df.mapInArrow(encode_batches, schema)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `token_ids` and return `doc_id` and `text`.

    A null list is treated as empty. Control ids decode to the empty string, null and unknown ids
    to the model's unknown-piece symbol, and invalid UTF-8 bytes to U+FFFD. Empty input returns an
    empty DataFrame.
    """
    model = broadcast_model(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(model.value)
        for batch in batches:
            doc_ids, ids = batch.columns
            for start, stop in chunk_ranges(
                ids.value_lengths().to_numpy(), SLICE_BYTES // 4
            ):
                columns = [doc_ids[start:stop], vocabulary.decode(ids[start:stop])]
                yield pa.record_batch(columns, ["doc_id", "text"])

    tokens_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(CAST(token_ids AS array<int>), array()) AS token_ids",
    )
    return tokens_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def _is_bpe(model: bytes) -> bool:
    """Return True for a BPE model and False for unigram. The library does not expose the type."""
    model_type = _UNIGRAM
    for field_number, value in _fields(model):
        if field_number == _PIECE and dict(_fields(value)).get(_TYPE) in (
            _USER_DEFINED,
            _UNUSED,
        ):
            raise ValueError("The model has user-defined or unused pieces.")
        if field_number == _TRAINER_SPEC:
            model_type = dict(_fields(value)).get(_TYPE, model_type)
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("The model is neither a unigram nor a BPE model.")
    return model_type == _BPE


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        yield field_number, (
            stream.read(fixed_size or read_varint()) if wire_type else read_varint()
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts. Each run of boundary markers starts a new word."""
    first, second, third = _WORD_BOUNDARY_MARKER.encode()
    is_marker = np.zeros(len(data) + 3, bool)
    is_marker[3:-2] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return is_marker[3:] & ~is_marker[:-3]


def _common_prefix_lengths(words: list[str]) -> list[int]:
    """Return each word's common prefix length with the previous word. Words must be non-empty."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    starts = sizes_to_offsets(lengths)[:-1].astype(np.int32)
    positions = np.arange(len(code_points), dtype=np.int32)
    prev_lengths = np.insert(lengths[:-1], 0, 0)
    positions[
        code_points == code_points[positions - np.repeat(prev_lengths, lengths)]
    ] = len(code_points)
    return np.minimum.reduce(
        [np.minimum.reduceat(positions, starts) - starts, lengths, prev_lengths]
    ).tolist()


class _BoundedCache(dict):
    """Memoization cache that computes values on first lookup and is cleared when full."""

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        return self.setdefault(key, self._compute(key))


class _Vocabulary:
    """A model's vocabulary. SentencePiece is only used to load the model and normalise text.

    Known pieces use their model id. Unknown characters get an internal piece id equal to the
    vocabulary size plus their code point.
    """

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self.unknown = processor.unk_id()
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        self._pieces = processor.id_to_piece(list(range(len(processor))))
        surfaces = []
        for piece_id, piece in enumerate(self._pieces):
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif piece_id == self.unknown or processor.is_control(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self.ids[piece] = piece_id
                surfaces.append(piece.replace(_WORD_BOUNDARY_MARKER, " ").encode())
        if any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in self.ids
        ):
            raise ValueError("The model has pieces that span words.")
        self.scores = dict(zip(self.ids, processor.get_score(list(self.ids.values()))))
        self._surfaces = pa.array(surfaces, pa.binary())
        self._prefix = (
            b" " if processor.normalize("a").startswith(_WORD_BOUNDARY_MARKER) else b""
        )
        self._spells_line_feeds = bool(self.byte_ids) and "\n" not in "".join(self.ids)

    def number(self, piece: str) -> int:
        return self.ids[piece] if piece in self.ids else len(self._pieces) + ord(piece)

    def piece(self, piece_id: int) -> str:
        if piece_id >= len(self._pieces):
            return chr(piece_id - len(self._pieces))
        return "" if piece_id == _NO_PIECE else self._pieces[piece_id]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts. A newline that always uses byte fallback is its own word."""
        is_word_start = _find_word_starts(data)
        if self._spells_line_feeds:
            is_newline = data == ord("\n")
            is_word_start[1:] |= is_newline[1:] | is_newline[:-1]
        return is_word_start

    def marked(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._model.normalize(text) for text in objects(texts.cast(pa.binary()))
        ]
        return pa.array(normalized, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        piece_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_ids = np.where(
            (piece_ids >= 0) & (piece_ids < len(self._surfaces)),
            piece_ids,
            self.unknown,
        )
        surfaces = to_list_array(
            self._surfaces.take(piece_ids),
            sizes_to_offsets(ids.value_lengths().to_numpy()),
        )
        joined = objects(pc.binary_join(surfaces, b""))
        texts = [
            text.removeprefix(self._prefix).decode(errors="replace") for text in joined
        ]
        return pa.array(texts, pa.string())

    def spelled(self, piece_ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Convert internal piece ids to a list of token ids per word, delimited by `offsets`.

        Unknown characters use byte fallback. If the model has no byte pieces, each run of unknown
        characters collapses to a single unknown token.
        """
        if not self.byte_ids:
            is_known = piece_ids < len(self._pieces)
            keep_mask = is_known | np.roll(is_known, 1)
            keep_mask[offsets[:-1]] = True
            return to_list_array(
                np.where(is_known, piece_ids, self.unknown)[keep_mask],
                sizes_to_offsets(keep_mask)[offsets],
            )
        dict_encoded = pa.array(piece_ids).dictionary_encode()
        ids_per_piece = [
            (
                [self.ids[piece]]
                if piece in self.ids
                else [*map(self.byte_ids.get, piece.encode())]
            )
            for piece in map(self.piece, dict_encoded.dictionary.to_numpy().tolist())
        ]
        ids = pa.array(ids_per_piece, pa.list_(pa.int32())).take(dict_encoded.indices)
        return to_list_array(
            ids.flatten(), sizes_to_offsets(ids.value_lengths().to_numpy())[offsets]
        )


class _ViterbiSegmenter:
    """Finds the best segmentation of words. Each trie node stores a forward score and last piece.

    In a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks,
    so summing them would produce different ids from those the model was trained on. The BPE
    segmentation is the only one in which every adjacent pair of pieces, encoded in isolation,
    yields the same two pieces. A BPE step therefore scores 0 for such a pair and negative infinity
    otherwise.
    """

    def __init__(self, vocabulary: _Vocabulary, is_bpe: bool) -> None:
        self._vocabulary = vocabulary
        self._scores = vocabulary.scores
        self._prefixes = {
            piece[:n] for piece in self._scores for n in range(len(piece))
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._is_bpe, self._best = is_bpe, (
            self._best_by_merges if is_bpe else self._best_by_sum
        )
        self._advance, self._follows = _BoundedCache(self._endings), _BoundedCache(
            self._stay_apart
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        transitions = self._advance
        select_best_step = self._best
        unsorted_words = pa.array(words, pa.string())
        order = pc.sort_indices(unsorted_words).to_numpy()
        sorted_words = objects(unsorted_words.take(order))
        path = [(0.0, _NO_PIECE, 0)]
        suffixes = [""]
        reversed_ids = []
        ends = [0]
        for word, prefix_length in zip(
            sorted_words, _common_prefix_lengths(sorted_words)
        ):
            del path[prefix_length + 1 :], suffixes[prefix_length + 1 :]
            suffix = suffixes[-1]
            for character in word[prefix_length:]:
                suffix, multi_char_steps, char_step = transitions[suffix + character]
                suffixes.append(suffix)
                path.append(select_best_step(path, multi_char_steps, char_step))

            end = len(word)
            while end:
                _, piece_id, length = path[end]
                reversed_ids.append(piece_id)
                end -= length
            ends.append(len(reversed_ids))
        # Reversing the list restores the piece order within each word but puts the last word first.
        piece_ids = np.array(reversed_ids[::-1], np.int32)
        offsets = ends[-1] - np.array(ends[::-1])
        return self._vocabulary.spelled(piece_ids, offsets).take(
            np.argsort(order[::-1])
        )

    def _endings(self, text: str) -> tuple[str, tuple[_ViterbiStep, ...], _ViterbiStep]:
        """Return the longest suffix of `text` that can extend to a piece, and the candidate steps.

        The candidates are the multi-character pieces that `text` ends with, longest first, and its
        last character alone.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        longest_suffix = next(suffix for suffix in suffixes if suffix in self._prefixes)
        *multi_char_steps, char_step = (
            self._step(suffix)
            for suffix in suffixes
            if len(suffix) == 1 or suffix in self._scores
        )
        return longest_suffix, tuple(multi_char_steps), char_step

    def _step(self, piece: str) -> _ViterbiStep:
        score = 0.0 if self._is_bpe else self._scores.get(piece, self._unknown_score)
        return score, self._vocabulary.number(piece), len(piece)

    def _best_by_sum(
        self,
        path: list[_ViterbiStep],
        multi_char_steps: tuple[_ViterbiStep, ...],
        char_step: _ViterbiStep,
    ) -> _ViterbiStep:
        steps = (*multi_char_steps, char_step)
        candidates = (
            (path[-length][0] + score, piece_id, length)
            for score, piece_id, length in steps
        )
        return max(candidates, key=itemgetter(0))

    def _best_by_merges(
        self,
        path: list[_ViterbiStep],
        multi_char_steps: tuple[_ViterbiStep, ...],
        char_step: _ViterbiStep,
    ) -> _ViterbiStep:
        for step in multi_char_steps:
            _, piece_id, length = step
            if self._follows[path[-length][1] << 32 | piece_id]:
                return step
        return char_step

    def _stay_apart(self, packed_pair: int) -> bool:
        """Check whether BPE on two concatenated pieces yields the second as its last token."""
        prev_piece, piece = map(self._vocabulary.piece, divmod(packed_pair, 1 << 32))
        get_score = self._scores.get
        symbols = list(prev_piece + piece)
        merge_scores = [
            get_score(left + right, -inf) for left, right in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], -inf
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], -inf
                )
        return symbols[-1] == piece
