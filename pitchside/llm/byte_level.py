"""Batch text encoding within a task, using the `tokenizers` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from pitchside.llm.arrays import objects
from pitchside.llm.word_cache import WordCache

# Latin, Greek and Cyrillic letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def build_text_encoder(
    tokenizer_json: str, special_as_text: bool = False
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text-to-ids encoder. `special_as_text` treats special token strings as plain text.

    A plain byte-level tokenizer always splits at certain boundaries regardless of context, so each
    distinct word between them only needs encoding once. Other tokenizers receive whole texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = special_as_text
    to_id_lists = partial(pa.array, type=pa.list_(pa.int32()))

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not _is_plain_byte_level(config):
        return lambda texts: to_id_lists(map(encode, objects(texts)))

    tokenizer.model = _without_cache(config["model"])
    tokenize = tokenizer.model.tokenize
    is_alphabetic = re.compile(f" ?[{_LETTERS}]+").fullmatch
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {ord(letter): pre_tokenize(letter)[0][0] for letter in f" {_LETTERS}"}

    def encode_words(words: list[str]) -> pa.ListArray:
        # The pre-tokenizer never splits a run of letters, so skip it, which halves the encoding time.
        return to_id_lists(
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_alphabetic(word)
                else encode(word)
            )
            for word in words
        )

    openers = [token["content"].encode()[0] for token in config["added_tokens"]]
    return WordCache(
        partial(_find_token_boundaries, openers=openers), encode_words
    ).encode


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level tokenizer, indexed by token id."""
    config = json.loads(tokenizer_json)
    non_printable = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(non_printable, 0x100))
    bytes_by_id = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    for entry, token_id in config["model"]["vocab"].items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = entry.translate(byte_decoder).encode("latin-1")
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _without_cache(model: dict) -> BPE:
    """Rebuild the BPE model without its cache, which would get no hits and outlive the task."""
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    options = {
        name: model[name] for name in ("dropout", "ignore_merges") if model.get(name)
    }
    return BPE(model["vocab"], merges, cache_capacity=0, **options)


def _find_token_boundaries(data: np.ndarray, openers: list[int]) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex always splits.

    Splits occur at a space before a word, at punctuation after a letter, and on both sides of an
    isolated newline. `openers` holds the first byte of each added token.
    """

    def build_lookup(byte_values: Iterable[int]) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_values))

    can_start_word = ~build_lookup([*_WHITESPACE_LEAD_BYTES, *openers])
    is_letter = build_lookup(ascii_letters.encode())
    is_boundary = np.zeros(len(data), bool)
    positions = np.flatnonzero(data[1:-1] < ord("0")) + 1
    before = data[positions - 1]
    byte = data[positions]
    after = data[positions + 1]
    is_lone_newline = (
        (byte == ord("\n"))
        & build_lookup(range(0x21, 0x7F))[before]
        & can_start_word[after]
    )
    is_boundary[positions] = (
        (byte == ord(" ")) & can_start_word[after]
        | build_lookup(b"!,.")[byte] & is_letter[before]
        | is_lone_newline
    )
    is_boundary[positions[is_lone_newline] + 1] = True
    return is_boundary


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model.get("type") == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            re.fullmatch(r"[<\[][^\s!,.]*", token["content"]) for token in added_tokens
        )
    )
