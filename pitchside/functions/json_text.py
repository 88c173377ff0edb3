"""Utilities for editing valid JSON as raw text, preserving unedited content exactly."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pitchside.core.session import register_module_by_value

register_module_by_value(__name__)

_SEPARATORS = re.compile(r"[ \t\r\n,:]*")
_WHITESPACE = re.compile(r"[ \t\r\n]*")
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_SCALAR = re.compile(_STRING + r"|[\w.+-]+")
_MEMBER = re.compile(
    f"{_SEPARATORS.pattern}({_STRING}){_SEPARATORS.pattern}({_SCALAR.pattern})?"
)
_UP_TO_BRACKET = re.compile(r'(?:[^"\[\]{}]++|' + _STRING + ")*+")
_PLAIN_KEY = r'"[ !#-\[\]-~]*+":'
# Matches members in `build_json_object` format, up to the closing brace or next array or object.
_PLAIN_MEMBERS = re.compile(
    f"(?:,?{_PLAIN_KEY}(?>{_SCALAR.pattern}))*+(?:}}|,?{_PLAIN_KEY}(?=[\\[{{]))"
)


def split_top_level_values(text: str) -> list[str]:
    """Return the raw text of one or more concatenated JSON values.

    Raises `ValueError` for any other input.
    """

    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON.")

    decode = json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=reject_constant
    ).raw_decode
    values, start = [], _WHITESPACE.match(text).end()
    while start < len(text) or not values:
        _, end = decode(text, start)
        values.append(text[start:end])
        start = _WHITESPACE.match(text, end).end()
    return values


def iter_elements(text: str) -> Iterator[str]:
    """Yield the raw text of an array's elements, or of an object's alternating keys and values."""
    end = _SEPARATORS.match(text).end() + 1
    while text[start := _SEPARATORS.match(text, end).end()] not in "]}":
        end = _find_value_end(text, start)
        yield text[start:end]


def parse_members(text: str) -> list[tuple[str, str]]:
    """Return an object's (key, raw value text) pairs, including duplicate keys."""
    pairs, end = [], _SEPARATORS.match(text).end() + 1
    while member := _MEMBER.match(text, end):
        (key, value), end = member.groups(), member.end()
        if value is None:
            value = text[end : _find_value_end(text, end)]
            end += len(value)
        pairs.append((json.loads(key) if "\\" in key else key[1:-1], value))
    return pairs


def build_json_object(pairs: list[tuple[str, str]]) -> str:
    encode_key = json.encoder.encode_basestring_ascii
    return "{" + ",".join([f"{encode_key(key)}:{value}" for key, value in pairs]) + "}"


def plain_object_end(text: str, start: int) -> int | None:
    """Return the end offset of the object at `start`, or None if not in `build_json_object` format."""
    pos = start + 1
    while match := _PLAIN_MEMBERS.match(text, pos):
        if text[match.end() - 1] == "}":
            return match.end()
        pos = _find_value_end(text, match.end())
    return None


def to_single_line(text: str) -> str:
    """Strip line breaks and indentation, which in valid JSON occur only between tokens."""
    if "\n" not in text and "\r" not in text:
        return text.lstrip(" \t")
    return "".join(line.lstrip(" \t") for line in text.replace("\r", "").split("\n"))


def _find_value_end(text: str, pos: int) -> int:
    """Return the end offset of the value starting at `pos`.

    Counting brackets is far cheaper than decoding the value.
    """
    if text[pos] not in "[{":
        return _SCALAR.match(text, pos).end()
    depth = 0
    while True:
        if text[pos] == "[" and (end := _find_flat_list_end(text, pos)):
            pos = end
        else:
            depth += 1 if text[pos] in "[{" else -1
            pos += 1
        if not depth:
            return pos
        pos = _UP_TO_BRACKET.match(text, pos).end()


def _find_flat_list_end(text: str, start: int) -> int | None:
    """Return an array's end offset, or None if the next `]` may be in a string or nested array."""
    contents = text[start + 1 : text.index("]", start)]
    if (
        "[" in contents
        or ("\\" in contents and '\\"' in contents)
        or contents.count('"') % 2
    ):
        return None
    return start + len(contents) + 2
