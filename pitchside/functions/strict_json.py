"""Strict JSON parsing that accepts a string only if it is valid in its entirety.

`from_json` stops after the first value and returns partial results for malformed input. To reject
truncated or concatenated responses, the input is wrapped as the first entry of a two-entry map.
The map and its last entry use a random sentinel name, so input that closes the wrapper's brackets
either adds an entry or drops the last one. Parsing still takes a single pass.

In these functions, `text` is a column name or a SQL expression.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

_SENTINEL = f"seal_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""


def _parse_wrapped_sql(text: str, data_type: str) -> str:
    """Build SQL that parses `text` into a one-element array of `data_type`, or null if invalid."""
    wrapper = f"""from_json(
        concat('{{"{_SENTINEL}":{{"text":[', {text}, '],"{_SENTINEL}":[]}}}}'),
        '{_SENTINEL} map<string, array<{data_type}>>, corrupt string',
        {_STRICT_JSON_OPTIONS})"""
    is_valid = f"""it -> it.corrupt IS NULL AND size(it.{_SENTINEL}) = 2
        AND size(it.{_SENTINEL}['text']) = 1 AND it.{_SENTINEL}['{_SENTINEL}'] IS NOT NULL"""
    return f"get(filter(array({wrapper}), {is_valid}), 0).{_SENTINEL}['text']"


def parse_strict_json(text: str, data_type: str) -> Column:
    """Parse `text` as `data_type`; return null unless it is one valid JSON value of that type."""
    return expr(f"get({_parse_wrapped_sql(text, data_type)}, 0)")


def is_valid_json(text: str) -> Column:
    """Return whether `text` is exactly one valid JSON value of any type."""
    return expr(f"{_parse_wrapped_sql(text, 'string')} IS NOT NULL")


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a one-row generator so that a `select` evaluates it only once.

    Catalyst inlines a projected expression into every filter on it, which would parse a response
    body several times. It does not push filters down through a generator's output.
    """
    return explode(array(value))
