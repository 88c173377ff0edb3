"""Pack many columns into a single array column, `figures`, to reduce shuffle size.

Spark's row format uses eight bytes per column. In an array, a 16-bit statistic takes only two, and
aggregating over the array generates far less code.
"""

from __future__ import annotations

from collections.abc import Sequence


def pack_columns_sql(columns: Sequence[str]) -> str:
    """Return SQL that packs `columns`, which must share a type, into the `figures` array."""
    return f"array({', '.join(columns)}) AS figures"


def unpack_columns_sql(columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that unpack the `figures` array into the original `columns`."""
    return [f"get(figures, {index}) AS {name}" for index, name in enumerate(columns)]
