"""Parquet data skipping for batch ID lookups, including sparse sets of IDs.

Writers add a Bloom filter on the IDs of each row group. Readers push down an IN list, so a row
group is read only if its Bloom filter, dictionary and min/max statistics all allow a match. Larger
ID sets are covered by narrow range predicates instead. In both cases the filter only reduces I/O;
a subsequent join does the exact matching.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, expr, shiftright

MAX_IN_LIST_IDS = 512
MAX_RANGES = 32
# Candidate bin widths: each bin (`cell`) covers 2 ** shift consecutive IDs.
_SHIFTS = (0, 3, 6, 9, 12, 16, 20, 24, 32, 40, 48, 60)


def bloom_filter_options(*columns: str) -> dict[str, str]:
    """Return Parquet writer options for adaptively sized Bloom filters of up to 32 bits per row."""
    column_options = {"enabled": "true", "fpp": "0.0001", "candidates.number": "11"}
    return {
        "parquet.block.row.count.limit": str(1 << 19),
        "parquet.bloom.filter.max.bytes": str(1 << 21),
        "parquet.bloom.filter.adaptive.enabled": "true",
        **{
            f"parquet.bloom.filter.{name}#{c}": v
            for c in columns
            for name, v in column_options.items()
        },
    }


def build_pushdown_filter(df: DataFrame, key: str, row_count: int) -> Column:
    """Build a bounded-size pushdown predicate that matches every non-null `key` in `df`.

    `row_count` is the number of rows in `df`.
    """
    keys_df = df.select(key).dropna()
    if row_count <= MAX_IN_LIST_IDS:
        key_ranges = sorted({(value, value) for (value,) in keys_df.collect()})
    else:
        key_ranges = _compute_key_ranges(keys_df, key)
    in_list = [f"{low}L" for low, high in key_ranges if low == high]
    merged_ranges = _merge_ranges(
        sorted((low, high) for low, high in key_ranges if low < high)
    )
    predicates = [
        f"{key} >= {low}L AND {key} <= {high}L" for low, high in merged_ranges
    ]
    return expr(
        " OR ".join(
            [*predicates, f"{key} IN ({', '.join(in_list)})" if in_list else "false"]
        )
    )


def _compute_key_ranges(keys_df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return the min and max key per bin, using the smallest width that keeps the bin count low."""
    binned_df = keys_df.selectExpr(key, f"explode(array{_SHIFTS}) AS shift").withColumn(
        "cell", expr(f"shiftright({key}, shift)")
    )
    bin_counts = (
        binned_df.groupBy("shift").agg(approx_count_distinct("cell", 0.1)).collect()
    )
    shift = min(
        (shift for shift, count in bin_counts if count <= MAX_IN_LIST_IDS), default=0
    )
    keys_by_bin = keys_df.groupBy(shiftright(key, shift).alias("cell"))
    return keys_by_bin.agg(F.min(key), F.max(key)).drop("cell").collect()


def _merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted `ranges` into at most `MAX_RANGES` ranges, preserving the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[stop - 1][1]) for start, stop in pairwise(boundaries)
    ]
