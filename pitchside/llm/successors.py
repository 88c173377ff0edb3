"""A global `lead` that pairs each document with the next, without a single-partition window."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    from_json,
    get,
    lead,
    lit,
    percentile_approx,
    when,
)

_RANGES_PER_TASK = 4
_SORT_KEY_SQL = f"coalesce(bigint(doc_id), {-(1 << 63)}L)"


def with_next_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Return each row's `doc_id` and `columns`, plus the next row's values as `next_<column>`.

    Rows are ordered by descending id with nulls last, and ties are broken by `columns`. The last
    row wraps around to the first, so a single row is its own successor. Empty input returns an
    empty DataFrame.

    Rows are range-partitioned by id quantiles. The first row of each range is replicated to the
    preceding range, so a single shuffle co-locates every row with its successor.
    """
    docs = docs.selectExpr("doc_id", *columns, f"{_SORT_KEY_SQL} AS _place")
    row_count, max_id = docs.selectExpr("count(*)", "max(_place)").first()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(row_count + 1, _RANGES_PER_TASK * n_partitions)
    probabilities = _array_literal(
        [i / n_ranges for i in range(1, n_ranges + 1)], "double"
    )
    quantiles = docs.agg(
        percentile_approx("_place", probabilities, 4 * n_ranges)
    ).first()[0]
    # Each quantile is an actual id and the inclusive upper bound of its range.
    upper_bounds = sorted({*quantiles, max_id}) if row_count else []
    range_index = _count_smaller_ids(upper_bounds)
    bounds_array = _array_literal(upper_bounds, "bigint")
    replica_offsets = when(
        get(bounds_array, "_own") == col("_place"), lit([0, 1])
    ).otherwise(lit([0]))
    range_window = Window.partitionBy("_range").orderBy(
        "_lent", desc("_place"), *columns
    )
    return (
        docs.withColumn("_own", range_index)
        .withColumn("_lent", explode(replica_offsets))
        .withColumn("_range", (col("_own") + col("_lent")) % max(len(upper_bounds), 1))
        .withColumns(
            {f"next_{name}": lead(name).over(range_window) for name in columns}
        )
        .filter("_lent = 0")
        .drop("_place", "_own", "_lent", "_range")
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array column from a single JSON literal, so Catalyst parses a long list only once."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _count_smaller_ids(sorted_ids: list[int]) -> Column:
    """Count the `sorted_ids` that are smaller than each row's id, using binary search."""
    ids_array = _array_literal(sorted_ids, "bigint")
    steps = [1 << bit for bit in range(len(sorted_ids).bit_length())]

    def advance_search(count: Column, step: Column) -> Column:
        is_smaller = get(ids_array, count + step - 1) < col("_place")
        return when(is_smaller, count + step).otherwise(count)

    return aggregate(_array_literal(steps[::-1], "int"), lit(0), advance_search)
