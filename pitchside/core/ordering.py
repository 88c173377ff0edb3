"""Skew-resistant first-row, last-row and row-number operations per key.

A sort order is a list of SQL expressions, all ascending with nulls first, that breaks every tie.

A window partitioned by match or competition would sort the hottest key in a single task. Instead,
each key's rows are split into contiguous blocks in sort order. Windows run within blocks, and the
window over the whole key processes only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

from pitchside.core.scratch import checkpointed

BLOCK_COLUMN = "_block"
IDS_PER_BLOCK = 1 << 20


def nulls_last(*columns: str) -> list[str]:
    """Return sort expressions that order by `columns` with nulls last."""
    return [expr for column in columns for expr in (f"{column} IS NULL", column)]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key, plus any `aggregates` over all of that key's rows."""
    return _select_per_key("min_by", df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key, plus any `aggregates` over all of that key's rows."""
    return _select_per_key("max_by", df, keys, order_by, aggregates)


def _select_per_key(
    agg_function: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    values_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    row_expr = F.expr(
        f"{agg_function}(struct({values_sql}), struct({', '.join(order_by)})) AS _row"
    )
    aggregated_df = df.groupBy(*keys).agg(row_expr, *aggregates)
    return aggregated_df.select(
        *keys, "_row.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    cut: Sequence[str] | None = None,
) -> DataFrame:
    """Add `BLOCK_COLUMN`, which identifies a contiguous range of one key's rows.

    `cut` is a coarser form of `order_by` that is known to keep blocks small. Without it, blocks are
    Spark's range partitions, which are balanced for any data. Range boundaries come from sampling,
    so the result is checkpointed to keep blocks stable across downstream reads and retries.
    """
    key_sql = f"struct({', '.join(keys) or 'true'}) AS key"
    if cut:
        return df.selectExpr(
            "*",
            f"struct({key_sql}, struct({', '.join(cut)}) AS place) AS {BLOCK_COLUMN}",
        )
    partitioned_df = df.repartitionByRange(*keys, *map(F.expr, order_by))
    return checkpointed(
        partitioned_df.selectExpr(
            "*", f"struct({key_sql}, spark_partition_id() AS place) AS {BLOCK_COLUMN}"
        )
    )


def within_block_window(order_by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by block and sorted by `order_by`."""
    return Window.partitionBy(BLOCK_COLUMN).orderBy(*map(F.expr, order_by))


def across_blocks_window() -> WindowSpec:
    """Return a window over each key's ordered blocks, for use with one summary row per block."""
    return Window.partitionBy(f"{BLOCK_COLUMN}.key").orderBy(f"{BLOCK_COLUMN}.place")


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    *,
    total: str | None = None,
    cut: Sequence[str] | None = None,
) -> DataFrame:
    """Add 1-based row numbers per key as `output_col` and, optionally, row counts as `total`."""
    blocked_df = assign_blocks(df, keys, order_by, cut)
    block_row_number = row_number().over(within_block_window(order_by)).cast("bigint")
    running_window = across_blocks_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summary_cols = [
        (F.sum("count").over(running_window) - col("count")).alias("_before")
    ]
    if total:
        full_window = across_blocks_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        summary_cols.append(F.sum("count").over(full_window).alias(total))
    offsets_df = (
        blocked_df.groupBy(BLOCK_COLUMN).count().select(BLOCK_COLUMN, *summary_cols)
    )
    numbered_df = blocked_df.join(offsets_df, BLOCK_COLUMN).withColumn(
        output_col, col("_before") + block_row_number
    )
    return numbered_df.drop(BLOCK_COLUMN, "_before")


def add_global_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int,
    num_partitions: int,
) -> DataFrame:
    """Number all rows from `start` and return them sorted across `num_partitions` partitions."""
    sort_cols = [F.expr(expr) for expr in order_by]
    sorted_df = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    # Spark stores the partition id in the upper bits of this id and the row index in the lower 33.
    indexed_df = sorted_df.withColumn(output_col, monotonically_increasing_id())
    partition_sql = f"int(shiftright({output_col}, 33))"
    index_sql = f"{output_col} % {1 << 33}"
    partition_sizes = {}
    if num_partitions > 1:
        indexed_df = checkpointed(indexed_df)
        partition_sizes = dict(
            indexed_df.groupBy(F.expr(partition_sql)).count().collect()
        )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(num_partitions - 1)), initial=start
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_sql}]"
    )
    return indexed_df.withColumn(output_col, F.expr(f"{offset_sql} + {index_sql}"))
