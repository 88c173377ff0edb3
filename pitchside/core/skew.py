"""Join utilities for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `summary_df` aggregated by `join_keys`.

    Adaptive query execution broadcasts the summary if it is small enough, and otherwise splits the
    skewed partitions of `df`. Splitting requires both sides to come directly from a shuffle, which
    an aggregate on the join keys does not. The rebalance hint adds that shuffle to the summary.
    """
    return df.join(summary_df.hint("rebalance"), list(join_keys), how)
