"""Shared helpers for multi-step operators: scratch tables and keys for joining back to the input."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

from pitchside.core.scratch import checkpoint_with_metrics, staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, content: bigint>"
MAX_BROADCAST_ROWS = 250_000

Stage = Callable[[DataFrame], DataFrame]

_SCRATCH_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def scratch(spark: SparkSession, wide_rows: bool = False) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame in shared storage until the context exits.

    Inside the context, Spark deletes each step's shuffle files once its result is written, so peak
    disk usage is that of the largest step rather than the sum of all steps. With `wide_rows`,
    tables are read and passed to Python in small batches.
    """
    with ExitStack() as stack:
        for name, value in (
            _SCRATCH_SETTINGS | (_SMALL_BATCH_SETTINGS if wide_rows else {})
        ).items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield lambda df: stack.enter_context(staged(spark, df))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if `row_count` is small, else a sort-merge join. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, replacing null text with an empty string."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(doc_id, coalesce("text", lit("")).alias("text"), *extra_columns)


def row_key(docs: DataFrame) -> Column:
    """Build a surrogate `key` that identifies rows even when ids are null or duplicated.

    Only identical rows share a key. Keys sort by `key.doc_id`, nulls last.
    """
    columns = [col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    hash_inputs = [
        part for column in columns for part in (column.isNull(), column.cast("string"))
    ]
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(*hash_inputs).alias("content"),
    ).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's `key`, with its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(row_key(docs), struct("*").alias("row"))


def filter_kept_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter `docs` to rows whose `key` is marked `kept`, deduplicating identical rows.

    `decisions_df` has `key`, `kept` and `copies`, the number of input rows each decision covers.
    """
    per_key_df = decisions_df.groupBy("key").agg(
        F.max("kept").alias("kept"), F.sum("copies").alias("n")
    )
    flagged_keys_df, metrics = checkpoint_with_metrics(
        per_key_df.filter("NOT kept OR n > 1"),
        count="count(*)",
        repeated="count_if(kept)",
    )
    keyed_df = to_keyed_rows(docs)
    retained_df = keyed_df.join(
        broadcast_if_small(flagged_keys_df, metrics["count"]), "key", "anti"
    )
    if metrics["repeated"]:
        duplicates_df = keyed_df.join(flagged_keys_df.filter("kept"), "key", "semi")
        retained_df = retained_df.union(duplicates_df.dropDuplicates(["key"]))
    return retained_df.select("row.*")
