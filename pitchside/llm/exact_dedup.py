"""Exact deduplication by sorting on content."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    substring,
    trim,
    unhex,
)

from pitchside.core.scratch import checkpoint_with_metrics
from pitchside.llm.steps import (
    KEY_TYPE,
    broadcast_if_small,
    filter_kept_rows,
    row_key,
    scratch,
    select_texts,
)

Normaliser = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

_SPLITTER_BYTES = 32
_ROWS_AT_ONCE = 1 << 18


def unchanged(text: Column) -> Column:
    return text


def ignoring_case_and_spacing(text: Column) -> Column:
    return lower(trim(regexp_replace(text, r"(?U)\s+", " ")))


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Rows are duplicates if their texts are identical after `normalise`; null is treated as empty.
    Exactly one row per group is kept, even among fully identical rows: the one with the smallest or
    largest id, with null ids ranked last. Empty input returns an empty result.

    Texts are range-partitioned and sorted, and adjacent rows are grouped if all their bytes match.
    The partition key consists of a text prefix, the digest and an id, which keeps the range sample
    small and lets a large group span several partitions. Each partition is read in chunks, so task
    memory does not grow with partition size. Groups at chunk boundaries are merged afterwards,
    again by comparing all bytes.
    """
    groups = _group_duplicates(docs.select("doc_id", "text"), normalise, keep)
    return groups.selectExpr(
        "key.doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return filter_kept_rows(
        docs, _group_duplicates(docs, normalise, keep).withColumn("copies", lit(1))
    )


def _group_duplicates(
    docs: DataFrame, normalise: Normaliser, keep: KeepPolicy
) -> DataFrame:
    sort_direction = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]
    tie_breakers = [sort_direction("key.doc_id"), "key.content"]
    contents = (
        select_texts(docs, row_key(docs))
        .select("key", normalise(col("text")).cast("binary").alias("bytes"))
        .withColumn("lead", substring("bytes", 1, _SPLITTER_BYTES))
        .withColumn("digest", unhex(sha2("bytes", 256)))
    )
    ordered = (
        contents.repartitionByRange("lead", "digest", *tie_breakers)
        .sortWithinPartitions("lead", "digest", "bytes", *tie_breakers)
        .select("key", "digest", "bytes", monotonically_increasing_id().alias("place"))
    )
    schema = (
        f"key {KEY_TYPE}, digest binary, run bigint, keep_id bigint, group_size bigint, "
        "kept boolean, border binary"
    )
    with scratch(docs.sparkSession):
        chunk_runs = ordered.mapInArrow(partial(_runs, _ROWS_AT_ONCE), schema)
        runs, metrics = checkpoint_with_metrics(chunk_runs, borders="count(border)")

    boundary_window = Window.partitionBy("border")
    merged_runs = runs.filter("border IS NOT NULL").select(
        "run",
        F.min("run").over(boundary_window).alias("first_run"),
        min_by("keep_id", "run").over(boundary_window).alias("first_id"),
        F.sum("group_size").over(boundary_window).alias("total"),
    )
    return runs.join(
        broadcast_if_small(merged_runs, metrics["borders"]), "run", "left"
    ).selectExpr(
        "key",
        "digest",
        "if(first_run IS NULL, keep_id, first_id) AS keep_id",
        "coalesce(total, group_size) AS group_size",
        "kept AND run = coalesce(first_run, run) AS kept",
    )


def _runs(
    rows_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label runs of consecutive duplicates in a sorted partition, one chunk at a time."""
    for batch in batches:
        yield from _read_next_runs(rows_at_once, chain([batch], batches))


def _read_next_runs(
    rows_to_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label runs in roughly the next `rows_to_read` rows, retaining only the first and last text."""
    key_batches = []
    start_flags = []
    first_text = None
    last_text = None
    for batch in batches:
        contents = batch["bytes"]
        if first_text is None:
            first_text = contents[0].as_py()
        start_flags += [
            [contents[0].as_py() != last_text],
            pc.not_equal(contents[1:], contents[:-1]),
        ]
        last_text = contents[-1].as_py()
        # take() copies the rows, so the batch's text buffers can be freed.
        key_batches.append(batch.drop_columns("bytes").take(np.arange(len(batch))))
        rows_to_read -= len(batch)
        if rows_to_read <= 0:
            break

    table = pa.Table.from_batches(key_batches)
    is_run_start = np.concatenate(start_flags)
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(table))
    run_start_by_row = np.repeat(run_starts, run_lengths)
    boundary_texts = [None] * len(table)
    boundary_texts[0], boundary_texts[run_starts[-1]] = first_text, last_text
    yield from pa.table(
        {
            "key": table["key"],
            "digest": table["digest"],
            "run": table["place"].take(run_start_by_row),
            "keep_id": pc.struct_field(table["key"], "doc_id").take(run_start_by_row),
            "group_size": np.repeat(run_lengths, run_lengths),
            "kept": is_run_start,
            "border": pa.array(boundary_texts, pa.binary()),
        }
    ).to_batches()
