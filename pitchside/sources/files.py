"""Readers that report corrupt files. Spark's built-in readers fail the job or skip them silently."""

from __future__ import annotations

import bz2
import gzip
import io
import json
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from pitchside.core.session import register_module_by_value
from pitchside.functions.json_text import iter_elements, split_top_level_values
from pitchside.functions.strict_json import evaluate_once

register_module_by_value(__name__)

# Spark cannot load a larger file as a single binary value.
MAX_FILE_BYTES = (1 << 31) - (1 << 20)
_RESPONSES_PER_BATCH = 1000
_DECOMPRESSION_ERRORS = (EOFError, OSError, zlib.error)


def find_corrupt_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the `path` and `problem` of each gzip or bzip2 file that fails to fully decompress."""

    @arrow_udf("string")
    def check_files(file_paths, contents):
        return pa.array(
            map(_check_decompression, file_paths.to_pylist(), contents), pa.string()
        )

    compressed_df = _read_binary_files(spark, paths, "*.{gz,bz2}").filter(
        col("length") <= MAX_FILE_BYTES
    )
    checked_df = compressed_df.select(
        "path", evaluate_once(check_files("path", "content")).alias("problem")
    )
    return checked_df.filter("problem IS NOT NULL")


def read_json_values(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` recursively and return the `text` and source `path` of each JSON value.

    A file may contain concatenated values, and top-level arrays are exploded into their elements.
    Parsing is all-or-nothing: a file with any invalid JSON yields a single row with its `problem`.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                texts, error_code = _parse_json_values(path, content)
                for chunk in batched(texts, _RESPONSES_PER_BATCH):
                    columns = ([path] * len(chunk), chunk, [error_code] * len(chunk))
                    arrays = [pa.array(column, pa.string()) for column in columns]
                    yield pa.record_batch(arrays, ["path", "text", "problem"])

    files_df = _read_binary_files(spark, [folder])
    within_size_limit = col("length") <= MAX_FILE_BYTES
    values_df = files_df.filter(within_size_limit).mapInArrow(
        parse_batches, "path string, text string, problem string"
    )
    return values_df.union(
        files_df.filter(~within_size_limit).selectExpr("path", "NULL", "'too_large'")
    )


def _read_binary_files(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*"
) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    files_df = reader.format("binaryFile").load(list(paths))
    return files_df.selectExpr("_metadata.file_path AS path", "length", "content")


def _open_decompressed(path: str, content: pa.BinaryScalar) -> BinaryIO:
    file = io.BytesIO(content.as_py())
    opener = {"gz": gzip.open, "bz2": bz2.open}.get(path.rpartition(".")[2])
    return opener(file) if opener else file


def _classify_error(error: Exception) -> str:
    return "cut_off" if isinstance(error, EOFError) else "corrupt"


def _check_decompression(path: str, content: pa.BinaryScalar) -> str | None:
    try:
        with _open_decompressed(path, content) as file:
            while file.read(1 << 20):
                pass
    except _DECOMPRESSION_ERRORS as error:
        return _classify_error(error)
    return None


def _parse_json_values(
    path: str, content: pa.BinaryScalar
) -> tuple[list[str | None], str | None]:
    try:
        data = _open_decompressed(path, content).read()
        values = split_top_level_values(data.decode(json.detect_encoding(data)))
    except _DECOMPRESSION_ERRORS as error:
        return [None], _classify_error(error)
    except (ValueError, RecursionError):
        return [None], "bad_json"
    text_groups = (
        iter_elements(value) if value[0] == "[" else [value] for value in values
    )
    return [text for texts in text_groups for text in texts], None
