"""Readers for the provider's API responses in the landing zone and its type code lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.core import folders
from pitchside.schemas import POLL_RESPONSE_SCHEMA, SERVICE_RESPONSE_SCHEMA


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has too few splits to use the cores.

    Parsing response bodies costs far more than their compressed size suggests. Large inputs already
    have enough splits and are never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read the poll responses for live matches."""
    return spread(spark.read.schema(POLL_RESPONSE_SCHEMA).parquet(path))


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-poll responses: fixture pages, name lookups and written reports."""
    return spark.read.schema(SERVICE_RESPONSE_SCHEMA).parquet(path)


def read_type_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the provider's type codes from Parquet or from a CSV export with a header row."""
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, multiLine=True, escape='"')
    return spark.read.schema("type_id bigint, developer_name string").parquet(path)


def stream_polls(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream poll responses from `path`. `files_per_batch` throttles a backlog without data loss."""
    return _read_stream(spark, path, POLL_RESPONSE_SCHEMA, files_per_batch)


def stream_responses(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream non-poll responses from `path`."""
    return _read_stream(spark, path, SERVICE_RESPONSE_SCHEMA, files_per_batch)


def _read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)
