"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pitchside.core import folders


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pitchside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/pitchside-{label}-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage and avoid recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and evaluate SQL `aggregates` over them in the same pass."""
    observation = Observation()
    metrics = [expr(sql).alias(name) for name, sql in aggregates.items()]
    rows = checkpointed(rows.observe(observation, *metrics))
    # Spark reports no observed metrics if it can prove the result is empty without running it.
    return rows, observation.get or rows.agg(*metrics).first().asDict()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` as a Parquet table that remains in the checkpoint directory.

    Checkpoints are uncompressed, so they use many times more space for rows with large arrays.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, *partition_by: str
) -> Iterator[DataFrame]:
    """Stage `rows` as a temporary Parquet table that is deleted when the `with` block exits.

    Unlike a checkpoint, this supports column pruning and partition pruning.
    """
    with temporary(spark) as staging_dir:
        rows.write.partitionBy(*partition_by).parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def temporary(spark: SparkSession, within: str | None = None) -> Iterator[str]:
    """Yield a temporary directory path, deleted on exit and hidden from readers of `within`."""
    temp_dir = (
        f"{within}/_stage-{uuid.uuid4().hex}"
        if within
        else new_scratch_path(spark, "stage")
    )
    try:
        yield temp_dir
    finally:
        file_system, hadoop_path = folders.locate(spark, temp_dir)
        file_system.delete(hadoop_path, True)
