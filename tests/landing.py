"""Landing zone for streaming tests, fed with synthetic responses one file at a time."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pitchside.sources.landing import stream_polls, stream_responses
from pitchside.streaming.base import StreamJob
from tests.builders import write_table


class LandingZone:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self._files = 0
        for name in ("poll_response", "service_response"):
            (folder / name).mkdir(parents=True)

    def land(self, polls: Iterable[dict] = (), responses: Iterable[dict] = ()) -> None:
        for name, rows in (("poll_response", polls), ("service_response", responses)):
            if rows:
                self._files += 1
                write_table(self.folder / "arriving", name, rows)
                (self.folder / "arriving").rename(
                    self.folder / name / f"{self._files}.parquet"
                )

    def polls(self) -> DataFrame:
        return stream_polls(self.spark, str(self.folder / "poll_response"))

    def responses(self) -> DataFrame:
        return stream_responses(self.spark, str(self.folder / "service_response"))


def run_and_count_state_rows(job: StreamJob, stream_df: DataFrame) -> int:
    """Start a new query for `job`, process all available data and return the state row count."""
    query = job.start(stream_df, every=None)
    query.awaitTermination()
    return query.lastProgress.stateOperators[0].numRowsTotal
