"""Input sources for the named queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchside.core.scratch import new_scratch_path
from pitchside.sources import landing
from pitchside.sources.store import ExportedStore, MatchStore


@dataclass(frozen=True)
class DataFolder:
    """A folder of `<table>.parquet` datasets: raw responses, the type sheet and store tables."""

    spark: SparkSession
    path: str

    def polls(self) -> DataFrame:
        return landing.read_polls(self.spark, self._table("poll_response"))

    def poll_stream(self) -> DataFrame:
        return landing.stream_polls(self.spark, self._table("poll_response"))

    def responses(self) -> DataFrame:
        return landing.read_responses(self.spark, self._table("service_response"))

    def response_stream(self) -> DataFrame:
        return landing.stream_responses(self.spark, self._table("service_response"))

    def type_sheet(self) -> DataFrame:
        return landing.read_type_sheet(self.spark, self._table("type_sheet"))

    def store(self) -> ExportedStore:
        return ExportedStore(self.spark, self.path)

    def store_copy(self) -> MatchStore:
        """Create an isolated copy of the store for a job to write to."""
        return MatchStore(
            self.spark, new_scratch_path(self.spark, "store"), base=self.store()
        )

    def _table(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
