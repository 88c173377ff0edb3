"""Streaming archival of polls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from pitchside.core.session import run_concurrently
from pitchside.jobs.archive import archive_polls
from pitchside.sources.archive import PollArchive
from pitchside.streaming.base import StreamJob


class LiveRecorder(StreamJob):
    """Archives each poll once on arrival, and compacts a day's files when a later day has begun."""

    name = "live_recorder"

    def __init__(self, archive: PollArchive):
        super().__init__(archive.spark, archive.path)
        self.archive = archive
        self._closed: set[dt.date] = set()

    def update(self, batch_df: DataFrame) -> None:
        self._closed -= set(archive_polls(batch_df, self.archive))
        past_days = set(self.archive.days()[:-1])
        run_concurrently(
            self.spark,
            *(self.archive.day(day).close for day in past_days - self._closed),
        )
        self._closed = past_days
