"""Streaming ingestion of polls into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.jobs.ingest import ingest_polls
from pitchside.sources.landing import spread
from pitchside.sources.store import MatchStore
from pitchside.streaming.base import StreamJob


class LiveIngest(StreamJob):
    """Adds stats rows, events, players and links to the store as polls arrive.

    Behaves like a batch load, except that an event is bound to its first snapshot to arrive.
    """

    name = "live_ingest"

    def __init__(self, store: MatchStore, type_sheet: DataFrame):
        super().__init__(store.spark, store.root)
        self.store = store
        self.type_sheet = type_sheet

    def update(self, batch_df: DataFrame) -> None:
        ingest_polls(spread(batch_df), self.type_sheet, self.store)

    def loaded(self) -> DataFrame:
        """Return the stats rows ingested from polls, each with the number of events bound to it."""
        stats = self.store.with_lineage("match_minute_stats").filter(
            "poll_id IS NOT NULL"
        )
        event_counts = (
            self.store["match_event"].groupBy("match_minute_stats_id").count()
        )
        return stats.join(event_counts, "match_minute_stats_id", "left").selectExpr(
            *stats.columns, "coalesce(count, 0) AS events_added"
        )
