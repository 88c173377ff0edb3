"""Streaming ingestion into both the store and its bucketed fact tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub

from pitchside.jobs.ingest import ingest_polls
from pitchside.jobs.organize import MAX_SMALL_WRITES, compact_facts, organize_facts
from pitchside.sources.facts import MatchFacts, get_match_days
from pitchside.sources.landing import spread
from pitchside.sources.store import MatchStore
from pitchside.streaming.ingest import LiveIngest


class LiveFacts(LiveIngest):
    """Extends `LiveIngest` to also append each batch's rows to the fact tables under `facts`.

    It shares a checkpoint with `LiveIngest` and runs in its place. A batch opens only the day
    partitions of its own matches and writes a small file to each of their buckets. Past days with
    more than `most_writes` writes are therefore compacted on startup and whenever a new match day
    begins. The day before the latest is skipped, since its last matches run past midnight.
    """

    def __init__(
        self,
        store: MatchStore,
        type_sheet: DataFrame,
        facts: str,
        most_writes: int = MAX_SMALL_WRITES,
    ):
        super().__init__(store, type_sheet)
        self.facts = facts
        self.buckets = self.current().buckets
        self.most_writes = most_writes
        self._merged_before = dt.date.min

    def current(self) -> MatchFacts:
        return MatchFacts(self.store, self.facts)

    def update(self, batch_df: DataFrame) -> None:
        # Ingestion returns its matches even with no new rows, so a retry completes a partial batch.
        filtered_store = self.store.only_matches(
            ingest_polls(spread(batch_df), self.type_sheet, self.store)
        )
        organize_facts(filtered_store, self.facts, self.buckets)
        (cutoff_date,) = (
            get_match_days(filtered_store)
            .select(date_sub(F.max("match_day"), 1))
            .first()
        )
        if cutoff_date and cutoff_date > self._merged_before:
            compact_facts(self.store, self.facts, cutoff_date, self.most_writes)
            self._merged_before = cutoff_date
