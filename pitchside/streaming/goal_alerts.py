"""Streaming goal notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchside.jobs.signals import alert_goals, goal_outbox
from pitchside.operators.polls import parse_live_snapshots
from pitchside.schemas import GOAL
from pitchside.sources.landing import spread
from pitchside.sources.tables import Table
from pitchside.streaming.base import StreamJob


class GoalAlerts(StreamJob):
    """Writes exactly one message to `outbox` for each goal not already stored at the first run.

    The stored goals are saved as a baseline on that first run. Otherwise, goals ingested while this
    job was stopped would be treated as already known, and their alerts would be lost.
    """

    name = "goal_alerts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        type_sheet: DataFrame,
        stored_events: DataFrame,
    ):
        super().__init__(spark, folder)
        self.type_sheet = type_sheet
        self.stored_events = stored_events
        self.outbox = goal_outbox(spark, folder)
        self.known = Table(
            spark,
            f"{folder}/known_goal",
            "match_event_id bigint, event_type_id smallint",
        )

    def start(
        self, stream_df: DataFrame, every: str | None = "1 minute"
    ) -> StreamingQuery:
        if not self.known.writes.current():
            self.known.rewrite(self.stored_events.filter(f"event_type_id = {GOAL}"))
        return super().start(stream_df, every)

    def update(self, batch_df: DataFrame) -> None:
        snapshots = parse_live_snapshots(spread(batch_df), "events")
        alert_goals(snapshots, self.type_sheet, self.known.read(), self.outbox)
