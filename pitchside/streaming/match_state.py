"""Match state tracking and signals to stop polling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchside.core.scratch import checkpointed
from pitchside.core.session import run_concurrently
from pitchside.jobs.signals import signal_stops, stop_signals
from pitchside.operators.match_state import match_states
from pitchside.operators.polls import parse_snapshots
from pitchside.operators.schedules import SCHEDULE_PREFIX
from pitchside.sources.landing import spread
from pitchside.sources.tables import Batch, KeyedTable
from pitchside.streaming.base import StreamJob


class MatchState(StreamJob):
    """Tracks each match from not started to finished, and emits a single signal to stop polling.

    Each batch is merged with the stored rows of the affected matches. No state is held in memory
    between batches, and polls are processed however late they arrive.
    """

    name = "match_state"

    def __init__(self, spark: SparkSession, folder: str, prefix: str = SCHEDULE_PREFIX):
        super().__init__(spark, folder)
        self.prefix = prefix
        self.signals = stop_signals(spark, folder)
        self.states = KeyedTable(
            spark,
            f"{folder}/match_state",
            "match_id bigint, fetched_at timestamp, poll_id bigint, position int, state string, "
            "half int, match_minute int",
            "match_id",
        )

    def update(self, batch_df: DataFrame) -> None:
        incoming = Batch.of(match_states(parse_snapshots(spread(batch_df))), "match_id")
        if incoming:
            existing_states = incoming.touched(self.states.read())
            states = checkpointed(
                match_states(incoming.rows.unionByName(existing_states))
            )
            run_concurrently(
                self.spark,
                partial(self.states.replace, states),
                partial(signal_stops, states, self.signals, self.prefix),
            )

    def current(self) -> DataFrame:
        """Return each match's state and clock, with the source snapshot's time as `as_of`."""
        output_columns = [
            "match_id",
            "state",
            "fetched_at AS as_of",
            "half",
            "match_minute",
        ]
        return self.states.read().selectExpr(output_columns)
