"""A change log of event-to-snapshot bindings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators.polls import parse_live_snapshots
from pitchside.operators.repairs import (
    get_current_bindings,
    find_binding_candidates,
    compute_binding_changes,
)
from pitchside.operators.statements import extract_typed_statements
from pitchside.sources.landing import spread
from pitchside.sources.tables import Batch, Table
from pitchside.streaming.base import StreamJob


class EventRepairLog(StreamJob):
    """Appends to `log` when an event is first reported, and when an earlier snapshot arrives late.

    The log is the job's only state, and each batch appends to it in a single write. A replayed
    batch finds no snapshot earlier than those it logged, so it appends nothing. If polls arrive out
    of ID order, the log reflects their arrival order, but the final bindings are the same.
    """

    name = "event_repairs"

    def __init__(self, spark: SparkSession, folder: str, type_sheet: DataFrame):
        super().__init__(spark, folder)
        self.type_sheet = type_sheet
        self.log = Table(
            spark,
            f"{folder}/event_change",
            "match_event_id bigint, change_number int, change string, cause_poll_id bigint, "
            "poll_id bigint, match_id bigint, half int, match_minute int, team_id bigint, "
            "event_type_id int, player_id bigint, fetched_at timestamp, position int, entry int",
        )

    def update(self, batch_df: DataFrame) -> None:
        statements = extract_typed_statements(
            parse_live_snapshots(spread(batch_df), "events"), self.type_sheet
        )
        candidates = Batch.of(find_binding_candidates(statements), "match_event_id")
        if candidates:
            bindings = get_current_bindings(candidates.touched(self.log.read()))
            self.log.add(
                Batch.of(
                    compute_binding_changes(candidates.rows, bindings), "match_event_id"
                )
            )

    def ties(self) -> DataFrame:
        """Return each event's current binding, taken from its earliest statement so far."""
        return get_current_bindings(self.log.read()).drop(
            "change_number", "change", "cause_poll_id"
        )
