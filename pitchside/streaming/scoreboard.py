"""A live scoreboard for every match."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.core.ordering import last_per_key
from pitchside.functions.packing import unpack_columns_sql
from pitchside.operators.catalog import get_match_teams
from pitchside.operators.polls import parse_live_snapshots
from pitchside.operators.scores import with_goals
from pitchside.operators.statements import (
    filter_goal_statements,
    extract_typed_statements,
)
from pitchside.operators.statistics import condense_statistics
from pitchside.schemas import POLL_ORDER
from pitchside.sources.landing import spread
from pitchside.sources.store import Store
from pitchside.sources.tables import Batch, KeyedTable, Table
from pitchside.streaming.base import StreamJob

_DISPLAYED_STATISTICS = ["possession_home"]
_GOAL_KEY = ["match_id", "match_event_id", "team_id"]


class LiveScoreboard(StreamJob):
    """Maintains one row per stored match in `board`, with its latest live clock and goals so far.

    Each row records its source poll, so a late poll never overwrites a newer one.
    """

    name = "live_scoreboard"

    def __init__(self, store: Store, folder: str, type_sheet: DataFrame):
        super().__init__(store.spark, folder)
        self.store = store
        self.type_sheet = type_sheet
        self.goals = Table(
            self.spark,
            f"{folder}/stated_goal",
            "match_id bigint, match_event_id bigint, team_id bigint",
        )
        self.board = KeyedTable(
            self.spark,
            f"{folder}/scoreboard",
            "match_id bigint, home_team string, away_team string, fetched_at timestamp, half int, "
            "match_minute int, possession_home bigint, home_score bigint, away_score bigint, "
            "poll_id bigint, position int",
            "match_id",
        )

    def update(self, batch_df: DataFrame) -> None:
        snapshots = parse_live_snapshots(spread(batch_df), "statistics", "events")
        incoming = Batch.of(
            condense_statistics(snapshots, self.type_sheet, _DISPLAYED_STATISTICS),
            "match_id",
        )
        if not incoming:
            return
        goals = filter_goal_statements(
            extract_typed_statements(incoming.rows, self.type_sheet)
        )
        attributed_goals = (
            goals.dropna(subset=["player_id", "team_id"]).select(_GOAL_KEY).distinct()
        )
        self.goals.insert_absent(attributed_goals, _GOAL_KEY)

        new_rows = incoming.rows.selectExpr(
            "match_id",
            *POLL_ORDER,
            "half",
            "match_minute",
            *unpack_columns_sql(_DISPLAYED_STATISTICS),
        )
        existing_rows = incoming.touched(self.board.read()).select(new_rows.columns)
        latest_rows = last_per_key(
            new_rows.union(existing_rows), ["match_id"], POLL_ORDER
        )
        matches = latest_rows.join(
            incoming.near(get_match_teams(self.store)), "match_id"
        )
        self.board.replace(
            with_goals(matches, incoming.near(self.goals.read()), "score")
        )
