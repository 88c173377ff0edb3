"""Serving tables for the match page, keyed by match id: timelines and chart metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchside.core.scratch import checkpointed
from pitchside.core.session import run_concurrently
from pitchside.operators import metrics
from pitchside.operators.catalog import get_match_teams, filter_catalogued
from pitchside.operators.events import build_event_feed
from pitchside.operators.momentum import MOMENTUM_STATISTICS, with_momentum
from pitchside.operators.timeline import MINUTE_KEY, match_timeline
from pitchside.sources.store import Store
from pitchside.sources.tables import KeyedTable

_MINUTE_KEY_SCHEMA = "match_id bigint, match_minute int"


class Dashboard:
    """The match page's four tables, range-partitioned by match so that lookups scan little data."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, schema: str) -> KeyedTable:
            return KeyedTable(spark, f"{folder}/{name}", schema, "match_id")

        self.timeline = make_table(
            "timeline",
            f"{_MINUTE_KEY_SCHEMA}, home_team string, away_team string, home_score bigint, away_score bigint, "
            "possession_home int, possession_away int, shots_home int, shots_away int, "
            "event_count bigint, momentum bigint",
        )
        self.radar = make_table(
            "radar",
            f"{_MINUTE_KEY_SCHEMA}, statistic string, radar string, home_form double, away_form double, "
            "home_share double, away_share double",
        )
        self.comparison = make_table(
            "comparison",
            f"{_MINUTE_KEY_SCHEMA}, statistic string, home_value int, away_value int, home_change int, "
            "away_change int, home_proportion double, away_proportion double, home_text string, "
            "away_text string",
        )
        self.feed = make_table(
            "event_feed",
            "match_event_id bigint, player_id bigint, match_id bigint, position bigint, "
            "match_minute int, team_name string, label string",
        )

    def build(self, store: Store, match_id: int | None = None) -> None:
        """Rebuild all catalogued matches, or only `match_id`, leaving the others unchanged."""
        store = store.only_match(match_id).with_events_located()
        matches = filter_catalogued(get_match_teams(store), store)
        chart_stats = (
            *MOMENTUM_STATISTICS,
            *metrics.RADAR_STATISTICS,
            *metrics.COMPARED_STATISTICS,
        )
        timeline = checkpointed(
            with_momentum(match_timeline(store, chart_stats)).join(
                matches.select("match_id", "home_team", "away_team"), "match_id"
            )
        )
        # The window functions that compute the chart metrics reuse this partitioning.
        partitioned = timeline.repartitionByRange("match_id").sortWithinPartitions(
            MINUTE_KEY
        )

        def write(table: KeyedTable, rows: DataFrame) -> None:
            if match_id is None:
                table.rewrite(rows)
            else:
                table.replace(rows, keys=store["football_match"])

        def write_feed() -> None:
            feed = filter_catalogued(build_event_feed(store), store)
            write(self.feed, feed.orderBy("match_id", "position"))

        run_concurrently(
            store.spark,
            partial(write, self.timeline, partitioned),
            partial(write, self.radar, metrics.compute_radar_shares(partitioned)),
            partial(
                write, self.comparison, metrics.compare_sides_by_minute(partitioned)
            ),
            write_feed,
        )
