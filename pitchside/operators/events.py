"""Queries over stored events. An event's match, half and minute come from its stats row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from pitchside.core.ordering import last_per_key, nulls_last, add_row_numbers
from pitchside.functions.text import capitalize, event_type_name
from pitchside.operators.catalog import get_match_teams
from pitchside.schemas import EVENT_CODES, GOAL
from pitchside.sources.store import Store

# Event types that get commentary in a match report.
SIGNIFICANT_TYPES = ("goal", "redcard", "yellowcard", "substitution")

_LINK_KEY = ["match_event_id", "player_id"]


def get_credited_events(store: Store) -> DataFrame:
    """Return one row per located event that has a type and at least one linked player."""
    typed_events = store.located_events().filter("event_type_id IS NOT NULL")
    return typed_events.join(store["player_match_event"], "match_event_id", "left_semi")


def goals(store: Store) -> DataFrame:
    """Return credited events of type `goal`.

    Penalties and own goals are separate event types and are excluded, so a score derived from these
    events can differ from the official one.
    """
    return get_credited_events(store).filter(f"event_type_id = {GOAL}")


def get_corrected_events(store: Store, *type_names: str) -> DataFrame:
    """Return credited events of the given types, keeping the latest player link for each."""
    type_filter = col("event_type_id").isin([EVENT_CODES[name] for name in type_names])
    links = (
        store.located_events()
        .filter(type_filter)
        .join(store["player_match_event"], "match_event_id")
    )
    return last_per_key(links, ["match_event_id"], ["player_match_event_id"])


def get_player_events(store: Store) -> DataFrame:
    """Return one row per typed event and linked player, with `type_name` and `player_name`."""
    return (
        store.located_events()
        .filter("event_type_id IS NOT NULL")
        .join(store["player_match_event"], "match_event_id")
        .join(store["player"], "player_id")
        .withColumn("type_name", event_type_name())
    )


def get_team_events(store: Store) -> DataFrame:
    """Return player events that have a team, with report column names and a `significant` flag."""
    return (
        get_player_events(store)
        .join(store["team"], "team_id")
        .select(
            *_LINK_KEY,
            "match_id",
            "match_minute",
            "half",
            col("type_name").alias("event_type"),
            "team_name",
            "player_name",
            col("type_name").isin(*SIGNIFICANT_TYPES).alias("significant"),
        )
    )


def get_report_events(store: Store) -> DataFrame:
    """Return `get_team_events` with each row's `position` in its match, by minute and then half."""
    events = get_team_events(store)
    order_cols = [*nulls_last("match_minute", "half"), *_LINK_KEY]
    numbered = add_row_numbers(events, ["match_id"], order_cols, "position")
    return numbered.select(*events.columns[:3], "position", *events.columns[3:])


def build_event_feed(store: Store) -> DataFrame:
    """Build each match's labelled event feed, excluding substitutions.

    `team_name` is null unless the event belongs to the home or away team.
    """
    label = concat_ws(
        " | ", "match_minute", capitalize(col("type_name")), "player_name", "team_name"
    )
    events = (
        get_player_events(store)
        .filter(f"event_type_id <> {EVENT_CODES['substitution']}")
        .join(get_match_teams(store), "match_id")
        .selectExpr(
            "*",
            """CASE team_id WHEN home_team_id THEN home_team
                            WHEN away_team_id THEN away_team END AS team_name""",
        )
        .select(
            *_LINK_KEY, "match_id", "match_minute", "team_name", label.alias("label")
        )
    )
    feed = add_row_numbers(
        events, ["match_id"], [*nulls_last("match_minute"), *_LINK_KEY], "position"
    )
    return feed.select(
        *_LINK_KEY, "match_id", "position", "match_minute", "team_name", "label"
    )
