"""Extract events, players, event-player links and goals from provider snapshots.

A statement is one occurrence of an event in a snapshot. Snapshots are cumulative, so each event has
many statements. Deduplication uses map-side aggregation to stay cheap for heavily polled matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pitchside.core.ordering import first_per_key
from pitchside.functions.text import goal_message
from pitchside.operators.polls import SNAPSHOT_COLUMNS, deduplicate_snapshots
from pitchside.operators.type_map import build_type_map
from pitchside.schemas import GOAL, MAX_NAME_LENGTH, POLL_ORDER, STATEMENT_ORDER

PLAYER_COLUMNS = (
    "player_id",
    "player_name",
    "related_player_id",
    "related_player_name",
)
LINK_KEY = ("match_event_id", "player_id")


def is_valid_name_sql(column: str) -> str:
    """Return a SQL predicate that checks a name is non-null and within the store's length limit."""
    return f"coalesce(length({column}) <= {MAX_NAME_LENGTH}, false)"


def extract_event_statements(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot's `events` into one row per entry, using the store's column names."""
    return snapshots.selectExpr(
        *SNAPSHOT_COLUMNS, "posexplode(events) AS (index, event)"
    ).selectExpr(
        *SNAPSHOT_COLUMNS,
        "index + 1 AS entry",
        "event.id AS match_event_id",
        "event.fixture_id",
        "event.participant_id AS team_id",
        "event.type_id AS event_type_id",
        "event.minute",
        "event.extra_minute",
        *(f"event.{name}" for name in PLAYER_COLUMNS),
    )


def extract_typed_statements(snapshots: DataFrame, type_sheet: DataFrame) -> DataFrame:
    """Extract statements with their `type_name`, dropping types missing from the type sheet."""
    event_types = build_type_map(type_sheet).withColumnRenamed(
        "type_id", "event_type_id"
    )
    return extract_event_statements(snapshots).join(event_types, "event_type_id")


def get_first_statements(statements: DataFrame) -> DataFrame:
    """Return the first statement in poll order for each non-null event id."""
    return first_per_key(
        statements.filter("match_event_id IS NOT NULL"),
        ["match_event_id"],
        STATEMENT_ORDER,
    )


def get_first_seen_events(snapshots: DataFrame, type_sheet: DataFrame) -> DataFrame:
    """Return each event as first seen, with that snapshot's match clock and a statement count."""
    statements = extract_typed_statements(deduplicate_snapshots(snapshots), type_sheet)
    return first_per_key(
        statements.filter("match_event_id IS NOT NULL"),
        ["match_event_id"],
        STATEMENT_ORDER,
        count("*").alias("statements"),
    ).select(
        "match_event_id",
        "poll_id",
        "match_id",
        "half",
        "match_minute",
        "team_id",
        "event_type_id",
        "type_name",
        "minute",
        *PLAYER_COLUMNS,
        "statements",
    )


def extract_players(statements: DataFrame) -> DataFrame:
    """Extract primary and related players, keeping the first valid name for each.

    Within a snapshot, all primary players sort before related players.
    """
    players = statements.selectExpr(
        *STATEMENT_ORDER,
        """stack(2, 0, player_id, player_name, 1, related_player_id, related_player_name)
           AS (role, player_id, player_name)""",
    ).filter(f"player_id IS NOT NULL AND {is_valid_name_sql('player_name')}")
    deduplicated = first_per_key(players, ["player_id"], [*POLL_ORDER, "role", "entry"])
    return deduplicated.select("player_id", "player_name")


def extract_event_player_links(statements: DataFrame) -> DataFrame:
    """Return the first occurrence of each (event, primary player) link.

    A correction to an event's player produces a second link.
    """
    links = statements.dropna(subset=list(LINK_KEY)).select(
        *LINK_KEY, "related_player_id", "match_id", *STATEMENT_ORDER
    )
    return first_per_key(links, LINK_KEY, STATEMENT_ORDER)


def filter_goal_statements(statements: DataFrame) -> DataFrame:
    """Keep goal statements with a non-null id. Penalties and own goals are separate types."""
    return statements.filter("type_name = 'goal' AND match_event_id IS NOT NULL")


def extract_goals(statements: DataFrame) -> DataFrame:
    """Return the first statement of each goal, with its notification `message`."""
    columns = ["match_event_id", "match_id", "team_id", "player_name", "minute"]
    goals = get_first_statements(
        filter_goal_statements(statements).select(*columns, *STATEMENT_ORDER)
    )
    return goals.select(*columns, goal_message().alias("message"))


def find_new_goals(goals: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return the `goals` not yet stored as goals. An id stored under another type counts as new."""
    stored_goals = stored_events.filter(f"event_type_id = {GOAL}")
    return goals.join(stored_goals, "match_event_id", "left_anti")
