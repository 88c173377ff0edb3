"""The data model: match store table definitions and provider response schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

SIDES = ("home", "away")

# Cumulative counters stored for each side, in column order.
COUNTERS = (
    "shots",
    "shots_on_target",
    "fouls",
    "corners",
    "tackles",
    "attacks",
    "danger_attacks",
    "shots_outside",
    "shots_inside",
    "hit_woodwork",
    "passes",
    "successful_passes",
    "key_passes",
    "saves",
    "big_chances_created",
    "big_chances_missed",
    "successful_dribbles",
    "dribbled_attempts",
    "duels_won",
    "free_kicks",
    "interceptions",
    "offsides",
    "shots_blocked",
    "successful_headers",
    "total_crosses",
)

# Maps provider statistic names to store names where they differ.
STORE_NAMES = {
    "ball_possession": "possession",
    "dangerous_attacks": "danger_attacks",
    "shots_insidebox": "shots_inside",
    "shots_outsidebox": "shots_outside",
    "shots_total": "shots",
}

# Provider codes and names for the event types that the store supports.
EVENT_TYPES = {
    10: "var",
    14: "goal",
    15: "owngoal",
    16: "penalty",
    17: "missed_penalty",
    18: "substitution",
    19: "yellowcard",
    20: "redcard",
}
EVENT_CODES = {name: code for code, name in EVENT_TYPES.items()}
GOAL = EVENT_CODES["goal"]

MAX_NAME_LENGTH = 50
MAX_CODE_LENGTH = 10

# Halves 3 and 4 are extra time and 5 is the shoot-out.
VALID_HALF_SQL = "half BETWEEN 1 AND 5"


def home_away_columns(stat_names: Iterable[str]) -> list[str]:
    """Return the home and away column names for each statistic."""
    return [f"{name}_{side}" for name in stat_names for side in SIDES]


STATISTICS = ("possession_home", *home_away_columns(COUNTERS))


@dataclass(frozen=True)
class TableSpec:
    """A store table's columns and constraints. The first column is its primary key.

    `lineage` columns record the source of an ingested row. They are stored alongside the declared
    columns, and may be null in rows that did not come through the loader. `lookups` lists the
    columns that jobs use to look up rows, if not just the primary key.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    lineage: Mapping[str, str] = field(default_factory=dict)
    lookups: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        all_columns = {**self.columns, **self.lineage}
        return ", ".join(
            f"{name} {data_type}" for name, data_type in all_columns.items()
        )


# Parent tables come before the tables that reference them.
_STORE_TABLE_SPECS = (
    TableSpec(
        "team",
        {
            "team_id": "bigint",
            "team_name": "string",
            "team_code": "string",
            "logo_url": "string",
        },
        required=("team_name",),
        max_lengths={"team_name": MAX_NAME_LENGTH, "team_code": MAX_CODE_LENGTH},
    ),
    TableSpec(
        "competition",
        {"competition_id": "bigint", "competition_name": "string"},
        required=("competition_name",),
        max_lengths={"competition_name": MAX_NAME_LENGTH},
    ),
    TableSpec(
        "season",
        {"season_id": "bigint", "season_name": "string"},
        required=("season_name",),
        max_lengths={"season_name": MAX_NAME_LENGTH},
    ),
    TableSpec(
        "football_match",
        {
            "match_id": "bigint",
            "home_team_id": "bigint",
            "away_team_id": "bigint",
            "match_date": "timestamp",
        },
        required=("home_team_id", "away_team_id"),
        foreign_keys={"home_team_id": "team", "away_team_id": "team"},
    ),
    TableSpec(
        "match_assignment",
        {
            "match_assignment_id": "bigint",
            "match_id": "bigint",
            "competition_id": "bigint",
            "season_id": "bigint",
        },
        required=("match_id", "competition_id", "season_id"),
        foreign_keys={
            "match_id": "football_match",
            "competition_id": "competition",
            "season_id": "season",
        },
        lookups=("match_id",),
    ),
    TableSpec(
        "event_type",
        {"event_type_id": "smallint", "type_name": "string"},
        max_lengths={"type_name": MAX_NAME_LENGTH},
    ),
    TableSpec(
        "match_minute_stats",
        {
            "match_minute_stats_id": "bigint",
            "match_id": "bigint",
            **dict.fromkeys(("match_minute", "half", *STATISTICS), "smallint"),
        },
        required=("match_id",),
        foreign_keys={"match_id": "football_match"},
        checks={"half": VALID_HALF_SQL},
        lineage={"poll_id": "bigint", "position": "int", "fetched_at": "timestamp"},
        lookups=("poll_id", "match_id"),
    ),
    TableSpec(
        "match_event",
        {
            "match_event_id": "bigint",
            "match_minute_stats_id": "bigint",
            "event_type_id": "smallint",
            "team_id": "bigint",
        },
        required=("match_minute_stats_id",),
        foreign_keys={
            "match_minute_stats_id": "match_minute_stats",
            "event_type_id": "event_type",
            "team_id": "team",
        },
        lineage={"match_id": "bigint", "match_minute": "int", "half": "int"},
        lookups=("match_event_id", "match_minute_stats_id"),
    ),
    TableSpec(
        "player",
        {"player_id": "bigint", "player_name": "string"},
        required=("player_name",),
        max_lengths={"player_name": MAX_NAME_LENGTH},
    ),
    TableSpec(
        "player_match_event",
        {
            "player_match_event_id": "bigint",
            "player_id": "bigint",
            "related_player_id": "bigint",
            "match_event_id": "bigint",
        },
        required=("player_id", "match_event_id"),
        foreign_keys={
            "player_id": "player",
            "related_player_id": "player",
            "match_event_id": "match_event",
        },
        unique=("match_event_id", "player_id"),
        lookups=("match_event_id",),
    ),
)
STORE_TABLES = {spec.name: spec for spec in _STORE_TABLE_SPECS}

# Raw HTTP responses. Rows with the same ID are duplicates of one response.
POLL_RESPONSE_SCHEMA = "poll_id bigint, match_id bigint, fetched_at timestamp, status int, reason string, body string"
SERVICE_RESPONSE_SCHEMA = (
    "response_id bigint, resource string, request_key string, fetched_at timestamp, "
    "status int, reason string, body string"
)

# The parts of the provider's JSON that jobs read. Other fields are skipped while parsing.
SNAPSHOT_HEADER_SCHEMA = (
    "id bigint, result_info string, "
    "periods array<struct<type_id int, minutes int, ticking boolean, started bigint>>"
)
SNAPSHOT_LIST_SCHEMAS = {
    "statistics": "array<struct<type_id int, location string, data struct<value double>>>",
    "events": (
        "array<struct<id bigint, fixture_id bigint, participant_id bigint, type_id int, "
        "minute int, extra_minute int, player_id bigint, player_name string, "
        "related_player_id bigint, related_player_name string>>"
    ),
}
FIXTURE_SCHEMA = (
    "id bigint, league_id bigint, season_id bigint, name string, starting_at string, "
    "participants array<struct<id bigint, name string, short_code string, image_path string, "
    "meta struct<location string>>>"
)

# A flattened fixture. Each team's keys start with `team_1_` or `team_2_`.
SEED_RECORD_SCHEMA = (
    "match_id bigint, league_id bigint, season_id bigint, fixture_name string, start_time string, "
    "team_data array<map<string, string>>"
)

# Sort keys that define "first" and "last" for snapshots, their events, and fixtures.
POLL_ORDER = ("fetched_at", "poll_id", "position")
STATEMENT_ORDER = (*POLL_ORDER, "entry")
RESPONSE_ORDER = ("fetched_at", "response_id")
FIXTURE_ORDER = (*RESPONSE_ORDER, "position")
