"""Test data builders. All teams, players, responses and reports are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from pitchside.schemas import (
    EVENT_TYPES,
    GOAL,
    POLL_RESPONSE_SCHEMA,
    SERVICE_RESPONSE_SCHEMA,
    STORE_TABLES,
)

KICK_OFF = dt.datetime(2025, 6, 7, 19, 0, tzinfo=dt.UTC)
HOME, AWAY = 1, 2
MATCH_ID = 100

POSSESSION, SHOTS, ATTACKS, DANGER, CORNERS, CORNERS_AGAIN, THROW_INS, NAMELESS = range(
    301, 309
)
SIN_BIN = 61
TYPE_NAMES = {
    **{code: name.upper() for code, name in EVENT_TYPES.items()},
    SIN_BIN: "SIN_BIN",
    POSSESSION: "BALL_POSSESSION",
    SHOTS: "SHOTS_TOTAL",
    ATTACKS: "ATTACKS",
    DANGER: "Dangerous_Attacks",
    CORNERS: "CORNERS",
    CORNERS_AGAIN: "Corners",
    THROW_INS: "THROWINS",
    NAMELESS: None,
}

_SCHEMAS = {
    "poll_response": POLL_RESPONSE_SCHEMA,
    "service_response": SERVICE_RESPONSE_SCHEMA,
    "type_sheet": "type_id bigint, developer_name string",
    **{
        name: ", ".join(f"{column} {dtype}" for column, dtype in spec.columns.items())
        for name, spec in STORE_TABLES.items()
        if name != "event_type"
    },
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> None:
    """Write a table to Parquet. Dict rows may omit any column, tuples only trailing ones."""
    columns = [column.split() for column in _SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to `data_dir`. Tables that are not provided are written empty."""
    for name in _SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def make_single_match_tables() -> dict[str, list]:
    """Build the type lookup table and master data for one catalogued match that has not started."""
    return {
        "type_sheet": list(TYPE_NAMES.items()),
        "team": [(HOME, "Harbour", "HAR", "harbour.png"), (AWAY, "Uplands")],
        "competition": [(10, "Coast League")],
        "season": [(20, "2024/25")],
        "football_match": [(MATCH_ID, HOME, AWAY, KICK_OFF)],
        "match_assignment": [(1, MATCH_ID, 10, 20)],
    }


def after_kick_off(minutes: float) -> dt.datetime:
    """Return the timestamp `minutes` minutes after kick-off."""
    return KICK_OFF + dt.timedelta(minutes=minutes)


def make_period(
    half: int | None, minute: int | None, ticking: bool | None = True, **fields: Any
) -> dict:
    return {"type_id": half, "minutes": minute, "ticking": ticking, **fields}


def make_statistic(
    type_id: int | None, location: str | None, value: float | None
) -> dict:
    return {"type_id": type_id, "location": location, "data": {"value": value}}


def make_event(event_id: int | None, **fields: Any) -> dict:
    """Build an event payload. Defaults to a home goal by player 7."""
    defaults = {
        "fixture_id": MATCH_ID,
        "participant_id": HOME,
        "type_id": GOAL,
        "minute": 12,
    }
    return {
        "id": event_id,
        **defaults,
        "player_id": 7,
        "player_name": "Okafor",
        **fields,
    }


def make_snapshot(minute: int = 1, half: int = 1, **fields: Any) -> dict:
    """Build a match snapshot. Defaults to a live match with no statistics or events."""
    return {
        "id": MATCH_ID,
        "result_info": None,
        "periods": [make_period(half, minute)],
        **fields,
    }


def make_poll(poll_id: int, data: Any = None, **columns: Any) -> dict:
    """Build a successful poll with `data` in its body, fetched `poll_id` minutes after kick-off."""
    defaults = {
        "match_id": MATCH_ID,
        "fetched_at": after_kick_off(poll_id),
        "status": 200,
        "reason": "OK",
    }
    return {
        "poll_id": poll_id,
        **defaults,
        "body": json.dumps({"data": data}),
        **columns,
    }


def make_response(
    response_id: int, resource: str, key: Any, payload: Any, **columns: Any
) -> dict:
    """Build a successful service response, fetched the day before the match."""
    return {
        "response_id": response_id,
        "resource": resource,
        "request_key": str(key),
        "fetched_at": after_kick_off(response_id - 24 * 60),
        "status": 200,
        "body": json.dumps(payload),
        **columns,
    }


def make_participant(team_id: int | None, location: str | None, **fields: Any) -> dict:
    team = {"id": team_id, "name": f"Listed {team_id}", "short_code": f"T{team_id}"}
    return {
        **team,
        "image_path": f"{team_id}.png",
        "meta": {"location": location},
        **fields,
    }


def make_fixture(
    match_id: int | None = MATCH_ID, without: str = "", **fields: Any
) -> dict:
    """Build a match fixture from valid defaults, overriding `fields` and omitting key `without`."""
    fixture = {
        "id": match_id,
        "league_id": 10,
        "season_id": 20,
        "name": "Harbour vs Uplands",
        "starting_at": "2025-06-07 19:00:00",
        "participants": [
            make_participant(HOME, "home"),
            make_participant(AWAY, "away"),
        ],
        **fields,
    }
    return {key: value for key, value in fixture.items() if key != without}


def make_fixture_page(response_id: int, *fixtures: dict, **columns: Any) -> dict:
    return make_response(
        response_id, "fixtures", "2025-06-07", {"data": fixtures}, **columns
    )


def make_lookup_response(
    response_id: int, resource: str, entity_id: int, name: str | None, **columns: Any
) -> dict:
    return make_response(
        response_id, resource, entity_id, {"data": {"name": name}}, **columns
    )


def make_key_event(minute: Any = 12, event_type: str = "goal", **fields: Any) -> dict:
    """Build a key event for a match report."""
    defaults = {"half": 1, "team_name": "Harbour", "commentary": "A fine move."}
    return {"minute": minute, "event_type": event_type, **defaults, **fields}


def make_llm_response(
    response_id: int,
    content: Any,
    refusal: Any = None,
    match_id: int = MATCH_ID,
    **columns: Any,
) -> dict:
    """Build an LLM response to a match report request."""
    payload = {"choices": [{"message": {"content": content, "refusal": refusal}}]}
    return make_response(response_id, "reports", match_id, payload, **columns)


def make_stats_row(
    stats_id: int, minute: int | None, half: int | None = 1, **columns: Any
) -> dict:
    match_clock = {"match_id": MATCH_ID, "match_minute": minute, "half": half}
    return {"match_minute_stats_id": stats_id, **match_clock, **columns}
