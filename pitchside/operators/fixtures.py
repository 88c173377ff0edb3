"""Parse, flatten and validate fixture pages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, json_object_keys, struct, when

from pitchside.core.ordering import last_per_key
from pitchside.functions.strict_json import evaluate_once, parse_strict_json
from pitchside.functions.times import parse_iso_time
from pitchside.schemas import FIXTURE_SCHEMA, FIXTURE_ORDER

FIXTURE_KEY = ("response_id", "position")

# Maps seed record field names to required fixture keys, in validation order.
REQUIRED_KEYS = {
    "match_id": "id",
    "league_id": "league_id",
    "season_id": "season_id",
    "start_time": "starting_at",
    "team_data": "participants",
}

# Maps seed record team fields to their source paths in a participant.
TEAM_FIELDS = {
    "team_id": "id",
    "name": "name",
    "code": "short_code",
    "image": "image_path",
    "location": "meta.location",
}
TEAMS = ("team_1", "team_2")
MATCH_FIELDS = ("match_id", "league_id", "season_id", "fixture_name", "start_time")


def parse_responses(
    responses: DataFrame, *resources: str, **parsed_cols: Column
) -> DataFrame:
    """Return deduplicated responses for `resources`, replacing the body with `parsed_cols`.

    Parsed columns are null for failed responses. Bodies are parsed and dropped before the shuffle.
    Streaming input is not deduplicated, since that would require unbounded state.
    """
    df = responses.filter(col("resource").isin(*resources))
    for name, value in parsed_cols.items():
        df = df.withColumn(name, evaluate_once(when(col("status") == 200, value)))
    df = df.drop("body")
    return df if df.isStreaming else df.dropDuplicates(["response_id"])


def filter_by_fetch_date(responses: DataFrame, fetch_date: dt.date) -> DataFrame:
    """Keep responses fetched on a UTC date, using a range filter for Parquet predicate pushdown."""
    start = dt.datetime.combine(fetch_date, dt.time(), dt.timezone.utc)
    fetched_at = col("fetched_at")
    return responses.filter(
        (fetched_at >= start) & (fetched_at < start + dt.timedelta(days=1))
    )


def first_missing_key_sql(keys_col: str, required: Mapping[str, str]) -> str:
    """Build SQL for `missing_key`: the first name in `required` whose key is not in `keys_col`."""
    when_clauses = (
        f"WHEN NOT array_contains({keys_col}, '{key}') THEN '{name}'"
        for name, key in required.items()
    )
    return f"CASE {' '.join(when_clauses)} END AS missing_key"


def parse_fixture_pages(responses: DataFrame) -> DataFrame:
    """Return one row per fixture, plus a `page_error` row at position 0 for each unusable page.

    `team_1` and `team_2` are the first two participants. `missing_key` is the first required key
    absent from the fixture; a key with a null value counts as present.
    """
    page = parse_strict_json("body", "struct<data array<string>>")
    pages = parse_responses(responses, "fixtures", listed=page["data"])
    entries = pages.filter("listed IS NULL OR size(listed) > 0").selectExpr(
        "response_id",
        "fetched_at",
        """CASE WHEN status <> 200 THEN 'http_error'
                WHEN listed IS NULL THEN 'unusable_body' END AS page_error""",
        "posexplode_outer(listed) AS (index, text)",
    )
    parsed_fixture = struct(
        from_json("text", FIXTURE_SCHEMA).alias("value"),
        json_object_keys("text").alias("keys"),
    )
    team_fields_sql = ", ".join(
        f"p.{source} AS {name}" for name, source in TEAM_FIELDS.items()
    )
    teams_sql = f"transform(fixture.value.participants, p -> struct({team_fields_sql}))"
    return entries.select(
        "*", evaluate_once(parsed_fixture).alias("fixture")
    ).selectExpr(
        "response_id",
        "coalesce(index + 1, 0) AS position",
        "fetched_at",
        "page_error",
        "fixture.value.id AS match_id",
        "fixture.value.league_id",
        "fixture.value.season_id",
        "fixture.value.name AS fixture_name",
        "fixture.value.starting_at AS start_time",
        *(f"get({teams_sql}, {index}) AS {name}" for index, name in enumerate(TEAMS)),
        first_missing_key_sql("fixture.keys", REQUIRED_KEYS),
    )


def parse_fixtures(responses: DataFrame) -> DataFrame:
    """Return one row per listed fixture, including invalid ones."""
    return (
        parse_fixture_pages(responses).filter("page_error IS NULL").drop("page_error")
    )


def flatten(fixtures: DataFrame) -> DataFrame:
    """Flatten fixtures into seed records with `team_1_*` and `team_2_*` columns."""
    team_exprs = [
        f"{team}.{name} AS {team}_{name}" for team in TEAMS for name in TEAM_FIELDS
    ]
    return fixtures.selectExpr(*FIXTURE_KEY, *MATCH_FIELDS, *team_exprs)


def validate(fixtures: DataFrame) -> DataFrame:
    """Add each fixture's first `error` or, if it is valid, its `match_date`, `home` and `away`."""

    def get_team_by_location(location: str) -> Column:
        return expr(f"""CASE WHEN team_1.location = '{location}' THEN team_1
                     WHEN team_2.location = '{location}' THEN team_2 END""")

    derived_cols = {
        "match_date": parse_iso_time(col("start_time")),
        "home": get_team_by_location("home"),
        "away": get_team_by_location("away"),
    }
    error_sql = """
        CASE WHEN missing_key IS NOT NULL THEN concat('missing_', missing_key)
             WHEN match_date IS NULL THEN 'bad_start_time'
             WHEN team_2 IS NULL THEN 'not_two_teams'
             WHEN home IS NULL THEN 'no_home_team'
             WHEN away IS NULL THEN 'no_away_team'
             WHEN match_id IS NULL OR league_id IS NULL OR season_id IS NULL
                  OR home.team_id IS NULL OR away.team_id IS NULL THEN 'null_id' END"""
    return (
        fixtures.withColumns(derived_cols)
        .withColumn("error", evaluate_once(expr(error_sql)))
        .withColumns(
            {name: expr(f"if(error IS NULL, {name}, NULL)") for name in derived_cols}
        )
    )


def find_rescheduled_matches(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Find stored matches whose kick-off time differs from their latest valid listing."""
    valid_listings = (
        validate(fixtures)
        .filter("error IS NULL")
        .selectExpr("match_id", "match_date AS listed_date", *FIXTURE_ORDER)
    )
    return (
        last_per_key(valid_listings, ["match_id"], FIXTURE_ORDER)
        .join(matches.selectExpr("match_id", "match_date AS stored_date"), "match_id")
        .filter("listed_date IS DISTINCT FROM stored_date")
        .selectExpr(
            "match_id",
            "response_id",
            "stored_date",
            "listed_date",
            "(unix_micros(listed_date) - unix_micros(stored_date)) DIV 60000000 AS shift_minutes",
        )
    )
