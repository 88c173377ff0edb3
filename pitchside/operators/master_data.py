"""Resolve competition, season and team names for fixtures, and extract the rows to seed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from pitchside.core.ordering import first_per_key, last_per_key
from pitchside.functions.strict_json import parse_strict_json
from pitchside.operators.fixtures import parse_responses, validate
from pitchside.schemas import (
    FIXTURE_ORDER,
    MAX_CODE_LENGTH,
    MAX_NAME_LENGTH,
    RESPONSE_ORDER,
    STORE_TABLES,
)
from pitchside.sources.store import Store

ASSIGNMENT_KEY = ("match_id", "competition_id", "season_id")

# Maps each provider lookup resource to its store table.
_RESOURCE_TABLES = {"leagues": "competition", "seasons": "season", "teams": "team"}
_ENTITY_KEY = ["resource", "entity_id"]


def get_provider_names(responses: DataFrame) -> DataFrame:
    """Return each entity's latest valid provider name, or the `error` of its latest lookup."""
    name = parse_strict_json("body", "struct<data struct<name string>>")["data"]["name"]
    lookups = parse_responses(responses, *_RESOURCE_TABLES, entity_name=name).select(
        "resource",
        col("request_key").try_cast("bigint").alias("entity_id"),
        "entity_name",
        "status",
        *RESPONSE_ORDER,
    )
    order_by = ["entity_name IS NOT NULL", *RESPONSE_ORDER]
    latest = last_per_key(lookups, _ENTITY_KEY, order_by, count("*").alias("lookups"))
    return latest.selectExpr(
        *_ENTITY_KEY,
        "lookups",
        "entity_name",
        """CASE WHEN status <> 200 THEN 'bad_status'
                WHEN entity_name IS NULL THEN 'no_name' END AS error""",
    )


def get_stored_names(store: Store) -> DataFrame:
    """Return stored competition, season and team names, keyed by provider resource and id."""
    return reduce(
        DataFrame.union,
        (
            store[table].selectExpr(
                f"'{resource}' AS resource",
                f"{table}_id AS entity_id",
                f"{table}_name AS stored_name",
            )
            for resource, table in _RESOURCE_TABLES.items()
        ),
    )


def resolve_names(
    fixtures: DataFrame, provider_names: DataFrame, store: Store
) -> DataFrame:
    """Resolve each entity in `fixtures` to its stored name, falling back to the provider name."""
    entity_refs = fixtures.selectExpr(
        """stack(4, 'leagues', league_id, 'seasons', season_id, 'teams', team_1.team_id,
                 'teams', nullif(team_2.team_id, team_1.team_id)) AS (resource, entity_id)"""
    )
    return (
        entity_refs.filter("entity_id IS NOT NULL")
        .groupBy(_ENTITY_KEY)
        .agg(count("*").alias("fixtures"))
        .join(get_stored_names(store), _ENTITY_KEY, "left")
        .join(provider_names, _ENTITY_KEY, "left")
        .selectExpr(
            *_ENTITY_KEY,
            "fixtures",
            "stored_name",
            "coalesce(stored_name, '') = '' AS needs_insert",
            "coalesce(nullif(stored_name, ''), entity_name) AS resolved_name",
        )
    )


def classify_for_seeding(fixtures: DataFrame, names: DataFrame) -> DataFrame:
    """Validate fixtures and add their four resolved `names` and `outcome` ('seeded' if valid)."""
    roles = {
        "competition": ("leagues", "league_id"),
        "season": ("seasons", "season_id"),
        "home_team": ("teams", "home_team_id"),
        "away_team": ("teams", "away_team_id"),
    }
    validated = validate(fixtures).selectExpr(
        "*", "home.team_id AS home_team_id", "away.team_id AS away_team_id"
    )
    for role, (resource, id_column) in roles.items():
        lookup = names.filter(f"resource = '{resource}'").selectExpr(
            f"entity_id AS {id_column}", f"resolved_name AS {role}_name"
        )
        validated = validated.join(lookup, id_column, "left")
    unknown_cases = " ".join(
        f"WHEN {role}_name IS NULL THEN 'unknown_{role}'" for role in roles
    )
    name_lengths = ", ".join(f"length({role}_name)" for role in roles)
    outcome = f"""
        CASE WHEN error IS NOT NULL THEN error
             {unknown_cases}
             WHEN greatest({name_lengths}) > {MAX_NAME_LENGTH}
                  OR greatest(length(home.code), length(away.code)) > {MAX_CODE_LENGTH}
             THEN 'too_long'
             ELSE 'seeded' END"""
    return validated.withColumnRenamed("league_id", "competition_id").withColumn(
        "outcome", expr(outcome)
    )


def extract_seeded_teams(seeded: DataFrame) -> DataFrame:
    """Return each team in the seeded fixtures, with the code and logo of its first occurrence."""
    teams = seeded.selectExpr(
        *FIXTURE_ORDER,
        """stack(2, 0, home.team_id, home_team_name, home.code, home.image,
                    1, away.team_id, away_team_name, away.code, away.image)
           AS (side, team_id, team_name, team_code, logo_url)""",
    )
    return first_per_key(teams, ["team_id"], [*FIXTURE_ORDER, "side"])


def extract_seeded_matches(seeded: DataFrame) -> DataFrame:
    """Return one row per match, taken from its first seeded fixture."""
    matches = seeded.select(*STORE_TABLES["football_match"].columns, *FIXTURE_ORDER)
    return first_per_key(matches, ["match_id"], FIXTURE_ORDER)


def extract_seeded_assignments(seeded: DataFrame) -> DataFrame:
    """Return one row per (match, competition, season), taken from its first seeded fixture."""
    assignments = seeded.select(*ASSIGNMENT_KEY, *FIXTURE_ORDER)
    return first_per_key(assignments, ASSIGNMENT_KEY, FIXTURE_ORDER)
