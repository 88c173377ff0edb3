"""Match lookups: the catalogue, selector facets and upcoming matches.

These joins deliberately omit broadcast hints. The team and match tables grow with the data, so
Spark broadcasts them while their measured size allows and otherwise uses a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_distinct, dense_rank, desc, row_number

from pitchside.core.ordering import first_per_key, nulls_last, add_row_numbers
from pitchside.functions.text import render_template
from pitchside.schemas import SIDES
from pitchside.sources.store import Store

_DATE_ORDER = [*nulls_last("match_date"), "match_id"]


def get_match_info(store: Store) -> DataFrame:
    """Return each match's date with the id, name, code and logo of both teams."""
    matches = store["football_match"]
    teams = store["team"]
    output_cols = ["match_id", "match_date"]
    for side in SIDES:
        team_cols = [f"{side}_{name}" for name in teams.columns]
        matches = matches.join(teams.toDF(*team_cols), f"{side}_team_id")
        output_cols += team_cols
    return matches.select(output_cols)


def get_match_teams(store: Store) -> DataFrame:
    """Return `get_match_info` with the team name columns renamed to `home_team` and `away_team`."""
    return get_match_info(store).withColumnsRenamed(
        {f"{s}_team_name": f"{s}_team" for s in SIDES}
    )


def get_assignments(store: Store, *columns: str) -> DataFrame:
    """Return the distinct values of the given assignment `columns` for each match."""
    return store["match_assignment"].select("match_id", *columns).distinct()


def filter_catalogued(df: DataFrame, store: Store) -> DataFrame:
    """Keep rows whose match is assigned to a competition and season."""
    return df.join(store["match_assignment"], "match_id", "left_semi")


def get_started_match_ids(store: Store) -> DataFrame:
    """Return the ids of matches with at least one stats row."""
    return store["match_minute_stats"].select("match_id").distinct()


def latest_started_match(store: Store) -> int | None:
    """Return the id of the started match with the latest kick-off, or None if none has started."""
    started = store["football_match"].join(
        get_started_match_ids(store), "match_id", "left_semi"
    )
    return started.selectExpr("max(struct(match_date, match_id)).match_id").first()[0]


def busiest_season(store: Store) -> int | None:
    """Return the id of the season with the most started matches (lowest id on ties), or None."""
    started = get_assignments(store, "season_id").join(
        get_started_match_ids(store), "match_id", "left_semi"
    )
    counts = started.groupBy("season_id").count()
    return counts.selectExpr("min_by(season_id, struct(-count, season_id))").first()[0]


def busiest_home_team(store: Store) -> str | None:
    """Return the home team name with the most started catalogued matches, breaking ties by name."""
    home_matches = build_match_catalog(store).select("home_team", "match_id").distinct()
    counts = (
        home_matches.join(get_started_match_ids(store), "match_id", "semi")
        .groupBy("home_team")
        .count()
    )
    return counts.selectExpr("min_by(home_team, struct(-count, home_team))").first()[0]


def with_names(assignments: DataFrame, store: Store) -> DataFrame:
    """Enrich assignments with the match date and the team, competition and season names."""
    return (
        assignments.join(get_match_teams(store), "match_id")
        .join(store["competition"], "competition_id")
        .join(store["season"], "season_id")
        .select(
            "match_id",
            "competition_id",
            "season_id",
            "match_date",
            "home_team",
            "away_team",
            "competition_name",
            "season_name",
        )
    )


def build_match_catalog(store: Store) -> DataFrame:
    """Return one row per match and distinct assignment, enriched with names."""
    return with_names(get_assignments(store, "competition_id", "season_id"), store)


def get_match_headers(store: Store) -> DataFrame:
    """Return one row per catalogued match, enriched with names from its earliest assignment."""
    first_assignments = first_per_key(
        store["match_assignment"], ["match_id"], ["match_assignment_id"]
    )
    return with_names(first_assignments, store).drop("competition_id", "season_id")


def build_facets(catalog: DataFrame) -> DataFrame:
    """Build nested selector facets ranked by name: seasons (descending), competitions, matchups."""
    league_key = ["season_name", "competition_name"]
    matchup_counts = catalog.groupBy(
        *league_key, render_template("{home_team} - {away_team}").alias("matchup")
    ).agg(count_distinct("match_id").alias("match_count"))
    matchups = add_row_numbers(
        matchup_counts, league_key, ["matchup"], "matchup_position"
    )
    # This window is unpartitioned, but its input is only one row per season and competition name.
    season_window = Window.orderBy(desc("season_name"))
    competition_window = Window.partitionBy("season_name").orderBy("competition_name")
    leagues = (
        matchups.select(league_key)
        .distinct()
        .withColumn("season_position", dense_rank().over(season_window))
        .withColumn("competition_position", row_number().over(competition_window))
    )
    return matchups.join(leagues, league_key).selectExpr(
        *league_key,
        "matchup",
        "season_position",
        "competition_position",
        "int(matchup_position) AS matchup_position",
        "match_count",
    )


def filter_by_names(
    catalog: DataFrame,
    season_name: str | None = None,
    competition_name: str | None = None,
    home_team: str | None = None,
    away_team: str | None = None,
) -> DataFrame:
    """Filter the catalogue by exact match on each name that is not None."""
    filters = {
        "season_name": season_name,
        "competition_name": competition_name,
        "home_team": home_team,
        "away_team": away_team,
    }
    for column, name in filters.items():
        if name is not None:
            catalog = catalog.filter(col(column) == name)
    return catalog


def find_matches(
    catalog: DataFrame, *args: str | None, **kwargs: str | None
) -> DataFrame:
    """Return the matches selected by `filter_by_names`, numbering repeat matchups by date."""
    matchup_key = ["season_name", "competition_name", "home_team", "away_team"]
    filtered = filter_by_names(catalog, *args, **kwargs)
    matches = filtered.select(*matchup_key, "match_id", "match_date").distinct()
    return add_row_numbers(
        matches, matchup_key, _DATE_ORDER, "meeting_number", total="meetings"
    )


def get_upcoming_matches(store: Store) -> DataFrame:
    """List catalogued matches with no stats row, regardless of date, per competition name."""
    upcoming = (
        build_match_catalog(store)
        .join(get_started_match_ids(store), "match_id", "left_anti")
        .withColumn("label", render_template("{home_team} vs {away_team}"))
        .select("competition_name", "match_id", "match_date", "label")
        .distinct()
    )
    numbered = add_row_numbers(
        upcoming, ["competition_name"], _DATE_ORDER, "position", total="games"
    )
    return numbered.select(
        "competition_name", "match_id", "games", "position", "match_date", "label"
    )
