"""Queries that look up matches and read their stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchside.operators import catalog, events, match_stats, questions, store_quality
from pitchside.sources.store import ExportedStore

MOMENTUM_BY_SCORE_SQL = """
SELECT m.match_id,
       CASE WHEN t.home_score > t.away_score THEN 'home_ahead'
            WHEN t.home_score < t.away_score THEN 'away_ahead'
            ELSE 'level' END AS score_state,
       count(*) AS minutes,
       min(t.match_minute) AS first_minute,
       count_if(c.momentum > :margin) AS home_on_top,
       count_if(c.momentum < -:margin) AS away_on_top,
       avg(c.momentum) AS mean_momentum
FROM football_match m,
     LATERAL match_timeline(m.match_id) t,
     LATERAL match_momentum(m.match_id) c
WHERE m.home_team_id <> m.away_team_id AND t.match_minute = c.match_minute
GROUP BY ALL
"""


def match_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return all catalogued matches with their team, competition and season names."""
    return catalog.build_match_catalog(ExportedStore(spark, folder))


def match_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's date and its home and away teams."""
    return catalog.get_match_info(ExportedStore(spark, folder))


def match_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match selector's facet hierarchy: season, competition and matchup."""
    return catalog.build_facets(match_catalog(spark, folder))


def find_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the matches for each option in the match selector."""
    return catalog.find_matches(match_catalog(spark, folder))


def upcoming_fixtures_board(spark: SparkSession, folder: str) -> DataFrame:
    """Count the matches that have not started and list them by date, per competition."""
    return catalog.get_upcoming_matches(ExportedStore(spark, folder))


def sql_selected_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch all stats rows of the latest started match using parameterised SQL."""
    store = ExportedStore(spark, folder)
    stats = store.sql(
        "SELECT * FROM match_minute_stats WHERE match_id = :match_id",
        {"match_id": catalog.latest_started_match(store)},
    )
    return match_stats.widened(stats)


def sql_momentum_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate momentum by match and score state using the timeline and momentum SQL functions."""
    return ExportedStore(spark, folder).sql(MOMENTUM_BY_SCORE_SQL, {"margin": 0})


def ask_about_match(spark: SparkSession, folder: str) -> DataFrame:
    """Query the latest started match by id and the most recently seeded league by name."""
    store = ExportedStore(spark, folder)
    statistics = ["Passes", "Possession", "Saves"]
    assignments = store["match_assignment"].join(store["season"], "season_id")
    latest_league = assignments.join(store["competition"], "competition_id").selectExpr(
        "max_by((season_name, competition_name), match_assignment_id)"
    )
    match_id = catalog.latest_started_match(store)
    league = latest_league.first()[0]
    by_id = questions.query_matches_at_minute(store, 30, statistics, match_id)
    by_name = questions.query_matches_at_minute(
        store, 75, statistics, **(league.asDict() if league else {})
    )
    return (
        by_id.filter(lit(match_id is not None))
        .selectExpr("'by_id' AS request", "*")
        .union(by_name.filter(lit(league is not None)).selectExpr("'by_name'", "*"))
    )


def ordered_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stats row with its position in the match's report order."""
    return match_stats.ordered_stats(ExportedStore(spark, folder)["match_minute_stats"])


def match_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per typed event and linked player, with the match and minute."""
    return events.get_player_events(ExportedStore(spark, folder)).selectExpr(
        "match_event_id",
        "player_id",
        "match_id",
        "match_minute_stats_id",
        "match_minute",
        "int(event_type_id)",
        "type_name",
        "team_id",
        "player_name",
    )


def counter_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find decreases in cumulative counters, which distort momentum and radar metrics."""
    return store_quality.find_counter_regressions(
        ExportedStore(spark, folder)["match_minute_stats"]
    )


def timeline_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the minute-level data completeness of each started match."""
    return store_quality.compute_timeline_coverage(
        ExportedStore(spark, folder)["match_minute_stats"]
    )
