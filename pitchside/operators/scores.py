"""Compute match scores from stored goal events.

Goals are pre-aggregated per team before joining to matches, so a hot match cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from pitchside.functions.text import render_template
from pitchside.operators.catalog import get_match_teams, get_started_match_ids
from pitchside.operators.events import goals
from pitchside.schemas import SIDES
from pitchside.sources.store import Store

# Window spec for DataFrames with one row per match and minute, which bounds the partition size.
MINUTE_WINDOW = "PARTITION BY match_id ORDER BY match_minute"


def sum_goals_per_side(suffix: str = "goals") -> list[Column]:
    """Return aggregates that pivot the `scored` count per `team_id` into `<side>_<suffix>`."""
    return [
        expr(f"sum(if(team_id = {side}_team_id, scored, 0)) AS {side}_{suffix}")
        for side in SIDES
    ]


def running_score_exprs() -> list[str]:
    """Return SQL for `home_score` and `away_score` as running totals of per-minute goals."""
    return [
        f"sum(coalesce({side}_goals, 0)) OVER ({MINUTE_WINDOW}) AS {side}_score"
        for side in SIDES
    ]


def _count_per_team(goal_events: DataFrame, *keys: str) -> DataFrame:
    return goal_events.groupBy("match_id", *keys, "team_id").agg(
        count("*").alias("scored")
    )


def with_goals(
    matches: DataFrame, goal_events: DataFrame, suffix: str = "goals"
) -> DataFrame:
    """Add each side's goal count, 0 if none, to `matches`, which must have one row per match."""
    joined = matches.join(_count_per_team(goal_events), "match_id", "left")
    return joined.groupBy(matches.columns).agg(*sum_goals_per_side(suffix))


def count_match_goals(store: Store) -> DataFrame:
    """Return every match with its `home_goals` and `away_goals`."""
    return with_goals(store["football_match"], goals(store))


def compute_final_scores(store: Store) -> DataFrame:
    """Return each match's goals, with a `started` flag to distinguish 0-0 from not yet played."""
    started = get_started_match_ids(store).withColumn("has_stats", lit(True))
    return (
        count_match_goals(store)
        .join(started, "match_id", "left")
        .selectExpr(
            "match_id", "home_goals", "away_goals", "has_stats IS NOT NULL AS started"
        )
    )


def get_played_matches(store: Store) -> DataFrame:
    """Return the matches that have started and are between two different teams."""
    valid_matches = store["football_match"].filter("home_team_id <> away_team_id")
    return valid_matches.join(get_started_match_ids(store), "match_id", "left_semi")


def get_match_results(store: Store) -> DataFrame:
    """Return the played matches with their `home_goals` and `away_goals`."""
    return with_goals(get_played_matches(store), goals(store))


def count_goals_by_minute(store: Store) -> DataFrame:
    """Count each side's goals for every match minute with a goal, keeping both team ids."""
    goal_events = goals(store).filter("match_minute IS NOT NULL")
    return (
        _count_per_team(goal_events, "match_minute")
        .join(store["football_match"], "match_id")
        .groupBy("match_id", "match_minute", "home_team_id", "away_team_id")
        .agg(*sum_goals_per_side())
    )


def running_score(store: Store) -> DataFrame:
    """Return the output of `count_goals_by_minute` with the running score after each minute."""
    return count_goals_by_minute(store).selectExpr("*", *running_score_exprs())


def build_scoreboard(store: Store, minute: int) -> DataFrame:
    """Return team names, logos and the score for each match with stats at exactly `minute`."""
    minute_stats = store["match_minute_stats"].filter(col("match_minute") == minute)
    matches = get_match_teams(store).join(
        minute_stats.select("match_id").distinct(), "match_id"
    )
    return with_goals(
        matches, goals(store).filter(col("match_minute") <= minute), "score"
    ).select(
        "match_id",
        "home_team",
        "away_team",
        "home_logo_url",
        "away_logo_url",
        "home_score",
        "away_score",
        render_template("{home_score} - {away_score}").alias("score_label"),
    )


def find_comebacks(store: Store) -> DataFrame:
    """Find comeback wins, with the largest deficit and the minute the winner last took the lead."""
    final_sign = "sign(sum(home_goals - away_goals) OVER (PARTITION BY match_id))"
    return (
        running_score(store)
        .selectExpr("*", f"bigint({final_sign}) AS winner")
        .selectExpr("*", "winner * (home_score - away_score) AS margin")
        .selectExpr("*", "margin - winner * (home_goals - away_goals) AS margin_before")
        .groupBy(
            "match_id",
            expr("if(winner > 0, home_team_id, away_team_id) AS winner_team_id"),
        )
        .agg(
            expr("max(home_score) AS home_score"),
            expr("max(away_score) AS away_score"),
            expr("-min(margin) AS largest_deficit"),
            expr("max(if(margin_before <= 0, match_minute, NULL)) AS turning_minute"),
        )
        .filter("largest_deficit > 0")
    )
