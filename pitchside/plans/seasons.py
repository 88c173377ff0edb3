"""Queries across matches: standings, scorers, ratings and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitchside.models import forecasts, ratings, similarity, styles, team_groups
from pitchside.operators import match_stats, momentum, scorers, scores, standings
from pitchside.sources.store import ExportedStore

# Forecast models train on matches before this timestamp and predict those after it.
TRAINING_CUT_OFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the standings for each competition and season."""
    return standings.build_league_table(ExportedStore(spark, folder))


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's last five results and unbeaten streak after every match."""
    return standings.compute_team_form(ExportedStore(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the head-to-head record for every pair of teams that have played each other."""
    return standings.compute_head_to_head(ExportedStore(spark, folder))


def team_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-match counter averages, for and against, by team and season."""
    return standings.compute_team_season_stats(ExportedStore(spark, folder))


def comeback_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find comeback wins and their turning points."""
    return scores.find_comebacks(ExportedStore(spark, folder))


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten scorers for each competition and season."""
    return scorers.rank_top_scorers(ExportedStore(spark, folder))


def player_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate goals, penalties, assists and cards by player and season."""
    return scorers.compute_player_season_totals(ExportedStore(spark, folder))


def goal_timing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of goals over 15-minute intervals."""
    return scorers.compute_goal_timing(ExportedStore(spark, folder))


def distinct_players_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct players in events, per competition and season."""
    return scorers.distinct_players(ExportedStore(spark, folder))


def stat_percentiles_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of key statistics for each match minute."""
    return match_stats.percentiles_by_minute(
        ExportedStore(spark, folder)["match_minute_stats"]
    )


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's rating from its goal margins and opponent strength."""
    return ratings.compute_team_ratings(
        scores.get_match_results(ExportedStore(spark, folder))
    )


def connected_team_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of teams, within which results and ratings are comparable."""
    store = ExportedStore(spark, folder)
    return team_groups.find_connected_teams(
        store["team"], scores.get_played_matches(store)
    )


def similar_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find each match's five nearest neighbors by momentum profile."""
    curves = momentum.compute_match_momentum(
        ExportedStore(spark, folder)["match_minute_stats"]
    )
    return similarity.find_nearest_matches(similarity.build_momentum_profiles(curves))


def win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict per-minute outcome probabilities for matches after the training cutoff."""
    return forecasts.predict_win_probabilities(
        ExportedStore(spark, folder), TRAINING_CUT_OFF
    )


def goal_threat(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each side's probability of scoring in the next ten minutes of post-cutoff matches."""
    return forecasts.predict_goal_threat(ExportedStore(spark, folder), TRAINING_CUT_OFF)


def team_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster teams into four playing styles."""
    return styles.cluster_team_styles(
        styles.compute_team_rates(ExportedStore(spark, folder))
    )
