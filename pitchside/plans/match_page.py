"""Match page queries: timeline, score, momentum and charts, computed for all matches at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchside.core.scratch import new_scratch_path
from pitchside.jobs.dashboard import Dashboard
from pitchside.operators import events, metrics, momentum, scores, timeline
from pitchside.sources.store import ExportedStore

CHARTED_STATISTICS = ("Shots", "Attacks", "Possession", "Corners", "Fouls", "Saves")


def match_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per match minute with all statistics, event counts by type and the score."""
    return timeline.match_timeline(ExportedStore(spark, folder))


def build_match_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard tables and return the score and momentum timeline."""
    dashboard = Dashboard(spark, new_scratch_path(spark, "dashboard"))
    dashboard.build(ExportedStore(spark, folder))
    return dashboard.timeline.read()


def event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled event feed for each match."""
    return events.build_event_feed(ExportedStore(spark, folder))


def running_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the goal counts and running score for each minute with a goal."""
    return scores.running_score(ExportedStore(spark, folder)).drop(
        "home_team_id", "away_team_id"
    )


def scoreboard_at_minute(
    spark: SparkSession, folder: str, minute: int = 60
) -> DataFrame:
    """Return each match's scoreboard as of `minute`."""
    return scores.build_scoreboard(ExportedStore(spark, folder), minute)


def stat_series(
    spark: SparkSession, folder: str, names: Sequence[str] = CHARTED_STATISTICS
) -> DataFrame:
    """Return home and away time series for the given statistics."""
    return metrics.build_stat_series(_load_timeline_rows(spark, folder, names), names)


def stat_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each statistic's change between consecutive timeline rows."""
    return metrics.compute_stat_deltas(
        _load_timeline_rows(spark, folder, timeline.ALL_STATISTICS)
    )


def match_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-minute momentum, which indicates the dominant side."""
    return momentum.compute_match_momentum(
        ExportedStore(spark, folder)["match_minute_stats"]
    )


def radar_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each side's recent form and share of play for the attack and defence radar charts."""
    return metrics.compute_radar_shares(
        _load_timeline_rows(spark, folder, metrics.RADAR_STATISTICS)
    )


def minute_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the home and away values of five key statistics at each minute."""
    return metrics.compare_sides_by_minute(
        _load_timeline_rows(spark, folder, metrics.COMPARED_STATISTICS)
    )


def momentum_before_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether momentum favoured the scoring side before each goal."""
    return momentum.get_momentum_before_goals(ExportedStore(spark, folder))


def momentum_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find sustained periods in which momentum favoured one side."""
    return momentum.find_momentum_spells(ExportedStore(spark, folder))


def event_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how momentum tends to shift after goals, cards and substitutions."""
    return momentum.compute_event_impact(ExportedStore(spark, folder))


def _load_timeline_rows(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    return timeline.build_timeline_rows(
        ExportedStore(spark, folder)["match_minute_stats"], names
    )
