"""Queries over raw poll responses: snapshots, events and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators import feed_quality, statements, statistics
from pitchside.operators.polls import (
    SNAPSHOT_KEY,
    parse_snapshots,
    deduplicate_snapshots,
    parse_live_snapshots,
    parse_and_deduplicate,
)
from pitchside.operators.revisions import build_event_versions
from pitchside.operators.type_map import describe_types
from pitchside.plans.data_folder import DataFolder


def load_type_map(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lookup table that maps type codes to names."""
    return describe_types(DataFolder(spark, folder).type_sheet())


def snapshot_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's match clock and state, which determine whether it is loaded."""
    return parse_snapshots(DataFolder(spark, folder).polls()).distinct()


def snapshot_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return all named statistics per live snapshot, including those the store does not keep."""
    data = DataFolder(spark, folder)
    live_snapshots = parse_and_deduplicate(
        data.polls(), lambda df: parse_live_snapshots(df, "statistics")
    )
    return statistics.named_statistics(
        live_snapshots, data.type_sheet(), are_distinct=True
    )


def snapshot_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per live snapshot with the store's statistic columns."""
    data = DataFolder(spark, folder)
    return statistics.minute_stats(
        parse_live_snapshots(data.polls(), "statistics"), data.type_sheet()
    )


def snapshot_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed events of every snapshot, using the store's column names."""
    data = DataFolder(spark, folder)
    snapshots = deduplicate_snapshots(parse_snapshots(data.polls(), "events"))
    return statements.extract_typed_statements(snapshots, data.type_sheet()).selectExpr(
        *SNAPSHOT_KEY,
        "entry",
        "match_event_id",
        "fixture_id AS match_id",
        "team_id",
        "event_type_id",
        "type_name",
        "minute",
        *statements.PLAYER_COLUMNS,
    )


def first_seen_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate events, linking each to the first live snapshot that contained it."""
    data = DataFolder(spark, folder)
    return statements.get_first_seen_events(
        parse_live_snapshots(data.polls(), "events"), data.type_sheet()
    )


def new_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the goals not yet in the store, with their alert messages."""
    data = DataFolder(spark, folder)
    typed_statements = statements.extract_typed_statements(
        parse_live_snapshots(data.polls(), "events"), data.type_sheet()
    )
    return statements.find_new_goals(
        statements.extract_goals(typed_statements), data.store()["match_event"]
    )


def polls_in_match_window(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each match's snapshot timing relative to its three-hour polling window."""
    data = DataFolder(spark, folder)
    return feed_quality.compute_window_coverage(
        parse_snapshots(data.polls()), data.store()["football_match"]
    )


def poll_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intervals in which a match's feed returned no usable data."""
    return feed_quality.find_outages(DataFolder(spark, folder).polls())


def events_never_live(spark: SparkSession, folder: str) -> DataFrame:
    """Find the events that ingestion misses because they appear in no live snapshot."""
    data = DataFolder(spark, folder)
    return feed_quality.find_events_never_live(
        parse_snapshots(data.polls(), "events"),
        data.type_sheet(),
        data.store()["match_event"],
    )


def event_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's version history, which the insert-only store does not keep."""
    return build_event_versions(
        parse_snapshots(DataFolder(spark, folder).polls(), "events")
    )


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report which finished matches get an incorrect score from live ingestion, and why."""
    data = DataFolder(spark, folder)
    return feed_quality.reconcile_scores(
        parse_snapshots(data.polls(), "events"), data.type_sheet()
    )


def event_reporting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag between an event's actual and stored minute, per event type."""
    data = DataFolder(spark, folder)
    return feed_quality.compute_reporting_delays(
        parse_live_snapshots(data.polls(), "events"), data.type_sheet()
    )


def unstored_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the statistic and event types that the provider sends but the store does not support."""
    data = DataFolder(spark, folder)
    live_snapshots = parse_live_snapshots(data.polls(), "statistics", "events")
    return feed_quality.find_unsupported_types(live_snapshots, data.type_sheet())
