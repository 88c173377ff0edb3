"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.core.scratch import new_scratch_path
from pitchside.jobs.organize import compute_fact_totals, organize_facts
from pitchside.operators.archiving import summarize_recordings
from pitchside.operators.match_stats import widened
from pitchside.plans.data_folder import DataFolder
from pitchside.schemas import home_away_columns
from pitchside.sources.archive import PollArchive
from pitchside.streaming.attendance import ScheduleReconciliation
from pitchside.streaming.event_repairs import EventRepairLog
from pitchside.streaming.facts import LiveFacts
from pitchside.streaming.feed_health import FeedHealth
from pitchside.streaming.full_time import FullTimeReports, union_polls_and_responses
from pitchside.streaming.goal_alerts import GoalAlerts
from pitchside.streaming.heartbeat import with_heartbeat
from pitchside.streaming.ingest import LiveIngest
from pitchside.streaming.match_state import MatchState
from pitchside.streaming.momentum import LiveMomentum
from pitchside.streaming.recorder import LiveRecorder
from pitchside.streaming.scoreboard import LiveScoreboard
from pitchside.streaming.watch_expiry import WatchExpiry


def stream_live_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stats rows added by live ingestion, each with its count of new events."""
    data = DataFolder(spark, folder)
    job = LiveIngest(data.store_copy(), data.type_sheet())
    job.catch_up(data.poll_stream())
    stats_columns = [
        "half",
        "match_minute",
        "possession_home",
        *home_away_columns(["shots", "attacks"]),
    ]
    return widened(
        job.loaded().select(
            "poll_id", "position", "match_id", *stats_columns, "events_added"
        )
    )


def stream_match_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for every started match from fact tables updated by live ingestion."""
    data = DataFolder(spark, folder)
    facts_path = new_scratch_path(spark, "facts")
    organize_facts(data.store(), facts_path)
    job = LiveFacts(data.store_copy(), data.type_sheet(), facts_path)
    job.catch_up(data.poll_stream())
    return compute_fact_totals(job.current())


def stream_goal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outbox, with one alert for each goal not already in the store."""
    data = DataFolder(spark, folder)
    output_path = new_scratch_path(spark, "alerts")
    job = GoalAlerts(spark, output_path, data.type_sheet(), data.store()["match_event"])
    job.catch_up(data.poll_stream())
    return job.outbox.read()


def stream_match_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's current state and the number of stop-polling signals emitted."""
    job = MatchState(spark, new_scratch_path(spark, "state"))
    job.catch_up(DataFolder(spark, folder).poll_stream())
    states = job.current()
    signal_counts = job.signals.read().groupBy("match_id").count()
    return states.join(signal_counts, "match_id", "left").selectExpr(
        *states.columns, "coalesce(count, 0) AS stop_signals"
    )


def stream_live_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current scoreboard for every stored match that has been live."""
    data = DataFolder(spark, folder)
    job = LiveScoreboard(
        data.store(), new_scratch_path(spark, "scoreboard"), data.type_sheet()
    )
    job.catch_up(data.poll_stream())
    return (
        job.board.read()
        .drop("poll_id", "position")
        .withColumnRenamed("fetched_at", "as_of")
    )


def stream_live_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the momentum curve for every match that has been live."""
    data = DataFolder(spark, folder)
    job = LiveMomentum(spark, new_scratch_path(spark, "momentum"), data.type_sheet())
    job.catch_up(data.poll_stream())
    return job.curves.read().select(
        "match_id",
        "match_minute",
        "poll_id",
        "home_activity",
        "away_activity",
        "momentum",
    )


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed volume, failures and remaining API quota per five-minute window."""
    job = FeedHealth(spark, new_scratch_path(spark, "health"))
    job.catch_up(DataFolder(spark, folder).poll_stream())
    return job.windows.read().drop("window_number")


def stream_reports_at_full_time(spark: SparkSession, folder: str) -> DataFrame:
    """Join each finished match to the report responses received within an hour of full time."""
    data = DataFolder(spark, folder)
    job = FullTimeReports(spark, new_scratch_path(spark, "full-time"))
    job.catch_up(union_polls_and_responses(data.poll_stream(), data.response_stream()))
    return job.pairings.read()


def stream_watch_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's watch status (finished, expired or active) and its stop signals."""
    data = DataFolder(spark, folder)
    job = WatchExpiry(data.store(), new_scratch_path(spark, "watches"))
    job.catch_up(data.poll_stream())
    return job.current()


def stream_watch_heartbeat(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's current watch status, using a heartbeat to expire idle feeds' watches."""
    data = DataFolder(spark, folder)
    job = WatchExpiry(data.store(), new_scratch_path(spark, "watches"))
    job.catch_up(with_heartbeat(data.poll_stream()))
    return job.current()


def stream_schedule_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Join polls to their schedules, keeping unmatched polls and unmatched schedules."""
    data = DataFolder(spark, folder)
    job = ScheduleReconciliation(spark, new_scratch_path(spark, "attendance"))
    job.catch_up(job.joined(data.poll_stream(), data.response_stream()))
    return job.current()


def stream_missed_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schedules reported as never polled so far, including those after the last poll."""
    data = DataFolder(spark, folder)
    job = ScheduleReconciliation(spark, new_scratch_path(spark, "attendance"))
    job.catch_up(job.joined(with_heartbeat(data.poll_stream()), data.response_stream()))
    return job.missed.read()


def stream_event_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log of event-to-snapshot links, with corrections for late-arriving snapshots."""
    data = DataFolder(spark, folder)
    job = EventRepairLog(spark, new_scratch_path(spark, "repairs"), data.type_sheet())
    job.catch_up(data.poll_stream())
    return job.log.read().drop("fetched_at", "position", "entry")


def stream_record_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the poll stream and summarize the archive by day and match."""
    job = LiveRecorder(PollArchive(spark, new_scratch_path(spark, "archive")))
    job.catch_up(DataFolder(spark, folder).poll_stream())
    return summarize_recordings(job.archive.read())
