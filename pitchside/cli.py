"""Command-line interface. Run `python -m pitchside <command> --help` for details on each job."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchside.core.session import build_session
from pitchside.jobs import archive as archiving
from pitchside.jobs.compact import compact_minute_stats
from pitchside.jobs.create_store import copy_store, create_store, describe_store
from pitchside.jobs.dashboard import Dashboard
from pitchside.jobs.ingest import ingest_polls
from pitchside.jobs.match_day import run_match_day
from pitchside.jobs.mend import ArchiveRepairer
from pitchside.jobs.open_statistics import ExtensibleStatistics
from pitchside.jobs.organize import (
    compute_fact_totals,
    compact_facts,
    organize_facts,
    refresh_facts,
)
from pitchside.jobs.publish import ReportDesk
from pitchside.jobs.retire import retire_matches
from pitchside.jobs.route import route_polls
from pitchside.jobs.schedule import Scheduler
from pitchside.jobs.seed import seed_master_data
from pitchside.jobs.settle import reconcile_matches
from pitchside.jobs.signals import report_requests
from pitchside.jobs.timelines import Timelines
from pitchside.jobs.verify import ArchiveCheck
from pitchside.operators.catalog import build_match_catalog, filter_by_names
from pitchside.operators.constraints import store_violations
from pitchside.operators.metrics import COMPARED_STATISTICS
from pitchside.operators.questions import query_matches_at_minute
from pitchside.operators.schedules import SCHEDULE_PREFIX
from pitchside.operators.timeline import ALL_STATISTICS
from pitchside.plans.registry import discover_queries
from pitchside.schemas import STORE_TABLES
from pitchside.sources.archive import (
    PollArchive,
    list_current_paths,
    read_archive_files,
)
from pitchside.sources.facts import MatchFacts
from pitchside.sources.landing import (
    read_polls,
    read_responses,
    read_type_sheet,
    stream_polls,
    stream_responses,
)
from pitchside.sources.store import ExportedStore, MatchStore
from pitchside.streaming.attendance import ScheduleReconciliation
from pitchside.streaming.base import StreamJob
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

# Each command parameter maps to a CLI option. Parameters without a default are required.
_OPTIONS = {
    "store": {"help": "folder of the match store"},
    "export": {"help": "folder with one <table>.parquet per store table"},
    "polls": {"help": "Parquet file or folder of landed polls"},
    "responses": {"help": "Parquet file or folder of the other landed answers"},
    "type_sheet": {"help": "the provider's type codes, as Parquet or CSV"},
    "out": {"help": "folder for the output"},
    "archive": {"help": "folder of the poll archive"},
    "files": {"help": "folder of JSON response files"},
    "run_date": {"help": "only this UTC fetch day", "type": dt.date.fromisoformat},
    "first_day": {"help": "first UTC fetch day", "type": dt.date.fromisoformat},
    "last_day": {"help": "last UTC fetch day", "type": dt.date.fromisoformat},
    "prefix": {"help": "first part of schedule names"},
    "match_id": {"help": "only this match", "type": int},
    "season": {"help": "only matches of the season of this name"},
    "competition": {"help": "only matches of the competition of this name"},
    "home": {"help": "only matches of the home team of this name"},
    "away": {"help": "only matches of the away team of this name"},
    "minute": {"help": "the minute of play", "type": int},
    "statistics": {
        "help": "possession and names of counters",
        "nargs": "+",
        "metavar": "NAME",
    },
    "requests": {"help": "output folder of live-reports"},
    "facts": {"help": "output folder of organize"},
    "buckets": {
        "help": "buckets per match day of a new layout; else chosen by size",
        "type": int,
    },
    "match_day": {
        "help": "only matches of this UTC day",
        "type": dt.date.fromisoformat,
    },
    "season_id": {"help": "only matches of this season", "type": int},
    "history": {"help": "folder of the history store"},
    "cut_off": {
        "help": "ISO date or time, by default in UTC",
        "type": dt.datetime.fromisoformat,
    },
    "statistic": {"help": "the provider's type name, such as counter_attacks"},
    "grace_minutes": {
        "help": "how late a poll may land and still be joined live",
        "type": int,
    },
    "heartbeat_lag": {
        "help": "also tell time by the clock, less these minutes",
        "type": int,
    },
    "before": {
        "help": "only match days before this one",
        "type": dt.date.fromisoformat,
    },
    "include_final": {
        "help": "also load snapshots after the end",
        "action": "store_true",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; else only catch up"
    },
    "text": {"help": "SQL over the store's tables, with :name markers"},
    "bind": {"help": "values for the markers", "nargs": "*", "metavar": "NAME=VALUE"},
    "name": {
        "help": "one of %(choices)s",
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
    },
    "data": {
        "help": "folder with the landed answers, the type sheet and the store's tables"
    },
}

_COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def _command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def create(spark: SparkSession, store: str, export: str | None = None) -> DataFrame:
    """Create the store's tables, either empty or populated from an export."""
    target = MatchStore(spark, store)
    if export:
        copy_store(ExportedStore(spark, export), target)
    else:
        create_store(target)
    return describe_store(target)


@_command
def schedule(
    spark: SparkSession,
    responses: str,
    out: str,
    run_date: dt.date | None = None,
    prefix: str = SCHEDULE_PREFIX,
) -> None:
    """Generate polling schedules for the next day's fixtures."""
    Scheduler(spark, out, prefix).run(read_responses(spark, responses), run_date)


@_command
def seed(spark: SparkSession, responses: str, store: str) -> DataFrame:
    """Seed the store with the teams, competitions, seasons and matches from valid fixtures."""
    outcomes_df = seed_master_data(
        read_responses(spark, responses), MatchStore.existing(spark, store)
    )
    return outcomes_df.groupBy("outcome").count()


@_command
def route(spark: SparkSession, polls: str, out: str) -> DataFrame:
    """Split polls into parsed payloads and dead-letter records."""
    return route_polls(read_polls(spark, polls), out).groupBy("outcome").count()


@_command
def ingest(
    spark: SparkSession,
    polls: str,
    type_sheet: str,
    store: str,
    include_final: bool = False,
) -> DataFrame:
    """Load polls into the store."""
    types = read_type_sheet(spark, type_sheet)
    target = MatchStore.existing(spark, store)
    return ingest_polls(read_polls(spark, polls), types, target, include_final)


@_command
def record(spark: SparkSession, polls: str, archive: str) -> None:
    """Add polls to the archive."""
    archiving.archive_polls(read_polls(spark, polls), PollArchive(spark, archive))


@_command
def reload(
    spark: SparkSession,
    archive: str,
    type_sheet: str,
    store: str,
    first_day: dt.date = dt.date.min,
    last_day: dt.date = dt.date.max,
) -> DataFrame:
    """Backfill missing store records from a date range of the archive."""
    records_df = PollArchive(spark, archive).read(first_day, last_day)
    types = read_type_sheet(spark, type_sheet)
    return archiving.restore_store(records_df, types, MatchStore.existing(spark, store))


@_command
def restore(
    spark: SparkSession, archive: str, type_sheet: str, store: str
) -> DataFrame:
    """Backfill missing store records from all archive files in a directory, in any layout."""
    records_df = read_archive_files(spark, *list_current_paths(spark, archive))
    types = read_type_sheet(spark, type_sheet)
    return archiving.restore_store(records_df, types, MatchStore.existing(spark, store))


@_command
def verify(spark: SparkSession, archive: str, polls: str, out: str) -> DataFrame:
    """Validate an archive against the landed polls and count findings and unreadable files."""
    job = ArchiveCheck(spark, out)
    findings_df = job.run(archive, read_polls(spark, polls)).select("finding")
    return (
        findings_df.union(job.unreadable.read().select("reason"))
        .groupBy("finding")
        .count()
    )


@_command
def mend(spark: SparkSession, archive: str, polls: str, out: str) -> DataFrame:
    """Rebuild corrupt daily archive partitions from landed polls and count remaining findings."""
    job = ArchiveRepairer(PollArchive(spark, archive), out)
    return job.run(read_polls(spark, polls)).groupBy("finding").count()


@_command
def replay(spark: SparkSession, files: str, type_sheet: str, store: str) -> DataFrame:
    """Load a directory of recorded response files into the store."""
    types = read_type_sheet(spark, type_sheet)
    return archiving.replay_into_store(files, types, MatchStore.existing(spark, store))


@_command
def compact(spark: SparkSession, store: str) -> None:
    """Deduplicate stats rows and compact the store's small files. Must not run during a load."""
    target = MatchStore.existing(spark, store)
    compact_minute_stats(target)
    for name in STORE_TABLES:
        target.table(name).compact()


@_command
def retire(
    spark: SparkSession, store: str, history: str, cut_off: dt.datetime
) -> DataFrame:
    """Move matches before the cut-off to the history store. Must not run during a load."""
    target = MatchStore(spark, history)
    cut_off_ts = cut_off.replace(tzinfo=cut_off.tzinfo or dt.UTC)
    retire_matches(MatchStore.existing(spark, store), target, cut_off_ts)
    return describe_store(target)


@_command
def organize(
    spark: SparkSession,
    store: str,
    out: str,
    buckets: int | None = None,
    match_id: int | None = None,
) -> None:
    """Partition stats rows, events and links by match day and match, or append new records."""
    organize_facts(MatchStore.existing(spark, store).only_match(match_id), out, buckets)


@_command
def revise(spark: SparkSession, store: str, facts: str) -> DataFrame:
    """Rewrite fact partitions that differ from the store and list the affected match days."""
    days = refresh_facts(MatchStore.existing(spark, store), facts)
    return spark.createDataFrame([(day,) for day in days], "match_day date")


@_command
def merge(
    spark: SparkSession, store: str, facts: str, before: dt.date = dt.date.max
) -> DataFrame:
    """Compact small files left in fact partitions by repeated loads and list the affected days."""
    days = compact_facts(MatchStore.existing(spark, store), facts, before)
    return spark.createDataFrame([(day,) for day in days], "match_day date")


@_command
def totals(
    spark: SparkSession,
    store: str,
    facts: str,
    match_id: int | None = None,
    match_day: dt.date | None = None,
    season_id: int | None = None,
    competition: str | None = None,
    home: str | None = None,
    away: str | None = None,
) -> DataFrame:
    """Aggregate the partitioned facts for the selected matches, reading only their files."""
    view = MatchFacts(MatchStore.existing(spark, store), facts).only_match(match_id)
    if match_day is not None:
        view = view.only_day(match_day)
    if any(name is not None for name in (competition, home, away)):
        view = view.only_matches(
            filter_by_names(build_match_catalog(view), None, competition, home, away)
        )
    return compute_fact_totals(
        view if season_id is None else view.only_season(season_id)
    )


@_command
def keep_statistics(spark: SparkSession, polls: str, type_sheet: str, out: str) -> None:
    """Save every statistic from live snapshots, including those not in the store's schema."""
    ExtensibleStatistics(spark, out).load(
        read_polls(spark, polls), read_type_sheet(spark, type_sheet)
    )


@_command
def promote(spark: SparkSession, out: str, statistic: str) -> None:
    """Promote a statistic saved by keep-statistics to dedicated columns, without a reload."""
    ExtensibleStatistics(spark, out).promote(statistic)


@_command
def check(spark: SparkSession, store: str) -> DataFrame:
    """Count the stored rows that violate a constraint."""
    target = MatchStore.existing(spark, store)
    return store_violations({name: target[name] for name in STORE_TABLES})


@_command
def timelines(spark: SparkSession, store: str, out: str) -> None:
    """Build the timeline table, or incrementally refresh matches loaded since the last run."""
    Timelines(spark, out).refresh(MatchStore.existing(spark, store))


@_command
def dashboard(
    spark: SparkSession, store: str, out: str, match_id: int | None = None
) -> None:
    """Write the tables for the match dashboard."""
    Dashboard(spark, out).build(MatchStore.existing(spark, store), match_id)


@_command
def publish(
    spark: SparkSession,
    responses: str,
    store: str,
    out: str,
    match_id: int | None = None,
) -> DataFrame:
    """Write briefs and publish each match's latest valid report as HTML."""
    responses_df = read_responses(spark, responses)
    outcomes_df = ReportDesk(spark, out).publish(
        MatchStore.existing(spark, store), responses_df, match_id
    )
    return outcomes_df.groupBy("outcome").count()


@_command
def serve(
    spark: SparkSession,
    requests: str,
    responses: str,
    store: str,
    out: str,
    statistics: Sequence[str] = ALL_STATISTICS,
) -> DataFrame:
    """Write a brief for each report request and publish the reports that have a response."""
    requests_df = report_requests(spark, requests).read()
    responses_df = read_responses(spark, responses)
    publisher = ReportDesk(spark, out)
    source = MatchStore.existing(spark, store)
    return (
        publisher.serve(source, requests_df, responses_df, statistics)
        .groupBy("outcome")
        .count()
    )


@_command
def settle(
    spark: SparkSession, polls: str, type_sheet: str, store: str, out: str
) -> DataFrame:
    """Write events, links and players reconciled against the final lists of finished matches."""
    source = MatchStore.existing(spark, store)
    types = read_type_sheet(spark, type_sheet)
    return (
        reconcile_matches(source, read_polls(spark, polls), types, out)
        .groupBy("action")
        .count()
    )


@_command
def match_day(
    spark: SparkSession,
    responses: str,
    polls: str,
    type_sheet: str,
    store: str,
    out: str,
) -> DataFrame:
    """Run the match-day pipeline: scheduling, seeding, alerts, ingest, stop signals and briefs."""
    return run_match_day(
        read_responses(spark, responses),
        read_polls(spark, polls),
        read_type_sheet(spark, type_sheet),
        MatchStore.existing(spark, store),
        out,
    )


@_command
def live_ingest(
    spark: SparkSession,
    polls: str,
    type_sheet: str,
    store: str,
    facts: str | None = None,
    every: str | None = None,
) -> None:
    """Stream polls into the store and, if --facts is set, into its partitioned fact tables."""
    target = MatchStore.existing(spark, store)
    types = read_type_sheet(spark, type_sheet)
    job = LiveFacts(target, types, facts) if facts else LiveIngest(target, types)
    _run_stream(job, stream_polls(spark, polls), every)


@_command
def live_alerts(
    spark: SparkSession,
    polls: str,
    type_sheet: str,
    store: str,
    out: str,
    every: str | None = None,
) -> None:
    """Stream one alert per new goal into an outbox."""
    events_df = MatchStore.existing(spark, store)["match_event"]
    job = GoalAlerts(spark, out, read_type_sheet(spark, type_sheet), events_df)
    _run_stream(job, stream_polls(spark, polls), every)


@_command
def live_state(
    spark: SparkSession,
    polls: str,
    out: str,
    prefix: str = SCHEDULE_PREFIX,
    every: str | None = None,
) -> None:
    """Stream each match's state, and signal when its polling can stop."""
    _run_stream(MatchState(spark, out, prefix), stream_polls(spark, polls), every)


@_command
def live_scoreboard(
    spark: SparkSession,
    polls: str,
    type_sheet: str,
    store: str,
    out: str,
    every: str | None = None,
) -> None:
    """Stream a current scoreboard per match."""
    job = LiveScoreboard(
        MatchStore.existing(spark, store), out, read_type_sheet(spark, type_sheet)
    )
    _run_stream(job, stream_polls(spark, polls), every)


@_command
def live_momentum(
    spark: SparkSession, polls: str, type_sheet: str, out: str, every: str | None = None
) -> None:
    """Stream a momentum curve per match."""
    job = LiveMomentum(spark, out, read_type_sheet(spark, type_sheet))
    _run_stream(job, stream_polls(spark, polls), every)


@_command
def live_health(
    spark: SparkSession, polls: str, out: str, every: str | None = None
) -> None:
    """Stream the feed's volume and failures in five-minute windows."""
    _run_stream(FeedHealth(spark, out), stream_polls(spark, polls), every)


@_command
def live_reports(
    spark: SparkSession, polls: str, responses: str, out: str, every: str | None = None
) -> None:
    """Stream a report request per finished match, paired with its responses."""
    feeds_df = union_polls_and_responses(
        stream_polls(spark, polls), stream_responses(spark, responses)
    )
    _run_stream(FullTimeReports(spark, out), feeds_df, every)


@_command
def live_watch(
    spark: SparkSession,
    polls: str,
    store: str,
    out: str,
    prefix: str = SCHEDULE_PREFIX,
    heartbeat_lag: int | None = None,
    every: str | None = None,
) -> None:
    """Stream one stop signal per match, when its result arrives or three hours after kick-off."""
    job = WatchExpiry(MatchStore.existing(spark, store), out, prefix)
    if every:
        job.start(_read_polls_with_heartbeat(spark, polls, heartbeat_lag), every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(_read_polls_with_heartbeat(spark, polls, heartbeat_lag))


@_command
def live_attendance(
    spark: SparkSession,
    polls: str,
    responses: str,
    out: str,
    grace_minutes: int = 5,
    heartbeat_lag: int | None = None,
    every: str | None = None,
) -> None:
    """Join the poll and schedule streams and report unmatched records on either side."""
    job = ScheduleReconciliation(spark, out, grace_minutes)
    feeds = _read_polls_with_heartbeat(spark, polls, heartbeat_lag), stream_responses(
        spark, responses
    )
    _run_stream(job, job.joined(*feeds), every)


@_command
def live_repairs(
    spark: SparkSession, polls: str, type_sheet: str, out: str, every: str | None = None
) -> None:
    """Stream a change log that relinks events when an earlier snapshot arrives late."""
    job = EventRepairLog(spark, out, read_type_sheet(spark, type_sheet))
    _run_stream(job, stream_polls(spark, polls), every)


@_command
def live_record(
    spark: SparkSession, polls: str, archive: str, every: str | None = None
) -> None:
    """Stream polls into the archive and compact the files from previous days."""
    _run_stream(
        LiveRecorder(PollArchive(spark, archive)), stream_polls(spark, polls), every
    )


@_command
def sql(
    spark: SparkSession, store: str, text: str, bind: Sequence[str] = ()
) -> DataFrame:
    """Run parameterised SQL over the store, with functions such as match_timeline(id)."""
    return MatchStore.existing(spark, store).sql(
        text, dict(pair.split("=", 1) for pair in bind)
    )


@_command
def ask(
    spark: SparkSession,
    store: str,
    minute: int,
    statistics: Sequence[str] = COMPARED_STATISTICS,
    match_id: int | None = None,
    season: str | None = None,
    competition: str | None = None,
    home: str | None = None,
    away: str | None = None,
    facts: str | None = None,
    out: str | None = None,
) -> None:
    """Show a match's events, and its score, momentum and statistics at a given minute."""
    name_filters = dict(
        season_name=season, competition_name=competition, home_team=home, away_team=away
    )
    match_store = MatchStore.existing(spark, store)
    source = MatchFacts(match_store, facts) if facts else match_store
    result_df = query_matches_at_minute(
        source, minute, statistics, match_id, **name_filters
    )
    if out:
        result_df.write.parquet(out)
    else:
        result_df.orderBy("match_id", "statistic").show(truncate=False, vertical=True)


@_command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    match_id: int | None = None,
    out: str | None = None,
) -> DataFrame | None:
    """Run a named query, and show its first rows or write the full result as Parquet."""
    result_df = discover_queries()[name](spark, data)
    if match_id is not None:
        result_df = result_df.filter(result_df["match_id"] == match_id)
    return result_df.write.parquet(out) if out else result_df


def _read_polls_with_heartbeat(
    spark: SparkSession, path: str, heartbeat_lag: int | None
) -> DataFrame:
    polls_df = stream_polls(spark, path)
    return (
        polls_df if heartbeat_lag is None else with_heartbeat(polls_df, heartbeat_lag)
    )


def _run_stream(job: StreamJob, stream_df: DataFrame, every: str | None) -> None:
    job.start(stream_df, every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitchside", description="Football match data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    options = vars(_build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    result_df = _COMMANDS[options.pop("command")](spark, **options)
    if result_df is not None:
        result_df.show()
