"""Queries that run the batch jobs for creating, loading and maintaining the store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchside.core.scratch import new_scratch_path, staged
from pitchside.core.session import run_concurrently
from pitchside.jobs import archive, compact, ingest, match_day
from pitchside.jobs.create_store import copy_store, describe_store
from pitchside.jobs.route import route_polls
from pitchside.jobs.settle import reconcile_matches
from pitchside.jobs.timelines import Timelines
from pitchside.operators import statements
from pitchside.operators.archiving import build_archive_index
from pitchside.operators.constraints import load_violations
from pitchside.operators.polls import parse_live_snapshots, filter_live
from pitchside.operators.timeline import MINUTE_KEY
from pitchside.plans.data_folder import DataFolder
from pitchside.sources.archive import PollArchive
from pitchside.sources.store import MatchStore


def create_match_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create a store from the export, then read back and describe its ten tables."""
    store = MatchStore(spark, new_scratch_path(spark, "store"))
    copy_store(DataFolder(spark, folder).store(), store)
    return describe_store(store)


def route_poll_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Split the polls into payloads and dead letters, and return each poll's outcome."""
    return route_polls(
        DataFolder(spark, folder).polls(), new_scratch_path(spark, "routed")
    )


def archive_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the polls as JSON and return the archive index."""
    poll_archive = PollArchive(spark, new_scratch_path(spark, "archive"))
    archive.archive_polls(DataFolder(spark, folder).polls(), poll_archive)
    return build_archive_index(poll_archive.read())


def check_load_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return all store constraint violations in the live snapshots."""
    data = DataFolder(spark, folder)
    store = data.store_copy()
    type_sheet = data.type_sheet()
    with staged(
        spark, filter_live(ingest.prepare_polls(data.polls(), type_sheet))
    ) as snapshots:
        ingest.quarantine_violations(
            load_violations(snapshots, type_sheet, store), store
        )
    return ingest.quarantine(store).read()


def ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingestion job and return a per-match summary of added and rejected records."""
    data = DataFolder(spark, folder)
    return ingest.ingest_polls(data.polls(), data.type_sheet(), data.store_copy())


def merge_players(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the players from all live events into the player table and return the table."""
    data = DataFolder(spark, folder)
    store = data.store_copy()
    store.add(player=ingest.absent_players(_load_live_statements(data), store))
    return store.compared_with_base("player")


def merge_event_players(spark: SparkSession, folder: str) -> DataFrame:
    """Link all live events to their players and return the newly inserted links."""
    data = DataFolder(spark, folder)
    store = data.store_copy()
    new_links = ingest.absent_links(_load_live_statements(data), store)
    store.add(player_match_event=new_links)
    return new_links.rows.select(*statements.LINK_KEY, "related_player_id", "poll_id")


def compact_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate stats rows and return the retained rows with their copy and event counts."""
    return compact.compact_minute_stats(DataFolder(spark, folder).store_copy())


def refresh_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Build timelines, ingest polls and return refreshed timelines for matches with new stats."""
    data = DataFolder(spark, folder)
    store = data.store_copy()
    timelines = Timelines(spark, new_scratch_path(spark, "timelines"))
    ingest_summary, _ = run_concurrently(
        spark,
        partial(ingest.ingest_polls, data.polls(), data.type_sheet(), store),
        partial(timelines.refresh, data.store()),
    )
    existing_minutes = timelines.table.read().selectExpr(*MINUTE_KEY, "false AS is_new")
    timelines.refresh(store)
    output_columns = [
        "half",
        "possession_home",
        "shots_home",
        "shots_away",
        "home_score",
        "away_score",
    ]
    return (
        timelines.table.read()
        .join(ingest_summary.filter("stats_added > 0"), "match_id", "left_semi")
        .select(*MINUTE_KEY, *output_columns)
        .join(existing_minutes, MINUTE_KEY, "left")
        .fillna(True)
    )


def settle_finished_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the polls, reconcile finished matches and return the outcomes for their events."""
    data = DataFolder(spark, folder)
    store = data.store_copy()
    polls = data.polls()
    type_sheet = data.type_sheet()
    ingest.ingest_polls(polls, type_sheet, store)
    return reconcile_matches(
        store, polls, type_sheet, new_scratch_path(spark, "settled")
    )


def run_match_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from fixtures to briefs and return each polled match's status."""
    data = DataFolder(spark, folder)
    output_path = new_scratch_path(spark, "match-day")
    return match_day.run_match_day(
        data.responses(),
        data.polls(),
        data.type_sheet(),
        data.store_copy(),
        output_path,
    )


def _load_live_statements(data: DataFolder) -> DataFrame:
    return statements.extract_typed_statements(
        parse_live_snapshots(data.polls(), "events"), data.type_sheet()
    )
