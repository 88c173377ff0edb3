"""Scheduling and seeding queries over fixture pages and name lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitchside.core.scratch import new_scratch_path
from pitchside.jobs import seed
from pitchside.jobs.schedule import Scheduler
from pitchside.operators import catalog, fixtures, master_data, schedules
from pitchside.operators.match_state import match_finishes
from pitchside.operators.polls import parse_snapshots
from pitchside.plans.data_folder import DataFolder
from pitchside.schemas import FIXTURE_ORDER


def flatten_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each fixture into a seed record."""
    return fixtures.flatten(
        fixtures.parse_fixtures(DataFolder(spark, folder).responses())
    )


def validate_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fixture's first validation error, or its kick-off and home and away teams."""
    parsed_fixtures = fixtures.parse_fixtures(DataFolder(spark, folder).responses())
    return fixtures.validate(parsed_fixtures).selectExpr(
        *fixtures.FIXTURE_KEY,
        "match_id",
        "error",
        "match_date",
        "home.team_id AS home_team_id",
        "away.team_id AS away_team_id",
    )


def rescheduled_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored matches whose kick-off the provider has since changed."""
    data = DataFolder(spark, folder)
    parsed_fixtures = fixtures.parse_fixtures(data.responses())
    return fixtures.find_rescheduled_matches(
        parsed_fixtures, data.store()["football_match"]
    )


def schedule_next_day_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduling job for all fetch dates and return the polling schedules."""
    return _run_scheduler(DataFolder(spark, folder)).drop("seed_record", *FIXTURE_ORDER)


def schedule_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify schedules as pending, active, stopped or expired as of the latest poll."""
    data = DataFolder(spark, folder)
    polls = data.polls()
    latest_poll_micros = polls.selectExpr(
        "coalesce(unix_micros(max(fetched_at)), 0)"
    ).first()[0]
    as_of = dt.datetime.fromtimestamp(0, dt.UTC) + dt.timedelta(
        microseconds=latest_poll_micros
    )
    stop_signals = match_finishes(parse_snapshots(polls)).withColumnRenamed(
        "finished_at", "as_of"
    )
    return schedules.compute_schedule_status(_run_scheduler(data), stop_signals, as_of)


def provider_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the provider's name for each league, season and team that was looked up."""
    return master_data.get_provider_names(DataFolder(spark, folder).responses())


def resolve_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the name of each entity in a fixture and flag those missing from the store."""
    data = DataFolder(spark, folder)
    responses = data.responses()
    return master_data.resolve_names(
        fixtures.parse_fixtures(responses),
        master_data.get_provider_names(responses),
        data.store(),
    )


def seed_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Run the seeding job and return each fixture's outcome."""
    data = DataFolder(spark, folder)
    return seed.seed_master_data(data.responses(), data.store_copy())


def seed_scheduled_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the store from the scheduling job's seed records and return each record's outcome."""
    data = DataFolder(spark, folder)
    return seed.seed_scheduled(
        _run_scheduler(data), data.responses(), data.store_copy()
    )


def merge_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the teams from seeded fixtures into the team table and return the table."""
    data = DataFolder(spark, folder)
    store = data.store_copy()
    responses = data.responses()
    classified_fixtures = seed.classify_fixtures(
        fixtures.parse_fixtures(responses), responses, store
    )
    store.add(team=seed.absent_teams(classified_fixtures, store))
    return store.compared_with_base("team")


def merge_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match table after seeding, with each match's distinct assignment count."""
    data = DataFolder(spark, folder)
    store = data.store_copy()
    seed.seed_master_data(data.responses(), store)
    assignment_counts = (
        catalog.get_assignments(store, "competition_id", "season_id")
        .groupBy("match_id")
        .count()
    )
    matches = store.compared_with_base("football_match")
    return matches.join(assignment_counts, "match_id", "left").selectExpr(
        *matches.columns, "coalesce(count, 0) AS assignments"
    )


def _run_scheduler(data: DataFolder) -> DataFrame:
    scheduler = Scheduler(data.spark, new_scratch_path(data.spark, "schedules"))
    scheduler.run(data.responses())
    return scheduler.schedules.read()
