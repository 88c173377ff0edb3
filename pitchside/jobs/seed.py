"""Seed teams, competitions, seasons, matches and assignments from validated fixtures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from pitchside.core.scratch import checkpointed
from pitchside.core.session import run_concurrently
from pitchside.operators import master_data
from pitchside.operators.fixtures import FIXTURE_KEY, parse_fixtures
from pitchside.operators.master_data import ASSIGNMENT_KEY
from pitchside.operators.schedules import parse_seed_records
from pitchside.schemas import FIXTURE_ORDER
from pitchside.sources.store import MatchStore, Store
from pitchside.sources.tables import Batch, Table


def rejected_fixtures_table(store: MatchStore) -> Table:
    """Return the quarantine table for fixtures that could not be seeded."""
    return Table(
        store.spark,
        f"{store.root}/rejected_fixture",
        "response_id bigint, position int, match_id bigint, fetched_at timestamp, outcome string",
    )


def classify_fixtures(
    fixtures: DataFrame, responses: DataFrame, store: Store
) -> DataFrame:
    """Add a seeding `outcome` to each fixture, resolving names from `responses` and the store."""
    fixtures = checkpointed(fixtures)
    names = master_data.resolve_names(
        fixtures, master_data.get_provider_names(responses), store
    )
    return checkpointed(master_data.classify_for_seeding(fixtures, checkpointed(names)))


def absent_teams(judged: DataFrame, store: MatchStore) -> Batch:
    """Return the teams from seeded fixtures that are not yet in the store."""
    return store.absent(
        "team", master_data.extract_seeded_teams(_filter_seeded(judged))
    )


def seed_master_data(responses: DataFrame, store: MatchStore) -> DataFrame:
    """Run `seed_fixtures` on all fixtures in `responses`."""
    return seed_fixtures(parse_fixtures(responses), responses, store)


def seed_scheduled(
    schedules: DataFrame, responses: DataFrame, store: MatchStore
) -> DataFrame:
    """Run `seed_fixtures` on the seed records in `schedules` (only matches that will be polled)."""
    return seed_fixtures(parse_seed_records(schedules), responses, store)


def seed_fixtures(
    fixtures: DataFrame, responses: DataFrame, store: MatchStore
) -> DataFrame:
    """Seed the store; return each fixture's outcome and whether it added a match or assignment.

    Parent tables are written before child tables, so an interrupted run keeps referential integrity.
    """
    classified = classify_fixtures(fixtures, responses, store)
    seeded = _filter_seeded(classified)
    rejected = classified.filter("outcome <> 'seeded'")

    def find_new_names(table: str) -> Batch:
        return store.absent(
            table, seeded.select(f"{table}_id", f"{table}_name").distinct()
        )

    def find_new_assignments() -> Batch:
        candidates = master_data.extract_seeded_assignments(seeded)
        return store.absent_numbered(
            "match_assignment", candidates, ASSIGNMENT_KEY, FIXTURE_ORDER
        )

    teams, competitions, seasons, matches, assignments, _ = run_concurrently(
        store.spark,
        partial(absent_teams, classified, store),
        partial(find_new_names, "competition"),
        partial(find_new_names, "season"),
        partial(
            store.absent, "football_match", master_data.extract_seeded_matches(seeded)
        ),
        find_new_assignments,
        partial(rejected_fixtures_table(store).insert_absent, rejected, FIXTURE_KEY),
    )
    store.add(team=teams, competition=competitions, season=seasons)
    store.add(football_match=matches)
    store.add(match_assignment=assignments)
    join_keys = list(FIXTURE_KEY)
    return (
        classified.select(*join_keys, "match_id", "outcome")
        .join(
            matches.rows.selectExpr(*join_keys, "true AS match_added"),
            join_keys,
            "left",
        )
        .join(
            assignments.rows.selectExpr(*join_keys, "true AS assignment_added"),
            join_keys,
            "left",
        )
        .fillna(False)
    )


def _filter_seeded(judged: DataFrame) -> DataFrame:
    return judged.filter("outcome = 'seeded'")
