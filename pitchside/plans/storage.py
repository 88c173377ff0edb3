"""Queries that run the fact table layout, schema evolution, compaction and retention jobs."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_entries, sort_array

from pitchside.core.scratch import new_scratch_path
from pitchside.core.session import run_concurrently
from pitchside.jobs.compact import compact_minute_stats
from pitchside.jobs.create_store import describe_store
from pitchside.jobs.ingest import ingest_polls
from pitchside.jobs.open_statistics import ExtensibleStatistics, extras_as_map
from pitchside.jobs.organize import compute_fact_totals, organize_facts, refresh_facts
from pitchside.jobs.retire import retire_matches
from pitchside.operators.catalog import (
    busiest_home_team,
    busiest_season,
    latest_started_match,
    build_match_catalog,
    filter_by_names,
)
from pitchside.operators.polls import SNAPSHOT_KEY
from pitchside.operators.timeline import build_bucketed_timeline
from pitchside.plans.data_folder import DataFolder
from pitchside.sources.facts import MatchFacts, get_match_days
from pitchside.sources.store import ExportedStore, MatchStore

PROMOTED_AT = dt.datetime(2025, 6, 7, 20, 30, tzinfo=dt.UTC)
RETIRED_BEFORE = dt.datetime(2024, 7, 1, tzinfo=dt.UTC)


def organize_match_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build fact tables and aggregate all matches, the latest, its day and the busiest season."""
    store = ExportedStore(spark, folder)
    facts, match_id, season_id = run_concurrently(
        spark,
        partial(organize_facts, store, new_scratch_path(spark, "facts")),
        partial(latest_started_match, store),
        partial(busiest_season, store),
    )
    views = {"all": facts}
    if match_id is not None:
        day = get_match_days(store.only_match(match_id)).first().match_day
        views |= {"match": facts.only_match(match_id), "day": facts.only_day(day)}
    if season_id is not None:
        views["season"] = facts.only_season(season_id)
    view_totals = (
        compute_fact_totals(views[name]).select(lit(name).alias("request"), "*")
        for name in views
    )
    return reduce(DataFrame.union, view_totals)


def organized_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build bucketed fact tables and derive every timeline without shuffling the stats rows."""
    facts = organize_facts(
        ExportedStore(spark, folder), new_scratch_path(spark, "facts")
    )
    return build_bucketed_timeline(facts)


def organized_home_record(spark: SparkSession, folder: str) -> DataFrame:
    """Build facts and aggregate the busiest home team's matches, pruning partitions and buckets."""
    store = ExportedStore(spark, folder)
    facts, team_name = run_concurrently(
        spark,
        partial(organize_facts, store, new_scratch_path(spark, "facts")),
        partial(busiest_home_team, store),
    )
    return compute_fact_totals(
        facts.only_matches(
            filter_by_names(build_match_catalog(store), home_team=team_name)
        )
    )


def extend_match_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build fact tables, ingest polls and append the new rows; aggregate the updated matches."""
    data = DataFolder(spark, folder)
    facts_path = new_scratch_path(spark, "facts")
    store = data.store_copy()
    ingest_summary, _ = run_concurrently(
        spark,
        partial(ingest_polls, data.polls(), data.type_sheet(), store),
        partial(organize_facts, data.store(), facts_path),
    )
    updated_matches = ingest_summary.filter("stats_added > 0")
    facts = organize_facts(store.only_matches(updated_matches), facts_path)
    return compute_fact_totals(facts).join(updated_matches, "match_id", "left_semi")


def revise_match_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build fact tables, compact the store and rewrite the changed days; aggregate all matches."""
    data = DataFolder(spark, folder)
    facts_path = new_scratch_path(spark, "facts")
    store = data.store_copy()
    run_concurrently(
        spark,
        partial(compact_minute_stats, store),
        partial(organize_facts, data.store(), facts_path),
    )
    refresh_facts(store, facts_path)
    facts = MatchFacts(store, facts_path)
    stats_by_match = facts.placed("match_minute_stats").groupBy("match_id")
    revision_flags = stats_by_match.agg(expr("max(revision) > 0 AS is_revised"))
    return compute_fact_totals(facts).join(revision_flags, "match_id")


def store_extra_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Load all statistics, promote counter attacks to a column midway, and list snapshot extras."""
    data = DataFolder(spark, folder)
    table = ExtensibleStatistics(spark, new_scratch_path(spark, "statistics"))
    is_before_promotion = col("fetched_at") < PROMOTED_AT
    table.load(data.polls().filter(is_before_promotion), data.type_sheet())
    table.promote("counter_attacks")
    table.load(data.polls().filter(~is_before_promotion), data.type_sheet())
    extra_entries = map_entries(extras_as_map()).cast(
        "array<struct<name string, value double>>"
    )
    output_columns = [
        *SNAPSHOT_KEY,
        "match_id",
        "half",
        "match_minute",
        *table.promoted_columns(),
    ]
    return table.read().select(
        *output_columns, sort_array(extra_entries).alias("extras")
    )


def retire_old_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Move the matches before July 2024 to a history store, and describe both stores' tables."""
    store = DataFolder(spark, folder).store_copy()
    history_store = MatchStore(spark, new_scratch_path(spark, "history"))
    retire_matches(store, history_store, RETIRED_BEFORE)
    return (
        describe_store(store)
        .selectExpr("'current' AS store", "*")
        .union(describe_store(history_store).selectExpr("'history'", "*"))
        .filter("table_name <> 'event_type'")
    )
