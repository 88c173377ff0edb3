"""Minute-by-minute match timelines.

Pollers can load the same minute many times. `build_timeline_rows` deduplicates to one row per
minute with map-side aggregation, which keeps downstream per-match window partitions small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pitchside.core.ordering import first_per_key, nulls_last
from pitchside.functions.packing import pack_columns_sql, unpack_columns_sql
from pitchside.operators.events import get_credited_events
from pitchside.operators.scores import sum_goals_per_side, running_score_exprs
from pitchside.schemas import COUNTERS, EVENT_TYPES, STATISTICS, home_away_columns
from pitchside.sources.facts import MatchFacts
from pitchside.sources.store import Store

MINUTE_KEY = ["match_id", "match_minute"]
ALL_STATISTICS = ("possession", *COUNTERS)


def validate_statistic_names(names: Sequence[str]) -> list[str]:
    """Lowercase and deduplicate `names`, raising `ValueError` for unknown statistics."""
    normalized = list(dict.fromkeys(name.lower() for name in names))
    unknown = [name for name in normalized if name not in ALL_STATISTICS]
    if unknown:
        raise ValueError(
            f"Unknown statistics {unknown}; choose from {list(ALL_STATISTICS)}."
        )
    return normalized


def get_statistic_columns(names: Sequence[str]) -> list[str]:
    """Return the stats table's column names for the given statistics."""
    return [
        column
        for column in home_away_columns(validate_statistic_names(names))
        if column in STATISTICS
    ]


def get_first_row_per_minute(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` from the first row per match and non-null minute, by half then load order.

    Stoppage minutes recur at the start of the next half, so a minute can have rows in two halves.
    """
    return _get_packed_minutes(stats, columns).selectExpr(
        *MINUTE_KEY, "half", *unpack_columns_sql(columns)
    )


def _get_packed_minutes(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    packed_stats = stats.filter("match_minute IS NOT NULL").selectExpr(
        "match_id",
        "int(match_minute)",
        "half",
        "match_minute_stats_id",
        pack_columns_sql(columns),
    )
    deduplicated = first_per_key(
        packed_stats, MINUTE_KEY, [*nulls_last("half"), "match_minute_stats_id"]
    )
    return deduplicated.drop("match_minute_stats_id")


def build_timeline_rows(
    stats: DataFrame, names: Sequence[str] = ALL_STATISTICS
) -> DataFrame:
    """Return `half` and the given home and away statistics per match minute, with nulls as 0."""
    columns = get_statistic_columns(names)
    return _unpack_minutes(_get_packed_minutes(stats, columns), columns)


def _unpack_minutes(packed_minutes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpack rows into the `build_timeline_rows` schema, followed by any extra columns."""
    extra_columns = packed_minutes.drop(*MINUTE_KEY, "half", "figures").columns
    fill_exprs = [f"coalesce({column}, 0) AS {column}" for column in ("half", *columns)]
    if "possession_home" in columns:
        fill_exprs.append("100 - coalesce(possession_home, 0) AS possession_away")
    return packed_minutes.selectExpr("*", *unpack_columns_sql(columns)).selectExpr(
        *MINUTE_KEY, *fill_exprs, *extra_columns
    )


def count_events_by_minute(store: Store) -> DataFrame:
    """Count events by type and goals by side for each match minute with credited events."""
    type_count_exprs = [
        f"count_if(event_type_id = {code}) AS {name}"
        for code, name in EVENT_TYPES.items()
    ]
    count_columns = [*EVENT_TYPES.values(), "event_count"]
    return (
        get_credited_events(store)
        .filter("match_minute IS NOT NULL")
        .groupBy(*MINUTE_KEY, "team_id")
        .agg(*map(expr, type_count_exprs), expr("count(*) AS event_count"))
        .selectExpr("*", "goal AS scored")
        .join(store["football_match"], "match_id")
        .groupBy(MINUTE_KEY)
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in count_columns),
            *sum_goals_per_side(),
        )
    )


def match_timeline(store: Store, names: Sequence[str] = ALL_STATISTICS) -> DataFrame:
    """Build timeline rows with per-minute event counts (across halves) and the running score."""
    columns = get_statistic_columns(names)
    rows = _get_packed_minutes(store["match_minute_stats"], columns)
    packed_timeline = _with_counts(
        rows.join(count_events_by_minute(store), MINUTE_KEY, "left"), rows.columns
    )
    return _unpack_minutes(packed_timeline, columns)


def stacked_timeline(store: Store) -> DataFrame:
    """Build a union-based equivalent of `match_timeline` for use in a join.

    Catalyst pushes a filter inferred from that join down both sides of a union, but only the left
    side of an outer join. An event's minute always has a timeline row, so the results are the same.
    """
    rows = build_timeline_rows(store["match_minute_stats"])
    unioned = rows.unionByName(count_events_by_minute(store), allowMissingColumns=True)
    agg_exprs = (
        F.max(name).alias(name) for name in unioned.columns if name not in MINUTE_KEY
    )
    return _with_counts(unioned.groupBy(MINUTE_KEY).agg(*agg_exprs), rows.columns)


def build_bucketed_timeline(
    facts: MatchFacts, names: Sequence[str] = ALL_STATISTICS
) -> DataFrame:
    """Build the match timeline, repartitioning event counts to avoid shuffling bucketed stats."""
    # `coalesce` prevents the union from merging the same bucket of every span into one task.
    span_timelines = (
        _build_span_timeline(span, names).coalesce(facts.buckets)
        for span in facts.spans()
    )
    return reduce(DataFrame.union, span_timelines)


def _build_span_timeline(facts: MatchFacts, names: Sequence[str]) -> DataFrame:
    rows = build_timeline_rows(facts.timeline_stats(), names)
    event_counts = count_events_by_minute(facts).withColumnsRenamed(
        {"match_id": "id", "match_minute": "minute"}
    )
    # Use BETWEEN because an equality on the minute would make Spark shuffle both sides by both keys.
    join_condition = expr("match_id = id AND match_minute BETWEEN minute AND minute")
    joined = rows.join(
        event_counts.repartition(facts.buckets, "id"), join_condition, "left"
    )
    return _with_counts(joined, rows.columns)


def _with_counts(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    count_columns = [*EVENT_TYPES.values(), "event_count", "home_goals", "away_goals"]
    fill_exprs = (f"coalesce({name}, 0) AS {name}" for name in count_columns)
    return joined.selectExpr(*columns, *fill_exprs, *running_score_exprs())
