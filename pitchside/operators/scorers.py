"""Player and goal aggregates across matches: top scorers, season totals and goal timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
)

from pitchside.core.skew import join_summary
from pitchside.operators.catalog import get_assignments
from pitchside.operators.events import get_corrected_events, goals
from pitchside.schemas import EVENT_CODES, GOAL
from pitchside.sources.store import Store

# Sentinel id for all competitions or all seasons in a rollup row.
ALL = -1

_LEAGUE_KEY = ["competition_id", "season_id"]

_QUARTER_HOUR_BAND_SQL = """
    CASE WHEN match_minute IS NULL OR match_minute < 0 THEN 'unknown'
         WHEN match_minute <= 15 THEN '0-15'
         WHEN match_minute <= 30 THEN '16-30'
         WHEN match_minute <= 45 THEN '31-45'
         WHEN match_minute <= 60 THEN '46-60'
         WHEN match_minute <= 75 THEN '61-75'
         WHEN match_minute <= 90 THEN '76-90'
         ELSE '91+' END"""


def rank_top_scorers(store: Store, top_n: int = 10) -> DataFrame:
    """Rank top scorers per competition and season after corrections, breaking ties by player id."""
    assignments = get_assignments(store, *_LEAGUE_KEY)
    goal_events = join_summary(
        get_corrected_events(store, "goal"), assignments, ["match_id"]
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank_window = Window.partitionBy(_LEAGUE_KEY).orderBy(desc("goals"), "player_id")
    return (
        goal_events.groupBy(*_LEAGUE_KEY, "player_id")
        .agg(count("*").alias("goals"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(store["player"], "player_id")
        .select(*_LEAGUE_KEY, "player_id", "player_name", "goals", "place")
    )


def compute_player_season_totals(store: Store) -> DataFrame:
    """Count goals, penalties, assists and cards per player and season, after corrections."""
    player_events = (
        get_corrected_events(store, "goal", "penalty", "yellowcard", "redcard")
        .selectExpr(
            "match_id",
            f"""stack(2, player_id, event_type_id,
                         if(event_type_id = {GOAL}, related_player_id, NULL), NULL)
                AS (player_id, credited_as)""",
        )
        .filter("player_id IS NOT NULL")
    )
    return (
        join_summary(player_events, get_assignments(store, "season_id"), ["match_id"])
        .groupBy("season_id", "player_id")
        .agg(
            expr(f"count_if(credited_as = {GOAL}) AS goals"),
            expr(f"count_if(credited_as = {EVENT_CODES['penalty']}) AS penalties"),
            expr("count_if(credited_as IS NULL) AS assists"),
            expr(
                f"count_if(credited_as = {EVENT_CODES['yellowcard']}) AS yellow_cards"
            ),
            expr(f"count_if(credited_as = {EVENT_CODES['redcard']}) AS red_cards"),
            expr("count(DISTINCT match_id) AS match_count"),
        )
    )


def compute_goal_timing(store: Store) -> DataFrame:
    """Count goals per 15-minute band and competition, with totals under 'all' and `ALL`."""
    per_match = (
        goals(store)
        .selectExpr(
            "match_id", f"explode(array({_QUARTER_HOUR_BAND_SQL}, 'all')) AS band"
        )
        .groupBy("match_id", "band")
        .count()
    )
    with_competition = per_match.join(
        get_assignments(store, "competition_id"), "match_id"
    ).unionByName(per_match.withColumn("competition_id", lit(ALL)))
    return (
        with_competition.groupBy("competition_id", "band")
        .agg(F.sum("count").alias("goals"), count("*").alias("match_count"))
        .selectExpr(
            "*", "goals / max(goals) OVER (PARTITION BY competition_id) AS share"
        )
    )


def distinct_players(store: Store, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct players in events per competition and season, with totals under `ALL`.

    One HyperLogLog sketch is built per competition and season, and totals are unions of those.
    The default precision has a standard error below one percent.
    """
    appearances = (
        store.located_events()
        .join(store["player_match_event"], "match_event_id")
        .selectExpr(
            "match_id", "explode(array(player_id, related_player_id)) AS player_id"
        )
        .filter("player_id IS NOT NULL")
    )
    return (
        join_summary(appearances, get_assignments(store, *_LEAGUE_KEY), ["match_id"])
        .groupBy(_LEAGUE_KEY)
        .agg(hll_sketch_agg("player_id", precision_bits).alias("sketch"))
        .rollup(_LEAGUE_KEY)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("players"))
        .fillna(ALL, _LEAGUE_KEY)
    )
