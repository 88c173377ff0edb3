"""Match momentum and its relationship to goals, other events and spells of dominance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pitchside.functions.text import event_type_name
from pitchside.operators.events import get_credited_events, goals
from pitchside.operators.scores import MINUTE_WINDOW
from pitchside.operators.timeline import MINUTE_KEY, match_timeline, build_timeline_rows
from pitchside.schemas import SIDES
from pitchside.sources.store import Store

MOMENTUM_STATISTICS = ("attacks", "danger_attacks", "shots")


def with_momentum(
    timeline: DataFrame, span: int = 5, danger_weight: int = 3, shot_weight: int = 2
) -> DataFrame:
    """Add per-side `activity`, `momentum` (home minus away activity) and per-side `pressure`.

    Activity is a weighted sum of attacks and dangerous attacks over the last `span` rows and shots
    in the current row. It is null until a match has `span` rows. The first row's delta counts as 0.
    """

    def rolling_delta_sql(column: str) -> str:
        lags = (
            f"lag({column}, {offset}) OVER ({MINUTE_WINDOW})"
            for offset in (span, span - 1)
        )
        return f"({column} - coalesce({', '.join(lags)}))"

    activity_exprs = (
        f"""{rolling_delta_sql(f"attacks_{side}")} + {danger_weight}L * {rolling_delta_sql(f"danger_attacks_{side}")}
            + {shot_weight} * coalesce(shots_{side} - lag(shots_{side}) OVER ({MINUTE_WINDOW}), 0)
            AS {side}_activity"""
        for side in SIDES
    )
    return (
        timeline.selectExpr("*", *activity_exprs)
        .selectExpr("*", "home_activity - away_activity AS momentum")
        .selectExpr(
            "*",
            "greatest(momentum, 0) AS home_pressure",
            "least(momentum, 0) AS away_pressure",
        )
    )


def compute_match_momentum(stats: DataFrame) -> DataFrame:
    """Compute the per-minute momentum series for every match."""
    return with_momentum(build_timeline_rows(stats, MOMENTUM_STATISTICS)).select(
        *MINUTE_KEY,
        "home_activity",
        "away_activity",
        "momentum",
        "home_pressure",
        "away_pressure",
    )


def get_momentum_before_goals(store: Store) -> DataFrame:
    """Return the scoring side's momentum in the last recorded minute before each goal.

    A goal's minute is always in the momentum series, so the as-of lookup reduces to an equi-join.
    """
    prior_momentum = compute_match_momentum(store["match_minute_stats"]).selectExpr(
        *MINUTE_KEY,
        f"lag(match_minute) OVER ({MINUTE_WINDOW}) AS prior_minute",
        f"lag(momentum) OVER ({MINUTE_WINDOW}) AS prior_momentum",
    )
    return (
        _join_events_to_momentum(goals(store), prior_momentum, store)
        .selectExpr(
            "match_event_id",
            "match_id",
            "team_id",
            "match_minute",
            "prior_minute",
            "own * prior_momentum AS scorer_momentum",
        )
        .selectExpr("*", "scorer_momentum < 0 AS against_play")
    )


def find_momentum_spells(store: Store, min_rows: int = 5) -> DataFrame:
    """Find runs of at least `min_rows` rows in which one side dominates, with that side's goals."""
    side = "CASE WHEN momentum > 0 THEN 'home' WHEN momentum < 0 THEN 'away' END"
    return (
        with_momentum(match_timeline(store, MOMENTUM_STATISTICS))
        .selectExpr("*", f"{side} AS side")
        .selectExpr(
            "*", f"side IS DISTINCT FROM lag(side) OVER ({MINUTE_WINDOW}) AS turned"
        )
        .selectExpr("*", f"count_if(turned) OVER ({MINUTE_WINDOW}) AS spell")
        .filter("side IS NOT NULL")
        .groupBy("match_id", "spell", "side")
        .agg(
            expr("min(match_minute) AS start_minute"),
            expr("max(match_minute) AS end_minute"),
            expr("count(*) AS row_count"),
            expr("max(abs(momentum)) AS peak"),
            expr("sum(if(side = 'home', home_goals, away_goals)) AS goals"),
        )
        .filter(col("row_count") >= min_rows)
        .select(
            "match_id",
            "start_minute",
            "end_minute",
            "side",
            "row_count",
            "peak",
            "goals",
        )
    )


def compute_event_impact(store: Store, minutes: int = 10) -> DataFrame:
    """Compare a side's mean momentum in the `minutes` before and after an event, per event type.

    Results are proportions of events rather than means, which one faulty counter could distort.
    """

    def avg_momentum_sql(frame: str) -> str:
        return f"avg(momentum) OVER ({MINUTE_WINDOW} RANGE BETWEEN {frame})"

    averages = compute_match_momentum(store["match_minute_stats"]).selectExpr(
        *MINUTE_KEY,
        avg_momentum_sql(f"{minutes} PRECEDING AND 1 PRECEDING") + " AS earlier",
        avg_momentum_sql(f"1 FOLLOWING AND {minutes} FOLLOWING") + " AS later",
    )
    return (
        _join_events_to_momentum(get_credited_events(store), averages.dropna(), store)
        .groupBy(event_type_name().alias("type_name"))
        .agg(
            expr("count(*) AS event_count"),
            expr("avg(int(own * earlier > 0)) AS on_top_before"),
            expr("avg(int(own * later > 0)) AS on_top_after"),
            expr("avg(int(own * later > own * earlier)) AS improved"),
        )
    )


def _join_events_to_momentum(
    events: DataFrame, momentum: DataFrame, store: Store
) -> DataFrame:
    """Join either side's `events` to `momentum` by minute; `own` is 1 for home and -1 for away."""
    return (
        events.join(momentum.join(store["football_match"], "match_id"), MINUTE_KEY)
        .filter(
            "home_team_id <> away_team_id AND team_id IN (home_team_id, away_team_id)"
        )
        .selectExpr("*", "if(team_id = home_team_id, 1, -1) AS own")
    )
