"""Team-level aggregates: league tables, form, head-to-head records and season averages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    lag,
    lit,
    row_number,
)

from pitchside.core.ordering import (
    BLOCK_COLUMN,
    across_blocks_window,
    assign_blocks,
    last_per_key,
    within_block_window,
)
from pitchside.core.scratch import checkpointed
from pitchside.functions.packing import pack_columns_sql
from pitchside.operators.catalog import get_assignments
from pitchside.operators.scores import get_match_results
from pitchside.schemas import COUNTERS, home_away_columns
from pitchside.sources.store import Store

POINTS_PER_WIN = 3
POINTS_PER_DRAW = 1


def get_team_results(match_results: DataFrame) -> DataFrame:
    """Unpivot each match into one row per team, with a `result` of W, D or L."""
    return match_results.selectExpr(
        "*",
        """stack(2, home_team_id, away_team_id, home_goals, away_goals,
                    away_team_id, home_team_id, away_goals, home_goals)
           AS (team_id, opponent_id, scored, conceded)""",
    ).selectExpr(
        "*",
        "CASE sign(scored - conceded) WHEN 1 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END AS result",
    )


def build_league_table(store: Store) -> DataFrame:
    """Build the standings per competition and season.

    Teams tied on points, goal difference and goals scored share a `place`.
    """
    league_key = ["competition_id", "season_id"]
    team_totals = checkpointed(
        get_team_results(
            get_match_results(store).join(
                get_assignments(store, *league_key), "match_id"
            )
        )
        .groupBy(*league_key, "team_id")
        .agg(
            expr("count(*) AS played"),
            expr("count_if(result = 'W') AS won"),
            expr("count_if(result = 'D') AS drawn"),
            expr("count_if(result = 'L') AS lost"),
            expr("sum(scored) AS goals_for"),
            expr("sum(conceded) AS goals_against"),
        )
        .selectExpr(
            "*", f"{POINTS_PER_WIN} * won + {POINTS_PER_DRAW} * drawn AS points"
        )
    )
    # Rank distinct totals rather than teams to keep window partitions small in large competitions.
    rank_key = [*league_key, "points", "goals_for", "goals_against"]
    rank_window = Window.partitionBy(league_key).orderBy(
        desc("points"), expr("goals_against - goals_for"), desc("goals_for")
    )
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        team_totals.groupBy(rank_key)
        .count()
        .select(*rank_key, rank.cast("int").alias("place"))
    )
    return team_totals.join(ranks, rank_key).select(*team_totals.columns, "place")


def compute_team_form(store: Store, num_matches: int = 5) -> DataFrame:
    """Compute each team's last `num_matches` results and unbeaten run after every dated match.

    A team's matches are partitioned into ordered blocks. Each block needs only a summary of the
    preceding blocks: their match count, their latest results and the position of the last loss.
    """
    order_by = ["match_date", "match_id"]
    team_results = get_team_results(
        get_match_results(store).filter("match_date IS NOT NULL")
    )
    block_window = within_block_window(order_by)
    block_rows = (
        assign_blocks(
            team_results.select("team_id", *order_by, "result"), ["team_id"], order_by
        )
        .withColumn("number", row_number().over(block_window))
        .withColumn(
            "recent",
            concat(
                _concat_preceding("result", num_matches - 1, block_window), "result"
            ),
        )
        .withColumn(
            "last_loss",
            F.max(expr("if(result = 'L', number, NULL)")).over(block_window),
        )
    )
    preceding_window = across_blocks_window().rowsBetween(Window.unboundedPreceding, -1)
    block_summaries = (
        block_rows.groupBy(BLOCK_COLUMN)
        .agg(
            expr("count(*) AS matches"),
            expr("max_by(recent, number) AS recent"),
            expr("max(last_loss) AS last_loss"),
        )
        .withColumn("before", coalesce(F.sum("matches").over(preceding_window), lit(0)))
        .select(
            BLOCK_COLUMN,
            "before",
            _concat_preceding("recent", num_matches - 1, across_blocks_window()).alias(
                "earlier_results"
            ),
            F.max(expr("before + last_loss"))
            .over(preceding_window)
            .alias("earlier_loss"),
        )
    )
    return (
        block_rows.join(block_summaries, BLOCK_COLUMN)
        .selectExpr(
            "*", f"right(concat(earlier_results, recent), {num_matches}) AS form"
        )
        .selectExpr(
            "team_id",
            "match_id",
            "match_date",
            "result",
            "form",
            f"""{POINTS_PER_WIN} * regexp_count(form, 'W')
                + {POINTS_PER_DRAW} * regexp_count(form, 'D') AS form_points""",
            "before + number - coalesce(before + last_loss, earlier_loss, 0) AS unbeaten_run",
        )
    )


def _concat_preceding(column: str, num_rows: int, window: WindowSpec) -> Column:
    """Concatenate `column` over up to `num_rows` preceding rows, oldest first."""
    return concat_ws(
        "", *(lag(column, offset).over(window) for offset in range(num_rows, 0, -1))
    )


def compute_head_to_head(store: Store) -> DataFrame:
    """Compute the head-to-head record for each pair of opponents. Team A has the lower id."""
    return (
        get_team_results(get_match_results(store))
        .filter("team_id < opponent_id")
        .groupBy(
            col("team_id").alias("team_a_id"), col("opponent_id").alias("team_b_id")
        )
        .agg(
            expr("count(*) AS meetings"),
            expr("count_if(result = 'W') AS a_wins"),
            expr("count_if(result = 'D') AS draws"),
            expr("count_if(result = 'L') AS b_wins"),
            expr("sum(scored) AS a_goals"),
            expr("sum(conceded) AS b_goals"),
            expr("max(struct(match_date, match_id)).match_id AS last_match_id"),
        )
    )


def get_final_counter_values(stats: DataFrame) -> DataFrame:
    """Return the latest `home` and `away` values per match and counter where both are non-null.

    Rows with a null half or minute are ignored. The rest are deduplicated to the latest row per
    bitmask of non-null counters. A match has few distinct bitmasks, so few rows need exploding.
    """
    order_by = ["half", "match_minute", "match_minute_stats_id"]
    bitmask_sql = " + ".join(
        f"if({name}_home IS NULL OR {name}_away IS NULL, 0, {1 << bit})"
        for bit, name in enumerate(COUNTERS)
    )
    packed_stats = stats.dropna(subset=order_by).selectExpr(
        "match_id",
        f"{bitmask_sql} AS pattern",
        *order_by,
        pack_columns_sql(home_away_columns(COUNTERS)),
    )
    counter_values = (
        last_per_key(packed_stats, ["match_id", "pattern"], order_by)
        .selectExpr("*", f"posexplode(array{COUNTERS}) AS (slot, counter)")
        .selectExpr(
            "match_id",
            "counter",
            *order_by,
            "figures[2 * slot] AS home",
            "figures[2 * slot + 1] AS away",
        )
    )
    return last_per_key(counter_values.dropna(), ["match_id", "counter"], order_by)


def compute_team_season_stats(store: Store) -> DataFrame:
    """Average each counter's final match value per team and season, both for and against."""
    valid_matches = store["football_match"].filter("home_team_id <> away_team_id")
    return (
        get_final_counter_values(store["match_minute_stats"])
        .join(
            valid_matches.join(get_assignments(store, "season_id"), "match_id"),
            "match_id",
        )
        .selectExpr(
            "season_id",
            "counter",
            "stack(2, home_team_id, home, away, away_team_id, away, home) AS (team_id, own, other)",
        )
        .groupBy("season_id", "team_id", "counter")
        .agg(
            expr("count(*) AS match_count"),
            expr("avg(own) AS mean_for"),
            expr("avg(other) AS mean_against"),
        )
    )
