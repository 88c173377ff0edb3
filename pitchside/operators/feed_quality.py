"""Quality checks for the provider's live feed: coverage, outages, delays and unsupported types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from pitchside.core.ordering import first_per_key, last_per_key
from pitchside.core.scratch import checkpointed
from pitchside.core.skew import join_summary
from pitchside.functions.times import window_end
from pitchside.operators.polls import (
    deduplicate_snapshots,
    filter_live,
    parse_polls,
    get_poll_outcomes,
)
from pitchside.operators.statements import (
    get_first_statements,
    extract_typed_statements,
)
from pitchside.operators.type_map import STORED_STATISTICS, build_type_map
from pitchside.schemas import EVENT_TYPES, POLL_ORDER, STATEMENT_ORDER


def compute_window_coverage(snapshots: DataFrame, matches: DataFrame) -> DataFrame:
    """Count snapshots before, during and after the polling window of each match with a date."""
    windows = matches.filter("match_date IS NOT NULL").select(
        "match_id",
        col("match_date").alias("window_start"),
        window_end(col("match_date")).alias("window_end"),
    )
    is_in_window = "fetched_at BETWEEN window_start AND window_end"
    epoch_minute_sql = "floor(unix_seconds(fetched_at) / 60)"
    return (
        deduplicate_snapshots(snapshots)
        .join(windows, "match_id")
        .groupBy(windows.columns)
        .agg(
            expr("count_if(fetched_at < window_start) AS before_window"),
            expr(f"count_if({is_in_window}) AS in_window"),
            expr("count_if(fetched_at > window_end) AS after_window"),
            expr(
                f"count(DISTINCT if({is_in_window}, {epoch_minute_sql}, NULL)) AS minutes_covered"
            ),
        )
    )


def find_outages(polls: DataFrame, max_gap_seconds: int = 150) -> DataFrame:
    """Find gaps over `max_gap_seconds` between a match's snapshots and count failed polls in each.

    An outage cannot fit in a time bucket of `max_gap_seconds`, so only each bucket's first and last
    snapshot matter. The window therefore runs over buckets, regardless of the number of pollers.
    """
    time_bucket = expr(f"floor(unix_seconds(fetched_at) / {max_gap_seconds}) AS slot")
    parsed = checkpointed(parse_polls(polls))
    snapshot_bounds = (
        parsed.filter("match_id IS NOT NULL")
        .groupBy("match_id", time_bucket)
        .agg(
            F.min("fetched_at").alias("first_heard"),
            F.max("fetched_at").alias("last_heard"),
        )
    )
    failed_polls = (
        get_poll_outcomes(parsed)
        .filter("snapshots = 0 AND match_id IS NOT NULL")
        .select("*", time_bucket)
    )
    failure_counts = (
        join_summary(failed_polls, snapshot_bounds, ["match_id", "slot"], "left")
        .filter(
            "first_heard IS NULL OR fetched_at NOT BETWEEN first_heard AND last_heard"
        )
        .groupBy(
            "match_id", "slot", expr("if(fetched_at > last_heard, 1, -1) AS phase")
        )
        .agg(expr("count(*) AS failed"), expr("count_if(status <> 200) AS errors"))
    )
    preceding_window = (
        Window.partitionBy("match_id")
        .orderBy("slot", "phase")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        snapshot_bounds.withColumn("phase", lit(0))
        .unionByName(failure_counts, allowMissingColumns=True)
        .withColumn("gap_start", F.max("last_heard").over(preceding_window))
        .groupBy("match_id", "gap_start")
        .agg(
            expr("min(first_heard) AS gap_end"),
            expr("coalesce(sum(failed), 0) AS failed_polls"),
            expr("coalesce(sum(errors), 0) AS http_errors"),
        )
        .filter(
            f"unix_micros(gap_end) - unix_micros(gap_start) > {max_gap_seconds * 1_000_000}"
        )
    )


def find_events_never_live(
    snapshots: DataFrame, type_sheet: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Return the first report of each unstored event seen only in a break or after full time."""
    value_cols = [
        "match_id",
        "team_id",
        "type_name",
        "minute",
        "player_name",
        "game_over",
    ]
    statements = (
        extract_typed_statements(snapshots, type_sheet)
        .filter("match_event_id IS NOT NULL")
        .select("match_event_id", *value_cols, "state", *STATEMENT_ORDER)
    )
    ever_live = expr("bool_or(state = 'live') AS ever_live")
    return (
        first_per_key(statements, ["match_event_id"], STATEMENT_ORDER, ever_live)
        .filter("NOT ever_live")
        .join(stored_events, "match_event_id", "left_anti")
        .select("match_event_id", "poll_id", *value_cols)
    )


def reconcile_scores(snapshots: DataFrame, type_sheet: DataFrame) -> DataFrame:
    """Compare the goals reported live with the final snapshot of each finished match.

    The store counts goals reported live. Its score is wrong if goals were later withdrawn, were
    reported only outside live play, or are penalties or own goals, which it does not count.
    """
    snapshots = checkpointed(snapshots.filter("state IN ('live', 'finished')"))
    final_snapshots = checkpointed(
        last_per_key(snapshots.filter("state = 'finished'"), ["match_id"], POLL_ORDER)
    )
    scoring_events = (
        extract_typed_statements(
            filter_live(snapshots).unionByName(final_snapshots), type_sheet
        )
        .filter(
            "type_name IN ('goal', 'penalty', 'owngoal') AND match_event_id IS NOT NULL"
        )
        .groupBy("match_id", "match_event_id")
        .agg(
            expr("bool_or(type_name = 'goal' AND NOT game_over) AS announced"),
            expr("bool_or(type_name = 'goal' AND game_over) AS confirmed"),
            expr("bool_or(type_name <> 'goal' AND game_over) AS uncounted"),
        )
    )
    goal_counts = scoring_events.groupBy("match_id").agg(
        expr("count_if(announced) AS live_goals"),
        expr("count_if(confirmed) AS final_goals"),
        expr("count_if(announced AND NOT confirmed) AS withdrawn_goals"),
        expr("count_if(confirmed AND NOT announced) AS missed_goals"),
        expr("count_if(uncounted) AS uncounted_goals"),
    )
    return (
        final_snapshots.select("match_id")
        .join(goal_counts, "match_id", "left")
        .fillna(0)
        .selectExpr(
            "*", "withdrawn_goals + missed_goals + uncounted_goals = 0 AS agrees"
        )
    )


def compute_reporting_delays(
    live_snapshots: DataFrame, type_sheet: DataFrame, late_after_minutes: int = 2
) -> DataFrame:
    """Summarize the delay in minutes between an event and its first live report, per event type."""
    statements = extract_typed_statements(live_snapshots, type_sheet).selectExpr(
        "match_event_id",
        "type_name",
        """if(match_minute >= 0, bigint(match_minute) - minute - coalesce(extra_minute, 0), NULL)
           AS delay""",
        *STATEMENT_ORDER,
    )
    return (
        get_first_statements(statements)
        .dropna(subset=["type_name", "delay"])
        .groupBy("type_name")
        .agg(
            expr("count(*) AS event_count"),
            expr(f"count_if(delay > {late_after_minutes}) AS late_events"),
            expr("avg(delay) AS mean_delay"),
            expr("try_cast(max(delay) AS int) AS max_delay"),
        )
    )


def find_unsupported_types(
    live_snapshots: DataFrame, type_sheet: DataFrame
) -> DataFrame:
    """Find statistic and event types in live snapshots that the store does not support."""
    type_ids = live_snapshots.withColumns(
        {name: col(f"{name}.type_id") for name in ("statistics", "events")}
    )
    type_counts = (
        deduplicate_snapshots(type_ids)
        .selectExpr(
            "match_id",
            "fetched_at",
            "stack(2, 'statistics', statistics, 'events', events) AS (list_name, codes)",
        )
        .selectExpr("match_id", "fetched_at", "list_name", "explode(codes) AS code")
        .groupBy("list_name", expr("coalesce(code, -1) AS type_id"))
        .agg(
            expr("count(*) AS entries"),
            expr("count(DISTINCT match_id) AS match_count"),
            expr("min(fetched_at) AS first_seen"),
        )
    )
    is_supported = when(
        col("list_name") == "events", col("type_id").isin(*EVENT_TYPES)
    ).otherwise(col("type_name").isin(*STORED_STATISTICS))
    return (
        type_counts.join(
            build_type_map(type_sheet).withColumn("in_sheet", lit(True)),
            "type_id",
            "left",
        )
        .filter(~is_supported.eqNullSafe(True))
        .selectExpr(
            "list_name",
            "type_id",
            "in_sheet IS NOT NULL AS listed",
            "type_name",
            "entries",
            "match_count",
            "first_seen",
        )
    )
