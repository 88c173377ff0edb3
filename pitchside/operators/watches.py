"""Deadlines and outcomes of match watches (the polling window of each match)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from pitchside.core.skew import join_summary
from pitchside.functions.times import window_end
from pitchside.schemas import POLL_ORDER


def build_match_watches(snapshots: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each match's polling `deadline` and state from deduplicated `snapshots`.

    The deadline is three hours after the kick-off in `matches`, or after the earliest snapshot if
    the kick-off is missing. `finished_at` and `last_state` use snapshots up to the deadline. Late
    snapshots contribute only to the `overdue_snapshots` and total `snapshots` counts.
    """
    deadlines = (
        snapshots.groupBy("match_id")
        .agg(F.min("fetched_at").alias("first_seen"))
        .join(matches, "match_id", "left")
        .select(
            "match_id",
            window_end(coalesce("match_date", "first_seen")).alias("deadline"),
        )
    )
    on_time_sql = "fetched_at <= deadline"
    state_struct_sql = f"struct({', '.join(POLL_ORDER)}, state)"
    return (
        join_summary(snapshots, deadlines, ["match_id"])
        .groupBy("match_id", "deadline")
        .agg(
            expr(
                f"min(if({on_time_sql} AND state = 'finished', fetched_at, NULL)) AS finished_at"
            ),
            expr(
                f"max(if({on_time_sql}, {state_struct_sql}, NULL)).state AS last_state"
            ),
            expr(f"count_if(NOT {on_time_sql}) AS overdue_snapshots"),
            expr("count(*) AS snapshots"),
        )
    )


def classify_watches(watches: DataFrame, stop_signals: DataFrame) -> DataFrame:
    """Classify each watch as 'finished', 'expired' or 'watching', and count its stop signals."""
    return watches.join(
        stop_signals.groupBy("match_id").count(), "match_id", "left"
    ).selectExpr(
        "match_id",
        "deadline",
        """CASE WHEN finished_at IS NOT NULL THEN 'finished'
                WHEN count IS NOT NULL THEN 'expired'
                ELSE 'watching' END AS outcome""",
        "coalesce(finished_at, if(count IS NULL, NULL, deadline)) AS ended_at",
        "last_state",
        "overdue_snapshots",
        "coalesce(count, 0) AS stop_signals",
    )
