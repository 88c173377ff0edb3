"""Version history (SCD Type 2) of each event as the provider corrects or withdraws it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number

from pitchside.core.ordering import (
    BLOCK_COLUMN,
    across_blocks_window,
    assign_blocks,
    last_per_key,
    within_block_window,
)
from pitchside.core.scratch import checkpointed
from pitchside.schemas import POLL_ORDER

# The first entry per event id in a snapshot, projected to the attributes tracked for versioning.
_EVENT_STATEMENTS_SQL = """
    transform(
        filter(events, (e, index) -> array_position(events.id, e.id) = index + 1),
        e -> struct(
            e.id AS match_event_id,
            struct(e.type_id AS event_type_id, e.participant_id AS team_id, e.minute AS minute,
                   e.player_id AS player_id, e.related_player_id AS related_player_id) AS facts))"""


def build_event_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse each event's consecutive identical statements into versions with validity intervals.

    An event is `withdrawn` if it is missing from its match's latest snapshot.
    """
    snapshot_events = checkpointed(
        snapshots.selectExpr(
            "match_id", *POLL_ORDER, f"{_EVENT_STATEMENTS_SQL} AS stated"
        )
    )
    statements = snapshot_events.selectExpr("match_id", *POLL_ORDER, "inline(stated)")
    event_ids = snapshot_events.selectExpr(
        "match_id", *POLL_ORDER, "stated.match_event_id AS ids"
    )
    active_events = last_per_key(event_ids, ["match_id"], POLL_ORDER).selectExpr(
        "explode(ids) AS match_event_id", "true AS standing"
    )
    return (
        _assign_versions(statements)
        .join(active_events, "match_event_id", "left")
        .selectExpr(
            "match_event_id",
            "version",
            "match_id",
            "facts.*",
            "fetched_at AS valid_from",
            "valid_to",
            "standing IS NULL AS withdrawn",
        )
    )


def _assign_versions(statements: DataFrame) -> DataFrame:
    """Return the first statement of each version, with its `version` number and `valid_to`.

    An event in a heavily polled match has too many statements for one task. Runs are detected
    within blocks, and a block's first run is dropped if it continues the previous block's last run.
    """
    block_window = within_block_window(POLL_ORDER)
    runs = (
        assign_blocks(statements, ["match_event_id"], POLL_ORDER)
        .withColumn("previous", lag("facts").over(block_window))
        .filter("facts IS DISTINCT FROM previous")
        .withColumns(
            {
                "run": row_number().over(block_window),
                "next_run": lead("fetched_at").over(block_window),
            }
        )
    )
    cumulative_window = across_blocks_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_continuation = (
        lag("last_facts").over(across_blocks_window()).eqNullSafe(col("first_facts"))
    )
    first_change = expr("if(continued = 1, second_run, first_run)")
    following_blocks = across_blocks_window().rowsBetween(1, Window.unboundedFollowing)
    blocks = (
        runs.groupBy(BLOCK_COLUMN)
        .agg(
            expr("count(*) AS runs"),
            expr("min_by(facts, run) AS first_facts"),
            expr("max_by(facts, run) AS last_facts"),
            expr("min(fetched_at) AS first_run"),
            expr("min(next_run) AS second_run"),
        )
        .withColumn("continued", is_continuation.cast("int"))
        .select(
            BLOCK_COLUMN,
            "continued",
            (
                F.sum(expr("runs - continued")).over(cumulative_window) - col("runs")
            ).alias("shift"),
            F.min(first_change).over(following_blocks).alias("next_block_change"),
        )
    )
    return (
        runs.join(blocks, BLOCK_COLUMN)
        .filter("run > continued")
        .selectExpr(
            *statements.columns,
            "int(shift + run) AS version",
            "coalesce(next_run, next_block_change) AS valid_to",
        )
    )
