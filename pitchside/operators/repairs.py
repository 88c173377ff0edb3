"""Keep each event bound to its earliest statement when polls arrive out of order.

Polls are applied one at a time in ascending id order. A statement changes its event's binding if it
precedes, in poll order, all statements applied before it, which is a running minimum. Heavily
polled matches cause skew, so the minimum is computed within blocks of poll ids and then propagated
across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pitchside.core.ordering import (
    BLOCK_COLUMN,
    across_blocks_window,
    assign_blocks,
    last_per_key,
    add_row_numbers,
    within_block_window,
)
from pitchside.schemas import STATEMENT_ORDER

_BINDING_COLUMNS = (
    "match_id",
    "half",
    "match_minute",
    "team_id",
    "event_type_id",
    "player_id",
)
_BINDING_SQL = f"struct({', '.join([*STATEMENT_ORDER, *_BINDING_COLUMNS])})"
_EVENT_KEY = ["match_event_id"]
_ARRIVAL_ORDER = ["tie.poll_id", "tie.position", "tie.entry"]
_BLOCK_BITS = 14


def find_binding_candidates(statements: DataFrame) -> DataFrame:
    """Return the statements that set a new running minimum within their block.

    `tie` holds the candidate binding and `before` holds the previous minimum.
    """
    bindings = statements.filter("match_event_id IS NOT NULL").selectExpr(
        *_EVENT_KEY, f"{_BINDING_SQL} AS tie"
    )
    preceding_rows = within_block_window(_ARRIVAL_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        assign_blocks(bindings, _EVENT_KEY, _ARRIVAL_ORDER, _block_key_exprs())
        .withColumn("before", F.min("tie").over(preceding_rows))
        .filter("before IS NULL OR tie < before")
    )


def compute_binding_changes(
    candidates: DataFrame, current_bindings: DataFrame
) -> DataFrame:
    """Compute new change log rows from `find_binding_candidates` output and `current_bindings`.

    An event's first statement emits an 'add'. Each late-arriving earlier statement emits a
    'retract' of the old binding and an 'add' of the new one. Replaying a statement is a no-op.
    """
    preceding_blocks = across_blocks_window().rowsBetween(Window.unboundedPreceding, -1)
    preceding_minimums = (
        candidates.groupBy(BLOCK_COLUMN)
        .agg(F.min("tie").alias("best"))
        .select(BLOCK_COLUMN, F.min("best").over(preceding_blocks).alias("carried"))
    )
    stored = current_bindings.selectExpr(
        *_EVENT_KEY, "change_number AS logged", f"{_BINDING_SQL} AS stored"
    )
    changes = (
        candidates.join(preceding_minimums, BLOCK_COLUMN)
        .join(stored, _EVENT_KEY, "left")
        .selectExpr(
            *_EVENT_KEY, "logged", "tie", "least(before, carried, stored) AS old"
        )
        .filter("old IS NULL OR tie < old")
    )
    return (
        add_row_numbers(
            changes, _EVENT_KEY, _ARRIVAL_ORDER, "turn", cut=_block_key_exprs()
        )
        .withColumn("added", expr("int(coalesce(logged, -1) + 2 * turn)"))
        .selectExpr(
            *_EVENT_KEY,
            "tie.poll_id AS cause_poll_id",
            """inline(array((added - 1 AS change_number, 'retract' AS change, old AS it),
                            (added AS change_number, 'add' AS change, tie AS it)))""",
        )
        .filter("change_number > 0")
        .select(*_EVENT_KEY, "change_number", "change", "cause_poll_id", "it.*")
    )


def get_current_bindings(change_log: DataFrame) -> DataFrame:
    """Return each event's latest change, which is the 'add' of its earliest statement so far."""
    return last_per_key(change_log, _EVENT_KEY, ["change_number"])


def _block_key_exprs() -> list[str]:
    return [f"shiftright(tie.poll_id, {_BLOCK_BITS})"]
