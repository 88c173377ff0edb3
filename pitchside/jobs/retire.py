"""Move old matches from the working store to a self-contained history store."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchside.core import folders
from pitchside.core.session import run_concurrently
from pitchside.jobs.create_store import ConstraintError
from pitchside.schemas import STORE_TABLES
from pitchside.sources.store import MatchStore, Store, build_event_types
from pitchside.sources.tables import Batch

_DIMENSION_TABLES = ("team", "competition", "season", "player")
# Tables that move with a match, in dependency order: each level references only earlier levels.
_TABLE_DEPENDENCY_LEVELS = (
    ("football_match",),
    ("match_assignment", "match_minute_stats"),
    ("match_event",),
    ("player_match_event",),
)
_MATCH_TABLES = [name for level in _TABLE_DEPENDENCY_LEVELS for name in level]
_SURROGATE_KEY_TABLES = ("match_assignment", "match_minute_stats", "player_match_event")


def retire_matches(store: MatchStore, history: MatchStore, cutoff: dt.datetime) -> int:
    """Move the matches that kicked off before `cutoff` to `history`, and return their count.

    Their assignments, stats rows, events and links move with them. Referenced teams, competitions,
    seasons and players are copied to `history`. Undated matches are not moved.

    Rows are inserted into `history` parents first, then deleted from `store` children first. Both
    stores keep referential integrity throughout, and rerunning completes an interrupted run.
    No load may run concurrently.
    """
    spark = store.spark
    if folders.qualify_path(spark, history.root) == folders.qualify_path(
        spark, store.root
    ):
        raise ValueError("The history must be another store.")
    history.add(event_type=history.absent("event_type", build_event_types(spark)))
    matches = Batch.of(
        store["football_match"].filter(col("match_date") < cutoff), "match_id"
    )
    if not matches:
        return 0

    source_tables = {name: store.with_lineage(name) for name in _MATCH_TABLES}
    source_tables["match_event"] = store.located_events()
    events = Batch.of(matches.touched(source_tables["match_event"]), "match_event_id")
    parent_batches = dict.fromkeys(_MATCH_TABLES, matches) | {
        "player_match_event": events
    }
    to_copy = {
        name: parent_batches[name].touched(source_tables[name])
        for name in _MATCH_TABLES
    }
    to_copy |= {
        name: _get_referenced_rows(store, name, to_copy) for name in _DIMENSION_TABLES
    }
    tasks = (
        partial(_prepare_history_batch, history, name, rows)
        for name, rows in to_copy.items()
    )
    new_batches = dict(zip(to_copy, run_concurrently(spark, *tasks)))
    for level in (_DIMENSION_TABLES, *_TABLE_DEPENDENCY_LEVELS):
        history.add(**{name: new_batches[name] for name in level})

    removed = store.removed_rows()
    if removed_batch := Batch.of(matches.touched(removed), "removed_id"):
        history.removed_stats.insert_absent(removed_batch, ["removed_id"])
    store.reserve_ids(*_SURROGATE_KEY_TABLES)
    if removed_batch:
        store.removed_stats.rewrite(matches.untouched(removed))
    for name in reversed(_MATCH_TABLES):
        store.table(name).rewrite(parent_batches[name].untouched(source_tables[name]))
    return matches.size


def _get_referenced_rows(
    store: Store, name: str, child_tables: dict[str, DataFrame]
) -> DataFrame:
    """Return the rows of table `name` referenced by a foreign key in any of `child_tables`."""
    key = STORE_TABLES[name].key
    referenced_ids = (
        rows.select(col(column).alias(key))
        for child, rows in child_tables.items()
        for column, parent in STORE_TABLES[child].foreign_keys.items()
        if parent == name
    )
    return store[name].join(
        reduce(DataFrame.union, referenced_ids).distinct(), key, "left_semi"
    )


def _prepare_history_batch(history: MatchStore, name: str, rows: DataFrame) -> Batch:
    """Return the `rows` missing from `history`.

    Raise `ConstraintError` if a row to be moved already exists there with different values.
    """
    spec = STORE_TABLES[name]
    incoming = Batch.of(rows, spec.key)
    new_batch = history.table(name).absent(incoming, [spec.key])
    if name in _MATCH_TABLES and new_batch.size < incoming.size:
        unmatched = incoming.rows.select(*spec.columns).subtract(
            incoming.touched(history[name])
        )
        if conflicts := unmatched.count() - new_batch.size:
            raise ConstraintError(
                f"Nothing was moved: {conflicts} {name} ids are taken in history."
            )
    return new_batch
