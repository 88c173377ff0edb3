"""Reconcile stored events with the provider's final snapshot after full time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from pitchside.core.ordering import last_per_key, add_global_row_numbers
from pitchside.core.scratch import checkpointed
from pitchside.operators import constraints, statements
from pitchside.operators.polls import parse_snapshots
from pitchside.schemas import POLL_ORDER
from pitchside.sources.store import MatchStore, Store
from pitchside.sources.tables import Batch

_EVENT_KEY = "match_event_id"
_EVENT_POSITION_SQL = "(match_id, match_minute_stats_id, int(match_minute) AS match_minute, int(half) AS half)"
_PLAYER_PAIR_SQL = "struct(player_id, related_player_id)"


def reconcile_matches(
    store: Store, polls: DataFrame, type_lookup: DataFrame, output_dir: str
) -> DataFrame:
    """Write reconciled event, link and player tables to `output_dir`; return each event's action.

    `store` is not modified; read the result with `MatchStore(spark, output_dir, base=store)`. Only
    started matches with a final snapshot are affected. Missing events are attached to their match's
    last stats row. The operation is idempotent.
    """
    finished = parse_snapshots(polls, "events").filter(
        "game_over AND events IS NOT NULL"
    )
    snapshots = checkpointed(last_per_key(finished, ["match_id"], POLL_ORDER))
    event_actions = checkpointed(
        _resolve_event_actions(store.only_matches(snapshots), snapshots, type_lookup)
    )
    _write_tables(store, event_actions, MatchStore(store.spark, output_dir, base=store))
    return event_actions.selectExpr(
        _EVENT_KEY,
        "place.match_id",
        "action",
        "kind.event_type_id",
        "kind.team_id",
        "pairs.player_id AS player_ids",
    )


def _resolve_event_actions(
    store: Store, snapshots: DataFrame, type_lookup: DataFrame
) -> DataFrame:
    """Return each event's `action` and its reconciled `place`, `kind` and player `pairs`."""
    stats = store["match_minute_stats"]
    last_positions = stats.groupBy("match_id").agg(
        expr(f"max({_EVENT_POSITION_SQL}) AS closing")
    )
    link_sql = (
        f"if({constraints.obeys(constraints.LINK_RULES)}, {_PLAYER_PAIR_SQL}, NULL)"
    )
    typed = constraints.with_known_team(
        statements.extract_typed_statements(snapshots, type_lookup), store
    )
    provider_events = (
        statements.get_first_statements(
            typed.filter(constraints.obeys(constraints.EVENT_RULES))
        )
        .join(last_positions, "match_id")
        .withColumn("stated_kind", struct("event_type_id", "team_id"))
        .withColumn("link", expr(link_sql))
    )
    stored_pairs = expr(f"sort_array(collect_list({_PLAYER_PAIR_SQL})) AS stored_pairs")
    links = store["player_match_event"].groupBy(_EVENT_KEY).agg(stored_pairs)
    stored_events = (
        store.located_events()
        .selectExpr(
            _EVENT_KEY,
            f"{_EVENT_POSITION_SQL} AS stored_place",
            "struct(int(event_type_id) AS event_type_id, team_id) AS stored_kind",
        )
        .join(links, _EVENT_KEY, "left")
    )
    listed_ids = (
        statements.extract_event_statements(snapshots)
        .selectExpr(_EVENT_KEY, "true AS listed")
        .distinct()
    )
    action_sql = """
        CASE WHEN stored_place IS NULL THEN 'inserted'
             WHEN listed IS NULL THEN 'deleted'
             WHEN stated_kind <> stored_kind THEN 'updated'
             WHEN link IS NOT NULL AND NOT stored_pairs <=> array(link) THEN 'updated'
             ELSE 'kept' END"""
    pairs_sql = "if(link IS NULL, coalesce(stored_pairs, array()), array(link))"
    return (
        stored_events.join(provider_events, _EVENT_KEY, "full")
        .join(listed_ids, _EVENT_KEY, "left")
        .withColumn("action", expr(action_sql))
        .selectExpr(
            "*",
            "coalesce(stored_place, closing) AS place",
            "if(action = 'deleted', NULL, coalesce(stated_kind, stored_kind)) AS kind",
            f"if(action = 'deleted', NULL, {pairs_sql}) AS pairs",
        )
    )


def _write_tables(
    store: Store, event_actions: DataFrame, target_store: MatchStore
) -> None:
    changed = event_actions.filter("action <> 'kept'")
    events = (
        store.located_events()
        .join(changed, _EVENT_KEY, "left_anti")
        .unionByName(
            changed.filter("action <> 'deleted'").select(
                _EVENT_KEY, "place.*", "kind.*"
            )
        )
    )
    retained_links = (
        store["player_match_event"]
        .join(changed.select(_EVENT_KEY, "action", "pairs"), _EVENT_KEY, "left")
        .filter(f"action IS NULL OR array_contains(pairs, {_PLAYER_PAIR_SQL})")
        .drop("action", "pairs")
    )
    candidate_links = changed.filter("link IS NOT NULL")
    new_links = Batch.of(
        candidate_links.join(retained_links, list(statements.LINK_KEY), "left_anti"),
        _EVENT_KEY,
    )
    first_id = (store.highest_id("player_match_event") or 0) + 1
    numbered = add_global_row_numbers(
        new_links.rows, [_EVENT_KEY], "player_match_event_id", first_id, new_links.files
    )
    players = store["player"]
    new_players = statements.extract_players(new_links.rows).join(
        players, "player_id", "left_anti"
    )
    # Write events last: until they are replaced, a rerun can still detect all pending changes.
    target_store.table("player").rewrite(players.union(new_players))
    target_store.table("player_match_event").rewrite(
        retained_links.union(numbered.select(retained_links.columns))
    )
    target_store.table("match_event").rewrite(events)
