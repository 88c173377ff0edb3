"""Remove duplicate stats rows created by replays and parallel pollers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.core.scratch import checkpointed
from pitchside.operators.store_quality import (
    deduplicate_stats,
    removed_rows,
    remap_events,
    unpack_deduplicated_stats,
)
from pitchside.sources.store import MatchStore
from pitchside.sources.tables import Batch


def compact_minute_stats(store: MatchStore) -> DataFrame:
    """Deduplicate stats rows, and return the retained rows with their copy and event counts.

    Events are remapped to the retained rows first, so an interrupted run leaves no orphaned events.
    """
    stats = store.with_lineage("match_minute_stats")
    deduplicated = checkpointed(deduplicate_stats(stats))
    affected_matches = Batch.of(
        deduplicated.filter("copies > 1").select("match_id").distinct(), "match_id"
    )
    store.removed_stats.insert_absent(
        removed_rows(affected_matches.touched(stats), deduplicated), ["removed_id"]
    )
    remapped_events = remap_events(store.located_events(), store.removed_stats.read())
    store.table("match_event").rewrite(remapped_events)
    # Write in load order to keep each file's id range narrow, enabling data skipping in later jobs.
    store.table("match_minute_stats").rewrite(
        unpack_deduplicated_stats(deduplicated.orderBy("match_minute_stats_id"))
    )
    event_counts = store["match_event"].groupBy("match_minute_stats_id").count()
    return (
        unpack_deduplicated_stats(deduplicated)
        .join(event_counts, "match_minute_stats_id", "left")
        .selectExpr(
            "match_minute_stats_id",
            "match_id",
            "int(half)",
            "int(match_minute)",
            "copies",
            "coalesce(count, 0) AS event_count",
        )
    )
