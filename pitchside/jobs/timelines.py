"""Incrementally refresh the table of full match timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from pitchside.operators.timeline import match_timeline
from pitchside.schemas import EVENT_TYPES, STATISTICS
from pitchside.sources.store import Store
from pitchside.sources.tables import Batch, KeyedTable, Table

_STAT_COLUMNS = ("match_minute", "half", *STATISTICS, "possession_away")
_COUNT_COLUMNS = (*EVENT_TYPES.values(), "event_count", "home_score", "away_score")
_SCHEMA = ", ".join(
    [
        "match_id bigint",
        *(f"{c} int" for c in _STAT_COLUMNS),
        *(f"{c} bigint" for c in _COUNT_COLUMNS),
    ]
)


class Timelines:
    """Maintains the timeline of every started match in `table`.

    Stats ids and link ids increase in load order, so their maximums serve as high watermarks. The
    watermarks are saved after the timelines are written, so a failure in between only repeats work.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(
            spark, f"{output_dir}/match_timeline", _SCHEMA, "match_id"
        )
        self._seen = Table(
            spark, f"{output_dir}/timeline_progress", "stats_id bigint, link_id bigint"
        )

    def refresh(self, store: Store) -> None:
        """Rebuild timelines for matches with new stats rows or links; the first run builds all."""
        watermark = self._seen.read().first()
        stats_id, link_id = map(
            store.highest_id, ("match_minute_stats", "player_match_event")
        )
        if watermark == (stats_id, link_id):
            return
        # Ids only decrease if the store was recreated, which invalidates all existing timelines.
        if watermark is None or (stats_id or 0) < (watermark.stats_id or 0):
            self.table.rewrite(match_timeline(store))
        else:
            self.table.replace(
                match_timeline(
                    store.only_matches(_find_changed_matches(store, watermark))
                )
            )
        watermark_columns = lit(stats_id).alias("stats_id"), lit(link_id).alias(
            "link_id"
        )
        self._seen.rewrite(
            store.spark.range(1, numPartitions=1).select(*watermark_columns)
        )


def _find_changed_matches(store: Store, watermark: Row) -> DataFrame:
    def filter_new_rows(df: DataFrame, last_id: int | None) -> DataFrame:
        return df if last_id is None else df.filter(col(df.columns[0]) > last_id)

    stats = store["match_minute_stats"].select("match_minute_stats_id", "match_id")
    new_links = Batch.of(
        filter_new_rows(store["player_match_event"], watermark.link_id),
        "match_event_id",
    )
    linked_events = Batch.of(
        new_links.touched(store["match_event"]), "match_minute_stats_id"
    )
    return filter_new_rows(stats, watermark.stats_id).union(
        linked_events.touched(stats)
    )
