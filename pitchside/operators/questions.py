"""Ad hoc user queries over a small set of matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from pitchside.operators.catalog import (
    build_match_catalog,
    get_match_teams,
    get_started_match_ids,
    filter_by_names,
)
from pitchside.operators.events import build_event_feed
from pitchside.operators.metrics import unpivot_statistics_sql
from pitchside.operators.momentum import MOMENTUM_STATISTICS, with_momentum
from pitchside.operators.timeline import validate_statistic_names, match_timeline
from pitchside.sources.store import Store


def query_matches_at_minute(
    store: Store,
    minute: int,
    statistics: Sequence[str],
    match_id: int | None = None,
    **name_filters: str | None,
) -> DataFrame:
    """Return each selected match's score, momentum and `statistics` at `minute`, plus all events.

    Matches are filtered by `match_id` and `name_filters` (see `filter_by_names`). There is one row
    per match and statistic. `outcome` flags matches that have not started or lack that minute.
    """
    statistics = validate_statistic_names(statistics)
    store = store.only_match(match_id)
    if any(name is not None for name in name_filters.values()):
        store = store.only_matches(
            filter_by_names(build_match_catalog(store), **name_filters)
        )

    timeline = with_momentum(match_timeline(store, [*statistics, *MOMENTUM_STATISTICS]))
    labels = expr("sort_array(collect_list((position, label))).label AS labels")
    outcome = """CASE WHEN started IS NULL THEN 'not_started'
                      WHEN match_minute IS NULL THEN 'no_such_minute'
                      ELSE 'ok' END AS outcome"""
    return (
        get_match_teams(store)
        .join(
            get_started_match_ids(store).withColumn("started", lit(True)),
            "match_id",
            "left",
        )
        .join(timeline.filter(col("match_minute") == minute), "match_id", "left")
        .join(
            build_event_feed(store).groupBy("match_id").agg(labels), "match_id", "left"
        )
        .selectExpr("*", unpivot_statistics_sql(statistics, value="{}"))
        .selectExpr(
            "match_id",
            "statistic",
            "home_team",
            "away_team",
            outcome,
            "home_score",
            "away_score",
            "momentum",
            "home_value",
            "away_value",
            "if(match_minute IS NULL, NULL, coalesce(labels, array())) AS event_labels",
        )
    )
