"""Expose operators as SQL table functions that take a match id.

    SELECT * FROM match_timeline(:match_id)
    SELECT * FROM football_match m, LATERAL match_momentum(m.match_id)

Each function filters a view of all matches and is inlined by Catalyst. A literal id is pushed down
to the scans, so only that match is computed, and a lateral call becomes a single join rather than a
query per row. An unknown or null id returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pitchside.operators.momentum import compute_match_momentum
from pitchside.operators.scores import running_score
from pitchside.operators.timeline import stacked_timeline
from pitchside.sources.store import Store

TABLE_FUNCTIONS: dict[str, Callable[[Store], DataFrame]] = {
    "match_timeline": stacked_timeline,
    "match_momentum": lambda store: compute_match_momentum(store["match_minute_stats"]),
    "running_score": running_score,
}


def register_table_functions(store: Store, query: str) -> None:
    """Register the table functions referenced in `query` as temporary functions over `store`."""
    for name, operator in TABLE_FUNCTIONS.items():
        if name in query.lower():
            operator(store).createOrReplaceTempView(f"every_{name}")
            store.spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(asked BIGINT) RETURNS TABLE "
                f"RETURN SELECT * FROM every_{name} WHERE match_id = asked"
            )
