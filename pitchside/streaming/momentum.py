"""Momentum curves updated incrementally from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchside.core.ordering import first_per_key
from pitchside.functions.packing import unpack_columns_sql
from pitchside.operators.momentum import MOMENTUM_STATISTICS, with_momentum
from pitchside.operators.polls import parse_live_snapshots
from pitchside.operators.statistics import condense_statistics
from pitchside.operators.timeline import MINUTE_KEY
from pitchside.schemas import POLL_ORDER, VALID_HALF_SQL, home_away_columns
from pitchside.sources.landing import spread
from pitchside.sources.tables import Batch, KeyedTable
from pitchside.streaming.base import StreamJob

_COUNTER_COLUMNS = home_away_columns(MOMENTUM_STATISTICS)
_DEDUP_ORDER = ["half", *POLL_ORDER]


class LiveMomentum(StreamJob):
    """Maintains one row per match and minute in `curves`, from its earliest half and first poll.

    Rows retain their source counters, so a late poll can upsert its minute, after which the curve
    of that match is recomputed.
    """

    name = "live_momentum"

    def __init__(self, spark: SparkSession, folder: str, type_sheet: DataFrame):
        super().__init__(spark, folder)
        self.type_sheet = type_sheet
        counter_schema = ", ".join(f"{name} bigint" for name in _COUNTER_COLUMNS)
        self.curves = KeyedTable(
            spark,
            f"{folder}/momentum",
            "match_id bigint, match_minute int, half int, fetched_at timestamp, poll_id bigint, "
            f"position int, {counter_schema}, "
            "home_activity bigint, away_activity bigint, momentum bigint",
            "match_id",
        )

    def update(self, batch_df: DataFrame) -> None:
        snapshots = parse_live_snapshots(spread(batch_df), "statistics").filter(
            VALID_HALF_SQL
        )
        stats = (
            condense_statistics(snapshots, self.type_sheet, _COUNTER_COLUMNS)
            .selectExpr(
                *MINUTE_KEY, *_DEDUP_ORDER, *unpack_columns_sql(_COUNTER_COLUMNS)
            )
            .fillna(0, _COUNTER_COLUMNS)
        )
        incoming = Batch.of(first_per_key(stats, MINUTE_KEY, _DEDUP_ORDER), "match_id")
        if incoming:
            existing_stats = incoming.touched(self.curves.read()).select(stats.columns)
            minute_stats = first_per_key(
                incoming.rows.unionByName(existing_stats), MINUTE_KEY, _DEDUP_ORDER
            )
            self.curves.replace(_compute_momentum_curve(minute_stats))


def _compute_momentum_curve(minute_stats: DataFrame) -> DataFrame:
    """Compute momentum from unvalidated counters. Overflow gives null, not a stream failure."""
    decimal_stats = minute_stats.withColumns(
        {name: col(name).cast("decimal(20)") for name in _COUNTER_COLUMNS}
    )
    result_columns = ("home_activity", "away_activity", "momentum")
    return with_momentum(decimal_stats).withColumns(
        {c: col(c).try_cast("bigint") for c in result_columns}
    )
