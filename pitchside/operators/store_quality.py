"""Data quality for stored minute statistics: counter regressions, gaps and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lag, lit, min_by

from pitchside.core.ordering import last_per_key
from pitchside.functions.packing import pack_columns_sql, unpack_columns_sql
from pitchside.schemas import COUNTERS, STATISTICS, STORE_TABLES, home_away_columns

_ID_COLUMN = "match_minute_stats_id"
_CLOCK_KEY = ["match_id", "half", "match_minute"]
_LINEAGE_COLUMNS = STORE_TABLES["match_minute_stats"].lineage
_PACKED_COLUMNS = ["half", "match_minute", *STATISTICS]


def find_counter_regressions(stats: DataFrame) -> DataFrame:
    """Find cumulative counters that drop below their previous non-null value.

    Only the latest row per match, half and minute is compared.
    """
    counters = home_away_columns(COUNTERS)
    packed_stats = stats.dropna(subset=_CLOCK_KEY).selectExpr(
        _ID_COLUMN, *_CLOCK_KEY, pack_columns_sql(counters)
    )
    window_sql = "IGNORE NULLS OVER (PARTITION BY match_id ORDER BY half, match_minute)"
    stack_args = ", ".join(
        f"'{name}', int({name}_before), int({name})" for name in counters
    )
    return (
        last_per_key(packed_stats, _CLOCK_KEY, [_ID_COLUMN])
        .repartition("match_id")
        .selectExpr(*_CLOCK_KEY, *unpack_columns_sql(counters))
        .selectExpr(
            "*", *(f"lag({name}) {window_sql} AS {name}_before" for name in counters)
        )
        .filter(" OR ".join(f"{name} < {name}_before" for name in counters))
        .selectExpr(
            "match_id",
            "int(half)",
            "int(match_minute)",
            f"stack({len(counters)}, {stack_args}) AS (counter, previous_value, current_value)",
        )
        .filter("current_value < previous_value")
    )


def compute_timeline_coverage(stats: DataFrame) -> DataFrame:
    """Count missing minutes, repeated rows and rows without a valid clock per started match."""
    minute = expr(
        "int(if(half IS NOT NULL AND match_minute >= 0, match_minute, NULL)) AS minute"
    )
    previous_minute = lag("minute").over(
        Window.partitionBy("match_id").orderBy("minute")
    )
    return (
        stats.groupBy("match_id", "half", minute)
        .agg(count("*").alias("copies"))
        .withColumn("gap", greatest(col("minute") - previous_minute - 1, lit(0)))
        .groupBy("match_id")
        .agg(
            expr("sum(copies) AS stats_rows"),
            expr("sum(if(minute IS NULL, copies, 0)) AS unplaced_rows"),
            expr("sum(if(minute IS NULL, 0, copies - 1)) AS repeated_rows"),
            expr("min(minute) AS first_minute"),
            expr("max(minute) AS last_minute"),
            expr("int(sum(gap)) AS missing_minutes"),
            expr("max(gap) AS longest_gap"),
        )
    )


def deduplicate_stats(stats: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in id and lineage, keeping the row with the lowest id.

    The result is packed, and `copies` holds the size of each duplicate group.
    """
    return stats.groupBy("match_id", expr(pack_columns_sql(_PACKED_COLUMNS))).agg(
        F.min(_ID_COLUMN).alias(_ID_COLUMN),
        count("*").alias("copies"),
        *(min_by(name, _ID_COLUMN).alias(name) for name in _LINEAGE_COLUMNS),
    )


def unpack_deduplicated_stats(deduplicated: DataFrame) -> DataFrame:
    """Unpack the output of `deduplicate_stats` into the stats table's columns."""
    return deduplicated.selectExpr("*", *unpack_columns_sql(_PACKED_COLUMNS)).drop(
        "figures"
    )


def removed_rows(stats: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the `removed_id` and lineage of each dropped duplicate, with the retained row's id."""
    duplicate_groups = deduplicated.filter("copies > 1").select(
        "match_id", "figures", _ID_COLUMN
    )
    return (
        stats.selectExpr(
            f"{_ID_COLUMN} AS removed_id",
            "match_id",
            *_LINEAGE_COLUMNS,
            pack_columns_sql(_PACKED_COLUMNS),
        )
        .join(duplicate_groups, ["match_id", "figures"])
        .filter(f"removed_id <> {_ID_COLUMN}")
        .drop("figures")
    )


def remap_events(events: DataFrame, removed_stats: DataFrame) -> DataFrame:
    """Remap event foreign keys from removed duplicates to the retained stats rows."""
    id_mapping = removed_stats.selectExpr(
        f"removed_id AS {_ID_COLUMN}", f"{_ID_COLUMN} AS staying_id"
    )
    remapped = events.join(id_mapping, _ID_COLUMN, "left").withColumn(
        _ID_COLUMN, coalesce("staying_id", _ID_COLUMN)
    )
    return remapped.select(events.columns)
