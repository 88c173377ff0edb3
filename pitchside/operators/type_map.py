"""Lookup from provider type code to name, shared by events and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchside.schemas import COUNTERS, EVENT_TYPES, STORE_NAMES

# Maps each supported provider type name to its statistic name in the store.
STORED_STATISTICS = {name: name for name in ("possession", *COUNTERS)} | STORE_NAMES

# Sanity limit: the store has 26 statistics, so a sheet with more codes than this for them is invalid.
MAX_STATISTIC_CODES = 10_000


def build_type_map(type_sheet: DataFrame) -> DataFrame:
    """Map `type_id` to `type_name`, the developer name lowercased independently of locale."""
    return type_sheet.selectExpr(
        "CAST(type_id AS bigint) AS type_id",
        "lower(developer_name COLLATE UNICODE) COLLATE UTF8_BINARY AS type_name",
    )


def describe_types(type_sheet: DataFrame) -> DataFrame:
    """List each type code with its name and whether it is a stored event type."""
    return build_type_map(type_sheet).select(
        "type_id",
        col("type_name").alias("statistic_name"),
        col("type_id").isin(*EVENT_TYPES).alias("is_event_type"),
    )


def get_stored_statistic_codes(type_sheet: DataFrame) -> dict[int, str]:
    """Map each supported statistic's type code to its name in the store."""
    type_rows = (
        build_type_map(type_sheet)
        .filter(col("type_name").isin(*STORED_STATISTICS))
        .take(MAX_STATISTIC_CODES + 1)
    )
    if len(type_rows) > MAX_STATISTIC_CODES:
        raise ValueError(
            f"The type sheet has over {MAX_STATISTIC_CODES} codes for statistics."
        )
    return {code: STORED_STATISTICS[name] for code, name in type_rows}
