"""Create the ten store tables and populate them from an existing store."""

from __future__ import annotations

import warnings
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pitchside.core.session import run_concurrently
from pitchside.operators.constraints import store_violations
from pitchside.schemas import STORE_TABLES
from pitchside.sources.store import MatchStore, Store, build_event_types, locate_events
from pitchside.sources.tables import conform_to_schema

# No job depends on the length of a team code, so an overlong code is copied with a warning.
_ADVISORY_RULES = {"length:team_code"}


class ConstraintError(ValueError):
    """Raised when input rows violate the store's constraints."""


def create_store(
    store: MatchStore, source_tables: dict[str, DataFrame] | None = None
) -> None:
    """Overwrite all tables in `store` with `source_tables`, matching columns by name.

    Omitted tables start empty, except `event_type`, which defaults to the eight event types.
    Nothing is written if a primary key, not-null, name length, half or foreign key check fails.
    """
    spark = store.spark
    inputs = {"event_type": build_event_types(spark), **(source_tables or {})}
    empty_df = spark.range(0).select()
    tables = {
        name: conform_to_schema(
            inputs.get(name, empty_df), StructType.fromDDL(spec.schema)
        )
        for name, spec in STORE_TABLES.items()
    }
    violations = store_violations(tables).collect()
    details = "; ".join(
        sorted(f"{table} {rule} ({count} rows)" for table, rule, count in violations)
    )
    if any(violation.rule not in _ADVISORY_RULES for violation in violations):
        raise ConstraintError(f"The store was not created: {details}")
    if violations:
        warnings.warn(f"The store is created despite: {details}", stacklevel=2)
    tables["match_event"] = locate_events(
        tables["match_event"], tables["match_minute_stats"]
    )
    writes = (partial(store.table(name).rewrite, rows) for name, rows in tables.items())
    run_concurrently(spark, *writes)
    if "removed_stats" in inputs or store.removed_stats.writes.current():
        store.removed_stats.rewrite(inputs.get("removed_stats", empty_df))
    if store.reserved_ids.writes.current():
        store.reserved_ids.rewrite(empty_df)


def copy_store(source: Store, target: MatchStore) -> None:
    """Create `target` as a full copy of `source`."""
    tables = {name: source.with_lineage(name) for name in STORE_TABLES}
    removed = source.removed_rows()
    create_store(
        target, tables if removed is None else {**tables, "removed_stats": removed}
    )


def describe_store(store: Store) -> DataFrame:
    """Return one row per table with its row count, id range and null count."""

    def describe_table(name: str) -> DataFrame:
        spec = STORE_TABLES[name]
        non_null_count = " + ".join(f"count({column})" for column in spec.columns)
        return store[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"bigint(min({spec.key})) AS lowest_id",
            f"bigint(max({spec.key})) AS highest_id",
            f"{len(spec.columns)} * count(*) - ({non_null_count}) AS null_values",
        )

    return reduce(DataFrame.union, map(describe_table, STORE_TABLES))
