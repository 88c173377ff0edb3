"""A minute statistics table with an extensible schema for any statistic the provider sends."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_filter,
    to_variant_object,
    variant_get,
)

from pitchside.operators.polls import SNAPSHOT_KEY, parse_live_snapshots
from pitchside.operators.statistics import COLUMN_FEEDERS, minute_stats_with_extras
from pitchside.schemas import STATISTICS, home_away_columns
from pitchside.sources.tables import Table

_HEADER_SCHEMA = (
    "poll_id bigint, position int, match_id bigint, half int, match_minute int"
)


def extras_as_map() -> Column:
    """Cast the `extras` column to a map from name to value."""
    return col("extras").cast("map<string, double>")


class ExtensibleStatistics:
    """One row per live snapshot, with the 51 statistics as columns and all others in `extras`.

    `extras` is a VARIANT object, so names need not be known in advance. Promoting a statistic adds
    columns without rewriting data: new rows store it in those columns, and for existing rows it is
    extracted from `extras` at read time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._promotions = Table(
            spark, f"{folder}/promoted_statistic", "statistic string"
        )

    def promoted_columns(self) -> list[str]:
        return home_away_columns(
            sorted(name for (name,) in self._promotions.read().collect())
        )

    def load(self, polls: DataFrame, type_sheet: DataFrame) -> None:
        """Append live snapshots that are not yet in the table, without validation."""
        columns = self.promoted_columns()
        table = self._table(columns)
        batch = table.absent(parse_live_snapshots(polls, "statistics"), SNAPSHOT_KEY)
        table.add(
            batch.with_rows(
                _promote_extras(
                    minute_stats_with_extras(batch.rows, type_sheet), columns
                )
            )
        )

    def promote(self, statistic: str) -> None:
        """Add home and away columns for the statistic with this type name, if they do not exist."""
        name = statistic.lower()
        columns = set(home_away_columns([name]))
        if columns <= COLUMN_FEEDERS or columns & set(STATISTICS):
            raise ValueError(f"{statistic} is one of the fixed statistics.")
        if "`" in name:
            raise ValueError(f"{statistic} cannot be the name of a column.")
        promotion = self.spark.range(1, numPartitions=1).select(
            lit(name).alias("statistic")
        )
        if not columns <= set(self.promoted_columns()):
            self._promotions.append(promotion)

    def read(self) -> DataFrame:
        """Read all rows with the current schema, regardless of when they were written."""
        columns = self.promoted_columns()
        return _promote_extras(self._table(columns).read(), columns)

    def series(self, name: str) -> DataFrame:
        """Return each snapshot's `value` for an extra such as 'throwins_home', promoted or not."""
        columns = self.promoted_columns()
        # A variant path lets the scan read only that field, but cannot express every name.
        if re.fullmatch(r"\w+", name):
            value = variant_get("extras", f"$.{name}", "double")
        else:
            value = extras_as_map()[name]
        if name in columns:
            value = coalesce(f"`{name}`", value)
        rows = self._table(columns).read()
        return rows.select(
            *SNAPSHOT_KEY, "match_id", "half", "match_minute", value.alias("value")
        )

    def compact(self) -> None:
        """Rewrite all rows with the current schema."""
        self._table(self.promoted_columns()).rewrite(self.read().orderBy("poll_id"))

    def _table(self, promoted: Sequence[str]) -> Table:
        columns = [
            *(f"{name} bigint" for name in STATISTICS),
            *(f"`{c}` double" for c in promoted),
        ]
        schema = ", ".join([_HEADER_SCHEMA, *columns, "extras variant"])
        return Table(self.spark, f"{self.folder}/open_statistics", schema)


def _promote_extras(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the fields named in `columns` from `extras` to top-level columns."""
    if not columns:
        return rows
    stored = {
        name: col(f"`{name}`") if name in rows.columns else lit(None)
        for name in columns
    }
    values = {name: coalesce(stored[name], extras_as_map()[name]) for name in columns}
    remaining_extras = map_filter(extras_as_map(), lambda name, _: ~name.isin(*columns))
    return rows.withColumns(values | {"extras": to_variant_object(remaining_extras)})
