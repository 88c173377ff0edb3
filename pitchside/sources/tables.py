"""Parquet tables that support idempotent writes. Each table allows only one writer at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit
from pyspark.sql.types import FractionalType, IntegralType, StructType

from pitchside.core.scratch import checkpoint_with_metrics
from pitchside.core.skew import join_summary
from pitchside.sources.skipping import bloom_filter_options, build_pushdown_filter
from pitchside.sources.writes import Write, WriteLog

MIN_ROWS_PER_FILE = 4_000
MAX_BROADCAST_KEYS = 1_000_000
# A batch is dense if its key range spans fewer than this many IDs per row.
_DENSE_SPAN = 16


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema that Catalyst can optimize away."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def highest(rows: DataFrame, column: str) -> int | None:
    max_row = rows.select(column).orderBy(desc(column)).first()
    return max_row[0] if max_row else None


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast `rows` to `schema` by column name, filling missing columns with null and dropping extras.

    When casting to an integer type, NaN becomes null and fractions are rounded, not truncated.
    """
    source_types = {field.name: field.dataType for field in rows.schema}
    select_exprs = []
    for field in schema:
        expr = f"`{field.name}`" if field.name in source_types else "NULL"
        if isinstance(field.dataType, IntegralType) and isinstance(
            source_types.get(field.name), FractionalType
        ):
            expr = f"round(nanvl({expr}, NULL))"
        select_exprs.append(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return rows.selectExpr(*select_exprs)


@dataclass(frozen=True)
class Batch:
    """Checkpointed rows to merge into a table, with the min and max of a key column.

    Filtering a table on the batch's IDs lets Parquet skip most historical data. `files` is the
    target output file count, which keeps a small batch from producing many small files. An empty
    batch is falsy.
    """

    rows: DataFrame
    key: str
    size: int
    low: int | None
    high: int | None
    files: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> Batch:
        rows, metrics = checkpoint_with_metrics(
            rows, size="count(*)", low=f"min({key})", high=f"max({key})"
        )
        max_files = metrics["size"] // MIN_ROWS_PER_FILE
        num_files = min(max_files, rows.rdd.getNumPartitions()) if max_files > 1 else 1
        return cls(rows, key, files=num_files, **metrics)

    def __bool__(self) -> bool:
        return self.size > 0

    def with_rows(self, rows: DataFrame) -> Batch:
        """Return a copy with derived `rows`, which must stay within this batch's size and key range."""
        return replace(self, rows=rows)

    def joinable(self) -> DataFrame:
        """Return the rows for a join, broadcast if small enough to avoid shuffling the other side."""
        return broadcast(self.rows) if self.size <= MAX_BROADCAST_KEYS else self.rows

    def near(self, existing_df: DataFrame) -> DataFrame:
        """Apply a pushdown filter that keeps the rows whose key may be in the batch."""
        return existing_df.filter(self._ids)

    def touched(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows of `existing_df` whose key is in the batch. Small batches avoid a shuffle."""
        candidates_df = self.near(existing_df)
        keys_df = self.rows.select(self.key)
        if self.size <= MAX_BROADCAST_KEYS:
            return candidates_df.join(broadcast(keys_df), self.key, "left_semi").select(
                existing_df.columns
            )
        return join_summary(candidates_df, keys_df.distinct(), [self.key]).select(
            existing_df.columns
        )

    def untouched(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows of `existing_df` whose key is not in the batch."""
        keys_df = self.rows.select(self.key)
        keys_df = broadcast(keys_df) if self.size <= MAX_BROADCAST_KEYS else keys_df
        return existing_df.join(keys_df, self.key, "left_anti").select(
            existing_df.columns
        )

    @cached_property
    def _ids(self) -> Column:
        """Build the key predicate. A range suffices for dense IDs; sparse IDs need a tighter filter."""
        if (
            not isinstance(self.low, int)
            or self.high - self.low < _DENSE_SPAN * self.size
        ):
            return col(self.key).between(self.low, self.high)
        return build_pushdown_filter(self.rows, self.key, self.size)


class Table:
    """An insert-only table with an explicit schema. It reads as empty until the first write.

    With `base`, the table starts as a shallow clone of those rows. `lookups` are the columns used
    for batch lookups, which get Bloom filters. The default is the first column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        base: DataFrame | None = None,
        lookups: Sequence[str] = (),
    ):
        self.spark = spark
        self.writes = WriteLog(spark, path)
        self._ddl = schema
        self._base = base
        self._lookups = lookups

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the returned DataFrame."""
        writes = self.writes.current()
        if self._base is None or (writes and writes[0].is_whole):
            return self._scan(writes)
        return self._base.unionByName(self._scan(writes)) if writes else self._base

    def highest(self, column: str) -> int | None:
        """Return a column's maximum. It is usually in the last write, so most other data is skipped."""
        lower_bound = highest(self._scan(self.writes.current()[-1:]), column)
        candidates_df = (
            self.read()
            if lower_bound is None
            else self.read().filter(col(column) >= lower_bound)
        )
        return highest(candidates_df, column)

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, matching columns by name."""
        self._save(conform_to_schema(rows, self.schema))

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. Directories from earlier writes are no longer read."""
        self._save(conform_to_schema(rows, self.schema), replacing_from=0)

    def absent(self, rows: DataFrame | Batch, keys: Sequence[str]) -> Batch:
        """Return the `rows` whose `keys` are not in the table. Keys must be non-null."""
        batch = rows if isinstance(rows, Batch) else Batch.of(rows, keys[0])
        if not batch or (self._base is None and not self.writes.current()):
            return batch
        existing_df = batch.touched(self.read().select(*keys))
        return Batch.of(
            batch.rows.join(existing_df, list(keys), "left_anti"), batch.key
        )

    def add(self, batch: Batch) -> None:
        """Append the batch if it is non-empty, then compact recent writes if needed."""
        if batch:
            self.append(batch.rows.coalesce(batch.files))
            self.fold()

    def insert_absent(self, rows: DataFrame | Batch, keys: Sequence[str]) -> DataFrame:
        """Insert and return the `rows` with new keys, keeping existing rows. Expects one row per key."""
        new_batch = self.absent(rows, keys)
        self.add(new_batch)
        return new_batch.rows

    def compact(self) -> None:
        """Compact all writes into one, sorted by the first column."""
        if len(self.writes.current()) > 1:
            self.rewrite(self.read().orderBy(self.schema.names[0]))

    def fold(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact recent small writes into larger ones, applying `merge_fn` to their rows."""
        while writes := self.writes.foldable():
            merged_df = conform_to_schema(
                merge_fn(self._scan(writes)), self.schema
            ).orderBy(self.schema.names[0])
            self._save(merged_df, replacing_from=writes[0].first)

    def _save(self, rows: DataFrame, replacing_from: int | None = None) -> None:
        options = bloom_filter_options(*(self._lookups or self.schema.names[:1]))
        self.writes.save(
            rows.write.format("parquet").options(**options), replacing_from
        )

    def _scan(self, writes: Sequence[Write]) -> DataFrame:
        if not writes:
            return empty_dataframe(self.spark, self._ddl)
        return self.spark.read.schema(self._ddl).parquet(
            *(write.path for write in writes)
        )


class KeyedTable:
    """A merge-on-read table in which each write replaces all earlier rows for the keys it contains.

    Write cost depends only on the rows written. Reads return the latest revision of each key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.key = key
        self._log = Table(spark, path, f"{schema}, _revision bigint, _cleared boolean")

    def read(self) -> DataFrame:
        """Return the latest rows for each key. Key filters are pushed down to the Parquet scan."""
        df = self._log.read()
        data_columns = df.columns[:-2]
        if len(self._log.writes.current()) > 1:
            df = self._latest(df)
        return df.filter("_cleared IS NULL").select(data_columns)

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert `rows`, replacing all rows for each key. Any `keys` with no new rows are deleted."""
        if keys is not None:
            tombstones_df = keys.select(self.key, lit(True).alias("_cleared"))
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        self._log.append(
            rows.withColumn("_revision", lit(self._log.writes.next_number()))
        )
        self.fold()

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._log.rewrite(rows.withColumn("_revision", lit(0)))

    def compact(self) -> None:
        """Compact all writes into one, sorted by key, dropping superseded rows."""
        if len(self._log.writes.current()) > 1:
            self.rewrite(self.read().orderBy(self.key))

    def fold(self) -> None:
        """Compact recent small writes into larger ones, dropping superseded rows."""
        self._log.fold(self._latest)

    def _latest(self, rows: DataFrame) -> DataFrame:
        updates_by_key = rows.filter("_revision > 0").groupBy(self.key)
        latest_df = updates_by_key.agg(F.max("_revision").alias("_latest"))
        joined_df = join_summary(rows, latest_df, [self.key], "left")
        return joined_df.filter("_revision = coalesce(_latest, 0)")
