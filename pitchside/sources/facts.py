"""Fact tables for stats, events and player-event links, partitioned by day and bucketed by match.

Each table is partitioned by `match_day`, the UTC kick-off date, which is null for an undated match.
Within a day it is bucketed by match, and files are sorted by match and minute. The tables are
registered in the session catalog on access, so no metastore is needed. A view of a few days
registers only those partitions, so its cost is independent of the total number of days.

Bucketing sends each match to a single task, so a heavily polled match would cause skew. When a
minute has many stats rows, only the row used by the timeline stays in the main partition, and the
rest go to `surplus=true`. Timelines use a bucketed scan that excludes that partition. All other
queries read the same files as an unbucketed table, which Spark splits into tasks by size.

When a day's rows change, the day is rewritten under a higher `revision`, also a partition column.
The `day_revision` table records the current revision, so a day is updated atomically across all
three tables and no file is deleted while a reader is using it.
"""

from __future__ import annotations

import copy
import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from contextlib import contextmanager
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    format_string,
    lit,
    pmod,
    regexp_extract,
)

from pitchside.core import folders
from pitchside.functions.packing import pack_columns_sql, unpack_columns_sql
from pitchside.functions.times import utc_date
from pitchside.schemas import STATISTICS, STORE_TABLES
from pitchside.sources.skipping import bloom_filter_options
from pitchside.sources.store import Store
from pitchside.sources.tables import Batch, Table, conform_to_schema

# Sort order of the rows within a match, per fact table.
FACT_ORDER = {
    "match_minute_stats": "match_minute, half, match_minute_stats_id",
    "match_event": "match_minute, half, match_event_id",
    "player_match_event": "match_event_id, player_match_event_id",
}
_BUCKETS = "_buckets"
# Dynamic partition pruning requires plain equality, so undated matches use a sentinel day number.
_NULL_DAY_NUMBER = -(1 << 31)
DAY_NUMBER_SQL = f"coalesce(unix_date(match_day), {_NULL_DAY_NUMBER})"
# The partition value as Spark writes it in the directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DAY_PARTITION_SQL = f"coalesce(string(match_day), '{_NULL_PARTITION}')"
# File paths end in `match_day=<day>/.../part-<task>-<write>_<bucket>.<extensions>`.
_DAY_AND_BUCKET_SQL = """concat(
    substring_index(substring_index(_metadata.file_path, '/match_day=', -1), '/', 1), ' ',
    substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"""
# Above these limits, fall back to listing all partitions (days) or scanning all buckets (matches).
MAX_NAMED_DAYS = 64
MAX_NAMED_MATCHES = 4_096
_SMALL_FILE_BYTES = 32 << 20
# Target number of stats rows sorted per task in a bucketed scan. A single day may exceed it.
ROWS_PER_TASK = 1_000_000


def get_match_days(store: Store) -> DataFrame:
    return store["football_match"].select(
        "match_id", utc_date("match_date").alias("match_day")
    )


def pack_fact_rows(df: DataFrame) -> DataFrame:
    """Pack the statistics columns, if present, into the format that `MatchFacts.append` shuffles."""
    if not set(STATISTICS) <= set(df.columns):
        return df
    return df.selectExpr("*", pack_columns_sql(STATISTICS)).drop(*STATISTICS)


def get_bucket_count(store: Store, folder: str) -> int | None:
    """Return the bucket count of the fact tables under `folder`, or None if there are none."""
    names = [
        name
        for name in folders.children(store.spark, folder)
        if name.endswith(_BUCKETS)
    ]
    return int(names[0].removesuffix(_BUCKETS)) if names else None


class MatchFacts(Store):
    """A store that reads fact tables from `folder` and master data from another `store`.

    `buckets` is required only if the folder has no fact tables yet. An instance is pinned to the
    revisions that were current when it was created, except for days that it replaces itself.
    """

    def __init__(self, store: Store, folder: str, buckets: int | None = None):
        super().__init__(store.spark)
        self.buckets = get_bucket_count(store, folder) or buckets
        if not self.buckets:
            raise FileNotFoundError(
                f"There are no match facts at {folder}; organize them first."
            )
        self._root = folders.qualify_path(
            self.spark, f"{folder}/{self.buckets}{_BUCKETS}"
        )
        self._master = store
        self._select: Callable[[DataFrame], DataFrame] = lambda df: df
        self._days: Set[str] | None = None
        self._files = lit(True)
        # Day partitions registered in the catalog for each table. None means all of them.
        self._declared: dict[str, Set[str] | None] = {}
        self._log = Table(
            self.spark, f"{self._root}/day_revision", "day_number int, revision int"
        )
        latest_df = self._log.read().dropna().groupBy("day_number").max("revision")
        # Safe to collect: one row per day.
        self._revisions: dict[int, int] = dict(latest_df.collect())

    def only_match(self, match_id: int | None) -> MatchFacts:
        """Return a single-match view that scans one bucket of one day. None keeps all matches."""
        if match_id is None:
            return self
        master = self._master.only_match(match_id)
        match_filter = col("match_id") == match_id
        return self._view(master, lambda df: df.filter(match_filter))._in_own_buckets()

    def only_matches(self, matches_df: DataFrame) -> MatchFacts:
        """Return a view of the given matches, pruned by day and, for small sets, by bucket."""
        id_batch = Batch.of(matches_df.select("match_id").distinct(), "match_id")
        view = self._view(self._master.only_matches(id_batch.rows), id_batch.touched)
        if id_batch.size <= MAX_NAMED_MATCHES:
            return view._in_own_buckets()
        return view._on_days(_collect_day_partitions(get_match_days(view)))

    def only_day(self, day: dt.date | None) -> MatchFacts:
        """Return a view that scans a single match day. None selects undated matches."""
        day_filter = col("match_day").eqNullSafe(day)
        master = self._master.only_matches(
            get_match_days(self._master).filter(day_filter)
        )
        return self._view(master, lambda df: df)._on_days({str(day or _NULL_PARTITION)})

    def only_season(self, season_id: int) -> MatchFacts:
        """Return a view of one season, using dynamic partition pruning to scan only its days."""
        assignments_df = self._master["match_assignment"].filter(
            col("season_id") == season_id
        )
        matches_df = get_match_days(self._master).join(
            assignments_df, "match_id", "left_semi"
        )
        # Safe to broadcast: one row per day.
        days_df = broadcast(
            matches_df.selectExpr(f"{DAY_NUMBER_SQL} AS asked_day").distinct()
        )

        def filter_to_season(df: DataFrame) -> DataFrame:
            pruned_df = df.join(
                days_df, expr(f"{DAY_NUMBER_SQL} = asked_day"), "left_semi"
            )
            return pruned_df.join(assignments_df, "match_id", "left_semi")

        return self._view(self._master.only_matches(assignments_df), filter_to_season)

    def with_lineage(self, name: str) -> DataFrame:
        if name not in FACT_ORDER:
            return self._master.with_lineage(name)
        return self.placed(name).select(
            *STORE_TABLES[name].columns, *STORE_TABLES[name].lineage
        )

    def located_events(self) -> DataFrame:
        return self.with_lineage("match_event")

    def placed(self, name: str) -> DataFrame:
        """Return a fact table including its `match_id` and `match_day` columns."""
        return self._select(self._current(name, bucketed=False).filter(self._files))

    def small_writes(self) -> DataFrame:
        """Count the `writes` that left small stats files per `match_day`. Larger files are skipped."""
        stats_df = self._current("match_minute_stats", bucketed=False)
        write_id = regexp_extract("file_name", r"part-\d+-([^_]+)_", 1)
        return (
            stats_df.filter(col("_metadata.file_size") < _SMALL_FILE_BYTES)
            .select("match_day", "_metadata.file_name")
            .distinct()
            .groupBy("match_day")
            .agg(count_distinct(write_id).alias("writes"))
        )

    def timeline_stats(self) -> DataFrame:
        """Return the non-surplus stats rows for timelines, using a scan bucketed by match."""
        stats_df = self._current("match_minute_stats", bucketed=True)
        return self._select(stats_df.filter("NOT surplus"))

    def spans(self) -> list[MatchFacts]:
        """Split this view into date ranges that limit the `timeline_stats` rows per bucket.

        Spark reads a bucket across all days in one task, so task size would otherwise grow with history.
        """
        day_counts_df = self.timeline_stats().groupBy(expr(_DAY_PARTITION_SQL)).count()
        day_groups, remaining_capacity = [], 0
        # Safe to collect: one row per day.
        for day, row_count in sorted(day_counts_df.collect()):
            if row_count > remaining_capacity:
                day_groups.append(set())
                remaining_capacity = ROWS_PER_TASK * self.buckets
            day_groups[-1].add(day)
            remaining_capacity -= row_count
        return (
            [self._on_days(days) for days in day_groups]
            if len(day_groups) > 1
            else [self]
        )

    def absent(self, name: str, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is not in the fact table. `df` must include `match_day`."""
        if not folders.exists(self.spark, f"{self._root}/{name}"):
            return df
        key = STORE_TABLES[name].key
        batch = Batch.of(df, key)
        return batch.rows.join(self.holding(name, batch), key, "left_anti")

    def holding(self, name: str, batch: Batch) -> DataFrame:
        """Return the IDs in `batch` that already exist in the fact table.

        A row's match and a match's day are immutable, so only the batch's days are scanned.
        Within those partitions, Bloom filters and ID ranges prune row groups.
        """
        existing_df = self._on_days(_collect_day_partitions(batch.rows))._current(
            name, bucketed=False
        )
        return batch.touched(existing_df.select(batch.key))

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df`, writing one file per day and bucket, or several for a large bucket."""
        table = self._create(name, bucketed=True)
        rebalanced_df = (
            pack_fact_rows(df)
            .withColumn("revision", _current_revision_for_day(self._revisions))
            .withColumn("bucket", self._bucket(col("match_id").cast("bigint")))
            .hint("rebalance", *_get_partition_schema(name), "bucket")
        )
        if "figures" in rebalanced_df.columns:
            rebalanced_df = rebalanced_df.selectExpr(
                "*", *unpack_columns_sql(STATISTICS)
            )
        conform_to_schema(
            rebalanced_df, self.spark.table(table).schema
        ).write.insertInto(table)
        self._declared.pop(self._catalogue_name(name, bucketed=False), None)

    @contextmanager
    def replacing(self, day_numbers: Sequence[int]) -> Iterator[MatchFacts]:
        """Yield a staging view with the given days empty. Its writes replace those days on success."""
        revision = (self._log.highest("revision") or 0) + 1
        # Reserve the revision first so that files left by an interrupted run never become current.
        self._note([None], revision)
        staging = copy.copy(self)
        staging._revisions = self._revisions | dict.fromkeys(day_numbers, revision)
        yield staging
        self._note(day_numbers, revision)
        self._revisions = staging._revisions

    def _note(self, day_numbers: Sequence[int | None], revision: int) -> None:
        df = self.spark.createDataFrame(
            [(n, revision) for n in day_numbers], self._log.schema
        )
        self._log.append(df.repartition(1))
        self._log.fold()

    def _current(self, name: str, bucketed: bool) -> DataFrame:
        df = self.spark.table(self._open(name, bucketed))
        if self._days is not None:
            df = df.filter(expr(_DAY_PARTITION_SQL).isin(sorted(self._days)))
        return df.filter(col("revision") == _current_revision_for_day(self._revisions))

    def _bucket(self, match_id: Column) -> Column:
        return pmod(F.hash(match_id), lit(self.buckets))

    def _view(
        self, master: Store, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> MatchFacts:
        view = copy.copy(self)
        view._master, view._select = master, lambda df: filter_fn(self._select(df))
        return view

    def _on_days(self, days: Set[str]) -> MatchFacts:
        view = copy.copy(self)
        view._days = days if self._days is None else days & self._days
        return view

    def _in_own_buckets(self) -> MatchFacts:
        """Prune a view of a few matches to the (day, bucket) pairs that contain them."""
        bucket = format_string("%05d", self._bucket(col("match_id")))
        day_buckets = (
            get_match_days(self).select(expr(_DAY_PARTITION_SQL), bucket).collect()
        )
        view = self._on_days({day for day, _ in day_buckets})
        view._files = self._files & expr(_DAY_AND_BUCKET_SQL).isin(
            sorted({*map(" ".join, day_buckets)})
        )
        return view

    def _catalogue_name(self, name: str, bucketed: bool) -> str:
        return f"{name}_{sha256(self._root.encode()).hexdigest()[:16]}{_BUCKETS * bucketed}"

    def _open(self, name: str, bucketed: bool) -> str:
        """Register a table and the existing partitions for this view's days; return its name."""
        table = self._create(name, bucketed)
        registered_days = self._declared[table]
        if registered_days is None or not folders.exists(
            self.spark, f"{self._root}/{name}"
        ):
            return table
        if self._days is None or len(self._days - registered_days) > MAX_NAMED_DAYS:
            self.spark.catalog.recoverPartitions(table)
            self._declared[table] = None
        else:
            if specs := [
                spec
                for day in self._days - registered_days
                for spec in self._written(name, day)
            ]:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}"
                )
            self._declared[table] = registered_days | self._days
        return table

    def _written(self, name: str, day: str) -> list[str]:
        """Return SQL specs for the partitions on disk in a day's current revision."""
        day_number = (
            _NULL_DAY_NUMBER
            if day == _NULL_PARTITION
            else int(np.datetime64(day, "D").astype(int))
        )
        revision = self._revisions.get(day_number, 0)
        folder = f"{self._root}/{name}/revision={revision}/match_day={day}"
        day_spec = f"revision={revision}, match_day={'NULL' if day == _NULL_PARTITION else repr(day)}"
        if "surplus" in _get_partition_schema(name):
            return [
                f"PARTITION ({day_spec}, {subdir})"
                for subdir in folders.children(self.spark, folder)
            ]
        return [f"PARTITION ({day_spec})"] if folders.exists(self.spark, folder) else []

    def _create(self, name: str, bucketed: bool) -> str:
        """Register a table without partition discovery and return its catalog name."""
        table = self._catalogue_name(name, bucketed)
        path = f"{self._root}/{name}"
        if table not in self._declared:
            spec = STORE_TABLES[name]
            partition_schema = _get_partition_schema(name)
            columns = {
                **spec.columns,
                **spec.lineage,
                "match_id": "bigint",
                **partition_schema,
            }
            options = {"path": path, **bloom_filter_options(spec.key)}
            bucket_clause = f"""CLUSTERED BY (match_id) SORTED BY (match_id, {FACT_ORDER[name]})
                INTO {self.buckets} BUCKETS"""
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table} ({", ".join(map(" ".join, columns.items()))})
                USING parquet
                OPTIONS ({", ".join(f"{option!r} {value!r}" for option, value in options.items())})
                PARTITIONED BY ({", ".join(partition_schema)}) {bucket_clause if bucketed else ""}"""
            )
            self._declared[table] = set()
        return table


def _collect_day_partitions(df: DataFrame) -> set[str]:
    """Collect the distinct day partition values in `df`. The result is small: one per day."""
    return {day for (day,) in df.selectExpr(_DAY_PARTITION_SQL).distinct().collect()}


def _get_partition_schema(name: str) -> dict[str, str]:
    surplus = {"surplus": "boolean"} if name == "match_minute_stats" else {}
    return {"revision": "int", "match_day": "date", **surplus}


def _current_revision_for_day(revisions: Mapping[int, int]) -> Column:
    """Map `match_day` to its current revision with an expression that allows partition pruning."""
    days_by_revision = defaultdict(list)
    for day, revision in revisions.items():
        days_by_revision[revision].append(str(day))
    cases = [
        f"WHEN {DAY_NUMBER_SQL} IN ({', '.join(days_by_revision[n])}) THEN {n}"
        for n in days_by_revision
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 0 END") if cases else lit(0)
