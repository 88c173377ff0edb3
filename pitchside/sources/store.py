"""The match store: ten tables of teams, matches, minute statistics, events and players."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchside.core.ordering import add_global_row_numbers
from pitchside.core.scratch import checkpointed
from pitchside.core.session import run_concurrently
from pitchside.schemas import EVENT_TYPES, STORE_TABLES
from pitchside.sources.tables import Batch, Table, highest

# Temp views and functions are session-scoped, so only one query may register and resolve them at once.
_SESSION_NAMES_LOCK = Lock()


def build_event_types(spark: SparkSession) -> DataFrame:
    """Build the lookup table of the eight supported event types."""
    values_sql = ", ".join(f"({code}S, '{name}')" for code, name in EVENT_TYPES.items())
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS event_type(event_type_id, type_name)"
    )


def locate_events(events_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Join each event to its stats row to add the match, minute and half."""
    columns = list(STORE_TABLES["match_event"].columns)
    joined_df = events_df.select(columns).join(stats_df, "match_minute_stats_id")
    return joined_df.selectExpr(*columns, "match_id", "int(match_minute)", "int(half)")


class Store(ABC):
    """Read access to the store's tables: `store["team"]` returns a DataFrame."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def with_lineage(self, name: str) -> DataFrame:
        """Return a table with the lineage columns that identify each row's source poll."""

    def __getitem__(self, name: str) -> DataFrame:
        lineage = STORE_TABLES[name].lineage
        df = self.with_lineage(name)
        return df.drop(*lineage) if lineage else df

    def located_events(self) -> DataFrame:
        """Return all events with the match, minute and half of their stats row."""
        return locate_events(self["match_event"], self["match_minute_stats"])

    def with_events_located(self) -> Store:
        """Return a view with `located_events` checkpointed, for jobs that read it more than once."""
        return _LocatedEventsMixin(self)

    def removed_rows(self) -> DataFrame | None:
        """Return the log of stats rows removed by compaction, or None if this store has none."""
        return None

    def only_match(self, match_id: int | None) -> Store:
        """Return a view of one match, using predicate pushdown. None keeps all matches."""
        if match_id is None:
            return self
        return _MatchSubset(self, lambda df: df.filter(col("match_id") == match_id))

    def only_matches(self, matches_df: DataFrame) -> Store:
        """Return a view of the `match_id` values in `matches_df`, scanning only their ID range."""
        id_batch = Batch.of(matches_df.select("match_id").distinct(), "match_id")
        return _MatchSubset(self, id_batch.touched)

    def highest_id(self, name: str) -> int | None:
        """Return the last ID assigned in a table with increasing IDs, or None if it is empty."""
        return highest(self[name], STORE_TABLES[name].key)

    def sql(
        self, query: str, parameters: Mapping[str, Any] | Sequence[Any] | None = None
    ) -> DataFrame:
        """Run SQL against the store's tables, binding `parameters` to `:name` or `?` markers.

        Queries can call `match_timeline(id)`, `match_momentum(id)` and `running_score(id)` as table
        functions. The temp views and functions stay registered for the session.
        """
        # Import here to avoid a cycle: the operators behind these functions depend on this module.
        from pitchside.operators.sql_functions import register_table_functions

        with _SESSION_NAMES_LOCK:
            for name in STORE_TABLES:
                self[name].createOrReplaceTempView(name)
            register_table_functions(self, query)
            return self.spark.sql(query, args=parameters)


class _LocatedEventsMixin(Store):
    def __init__(self, store: Store):
        super().__init__(store.spark)
        self._store = store
        self._events = checkpointed(store.located_events())

    def with_lineage(self, name: str) -> DataFrame:
        return self._store.with_lineage(name)

    def located_events(self) -> DataFrame:
        return self._events


class _MatchSubset(Store):
    """A view of selected matches, their events and player links. Teams and players are unfiltered."""

    def __init__(self, store: Store, filter_fn: Callable[[DataFrame], DataFrame]):
        super().__init__(store.spark)
        self._store = store
        self._select = filter_fn

    def with_lineage(self, name: str) -> DataFrame:
        if name == "match_event":
            return self._events.rows
        df = self._store.with_lineage(name)
        if name == "player_match_event":
            return self._events.touched(df)
        return self._select(df) if "match_id" in STORE_TABLES[name].columns else df

    def located_events(self) -> DataFrame:
        return self._events.rows

    @cached_property
    def _events(self) -> Batch:
        """Look up events by their stats rows so that later joins do not shuffle the full table."""
        if isinstance(self._store, _MatchSubset):
            return Batch.of(
                self._select(self._store.located_events()), "match_event_id"
            )
        join_key = "match_minute_stats_id"
        stats_df = self["match_minute_stats"].select(
            join_key, *STORE_TABLES["match_event"].lineage
        )
        stats_batch = Batch.of(stats_df, join_key)
        events_df = stats_batch.touched(self._store["match_event"])
        return Batch.of(locate_events(events_df, stats_batch.rows), "match_event_id")


class ExportedStore(Store):
    """A read-only store backed by `<folder>/<table>.parquet`, such as a database export."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder

    def with_lineage(self, name: str) -> DataFrame:
        if name == "event_type":
            return build_event_types(self.spark)
        reader = self.spark.read.schema(STORE_TABLES[name].schema)
        return reader.parquet(f"{self.folder}/{name}.parquet")


class MatchStore(Store):
    """A writable store. Existing rows are immutable, and new rows are appended under `root`.

    With `base`, it acts as a shallow clone of that store: it reads the base rows in place and
    stores its own additions separately, so no data is copied regardless of the base's size.
    """

    def __init__(self, spark: SparkSession, root: str, base: Store | None = None):
        super().__init__(spark)
        self.root = root
        self._base = base
        # Stats rows removed by compaction, each mapped to the ID of the surviving row.
        # Their polls still count as loaded, and their own IDs are never reused.
        self.removed_stats = Table(
            spark,
            f"{root}/removed_stats",
            "removed_id bigint, match_minute_stats_id bigint, match_id bigint, poll_id bigint, "
            "position int, fetched_at timestamp",
            base.removed_rows() if base else None,
        )
        self.reserved_ids = Table(
            spark, f"{root}/reserved_id", "id bigint, table_name string"
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> MatchStore:
        """Open the store at `root`. Raise if it is missing, so a mistyped path does not read as empty."""
        store = cls(spark, root)
        if not store.table("event_type").writes.current():
            raise FileNotFoundError(
                f"There is no match store at {root}; create it first."
            )
        return store

    def removed_rows(self) -> DataFrame:
        return self.removed_stats.read()

    def table(self, name: str) -> Table:
        return self._table(name, self._base.with_lineage(name) if self._base else None)

    def _table(self, name: str, base: DataFrame | None) -> Table:
        spec = STORE_TABLES[name]
        return Table(self.spark, f"{self.root}/{name}", spec.schema, base, spec.lookups)

    def with_lineage(self, name: str) -> DataFrame:
        return self.table(name).read()

    def highest_id(self, name: str) -> int | None:
        max_ids = [self.table(name).highest(STORE_TABLES[name].key)]
        if name == "match_minute_stats":
            max_ids.append(self.removed_stats.highest("removed_id"))
        if self.reserved_ids.writes.current():
            max_ids.append(
                highest(
                    self.reserved_ids.read().filter(col("table_name") == name), "id"
                )
            )
        return max((max_id for max_id in max_ids if max_id is not None), default=None)

    def reserve_ids(self, *names: str) -> None:
        """Record each table's ID high-water mark so that IDs of deleted rows are never reused."""
        max_ids = [(self.highest_id(name), name) for name in names]
        df = self.spark.createDataFrame(max_ids, self.reserved_ids.schema)
        self.reserved_ids.append(df.repartition(1))

    def located_events(self) -> DataFrame:
        """Return events with match, minute and half, joining to stats only where `match_id` is null."""
        base = self._base.located_events() if self._base else None
        events_df = self._table("match_event", base).read()
        missing_match_df = (
            self._table("match_event", None).read().filter("match_id IS NULL")
        )
        if missing_match_df.isEmpty():
            return events_df
        enriched_df = locate_events(missing_match_df, self["match_minute_stats"])
        return events_df.filter("match_id IS NOT NULL").unionByName(enriched_df)

    def compared_with_base(self, name: str) -> DataFrame:
        """Return a table with an `is_new` flag that is false for rows present in the base store."""
        df, key = self[name], STORE_TABLES[name].key
        base_df = self._base[name] if self._base else df.limit(0)
        return df.join(base_df.selectExpr(key, "false AS is_new"), key, "left").fillna(
            True
        )

    def absent(self, name: str, df: DataFrame) -> Batch:
        """Return the rows not yet in the table. `df` must have one row per primary key."""
        return self.table(name).absent(df, [STORE_TABLES[name].key])

    def absent_numbered(
        self,
        name: str,
        rows: DataFrame | Batch,
        natural_keys: Sequence[str],
        order_by: Sequence[str],
    ) -> Batch:
        """Return the `rows` whose `natural_keys` are not in the table, with surrogate IDs assigned.

        IDs continue from the highest stored ID in `order_by` order. Assignment is deterministic for
        the same rows and store, and a reprocessed row keeps its existing ID.
        """
        new_batch = self.table(name).absent(rows, natural_keys)
        if not new_batch:
            return new_batch
        start_id = (self.highest_id(name) or 0) + 1
        numbered_df = add_global_row_numbers(
            new_batch.rows, order_by, STORE_TABLES[name].key, start_id, new_batch.files
        )
        return new_batch.with_rows(numbered_df)

    def add(self, **batches: Batch) -> None:
        """Append new rows to the named tables concurrently. They must not reference each other."""
        writes = (
            partial(self.table(name).add, batch) for name, batch in batches.items()
        )
        run_concurrently(self.spark, *writes)
