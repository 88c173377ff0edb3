"""End each match's watch when it finishes, or at its deadline if it never reports a result.

This runs as two queries. `WatchLedger` reads polls, stores every snapshot however late, and emits
one notice per match in a batch. `WatchTimers` reads those notices and holds one event-time timer
per open watch. A heavily polled match therefore reaches the timers as a single row, and a match
that is seeded while the job is running uses its actual kick-off time.

Event time is the latest `fetched_at` of any poll, so processing a backlog expires the same watches
as a live run. If the poll stream uses `with_heartbeat`, watches also expire while the feed is idle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, timestamp_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitchside.core.session import register_module_by_value
from pitchside.functions.text import schedule_name
from pitchside.operators.polls import SNAPSHOT_KEY, parse_snapshots
from pitchside.operators.schedules import SCHEDULE_PREFIX
from pitchside.operators.watches import build_match_watches, classify_watches
from pitchside.sources.landing import spread
from pitchside.sources.store import Store
from pitchside.sources.tables import Batch, KeyedTable, Table, empty_dataframe
from pitchside.streaming.base import StreamJob
from pitchside.streaming.heartbeat import IS_POLL

register_module_by_value(__name__)

# Times are epoch microseconds. A row holds a match update or the feed's event time (`clock`).
_NOTICE_SCHEMA = "match_id bigint, snapshots bigint, deadline bigint, finished_at bigint, clock bigint"


class WatchExpiry:
    """Emits one stop-polling signal per match, when the match finishes or its watch expires."""

    def __init__(self, store: Store, folder: str, prefix: str = SCHEDULE_PREFIX):
        self.ledger = WatchLedger(store, folder)
        self.timers = WatchTimers(store.spark, folder, prefix)

    def start(self, polls: DataFrame, every: str = "1 minute") -> list[StreamingQuery]:
        """Start both queries with trigger interval `every`."""
        return [
            self.ledger.start(polls, every),
            self.timers.start(self.ledger.notices(), every),
        ]

    def catch_up(self, polls: DataFrame) -> None:
        """Process all input that has arrived since the last run, then return."""
        self.ledger.catch_up(polls)
        self.timers.catch_up(self.ledger.notices())

    def current(self) -> DataFrame:
        """Return each match's watch status. A late poll can correct it but emits no new signal."""
        return classify_watches(self.ledger.watches.read(), self.timers.signals.read())


class WatchLedger(StreamJob):
    """Stores deduplicated snapshots and recomputes `watches` for the matches in each batch."""

    name = "watch_ledger"

    def __init__(self, store: Store, folder: str):
        super().__init__(store.spark, folder)
        self.store = store
        self.snapshots = Table(
            self.spark,
            f"{folder}/watched_snapshot",
            "match_id bigint, fetched_at timestamp, poll_id bigint, position int, state string",
        )
        self.watches = KeyedTable(
            self.spark,
            f"{folder}/watch",
            "match_id bigint, deadline timestamp, finished_at timestamp, last_state string, "
            "overdue_snapshots bigint",
            "match_id",
        )
        self._notices = f"{folder}/watch_notice"

    def notices(self) -> DataFrame:
        """Return the notice stream for `WatchTimers`. A replayed batch emits duplicate notices."""
        # An empty file triggers an initial batch, which fires any timers left pending at shutdown.
        empty_dataframe(self.spark, _NOTICE_SCHEMA).write.parquet(
            self._notices, mode="append"
        )
        return self.spark.readStream.schema(_NOTICE_SCHEMA).parquet(self._notices)

    def update(self, batch_df: DataFrame) -> None:
        snapshots = parse_snapshots(spread(batch_df.where(IS_POLL))).select(
            self.snapshots.schema.names
        )
        incoming = Batch.of(snapshots.distinct(), "match_id")
        self.snapshots.insert_absent(incoming, ["match_id", *SNAPSHOT_KEY])
        watch_inputs = map(
            incoming.touched, (self.snapshots.read(), self.store["football_match"])
        )
        watches = Batch.of(build_match_watches(*watch_inputs), "match_id")
        if watches:
            self.watches.replace(watches.rows.coalesce(watches.files))
        micros_exprs = (
            f"unix_micros({name}) AS {name}" for name in ("deadline", "finished_at")
        )
        notices = watches.rows.selectExpr(
            "match_id", "snapshots", *micros_exprs
        ).unionByName(
            batch_df.selectExpr("unix_micros(max(fetched_at)) AS clock"),
            allowMissingColumns=True,
        )
        notices.coalesce(watches.files).write.parquet(self._notices, mode="append")


class WatchTimers(StreamJob):
    """Appends to `signals` when a match finishes or its timer fires, then clears its state."""

    name = "watch_timers"

    def __init__(self, spark: SparkSession, folder: str, prefix: str):
        super().__init__(spark, folder)
        self.prefix = prefix
        self.signals = Table(
            spark,
            f"{folder}/watch_signal",
            "match_id bigint, schedule_name string, reason string, as_of timestamp",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Timers have millisecond resolution, so scale time by 1000 to keep microsecond precision.
        scaled_event_time = expr("timestamp_micros(try_multiply(clock, 1000))")
        # Only `clock` rows advance the watermark. Match rows have no event time, so are never late.
        return (
            stream_df.withColumn("clock", scaled_event_time)
            .withWatermark("clock", "0 seconds")
            .where("clock IS NULL")
            .groupBy("match_id")
            .applyInPandasWithState(
                _update_watch_state,
                outputStructType="match_id bigint, reason string, as_of bigint",
                stateStructType="deadline bigint",
                outputMode="append",
                timeoutConf=GroupStateTimeout.EventTimeTimeout,
            )
        )

    def update(self, batch_df: DataFrame) -> None:
        signals = batch_df.withColumns(
            {
                "schedule_name": schedule_name(self.prefix),
                "as_of": timestamp_micros("as_of"),
            }
        )
        self.signals.insert_absent(signals, ["match_id"])


def _update_watch_state(
    key: tuple[int], notices: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """End one match's watch, or set its timeout to the deadline in its latest notice."""
    if state.hasTimedOut:
        reason, (as_of,) = "expired", state.get
    else:
        latest_notice = pd.concat(notices).sort_values("snapshots").iloc[-1]
        if pd.isna(latest_notice["deadline"]):
            return
        if pd.notna(latest_notice["finished_at"]):
            reason = "finished"
            as_of = int(latest_notice["finished_at"])
        elif (as_of := int(latest_notice["deadline"])) < state.getCurrentWatermarkMs():
            reason = "expired"
        else:
            state.update((as_of,))
            state.setTimeoutTimestamp(max(as_of, 1))
            return
    state.remove()
    yield pd.DataFrame({"match_id": key, "reason": reason, "as_of": as_of})
