"""Streaming reconciliation of polls against their schedules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from pitchside.core.scratch import checkpointed, staged
from pitchside.core.session import run_concurrently
from pitchside.functions.times import MATCH_WINDOW
from pitchside.operators.attendance import (
    WINDOW_KEY,
    classify_attendance,
    deduplicate_windows,
    extract_polling_windows,
    join_polls_to_schedules,
)
from pitchside.operators.fixtures import FIXTURE_KEY
from pitchside.sources.tables import Batch, Table
from pitchside.streaming.base import StreamJob
from pitchside.streaming.heartbeat import IS_POLL

_POLL_SCHEMA = "poll_id bigint, match_id bigint, fetched_at timestamp, status int"
_WINDOW_SCHEMA = (
    "match_id bigint, match_day date, window_start timestamp, window_end timestamp"
)
_POLL_COLUMNS = ["poll_id", "match_id", "fetched_at", "status"]
_PAIR_KEY = ["poll_id", *WINDOW_KEY]
_POLL_MATCH_KEY = ("poll_id", "match_id")


class ScheduleReconciliation(StreamJob):
    """Writes poll-schedule `pairs` and reports `missed` schedules and `unscheduled` polls.

    The two streams are combined with a full outer interval join. The watermark trails the latest
    poll by `grace_minutes`, so the join state holds unexpired windows and three hours of polls.
    Rows evicted from state unmatched are reported once. The join key is salted: a match's polls are
    distributed over `lanes` salt buckets, and its schedules are replicated to each bucket.

    A row that arrives behind the watermark is flagged as late in `polls` or `windows` and joined
    from those tables instead. Reports reflect the data available when they were written, while
    `current` takes all rows into account.

    If the poll stream uses `with_heartbeat`, missed schedules are reported even if no polls arrive.
    """

    name = "schedule_attendance"

    def __init__(
        self, spark: SparkSession, folder: str, grace_minutes: int = 5, lanes: int = 16
    ):
        super().__init__(spark, folder)
        self.grace = f"{grace_minutes} minutes"
        self.lanes = lanes
        self.polls = Table(
            spark,
            f"{folder}/attending_poll",
            f"{_POLL_SCHEMA}, micros bigint, late_poll boolean",
            lookups=_POLL_MATCH_KEY,
        )
        self.windows = Table(
            spark,
            f"{folder}/listed_window",
            f"{_WINDOW_SCHEMA}, listed_at timestamp, response_id bigint, position int, "
            "late_window boolean",
        )
        self.pairs = Table(
            spark,
            f"{folder}/scheduled_poll",
            "poll_id bigint, match_id bigint, window_start timestamp",
            lookups=_POLL_MATCH_KEY,
        )
        self.missed = Table(spark, f"{folder}/missed_schedule", _WINDOW_SCHEMA)
        self.unscheduled = Table(spark, f"{folder}/unscheduled_poll", _POLL_SCHEMA)
        self.heartbeats = Table(spark, f"{folder}/heartbeat", "micros bigint")

    def joined(self, polls: DataFrame, responses: DataFrame) -> DataFrame:
        """Build the job's input stream: the union of the join output and both of its inputs."""
        polls = polls.select(_POLL_COLUMNS)
        windows = extract_polling_windows(responses)
        # Fixtures arrive only once a day, so polls drive their watermark without adding any rows.
        watermark_source = polls.selectExpr("fetched_at AS window_end").withWatermark(
            "window_end", self.grace
        )
        salted_windows = windows.selectExpr(
            "match_id AS listed_match",
            "window_start",
            "window_end",
            f"explode(sequence(0L, {self.lanes - 1})) AS lane",
        )
        # A filter on event time is not pushed below the watermark, so heartbeats still advance it.
        watermarked_polls = polls.withWatermark("fetched_at", self.grace)
        joined_rows = watermarked_polls.filter(f"{IS_POLL} OR fetched_at IS NULL").join(
            watermark_source.filter("window_end IS NULL").unionByName(
                salted_windows, allowMissingColumns=True
            ),
            expr(
                f"match_id = listed_match AND pmod(xxhash64(poll_id), {self.lanes}) = lane "
                f"AND fetched_at <= window_end AND fetched_at >= window_end - {MATCH_WINDOW}"
            ),
            "full_outer",
        )
        joined_rows = joined_rows.withColumn(
            "match_id", coalesce("match_id", "listed_match")
        )
        tagged_polls = polls.selectExpr(
            f"if({IS_POLL}, 'poll', 'heartbeat') AS kind", "*"
        )
        return (
            joined_rows.selectExpr("'joined' AS kind", *_POLL_COLUMNS, "window_start")
            .unionByName(tagged_polls, allowMissingColumns=True)
            .unionByName(
                windows.selectExpr("'window' AS kind", "*"), allowMissingColumns=True
            )
        )

    def current(self) -> DataFrame:
        """Return every pair, unmatched poll and unmatched schedule with its `outcome`."""
        schedules = deduplicate_windows(self.windows.read())
        return classify_attendance(
            schedules, self.polls.read(), self.pairs.read(), self._clock()
        )

    def update(self, batch_df: DataFrame) -> None:
        # The cutoff is never before the watermark, so every row the join drops is flagged as late.
        late_cutoff = self._clock() - expr(f"INTERVAL {self.grace}")
        derived_columns = {
            "micros": unix_micros("fetched_at"),
            "late_poll": coalesce(col("fetched_at") <= late_cutoff, lit(False)),
            "late_window": coalesce(col("window_end") <= late_cutoff, lit(False)),
        }
        # Staging moves the batch out of the streaming session, where skew join handling is off.
        with staged(self.spark, batch_df.withColumns(derived_columns)) as staged_df:
            is_heartbeat = col("kind") == "heartbeat"
            if incoming := Batch.of(
                staged_df.filter(~is_heartbeat).select("match_id").distinct(),
                "match_id",
            ):
                dfs_by_kind = (
                    staged_df.filter(col("kind") == kind)
                    for kind in ("poll", "window", "joined")
                )
                self._merge(incoming, *(df.distinct() for df in dfs_by_kind))
            self.heartbeats.add(
                Batch.of(staged_df.filter(is_heartbeat).select("micros"), "micros")
            )

    def _merge(
        self,
        incoming: Batch,
        polls: DataFrame,
        windows: DataFrame,
        joined_rows: DataFrame,
    ) -> None:
        # Polls advance event time, so insert them second: a replay then flags the same rows.
        self.windows.insert_absent(windows, ["match_id", *FIXTURE_KEY])
        self.polls.insert_absent(polls, ["poll_id"])

        schedules = checkpointed(
            deduplicate_windows(incoming.touched(self.windows.read()))
        )
        stream_pairs = joined_rows.filter("poll_id IS NOT NULL").join(
            schedules, WINDOW_KEY, "left_semi"
        )
        late_pairs = self._late_pairs(
            polls.filter("late_poll").union(windows), schedules
        )
        self.pairs.insert_absent(
            stream_pairs.select(_PAIR_KEY).union(late_pairs).distinct(), _PAIR_KEY
        )

        expired_windows = joined_rows.filter("poll_id IS NULL").union(
            windows.filter("late_window")
        )
        resolved_polls = joined_rows.filter("poll_id IS NOT NULL").union(
            polls.filter("late_poll")
        )
        expired_schedules = schedules.join(expired_windows, WINDOW_KEY, "left_semi")
        run_concurrently(
            self.spark,
            partial(self._report, self.missed, expired_schedules, WINDOW_KEY),
            partial(
                self._report,
                self.unscheduled,
                resolved_polls.select(_POLL_COLUMNS),
                ["poll_id"],
            ),
        )

    def _clock(self) -> Column:
        """Return the event time of the latest poll or heartbeat, or null if there is none yet."""
        max_micros = (
            table.highest("micros") for table in (self.polls, self.heartbeats)
        )
        return timestamp_micros(
            greatest(*(lit(micros).cast("bigint") for micros in max_micros))
        )

    def _late_pairs(self, new_rows: DataFrame, schedules: DataFrame) -> DataFrame:
        """Return the late pairs that the streaming join misses, for the match IDs in `new_rows`."""
        matches = Batch.of(new_rows.select("match_id").distinct(), "match_id")
        pairs = join_polls_to_schedules(matches.touched(self.polls.read()), schedules)
        return pairs.filter("late_poll OR late_window").select(_PAIR_KEY)

    def _report(
        self, report_table: Table, candidates: DataFrame, keys: list[str]
    ) -> None:
        """Insert the `candidates` that are unpaired and have not been reported yet."""
        report_table.insert_absent(self.pairs.absent(candidates.distinct(), keys), keys)
