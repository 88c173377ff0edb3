"""Report requests at full time, joined to the responses that follow them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pitchside.core.ordering import first_per_key
from pitchside.core.scratch import checkpointed
from pitchside.core.session import run_concurrently
from pitchside.jobs.signals import report_requests
from pitchside.operators.match_state import match_finishes
from pitchside.operators.polls import parse_snapshots
from pitchside.sources.landing import spread
from pitchside.sources.tables import Batch, KeyedTable, Table
from pitchside.streaming.base import StreamJob


def union_polls_and_responses(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """Union polls and successful report responses into the input stream of `FullTimeReports`."""
    report_responses = responses.filter(
        "resource = 'reports' AND status = 200"
    ).selectExpr(
        "try_cast(request_key AS bigint) AS match_id", "response_id", "fetched_at"
    )
    return polls.unionByName(report_responses, allowMissingColumns=True)


class FullTimeReports(StreamJob):
    """Adds one row to `requests` per finished match and tracks its on-time responses in `pairings`.

    A late poll can move the finish time earlier and change which responses were on time. A
    stream-stream join cannot retract output, so responses are stored and affected matches rejoined.
    """

    name = "full_time_reports"

    def __init__(self, spark: SparkSession, folder: str, wait_minutes: int = 60):
        super().__init__(spark, folder)
        self.wait_minutes = wait_minutes
        self.requests = report_requests(spark, folder)
        self.answers = Table(
            spark,
            f"{folder}/seen_answer",
            "match_id bigint, response_id bigint, fetched_at timestamp",
        )
        self.pairings = KeyedTable(
            spark,
            f"{folder}/report_pairing",
            "match_id bigint, finished_at timestamp, answers bigint, response_id bigint, "
            "answered_at timestamp",
            "match_id",
        )

    def update(self, batch_df: DataFrame) -> None:
        finishes = match_finishes(parse_snapshots(spread(batch_df)))
        responses = (
            batch_df.select("match_id", "response_id", "fetched_at").dropna().distinct()
        )
        incoming = Batch.of(
            finishes.unionByName(responses, allowMissingColumns=True), "match_id"
        )
        if not incoming:
            return
        existing_pairings = incoming.touched(self.pairings.read())
        combined_rows = incoming.rows.unionByName(
            existing_pairings, allowMissingColumns=True
        )
        finishes = checkpointed(
            _get_earliest_finishes(combined_rows.filter("finished_at IS NOT NULL"))
        )
        responses = incoming.rows.filter("response_id IS NOT NULL")
        run_concurrently(
            self.spark,
            partial(self.answers.insert_absent, responses, ["response_id"]),
            partial(self.requests.insert_absent, finishes, ["match_id"]),
        )
        self.pairings.replace(self._pair(finishes, incoming.near(self.answers.read())))

    def _pair(self, finishes: DataFrame, responses: DataFrame) -> DataFrame:
        deadline = f"finished_at + INTERVAL {self.wait_minutes} MINUTES"
        on_time_responses = (
            responses.join(finishes, "match_id")
            .filter(f"fetched_at BETWEEN finished_at AND {deadline}")
            .selectExpr("match_id", "response_id", "fetched_at AS answered_at")
        )
        first_responses = first_per_key(
            on_time_responses,
            ["match_id"],
            ["answered_at", "response_id"],
            count("*").alias("answers"),
        )
        return finishes.join(first_responses, "match_id", "left").fillna(0, ["answers"])


def _get_earliest_finishes(finishes: DataFrame) -> DataFrame:
    return finishes.groupBy("match_id").agg(F.min("finished_at").alias("finished_at"))
