"""Health monitoring for the provider's feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pitchside.operators.polls import parse_polls, get_poll_outcomes
from pitchside.sources.landing import spread
from pitchside.sources.tables import Batch, KeyedTable, Table
from pitchside.streaming.base import StreamJob


class FeedHealth(StreamJob):
    """Maintains poll volume, failures and remaining API quota per time window in `windows`.

    Polls are deduplicated into a narrow ledger table, from which the windows affected by a batch
    are recomputed. No poll is therefore counted twice, however late a duplicate arrives.
    """

    name = "feed_health"

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int = 300):
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self.ledger = Table(
            spark,
            f"{folder}/seen_poll",
            "window_number bigint, poll_id bigint, status int, snapshots int, calls_left int",
        )
        self.windows = KeyedTable(
            spark,
            f"{folder}/feed_health",
            "window_number bigint, window_start timestamp, polls bigint, http_errors bigint, "
            "rate_limited bigint, empty_polls bigint, lowest_calls_left int",
            "window_number",
        )

    def update(self, batch_df: DataFrame) -> None:
        polls = get_poll_outcomes(parse_polls(spread(batch_df))).selectExpr(
            f"floor(unix_seconds(fetched_at) / {self.window_seconds}) AS window_number",
            "poll_id",
            "status",
            "snapshots",
            "calls_left",
        )
        incoming = Batch.of(polls, "window_number")
        if not incoming:
            return
        self.ledger.insert_absent(incoming, ["window_number", "poll_id"])
        self.windows.replace(
            incoming.touched(self.ledger.read())
            .groupBy("window_number")
            .agg(
                expr(
                    f"timestamp_seconds(window_number * {self.window_seconds}) AS window_start"
                ),
                expr("count(*) AS polls"),
                expr("count_if(status <> 200) AS http_errors"),
                expr("count_if(status = 429) AS rate_limited"),
                expr("count_if(status = 200 AND snapshots = 0) AS empty_polls"),
                expr("min(calls_left) AS lowest_calls_left"),
            )
        )
