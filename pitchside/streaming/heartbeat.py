"""Heartbeats that advance event time while the whole feed is idle.

Jobs use the latest `fetched_at` as the current event time. It stalls after the day's last poll or
while the pollers are down, so no watch expires and no schedule is reported as missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, when

IS_POLL = "poll_id IS NOT NULL"


def with_heartbeat(
    polls: DataFrame, lag_minutes: int = 5, now: Column | None = None
) -> DataFrame:
    """Add one heartbeat row to each micro-batch of `polls`, with only `fetched_at` set.

    Its timestamp is `lag_minutes` before `now`, to allow for in-flight polls. `now` defaults to the
    batch start time, which Spark checkpoints, so a replayed batch has the same heartbeat.

    The heartbeat is batched with all available input, so it never gets ahead of a backlog. Do not
    use it on a rate-limited stream, which defers polls to later batches. The heartbeat cannot be
    added or removed after a job's first run.
    """
    rate_reader = polls.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = rate_reader.options(rowsPerBatch=1, numPartitions=1).load()
    rate_value = col("value")
    now = current_timestamp() if now is None else now
    # Avoid constant columns, or Catalyst optimizes away the watermark in a batch without polls.
    event_time = when(
        rate_value >= 0, now - expr(f"INTERVAL {int(lag_minutes)} MINUTES")
    )
    null_columns = (
        when(rate_value < 0, rate_value).cast(c.dataType).alias(c.name)
        for c in polls.schema
    )
    return polls.union(
        heartbeats.select(*null_columns, rate_value)
        .withColumn("fetched_at", event_time)
        .drop("value")
    )
