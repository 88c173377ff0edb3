"""Reconcile polls with schedules and identify unmatched rows on either side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from pitchside.core.ordering import first_per_key
from pitchside.core.skew import join_summary
from pitchside.functions.times import utc_date, window_end
from pitchside.operators.fixtures import parse_fixture_pages
from pitchside.operators.schedules import SCHEDULE_KEY, classify_for_scheduling

WINDOW_KEY = ["match_id", "window_start"]


def extract_polling_windows(responses: DataFrame) -> DataFrame:
    """Return the polling window of each schedulable fixture. `responses` may be a stream."""
    schedulable = classify_for_scheduling(parse_fixture_pages(responses)).filter(
        "reason IS NULL"
    )
    return schedulable.select(
        "match_id",
        utc_date("window_start").alias("match_day"),
        "window_start",
        window_end(col("window_start")).alias("window_end"),
        col("fetched_at").alias("listed_at"),
        "response_id",
        "position",
    )


def deduplicate_windows(windows: DataFrame) -> DataFrame:
    """Keep the earliest listed window per match and day as its schedule."""
    return first_per_key(
        windows, SCHEDULE_KEY, ["listed_at", "response_id", "position"]
    )


def join_polls_to_schedules(polls: DataFrame, schedules: DataFrame) -> DataFrame:
    """Join each poll to every schedule of its match whose window contains it, bounds inclusive."""
    joined = join_summary(polls, schedules, ["match_id"])
    return joined.filter("fetched_at BETWEEN window_start AND window_end")


def classify_attendance(
    schedules: DataFrame, polls: DataFrame, pairs: DataFrame, now: Column
) -> DataFrame:
    """Classify the poll-schedule `pairs` for `schedules`, plus any unmatched schedules and polls.

    `outcome` is 'polled' for a matched pair and 'unscheduled' for an unmatched poll. An unmatched
    schedule is 'missed' if its window ended before `now`, and 'pending' otherwise.
    """
    matched_pairs = join_summary(
        pairs, schedules.select(*WINDOW_KEY, "match_day"), WINDOW_KEY
    )
    unmatched_schedules = schedules.join(
        pairs.select(WINDOW_KEY).distinct(), WINDOW_KEY, "left_anti"
    )
    unmatched_outcome = when(col("window_end") < now, "missed").otherwise("pending")
    return (
        polls.join(
            matched_pairs.select("poll_id", "match_day", "window_start"),
            "poll_id",
            "left",
        )
        .withColumn("outcome", expr("if(match_day IS NULL, 'unscheduled', 'polled')"))
        .unionByName(
            unmatched_schedules.withColumn("outcome", unmatched_outcome),
            allowMissingColumns=True,
        )
        .select(
            *SCHEDULE_KEY, "window_start", "poll_id", "fetched_at", "status", "outcome"
        )
    )
