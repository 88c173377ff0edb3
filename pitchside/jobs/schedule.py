"""Daily job that builds polling schedules with seed records from tomorrow's fixtures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitchside.core.scratch import checkpointed
from pitchside.core.session import run_concurrently
from pitchside.operators.fixtures import (
    FIXTURE_KEY,
    filter_by_fetch_date,
    parse_fixture_pages,
)
from pitchside.operators.schedules import (
    SCHEDULE_KEY,
    SCHEDULE_PREFIX,
    classify_for_scheduling,
    build_polling_schedules,
)
from pitchside.sources.tables import Table


class Scheduler:
    """Maintains the poller's `schedules` table and the `set_aside` table of rejected fixtures."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = SCHEDULE_PREFIX):
        self.spark = spark
        self.prefix = prefix
        self.schedules = Table(
            spark,
            f"{folder}/schedule",
            "match_id bigint, match_day date, schedule_name string, group_name string, "
            "window_start timestamp, window_end timestamp, description string, "
            "seed_record string, fetched_at timestamp, response_id bigint, position int",
        )
        self.set_aside = Table(
            spark,
            f"{folder}/unscheduled_fixture",
            "response_id bigint, position int, match_id bigint, fetched_at timestamp, "
            "reason string",
        )

    def run(self, responses: DataFrame, run_date: dt.date | None = None) -> None:
        """Schedule fixtures fetched on `run_date` (default: all), keeping existing schedules."""
        if run_date:
            responses = filter_by_fetch_date(responses, run_date)
        pages = parse_fixture_pages(responses)
        classified = checkpointed(classify_for_scheduling(pages))
        schedules = build_polling_schedules(classified, self.prefix)
        rejected = classified.filter("reason IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self.schedules.insert_absent(schedules, SCHEDULE_KEY),
            lambda: self.set_aside.insert_absent(rejected, FIXTURE_KEY),
        )
