"""Build polling schedules, and serialize and parse their fixture seed records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, lit, when

from pitchside.core.ordering import first_per_key
from pitchside.functions.strict_json import evaluate_once, parse_strict_json
from pitchside.functions.text import render_template, schedule_name
from pitchside.functions.times import parse_plain_time, utc_date, window_end
from pitchside.operators.fixtures import (
    MATCH_FIELDS,
    REQUIRED_KEYS,
    TEAMS,
    TEAM_FIELDS,
    first_missing_key_sql,
)
from pitchside.schemas import FIXTURE_ORDER, SEED_RECORD_SCHEMA

SCHEDULE_KEY = ("match_id", "match_day")
SCHEDULE_PREFIX = "football"


def classify_for_scheduling(pages: DataFrame) -> DataFrame:
    """Add `window_start`, and a rejection `reason` if a row is not a valid next-day fixture."""
    reason = (
        when(expr("page_error IS NOT NULL"), col("page_error"))
        .when(expr("match_id IS NULL"), "null_id")
        .when(expr("team_2 IS NULL"), "not_two_teams")
        .when(expr("window_start IS NULL"), "bad_start_time")
        .when(
            datediff(utc_date("window_start"), utc_date("fetched_at")) != 1,
            "not_next_day",
        )
    )
    with_start = pages.withColumn("window_start", parse_plain_time(col("start_time")))
    return with_start.withColumn("reason", reason)


def build_polling_schedules(
    classified: DataFrame, prefix: str = SCHEDULE_PREFIX
) -> DataFrame:
    """Build one schedule per match and day from its first valid row, with a JSON `seed_record`."""
    valid = classified.filter("reason IS NULL").withColumn(
        "match_day", utc_date("window_start")
    )
    return first_per_key(valid, SCHEDULE_KEY, FIXTURE_ORDER).select(
        *SCHEDULE_KEY,
        schedule_name(prefix).alias("schedule_name"),
        render_template("{prefix}-{match_day}-fixtures", prefix=lit(prefix)).alias(
            "group_name"
        ),
        "window_start",
        window_end(col("window_start")).alias("window_end"),
        render_template("Schedule for fixture: {fixture_name}").alias("description"),
        _serialize_seed_record().alias("seed_record"),
        *FIXTURE_ORDER,
    )


def _serialize_seed_record() -> Column:
    """Serialize a fixture to JSON, keeping nulls but omitting the key named by `missing_key`."""

    def team_object_sql(team: str) -> str:
        fields = ", ".join(f"{team}.{name} AS {team}_{name}" for name in TEAM_FIELDS)
        return f"to_variant_object(struct({fields}))"

    values = ", ".join(f"'{name}', CAST({name} AS variant)" for name in MATCH_FIELDS)
    team_data = f"to_variant_object(array({', '.join(map(team_object_sql, TEAMS))}))"
    record = f"map({values}, 'team_data', {team_data})"
    return expr(
        f"to_json(map_filter({record}, (key, _) -> key IS DISTINCT FROM missing_key))"
    )


def parse_seed_records(schedules: DataFrame) -> DataFrame:
    """Parse each `seed_record` into the fixture schema used for validation and seeding.

    A team's keys may use either prefix. Both teams are null unless the record has exactly two.
    A record that is not valid JSON is treated as having no keys.
    """

    def team_field_sql(name: str) -> str:
        value = (
            f"""coalesce({", ".join(f"team['{prefix}_{name}']" for prefix in TEAMS)})"""
        )
        data_type = "bigint" if name == "team_id" else "string"
        return f"try_cast({value} AS {data_type}) AS {name}"

    teams = f"""transform(if(size(record.team_data) = 2, record.team_data, NULL),
                          team -> struct({", ".join(map(team_field_sql, TEAM_FIELDS))}))"""
    keys = "if(record IS NULL, array(), json_object_keys(seed_record))"
    record = parse_strict_json("seed_record", f"struct<{SEED_RECORD_SCHEMA}>")
    return (
        schedules.select(
            *FIXTURE_ORDER, "seed_record", evaluate_once(record).alias("record")
        )
        .selectExpr("*", f"{keys} AS keys", f"{teams} AS teams")
        .selectExpr(
            *FIXTURE_ORDER,
            *(f"record.{name}" for name in MATCH_FIELDS),
            *(f"get(teams, {index}) AS {name}" for index, name in enumerate(TEAMS)),
            first_missing_key_sql("keys", {name: name for name in REQUIRED_KEYS}),
        )
    )


def compute_schedule_status(
    schedules: DataFrame, stops: DataFrame, now: dt.datetime
) -> DataFrame:
    """Compute each schedule's `status` at `now`: 'stopped', else 'pending', 'active' or 'expired'.

    `stops` holds each finished match's end time in `as_of`. `minutes_saved` is the polling time
    avoided by stopping early. A schedule is `retired`, along with its group, once its match day
    has passed and it is no longer active.
    """
    ended = stops.filter(col("as_of") <= now).selectExpr(
        "match_id", "as_of AS stopped_at"
    )
    status = (
        when(col("stopped_at").isNotNull(), "stopped")
        .when(col("window_start") > now, "pending")
        .when(col("window_end") >= now, "active")
        .otherwise("expired")
    )
    seconds_saved = (
        "unix_seconds(window_end) - unix_seconds(greatest(stopped_at, window_start))"
    )
    return schedules.join(ended, "match_id", "left").select(
        *SCHEDULE_KEY,
        "schedule_name",
        "group_name",
        status.alias("status"),
        "stopped_at",
        expr(
            f"if(stopped_at < window_end, ({seconds_saved}) DIV 60, 0) AS minutes_saved"
        ),
        ((col("match_day") < utc_date(lit(now))) & (status != "active")).alias(
            "retired"
        ),
    )
