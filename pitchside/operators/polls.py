"""Parse landed polls into match snapshots.

Bodies are parsed map-side, before any shuffle, so a poll that landed twice still appears twice.
Operators call `deduplicate_snapshots` once their rows are narrow, or skip it where duplicates
cannot affect the result. Use `parse_and_deduplicate` for rows that stay wide.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    json_object_keys,
    lit,
    size,
    struct,
    transform,
    when,
)

from pitchside.functions.strict_json import (
    evaluate_once,
    is_valid_json,
    parse_strict_json,
)
from pitchside.schemas import SNAPSHOT_HEADER_SCHEMA, SNAPSHOT_LIST_SCHEMAS
from pitchside.sources.tables import Batch

# Up to this many polls, shuffling them all is cheaper than first identifying the duplicates.
FEW_POLLS = 10_000

RATE_LIMIT_SCHEMA = "rate_limit struct<calls_left int>"
SNAPSHOT_KEY = ("poll_id", "position")
SNAPSHOT_COLUMNS = (
    *SNAPSHOT_KEY,
    "match_id",
    "fetched_at",
    "half",
    "match_minute",
    "half_live",
    "game_over",
    "state",
)

_ACTIVE_PERIOD_SQL = """
    coalesce(
        try_element_at(filter(snapshot.periods, p -> p.ticking), 1),
        try_element_at(filter(snapshot.periods, p -> p.started IS NOT NULL), -1),
        try_element_at(snapshot.periods, -1))"""

_STATE_SQL = """
    CASE WHEN snapshot.id IS NULL THEN NULL
         WHEN period IS NULL THEN 'not_started'
         WHEN snapshot.result_info IS NOT NULL THEN 'finished'
         WHEN period.ticking THEN 'live'
         ELSE 'break' END"""


def build_snapshot_schema(*list_fields: str) -> str:
    """Build the snapshot schema, including the given `list_fields` (`statistics` or `events`)."""
    return ", ".join(
        [
            SNAPSHOT_HEADER_SCHEMA,
            *(f"{name} {SNAPSHOT_LIST_SCHEMAS[name]}" for name in list_fields),
        ]
    )


def parse_polls(polls: DataFrame, *list_fields: str) -> DataFrame:
    """Parse each poll into one row per object in its `data`, or a single row if it has none.

    Rows with a `match_id` are snapshots. Every row also has poll metadata: `asked_match_id`,
    `status`, `reason`, `outcome`, `calls_left` and the number of `snapshots`. Each poll has a row
    at position 1. Only the requested `list_fields` are parsed, since lists make up most of a body.
    """
    return unnest_polls(polls, parse_envelope(*list_fields), list_fields)


def unnest_polls(
    polls: DataFrame,
    envelope: Column,
    list_fields: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Unnest polls like `parse_polls`, using `envelope` and retaining `passthrough_columns`."""
    envelope = when(col("status") == 200, envelope)
    classified = polls.select("*", evaluate_once(envelope).alias("envelope")).select(
        "poll_id",
        col("match_id").alias("asked_match_id"),
        "fetched_at",
        "status",
        "reason",
        _classify_poll().alias("outcome"),
        "envelope.rate_limit.calls_left",
        expr("coalesce(array_size(array_compact(envelope.data.id)), 0) AS snapshots"),
        "envelope.data",
        *passthrough_columns,
    )
    return unnest_data(classified, *list_fields)


def parse_envelope(*list_fields: str) -> Column:
    """Parse the body, normalizing `data` to an array. The most common schema is tried first."""
    fields = build_snapshot_schema(*list_fields)
    object_body = parse_strict_json(
        "body", f"struct<data struct<{fields}>, {RATE_LIMIT_SCHEMA}>"
    )
    array_body = parse_strict_json(
        "body", f"struct<data array<struct<{fields}>>, {RATE_LIMIT_SCHEMA}>"
    )
    fallback_body = parse_strict_json("body", f"struct<{RATE_LIMIT_SCHEMA}>")

    def wrap_data_in_array(body: Column) -> Column:
        data = array(body["data"]).alias("data")
        return when(
            body["data"].isNotNull(),
            struct(data, body["rate_limit"].alias("rate_limit")),
        )

    return coalesce(
        transform(array(object_body), wrap_data_in_array)[0],
        array_body,
        struct(
            lit(None).alias("data"), fallback_body["rate_limit"].alias("rate_limit")
        ),
    )


def _classify_poll() -> Column:
    """Return a poll's failure reason, or 'ok'. Only invalid bodies are parsed again."""
    keys = json_object_keys("body")
    return (
        when(expr("status <> 200"), "http_error")
        .when(expr("envelope.data IS NOT NULL"), "ok")
        .when(col("body").isNull() | col("body").rlike(r"(?U)\A\s*\z"), "empty_body")
        .when(~is_valid_json("body") | keys.isNull(), "bad_json")
        .when(size(keys) == 0, "empty_body")
        .when(~array_contains(keys, "data"), "missing_data")
        .otherwise("bad_data")
    )


def unnest_data(df: DataFrame, *list_fields: str) -> DataFrame:
    """Explode the `data` array into one row per object, with its match id, clock and state.

    The clock comes from the active period: the first ticking period, falling back to the last
    started period and then the last listed. An unknown half or minute is -1.
    """
    passthrough_columns = [name for name in df.columns if name != "data"]
    return (
        df.selectExpr(
            *passthrough_columns, "posexplode_outer(data) AS (index, snapshot)"
        )
        .selectExpr("*", f"{_ACTIVE_PERIOD_SQL} AS period")
        .selectExpr(
            *passthrough_columns,
            "coalesce(index, 0) + 1 AS position",
            "snapshot.id AS match_id",
            "coalesce(period.type_id, -1) AS half",
            "coalesce(period.minutes, -1) AS match_minute",
            "coalesce(period.ticking, false) AS half_live",
            "snapshot.result_info IS NOT NULL AS game_over",
            f"{_STATE_SQL} AS state",
            *(f"snapshot.{name}" for name in list_fields),
        )
    )


def parse_snapshots(polls: DataFrame, *list_fields: str) -> DataFrame:
    """Parse all snapshots in the polls, regardless of state, with the given `list_fields`."""
    parsed = parse_polls(polls.filter("status = 200"), *list_fields)
    return parsed.filter("match_id IS NOT NULL").select(*SNAPSHOT_COLUMNS, *list_fields)


def filter_live(snapshots: DataFrame, include_final: bool = False) -> DataFrame:
    """Filter to live snapshots, plus finished ones if `include_final` is set."""
    return snapshots.filter(
        "state IN ('live', 'finished')" if include_final else "state = 'live'"
    )


def parse_live_snapshots(polls: DataFrame, *list_fields: str) -> DataFrame:
    """Parse the polls and return only the snapshots taken during live play."""
    return filter_live(parse_snapshots(polls, *list_fields))


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop duplicate snapshots caused by a poll landing more than once.

    Repartitions first so that a task does not have to sort all rows exploded from its input split.
    """
    keys = [*SNAPSHOT_KEY, "match_id"]
    return snapshots.repartition(*keys).dropDuplicates(keys)


def parse_and_deduplicate(
    polls: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `parse` to the polls and deduplicate the resulting snapshots.

    Duplicate polls are identified by id alone. All other polls skip the sort and shuffle,
    provided the set of duplicate ids is small enough to broadcast.
    """
    if polls.count() <= FEW_POLLS:
        return deduplicate_snapshots(parse(polls))
    poll_counts = polls.groupBy(col("poll_id").alias("repeated_id")).count()
    duplicate_ids = Batch.of(
        poll_counts.filter("count > 1").drop("count"), "repeated_id"
    ).joinable()
    join_condition = expr("poll_id <=> repeated_id")
    unique, duplicates = (
        parse(polls.join(duplicate_ids, join_condition, how))
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(deduplicate_snapshots(duplicates))


def get_poll_outcomes(parsed: DataFrame) -> DataFrame:
    """Reduce `parse_polls` output to one row per poll, with the requested match as `match_id`."""
    return (
        parsed.filter("position = 1")
        .selectExpr(
            "poll_id",
            "asked_match_id AS match_id",
            "fetched_at",
            "status",
            "reason",
            "outcome",
            "snapshots",
            "calls_left",
        )
        .distinct()
    )
