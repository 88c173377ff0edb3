"""Convert polls to and from archive records."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, from_json, when

from pitchside.core.ordering import add_row_numbers
from pitchside.core.scratch import checkpointed
from pitchside.core.session import register_module_by_value
from pitchside.functions.json_text import (
    iter_elements,
    parse_members,
    build_json_object,
    to_single_line,
    plain_object_end,
)
from pitchside.functions.strict_json import evaluate_once
from pitchside.functions.times import epoch_seconds, utc_date
from pitchside.operators.polls import parse_envelope, build_snapshot_schema, unnest_data

register_module_by_value(__name__)

# Top-level keys that describe the account rather than the match.
_STRIPPED_KEYS = ("subscription", "timezone")
_TIMESTAMP_KEY = "request_timestamp"
_DATA_PREFIX = '{"data":'
_IDS_PER_MILLISECOND = 1 << 20


def _payload_sql(body: str, timestamp: str) -> str:
    def add_timestamp(value: str) -> str:
        if not value.startswith("{"):
            return value
        return build_json_object(
            [
                *(pair for pair in parse_members(value) if pair[0] != _TIMESTAMP_KEY),
                (_TIMESTAMP_KEY, timestamp),
            ]
        )

    def add_snapshot_timestamps(value: str) -> str:
        return (
            f"[{','.join(map(add_timestamp, iter_elements(value)))}]"
            if value[0] == "["
            else add_timestamp(value)
        )

    text, output_members, start = to_single_line(body), [], len(_DATA_PREFIX)
    # Fast path: if a leading snapshot only needs its timestamp, scan it once without parsing it.
    if text.startswith(_DATA_PREFIX + '{"') and _TIMESTAMP_KEY not in text:
        if end := plain_object_end(text, start):
            output_members = [
                ("data", f'{text[start : end - 1]},"{_TIMESTAMP_KEY}":{timestamp}}}')
            ]
            text = "{" + text[end:]
    retained_members = [
        pair for pair in parse_members(text) if pair[0] not in _STRIPPED_KEYS
    ]
    output_members += [
        (key, add_snapshot_timestamps(value) if key == "data" else value)
        for key, value in retained_members
    ]
    return build_json_object(output_members)


def as_json_string(expr: str) -> str:
    """Build SQL that JSON-encodes a string expression, mapping SQL NULL to JSON null."""
    return f"coalesce(to_json(CAST({expr} AS variant)), 'null')"


def archive_records(polls: DataFrame) -> DataFrame:
    """Replace each poll's response columns with its `kind` and the JSON `document` to archive.

    A payload is a body that routing accepts. Its account keys are stripped and the request
    timestamp is added to each snapshot. It is edited as text because Spark's JSON functions would
    round long numbers. Failed polls become error records; other bodies are stored as JSON strings.
    """

    @arrow_udf("string")
    def rewrite_payloads(bodies, timestamps):
        pairs = zip(bodies.to_pylist(), timestamps.to_pylist())
        return pa.array(
            [body and _payload_sql(body, timestamp) for body, timestamp in pairs],
            pa.string(),
        )

    kind = (
        when(col("status") != 200, "error")
        .when(parse_envelope()["data"].isNotNull(), "payload")
        .otherwise("unusable")
    )
    payload = rewrite_payloads(
        F.expr("if(kind = 'payload', body, NULL)"), F.expr("string(stamp)")
    )
    document_sql = f"""
        CASE kind
        WHEN 'error' THEN to_json(
            struct(true AS error, status, reason, stamp AS timestamp),
            map('ignoreNullFields', 'false'))
        WHEN 'payload' THEN payload
        ELSE {as_json_string("body")} END"""
    passthrough_cols = [
        name for name in polls.columns if name not in ("status", "reason", "body")
    ]
    return (
        polls.withColumn("kind", evaluate_once(kind))
        .withColumn("stamp", epoch_seconds("fetched_at"))
        .withColumn("payload", payload)
        .selectExpr(*passthrough_cols, "kind", f"{document_sql} AS document")
    )


def serialize_documents(records: DataFrame) -> DataFrame:
    """Serialize each `document` read from the archive back to its stored JSON text."""
    document_sql = f"if(kind = 'unusable', {as_json_string('document')}, document)"
    return records.withColumn("document", F.expr(document_sql))


def restore_polls(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert archive records to the landed poll schema that all poll jobs expect."""
    error_sql = "from_json(document, 'status int, reason string')"
    return records.selectExpr(
        "poll_id",
        "match_id",
        "fetched_at",
        f"if(kind = 'error', {error_sql}.status, 200) AS status",
        f"if(kind = 'error', {error_sql}.reason, 'OK') AS reason",
        "if(kind = 'error', NULL, document) AS body",
        *passthrough_cols,
    )


def build_archive_index(records: DataFrame) -> DataFrame:
    """List each archived poll's date, sequence number within its match, kind and top-level keys."""
    keys_sql = "array_join(sort_array(json_object_keys(document)), ',')"
    metadata_exprs = ["kind", f"if(kind = 'unusable', NULL, {keys_sql}) AS top_keys"]
    valid_records = records.filter("problem IS NULL")
    entries = checkpointed(
        valid_records.selectExpr("poll_id", "match_id", "fetched_at", *metadata_exprs)
    )
    return add_row_numbers(
        entries, ["match_id"], ["fetched_at", "poll_id"], "poll_number"
    ).select(
        "poll_id",
        "match_id",
        utc_date("fetched_at").alias("fetch_date"),
        "poll_number",
        "kind",
        epoch_seconds("fetched_at").cast("double").alias("request_timestamp"),
        "top_keys",
    )


def summarize_recordings(records: DataFrame) -> DataFrame:
    """Return document counts by kind, snapshot count and time range per day and requested match."""
    data = evaluate_once(parse_envelope()["data"])
    return (
        records.filter("problem IS NULL")
        .withColumn("body", F.expr("if(kind = 'payload', document, NULL)"))
        .select("match_id", "fetched_at", "kind", data.alias("data"))
        .groupBy(
            utc_date("fetched_at").alias("fetch_date"),
            F.expr("coalesce(concat('match_', match_id), 'search') AS recording"),
        )
        .agg(
            F.expr("count_if(kind = 'payload') AS payloads"),
            F.expr("count_if(kind = 'error') AS errors"),
            F.expr("count_if(kind = 'unusable') AS unusable"),
            F.expr("coalesce(sum(array_size(array_compact(data.id))), 0) AS snapshots"),
            F.expr("min(unix_seconds(fetched_at)) AS first_second"),
            F.expr("max(unix_seconds(fetched_at)) AS last_second"),
        )
    )


def parse_recorded_responses(responses: DataFrame, *array_fields: str) -> DataFrame:
    """Explode each response's `data` into one row per object, or a `problem` row if it has none.

    A response without a `poll_id` gets a negative id derived from its timestamp and content hash.
    The id is independent of the file path, and ids from the same period fall in a narrow range.
    """
    fields_ddl = (
        f"{build_snapshot_schema(*array_fields)}, request_timestamp decimal(19,6)"
    )
    # With an array schema, `from_json` wraps a single object in an array.
    data = from_json("data", f"array<struct<{fields_ddl}>>")
    time_offset_sql = f"try_multiply(unix_millis(fetched_at), {_IDS_PER_MILLISECOND})"
    synthetic_id_sql = f"-1 - coalesce({time_offset_sql}, 0) - pmod(xxhash64(to_json(data)), {_IDS_PER_MILLISECOND})"
    parsed = (
        responses.withColumn("data", evaluate_once(data))
        .withColumn(
            "fetched_at", F.expr("timestamp_seconds(array_min(data.request_timestamp))")
        )
        .selectExpr(
            "path",
            "coalesce(problem, if(data IS NULL, 'no_data', NULL)) AS problem",
            f"coalesce(poll_id, {synthetic_id_sql}) AS poll_id",
            "fetched_at",
            "data",
        )
    )
    return unnest_data(parsed, *array_fields)


def summarize_replay(snapshots: DataFrame) -> DataFrame:
    """Return snapshot, statistic and event counts and the time range covered for each match."""
    is_live = "state = 'live'"
    # Prepend a null so each snapshot is counted once, at index 0, with its event ids on later rows.
    exploded = snapshots.selectExpr(
        "match_id",
        "unix_seconds(fetched_at) AS second",
        f"if({is_live}, match_minute, NULL) AS live_minute",
        f"if({is_live}, array_size(statistics), NULL) AS entries",
        f"""posexplode(array_prepend(coalesce(if({is_live}, events.id, NULL), array()), bigint(NULL)))
            AS (index, event_id)""",
    )
    return exploded.groupBy("match_id").agg(
        F.expr("count_if(index = 0) AS snapshots"),
        F.expr("count_if(index = 0 AND live_minute IS NOT NULL) AS live_snapshots"),
        F.expr("coalesce(sum(if(index = 0, entries, NULL)), 0) AS statistic_entries"),
        F.expr("count(DISTINCT event_id) AS event_ids"),
        F.expr("max(live_minute) AS last_minute"),
        F.expr("min(second) AS first_second"),
        F.expr("max(second) AS last_second"),
    )
