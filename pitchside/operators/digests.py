"""Reconcile an archive with the landed polls using a hash tree.

Each leaf is the digest of one document. Leaf digests are summed per match and day, and match
digests are summed per day. Sums support map-side aggregation and are independent of row order and
file layout. Unlike XOR, they also detect duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from pitchside.functions.times import utc_date
from pitchside.operators.archiving import archive_records, serialize_documents

_SIDE_FILTERS = {"landed": "NOT is_archived", "archived": "is_archived"}
_SUMMARY_COLUMNS = [
    f"{side}_{metric}" for side in _SIDE_FILTERS for metric in ("count", "digest")
]
_DIFFERS_SQL = (
    "landed_count <> archived_count OR landed_digest <> archived_digest AS differs"
)
_NULL_ERROR_COLUMNS = ("string(NULL) AS path", "string(NULL) AS problem")


def hash_landed_polls(polls: DataFrame) -> DataFrame:
    """Return a narrow row with the `digest` of each poll's expected archive record."""
    expected = archive_records(polls).selectExpr("*", *_NULL_ERROR_COLUMNS)
    return _leaves(expected, is_archived=False).distinct()


def build_leaf_digests(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Hash each archived record into a narrow `digest` row and union with the `landed` leaves.

    The digest covers the record's header and its document exactly as written. For an unreadable
    line or file, `unread` holds the path and the reason instead.
    """
    return _leaves(serialize_documents(records), is_archived=True).union(landed)


def compute_match_digests(leaves: DataFrame) -> DataFrame:
    """Return each side's count and digest per `fetch_date` and match, with a `differs` flag."""
    agg_exprs = [
        expr(sql)
        for side, condition in _SIDE_FILTERS.items()
        for sql in (
            f"count_if({condition}) AS {side}_count",
            f"sum(if({condition}, digest, 0)) AS {side}_digest",
        )
    ]
    return (
        leaves.groupBy("fetch_date", "match_id")
        .agg(*agg_exprs)
        .selectExpr("*", _DIFFERS_SQL)
    )


def compute_day_digests(matches: DataFrame) -> DataFrame:
    """Roll up the output of `compute_match_digests` by `fetch_date`."""
    agg_exprs = (F.sum(name).alias(name) for name in _SUMMARY_COLUMNS)
    return matches.groupBy("fetch_date").agg(*agg_exprs).selectExpr("*", _DIFFERS_SQL)


def find_unmatched_polls(leaves: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ids of polls with unmatched leaves, checking only matches flagged by `differs`."""
    mismatched_keys = matches.filter("differs").selectExpr(
        "fetch_date AS day", "match_id AS id"
    )
    return (
        leaves.join(
            mismatched_keys, expr("fetch_date = day AND match_id <=> id"), "left_semi"
        )
        .groupBy("poll_id", "digest")
        .agg(expr("sum(if(is_archived, 1, -1)) AS excess"))
        .filter("excess <> 0")
        .select("poll_id")
        .distinct()
    )


def findings(leaves: DataFrame) -> DataFrame:
    """Classify each poll's discrepancy, given all leaves of the ids from `find_unmatched_polls`."""
    finding_sql = """CASE WHEN it.is_archived THEN 'unexpected'
                      WHEN copies = 0 THEN 'missing'
                      WHEN copies > 1 THEN 'doubled'
                      ELSE 'altered' END AS finding"""
    return (
        leaves.groupBy("poll_id")
        .agg(
            expr("min(struct(is_archived, fetch_date, match_id)) AS it"),
            expr("count_if(is_archived) AS copies"),
        )
        .selectExpr("poll_id", "it.match_id", "it.fetch_date", finding_sql, "copies")
    )


def _leaves(records: DataFrame, is_archived: bool) -> DataFrame:
    header_sql = (
        "to_json(struct(poll_id, match_id, unix_micros(fetched_at) AS micros, kind))"
    )
    hash_prefix_sql = f"left(sha2(concat_ws('', {header_sql}, document), 256), 16)"
    return records.select(
        "poll_id",
        "match_id",
        lit(is_archived).alias("is_archived"),
        expr(f"CAST(conv({hash_prefix_sql}, 16, 10) AS decimal(28)) AS digest"),
        expr("if(problem IS NULL, NULL, struct(path, problem AS reason)) AS unread"),
        utc_date("fetched_at").alias("fetch_date"),
    )
