"""Partition the store's facts by match day, bucket them by match, and keep them in sync."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pitchside.core.ordering import nulls_last
from pitchside.core.session import run_concurrently
from pitchside.schemas import STATISTICS, STORE_TABLES
from pitchside.sources.facts import (
    DAY_NUMBER_SQL,
    FACT_ORDER,
    MatchFacts,
    get_bucket_count,
    get_match_days,
    pack_fact_rows,
)
from pitchside.sources.store import Store
from pitchside.sources.tables import Batch

MIN_BUCKETS = 4
ROWS_PER_FILE = 4_000_000
# A match minute with more stats rows than this is treated as skewed.
MAX_ROWS_PER_MINUTE = 8
# A day partition with small files from more writes than this is eligible for compaction.
MAX_SMALL_WRITES = 4


def organize_facts(store: Store, folder: str, buckets: int | None = None) -> MatchFacts:
    """Append the stats rows, events and links of `store` missing from the facts under `folder`.

    After a load, pass a view of only the loaded matches. Writes are append-only, so rerunning
    completes an interrupted run. Use `refresh_facts` to propagate updates and deletes.
    `buckets` is fixed by the first run. By default, a bucket of an average day fills one file.
    """
    buckets = (
        get_bucket_count(store, folder) or buckets or _estimate_bucket_count(store)
    )
    facts = MatchFacts(store, folder, buckets)
    _write_facts(store, facts)
    return facts


def refresh_facts(store: Store, folder: str) -> list[dt.date | None]:
    """Rewrite the day partitions whose facts differ from `store`, and return their dates.

    Run this on the whole store after compacting, settling or retiring. Both sides are scanned once
    for a checksum per match, so only stale partitions are shuffled and written. All partitions are
    replaced in one atomic commit, so an interrupted run changes nothing. None represents the
    partition of undated matches.
    """
    facts = MatchFacts(store, folder)
    days = dict(
        find_stale_days(store, facts).selectExpr(DAY_NUMBER_SQL, "match_day").collect()
    )
    if days:
        matches = get_match_days(store).filter(expr(DAY_NUMBER_SQL).isin(*days))
        with facts.replacing(list(days)) as staging:
            _write_facts(store, staging, anew=matches)
    return [days[day_number] for day_number in sorted(days)]


def compact_facts(
    store: Store,
    folder: str,
    before: dt.date = dt.date.max,
    most_writes: int = MAX_SMALL_WRITES,
) -> list[dt.date | None]:
    """Compact day partitions with more than `most_writes` small writes, and return their dates.

    Only days earlier than `before` and the partition of undated matches (None) are compacted. The
    data is unchanged, but minutes that became skewed over several writes are now flagged.
    All partitions are replaced in one atomic commit, so an interrupted run changes nothing.
    """
    facts = MatchFacts(store, folder)
    is_eligible = col("match_day").isNull() | (col("match_day") < before)
    fragmented = facts.small_writes().filter(
        is_eligible & (col("writes") > most_writes)
    )
    days = dict(fragmented.selectExpr(DAY_NUMBER_SQL, "match_day").collect())

    def copy_to(staging: MatchFacts, name: str) -> None:
        _append_facts(
            staging, name, facts.placed(name).filter(expr(DAY_NUMBER_SQL).isin(*days))
        )

    if days:
        with facts.replacing(list(days)) as staging:
            run_concurrently(
                store.spark, *(partial(copy_to, staging, name) for name in FACT_ORDER)
            )
    return [days[day_number] for day_number in sorted(days)]


def find_stale_days(store: Store, facts: MatchFacts) -> DataFrame:
    """Return each `match_day` where `facts` has missing, extra or changed rows versus `store`."""
    days, digests = get_match_days(store), []
    for name, rows in _build_fact_tables(store).items():
        store_digests = _digests(name, rows, "match_id").join(days, "match_id", "left")
        fact_digests = _digests(name, facts.placed(name), "match_id", "match_day")
        digests += [store_digests, fact_digests.withColumn("digest", -col("digest"))]
    differences = (
        reduce(DataFrame.unionByName, digests).groupBy("match_day").agg(F.sum("digest"))
    )
    return (
        differences.toDF("match_day", "balance")
        .filter("balance <> 0")
        .select("match_day")
    )


def compute_fact_totals(facts: MatchFacts) -> DataFrame:
    """Return each started match's day, row count per table and sum of all statistics."""
    total = " + ".join(f"coalesce({name}, 0)" for name in STATISTICS)
    exprs_by_table = {
        "match_minute_stats": ["1", "0", "0", total],
        "match_event": ["0", "1", "0", "0"],
        "player_match_event": ["0", "0", "1", "0"],
    }
    keys = ["match_id", "match_day"]
    sum_cols = ["stats_rows", "event_rows", "link_rows", "statistic_total"]
    stats, events, links = (
        facts.placed(name).selectExpr(*keys, *exprs).toDF(*keys, *sum_cols)
        for name, exprs in exprs_by_table.items()
    )
    return (
        stats.union(events)
        .union(links)
        .groupBy(keys)
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
    )


def _build_fact_tables(store: Store) -> dict[str, DataFrame]:
    """Return a DataFrame for each fact table, including its `match_id` column."""
    events = store.located_events()
    matches = events.select("match_event_id", "match_id")
    return {
        "match_minute_stats": store.with_lineage("match_minute_stats"),
        "match_event": events,
        "player_match_event": store["player_match_event"].join(
            matches, "match_event_id", "left"
        ),
    }


def _write_facts(
    store: Store, facts: MatchFacts, anew: DataFrame | None = None
) -> None:
    """Append the rows of `store` that are missing from `facts`.

    If `anew` (a subset of `get_match_days`) is given, write all rows of those matches instead.
    """
    days = Batch.of(
        get_match_days(store) if anew is None else anew, "match_id"
    ).joinable()

    def write_table(name: str, rows: DataFrame) -> None:
        rows = pack_fact_rows(rows).join(
            days, "match_id", "left" if anew is None else "inner"
        )
        _append_facts(facts, name, facts.absent(name, rows) if anew is None else rows)

    run_concurrently(
        store.spark,
        *(partial(write_table, *table) for table in _build_fact_tables(store).items()),
    )


def _append_facts(facts: MatchFacts, name: str, rows: DataFrame) -> None:
    facts.append(
        name, _flag_surplus_rows(rows) if name == "match_minute_stats" else rows
    )


def _digests(name: str, rows: DataFrame, *keys: str) -> DataFrame:
    """Sum the row hashes of a fact table, grouped by `keys`."""
    spec = STORE_TABLES[name]
    # xxhash64 skips nulls, so include null flags to detect a value that shifted to another column.
    hash_inputs = ", ".join(
        f"{column} IS NULL, CAST({column} AS {data_type})"
        for column, data_type in {
            **spec.columns,
            **spec.lineage,
            "match_id": "bigint",
        }.items()
    )
    digest = expr(f"CAST(xxhash64('{name}', {hash_inputs}) AS decimal(20)) AS digest")
    return (
        rows.select(*keys, digest).groupBy(*keys).agg(F.sum("digest").alias("digest"))
    )


def _estimate_bucket_count(store: Store) -> int:
    num_days = get_match_days(store).select("match_day").distinct().count()
    return max(
        MIN_BUCKETS,
        store["match_minute_stats"].count() // (ROWS_PER_FILE * max(num_days, 1)),
    )


def _flag_surplus_rows(stats: DataFrame) -> DataFrame:
    """Flag all rows of a skewed minute as `surplus`, except the one a timeline would select."""
    stats = stats.withColumn("minute", expr("coalesce(match_minute, 65536)"))
    sort_key = ", ".join([*nulls_last("half"), "match_minute_stats_id"])
    skewed = (
        stats.groupBy("match_id", "minute")
        .agg(expr("count(*) AS rows"), expr(f"min(struct({sort_key})) AS first"))
        .filter(col("rows") > MAX_ROWS_PER_MINUTE)
    )
    is_surplus = expr(
        "coalesce(match_minute_stats_id <> first.match_minute_stats_id, false)"
    )
    joined = stats.join(
        Batch.of(skewed, "match_id").joinable(), ["match_id", "minute"], "left"
    )
    return joined.withColumn("surplus", is_surplus).drop("minute", "rows", "first")
