"""Archive polls, restore the store from the archive, and replay recorded response files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pitchside.core.scratch import staged, materialize_to_parquet
from pitchside.functions.packing import pack_columns_sql
from pitchside.functions.times import utc_date
from pitchside.jobs.ingest import ingest_prepared, load_snapshots
from pitchside.operators.archiving import (
    archive_records,
    parse_recorded_responses,
    restore_polls,
)
from pitchside.operators.condensing import condensed_polls
from pitchside.operators.polls import (
    deduplicate_snapshots,
    filter_live,
    parse_and_deduplicate,
)
from pitchside.operators.statistics import condense_statistics
from pitchside.schemas import POLL_ORDER, SNAPSHOT_LIST_SCHEMAS, STATISTICS
from pitchside.sources.archive import ARCHIVE_ORDER, PollArchive, read_response_files
from pitchside.sources.landing import spread
from pitchside.sources.store import MatchStore
from pitchside.sources.tables import MIN_ROWS_PER_FILE, Batch, Table


def archive_polls(polls: DataFrame, archive: PollArchive) -> list[dt.date]:
    """Append polls that are not yet archived, and return the distinct fetch dates in `polls`.

    Files are range-partitioned by the archive's sort order, so a match with many polls spans
    several consecutive files.
    """
    key = ["poll_id", "day"]
    dated = polls.withColumn("day", utc_date("fetched_at")).filter("day IS NOT NULL")
    ids = Batch.of(dated.select(key), "poll_id")
    days = [day for (day,) in ids.rows.select("day").distinct().collect()]
    if existing_days := [day for day in days if archive.day(day).writes.current()]:
        ids = Batch.of(
            ids.rows.join(ids.touched(archive.poll_ids(existing_days)), key, "anti"),
            "poll_id",
        )
        dated = ids.touched(dated)
    if ids:
        sort_cols = ["day", *ARCHIVE_ORDER]
        partitioned = dated.repartitionByRange(
            ids.size // MIN_ROWS_PER_FILE + 1, *sort_cols
        )
        archive.append(
            archive_records(partitioned.dropDuplicates(sort_cols)).sortWithinPartitions(
                sort_cols
            )
        )
    return days


def restore_store(
    records: DataFrame, type_sheet: DataFrame, store: MatchStore
) -> DataFrame:
    """Load archive `records` missing from `store`; return restored and total row counts per match.

    Records retain their poll ids, so restoring is safe regardless of file location or previous
    loads. Error records and unusable documents become dead letters, corrupt lines are written to
    `damaged_records_table`, and files that fail to decompress to `unreadable_files_table`.
    """
    error_sql = (
        "struct(path, coalesce(damaged, document, '') AS text, problem AS reason)"
    )
    flagged = records.withColumn(
        "loss", expr(f"if(problem IS NULL, NULL, {error_sql})")
    )
    condensed = condensed_polls(
        spread(restore_polls(flagged, "loss")), type_sheet, "loss"
    )
    with staged(store.spark, condensed) as parsed:
        errors = parsed.filter("loss IS NOT NULL").select("loss.*")
        _note(damaged_records_table(store), errors.filter("reason = 'bad_record'"))
        _note(
            unreadable_files_table(store.spark, store.root),
            errors.filter("reason <> 'bad_record'"),
        )
        added = _ingest_deduplicated(
            parsed.filter("loss IS NULL").drop("loss"), type_sheet, store
        )
    polled_store = store.only_matches(added)
    events = polled_store.located_events()
    rows_by_metric = {
        "stats_rows": polled_store["match_minute_stats"],
        "event_rows": events,
        "link_rows": events.join(polled_store["player_match_event"], "match_event_id"),
    }
    summary = added.join(
        polled_store["football_match"], "match_id", "left_semi"
    ).selectExpr(
        "match_id",
        *(f"{name}_added AS {name}_restored" for name in ("stats", "events", "links")),
    )
    for name, rows in rows_by_metric.items():
        counts = rows.groupBy("match_id").agg(count("*").alias(name))
        summary = summary.join(counts, "match_id", "left")
    return summary.fillna(0)


def _ingest_deduplicated(
    parsed: DataFrame, type_sheet: DataFrame, store: MatchStore
) -> DataFrame:
    """Load staged polls, deduplicating if needed. Only copied archive files cause duplicates."""
    if (
        parsed.filter("position = 1")
        .groupBy("poll_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return ingest_prepared(parsed, type_sheet, store)
    with staged(store.spark, parse_and_deduplicate(parsed, lambda df: df)) as prepared:
        return ingest_prepared(prepared, type_sheet, store)


def damaged_records_table(store: MatchStore) -> Table:
    """Return the table of archive lines that could not be restored."""
    schema = "path string, text string, reason string"
    return Table(store.spark, f"{store.root}/damaged_record", schema)


def unreadable_files_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of files that could not be fully read, with the reason for each."""
    return Table(spark, f"{folder}/unreadable_file", "path string, reason string")


def _note(table: Table, rows: DataFrame) -> None:
    table.insert_absent(rows.select(table.schema.names).distinct(), table.schema.names)


def replay_snapshots(spark: SparkSession, files: str, folder: str) -> DataFrame:
    """Parse snapshots from the response folder `files`; record unreadable files under `folder`."""
    responses = read_response_files(spark, files)
    parsed = materialize_to_parquet(
        parse_recorded_responses(responses, *SNAPSHOT_LIST_SCHEMAS)
    )
    errors_by_path = parsed.filter("problem IS NOT NULL").groupBy("path")
    unreadable = errors_by_path.agg(F.min("problem").alias("reason"))
    unreadable_files_table(spark, folder).insert_absent(unreadable, ["path"])
    return parsed.filter("match_id IS NOT NULL").drop("path", "problem")


def replay_into_store(
    files: str, type_sheet: DataFrame, store: MatchStore
) -> DataFrame:
    """Load live snapshots from the response folder `files`, and return a summary of added rows.

    The load is idempotent, even if the files were moved, copied or regrouped, or their polls were
    already ingested from the landing zone.
    """
    live = filter_live(replay_snapshots(store.spark, files, store.root))
    snapshots = Batch.of(condense_statistics(live, type_sheet), "match_id")
    with staged(
        store.spark, deduplicate_snapshots(_resolve_poll_ids(snapshots, store))
    ) as resolved:
        return load_snapshots(resolved, type_sheet, store)


def _resolve_poll_ids(snapshots: Batch, store: MatchStore) -> DataFrame:
    """Replace a derived `poll_id` with that of a loaded snapshot with the same time and values."""
    join_keys = [
        "match_id",
        "fetched_at",
        "position",
        "half",
        "match_minute",
        "figures",
    ]
    stats = snapshots.touched(store.with_lineage("match_minute_stats"))
    removed = snapshots.touched(store.removed_rows())
    removed_stats = removed.join(
        stats.drop("match_id", *POLL_ORDER), "match_minute_stats_id"
    )
    loaded = (
        stats.union(removed_stats.select(stats.columns))
        .selectExpr("*", pack_columns_sql(STATISTICS))
        .groupBy(join_keys)
        .agg(F.min("poll_id").alias("loaded_id"))
    )
    poll_id = expr("if(poll_id < 0, coalesce(loaded_id, poll_id), poll_id)")
    joined = snapshots.rows.join(loaded, join_keys, "left")
    return joined.withColumn("poll_id", poll_id).drop("loaded_id")
