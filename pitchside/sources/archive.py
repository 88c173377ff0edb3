"""I/O for archived responses: this library's JSON archive and folders of response files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
)

from pitchside.core import folders
from pitchside.core.scratch import staged, temporary
from pitchside.core.session import run_concurrently
from pitchside.functions.strict_json import evaluate_once
from pitchside.sources.files import find_corrupt_files, read_json_values
from pitchside.sources.skipping import bloom_filter_options
from pitchside.sources.tables import empty_dataframe
from pitchside.sources.writes import Write, WriteLog

ARCHIVE_ORDER = ["match_id", "fetched_at", "poll_id"]
RECORDS_PER_MERGED_FILE = 20_000
_DAY_PARTITION_PREFIX = "fetch_date="

# Declaring `document` as a string makes Spark read it back as JSON text.
_HEADER_SCHEMA = "poll_id bigint, match_id bigint, fetched_at timestamp, kind string"
_RECORD_SCHEMA = f"{_HEADER_SCHEMA}, document string, damaged string"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class ArchiveDay:
    """One UTC day partition of the archive: one JSON line per poll, in poll order per match.

    Each partition has its own write log, so appends and reads never touch other partitions.
    Each write includes a Parquet index, `_ids`, which lists the archived poll IDs without
    decompressing the documents. The index is derived from the documents and rebuilt if missing.
    """

    def __init__(self, spark: SparkSession, path: str, compression: str = "gzip"):
        self.spark = spark
        self.writes = WriteLog(spark, path)
        self.compression = compression

    def poll_ids(self) -> DataFrame:
        return self._ids(self.writes.current())

    def append(self, records: DataFrame) -> None:
        """Append pre-sorted records, preserving their order, and compact small writes."""
        self._save(_to_json_lines(records))
        self._fold()

    def adopt(self, folder: str) -> None:
        """Like `append`, but move a `folder` of newly written files into this partition."""
        # Newly written lines are well-formed and start with the poll ID, so parse only that field.
        id_struct_sql = (
            "from_json(concat(substring_index(value, ',', 1), '}'), 'poll_id bigint')"
        )
        _save_ids(
            self.spark.read.text(folder).selectExpr(
                f"{id_struct_sql}.poll_id AS poll_id"
            ),
            folder,
        )
        self.writes.save(folder)
        self._index(self.writes.current()[-1])
        self._fold()

    def rewrite(self, records: DataFrame) -> None:
        """Overwrite the partition with `records`. Its earlier files are no longer read."""
        with staged(self.spark, records) as records:
            num_files = records.count() // RECORDS_PER_MERGED_FILE + 1
            repartitioned = records.repartitionByRange(num_files, *ARCHIVE_ORDER)
            self._save(
                _to_json_lines(repartitioned.sortWithinPartitions(ARCHIVE_ORDER)),
                replacing_from=0,
            )

    def close(self) -> None:
        """Fully compact a completed day, once. Later writes go through regular compaction."""
        writes = self.writes.current()
        if writes and not writes[0].is_whole:
            self._merge([writes[0]._replace(first=0), *writes[1:]])

    def _fold(self) -> None:
        while self._merge(self.writes.foldable()):
            pass

    def _merge(self, writes: Sequence[Write]) -> bool:
        """Compact the latest `writes` into one, keeping all lines. Return whether any were merged.

        A write with a corrupt file is left untouched so that checks and restores keep reporting it.
        """
        if len(writes) > 1 and not self._are_intact(*writes):
            writes = list(takewhile(self._are_intact, writes[::-1]))[::-1]
        if len(writes) < 2:
            return False
        lines = self.spark.read.text([write.path for write in writes])
        lines_with_header = lines.select(
            "value", evaluate_once(from_json("value", _HEADER_SCHEMA)).alias("header")
        )
        sort_columns = [f"header.{name}" for name in ARCHIVE_ORDER]
        num_files = self._ids(writes).count() // RECORDS_PER_MERGED_FILE + 1
        sorted_lines = lines_with_header.repartitionByRange(
            num_files, *sort_columns
        ).sortWithinPartitions(sort_columns)
        self._save(sorted_lines.select("value"), replacing_from=writes[0].first)
        return True

    def _are_intact(self, *writes: Write) -> bool:
        return (
            find_corrupt_files(self.spark, *(write.path for write in writes)).count()
            == 0
        )

    def _save(self, lines: DataFrame, replacing_from: int | None = None) -> None:
        writer = lines.write.format("text").option("compression", self.compression)
        self.writes.save(writer, replacing_from)
        self._index(self.writes.current()[-1])

    def _index(self, write: Write) -> str:
        index_path = f"{write.path}/_ids"
        if not folders.exists(self.spark, f"{index_path}/_SUCCESS"):
            _save_ids(
                self.spark.read.schema("poll_id bigint").json(write.path), write.path
            )
        return f"{index_path}/part-*"

    def _ids(self, writes: Sequence[Write]) -> DataFrame:
        if not writes:
            return empty_dataframe(self.spark, "poll_id bigint")
        return self.spark.read.schema("poll_id bigint").parquet(
            *map(self._index, writes)
        )


class PollArchive:
    """A date-partitioned archive of polls, with one `ArchiveDay` per partition."""

    def __init__(self, spark: SparkSession, path: str, compression: str = "gzip"):
        self.spark = spark
        self.path = path
        self.compression = compression

    def days(self) -> list[dt.date]:
        partition_names = (
            name
            for name in folders.children(self.spark, self.path)
            if _is_day_partition(name)
        )
        return [
            dt.date.fromisoformat(name.removeprefix(_DAY_PARTITION_PREFIX))
            for name in partition_names
        ]

    def day(self, day: dt.date) -> ArchiveDay:
        return ArchiveDay(
            self.spark, f"{self.path}/{_DAY_PARTITION_PREFIX}{day}", self.compression
        )

    def poll_ids(self, days: Sequence[dt.date]) -> DataFrame:
        """Return the `poll_id` and `day` of every record in `days`, which must not be empty."""
        daily_ids = (
            self.day(day).poll_ids().selectExpr("*", f"DATE '{day}' AS day")
            for day in days
        )
        return reduce(DataFrame.union, daily_ids)

    def append(self, records: DataFrame) -> None:
        """Append records pre-sorted by `day` and then `ARCHIVE_ORDER`, in a single job.

        Files are staged in a folder that readers ignore, then committed as one write per day.
        """
        with temporary(self.spark, self.path) as staging_path:
            writer = _to_json_lines(records, "day").write.partitionBy("day")
            writer.text(staging_path, compression=self.compression)
            partition_names = (
                name
                for name in folders.children(self.spark, staging_path)
                if "=" in name
            )
            partitions = {
                name: self.day(dt.date.fromisoformat(name.partition("=")[2]))
                for name in partition_names
            }
            commit_tasks = (
                partial(partition.adopt, f"{staging_path}/{name}")
                for name, partition in partitions.items()
            )
            run_concurrently(self.spark, *commit_tasks)

    def read(
        self, first_day: dt.date = dt.date.min, last_day: dt.date = dt.date.max
    ) -> DataFrame:
        """Read an inclusive date range with `read_archive_files`, pruning all other partitions."""
        partitions = (
            self.day(day) for day in self.days() if first_day <= day <= last_day
        )
        paths = (
            write.path
            for partition in partitions
            for write in partition.writes.current()
        )
        return read_archive_files(self.spark, *paths)


def list_current_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the data paths in an archive folder, excluding writes superseded by compaction."""
    names = [name for name in folders.children(spark, folder) if name[0] not in "_."]
    if writes := WriteLog(spark, folder).current():
        untracked_paths = [f"{folder}/{name}" for name in names if not name.isdigit()]
        return [*(write.path for write in writes), *untracked_paths]
    if not any(map(_is_day_partition, names)):
        return [folder]
    partition_paths = [
        list_current_paths(spark, f"{folder}/{name}")
        for name in names
        if _is_day_partition(name)
    ]
    return sum(
        partition_paths,
        [f"{folder}/{name}" for name in names if not _is_day_partition(name)],
    )


def read_archive_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read archive records from `paths`, adding each record's source file `path`.

    `problem` is null for valid records. A malformed line is flagged as 'bad_record', with its text
    in `damaged`. A file that cannot be decompressed is skipped and yields one row with the reason.
    """
    if not paths:
        return empty_dataframe(spark, f"{_RECORD_SCHEMA}, path string, problem string")
    is_valid_sql = "damaged IS NULL AND poll_id IS NOT NULL AND fetched_at IS NOT NULL"
    records = (
        spark.read.schema(_RECORD_SCHEMA)
        .json(
            list(paths), columnNameOfCorruptRecord="damaged", recursiveFileLookup=True
        )
        .selectExpr("*", "_metadata.file_path AS path")
        .selectExpr("*", f"if({is_valid_sql}, NULL, 'bad_record') AS problem")
    )
    # Safe to collect: the result is bounded by the file listing the driver has just made.
    corrupt_files = find_corrupt_files(spark, *paths).toArrow()
    if not corrupt_files:
        return records
    readable_records = records.filter(
        ~col("path").isin(corrupt_files["path"].to_pylist())
    )
    return readable_records.unionByName(
        spark.createDataFrame(corrupt_files), allowMissingColumns=True
    )


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read responses from `folder` as file `path`, `data` text and optional `poll_id`.

    A file may contain responses or arrays of responses, with any indentation. Content that is not
    a response yields a row with `problem` set.
    """
    response = from_json("text", "poll_id bigint, data string")
    parsed = read_json_values(spark, folder).select(
        "*", evaluate_once(response).alias("response")
    )
    return parsed.select("path", "response.*", "problem")


def extract_date_from_path(path: str) -> Column:
    """Extract the partition date from the `path` column; null for files outside archive writes."""
    day = regexp_extract(
        path, rf"/{_DAY_PARTITION_PREFIX}([^/]+)/\d+/\d+-\d+/[^/]+$", 1
    )
    return day.try_cast("date")


def _to_json_lines(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    header = to_json(
        struct("poll_id", "match_id", "fetched_at", "kind"),
        {"timestampFormat": _TIME_FORMAT, "timeZone": "UTC"},
    )
    json_prefix = regexp_replace(header, r"\}$", ',"document":')
    return records.select(
        concat(json_prefix, "document", lit("}")).alias("value"), *passthrough_columns
    )


def _save_ids(poll_ids: DataFrame, folder: str) -> None:
    poll_ids.write.options(**bloom_filter_options("poll_id")).parquet(
        f"{folder}/_ids", mode="append"
    )


def _is_day_partition(name: str) -> bool:
    return name.startswith(_DAY_PARTITION_PREFIX)
