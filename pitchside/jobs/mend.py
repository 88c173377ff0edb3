"""Repair the problems found by archive verification."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchside.core.scratch import staged
from pitchside.core.session import run_concurrently
from pitchside.functions.times import utc_date
from pitchside.jobs.verify import FINDING_SCHEMA, ArchiveCheck
from pitchside.operators.archiving import archive_records, serialize_documents
from pitchside.operators.digests import hash_landed_polls
from pitchside.sources.archive import ARCHIVE_ORDER, PollArchive, extract_date_from_path
from pitchside.sources.tables import Batch, Table

_RECORD_COLUMNS = [*ARCHIVE_ORDER, "kind", "document"]


class ArchiveRepairer:
    """Verifies an archive against the landed polls and rewrites each damaged day partition.

    Missing, duplicated or altered documents are rebuilt from their polls. All other documents are
    preserved, including unexpected ones, since the archive may hold the only copy. Unreadable
    files and lines are excluded from later reads but remain on disk. Files that were not written
    by the archive are left untouched.

    `mended` logs every finding selected for repair, and `replaced` logs every unreadable file.
    Inspect those files if their polls may no longer be in the landing zone.
    """

    def __init__(self, archive: PollArchive, folder: str):
        self.spark = archive.spark
        self.archive = archive
        self.check = ArchiveCheck(self.spark, folder)
        self.mended = Table(self.spark, f"{folder}/mended_finding", FINDING_SCHEMA)
        self.replaced = Table(
            self.spark, f"{folder}/replaced_file", "path string, reason string"
        )

    def run(self, polls: DataFrame) -> DataFrame:
        """Repair the archive and return the findings that remain.

        Each day is rewritten atomically, and rerunning completes an interrupted run. No other job
        may write to the archive concurrently.
        """
        with staged(self.spark, hash_landed_polls(polls)) as landed_hashes:
            return self._run(polls, landed_hashes)

    def _run(self, polls: DataFrame, landed_hashes: DataFrame) -> DataFrame:
        findings = self.check.against(self.archive.path, landed_hashes)
        to_repair = Batch.of(findings.filter("finding <> 'unexpected'"), "poll_id")
        unreadable = (
            self.check.unreadable.read()
            .withColumn("fetch_date", extract_date_from_path("path"))
            .dropna()
        )
        damaged_dates = to_repair.rows.select("fetch_date").union(
            unreadable.select("fetch_date")
        )
        days = [day for (day,) in damaged_dates.distinct().collect()]
        if not days:
            return findings

        # Log the findings first, since they cannot be detected once a day is repaired.
        self.mended.insert_absent(to_repair, ["poll_id", "finding"])
        self.replaced.insert_absent(unreadable, ["path", "reason"])
        rebuilt = archive_records(to_repair.touched(polls).dropDuplicates(["poll_id"]))
        with staged(
            self.spark, rebuilt.withColumn("day", utc_date("fetched_at")), "day"
        ) as rebuilt:
            run_concurrently(
                self.spark,
                *(partial(self._mend, day, to_repair, rebuilt) for day in days),
            )
        return self.check.against(self.archive.path, landed_hashes)

    def _mend(self, day: dt.date, to_repair: Batch, rebuilt: DataFrame) -> None:
        retained = to_repair.untouched(
            self.archive.read(day, day).filter("problem IS NULL")
        )
        replacements = rebuilt.filter(col("day") == day).select(_RECORD_COLUMNS)
        self.archive.day(day).rewrite(
            serialize_documents(retained).select(_RECORD_COLUMNS).union(replacements)
        )
