"""Verify an archive against the landed polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchside.core.scratch import staged
from pitchside.jobs.archive import unreadable_files_table
from pitchside.operators import digests
from pitchside.sources.archive import list_current_paths, read_archive_files
from pitchside.sources.tables import Batch, Table

FINDING_SCHEMA = (
    "poll_id bigint, match_id bigint, fetch_date date, finding string, copies bigint"
)
_METRICS_SCHEMA = (
    "landed_count bigint, landed_digest decimal(38), "
    "archived_count bigint, archived_digest decimal(38), differs boolean"
)


class ArchiveCheck:
    """Verifies an archive and stores the latest results under `output_dir`.

    `days` and `matches` hold the landed and archived counts and digests, and flag mismatches.
    `findings` lists each missing, duplicated, altered or unexpected document. `unreadable` lists
    files that fail to decompress or contain malformed lines; their polls are reported as missing.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.days = Table(
            spark, f"{output_dir}/day_digest", f"fetch_date date, {_METRICS_SCHEMA}"
        )
        self.matches = Table(
            spark,
            f"{output_dir}/match_digest",
            f"fetch_date date, match_id bigint, {_METRICS_SCHEMA}",
        )
        self.findings = Table(spark, f"{output_dir}/archive_finding", FINDING_SCHEMA)
        self.unreadable = unreadable_files_table(spark, output_dir)

    def run(self, archive_dir: str, polls: DataFrame) -> DataFrame:
        """Verify the files in `archive_dir` and return the findings. Inputs are not modified."""
        return self.against(archive_dir, digests.hash_landed_polls(polls))

    def against(self, archive_dir: str, landed_hashes: DataFrame) -> DataFrame:
        """Like `run`, but take the output of `hash_landed_polls` so several checks can reuse it."""
        records = read_archive_files(
            self.spark, *list_current_paths(self.spark, archive_dir)
        )
        with staged(
            self.spark, digests.build_leaf_digests(landed_hashes, records), "fetch_date"
        ) as leaf_digests:
            self.unreadable.rewrite(leaf_digests.select("unread.*").dropna().distinct())
            self._compare(leaf_digests.filter("unread IS NULL"))
        return self.findings.read()

    def _compare(self, leaf_digests: DataFrame) -> None:
        self.matches.rewrite(digests.compute_match_digests(leaf_digests))
        self.days.rewrite(digests.compute_day_digests(self.matches.read()))
        mismatched_dates = [
            row.fetch_date for row in self.days.read().filter("differs").collect()
        ]
        candidates = leaf_digests.filter(col("fetch_date").isin(mismatched_dates))
        unmatched_polls = digests.find_unmatched_polls(candidates, self.matches.read())
        self.findings.rewrite(
            digests.findings(Batch.of(unmatched_polls, "poll_id").touched(leaf_digests))
        )
