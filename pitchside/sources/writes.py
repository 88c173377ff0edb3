"""The directory layout and write log of a table.

Every write goes to a new numbered directory and is committed once Spark has created its `_SUCCESS`
marker. A job that fails mid-write therefore changes nothing, and files are never deleted during a
read. A directory is named `<number>-<first>` and supersedes the writes from `first` onward.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from pitchside.core import folders

# Number of same-tier writes compacted into one of the next tier, unless they are already large.
WRITES_PER_FOLD = 8
MAX_COMPACTED_BYTES = 1 << 30
_WRITES_PER_DIRECTORY = 100


class Write(NamedTuple):
    number: int
    first: int
    path: str

    @property
    def is_whole(self) -> bool:
        return self.first == 0

    @property
    def tier(self) -> int:
        """The number of times this write's rows have been compacted."""
        tier = 0
        while WRITES_PER_FOLD ** (tier + 1) <= self.number - self.first:
            tier += 1
        return tier


class WriteLog:
    """A table's writes, grouped into numbered subdirectories so that listing can skip old ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> list[Write]:
        """Return the committed writes that have not been superseded, oldest first."""
        writes, replaced_from = [], inf
        for subdir in self._shelves():
            if int(subdir) * _WRITES_PER_DIRECTORY < replaced_from:
                for write in self._on(subdir):
                    if write.number < replaced_from and self._is_finished(write):
                        writes.append(write)
                        replaced_from = write.first
        return writes[::-1]

    def foldable(self) -> list[Write]:
        """Return the latest writes if they are due for compaction, oldest first.

        Compacting them keeps both the number of active writes and the number of times a row is
        rewritten logarithmic.
        """
        recent_writes = [
            write for write in reversed(self.current()) if not write.is_whole
        ]
        for tier in sorted({write.tier for write in recent_writes}):
            candidates = list(
                takewhile(lambda write: write.tier <= tier, recent_writes)
            )
            if sum(write.tier == tier for write in candidates) >= WRITES_PER_FOLD:
                small_writes = list(takewhile(self._is_small, candidates))
                if len(small_writes) >= WRITES_PER_FOLD:
                    return small_writes[::-1]
        return []

    def next_number(self) -> int:
        numbers_desc = (
            write.number for subdir in self._shelves() for write in self._on(subdir)
        )
        return next(numbers_desc, 0) + 1

    def save(
        self, source: DataFrameWriter | str, replacing_from: int | None = None
    ) -> None:
        """Commit a new write that appends rows or replaces the writes from `replacing_from` onward.

        `source` is either a writer to run or a directory on the same file system to move in.
        """
        number = self.next_number()
        first = number if replacing_from is None else replacing_from
        target_path = (
            f"{self.path}/{number // _WRITES_PER_DIRECTORY:07d}/{number:09d}-{first}"
        )
        if isinstance(source, str):
            self._move(source, target_path)
        else:
            source.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).save(target_path)

    def _move(self, source: str, target_path: str) -> None:
        """Move a directory, then create its marker, as rename is not atomic on all file systems."""
        file_system, marker = folders.locate(self.spark, f"{target_path}/_SUCCESS")
        file_system.mkdirs(marker.getParent().getParent())
        if not file_system.rename(
            folders.locate(self.spark, source)[1], marker.getParent()
        ):
            raise OSError(f"Could not move {source} to {target_path}.")
        file_system.create(marker).close()

    def _shelves(self) -> list[str]:
        return [
            name
            for name in folders.children(self.spark, self.path)[::-1]
            if name.isdigit()
        ]

    def _on(self, subdir: str) -> Iterator[Write]:
        for name in reversed(folders.children(self.spark, f"{self.path}/{subdir}")):
            number, _, first = name.partition("-")
            if number.isdigit() and first.isdigit():
                yield Write(int(number), int(first), f"{self.path}/{subdir}/{name}")

    def _is_finished(self, write: Write) -> bool:
        return folders.exists(self.spark, f"{write.path}/_SUCCESS")

    def _is_small(self, write: Write) -> bool:
        return folders.size(self.spark, write.path) < MAX_COMPACTED_BYTES
