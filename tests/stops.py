"""Fault injection that simulates a job crashing just before a table write."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pytest

from pitchside.sources.tables import WriteLog


def run_with_write_failures(
    job: Callable[[], Any], on_failure: Callable[[], None] = lambda: None
) -> int:
    """Retry `job` until it succeeds, failing its first write to each table. Return the failure count."""
    original_save = WriteLog.save
    failed_paths = set()
    failure_count = 0

    def fail_once(write_log: WriteLog, *args: Any, **kwargs: Any) -> None:
        if write_log.path not in failed_paths:
            failed_paths.add(write_log.path)
            raise OSError("stopped on purpose")
        original_save(write_log, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(WriteLog, "save", fail_once)
        while True:
            try:
                job()
                return failure_count
            except Exception as error:
                if "stopped on purpose" not in str(error):
                    raise
            failure_count += 1
            on_failure()
