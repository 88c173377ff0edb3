import datetime as dt
import gzip
import json
import random
from pathlib import Path
from unittest.mock import Mock

import pytest

from pitchside.core import folders
from pitchside.jobs.archive import archive_polls
from pitchside.operators.archiving import (
    _payload_sql,
    archive_records,
    summarize_recordings,
)
from pitchside.sources.archive import ArchiveDay, PollArchive
from pitchside.streaming.recorder import LiveRecorder
from tests.builders import after_kick_off, make_poll, make_snapshot
from tests.compare import rows
from tests.test_json_text import make_random_json

DAY = dt.date(2025, 6, 7)
NEXT_DAY = dt.date(2025, 6, 8)


def read_poll_ids_by_file(day):
    files = [
        file
        for write in day.writes.current()
        for file in Path(write.path).glob("part-*")
    ]
    return [[json.loads(line)["poll_id"] for line in gzip.open(file)] for file in files]


def test_past_day_compaction_recovers_from_failures_and_accepts_late_polls(
    spark, landing, tmp_path, monkeypatch
):
    archive = PollArchive(spark, str(tmp_path / "archive"))
    original_save = ArchiveDay._save

    def record(*polls):
        landing.land(polls)
        LiveRecorder(archive).catch_up(landing.polls())

    def fail_during_compaction(day, lines, replacing_from=None):
        original_save(day, lines, replacing_from)
        if replacing_from is not None:
            Path(day.writes.current()[-1].path, "_SUCCESS").unlink()
            raise OSError("stopped on purpose")

    def fail_before_indexing(day, write):
        raise OSError("stopped on purpose")

    def record_with_failure(method_name, failing_method, *polls):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(ArchiveDay, method_name, failing_method)
            record(*polls)

    record_with_failure("_index", fail_before_indexing, make_poll(3, make_snapshot()))
    record(
        make_poll(3, make_snapshot()),
        make_poll(2, [make_snapshot(), make_snapshot(id=7)]),
        make_poll(4, status=503),
    )
    assert read_poll_ids_by_file(archive.day(DAY)) == [[3], [2, 4]]
    record_with_failure(
        "_save", fail_during_compaction, make_poll(300, body="{", match_id=None)
    )
    assert read_poll_ids_by_file(archive.day(DAY)) == [[3], [2, 4]]
    record(make_poll(1, make_snapshot()), make_poll(4, status=503))
    assert read_poll_ids_by_file(archive.day(DAY)) == [[2, 3, 4], [1]]

    first_ts, last_ts, search_ts = (
        int(after_kick_off(m).timestamp()) for m in (1, 4, 300)
    )
    assert rows(summarize_recordings(archive.read())) == [
        (DAY, "match_100", 3, 1, 0, 4, first_ts, last_ts),
        (NEXT_DAY, "search", 0, 0, 1, 0, search_ts, search_ts),
    ]


def test_open_day_compaction_skips_corrupt_file(
    spark, make_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("pitchside.sources.writes.WRITES_PER_FOLD", 3)
    polls_df = make_data(
        poll_response=[make_poll(n, make_snapshot()) for n in range(3)]
    ).polls()
    archive = PollArchive(spark, str(tmp_path))
    archive_polls(polls_df.filter("poll_id = 0"), archive)
    # Simulate corruption with a truncated gzip file.
    Path(archive.day(DAY).writes.current()[0].path, "cut.gz").write_bytes(
        gzip.compress(b"{}")[:12]
    )
    for poll_id in (2, 1):
        archive_polls(polls_df.filter(f"poll_id = {poll_id}"), archive)
    assert read_poll_ids_by_file(archive.day(DAY)) == [[0], [1, 2]]
    assert rows(archive.read().filter("poll_id IS NULL"), "problem") == [("cut_off",)]


def test_single_day_write_and_read_skip_other_partitions(
    spark, make_data, tmp_path, monkeypatch
):
    polls_df = make_data(
        poll_response=[make_poll(n, make_snapshot()) for n in (1, 300, 301)]
    ).polls()
    archive = PollArchive(spark, str(tmp_path))
    locate = folders.locate
    accessed = []
    archive_polls(polls_df.filter("poll_id < 301"), archive)
    monkeypatch.setattr(
        folders, "locate", lambda *args: accessed.append(args[1]) or locate(*args)
    )
    archive_polls(polls_df.filter("poll_id >= 300"), archive)
    assert rows(archive.read(NEXT_DAY, NEXT_DAY), "poll_id") == [(300,), (301,)]
    assert accessed and not any(str(DAY) in path for path in accessed)


def test_all_days_are_written_sorted_in_one_job(
    spark, make_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("pitchside.jobs.archive.MIN_ROWS_PER_FILE", 20)
    monkeypatch.setattr(
        "pitchside.jobs.archive.staged", Mock(side_effect=AssertionError)
    )
    archive_records_spy = Mock(wraps=archive_records)
    monkeypatch.setattr("pitchside.jobs.archive.archive_records", archive_records_spy)
    raw_polls = [
        make_poll(n, make_snapshot(), match_id=n % 7) for n in range(3000, 0, -60)
    ]
    archive = PollArchive(spark, str(tmp_path))
    days = archive_polls(make_data(poll_response=raw_polls * 2).polls(), archive)
    assert (len(days), archive_records_spy.call_count) == (3, 1)
    assert {path.name for path in tmp_path.iterdir()} == {
        f"fetch_date={day}" for day in days
    }
    raw_polls.sort(key=lambda row: (row["match_id"], row["poll_id"]))
    for day in days:
        ids = [row["poll_id"] for row in raw_polls if row["fetched_at"].date() == day]
        files = sorted(tmp_path.glob(f"fetch_date={day}/*/*/part-*"))
        assert [
            json.loads(line)["poll_id"] for file in files for line in gzip.open(file)
        ] == ids
        assert sorted(n for (n,) in archive.day(day).poll_ids().collect()) == sorted(
            ids
        )


def test_day_without_success_marker_is_rewritten(spark, make_data, tmp_path):
    polls_df = make_data(
        poll_response=[make_poll(n, make_snapshot()) for n in (1, 300)]
    ).polls()
    archive = PollArchive(spark, str(tmp_path))
    archive_polls(polls_df, archive)
    Path(archive.day(DAY).writes.current()[0].path, "_ids", "_SUCCESS").unlink()
    Path(archive.day(NEXT_DAY).writes.current()[0].path, "_SUCCESS").unlink()
    assert rows(archive.read(), "poll_id") == [(1,)]
    archive_polls(polls_df, archive)
    assert rows(archive.read(), "poll_id") == [(1,), (300,)]


def test_payload_timestamp_fast_path_matches_fallback(monkeypatch):
    rng = random.Random(1)
    bodies = ['{"data":{"a":1},"data":{"request_timestamp":2}}']
    for _ in range(3000):
        data = {
            rng.choice(["id", "a", str(make_random_json(rng, 0))]): make_random_json(
                rng, 3
            )
        }
        body = {
            "data": data | {"b": make_random_json(rng, 2)},
            "timezone": "UTC",
            "c": [1],
        }
        separators = rng.choice([",:", ",:", (", ", ":"), (",\n", ":")])
        bodies.append(
            json.dumps(body, separators=separators, ensure_ascii=rng.random() < 0.5)
        )
    fast_path_results = [_payload_sql(body, "1.5") for body in bodies]
    monkeypatch.setattr(
        "pitchside.operators.archiving.plain_object_end", lambda *_: None
    )
    assert fast_path_results == [_payload_sql(body, "1.5") for body in bodies]
